"""Parquet stores: enriched articles by publication month, and topic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions.dates import utc_month
from newslens.session import ensure_checkpoint_dir

MONTH = "month"
LEDGER = "_batches"


def with_month(df: DataFrame, date_col: str = "published_date") -> DataFrame:
    return df.withColumn(MONTH, utc_month(F.col(date_col)))


def _read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def write_enriched(df: DataFrame, path: str, date_col: str = "published_date") -> DataFrame:
    """Write articles partitioned by month (rerun replaces) and read them back.

    Rows are range-partitioned by (month, crt) before the write: each task
    writes one or two month folders, and a month holding a large share of
    the rows is split over many tasks instead of landing on one. Unreadable
    dates go to the null-month partition.
    """
    dated = with_month(df, date_col)
    (dated.repartitionByRange(MONTH, "crt").write.mode("overwrite").partitionBy(MONTH)
     .parquet(path))
    return _read_store(df.sparkSession, path, dated.schema)


def write_topics(topics: DataFrame, path: str) -> DataFrame:
    """Write a topic table and read it back."""
    topics.write.mode("overwrite").parquet(path)
    return topics.sparkSession.read.schema(topics.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def processed_batches(spark: SparkSession, path: str) -> set:
    """Batch ids recorded in the store's ledger (one row per merged batch)."""
    ledger = f"{path}/{LEDGER}"
    if not path_exists(spark, ledger):
        return set()
    return {r.batch for r in spark.read.parquet(ledger).select("batch").distinct().collect()}


def merge_enriched(batch: DataFrame, path: str, key: str = "crt",
                   batch_col: str = "batch", date_col: str = "published_date") -> int:
    """Upsert rows into the month-partitioned store by ``key``.

    ``batch`` holds one or more batches (column ``batch_col``); batches already
    listed in the store's ledger are skipped, and within the rest the row of
    the latest batch wins per key. Only month partitions that receive rows,
    or lose a replaced row, are rewritten (dynamic partition overwrite).
    Returns the number of batches merged.
    """
    spark = batch.sparkSession
    done = processed_batches(spark, path)
    pending = batch.where(~F.col(batch_col).isin(sorted(done))) if done else batch
    ids = [r[0] for r in pending.select(batch_col).distinct().collect()]
    if not ids:
        return 0
    latest = Window.partitionBy(key).orderBy(F.desc(batch_col))
    incoming = (with_month(pending, date_col)
                .withColumn("_r", F.row_number().over(latest)).where("_r = 1")
                .drop("_r", batch_col))
    columns = incoming.columns
    if path_exists(spark, path):
        stored = _read_store(spark, path, incoming.schema)
        keys = incoming.select(key, F.col(MONTH).alias("_m"))
        replaced_months = (stored.select(key, MONTH).join(keys.select(key), key, "left_semi")
                           .select(MONTH))
        touched = incoming.select(MONTH).union(replaced_months).distinct()
        # a handful of calendar months; as literals they prune the partitions read
        months = [r[0] for r in touched.collect()]
        in_touched = F.col(MONTH).isin([m for m in months if m is not None])
        if None in months:
            in_touched = in_touched | F.col(MONTH).isNull()
        touched = spark.createDataFrame([(m,) for m in months], f"{MONTH} string")
        kept = stored.where(in_touched).join(keys.select(key), key, "left_anti")
        # one placeholder row (null key) per touched month, so a month that
        # only loses rows is still rewritten; readers drop null keys
        placeholders = touched.select(*[F.lit(None).cast(incoming.schema[c].dataType).alias(c)
                                        for c in columns if c != MONTH], MONTH)
        merged = (kept.where(F.col(key).isNotNull()).select(*columns)
                  .unionByName(incoming.select(*columns))
                  .unionByName(placeholders.select(*columns)))
        ensure_checkpoint_dir(spark)
        merged = merged.checkpoint(eager=True)
    else:
        merged = incoming
    (merged.repartitionByRange(MONTH, key).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path))
    (spark.createDataFrame([(i,) for i in ids], T.StructType(
        [T.StructField("batch", batch.schema[batch_col].dataType)]))
     .write.mode("append").parquet(f"{path}/{LEDGER}"))
    return len(ids)


def read_enriched(spark: SparkSession, path: str, schema: T.StructType,
                  key: str = "crt") -> DataFrame:
    """Read a merged store (placeholder rows without a key are left out)."""
    return _read_store(spark, path, schema).where(F.col(key).isNotNull())
