"""Incremental archive ingest: upsert the articles of each delivered day file.

The article table and a delivery index (the landed_at held per file_path)
are partitioned into hash buckets of file_path. For each micro-batch the
latest delivery per path is compared with the index; only paths with a
later delivery change, and only their buckets are rewritten (dynamic
partition overwrite), articles first and the index second, so replaying a
batch after a failure gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslens.functions.text import clean_content
from newslens.session import ensure_checkpoint_dir
from newslens.sources.archive import FIELDS, parse_articles
from newslens.sources.stores import path_exists

BUCKETS = 64
BUCKET = "bucket"


def _bucket(col: str = "file_path", buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _articles_of(deliveries: DataFrame) -> DataFrame:
    rows = deliveries.select("file_path", "landed_at", BUCKET, F.posexplode(
        parse_articles(F.col("body"))).alias("position", "a"))
    return rows.select("file_path", F.col("position").cast("int").alias("position"),
                       "landed_at", *[F.col(f"a.{f}").alias(f) for f in FIELDS
                                      if f != "content"],
                       clean_content(F.col("a.content")).alias("content"), BUCKET)


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    (df.repartition(BUCKET).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path))


def upsert_deliveries(batch: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Apply one batch of deliveries to ``<table>/articles`` and ``<table>/index``."""
    spark = batch.sparkSession
    latest = (batch.groupBy("file_path")
              .agg(F.max(F.struct("landed_at", "body")).alias("d"))
              .select("file_path", "d.landed_at", "d.body")
              .withColumn(BUCKET, _bucket(buckets=buckets)))
    articles_path, index_path = f"{table}/articles", f"{table}/index"
    if path_exists(spark, index_path):
        held = spark.read.parquet(index_path)
        newer = (latest.join(held.select("file_path", F.col("landed_at").alias("held")),
                             "file_path", "left")
                 .where(F.col("held").isNull() | (F.col("landed_at") > F.col("held")))
                 .drop("held"))
    else:
        held = None
        newer = latest
    ensure_checkpoint_dir(spark)
    newer = newer.checkpoint(eager=True)
    if newer.isEmpty():
        return
    fresh = _articles_of(newer)
    index_rows = newer.select("file_path", "landed_at", BUCKET)
    if held is not None:
        touched = newer.select(BUCKET).distinct()
        paths = newer.select("file_path")
        old_articles = (spark.read.parquet(articles_path) if path_exists(spark, articles_path)
                        else None)
        if old_articles is not None:
            kept = (old_articles.where(F.col("file_path").isNotNull())
                    .join(touched, BUCKET, "left_semi")
                    .join(paths, "file_path", "left_anti"))
            fresh = kept.unionByName(fresh)
        kept_index = (held.join(touched, BUCKET, "left_semi")
                      .join(paths, "file_path", "left_anti"))
        index_rows = kept_index.unionByName(index_rows)
    # one placeholder row per touched bucket, so a bucket left without
    # articles is still rewritten (readers drop rows without a file_path)
    placeholders = newer.select(BUCKET).distinct().select(
        *[F.lit(None).cast(fresh.schema[c].dataType).alias(c)
          for c in fresh.columns if c != BUCKET], BUCKET)
    fresh = fresh.unionByName(placeholders.select(*fresh.columns))
    _overwrite_buckets(fresh.checkpoint(eager=True), articles_path)
    _overwrite_buckets(index_rows.checkpoint(eager=True), index_path)


def start_incremental_ingest(stream: DataFrame, table: str, checkpoint: str,
                             available_now: bool = False,
                             buckets: int = BUCKETS) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_deliveries(batch, table, buckets)

    writer = (stream.writeStream.queryName("archive_ingest")
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.parquet(f"{table}/articles").where(F.col("file_path").isNotNull())
            .select("file_path", "position", "landed_at", *FIELDS))
