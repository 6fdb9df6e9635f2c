"""Dense, gap-free row numbers and running offsets without a one-task sort.

A window with no PARTITION BY would move every row into one task. Instead
the rows are range-partitioned on the order key and sorted within each
partition; every partition counts its rows, the per-partition counts (one
row per partition) give each partition's starting offset, and each row adds
its index within the partition. The range-partitioned rows are checkpointed
to the shared folder first, so recomputation after an executor loss cannot
re-assign rows to different partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.session import ensure_checkpoint_dir

_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + 0-based rank of each row in ``order``.

    ``order`` must be a total order (ties make the numbering arbitrary but
    still dense).
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(_partitions(df, partitions), *order)
              .sortWithinPartitions(*order)
              .withColumn("_row_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_row_tag"), _INDEX_BITS)
    index = F.col("_row_tag").bitwiseAND(F.lit(_INDEX_MASK))
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                           .alias("_offset"))
    # one row per partition: small by construction
    numbered = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(name, (F.col("_offset") + index + F.lit(start)))
            .drop("_part", "_offset", "_row_tag"))


def running_offsets(df: DataFrame, order: list[Column], size: str, name: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``size`` over all rows before this one in ``order``."""
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(_partitions(df, partitions), *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_part").agg(F.sum(size).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0))
                            .alias("_base"))
    within = (Window.partitionBy("_part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_base") + F.coalesce(F.sum(size).over(within), F.lit(0)))
            .drop("_part", "_base"))
