"""Parallelism for CPU-heavy per-row work (regular expressions over text)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """At least one partition per core for the per-row work that follows.

    A scan of a few large files can yield fewer splits than there are
    cores, leaving text parsing on one core. Then the rows are
    hash-partitioned (by ``keys`` when given, which later per-key
    aggregations can reuse). An input that already has enough partitions,
    as any large table does, is returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)
