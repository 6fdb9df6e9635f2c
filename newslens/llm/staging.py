"""Intermediate tables in the shared folder, and shuffle files that end with their job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from newslens.session import fresh_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs run inside drop their shuffle files when they end.

    Operators that run several jobs over the corpus would otherwise hold a copy
    of it for each one until the driver collects its garbage.
    """
    return _setting(spark, _CLEANUP, "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs run inside hand whole texts to Python workers a thousand at a time.

    Every running task holds a batch on both sides, so large ones cost an executor
    hundreds of megabytes.
    """
    return _setting(spark, _BATCH_ROWS, "1000")


class Staged:
    """A table written to a new folder below ``spark.checkpoint.dir``.

    Later jobs read the files, so a lost executor costs no recomputation of what
    came before. ``discard`` removes the folder once nothing reads it any more.
    """

    def __init__(self, df: DataFrame, name: str, *partition_by: str):
        self.spark = df.sparkSession
        self.path = fresh_path(self.spark, name)
        df.write.partitionBy(*partition_by).parquet(self.path)
        self.schema = df.schema

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def discard(self) -> None:
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
