"""A table that a stream replaces after each batch, safe to replay.

Each batch writes the whole table to ``<path>/version=<batch id>``, made from the latest
finished version before it. A batch that is replayed after a failure reads the same
version again and overwrites its own, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class SnapshotTable:
    """The versions of a table below ``path``."""

    def __init__(self, path: str):
        self.path = path
        self._written: list[int] = []

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _files(self, spark: SparkSession):
        folder = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def versions(self, spark: SparkSession) -> list[int]:
        """Finished versions, oldest first."""
        folder, files = self._files(spark)
        found = files.listStatus(folder) if files.exists(folder) else []
        paths = {int(f.getPath().getName().removeprefix("version=")): f.getPath() for f in found if f.getPath().getName().startswith("version=")}
        return sorted(v for v, path in paths.items() if files.exists(spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The latest version, or the latest before a batch; None if there is none."""
        known = [v for v in self.versions(spark) if before is None or v < before]
        return spark.read.parquet(self._folder(known[-1])) if known else None

    def write(self, table: DataFrame, version: int) -> None:
        """Add a version. Of those that this object wrote, the one before it stays for present readers."""
        spark = table.sparkSession
        table.write.mode("overwrite").parquet(self._folder(version))
        _, files = self._files(spark)
        for old in self._written[:-1]:
            files.delete(spark._jvm.org.apache.hadoop.fs.Path(self._folder(old)), True)
        self._written = [v for v in self._written[-1:] if v != version] + [version]
