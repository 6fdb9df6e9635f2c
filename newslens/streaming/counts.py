"""Running article counts kept current as enriched articles arrive.

No watermark is set: late articles (stored months after publication) must
still count, so state is kept per group for good. Groups are bounded by
months x topics, or by the distinct names.

After each micro-batch the groups whose counts changed replace their rows in
the table of counts (see :mod:`newslens.streaming.snapshots`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslens.functions.dates import utc_month
from newslens.functions.names import distinct_names
from newslens.streaming.snapshots import SnapshotTable


def _start(counts: DataFrame, keys: list[str], table: str, checkpoint: str, name: str,
           available_now: bool) -> StreamingQuery:
    stored = SnapshotTable(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = stored.read(batch.sparkSession, before=batch_id)
        if before is not None:
            same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
            batch = before.alias("old").join(batch.alias("new"), same, "left_anti").unionByName(batch)
        stored.write(batch, batch_id)

    writer = (counts.writeStream.outputMode("update").queryName(name)
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def topic_month_counts(stream: DataFrame, catalog: DataFrame) -> DataFrame:
    """Articles per (UTC month, catalog topic) of a stream of tagged articles."""
    ids = catalog.select(F.col("topic_id"))
    dated = stream.select(utc_month(F.col("published_date")).alias("month"), "topic", "crt")
    return (dated.join(ids, dated.topic == ids.topic_id, "inner")
            .groupBy("month", "topic_id").agg(F.count("crt").alias("appearance_number")))


def person_counts(stream: DataFrame) -> DataFrame:
    """Articles per person name of a stream of tagged articles."""
    return (stream.select(F.explode(distinct_names(F.col("persons"))).alias("name"))
            .groupBy("name").agg(F.count(F.lit(1)).alias("appearance_number")))


def start_topic_timeline(stream: DataFrame, catalog: DataFrame, table: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    return _start(topic_month_counts(stream, catalog), ["month", "topic_id"], table, checkpoint,
                  "topic_timeline", available_now)


def start_person_counts(stream: DataFrame, table: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    return _start(person_counts(stream), ["name"], table, checkpoint, "person_counts", available_now)


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current counts, one row per key."""
    return SnapshotTable(table).read(spark)
