"""Monthly article counts per person, straight from arriving day files.

Spark keeps, for each file, when its latest delivery landed and which people its articles
named. A later delivery takes these back and adds its own; an earlier one that arrives
late changes nothing. What changed is then added to the table of counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newslens.functions.dates import utc_month
from newslens.functions.text import clean_content
from newslens.operators.entities import Gazetteer
from newslens.sources.archive import parse_articles
from newslens.streaming.snapshots import SnapshotTable

_COUNTS = "month string, name string, articles bigint"
_HELD = "landed_at bigint, months array<string>, names array<string>, articles array<bigint>"


def _replace_delivery(key: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the latest delivery of a file changes in the counts."""
    landed_at, months, names, articles = state.get if state.exists else (None, [], [], [])
    held = latest = Counter(dict(zip(zip(months, names), articles)))
    for rows in deliveries:
        for landed, people in zip(rows["landed_at"], rows["people"]):
            if landed_at is None or landed > landed_at:
                landed_at, latest = int(landed), Counter((p["month"], p["name"]) for p in people)
    if latest is held and state.exists:
        return
    pairs = list(latest)
    state.update((landed_at, [m for m, _ in pairs], [n for _, n in pairs], [latest[p] for p in pairs]))
    changed = [(m, n, latest[m, n] - held[m, n]) for m, n in {*latest, *held} if latest[m, n] != held[m, n]]
    if changed:
        yield pd.DataFrame(changed, columns=["month", "name", "articles"])


def people_changes(day_files: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """(month, name, articles) by which a stream of deliveries changes the counts."""
    def named(article):
        people = gazetteer.persons_of(clean_content(article["content"]))
        return F.transform(people, lambda n: F.struct(utc_month(article["published_date"]).alias("month"), n.alias("name")))

    found = day_files.select("file_path", F.unix_micros(F.col("landed_at").cast("timestamp")).alias("landed_at"),
                             F.flatten(F.transform(parse_articles(F.col("body")), named)).alias("people"))
    return found.groupBy("file_path").applyInPandasWithState(_replace_delivery, _COUNTS, _HELD, "update", GroupStateTimeout.NoTimeout)


def start_people_timeline(day_files: DataFrame, gazetteer: Gazetteer, table: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Keep the counts below ``table`` current; started again with the same folders, it goes on where it stopped."""
    counts = SnapshotTable(table)

    def add(changes: DataFrame, batch_id: int) -> None:
        before = counts.read(changes.sparkSession, before=batch_id)
        both = changes.unionByName(before) if before is not None else changes
        counts.write(both.groupBy("month", "name").agg(F.sum("articles").alias("articles")).filter("articles > 0"), batch_id)

    writer = (people_changes(day_files, gazetteer).writeStream.outputMode("update").queryName("people_timeline")
              .option("checkpointLocation", checkpoint).foreachBatch(add))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_people_timeline(spark: SparkSession, table: str) -> DataFrame:
    """The current counts: one row per month and person with an article."""
    found = SnapshotTable(table).read(spark)
    return found if found is not None else spark.createDataFrame([], _COUNTS)
