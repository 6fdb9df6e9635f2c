"""Streaming jobs against their batch counterparts over files landed in pieces."""

import datetime as dt
import json

import pytest

from newslens.operators import reports
from newslens.sources import archive
from newslens.streaming import counts, ingest
from newslens.streaming.snapshots import SnapshotTable

TAGGED = ("crt bigint, published_date string, section string, persons string, topic int, "
          "stored_at timestamp")
DAY_FILES = "file_path string, body string, size_bytes bigint, landed_at timestamp"


def _land(spark, pieces, schema, folder):
    """Write each piece as its own folder; returns a stream over them in order."""
    for i, rows in enumerate(pieces):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/piece={i:03d}")
    return (spark.readStream.schema(spark.createDataFrame([], schema).schema)
            .option("maxFilesPerTrigger", 1).parquet(f"{folder}/*"))


def _tagged_pieces():
    t = dt.datetime(2021, 1, 1)
    names = ["['Ann Lee', 'Pat Kim']", "['Ann Lee', 'Ann Lee']", "[]", "", None,
             '["Pat O\'Neil"]']
    pieces = []
    for p in range(3):
        rows = []
        for i in range(20):
            crt = p * 100 + i
            rows.append((crt, f"2021-{(i % 4) + 1:02d}-10", "news", names[(crt + p) % 6],
                         [i % 5, None, 40][0 if i % 7 else (1 if i % 2 else 2)], t))
        pieces.append(rows)
    return pieces


def test_streaming_person_counts_equal_batch(spark, tmp_path):
    pieces = _tagged_pieces()
    stream = _land(spark, pieces, TAGGED, str(tmp_path / "landing"))
    query = counts.start_person_counts(stream, str(tmp_path / "table"),
                                       str(tmp_path / "checkpoint"), available_now=True)
    query.awaitTermination()
    got = {r.name: r.appearance_number
           for r in counts.read_counts(spark, str(tmp_path / "table")).collect()}
    whole = spark.createDataFrame([r for p in pieces for r in p], TAGGED)
    want = {r.name: r.appearance_number for r in reports.count_by_person(whole).collect()}
    assert got == want


def test_streaming_topic_timeline_equals_batch(spark, tmp_path):
    pieces = _tagged_pieces()
    catalog = spark.createDataFrame([(i, f"t{i}") for i in range(30)],
                                    "topic_id int, label string")
    stream = _land(spark, pieces, TAGGED, str(tmp_path / "landing"))
    query = counts.start_topic_timeline(stream, catalog, str(tmp_path / "table"),
                                        str(tmp_path / "checkpoint"), available_now=True)
    query.awaitTermination()
    got = {(r.month, r.topic_id): r.appearance_number for r in counts.read_counts(
        spark, str(tmp_path / "table")).collect()}
    whole = spark.createDataFrame([r for p in pieces for r in p], TAGGED)
    want = {(r.month, r.topic): r.appearance_number
            for r in reports.count_by_month_topic(whole).collect()
            if r.topic is not None and r.topic < 30}
    assert got == want


def test_streaming_resumes_from_checkpoint(spark, tmp_path):
    pieces = _tagged_pieces()
    landing = str(tmp_path / "landing")
    stream = _land(spark, pieces[:2], TAGGED, landing)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    counts.start_person_counts(stream, table, checkpoint, available_now=True).awaitTermination()
    spark.createDataFrame(pieces[2], TAGGED).coalesce(1).write.parquet(f"{landing}/piece=002")
    counts.start_person_counts(stream, table, checkpoint, available_now=True).awaitTermination()
    got = {r.name: r.appearance_number
           for r in counts.read_counts(spark, table).collect()}
    whole = spark.createDataFrame([r for p in pieces for r in p], TAGGED)
    want = {r.name: r.appearance_number for r in reports.count_by_person(whole).collect()}
    assert got == want


def _day(path, titles, landed):
    body = json.dumps({"articles": [{"title": t, "content": f"{t}, body", "link": t}
                                    for t in titles]})
    return (path, body, len(body), landed)


def test_incremental_ingest_equals_batch_ingest(spark, tmp_path):
    d = dt.datetime
    pieces = [
        [_day("a/1", ["a1", "a2"], d(2021, 1, 2)), _day("b/1", ["b1"], d(2021, 1, 2))],
        [_day("a/1", ["a1 fixed"], d(2021, 1, 3)), _day("c/1", ["c1"], d(2021, 1, 3)),
         ("d/1", "{broken", 7, d(2021, 1, 3))],
        [_day("b/1", ["b1 old"], d(2021, 1, 1)), _day("c/1", ["c1", "c2"], d(2021, 1, 4)),
         _day("c/1", ["c1", "c2"], d(2021, 1, 4))],
    ]
    stream = _land(spark, pieces, DAY_FILES, str(tmp_path / "landing"))
    table = str(tmp_path / "table")
    ingest.start_incremental_ingest(stream, table, str(tmp_path / "checkpoint"),
                                    available_now=True, buckets=4).awaitTermination()
    got = sorted((r.file_path, r.position, r.title, r.content)
                 for r in ingest.read_ingested(spark, table).collect())
    whole = spark.createDataFrame([r for p in pieces for r in p], DAY_FILES)
    want = sorted((r.file_path, r.position, r.title, r.content)
                  for r in archive.ingest_articles(whole).collect())
    assert got == want
    assert [t for _, _, t, _ in got] == ["a1 fixed", "b1", "c1", "c2"]


def _delivery(path, hour, *articles):
    """A made-up day file: its articles are given as (date, content), or it is broken."""
    body = json.dumps({"articles": [{"published_date": d, "content": c} for d, c in articles]}) if articles != (None,) else "{"
    return path, body, len(body), dt.datetime(2021, 5, 1, hour)


PEOPLE_DELIVERIES = [
    _delivery("a", 1, ("2021-05-01", "Ann Lee met Pat Kim"), ("2021-05-01", "Ann, Lee"), ("x", "Pat Kim")),
    _delivery("b", 2, ("2021-06-01", "Ann\nLee")),
    _delivery("a", 5, ("2021-05-01", "Ann Lee alone"), ("2021-04-30", "Pat Kim, Pat Kim")),
    _delivery("a", 3, ("2021-05-01", "Pat Kim came too late")),
    _delivery("c", 1, ("2021-05-09", "Pat Kim")),
    _delivery("c", 4, None),
    _delivery("b", 2, ("2021-06-01", "Ann\nLee")),
]
PEOPLE_COUNTS = {("2021-05", "Ann Lee"): 1, ("2021-04", "Pat Kim"): 1, ("2021-06", "Ann Lee"): 1}


def test_a_replayed_batch_reads_the_version_before_it(spark, tmp_path):
    table = SnapshotTable(str(tmp_path / "t"))
    assert table.read(spark) is None
    for version in range(4):
        before = table.read(spark, before=version)
        table.write(spark.range((before.count() if before else 0) + 1), version)
    assert table.read(spark).count() == 4 and table.read(spark, before=3).count() == 3
    assert table.versions(spark) == [2, 3]
    table.write(spark.range(table.read(spark, before=3).count() + 1), 3)
    assert table.read(spark).count() == 4
