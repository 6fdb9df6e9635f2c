"""Archive ingest, CSV round trips and the month store over built rows."""

import datetime as dt
import json
import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens import jobs
from newslens.operators import reports, sampling
from newslens.sources import archive, csv, stores

DAY_FILES = T.StructType([T.StructField("file_path", T.StringType()),
                          T.StructField("body", T.StringType()),
                          T.StructField("size_bytes", T.LongType()),
                          T.StructField("landed_at", T.TimestampType())])


def _article(title, **extra):
    row = {"title": title, "published_date": "2021-03-04T10:00:00+01:00",
           "authors": "Ann Lee", "description": "d", "section": "business",
           "content": f"{title} text, with a comma\nand a newline", "link": f"http://x/{title}"}
    row.update(extra)
    return row


def _delivery(path, articles, day, hour=0, raw=None):
    body = raw if raw is not None else json.dumps({"articles": articles})
    return (path, body, len(body.encode()), dt.datetime(2021, 3, day, hour))


@pytest.fixture(scope="module")
def day_files(spark):
    # made-up deliveries, including broken and corrected ones
    rows = [
        _delivery("archive/a/2021/03/04/articles", [_article("a1"), _article("a2")], 5),
        _delivery("archive/a/2021/03/04/articles", [_article("a1 fixed")], 6),
        _delivery("archive/b/2021/03/04/articles",
                  [_article("b1", content=7, authors=["Ann Lee", "Pat Kim"])], 5),
        _delivery("archive/b/2021/03/04/articles",
                  [_article("b1", content=7, authors=["Ann Lee", "Pat Kim"])], 5),
        _delivery("archive/c/2021/03/04/articles", None, 5, raw='{"articles": [{"title": "c'),
        _delivery("archive/d/2021/03/04/articles", None, 5, raw='{"error": "not found"}'),
        _delivery("archive/e/2021/03/04/articles", [], 5),
        _delivery("archive/f/2021/03/04/articles", None, 5, raw="  "),
        _delivery("archive/g/2021/03/04/articles", None, 5,
                  raw=json.dumps({"articles": [_article("g1", content=None),
                                               {"title": "g2"}]}, indent=2,
                                 ensure_ascii=True)),
        _delivery("archive/h/2021/03/04/articles", None, 5, raw='{"articles": "none"}'),
    ]
    return spark.createDataFrame(rows, DAY_FILES)


def test_ingest_keeps_latest_delivery_and_numbers_articles(day_files):
    got = archive.ingest_articles(day_files).orderBy("crt").collect()
    assert [(r.crt, r.file_path.split("/")[1], r.position, r.title) for r in got] == [
        (0, "a", 0, "a1 fixed"), (1, "b", 0, "b1"), (2, "g", 0, "g1"), (3, "g", 1, "g2")]
    assert got[0].content == "a1 fixed text with a comma and a newline"
    assert got[1].content == "7"
    assert json.loads(got[1].authors) == ["Ann Lee", "Pat Kim"]
    assert got[2].content is None and got[3].link is None


def test_flatten_keeps_every_delivery(day_files):
    got = archive.flatten_articles(day_files).collect()
    assert len(got) == 2 + 1 + 1 + 1 + 2
    assert {r.title for r in got} == {"a1", "a2", "a1 fixed", "b1", "g1", "g2"}


def test_bad_files_reasons(day_files):
    got = {r.file_path.split("/")[1]: r.reason
           for r in archive.bad_files(day_files).collect()}
    assert got == {"c": "malformed", "d": "no_articles", "e": "empty_list", "f": "empty",
                   "h": "no_articles"}


def test_read_day_files_from_a_folder(spark, tmp_path):
    folder = tmp_path / "outlet" / "2021" / "03" / "04"
    folder.mkdir(parents=True)
    body = json.dumps({"articles": [_article("x1")]})
    (folder / "articles").write_text(body, encoding="utf-8")
    got = archive.ingest_articles(archive.read_day_files(spark, str(tmp_path / "outlet")))
    rows = got.collect()
    assert [(r.crt, r.title) for r in rows] == [(0, "x1")]


ARTICLES = T.StructType([T.StructField("crt", T.LongType())]
                        + [T.StructField(c, T.StringType()) for c in csv.TEXT_COLUMNS])


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    rows = [
        (1, ' padded title ', "2021-01-01", '["A, B", "C"]', 'he said "no"', "world",
         "line one\nline two, with comma\r\nand \\ backslash", "http://x/1"),
        (2, None, None, None, "", None, "", "http://x/2"),
        (3, "Ünïcödé — 東京", "unknown", "X", "tab\there", "arts ", "ends with quote\"",
         "http://x/3"),
    ]
    df = spark.createDataFrame(rows, ARTICLES)
    path = str(tmp_path / "csv")
    csv.write_articles_csv(df, path)
    typed = {r.crt: tuple(r) for r in csv.read_articles_csv_typed(spark, path).collect()}
    for row in rows:
        want = tuple(v for v in row)
        got = typed[row[0]]
        # an empty string and a null both read back as null in CSV
        assert tuple(None if v == "" else v for v in got) == tuple(
            None if v == "" else v for v in want)
    untyped = csv.read_articles_csv_untyped(spark, path)
    assert untyped.columns == ["crt", *csv.TEXT_COLUMNS]
    assert dict(untyped.dtypes)["crt"] == "string"


TAGGED = "crt bigint, published_date string, section string, persons string, topic int"


def test_month_store_merge_upserts_by_key(spark, tmp_path):
    path = str(tmp_path / "store")
    first = spark.createDataFrame([
        (1, "2021-01-05", "a", "[]", 1, 1), (2, "2021-02-05", "a", "[]", 2, 1),
        (3, "junk", "a", "[]", 3, 1)], TAGGED + ", batch int")
    assert stores.merge_enriched(first, path) == 1
    # crt 2 moves to March, crt 3 gets a readable date; crt 4 is new
    second = spark.createDataFrame([
        (2, "2021-03-01", "b", "[]", 5, 2), (3, "2021-01-09", "b", "[]", 6, 2),
        (4, "2021-03-02", "b", "[]", 7, 2), (4, "2021-03-03", "c", "[]", 8, 3)],
        TAGGED + ", batch int")
    assert stores.merge_enriched(second, path) == 2
    assert stores.merge_enriched(second, path) == 0
    schema = stores.with_month(first.drop("batch")).schema
    got = {r.crt: (r.month, r.section, r.topic)
           for r in stores.read_enriched(spark, path, schema).collect()}
    assert got == {1: ("2021-01", "a", 1), 2: ("2021-03", "b", 5), 3: ("2021-01", "b", 6),
                   4: ("2021-03", "c", 8)}


def test_write_enriched_partitions_by_month(spark, tmp_path):
    rows = spark.createDataFrame([(1, "2021-01-05", "a", "[]", 1), (2, None, "a", "[]", 2),
                                  (3, "2021-01-31T23:30:00-01:00", "a", "[]", 3)], TAGGED)
    got = stores.write_enriched(rows, str(tmp_path / "store"))
    months = {r.crt: r.month for r in got.collect()}
    assert months == {1: "2021-01", 2: None, 3: "2021-02"}
    assert got.where(F.col("month") == "2021-02").count() == 1


def test_each_day_file_is_ingested_or_listed_as_bad(spark):
    # made-up bodies, some deliberately broken
    bodies = {
        "mixed": '{"articles": [1, {"title": "x", "content": 1.50, "authors": ["a", 1e5]}, null]}',
        "quotes": "{'articles': [{'title': 'x'}]}", "trailing": '{"articles": [{"title": "x"}]} more',
        "constant": '{"articles": [{"title": NaN}]}', "repeated": '{"articles": 1, "articles": [{"title": "\\ud800"}]}',
        "long": '{"articles": [{"title": "' + "x" * 17_000_000 + '"}]}', "none": '{"articles": null}', "blank": " \n", "null": None,
    }
    rows = spark.createDataFrame([(path, body, 0, 0) for path, body in bodies.items()],
                                 "file_path string, body string, size_bytes long, landed_at int")
    found = {(r["file_path"], r["position"]): r for r in archive.ingest_articles(rows).drop("crt").collect()}
    assert set(found) == {("mixed", 0), ("mixed", 1), ("mixed", 2), ("repeated", 0), ("long", 0)}
    assert (found["mixed", 1]["content"], found["mixed", 1]["authors"]) == ("1.50", '["a",1e5]')
    assert found["mixed", 0]["title"] is None and found["repeated", 0]["title"] == "?"
    assert {r["file_path"]: r["reason"] for r in archive.bad_files(rows).collect()} == {
        "quotes": "malformed", "trailing": "malformed", "constant": "malformed", "none": "no_articles", "blank": "empty", "null": "empty"}


def test_backlog_merge_equals_merging_day_by_day(spark, tmp_path):
    rows = [(1, "2021-01-05", "a", 1), (2, "2021-01-06", "b", 1), (3, None, "c", 1),
            (1, "2021-02-01", "a2", 2), (4, "2021-02-02", "d", 2), (3, "2021-01-09", "c2", 3)]
    batches = spark.createDataFrame(rows, "crt long, published_date string, section string, batch int")
    schema = stores.with_month(batches.drop("batch")).schema
    daily, at_once = str(tmp_path / "daily"), str(tmp_path / "once")
    for day in (1, 2, 3):
        assert stores.merge_enriched(batches.where(f"batch = {day}"), daily) == 1
    assert stores.merge_enriched(batches, at_once) == 3
    assert stores.merge_enriched(batches, at_once) == 0
    want = {(1, "a2", "2021-02"), (2, "b", "2021-01"), (3, "c2", "2021-01"), (4, "d", "2021-02")}
    for path in (daily, at_once):
        found = stores.read_enriched(spark, path, schema).select("crt", "section", "month").collect()
        assert len(found) == 4 and {tuple(r) for r in found} == want


def test_samples_do_not_depend_on_partitions(spark, data_root):
    folder = os.path.join(data_root, "odd")
    tagged = spark.read.parquet(f"{folder}/tagged_articles.parquet")
    found = sorted(r["crt"] for r in jobs.sample_tagged_articles(spark, folder).collect())
    assert found == sorted(r["crt"] for r in sampling.sample_articles(tagged.repartition(13), 0.1).collect())
    assert set(found) <= {r["crt"] for r in sampling.sample_articles(tagged, 0.15).collect()}
    assert 0.07 < len(found) / tagged.count() < 0.13
    catalog = spark.read.parquet(f"{folder}/topic_catalog.parquet")
    tenth, more = (sampling.sample_articles(tagged.repartition(5), fraction) for fraction in (0.1, 0.15))
    assert jobs.sampled_top_topics(spark, folder).collect() == reports.top_topics(tenth, catalog).collect()
    assert jobs.sampled_top_people(spark, folder).collect() == reports.top_people(more).collect()
    assert jobs.sampled_top_person_topics(spark, folder).collect() == reports.top_person_topics(more, catalog).collect()


def test_rewritten_topic_table_replaces_the_old_one(spark, tmp_path):
    path = str(tmp_path / "topics")
    stores.write_topics(spark.createDataFrame([(1, ["a"]), (2, None)], "topic_id int, terms array<string>"), path)
    stored = stores.write_topics(spark.createDataFrame([(3, ["b", "b"])], "topic_id int, terms array<string>"), path)
    assert [tuple(r) for r in stored.collect()] == [(3, ["b", "b"])]


def test_union_keeps_every_row_of_both_batches(spark, data_root):
    folder = os.path.join(data_root, "odd")
    fields = ["crt", *archive.FIELDS]
    stored = spark.read.parquet(f"{folder}/news_articles.parquet").select(*fields).collect()
    ingested = jobs.archive_ingest(spark, folder).select(*fields).collect()
    found = jobs.union_batches(spark, folder).collect()
    assert Counter((r["batch"], *(r[f] for f in fields)) for r in found) == Counter(
        [("stored", *r) for r in stored] + [("archive", *r) for r in ingested])
    assert all((r["file_path"] is None) == (r["batch"] == "stored") for r in found)


def test_skipped_files_are_stored_next_to_the_articles(spark, data_root, tmp_path):
    day_files = spark.read.parquet(os.path.join(data_root, "odd", "day_files.parquet"))
    articles = archive.store_articles(day_files, str(tmp_path))
    skipped = spark.read.parquet(str(tmp_path / "skipped_files"))
    assert Counter(skipped.collect()) == Counter(archive.bad_files(day_files).collect())
    files = {r["file_path"] for r in day_files.select("file_path").collect()}
    assert {r["file_path"] for r in articles.collect()} | {r["file_path"] for r in skipped.collect()} == files


def test_batches_are_utc_days_in_any_time_zone(spark, tmp_path):
    spark.createDataFrame([(1, "2021-01-05", "s", "[]", 1, 1609545600 + 23 * 3600)], "crt bigint, published_date string, section string, persons string, topic int, at bigint") \
        .selectExpr("crt", "published_date", "section", "persons", "topic", "timestamp_seconds(at) AS stored_at") \
        .write.parquet(str(tmp_path / "tagged_articles.parquet"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        jobs.enriched_store_merge(spark, str(tmp_path), str(tmp_path / "store"))
        assert stores.processed_batches(spark, str(tmp_path / "store")) == {dt.date(2021, 1, 2)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_day_files_are_parsed_in_small_parts():
    """However many files a batch has, the articles of a few are handed on before the next are parsed."""
    bodies = [json.dumps({"articles": [{"title": str(i)}] * (i % 3)}) for i in range(1000)]
    batch = pa.record_batch({"file_path": [str(i) for i in range(1000)], "body": bodies})
    parts = list(archive.parse_batches(iter([batch])))
    assert max(part.num_rows for part in parts) <= archive.BODIES_AT_ONCE
    rows = [row for part in parts for row in part.to_pylist()]
    assert [(r["file_path"], r["reason"], [a["title"] for a in r["articles"]]) for r in rows] == [
        (str(i), None if i % 3 else "empty_list", [str(i)] * (i % 3)) for i in range(1000)]
