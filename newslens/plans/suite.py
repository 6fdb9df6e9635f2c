"""End to end: day files → article table → enrichment → stores → reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.operators import reports
from newslens.plans import enrich
from newslens.sources import archive, stores

REPORT_COLUMNS = ("report", "rank", "name", "topic_id", "month", "appearance_number")


def _ranked(df: DataFrame, report: str, order: list, name=None, topic=None,
            month=None) -> DataFrame:
    return df.select(
        F.lit(report).alias("report"),
        F.row_number().over(_window(order)).cast("int").alias("rank"),
        (name if name is not None else F.lit(None).cast("string")).alias("name"),
        (topic if topic is not None else F.lit(None).cast("int")).alias("topic_id"),
        (month if month is not None else F.lit(None).cast("string")).alias("month"),
        F.col("appearance_number"))


def _window(order: list):
    # each report has at most a few hundred rows (top-k or a 500-row limit)
    return Window.orderBy(*order)


def news_report_suite(day_files: DataFrame, stop_words: DataFrame, gazetteer: DataFrame,
                      store: str, **fit_options) -> DataFrame:
    """Ingest, enrich and store the archive, then produce the four reports as
    one table: report, rank, name, topic_id, month, appearance_number."""
    ingested = archive.store_articles(day_files, f"{store}/archive")
    enriched = enrich.enrich_articles(ingested.drop("file_path", "position"), stop_words,
                                      gazetteer, store, **fit_options)
    topic_table = stores.write_topics(
        day_files.sparkSession.read.parquet(f"{store}/topics"), f"{store}/report_topics")
    top_topics = reports.top_topics(enriched, topic_table)
    top_people = reports.top_people(enriched)
    top_pairs = reports.frequent_person_topics(enriched, topic_table)
    timeline = reports.topic_timeline(enriched, topic_table)
    parts = [
        _ranked(top_topics, "top_topics", [F.desc("appearance_number"), "id_of_the_topic"],
                topic=F.col("id_of_the_topic")),
        _ranked(top_people, "top_people", [F.desc("appearance_number"), "name"],
                name=F.col("name")),
        _ranked(top_pairs, "top_person_topics", [F.desc("appearance_number"), "name", "topic_id"],
                name=F.col("name"), topic=F.col("topic_id")),
        _ranked(timeline, "topic_timeline",
                ["topic_id", F.asc_nulls_first("published_date")],
                topic=F.col("topic_id"), month=F.col("published_date")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
