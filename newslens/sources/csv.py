"""CSV edges of the article table.

Quotes are escaped by doubling them, and quoted fields may span lines, so
commas, quotes, newlines, backslashes and outer spaces survive a round trip.
Multi-line CSV cannot be split inside a file; keep Parquet between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_COLUMNS = ("title", "published_date", "authors", "description", "section",
                "content", "link")
ARTICLE_SCHEMA = T.StructType(
    [T.StructField("crt", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS])

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE", "encoding": "UTF-8",
}


def write_articles_csv(articles: DataFrame, path: str) -> None:
    """Write crt and the seven text columns as a header CSV folder."""
    (articles.select("crt", *TEXT_COLUMNS).write.mode("overwrite")
     .options(**WRITE_OPTIONS).csv(path))


def read_articles_csv_typed(spark: SparkSession, path: str) -> DataFrame:
    """Read with the fixed eight-column schema, bound by position (header
    names are ignored); a crt that is not an integer reads as null."""
    return (spark.read.schema(ARTICLE_SCHEMA).options(enforceSchema="true", **READ_OPTIONS)
            .csv(path))


def read_articles_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Read with header names and every column as text; an unnamed first
    column becomes ``_c0``."""
    return spark.read.options(inferSchema="false", **READ_OPTIONS).csv(path)
