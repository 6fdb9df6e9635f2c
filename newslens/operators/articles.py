"""Article-table operators: section filter, copies, SQL view, cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import clean_content

ARTICLE_COLUMNS = ("crt", "title", "published_date", "authors", "description",
                   "section", "content", "link")


def filter_section(articles: DataFrame, section: str = "business") -> DataFrame:
    """Rows whose section equals ``section`` ignoring case and outer white space."""
    wanted = section.strip().lower()
    trimmed = F.regexp_replace(F.col("section"), r"(?U)^\s+|\s+$", "")
    return articles.where(F.lower(trimmed) == F.lit(wanted))


def clean_articles(articles: DataFrame) -> DataFrame:
    return articles.select("crt", clean_content(F.col("content")).alias("content"))


def dedupe_articles(articles: DataFrame) -> DataFrame:
    """One row per link: the copy with the lowest crt, plus the number of copies.

    A grouped ``min_by`` keeps the work in one partial/final aggregation, so a
    link re-scraped many times is combined map-side rather than sorted.
    """
    cols = [c for c in ARTICLE_COLUMNS if c not in ("link",)]
    keep = F.min_by(F.struct(*cols), F.col("crt"))
    return (articles.groupBy("link")
            .agg(keep.alias("row"), F.count(F.lit(1)).alias("copies"))
            .select("link", *[F.col(f"row.{c}").alias(c) for c in cols], "copies"))


def register_dataset(articles: DataFrame, name: str = "dataset") -> DataFrame:
    """Register the articles as a temporary SQL view and select it back."""
    articles.createOrReplaceTempView(name)
    return articles.sparkSession.sql(f"SELECT * FROM `{name}`")



# --- reference SQL (DuckDB, tables registered as views under their names) ---

FILTER_BUSINESS_SQL = r"""
SELECT * FROM news_articles
WHERE lower(regexp_replace(section, '^\s+|\s+$', '', 'g')) = 'business'
"""

LIMIT_ARTICLES_SQL = """
SELECT * FROM news_articles ORDER BY crt LIMIT 10
"""

DEDUPE_ARTICLES_SQL = """
SELECT link, crt, title, published_date, authors, description, section, content, copies
FROM (SELECT *, row_number() OVER (PARTITION BY link ORDER BY crt) AS r,
             count(*) OVER (PARTITION BY link) AS copies
      FROM news_articles)
WHERE r = 1
"""

CLEAN_CONTENT_SQL = """
SELECT crt, replace(replace(content, chr(10), ' '), ',', '') AS content FROM news_articles
"""

SQL_VIEW_SQL = """
SELECT * FROM news_articles
"""

NORMALIZE_TEXT_SQL = """
SELECT crt, lower(regexp_replace(content, '[,.!?]', '', 'g')) AS text FROM news_articles
"""
