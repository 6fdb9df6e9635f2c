"""Comparison helpers: order-insensitive row multisets with rounded doubles."""

import math
from collections import Counter

import duckdb

TABLES = ("day_files", "news_articles", "tagged_articles", "topic_mixtures", "topic_catalog",
          "gazetteer", "tag_lexicon", "lemma_lexicon", "stop_words")


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def rows_of(df):
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def ordered_rows(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duckdb_ordered(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]
