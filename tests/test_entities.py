"""Gazetteer mentions: overlaps, labels, boundaries, and a brute-force check."""

import os

import duckdb

from newslens import jobs


def _articles(spark, rows):
    return spark.createDataFrame(rows, "crt long, content string")


def _brute_force(folder):
    con = duckdb.connect()
    gaz = con.execute(f"select distinct name, label from '{folder}/gazetteer.parquet'").fetchall()
    names = sorted({n for n, _ in gaz}, key=len, reverse=True)
    labels = {}
    for n, label in gaz:
        labels.setdefault(n, set()).add(label)
    out = []
    rows = con.execute(f"select crt, content from '{folder}/news_articles.parquet' "
                       "where content is not null").fetchall()
    for crt, text in rows:
        i = 0
        while i < len(text):
            hit = None
            if i == 0 or not text[i - 1].isalnum():
                for n in names:
                    end = i + len(n)
                    if text.startswith(n, i) and (end == len(text) or not text[end].isalnum()):
                        hit = n
                        break
            if hit:
                out += [(crt, i + 1, hit, label) for label in labels[hit]]
                i += len(hit)
            else:
                i += 1
    return sorted(out)


def test_mentions_match_brute_force(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_root, scale)
        got = sorted(tuple(r) for r in jobs.entity_mentions(spark, folder).collect())
        assert got == _brute_force(folder)
