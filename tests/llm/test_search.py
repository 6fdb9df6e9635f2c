import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newslens.llm import lexical_search
from newslens.llm.lexical_search import rank_documents

_LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))


def _ranked(docs, queries, best):
    """Every query against every document."""
    counts = [(i, Counter(_words(text))) for i, text in docs]
    n_docs, n_words = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(word for _, c in counts for word in c)
    for query, text in queries:
        scores = []
        for i, c in counts:
            length = 10 + 90 * sum(c.values()) * n_docs // max(n_words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * length))
                        for w in set(_words(text)) if c[w])
            scores += [(-score, i)] if score > 0 else []
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1))


@pytest.mark.parametrize("block, bundle", [(4096, 128), (7, 2)])
def test_ranks_match_a_plain_search(spark, monkeypatch, block, bundle):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "BUNDLE_QUERIES", bundle)
    draw = random.Random(3)
    known = ["the", "The", *(f"w{i}" for i in range(60)), "é1", "中文", "x-y", "a_b"]

    def text(n):
        return " ".join(draw.choices(known, [300, 50, *(60 / (i + 1) for i in range(60)), 3, 3, 3, 3], k=n))

    docs = [(i, text(draw.randint(1, 60))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "... !"), (203, docs[5][1]), (204, docs[5][1]), (205, "w7 " * 5000)]
    queries = [(f"q{i}", text(8)) for i in range(12)] + [("none", None), ("empty", "?"), ("unknown", "zzz")]
    asked = spark.createDataFrame(queries, "item_id string, text string").withColumn("rank", F.lit("clash"))
    found = rank_documents(spark.createDataFrame([*docs, (None, "w1")], "doc_id long, text string").repartition(3), asked, 5)
    assert sorted(map(tuple, found.collect())) == sorted(_ranked(docs, queries, 5))


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
    assert [r["doc_id"] for r in rank_documents(docs, items).collect()] == [1]
