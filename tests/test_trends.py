"""Centrality, bursts and reading lists against plain computations."""

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from newslens import jobs
from newslens.operators.articles import dedupe_articles
from newslens.operators.bursts import topic_bursts
from newslens.operators.network import person_centrality
from newslens.operators.tokens import prepare_tokens

TAGGED = "crt long, published_date string, persons string, topic int"


def _centrality(pairs):
    """Scores by solving the linear system they satisfy."""
    names = sorted({n for pair in pairs for n in pair})
    weights = np.zeros((len(names), len(names)))
    for (a, b), n in pairs.items():
        weights[names.index(a), names.index(b)] = weights[names.index(b), names.index(a)] = n
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * weights / weights.sum(axis=0), np.full(len(names), 0.15 / len(names)))
    return {name: ((weights[i] > 0).sum(), scores[i]) for i, name in enumerate(names)}


def _check_centrality(rows, lists):
    pairs = Counter(pair for names in lists for pair in itertools.combinations(sorted(set(names)), 2))
    want = _centrality(pairs)
    assert {r["name"]: r["links"] for r in rows} == {name: links for name, (links, _) in want.items()}
    assert all(r["score"] == pytest.approx(want[r["name"]][1], rel=1e-5) for r in rows)
    assert sum(r["score"] for r in rows) == pytest.approx(1)


def test_centrality_solves_its_equation(spark, data_root):
    # two pairs apart from each other, a long chain and a hub: slow and fast walks
    lists = [["Ann", "Bob"], ["Cy", "Di"], ["Cy", "Di"], *([f"n{i}", f"n{i + 1}"] for i in range(12)),
             *(["Hub", f"s{i}"] for i in range(20)), ["Hub", "n0", "Hub"], ["Solo"], []]
    rows = [(i, None, str(names), 1) for i, names in enumerate(lists)] + [(99, None, None, 1)]
    _check_centrality(person_centrality(spark.createDataFrame(rows, TAGGED)).collect(), lists)
    folder = os.path.join(data_root, "odd")
    stored = [r["persons_list"] or [] for r in jobs.parse_name_list(spark, folder).collect()]
    _check_centrality(jobs.person_centrality(spark, folder).collect(), stored)


def test_nobody_named_together(spark):
    assert person_centrality(spark.createDataFrame([(1, None, "['Ann']", 1)], TAGGED)).collect() == []


def _bursts(counts, totals):
    """The best set of months among all sets."""
    n, usual = len(counts), sum(counts) / sum(totals)
    burst = min(2 * usual, (1 + usual) / 2)
    gains = [0.0] * n if usual in (0, 1) else [
        r * math.log(burst / usual) + (d - r) * math.log((1 - burst) / (1 - usual)) for r, d in zip(counts, totals)]

    def value(chosen):
        runs = sum(on and not (i and chosen[i - 1]) for i, on in enumerate(chosen))
        return round(sum(itertools.compress(gains, chosen)) - math.log(n) * runs, 9), -sum(chosen)

    return gains, max(itertools.product([False, True], repeat=n), key=value)


def test_bursts_are_the_best_set_of_months(spark):
    draw = random.Random(4)
    months = [f"2021-{m:02d}" for m in range(1, 11)]
    counts = {0: [2, 2, 1, 9, 12, 8, 2, 1, 2, 2], 1: [draw.randint(5, 30) for _ in months], 2: [0, 0, 30, 0, 0, 0, 25, 25, 0, 0], 3: [0] * 10}
    rows = [(m, topic) for topic, ns in counts.items() for m, n in zip(months, ns) for _ in range(n)]
    tagged = spark.createDataFrame([(i, f"{m}-05", None, topic) for i, (m, topic) in enumerate(rows)] + [(-1, None, None, 1), (-2, "2021-03-01", None, 77)], TAGGED)
    found = topic_bursts(tagged, spark.createDataFrame([(i,) for i in range(4)], "topic_id int")).collect()
    assert len(found) == 40
    totals = [sum(ns[i] for ns in counts.values()) for i in range(10)]
    for topic, ns in counts.items():
        own = sorted((r for r in found if r["topic_id"] == topic), key=lambda r: r["month"])
        gains, flags = _bursts(ns, totals)
        assert [r["month"] for r in own] == months and [r["articles"] for r in own] == ns
        assert [r["gain"] for r in own] == pytest.approx(gains)
        assert tuple(r["burst"] for r in own) == flags
    assert any(r["burst"] for r in found)


def test_reading_list_matches_plain_scores(spark, data_root):
    folder = os.path.join(data_root, "odd")
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("news_articles", "stop_words", "topic_catalog")}
    kept = dedupe_articles(tables["news_articles"])
    docs = {r["crt"]: Counter(r["tokens"]) for r in prepare_tokens(kept, tables["stop_words"]).collect() if r["tokens"]}
    titles = dict(kept.select("crt", "title").collect())
    mean = sum(sum(c.values()) for c in docs.values()) / len(docs)
    held = Counter(t for c in docs.values() for t in c)
    want = []
    for row in tables["topic_catalog"].collect():
        scores = []
        for crt, c in docs.items():
            score = sum(w * math.log(1 + (len(docs) - held[t] + 0.5) / (held[t] + 0.5)) * 2.2 * c[t] / (c[t] + 0.3 + 0.9 * sum(c.values()) / mean)
                        for t, w in zip(row["terms"], row["weights"]) if c[t])
            scores += [(-score, crt)] if score > 0 else []
        want += [(row["topic_id"], rank, crt, titles[crt], pytest.approx(-score)) for rank, (score, crt) in enumerate(sorted(scores)[:10], 1)]
    assert sorted(map(tuple, jobs.topic_reading_list(spark, folder).collect())) == sorted(want, key=lambda r: r[:2])
