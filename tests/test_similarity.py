"""Related articles against a brute-force scorer over built mixtures."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from newslens.operators.similarity import _best_neighbours, similar_articles

SCHEMA = T.StructType([T.StructField("crt", T.LongType()),
                       T.StructField("mixture", T.ArrayType(T.DoubleType()))])


def _dot(a, b):
    total = 0.0
    for x, y in zip(a, b):
        total = total + x * y
    return total


def _cosine(a, b):
    return _dot(a, b) / math.sqrt(_dot(a, a)) / math.sqrt(_dot(b, b))


def _valid(m):
    return (m is not None and len(m) == 30 and all(x is not None and x >= 0 for x in m)
            and any(x != 0 for x in m) and abs(sum(m) - 1.0) <= 0.01)


def brute_force(rows, k=5):
    good = [(c, m) for c, m in rows if _valid(m)]
    out = {}
    for a, ma in good:
        scored = sorted(((_cosine(ma, mc), c) for c, mc in good if c != a),
                        key=lambda t: (-t[0], t[1]))
        out[a] = scored[:k]
    return out


@pytest.fixture(scope="module")
def mixture_rows():
    rng = np.random.default_rng(11)
    rows = []
    for i in range(240):
        m = rng.dirichlet(np.full(30, 0.2))
        rows.append((i, [round(float(x), 6) for x in m]))
    # repeated identical mixtures, a uniform one and faulty rows
    rows += [(1000 + i, rows[3][1]) for i in range(8)]
    rows.append((2000, [round(1 / 30, 6)] * 30))
    rows.append((2001, None))
    rows.append((2002, [0.0] * 30))
    rows.append((2003, [0.5, 0.5]))
    rows.append((2004, [0.5] * 30))
    return rows


def _result(df):
    got = {}
    for r in df.orderBy("crt", "rank").collect():
        got.setdefault(r.crt, []).append((r.similarity, r.neighbour, r.rank))
    return got


def test_one_block_equals_brute_force(spark, mixture_rows):
    df = spark.createDataFrame(mixture_rows, SCHEMA)
    got = _result(similar_articles(df, block=10_000))
    want = brute_force(mixture_rows)
    assert set(got) == set(want)
    for crt, expected in want.items():
        ranks = [r for _, _, r in got[crt]]
        assert ranks == list(range(1, len(expected) + 1))
        assert [c for _, c, _ in got[crt]] == [c for _, c in expected]
        for (s, _, _), (e, _) in zip(got[crt], expected):
            assert s == pytest.approx(e, abs=1e-12)


def test_small_blocks_keep_exact_scores_and_high_recall(spark, mixture_rows):
    df = spark.createDataFrame(mixture_rows, SCHEMA)
    got = _result(similar_articles(df, block=16))
    want = brute_force(mixture_rows)
    mixtures = dict(mixture_rows)
    assert set(got) == set(want)
    hits = total = 0
    for crt, found in got.items():
        assert len(found) == 5
        assert len({c for _, c, _ in found}) == 5
        for s, c, _ in found:
            assert c != crt and c in want
            assert s == pytest.approx(_cosine(mixtures[crt], mixtures[c]), abs=1e-12)
        sims = [s for s, _, _ in found]
        assert sims == sorted(sims, reverse=True)
        best = {c for _, c in want[crt]}
        hits += len(best & {c for _, c, _ in found})
        total += len(best)
    assert hits / total >= 0.8


def test_copies_find_each_other(spark, mixture_rows):
    df = spark.createDataFrame(mixture_rows, SCHEMA)
    got = _result(similar_articles(df, block=16))
    copies = {3} | {1000 + i for i in range(8)}
    for crt in copies:
        neighbours = {c for _, c, _ in got[crt]}
        assert neighbours <= copies
        assert all(s == pytest.approx(1.0, abs=1e-12) for s, _, _ in got[crt])


def test_only_the_best_of_a_block_leave_it():
    """Scoring a block gives each row its k best neighbours, not all pairs, and no repeated key as its own neighbour."""
    units = np.eye(30)[[0, 0, 0, 1, 1, 0, 0]]
    rows = pa.table({"crt": [5, 3, 9, 7, 8, 3, 4], "u": units.tolist(), "b": [16, 16, 16, 17, 17, 17, 32]})
    found = _best_neighbours(2, 30)((pa.scalar(1),), rows.slice(0, 6)).to_pylist()
    pairs = {(r["a"], r["c"]): r["similarity"] for r in found}
    assert {c for a, c in pairs if a == 5} == {3, 9} and {c for a, c in pairs if a == 9} == {3, 5}
    assert all(a != c for a, c in pairs) and pairs[7, 8] == 1.0
    assert len(found) == 12
