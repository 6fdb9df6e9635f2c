"""Phrase scoring and merging: examples and a brute-force check."""

import os
from collections import Counter

from newslens import jobs


def _tokens(spark, rows):
    return spark.createDataFrame(rows, "crt long, tokens array<string>")


def _pairs(spark, pairs):
    return spark.createDataFrame(pairs, "first string, second string")


def _python_scores(docs, min_count=5, threshold=100.0):
    words, pairs = Counter(), Counter()
    for d in docs:
        if d is None:
            continue
        words.update(d)
        pairs.update(zip(d, d[1:]))
    v = len(words) + len(pairs)
    out = {}
    for (a, b), n in pairs.items():
        score = (n - min_count) * v / (words[a] * words[b])
        if score > threshold:
            out[(a, b)] = (n, score)
    return out


def _python_merge(doc, accepted):
    if doc is None:
        return None
    out, i = [], 0
    while i < len(doc):
        if i + 1 < len(doc) and (doc[i], doc[i + 1]) in accepted:
            out.append(doc[i] + "_" + doc[i + 1])
            i += 2
        else:
            out.append(doc[i])
            i += 1
    return out


def test_scores_and_merges_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = {r.crt: r.tokens for r in jobs.tokenize(spark, folder).collect()}
    want = _python_scores(list(docs.values()))
    got = {(r.first, r.second): (r.pair_count, r.score)
           for r in jobs.score_phrases(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (n, s) in want.items():
        assert got[k][0] == n and abs(got[k][1] - s) <= 1e-9 * s
    merged = {r.crt: r.tokens for r in jobs.merge_phrases(spark, folder).collect()}
    assert merged == {c: _python_merge(d, set(want)) for c, d in docs.items()}


def test_two_rounds_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = {r.crt: r.tokens for r in jobs.tokenize(spark, folder).collect()}
    accepted = set(_python_scores(list(docs.values())))
    first = {c: _python_merge(d, accepted) for c, d in docs.items()}
    second = set(_python_scores(list(first.values())))
    want = {c: _python_merge(d, second) for c, d in first.items()}
    got = {r.crt: r.tokens for r in jobs.merge_trigrams(spark, folder).collect()}
    assert got == want
