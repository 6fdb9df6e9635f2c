"""Candidate names and aliases against plain Python, on built rows and the odd tables."""

import os
from collections import Counter

import pytest
import regex

from newslens import jobs
from newslens.operators.candidates import candidate_names

RUN = regex.compile(r"(?:[\p{L}\p{M}]|(?<=[\p{L}\p{M}])['\-](?=\p{Lu}))+")


def _candidates(text, names):
    """The candidate names of a text, by walking over its words."""
    known = [m.span() for m in regex.finditer(r"(?<![\p{L}\p{N}])(?:" + "|".join(map(regex.escape, names)) + r")(?![\p{L}\p{N}])", text)]
    sequences = []
    for word in RUN.finditer(text):
        start, end = word.span()
        around = text[max(start - 1, 0):start] + text[end:end + 1]
        if not (regex.match(r"\p{Lu}", word[0]) and regex.search(r"\p{Ll}", word[0])) or regex.search(r"\p{N}", around):
            continue
        if sequences and text[sequences[-1][1]:start] == " ":
            first, _, n = sequences.pop()
            sequences.append((first, end, n + 1))
        else:
            sequences.append((start, end, 1))
    return [text[a:b] for a, b, n in sequences if n in (2, 3) and not any(p < b and a < q for p, q in known)]


def test_candidate_counts_match_plain_python(spark, data_root):
    folder = os.path.join(data_root, "odd")
    names = [r["name"] for r in spark.read.parquet(f"{folder}/gazetteer.parquet").select("name").distinct().collect() if r["name"]]
    names.sort(key=len, reverse=True)
    articles, mentions = Counter(), Counter()
    for row in spark.read.parquet(f"{folder}/news_articles.parquet").select("content").collect():
        found = _candidates(row["content"] or "", names)
        mentions.update(found)
        articles.update(set(found))
    got = {r["name"]: (r["articles"], r["mentions"]) for r in jobs.candidate_names(spark, folder).collect()}
    assert got == {name: (articles[name], n) for name, n in mentions.items()}
    assert not set(got) & set(names)


def test_aliases_keep_the_names_of_distinct_persons(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {(r["crt"], r["name"]) for r in jobs.person_aliases(spark, folder).collect()}
    assert got == {(r["crt"], n) for r in jobs.distinct_persons(spark, folder).collect() for n in r["persons"]}
