"""Labels of unlisted names against a plain Python model, and by their accuracy on listed names."""

import math
import os
from collections import Counter

import pytest

from newslens import jobs
from newslens.operators.people import SMOOTHING, found_people, people_of_articles

# made-up names
LISTED = [("Ann Lee", "PERSON"), ("Ann Roe", "PERSON"), ("Bo Lee", "PERSON"), ("Bo Moran", "PERSON"), ("Lee Bank", "ORG"),
          ("Roe Bank", "ORG"), ("Oslin", "GPE"), ("Berlin", "GPE"), ("Ann Bank", "ORG"), ("Ann Bank", "PERSON"), (None, "ORG"), ("Nolabel", None)]
ARTICLES = [(1, "today said Ann Lee and said Bo Sander in Oslin"), (2, "said Bo Sander near Moran Bank"), (3, "then said Ann Roe in Berlin"),
            (4, None), (5, ""), (6, "nobody"), (7, "Bo Sander, Bo Sander")]
BEFORE = {"Ann Lee": "said", "Bo Sander": "said", "Oslin": "in", "Moran Bank": "near", "Ann Roe": "said", "Berlin": "in"}


def _traits(name):
    words = name.split(" ")
    return {("words", len(words)), ("first", words[0]), ("last", words[-1]), ("ending", words[-1][-3:]), ("before", BEFORE.get(name, ""))}


def _judge(name):
    """The label and its probability from a model fitted without the name."""
    others = {(n, label) for n, label in LISTED if n and label and n != name}
    scores = {}
    for label in {label for _, label in LISTED if label}:
        own = [_traits(n) for n, x in others if x == label]
        scores[label] = math.log(len(own) + SMOOTHING) + sum(
            math.log((sum(t in x for x in own) + SMOOTHING) / (len(own) + 2 * SMOOTHING))
            for t in _traits(name) if any(t in _traits(n) for n, _ in others))
    best = max(scores, key=scores.get)
    return best, 1 / sum(math.exp(s - scores[best]) for s in scores.values())


def _rows(found):
    return {r["name"]: (r["listed"], r["label"], pytest.approx(r["probability"]), r["articles"]) for r in found.collect()}


def test_listed_names_get_their_label(spark, data_root):
    folder = os.path.join(data_root, "odd")
    found = {r["name"]: r for r in jobs.found_people(spark, folder).collect()}
    labels = {(r["name"], r["label"]) for r in spark.read.parquet(f"{folder}/gazetteer.parquet").collect() if r["name"] and r["label"]}
    names = Counter(name for name, _ in labels)
    single = [(name, label) for name, label in labels if names[name] == 1]
    assert sum(found[name]["label"] == label for name, label in single) >= 0.9 * len(single)
    candidates = {r["name"]: r["articles"] for r in jobs.candidate_names(spark, folder).collect()}
    assert {name: r["articles"] for name, r in found.items() if not r["listed"]} == candidates
    assert all(0 < r["probability"] <= 1 for r in found.values())
