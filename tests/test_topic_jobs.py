"""Jobs around fitted topic models: their laws, and token rewrites against plain Python."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newslens import jobs
from newslens.plans import enrich


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def lexicon(spark, odd):
    tags, lemmas = {}, {}
    for r in spark.read.parquet(f"{odd}/tag_lexicon.parquet").collect():
        tags[r["token"]] = min(tags.get(r["token"], r["tag"]), r["tag"])
    for r in spark.read.parquet(f"{odd}/lemma_lexicon.parquet").collect():
        key = r["token"], r["word_class"]
        lemmas[key] = min(lemmas.get(key, r["lemma"]), r["lemma"])
    return tags, lemmas


def _content(tokens, lexicon):
    return [t for t in tokens if lexicon[0].get(t, "NN")[0] in "JVNR"]


def _lemmas(tokens, lexicon):
    classes = {"J": "adjective", "V": "verb", "R": "adverb"}
    return [lexicon[1].get((t, classes.get(lexicon[0].get(t, "NN")[0], "noun")), t) for t in _content(tokens, lexicon)]


def _tokens(df):
    return {r["crt"]: r["tokens"] for r in df.select("crt", "tokens").collect()}


def test_lexicon_jobs_match_plain_python(spark, odd, lexicon):
    prepared = _tokens(jobs.prepare_tokens(spark, odd))
    assert any(len(set(t)) < len(t) for t in prepared.values())
    assert _tokens(jobs.filter_content_words(spark, odd)) == {crt: _content(t, lexicon) for crt, t in prepared.items()}
    assert _tokens(jobs.lemmatize(spark, odd)) == {crt: _lemmas(t, lexicon) for crt, t in prepared.items()}


def test_bag_of_words_matches_plain_python(spark, odd):
    prepared = _tokens(jobs.prepare_tokens(spark, odd))
    ids = {r["term"]: r["term_id"] for r in jobs.build_vocabulary(spark, odd).collect()}
    want = {(crt, ids[t], n) for crt, tokens in prepared.items() for t, n in Counter(tokens).items()}
    found = [tuple(r) for r in jobs.bag_of_words(spark, odd).collect()]
    assert set(found) == want and len(found) == len(want)


@pytest.fixture(scope="module")
def articles(spark):
    """Articles on three subjects in turn, some of them always in the same two words."""
    words = [["goal", "match", "striker", "league", "coach"], ["shares", "market", "profit", "bank", "bond"], ["storm", "rain", "wind", "flood", "snow"]]
    rows = [(i, " ".join(words[i % 3][(i + j * j) % 5] for j in range(14)) + (" prime minister spoke" if i % 5 == 0 else "")) for i in range(150)]
    return spark.createDataFrame([*rows, (900, None), (901, ""), (902, "the 12 !")], "crt long, content string")


@pytest.fixture(scope="module")
def stop_words(spark):
    return spark.createDataFrame([("The", "english")], "word string, list_name string")


def test_topics_of_phrases_and_lemmas(spark, articles, stop_words, tmp_path):
    tags = spark.createDataFrame([("spoke", "VBD"), ("storm", "DT"), ("shares", "NNS"), ("shares", "VBZ")], "token string, tag string")
    lemmas = spark.createDataFrame([("spoke", "verb", "speak"), ("shares", "noun", "share"), ("shares", "verb", "deal")], "token string, word_class string, lemma string")
    rows = {r["crt"]: r for r in enrich.phrase_lemma_topics(articles, stop_words, tags, lemmas, str(tmp_path), k=3).collect()}
    assert len(rows) == 153 and rows[900]["tokens"] is None and rows[901]["tokens"] == rows[902]["tokens"] == []
    assert rows[0]["tokens"][-1] == "speak"
    every = {t for r in rows.values() for t in r["tokens"] or []}
    assert "share" in every and not every & {"shares", "storm", "spoke", "the"}
    for r in rows.values():
        assert (r["topic"] is None) == (not r["tokens"]) == (r["terms"] is None)
        assert r["topic"] is None or (0 <= r["topic"] < 3 and set(r["terms"]) <= every)
    assert os.path.exists(tmp_path / "model") and os.path.exists(tmp_path / "topics")


def test_phrases_stay_one_token_through_the_preparation(spark, odd, lexicon):
    tables = [spark.read.parquet(f"{odd}/{name}.parquet") for name in ("news_articles", "stop_words", "tag_lexicon", "lemma_lexicon")]
    stop = {r["word"].lower() for r in tables[1].collect() if r["word"]}
    merged = _tokens(jobs.merge_phrases(spark, odd))
    want = {crt: None if t is None else _lemmas([w for w in t if w not in stop], lexicon) for crt, t in merged.items()}
    assert _tokens(enrich.phrase_lemma_tokens(*tables)) == want
    assert any("_" in t for tokens in want.values() for t in tokens or [])


def test_drift_between_two_fits(articles, stop_words, tmp_path):
    rows = enrich.topic_drift(articles, stop_words, str(tmp_path)).collect()
    assert sorted(r["topic_id"] for r in rows) == list(range(30))
    assert sum(r["share"] for r in rows) == pytest.approx(1)
    for r in rows:
        assert r["overlap"] == len(set(r["terms"]) & set(r["match_terms"] or []))
        assert r["change"] is None if r["match_id"] is None else r["change"] == pytest.approx(r["match_share"] - r["share"])


def test_compared_sizes_follow_from_the_terms(articles, stop_words):
    rows = enrich.topic_count_comparison(articles, stop_words, (2, 3)).collect()
    assert sorted((r["k"], r["topic_id"]) for r in rows) == [(2, 0), (2, 1), (3, 0), (3, 1), (3, 2)]
    docs = [set(r["content"].split()) for r in articles.collect() if r["content"]]

    def count(*terms):
        return sum(set(terms) <= d for d in docs)

    def coherence(terms):
        return sum(math.log((count(a, b) + 1) / count(b)) for i, a in enumerate(terms) for b in terms[:i] if count(b))

    means = {}
    for r in rows:
        assert r["coherence"] == pytest.approx(coherence(r["terms"]))
        means.setdefault(r["k"], []).append(r["coherence"])
    means = {k: sum(v) / len(v) for k, v in means.items()}
    assert all(r["mean_coherence"] == pytest.approx(means[r["k"]]) and r["best"] == (means[r["k"]] == max(means.values())) for r in rows)


def test_new_articles_are_scored_by_an_earlier_model(spark, odd):
    every = sorted(r["crt"] for r in spark.read.parquet(f"{odd}/news_articles.parquet").select("crt").collect())
    found = {r["crt"]: r for r in jobs.score_new_articles(spark, odd).collect()}
    assert sorted(found) == every[-len(found):] and 0.05 * len(every) < len(found) < 0.15 * len(every)
    for r in found.values():
        assert r["topic"] is None or r["mixture"].index(max(r["mixture"])) == r["topic"]


def test_new_articles_from_the_last_files_are_scored_by_all_cores(spark, articles, stop_words, tmp_path):
    articles.repartitionByRange(8, "crt").write.parquet(str(tmp_path / "news_articles.parquet"))
    stop_words.write.parquet(str(tmp_path / "stop_words.parquet"))
    enrich.fit(articles, stop_words, k=3, passes=1).model.save(str(tmp_path / "model"))
    found = jobs.score_new_articles(spark, str(tmp_path), str(tmp_path / "model"))
    assert found.select(F.spark_partition_id()).distinct().count() == spark.sparkContext.defaultParallelism
