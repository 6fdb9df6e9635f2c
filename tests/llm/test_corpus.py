import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newslens.llm import near_duplicates
from newslens.llm.components import components, united
from newslens.llm.language_id import fit_languages, identify_languages
from newslens.llm.mixing import mix_sources, source_targets, take_mix
from newslens.llm.staging import small_batches
from newslens.llm.suffix_tree import score_documents
from newslens.llm.word_hashes import hashed_words


def _text(draw, n, letters="abcdefgh"):
    return " ".join("".join(draw.choices(letters, k=5)) for _ in range(n))


def test_word_hashes_follow_words_alone():
    texts = [None, "", "One  two\nONE", "\x0btwo", "é two", "x" * 3_000_000 + " two"]
    found = {}
    for row, end, hashes, offsets in hashed_words(pa.array(texts), 10):
        for i in range(row, end):
            found[i] = hashes[offsets[i - row]:offsets[i - row + 1]].tolist()
    assert [len(found[i]) for i in range(6)] == [0, 0, 3, 1, 2, 2]
    assert found[2][0] == found[2][2] != found[2][1] == found[3][0] == found[4][1] == found[5][1]


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(3)
    a = draw.integers(0, 1 << 62, 900).astype(np.uint64)
    a = np.concatenate([a, a[:100]])
    b = np.concatenate([a[:850], draw.integers(0, 1 << 62, 150).astype(np.uint64)])
    exact = near_duplicates.weighted_jaccard(a, b)
    x, y = near_duplicates.signatures(np.concatenate([a, b]), np.array([1000, 1000]), 2000)
    assert exact == pytest.approx(850 / 1150)
    assert np.mean(x == y) == pytest.approx(exact, abs=0.05)


def test_near_duplicates_form_groups(spark):
    draw = random.Random(4)
    texts = {i: _text(draw, 200) for i in range(10, 40)}
    words = texts[10].split()
    texts |= {100 + i: " ".join([*words[:5 * i], "changed", *words[5 * i + 1:]]) for i in range(30)}  # one word each
    texts |= {200: texts[11], 201: texts[11].upper(), 202: " ".join(texts[12].split()[:100]), 203: None, 204: "", 205: "", 206: "hi", 207: "hi"}
    docs = spark.createDataFrame([*texts.items(), (200, texts[11]), (None, "hi")], "doc_id long, text string").withColumn("id", F.lit("clash"))
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: 10 if 100 <= i < 130 else {200: 11, 201: 11, 207: 206}.get(i, i) for i in texts}


def test_near_duplicates_that_only_the_middle_of_a_bucket_links(spark):
    draw = random.Random(5)
    template = _text(draw, 160)
    # the further an id is from 150, the more own words: the ends of a bucket are the least alike
    texts = {i: f"{template} {_text(draw, 2 + abs(i - 150) // 5)}" for i in range(301)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == dict.fromkeys(texts, 0)


def test_variants_of_one_text_meet_in_it(spark):
    draw = random.Random(10)
    original = _text(draw, 300).split()
    texts = {500: " ".join(original)}
    for i in range(1000):
        # variants are 0.87 similar to the original, and mostly below 0.8 to each other
        words, at = list(original), draw.randrange(280)
        words[at:at + 16] = _text(draw, 16).split()
        texts[i if i < 500 else i + 1] = " ".join(words)
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["group_id"] for r in found} == {0} and len(found) == 1001


def test_links_found_of_all_there_are(spark):
    """Recall against every pair: at a similarity of 0.8 or more, at least 0.99 of the pairs share a group."""
    draw = random.Random(11)
    texts, passages = [], [_text(draw, 60) for _ in range(3)]
    for i in range(150):
        words = f"{_text(draw, draw.randint(20, 150))} {passages[i % 3]}".split()
        for _ in range(draw.choice([1, 1, 2, 4, 12])):
            copy = list(words)
            for _ in range(draw.randint(0, len(copy) // 25)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = dict(near_duplicates.near_duplicate_groups(docs).select("doc_id", "group_id").collect())
    hashes = near_duplicates._all_shingles(pa.array(texts))
    links = [(i, j) for i in range(len(texts)) for j in range(i) if near_duplicates.weighted_jaccard(hashes[i], hashes[j]) >= 0.8]
    assert len(links) > 300
    assert sum(group[i] == group[j] for i, j in links) >= 0.99 * len(links)
    # and no document without a link is in a group
    linked = {i for link in links for i in link}
    assert all(group[i] == i and list(group.values()).count(i) == 1 for i in range(len(texts)) if i not in linked)


def test_stages_keep_columns_of_any_name(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["size", "source_size", "target", "taken", "items", "n_words", "hits", "measures", "stratum", "base_failed", "kept", "row_key",
             "group_id", "id", "key", "a.b"]
    wide = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found, plain = stage(spark, wide, folder), stage(spark, docs, folder)
        assert found.columns == wide.columns, name
        assert sorted(found.select("doc_id", "text").collect()) == sorted(plain.select("doc_id", "text").collect()), name
        assert found.filter(" or ".join(f"`{n}` <> concat('{n}', doc_id)" for n in names)).isEmpty(), name
    assert corpus_pipeline.STAGES[-1][1](spark, wide, folder).count() == docs.count()


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    draw = random.Random(9)
    a, b, c, d = (_text(draw, 50) for _ in range(4))
    rows = [(9, a), (1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (3, c), (None, d), (4, None), (5, "")])


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(1000, i) for i in range(900, 1000)] + [(5, 5)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(51)} | {i: 900 for i in range(900, 1001)}


def test_new_links_unite_groups_and_cost_nothing_within_one(spark):
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)], "node long, component long")
    assert united(groups, spark.createDataFrame([(2, 3), (7, 8)], "a long, b long")) is groups
    found = united(groups, spark.createDataFrame([(2, 3), (3, 8), (9, 10)], "a long, b long"))
    assert dict(found.collect()) == {1: 1, 2: 1, 3: 1, 7: 1, 8: 1, 9: 9, 10: 9}


def test_groups_that_share_a_passage_are_found_in_one_division(spark, monkeypatch):
    draw = random.Random(12)
    shared = _text(draw, 60)
    # texts made up for the test: ten groups of three that all hold one long passage
    texts = [f"{shared} {own} end{i}" for own in (_text(draw, 90) for _ in range(10)) for i in range(3)]
    written, write = [], near_duplicates.Staged.__init__
    monkeypatch.setattr(near_duplicates.Staged, "__init__", lambda self, df, name, *by: (written.append(name), write(self, df, name, *by))[1])
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == {i: i - i % 3 for i in range(30)}
    assert written.count("divided") == 1


def test_small_batches_end_with_their_jobs(spark):
    def sizes(batches):
        yield from (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches)

    def largest():
        return spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long").agg(F.max("n")).first()[0]

    before = largest()
    with small_batches(spark):
        assert largest() <= 1000
    assert largest() == before


def test_targets_stop_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 490)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(sizes, (5, 2, 1), 3).collect()}
    assert found == pytest.approx({"a": 30, "b": 970 * 2 / 3, None: 970 / 3})


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(5)
    rows = [(i, None if i % 50 == 0 else _text(draw, draw.randint(1, 40)), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("taken", F.lit("clash"))
    mixed = mix_sources(docs).cache()
    assert sorted(mixed.select("doc_id", "taken").collect()) == sorted(mix_sources(docs.repartition(7)).select("doc_id", "taken").collect())
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"),
                                           F.first("source_size").alias("source_size")).collect():
        assert row["size"] == row["source_size"]
        assert row["taken"] == pytest.approx(row["target"], abs=5)
    assert mixed.filter("taken > 3 * size or taken % greatest(size, 1) <> 0").isEmpty()
    copies = take_mix(mixed)
    assert copies.count() == mixed.filter("size > 0").agg(F.sum(F.col("taken") / F.col("size"))).first()[0]


def test_suffix_tree_beats_word_frequencies_on_held_out_texts(spark):
    draw = random.Random(6)
    after = {w: draw.sample("abcdefghij", 2) for w in "abcdefghij"}

    def walk(n):
        words = [draw.choice("abcdefghij")]
        while len(words) < n:
            words.append(draw.choice(after[words[-1]]))
        return " ".join(words)

    rows = [(i, walk(60), i % 10 == 0) for i in range(600)] + [(1000, None, True), (1001, "unseen A", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    found = {r["doc_id"]: r for r in score_documents(docs, "held").collect()}
    counts = Counter(w for _, text, held in rows if not held for w in [*text.split(), "."])
    total = sum(counts.values())
    floor = total + 0.1 * (len(counts) + 1)
    for i, text, _ in rows:
        words = [*(text or "").lower().split(), "."]
        assert found[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / floor) for w in words))
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(words), sum(w in counts for w in words))
    held = [found[i] for i, _, h in rows if h]
    assert sum(r["score"] for r in held) > 0.6 * sum(r["base_score"] for r in held)


def test_suffix_tree_keeps_strings_of_any_share(spark):
    draw = random.Random(8)
    # five times "rare pair here" among 60,000 tokens, each time in another partition
    rows = [(i, _text(draw, 100) + (f" rare{i % 7} pair{i % 7} here{i % 7}" if i < 35 else ""), False) for i in range(600)]
    rows += [(1000, "rare1 pair1 here1", True), (1001, "rare1 pair2 here3", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    scores = [{r["doc_id"]: (r["n_known"], r["base_score"], r["score"]) for r in score_documents(docs.repartition(n), "held", share).collect()}
              for n, share in ((1, 2e-3), (40, 2e-3), (3, 1e-9))]
    gain = {i: scores[0][i][2] - scores[0][i][1] for i in (1000, 1001)}
    assert gain[1000] > max(2, gain[1001] + 2)
    for other in scores[1:]:
        assert all(other[i] == pytest.approx(found) for i, found in scores[0].items())


def test_languages_of_held_out_texts(spark):
    draw = random.Random(7)
    rows = [(i, _text(draw, 30, "abcdefg" if i % 2 else "uvwxyzg"), "one" if i % 2 else "two") for i in range(400)]
    model = fit_languages(spark.createDataFrame([*rows[:300], (900, None, "one"), (901, "x", None)], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([*rows[300:], (900, None, "x"), (901, "12 ²!", "x")], "doc_id long, text string, score string")
    found = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang and 0.5 < found[i]["score"] <= 1 for i, _, lang in rows[300:])
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
