import datetime
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from newslens.llm import decontaminate, personal_data, quality
from newslens.llm.url_filters import filter_urls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_automaton_equals_brute_force():
    draw = random.Random(1)
    for _ in range(200):
        letters, window = "abcd"[:draw.randint(1, 4)], draw.choice([3, 5, 10])
        items = {str(i): draw.choices(letters, k=draw.randint(1, 14)) for i in range(draw.randint(1, 6))}
        docs = [draw.choices(letters + "e", k=draw.randint(0, 60)) for _ in range(8)]
        automaton = decontaminate.ItemAutomaton([(i, [w.encode() for w in words]) for i, words in items.items()], window)
        found = decontaminate._scan(automaton, [[w.encode() for w in d] for d in docs])
        for doc, (ranges, names) in zip(docs, found):
            hit, owners = set(), set()
            for item, words in items.items():
                size = min(window, len(words))
                windows = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
                for i in range(len(doc) - size + 1):
                    if tuple(doc[i:i + size]) in windows:
                        hit |= set(range(i, i + size))
                        owners.add(item)
            assert {x for a, b in ranges for x in range(a, b)} == hit
            assert names == sorted(owners)


def test_contaminated_spans_are_cut(spark, monkeypatch):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [None, "", "clean text", f"Before it. {item.upper()}! After it, " + "more words " * 10, item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("items", F.lit("clash"))
    items = spark.createDataFrame([(5, item), (6, item + " twelve"), (7, None), (None, "clean text")], "item_id long, text string")
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", 5)  # one automaton per item
    found = decontaminate.find_contamination(docs, items)
    assert {r["doc_id"]: r["items"] for r in found.collect()} == {0: [], 1: [], 2: [], 3: ["5", "6"], 4: ["5", "6"]}
    left = {r["doc_id"]: r["text"] for r in decontaminate.remove_contamination(found).collect()}
    assert left == {0: None, 1: "", 2: "clean text", 3: "Before it. After it, " + "more words " * 10}


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_brute_force(spark):
    draw = random.Random(2)
    texts = [None, "", " \n\t", "a b c", "a b c a b c", "é # é\n\nx\nx\n x", "a " * 5000]
    texts += ["".join(draw.choices(["a ", "b ", "c\n", "#", "\x0b", "é"], k=draw.randint(1, 80))) for _ in range(200)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", quality.text_measures(F.col("text")).alias("m"))
    for row in rows.collect():
        assert tuple(row["m"]) == _measures(row["text"])


def test_allowed_rejections_are_the_exact_binomial_bound(spark):
    rate, error = 0.02, 0.01
    sizes = [1, 100, 228, 229, 1000, 5000]
    rows = spark.createDataFrame([(n,) for n in sizes], "n long").select("n", quality._allowed(F.col("n"), rate, error).alias("j"))
    for n, found in rows.collect():
        total, j = 0.0, 0
        while (total := total + math.comb(n, j) * rate ** j * (1 - rate) ** (n - j)) <= error:
            j += 1
        assert found == j


def test_rules_reject_junk_and_spare_the_good(spark):
    good = F.struct(*(F.lit(x).cast("long").alias(n) for n, x in (
        ("n_words", 100), ("word_chars", 500), ("n_symbols", 0), ("n_lines", 9), ("n_dup_lines", 0), ("n_repeat_words", 0))))
    rows = spark.range(5000).select(F.lit("en").alias("stratum"), good.alias("measures"))
    few = spark.range(20).select(F.lit(None).cast("string").alias("stratum"), good.alias("measures"))
    cutoffs = quality.fit_cutoffs(rows.union(few))
    junk = good.withField("n_symbols", F.lit(90).cast("long"))
    judged = quality.judge(rows.limit(1).union(rows.limit(1).withColumn("measures", junk)).union(few.limit(1).withColumn("measures", junk)), cutoffs)
    assert sorted((r["stratum"] or "", r["measures"]["n_symbols"], r["kept"]) for r in judged.collect()) == [
        ("", 90, True), ("en", 0, True), ("en", 90, False)]


def test_personal_data_formats(spark):
    # made-up addresses and numbers
    texts = [None, "", "é a.b@c.example.org, 10.0.0.1 300.1.1.1", "call +1 (555) 010-0199 or 4111 1111 1111 1111", "x" * 50_000 + "@",
             "1 " * 20_000, "a@b.c_d@e.f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs).select("doc_id", personal_data.describe(F.col("base")).alias("b"))
    assert dict(found.collect()) == {0: "", 1: "", 2: "email:2:19,ip:21:29", 3: "phone:5:22,card:26:45", 4: "", 5: "",
                                     6: "email:0:5,email:5:11"}


def test_spans_beyond_the_fixed_formats(spark):
    # made-up addresses, numbers and keys throughout
    draw = random.Random(3)

    def digits(n):
        return "".join(draw.choices("0123456789", k=n))

    def key():
        return "".join(draw.choices("0123456789abcdef", k=40))

    texts = [f"mail u{i}.{digits(2)}@mail{i % 9}.example.org or +1 ({digits(3)}) 555-{digits(4)} on 2021-0{i % 9 + 1}-1{i % 10}, "
             f"order {digits(16)}, paid {digits(2)} {digits(3)} {digits(3)}, from 10.{i % 256}.0.{i % 99} not 10.{300 + i}.0.1, token = \"{key()}\"" for i in range(400)]
    asked = {1000: ("call 1 (555) 555-0142 now", ["number:5:21"]), 1001: ("joe.77 (at) mail3 (dot) example (dot) org", ["address:0:41"]),
             1002: (f"it was {key()} there", ["secret:7:47"]), 1003: ("on 2021-03-14 we sold 12 500 300 of 1234567", []),
             1004: ("see part-number-catalogue-19-for-everything here", []), 1005: (None, [])}
    docs = spark.createDataFrame([*enumerate(texts), *((i, text) for i, (text, _) in asked.items())], "doc_id long, text string")
    found = personal_data.find_personal_data(docs.withColumn("spans", F.lit("clash"))).select("doc_id", personal_data.describe(F.col("spans")).alias("s"))
    spans = {r["doc_id"]: r["s"].split(",") if r["s"] else [] for r in found.collect()}
    assert {i: spans[i] for i in asked} == {i: want for i, (_, want) in asked.items()}
    kinds = Counter(x.split(":")[0] for i in range(400) for x in spans[i])
    assert kinds["email"] == kinds["ip"] == kinds["phone"] == 400 and kinds["secret"] > 380 and kinds["number"] + kinds["address"] < 8


def test_trees_become_the_same_decisions(spark):
    texts = [f"write to user{i}@mail.example.org or key={i * 7919:08d}x" for i in range(400)]  # made-up rows
    scanned = personal_data.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).cache()
    accepted = personal_data.fit_selection(scanned)
    kinds = scanned.select(F.explode("proposals").alias("x")).select("x.kind", accepted(F.col("x.features")).alias("yes")).distinct()
    assert dict(kinds.collect()) == {4: True, 5: False}


def test_lists_apply_as_of_the_fetch_day(spark):
    day = datetime.date
    entries = spark.createDataFrame([
        ("bad.example", "spam", True, day(2020, 1, 1)), ("bad.example", "spam", False, day(2020, 2, 1)),
        ("bad.example", "spam", True, day(2020, 3, 1)), ("sub.bad.example", "ads", True, day(2020, 1, 15)),
        (None, "ads", True, day(2020, 1, 1))], "host string, list string, listed boolean, day date")
    url = "https://user@Sub.Bad.Example.:8080/x?y"
    captures = spark.createDataFrame([
        (1, url, day(2019, 12, 31)), (2, url, day(2020, 1, 1)), (3, url, day(2020, 1, 31)), (4, url, day(2020, 2, 1)),
        (5, url, day(2020, 3, 1)), (6, "http://notbad.example", day(2020, 1, 1)), (7, None, day(2020, 1, 1)), (8, url, None)],
        "page_id long, url string, fetched date").withColumn("host", F.lit(0))
    found = {r["page_id"]: r["lists"] for r in filter_urls(captures, entries).collect()}
    assert found == {1: [], 2: ["spam"], 3: ["ads", "spam"], 4: ["ads"], 5: ["ads", "spam"], 6: [], 7: [], 8: []}
