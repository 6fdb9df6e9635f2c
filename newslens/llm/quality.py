"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule compares one measure of a document with a cutoff for the document's stratum.
Cutoffs come from labelled documents: of n good ones in a stratum, a rule may pass over
the j most extreme values, where j is the largest number for which the exact binomial
bound still proves, at the corrected confidence, that at most the allowed share of all
good documents lies beyond the j-th. A stratum with too few labels has no cutoffs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OTHER_SPACES = "\t\n\x0b\f\r"
_SYMBOL = "[#*$%&|<>]"
_WORD = r"[^\x20\x09-\x0D]"

#: Strata up to which the cutoffs are broadcast; beyond that they are joined by shuffle.
_BROADCAST_STRATA = 100_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words in those 3-word windows that occur twice or more in ``words``."""
    def by_hash(hashes: Column) -> Column:
        # a window's place fills the low bits of its hash, so sorting plain integers groups equal windows
        places = F.pow(F.lit(2), F.ceil(F.log2(F.size(hashes) + 1))).cast("long")

        def covered(ordered: Column) -> Column:
            def alike(x: Column, i: Column) -> Column:
                apart = x.bitwiseXOR(F.get(ordered, i))
                return (apart >= 0) & (apart < places)

            repeated = F.filter(ordered, lambda x, i: F.coalesce(alike(x, i - 1), F.lit(False))
                                | F.coalesce(alike(x, i + 1), F.lit(False)))
            starts = F.sort_array(F.transform(repeated, lambda x: F.pmod(x, places)))
            return F.aggregate(
                starts, F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).cast("long").alias("last")),
                lambda s, at: F.struct((s["words"] + F.least(F.lit(3), at - s["last"])).alias("words"), at.alias("last")),
                lambda s: s["words"])

        placed = F.transform(hashes, lambda h, i: h - F.pmod(h, places) + i)
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long"))
                .otherwise(_let(F.sort_array(placed), covered)))

    def windows(each: Column) -> Column:
        return F.transform(F.slice(each, 1, F.size(each) - 2),
                           lambda h, i: F.xxhash64(h, F.get(each, i + 1), F.get(each, i + 2)))

    return (F.when(F.size(words) < 4, F.lit(0).cast("long"))
            .otherwise(_let(F.transform(words, lambda x: F.xxhash64(x)), lambda each: _let(windows(each), by_hash))))


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; all 0 for null.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (words in 3-word windows found twice or more).
    """
    text = F.coalesce(text, F.lit(""))
    spaced = text
    for space in _OTHER_SPACES:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    words = F.array_remove(F.split(spaced, " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORD))
    counts = _let(words, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
                                            _repeated_words(w).alias("repeated")))
    line_counts = _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    return _let(F.struct(counts.alias("words"), line_counts.alias("lines")), lambda c: F.struct(
        c["words"]["n"].cast("long").alias("n_words"),
        c["words"]["chars"].cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        c["lines"]["n"].cast("long").alias("n_lines"),
        (c["lines"]["n"] - c["lines"]["distinct"]).cast("long").alias("n_dup_lines"),
        c["words"]["repeated"].cast("long").alias("n_repeat_words")))


def fails_base(m: Column) -> Column:
    """Under 50 words, or more than half of them in repeated windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _rules(m: Column) -> dict[str, Column]:
    """Measures in whole steps, the higher the worse."""
    def per_thousand(part: Column, whole: Column) -> Column:
        return F.floor(1000 * part / F.greatest(whole, F.lit(1))).cast("long")

    word_length = F.floor(100 * m["word_chars"] / F.greatest(m["n_words"], F.lit(1))).cast("long")
    return {"long_words": word_length, "short_words": -word_length,
            "symbols": per_thousand(m["n_symbols"], m["n_words"]),
            "repeated_lines": per_thousand(m["n_dup_lines"], m["n_lines"]),
            "repeated_words": per_thousand(m["n_repeat_words"], m["n_words"])}


def _allowed(n: Column, rate: float, error: float) -> Column:
    """The largest j with P(Binomial(n, rate) < j) <= error, as exact terms are added up."""
    odds = math.log(rate / (1 - rate))
    terms = F.sequence(F.lit(0).cast("long"), F.ceil(n * rate))
    start = F.struct((n * math.log1p(-rate)).alias("log_term"), F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("j"))

    def add(s: Column, k: Column) -> Column:
        total = s["sum"] + F.exp(s["log_term"])
        return F.struct(
            (s["log_term"] + F.log((F.greatest(n - k, F.lit(1e-300))) / (k + 1)) + odds).alias("log_term"),
            total.alias("sum"), F.when(total <= error, k + 1).otherwise(s["j"]).alias("j"))

    return F.aggregate(terms, start, add, lambda s: s["j"])


def fit_cutoffs(good: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per ``stratum`` with a struct ``cutoffs``: the highest value each rule keeps.

    ``good`` holds ``stratum`` and ``measures`` of documents labelled good. With
    probability ``1 - error`` over all strata and rules together, the rules reject at
    most ``max_false_rejection`` of the good documents of every stratum.
    """
    rules = _rules(F.col("measures"))
    counts = (good.select("stratum", F.explode(F.create_map(
        *(x for name, value in rules.items() for x in (F.lit(name), value)))).alias("rule", "value"))
        .groupBy("stratum", "rule", "value").agg(F.count(F.lit(1)).alias("n")))
    # sorted counts of distinct values: bounded by the steps of the measures
    values = (counts.groupBy("stratum", "rule").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("value", F.col("n").alias("docs"))), False).alias("values")))
    tests = values.select("stratum").distinct().count() * len(rules)
    allowed = _allowed(F.col("n"), max_false_rejection / len(rules), error / max(tests, 1))
    jth = F.aggregate(
        "values", F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("long").alias("cutoff")),
        lambda s, v: F.struct((s["seen"] + v["docs"]).alias("seen"),
                              F.coalesce(s["cutoff"], F.when(s["seen"] + v["docs"] >= F.col("j"), v["value"])).alias("cutoff")),
        lambda s: s["cutoff"])
    found = values.withColumn("j", allowed).withColumn("cutoff", F.when(F.col("j") > 0, jth))
    return found.groupBy("stratum").agg(F.struct(*(
        F.max(F.when(F.col("rule") == name, F.col("cutoff"))).alias(name) for name in rules)).alias("cutoffs"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` (with ``stratum`` and ``measures``) plus ``base_failed`` and ``kept``."""
    cutoffs = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    if cutoffs.count() <= _BROADCAST_STRATA:
        cutoffs = F.broadcast(cutoffs)
    joined = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    over = F.lit(False)
    for name, value in _rules(F.col("measures")).items():
        over = over | F.coalesce(value > F.col("_cutoffs")[name], F.lit(False))
    failed = fails_base(F.col("measures"))
    return joined.withColumn("base_failed", failed).withColumn("kept", ~failed & ~over).drop("_stratum", "_cutoffs")


def good_documents(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``measured`` that pass the base rules and are labelled good.

    A document labelled more than once counts as good if every label says so.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1").select("doc_id")
    return measured.filter(~fails_base(F.col("measures"))).join(good, "doc_id", "left_semi")
