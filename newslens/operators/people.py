"""Who a text names, also those on no list.

A naive Bayes model learns from the gazetteer what its labels look like: the words and the
ending of a name, and the word that articles put before it. It is two small tables of counts,
so a listed name is judged without its own rows by taking them off, with no second fit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.operators.candidates import NAME_SEQUENCE, candidate_mentions, candidate_names
from newslens.operators.entities import PERSON, Gazetteer

#: Added to every count, so that no label is impossible.
SMOOTHING = 0.1

_LED = rf"(?<!\p{{L}})\p{{Ll}}++\P{{L}}{{1,3}}"


def words_before(articles: DataFrame) -> DataFrame:
    """(name, before): the small-letter word that most often stands before each capitalised name."""
    led = F.regexp_extract_all("content", F.lit(f"{_LED}{NAME_SEQUENCE}"), F.lit(0))
    return (articles.select(F.explode(led).alias("led"))
            .groupBy(F.regexp_replace("led", f"^{_LED}", "").alias("name"), F.regexp_extract("led", r"^\p{Ll}+", 0).alias("before"))
            .count().groupBy("name").agg(F.max_by("before", F.struct("count", "before")).alias("before")))


def _traits(name: Column, before: Column) -> Column:
    words = F.split(name, " ")
    last = F.element_at(words, -1)
    traits = {"words": F.size(words).cast("string"), "first": words[0], "last": last, "ending": F.right(last, F.lit(3)), "before": F.coalesce(before, F.lit(""))}
    return F.array(*(F.concat(F.lit(f"{kind} "), value) for kind, value in traits.items()))


def found_people(articles: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """(name, listed, label, probability, articles): the likeliest label of every candidate and listed name.

    ``articles`` counts the articles that hold a candidate, and is null for listed names.
    Names of several labels count for each. A trait that no other listed name has tells
    nothing. Without any labelled name, labels and probabilities are null.
    """
    entries = gazetteer.entries.where(F.col("label").isNotNull())
    totals = {r["label"]: r["count"] for r in entries.groupBy("label").count().orderBy("label").collect()}
    labels = list(totals)

    def per_label(value) -> Column:
        return F.array(*(value(i) for i in range(len(labels)))).cast("array<double>")

    own = entries.groupBy("name").agg(per_label(lambda i: F.count_if(F.col("label") == labels[i])).alias("own"))
    names = (candidate_names(articles, gazetteer).select("name", F.lit(False).alias("listed"), "articles")
             .union(gazetteer.entries.select("name", F.lit(True), F.lit(None).cast("bigint")).distinct()))
    described = (names.join(words_before(articles), "name", "left").join(own, "name", "left")
                 .select("name", "listed", "articles", F.coalesce("own", per_label(lambda i: F.lit(0))).alias("own"),
                         F.explode(_traits(F.col("name"), F.col("before"))).alias("trait")))
    # as many rows as the listed names have traits, and their number is checked
    counts = F.broadcast(described.where("listed").groupBy("trait").agg(per_label(lambda i: F.sum(F.col("own")[i])).alias("seen")))

    def evidence(i: int) -> Column:
        others = reduce(Column.__add__, (F.col("seen")[j] - F.col("own")[j] for j in range(len(labels))))
        share = (F.col("seen")[i] - F.col("own")[i] + SMOOTHING) / (totals[labels[i]] - F.col("own")[i] + 2 * SMOOTHING)
        return F.sum(F.when(others > 0, F.log(share)).otherwise(0.0)) + F.log(totals[labels[i]] - F.first("own")[i] + SMOOTHING)

    ranked = F.array(*(F.struct(evidence(i).alias("score"), F.lit(label).alias("label")) for i, label in enumerate(labels))
                     ) if labels else F.lit(None).cast("array<struct<score:double,label:string>>")
    judged = described.join(counts, "trait", "left").groupBy("name", "listed", "articles").agg(ranked.alias("ranked"))
    best = F.array_max("ranked")
    odds = F.aggregate("ranked", F.lit(0.0), lambda total, x: total + F.exp(x["score"] - F.col("best.score")))
    return judged.withColumn("best", best).select("name", "listed", F.col("best.label").alias("label"), (1 / odds).alias("probability"), "articles")


def people_of_articles(articles: DataFrame, gazetteer: Gazetteer, found: DataFrame) -> DataFrame:
    """(crt, people): the listed persons of each article and its candidates that ``found`` labels as persons.

    Sorted, each once; articles that name nobody are left out. One row for each ``crt``.
    """
    persons = articles.select("crt", F.explode(gazetteer.persons_of(F.col("content"))).alias("name"))
    candidates = articles.select("crt", F.explode(F.array_distinct(F.transform(
        candidate_mentions(F.col("content"), gazetteer), lambda m: m["name"]))).alias("name"))
    unlisted = found.where(~F.col("listed") & (F.col("label") == PERSON)).select("name")
    return (persons.union(candidates.join(unlisted, "name", "left_semi").select("crt", "name"))
            .groupBy("crt").agg(F.array_sort(F.collect_set("name")).alias("people")))
