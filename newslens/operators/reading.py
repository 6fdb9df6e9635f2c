"""The articles that represent each topic best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.operators.articles import dedupe_articles
from newslens.operators.tokens import collect_words, prepare_tokens
from newslens.session import ensure_checkpoint_dir

BEST = 10


def topic_reading_list(articles: DataFrame, stop_words: DataFrame, catalog: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` articles of each catalog topic by BM25 over the topic's weighted terms.

    Copies of an article count once, as the one with the lowest crt. Each text is tokenised
    once and reduced to the catalog's terms in it, which is all that is kept and shuffled.
    Terms are summed in the topic's order, so equal texts have equal scores; ties go to the lower crt.
    """
    ensure_checkpoint_dir(articles.sparkSession)
    terms = catalog.select("topic_id", F.posexplode(F.arrays_zip(F.col("terms").alias("term"), F.col("weights").alias("weight")))
                           .alias("place", "t")).select("topic_id", "place", "t.*")
    wanted = collect_words(terms, "term", lower=False)
    held = F.filter("tokens", lambda t: t.isin(wanted))
    counts = F.transform(F.array_distinct("held"), lambda t: F.struct(t.alias("term"), (F.size("held") - F.size(F.array_remove("held", t))).alias("f")))
    docs = (prepare_tokens(dedupe_articles(articles), stop_words).filter("n_tokens > 0")
            .select("crt", "n_tokens", held.alias("held")).select("crt", "n_tokens", counts.alias("counts")).checkpoint())
    n_docs, mean_length = docs.agg(F.count(F.lit(1)), F.avg("n_tokens")).first()
    found = docs.select("crt", "n_tokens", F.explode("counts").alias("c")).select("crt", "n_tokens", "c.*")
    # one row for each term of the catalog
    rarity = found.groupBy("term").agg(F.count(F.lit(1)).alias("d")).select(
        "term", F.log(1 + (n_docs - F.col("d") + 0.5) / (F.col("d") + 0.5)).alias("rarity"))
    often = 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("n_tokens") / F.lit(mean_length))
    parts = found.join(terms.join(rarity, "term"), "term").groupBy("topic_id", "crt").agg(
        F.array_sort(F.collect_list(F.struct("place", (F.col("weight") * F.col("rarity") * often).alias("part")))).alias("parts"))
    scored = parts.select("topic_id", "crt", F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["part"]).alias("score"))
    order = Window.partitionBy("topic_id").orderBy(F.desc("score"), "crt")
    top = scored.filter("score > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return articles.select("crt", "title").join(top, "crt").select("topic_id", "rank", "crt", "title", "score")
