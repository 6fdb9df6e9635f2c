"""Token tables: normalised text, tokens, stop-word removal, corpus sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions import text as T
from newslens.session import ensure_checkpoint_dir

# Lookup lists inlined into expressions (stop words) must stay small.
MAX_INLINE_WORDS = 100_000


def collect_words(words: DataFrame, column: str = "word", lower: bool = True,
                  limit: int = MAX_INLINE_WORDS) -> list[str]:
    """The distinct values of a lookup column, checked against ``limit``."""
    col = F.lower(F.col(column)) if lower else F.col(column)
    values = (words.select(col.alias("w")).where(F.col("w").isNotNull()).distinct()
              .limit(limit + 1).collect())
    if len(values) > limit:
        raise ValueError(f"lookup list holds more than {limit} words")
    return sorted(r.w for r in values)


def normalize_articles(articles: DataFrame) -> DataFrame:
    return articles.select("crt", T.normalize_text(F.col("content")).alias("text"))


def tokenize_articles(articles: DataFrame) -> DataFrame:
    return articles.select("crt", T.tokenize(F.col("content")).alias("tokens"))


def remove_stopwords(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    stop = collect_words(stop_words)
    return articles.select("crt", T.drop_words(T.tokenize(F.col("content")), stop)
                           .alias("tokens"))


def prepare_tokens(articles: DataFrame, stop_words: DataFrame,
                   materialize: bool = False) -> DataFrame:
    """Topic-model tokens per article with content: normalise, tokenise, drop
    stop words. With ``materialize`` the table is written once to the shared
    folder (an eager checkpoint) and read back by the passes of vocabulary
    building, model fitting and scoring: it survives the loss of executors
    and holds no executor memory once the job is done."""
    stop = collect_words(stop_words)
    tokens = (articles.where(F.col("content").isNotNull())
              .select("crt", T.drop_words(T.tokenize(F.col("content")), stop).alias("tokens"))
              .withColumn("n_tokens", F.size("tokens")))
    if materialize:
        ensure_checkpoint_dir(tokens.sparkSession)
        tokens = tokens.checkpoint(eager=True)
    return tokens


def approx_distinct_terms(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct tokens and the exact token total.

    Only the fixed-size sketches are shuffled, not the terms.
    """
    return (tokenize_articles(articles).select(F.explode_outer("tokens").alias("t"))
            .agg(F.approx_count_distinct("t", rsd).cast("double").alias("distinct_terms"),
                 F.count("t").alias("n_tokens")))


def approx_article_length_quantiles(articles: DataFrame,
                                    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate word-count quantiles (relative rank error 1/accuracy)."""
    words = articles.where(F.col("content").isNotNull()).select(
        T.word_count(F.col("content")).cast("bigint").alias("words"))
    est = words.agg(F.percentile_approx("words", list(quantiles), accuracy).alias("v"))
    return (est.select(F.explode(F.arrays_zip(
                F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"),
                F.col("v").alias("words_at"))).alias("z"))
            .where(F.col("z.words_at").isNotNull())
            .select(F.col("z.q").alias("q"), F.col("z.words_at").alias("words_at")))
