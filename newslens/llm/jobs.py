"""Runnable corpus jobs: each takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the job's result DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm import mixing, quality, token_files, token_lengths
from newslens.llm.decontaminate import find_contamination
from newslens.llm.language_id import fit_languages, identify_languages
from newslens.llm.lexical_search import rank_documents
from newslens.llm.near_duplicates import near_duplicate_groups
from newslens.llm.personal_data import KINDS, describe, find_personal_data
from newslens.llm.staging import Staged
from newslens.llm.suffix_tree import score_documents
from newslens.llm.whitening import fit_whitening, identity_error, whiten
from newslens.session import fresh_path
from newslens.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _byte_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit keeps of the documents."""
    lengths = token_lengths.encoded_lengths(read_table(spark, folder, "documents"), _byte_bpe())
    return token_lengths.length_histogram(lengths)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files; where each one starts, its length and checksum."""
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, _byte_bpe())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a 5 : 2 : 1 mix of the sources takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the calibrated quality rules keep, with the measures behind it."""
    measured = Staged(read_table(spark, folder, "documents").select(
        "doc_id", F.col("lang").alias("stratum"), quality.text_measures(F.col("text")).alias("measures")), "measures").read()
    cutoffs = quality.fit_cutoffs(quality.good_documents(measured, read_table(spark, folder, "labels")))
    return quality.judge(measured, cutoffs).select(
        "doc_id", *(f"measures.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold 10-word windows of benchmark items, and of which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda s, x: s + x["end"] - x["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a suffix tree finds each document; a tenth of them is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (_fold(10) == 0).alias("held_out"))
    return score_documents(docs, "held_out")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.coalesce(_fold(4) == 2, F.lit(False)))
    model = fit_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda x: x["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in range(4)]
    return found.select("doc_id", *(n.cast("long").alias(f"n_{name}") for n, name in zip(counts, KINDS)), F.sha2(describe(F.col("base")), 256).alias("base_sha256"), describe(F.col("spans")).alias("spans"))


def embedding_whitening(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """Each embedding's coordinates along the main components, one row per component.

    Embeddings are taken in fixed point: 1024 steps to a unit, shifted so that none is negative.
    Those that are null or hold null, infinite or undefined entries are left out.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    fixed = read_table(spark, folder, "embeddings").filter(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000).alias("vector"))
    fitted = fit_whitening(fixed, components)
    whitened = Staged(whiten(fixed, fitted).drop("vector"), "whitened").read()
    explained = F.array(*(F.lit(float(x / fitted.total_variance)) for x in fitted.variances))
    return whitened.select("vec_id", F.posexplode("whitened").alias("place", "value"), "deviation").select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", F.col("value").alias("whitened"),
        F.get(explained, "place").alias("explained"), F.lit(identity_error(whitened, len(fitted.variances))).alias("identity_error"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
