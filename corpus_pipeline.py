"""From raw documents to a mixed, deduplicated corpus in token files.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before it kept, and the folder holding the tables; ``run`` writes every step's
result as Parquet in the shared folder, and the next step reads it from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm import decontaminate, mixing, quality, token_files
from newslens.llm.near_duplicates import near_duplicate_groups
from newslens.llm.staging import Staged
from newslens.session import fresh_path
from newslens.sources.tables import read_table


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns that a stage does not use in one struct, so that no name clashes with its own."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *rest).alias("_set_aside"))


def _restored(found: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """``found`` with exactly the columns of ``docs`` again."""
    return found.select(*(F.col(c) if c in used else F.col(f"_set_aside.`{c}`") for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs calibrated on ``labels``."""
    used = "doc_id", "text", "lang"
    measured = Staged(_set_aside(docs, *used).withColumns({"stratum": F.col("lang"), "measures": quality.text_measures(F.col("text"))}),
                      "measured").read()
    good = quality.good_documents(measured.select("doc_id", "stratum", "measures"), read_table(spark, folder, "labels"))
    return _restored(quality.judge(measured, quality.fit_cutoffs(good)).filter("kept"), docs, *used)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of every near-duplicate group.

    Rows are told apart by a key of their own, as they may share an id or have none.
    """
    used = "doc_id", "text"
    numbered = Staged(_set_aside(docs, *used).withColumn("row_key", F.monotonically_increasing_id()), "numbered").read()
    groups = near_duplicate_groups(numbered, doc_id="row_key").select(F.col("doc_id").alias("row_key"), "group_id")
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("least")
    first = groups.join(numbered.select("row_key", "doc_id"), "row_key").groupBy("group_id").agg(least).select("least.row_key")
    return _restored(numbered.join(first, "row_key", "left_semi"), docs, *used)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without benchmark passages; documents that are mostly such passages go."""
    used = "text", "n_chars"
    found = decontaminate.find_contamination(_set_aside(docs, *used), read_table(spark, folder, "benchmark"))
    return _restored(decontaminate.remove_contamination(found).withColumn("n_chars", F.length("text").cast("long")), docs, *used)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a 5 : 2 : 1 mix of their sources takes them."""
    used = "doc_id", "text", "source"
    return _restored(mixing.take_mix(mixing.mix_sources(_set_aside(docs, *used))), docs, *used)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix, and where each of its documents starts in them."""
    path = fresh_path(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmarks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = Staged(stage(spark, docs, folder), name.replace(" ", "-")).read()
    return docs
