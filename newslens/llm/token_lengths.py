"""How many tokens a corpus has, and what any context limit would keep of it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.encoding import encoder, read_definition
from newslens.llm.staging import Staged
from newslens.operators.parallel import spread

#: Lengths per group of the two-step running sums.
_GROUP = 4096


def encoded_lengths(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``n_tokens`` of every row's whole text; 0 where it is null or empty."""
    definition = read_definition(tokenizer_path)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition)
        for batch in batches:
            found = [len(own.encode(x.as_py())) // own.width for x in batch[0]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["n_tokens"])

    return spread(docs.select(F.col(text).alias("text"))).mapInArrow(measure, "n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, read as a context limit L.

    * ``docs``: documents of exactly L tokens;
    * ``docs_longer`` and ``tokens_longer``: documents above L, and their tokens;
    * ``tokens_truncated``: tokens left when every document is cut at L;
    * ``quantile``: share of documents with at most L tokens, so the p-quantile is the
      least L whose ``quantile`` reaches p.

    A limit between two rows cuts the documents that the lower row calls longer:
    ``tokens_truncated`` there plus ``docs_longer`` for each token above it. An empty
    table has no rows.
    """
    # both steps read the counts, so the texts are encoded once
    exact = (Staged(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("docs")), "lengths").read()
             .withColumn("group", F.floor(F.col("n_tokens") / _GROUP)))
    tokens = F.col("docs") * F.col("n_tokens")
    groups = exact.groupBy("group").agg(F.sum("docs").alias("d"), F.sum(tokens).alias("t"))
    # one row per 4,096 possible lengths
    above = Window.orderBy(F.desc("group"))
    before, everything = above.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    groups = groups.select(
        "group", F.coalesce(F.sum("d").over(before), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("tokens_above"),
        F.sum("d").over(everything).alias("all_docs"), F.sum("t").over(everything).alias("all_tokens"))
    within = (Window.partitionBy("group").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))

    def longer(start: str, value: Column) -> Column:
        return F.col(start) + F.coalesce(F.sum(value).over(within), F.lit(0))

    return (exact.join(groups, "group")
            .withColumn("docs_longer", longer("docs_above", F.col("docs")))
            .withColumn("tokens_longer", longer("tokens_above", tokens))
            .select("n_tokens", "docs", "docs_longer", "tokens_longer",
                    (F.col("all_tokens") - F.col("tokens_longer")
                     + F.col("docs_longer") * F.col("n_tokens")).alias("tokens_truncated"),
                    ((F.col("all_docs") - F.col("docs_longer")) / F.col("all_docs")).alias("quantile")))
