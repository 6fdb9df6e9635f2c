"""Related articles: the most similar topic mixtures by cosine.

Candidate pairs come from sorted random-hyperplane signatures (Charikar,
2002): every mixture gets a bit signature from random hyperplanes; for each
of several random bit orders all rows are ranked by their permuted signature
(a distributed range sort, not a one-task window) and cut into blocks of
consecutive ranks. Rows are compared with the rows of their own and the next
block only, so the work per row is fixed and a heap of identical mixtures
is spread over many blocks instead of forming one hot group. Each row carries
its unit-length mixture into the blocks, where all pairs are scored at once
and only a row's best neighbours are kept: the best of all orders are among the
best of each, so no other pair is ever stored or shuffled. Every reported
similarity is the cosine of its pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.mixtures import N_TOPICS, mixture_fault
from newslens.operators.numbering import number_rows

SEED = 7
BITS = 24
ORDERS = 16
BLOCK = 64
NEIGHBOURS = 5
# Blocks scored by one call; only the first block of each span is sent twice
SPAN = 16


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def _best_neighbours(k: int, dims: int):
    """A function that scores the rows of one span of blocks and keeps each row's k best neighbours.

    Rows meet those of their own and the next block. Of equal neighbours the lowest crt is first.
    """
    def best(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("crt").combine_chunks()
        crt, block = table["crt"].to_numpy(), table["b"].to_numpy()
        units = table["u"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
        found = [(crt[:0], crt[:0], units[:0, 0])]
        for b in np.unique(block[block // SPAN == key[0].as_py()]):
            rows, others = np.flatnonzero(block == b), np.flatnonzero((block == b) | (block == b + 1))
            alike = np.zeros((len(rows), len(others)))
            for i in range(dims):
                alike += units[rows, i][:, None] * units[others, i]
            names, first = np.unique(crt[others], return_index=True)
            alike = np.maximum.reduceat(alike, first, axis=1)
            alike[crt[rows][:, None] == names] = -1.0
            near = np.argsort(-alike, axis=1, kind="stable")[:, :k]
            similarity = np.take_along_axis(alike, near, axis=1)
            real = similarity >= 0
            found.append((np.repeat(crt[rows], real.sum(axis=1)), names[near[real]], similarity[real]))
        return pa.table(dict(zip(("a", "c", "similarity"), map(np.concatenate, zip(*found)))))

    return best


def similar_articles(mixtures: DataFrame, k: int = NEIGHBOURS, bits: int = BITS,
                     orders: int = ORDERS, block: int = BLOCK, seed: int = SEED,
                     dims: int = N_TOPICS) -> DataFrame:
    """(crt, rank, neighbour, similarity) for the k most similar mixtures."""
    rng = np.random.default_rng(seed)
    planes = rng.standard_normal((bits, dims))
    perms = [rng.permutation(bits) for _ in range(orders)]

    valid = mixtures.where(mixture_fault(F.col("mixture")).isNull())
    norm = F.sqrt(_dot(F.col("mixture"), F.col("mixture")))
    # the planes and bit orders are constant arrays, so the per-row work is two
    # small loops instead of one expression per plane and bit
    plane_rows = F.array(*[F.array(*[F.lit(float(v)) for v in plane]) for plane in planes])
    order_rows = F.array(*[F.array(*[F.lit(int(b)) for b in perm]) for perm in perms])
    signed = valid.select(
        "crt", F.transform("mixture", lambda x: x / norm).alias("u"),
        F.transform(plane_rows, lambda plane: F.when(_dot(F.col("mixture"), plane) >= 0, 1)
                    .otherwise(0)).alias("bits"))
    # key of one order: its bits read as a binary number, first bit highest
    keys = F.transform(order_rows, lambda perm: F.aggregate(
        perm, F.lit(0).cast("long"), lambda acc, b: acc * 2 + F.col("bits")[b].cast("long")))
    keyed = signed.select("crt", "u", F.posexplode(keys).alias("order", "key"))
    ranked = number_rows(keyed, [F.col("order"), F.col("key"), F.col("crt")], "r")
    blocks = ranked.where(F.col("crt").isNotNull()).select(
        F.col("crt").cast("long"), "u", F.floor(F.col("r") / F.lit(block)).alias("b"))
    span = F.floor(F.col("b") / SPAN)
    spans = F.when(F.col("b") % SPAN == 0, F.array(span, span - 1)).otherwise(F.array(span))
    scored = (blocks.withColumn("span", F.explode(spans)).groupBy("span")
              .applyInArrow(_best_neighbours(k, dims), "a long, c long, similarity double")
              .repartition("a").groupBy("a", "c").agg(F.max("similarity").alias("similarity")))
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), F.asc("c"))
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("a").alias("crt"), F.col("rank").cast("int").alias("rank"),
                    F.col("c").alias("neighbour"), "similarity"))
