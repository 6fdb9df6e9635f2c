"""Near-duplicate documents by DartMinHash signatures.

A document is the bag of its 5-word shingles. Every unit of a shingle's weight (its
number of occurrences) owns a region at which hashed darts arrive at random ranks; the
darts depend on the shingle alone, so equal regions of two documents hold equal darts.
A document keeps the earliest dart of each signature coordinate: two signatures agree
in a coordinate with probability equal to the weighted Jaccard similarity. Only ranks
up to a bound that fills the signature are thrown, so a long document costs one hash per
shingle and a fixed number of darts.

Copies are reduced to one row before signatures are banded. In each band bucket every
document is paired with one other only: the bucket's most central document, the one whose
own buckets are the fullest. A text of which many have been made agrees with them in more
bands than they do with each other, so it is found wherever its variants meet. The exact
similarity of each pair then decides, and linked documents form groups. A bucket that still
holds several groups is dealt out by one more band, again and again, until none does: every
step parts documents that only share some passages, and the work stays linear in the bucket.
All steps are taken in one pass, by a key for each number of bands.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.components import components, united
from newslens.llm.staging import Staged, short_lived_shuffles, small_batches
from newslens.llm.word_hashes import hashed_words, mix

SHINGLE = 5
#: At a similarity of 0.8 a pair misses all bands with probability 0.0001.
BANDS, BAND_ROWS = 24, 5

#: Bytes of text signed at a time; the darts of more would take much of a worker's memory.
SIGNED_BYTES = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's 5-word shingles and the number per document.

    A document of fewer words is one shingle, of no words none.
    """
    sizes = np.diff(offsets)
    padded = np.concatenate([words, np.zeros(SHINGLE, dtype=np.uint64)])
    at = np.arange(len(words))
    left = np.repeat(offsets[1:], sizes) - at
    total = np.zeros(len(words), dtype=np.uint64)
    for i in range(SHINGLE):
        total = mix(total * _STEP + np.where(left > i, padded[i:i + len(words)], np.uint64(0)) + np.uint64(1))
    first = at == np.repeat(offsets[:-1], sizes)
    return total[(left >= SHINGLE) | first], np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)


def _uniform(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53


def _regions(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One key per unit of weight: the n-th occurrence of a shingle has its own."""
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    at = np.arange(len(hashes))
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(hashes + nth.astype(np.uint64) * _STEP), docs


def signatures(hashes: np.ndarray, counts: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """One row of ``size`` values per document; documents without shingles get zeros."""
    found = np.zeros((len(counts), size), dtype=np.uint64)
    keys, docs = _regions(hashes, np.repeat(np.arange(len(counts)), counts))
    enough = size * (math.log(size) + 2)
    open_docs = counts > 0
    while open_docs.any():
        bound = np.where(open_docs, enough / np.maximum(counts, 1), -1.0)[docs]
        dart, rank, doc, limit, thrown = keys, np.zeros(len(keys)), docs, bound, []
        while len(dart):
            dart = mix(dart + _STEP)
            rank = rank - np.log(_uniform(dart))
            near = rank <= limit
            dart, rank, doc, limit = dart[near], rank[near], doc[near], limit[near]
            thrown.append((dart, rank, doc))
        dart, rank, doc = (np.concatenate(x) for x in zip(*thrown))
        slot = doc * size + (mix(dart) % np.uint64(size)).astype(np.int64)
        order = np.lexsort((rank, slot))
        slot, dart = slot[order], dart[order]
        first = np.ones(len(slot), dtype=bool)
        first[1:] = slot[1:] != slot[:-1]
        found.reshape(-1)[slot[first]] = dart[first]
        filled = np.bincount(slot[first] // size, minlength=len(counts))
        open_docs &= filled < size
        enough *= 2
    return found


def _bands(signature: np.ndarray) -> np.ndarray:
    """One hash per band, different for equal values in different bands."""
    bands = signature.reshape(len(signature), BANDS, BAND_ROWS)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_ROWS):
        total = mix(total * _STEP + bands[:, :, i])
    return total.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, words, offsets in hashed_words(batch["text"], SIGNED_BYTES):
            hashes, counts = shingles(words, offsets)
            some = np.flatnonzero(counts)
            if not len(some):
                continue
            bands = _bands(signatures(hashes, counts)[some])
            texts = batch["text"].take(pa.array(some + row))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(some + row)),
                 pa.array([hashlib.blake2b(x.as_buffer(), digest_size=16).digest() for x in texts], pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.reshape(-1))],
                names=["id", "digest", "bands"])


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over total occurrences of two bags of shingle hashes."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / max(len(a) + len(b) - shared, 1)


def _all_shingles(texts: pa.Array) -> list[np.ndarray]:
    found: list[np.ndarray] = []
    for _, _, words, offsets in hashed_words(texts):
        hashes, counts = shingles(words, offsets)
        found += np.split(hashes, np.cumsum(counts)[:-1])
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            alike = [weighted_jaccard(x, y) for x, y in zip(_all_shingles(part["text_a"]), _all_shingles(part["text_b"]))]
            yield pa.RecordBatch.from_arrays([part["a"], part["b"], pa.array(alike, pa.float64())],
                                             names=["a", "b", "similarity"])


def _shared(rows: DataFrame) -> DataFrame:
    """The rows whose ``key`` other rows have too, with their number."""
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return rows.join(sizes, "key")


def _meetings(distinct: DataFrame) -> DataFrame:
    """(id, at, key, weight): the buckets where a document meets others, by band, and how central it is."""
    shared = Staged(_shared(distinct.select("id", F.posexplode("bands").alias("at", "key"))), "shared-bands").read()
    weights = shared.groupBy("id").agg(F.sum(F.log("size")).alias("weight"))
    return shared.join(weights, "id").select("id", "at", "key", "weight")


def _candidates(rows: DataFrame) -> DataFrame:
    """Pairs of each document with the most central one of every bucket."""
    central = rows.groupBy("key").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("other"))
    return (rows.join(central, "key").filter("id <> other")
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def _divided(rows: DataFrame, groups: DataFrame, distinct: DataFrame) -> DataFrame:
    """The rows of buckets that hold several groups, dealt out by one more band at a time until none does."""
    def mixed(grouped: DataFrame) -> DataFrame:
        return grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low <> high").select("key")

    grouped = rows.join(groups, F.col("id") == F.col("node"), "left").select("id", "at", "key", "weight", F.coalesce("component", "id").alias("group"))
    found = grouped.join(mixed(grouped), "key").join(distinct.select("id", "bands"), "id")
    # the bands from the bucket's own on, in a circle
    circle = found.select("id", "at", "weight", "group", F.slice(F.concat("bands", "bands"), F.col("at") + 1, F.lit(BANDS)).alias("circle"))

    def key(n):
        return F.xxhash64("at", F.slice("circle", F.lit(1), n))

    keys = F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda n: F.struct(key(n).alias("key"), key(n - 1).alias("before")))
    steps = Staged(_shared(circle.select("id", "weight", "group", F.inline(keys))), "divided").read()
    return steps.join(mixed(steps).toDF("before"), "before").select("id", "key", "weight")


def _links(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose exact similarity reaches ``threshold``."""
    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return (with_both.select("a", "b", "text_a", "text_b")
            .mapInArrow(_compare, "a bigint, b bigint, similarity double").filter(F.col("similarity") >= threshold))


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row per distinct document id: ``doc_id``, ``group_id`` and ``n_links``.

    ``group_id`` is the least id among documents joined by links: equal texts, or a
    weighted Jaccard similarity of 5-word shingles of at least ``threshold``, ignoring
    the case of A-Z. ``n_links`` counts a document's links between different texts found.
    Texts without words are alone. Rows with a null id are left out, and ids are
    expected to be unique: rows that share an id are one document.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null")
    with short_lived_shuffles(spark), small_batches(spark):
        signed = Staged(texts.mapInArrow(_sign, "id bigint, digest binary, bands array<bigint>"), "signatures")
        distinct = Staged(signed.read().groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands")),
                          "distinct-texts")
        rows = Staged(_meetings(distinct.read()), "meetings").read()
        pairs = Staged(_candidates(rows), "candidates").read()
        links = Staged(_links(pairs, texts, threshold), "links").read()
        groups = components(links)
        finer = Staged(_candidates(_divided(rows, groups, distinct.read())).join(pairs, ["a", "b"], "left_anti"), "candidates").read()
        more = Staged(_links(finer, texts, threshold), "links").read()
        links, groups = links.union(more), united(groups, more)
        degree = (links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node")
                  .agg(F.count(F.lit(1)).alias("links")))
        first = distinct.read().select("digest", F.col("id").alias("first"))
        member = (signed.read().select("id", "digest").join(first, "digest")
                  .join(groups, F.col("first") == F.col("node"), "left").drop("node")
                  .join(degree, F.col("first") == F.col("node"), "left")
                  .select("id", F.coalesce("component", "first").alias("group_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
                  .groupBy("id").agg(F.min("group_id").alias("group_id"), F.max("n_links").alias("n_links")))
        return (texts.select(F.col("id").alias("doc_id")).distinct().join(member, F.col("doc_id") == F.col("id"), "left")
                .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"),
                        F.coalesce("n_links", F.lit(0)).alias("n_links")))
