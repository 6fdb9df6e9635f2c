"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are contexts of some words that pass a divergence test against the
context one word shorter. A word's probability comes from the longest suffix of the
text before it that is a state; a state's distribution is smoothed towards its parent's,
down to smoothed word frequencies at the root.

All strings of words that occur ``MIN_COUNT`` times are in the tree with their exact counts,
so the tree grows with the corpus. They are counted by length: a string is only counted where
both strings one word shorter are in the tree, as it cannot be more frequent than they are.
Every string adds a fixed amount
to the score of a text for each time it occurs there. The amounts of the most frequent
strings are broadcast, a bounded number; all others are joined by shuffle. Words and
strings are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.staging import Staged, short_lived_shuffles
from newslens.llm.word_hashes import hashed_words, mix

#: Pseudo-count of a word in the root distribution.
ROOT_COUNT = 0.1
#: Occurrences that a parent's distribution counts for in its child's.
PARENT_COUNT = 20.0
#: Occurrences from which a string is in the tree: fewer are too few for the divergence test.
MIN_COUNT = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0x5851F42D4C957F2D)
#: Tokens that a task counts at a time.
_TOKENS = 500_000
#: Parts of the bitmap that are built separately, and the bits that it has at most.
_BLOCKS, _MOST_BITS = 64, 1 << 30
#: Parts in which the amounts of rare strings are looked up, one after the other, to hold less on disk.
_TURNS = 2


class _Strings:
    """The tokens of some documents, and the strings of one to ``longest`` tokens ending at each.

    A string is its context, which is all but its last token, and its parent, which is all
    but its first. Places where no string of a length ends have a zero.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray, longest: int):
        tokens = np.insert(words, offsets[1:], _END)
        self.starts = offsets[:-1] + np.arange(len(offsets) - 1)
        self.sizes = np.diff(offsets) + 1
        place = np.arange(len(tokens)) - np.repeat(self.starts, self.sizes)
        self.keys, self.contexts = [tokens], [np.zeros(len(tokens), dtype=np.uint64)]
        for depth in range(1, longest):
            self.contexts.append(np.where(place >= depth, np.roll(self.keys[-1], 1), np.uint64(0)))
            self.keys.append(np.where(place >= depth, _key(self.contexts[-1], self.keys[-1]), np.uint64(0)))


def _key(context: np.ndarray, parent: np.ndarray) -> np.ndarray:
    return mix(mix(context + _STEP) * _STEP + parent)


def _count(depth: int, buckets: int, shorter=None):
    """The strings of some tokens with their counts, packed by ranges of their keys.

    ``shorter`` is a broadcast bitmap of the strings one token shorter that are in the tree.
    """
    edges = np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets)

    def packed(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        keys, contexts, parents = (np.concatenate(x) for x in zip(*parts))
        keys, at, n = np.unique(keys, return_index=True, return_counts=True)
        ends = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])

        def pack(values: np.ndarray) -> pa.Array:
            offsets = (ends * values.itemsize).astype(np.int32)
            return pa.Array.from_buffers(pa.binary(), buckets, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])

        batch = pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), pack(contexts[at]), pack(parents[at]),
                                            pack(n.astype(np.int32))], names=["bucket", "context", "parent", "n"])
        return batch.filter(pa.array(np.diff(ends) > 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, _, words, offsets in hashed_words(batch["text"]):
                own = _Strings(words, offsets, depth + 1)
                found = own.keys[depth], own.contexts[depth], own.keys[max(depth - 1, 0)]
                if depth:
                    found = [x[found[0] != 0] for x in found]
                    for place in (1, 2):
                        often = _marked(shorter.value, found[place])
                        found = [x[often] for x in found]
                parts.append(found)
                held += len(found[0])
                if held >= _TOKENS:
                    yield packed(parts)
                    parts, held = [], 0
        if parts:
            yield packed(parts)

    return count


def _total(depth: int, least: int):
    """The summed counts of one bucket's strings, where they reach ``least``."""
    def total(bucket: pa.Table) -> pa.Table:
        context, parent, n = (np.frombuffer(b"".join(bucket[name].to_pylist()), dtype=kind)
                              for name, kind in (("context", np.uint64), ("parent", np.uint64), ("n", np.int32)))
        keys = _key(context, parent) if depth else parent
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        n = np.add.reduceat(n[order], first, dtype=np.int64)
        often = n >= least
        at = order[first[often]]
        return pa.table({"key": keys[first[often]].view(np.int64), "context": context[at].view(np.int64),
                         "parent": parent[at].view(np.int64), "n": n[often]})

    return total


def count_strings(texts: DataFrame, depth: int, least: int, shorter: DataFrame | None = None) -> DataFrame:
    """``key``, ``context``, ``parent`` and ``n`` of the strings of ``depth`` + 1 tokens that occur ``least`` times.

    ``shorter`` has the keys of all strings of ``depth`` tokens that do.
    """
    marks = texts.sparkSession.sparkContext.broadcast(_bitmap(shorter, shorter.count())) if depth else None
    buckets = 8 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (texts.mapInArrow(_count(depth, buckets, marks), "bucket int, context binary, parent binary, n binary")
            .groupBy("bucket").applyInArrow(_total(depth, least), "key bigint, context bigint, parent bigint, n bigint"))


def _states(strings: DataFrame) -> DataFrame:
    """Contexts whose next words diverge from the parent's distribution.

    ``others`` is the log ratio to that distribution of all words that are not listed.
    """
    sums = strings.groupBy("context").agg(
        F.first("total").alias("total"), F.sum("n").alias("n"), F.sum("shorter").alias("shorter"), F.count(F.lit(1)).alias("listed"),
        F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("shorter"))).alias("gain"))
    rest, left = F.greatest(F.col("total") - F.col("n"), F.lit(0)), F.greatest(1 - F.col("shorter"), F.lit(1e-9))
    gain = F.col("gain") + rest * F.log(F.greatest(rest, F.lit(1e-9)) / F.col("total") / left)
    # likelihood-ratio test at about 0.001, by the cube-root approximation of chi-square
    spread = 2 / (9 * F.col("listed"))
    critical = F.col("listed") * F.pow(1 - spread + 3.09 * F.sqrt(spread), 3)
    return sums.filter(2 * gain > critical).select(
        "context", F.log10((rest + PARENT_COUNT * left) / (F.col("total") + PARENT_COUNT) / left).alias("others"))


def _level(strings: DataFrame, shorter: DataFrame) -> tuple[Staged, Staged]:
    """The states among the contexts of ``strings``, and the strings with their probability ``p``
    and the log ratio ``more`` by which they differ from unlisted words.

    ``shorter`` has ``key``, ``n`` and ``p`` of the strings one token shorter.
    """
    staged = Staged(strings.join(shorter.select(F.col("key").alias("parent"), F.col("p").alias("shorter")), "parent")
                    .join(shorter.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
                    .select("key", "context", "n", "shorter", "total"), "strings")
    states = Staged(_states(staged.read()), "states")
    own = (F.col("n") + PARENT_COUNT * F.col("shorter")) / (F.col("total") + PARENT_COUNT)
    known = F.col("others").isNotNull()
    level = Staged(staged.read().join(states.read(), "context", "left").select(
        "key", "n", F.when(known, own).otherwise(F.col("shorter")).alias("p"),
        F.when(known, F.log10(own / F.col("shorter")) - F.col("others")).otherwise(0.0).alias("more")), "level")
    staged.discard()
    return states, level


def _places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bits of each key within its block of the bitmap."""
    return keys % np.uint64(bits), (keys >> np.uint64(29)) % np.uint64(bits)


def _bitmap(keys: DataFrame, count: int) -> np.ndarray:
    """A row of bits for each block of keys; both bits of every key in ``keys`` are set."""
    bits = min(1 << max(20, (16 * count).bit_length()), _MOST_BITS) // _BLOCKS

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(bits, dtype=bool)
        for batch in batches:
            for places in _places(batch["key"].to_numpy().view(np.uint64), bits):
                found[places] = True
        yield pa.RecordBatch.from_arrays([batch["block"][:1], pa.array([np.packbits(found).tobytes()], pa.binary())], names=["block", "bits"])

    whole = np.zeros((_BLOCKS, bits // 8), dtype=np.uint8)
    marked = keys.select("key", F.shiftrightunsigned("key", 58).cast("int").alias("block")).groupBy("block")
    for row in marked.applyInArrow(mark, "block int, bits binary").toLocalIterator():
        whole[row["block"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return whole


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not among those that the bitmap was made of."""
    block = (keys >> np.uint64(58)).astype(np.int64)
    found = np.ones(len(keys), dtype=bool)
    for places in _places(keys, 8 * bitmap.shape[1]):
        found &= (bitmap[block, (places >> np.uint64(3)).astype(np.int64)] >> (np.uint64(7) - places % np.uint64(8)).astype(np.uint8)) & 1 == 1
    return found


def _amounts(strings: DataFrame, states: DataFrame | None) -> Staged:
    """What each occurrence of a string adds: as a string, and as the context of the token after it."""
    if states:
        strings = strings.join(states, F.col("key") == F.col("context"), "left").withColumn("more", F.col("more") + F.coalesce("others", F.lit(0.0)))
    return Staged(strings.select("key", "n", "root", F.col("more").alias("ratio")).filter("root > 0 or ratio <> 0"), "amounts")


def _score(tree, unseen: float, longest: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, amounts, bitmap = tree.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, end, words, offsets in hashed_words(batch["text"]):
                own = _Strings(words, offsets, longest)
                # strings of all lengths by the token that they end at
                wanted = np.stack(own.keys, axis=1).reshape(-1)
                at = np.flatnonzero(wanted)
                at = at[_marked(bitmap, wanted[at])]
                place = np.minimum(np.searchsorted(keys, wanted[at]), len(keys) - 1)
                frequent = keys[place] == wanted[at]
                left, at, place = at[~frequent], at[frequent], place[frequent]
                known = np.zeros(len(wanted), dtype=bool)
                known[at] = True
                root, ratio = np.zeros((2, len(wanted)))
                root[at], ratio[at] = (x[place] for x in amounts)
                root, ratio = (np.add.reduceat(x, longest * own.starts) for x in (root, ratio))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(end - first)), batch["doc_id"].slice(first, end - first), batch["held_out"].slice(first, end - first),
                     pa.array(own.sizes.astype(np.int64)), pa.array(np.add.reduceat(known[::longest], own.starts, dtype=np.int64)),
                     pa.array(root + unseen * own.sizes), pa.array(ratio),
                     pa.ListArray.from_arrays(np.searchsorted(left, longest * np.append(own.starts, len(known) // longest)).astype(np.int32), wanted[left].view(np.int64))],
                    names=["row", "doc_id", "held_out", "n_tokens", "n_known", "root", "ratio", "rare"])
                row += end - first

    return score


def score_documents(docs: DataFrame, held_out: str, min_share: float = 2e-6, doc_id: str = "doc_id",
                    text: str = "text", max_context: int = 3) -> DataFrame:
    """One row per row of ``docs``: id, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.

    The tree learns from the rows where the boolean column ``held_out`` is false (null
    counts as false). A text is its words, ignoring the case of A-Z, and an end, so a null
    or empty text has one token. ``n_known`` counts tokens met in training, ``base_score``
    is the log10 probability under smoothed word frequencies, ``score`` the tree's. With
    nothing to learn from, every word is unknown. Contexts have at most ``max_context`` words. Strings whose share of all training
    tokens reaches ``min_share`` are broadcast; it changes the speed, not the scores.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).alias("text"))
    training = rows.filter(~F.col("held_out")).select("text")
    with short_lived_shuffles(spark):
        counted = Staged(count_strings(training, 0, 1).select("key", "n"), "word-counts")
        words = counted.read()
        tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
        floor = float(tokens + ROOT_COUNT * (distinct + 1))
        none = F.lit(0.0)
        level, strings = counted, words.select("key", "n", F.log10((F.col("n") + ROOT_COUNT) / ROOT_COUNT).alias("root"), none.alias("more"))
        shorter, amounts = words.filter(F.col("n") >= MIN_COUNT).withColumn("p", (F.col("n") + ROOT_COUNT) / floor), []
        for depth in range(1, max_context + 1):
            states, longer = _level(count_strings(training, depth, MIN_COUNT, shorter), shorter)
            amounts.append(_amounts(strings, states.read()).read())
            states.discard()
            level.discard()
            level, shorter = longer, longer.read()
            strings = shorter.select("key", "n", none.alias("root"), "more")
        amounts = reduce(DataFrame.union, amounts, _amounts(strings, None).read())
        level.discard()
        # at most 1 / min_share rows for each length
        frequent = amounts.filter(F.col("n") >= min_share * tokens).select("key", "root", "ratio").toPandas()
        rare = amounts.filter(F.col("n") < min_share * tokens).select("key", F.col("root").alias("rare_root"), F.col("ratio").alias("rare_ratio"))
        keys = np.append(frequent["key"].to_numpy(dtype=np.int64).view(np.uint64), np.uint64(0))
        order = np.argsort(keys)
        added = [np.append(frequent[name].to_numpy(dtype=float), 0.0)[order] for name in ("root", "ratio")]
        shared = spark.sparkContext.broadcast((keys[order], added, _bitmap(amounts, amounts.count())))
        unseen = float(np.log10(ROOT_COUNT / floor))
        scored = Staged(rows.mapInArrow(_score(shared, unseen, max_context + 1), "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                        "root double, ratio double, rare array<bigint>"), "scored").read()
        asked, sums = scored.select(F.col("row").alias("of"), F.explode("rare").alias("key")), []
        for turn in range(_TURNS):
            now = F.pmod("key", F.lit(_TURNS)) == turn
            sums.append(Staged(asked.filter(now).join(rare.filter(now), "key").groupBy("of").agg(
                F.sum("rare_root").alias("rare_root"), F.sum("rare_ratio").alias("rare_ratio"),
                F.count_if(F.col("rare_root") > 0).alias("rare_known")), "rare-sums").read())
    more = reduce(DataFrame.union, sums).groupBy("of").agg(*(F.sum(name).alias(name) for name in ("rare_root", "rare_ratio", "rare_known")))
    base = F.col("root") + F.coalesce("rare_root", F.lit(0.0))
    return scored.join(more, F.col("row") == F.col("of"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("ratio") + F.coalesce("rare_ratio", F.lit(0.0))).alias("score"))
