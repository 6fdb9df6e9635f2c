"""Ranked search by words, for a whole set of queries over a whole corpus.

The words of the queries are dealt to successive owners, rare ones first. Bundles of queries
pass the owners in turn: at each, a bundle meets the owner's postings, adds what they
contribute to its accumulators (a score for each query and document that share a word) and
carries those on. As the most frequent words come last, accumulators stay sparse until the
best documents are selected, right after the last owner.

Documents are dealt into blocks of bounded size, and a bundle passes the owners once for
each block, so no word, query or document is too frequent for one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.staging import Staged, short_lived_shuffles
from newslens.llm.word_hashes import ALPHANUMERIC, hashed_words

#: Documents of a block and, on average, queries of a bundle: a task holds a score for each pair.
BLOCK_DOCS, BUNDLE_QUERIES = 4096, 128
#: The owners' words by the share of all documents that hold them: below the first bound, the next, the rest.
OWNER_SHARES = (0.002, 0.02)
#: Places of the filter that tells tasks which words no query has: 1 MB, whatever the number of queries.
_FILTER = 1 << 23

_CARRIED = ("block bigint, bundle int, ids array<bigint>, sizes array<bigint>, "
            "queries array<int>, docs array<int>, scores array<bigint>")


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per query and distinct word."""
    for batch in batches:
        for first, _, words, offsets in hashed_words(batch["text"], in_word=ALPHANUMERIC):
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) + first
            yield pa.RecordBatch.from_arrays([batch["query"].take(pa.array(owner)), pa.array(words.view(np.int64))], names=["query", "word"])


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def _post(wanted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Postings by block: for each word the places of its documents in the block and its occurrences in them.

    The row without a word lists the ids and the numbers of words of the block's documents.
    """
    def pack(block: int, ids: list, sizes: list, found: list) -> pa.RecordBatch:
        words, docs, counts = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(words, kind="stable")
        words, starts = np.unique(words[order], return_index=True)
        sizes, ids = np.concatenate(sizes), pa.concat_arrays(ids)
        cuts = np.append(0, starts + len(sizes))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(cuts), block)), pa.array([None, *words.view(np.int64)], pa.int64()),
             pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * len(cuts), pa.int32()), ids),
             _lists(np.append(np.arange(len(sizes)), docs[order]).astype(np.int32), cuts),
             _lists(np.append(sizes, counts[order]).astype(np.int32), cuts)], names=["block", "word", "ids", "docs", "counts"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(wanted.value).astype(bool)
        block, held, ids, sizes, found = TaskContext.get().partitionId() << 32, 0, [], [], []
        for batch in batches:
            for first, end, words, offsets in hashed_words(batch["text"], in_word=ALPHANUMERIC):
                for low in range(first, end, BLOCK_DOCS):
                    high = min(low + BLOCK_DOCS, end)
                    if held and held + high - low > BLOCK_DOCS:
                        yield pack(block, ids, sizes, found)
                        block, held, ids, sizes, found = block + 1, 0, [], [], []
                    cuts = offsets[low - first:high - first + 1]
                    own, docs = words[cuts[0]:cuts[-1]], np.repeat(np.arange(held, held + high - low), np.diff(cuts))
                    some = known[(own % np.uint64(_FILTER)).astype(np.int64)]
                    order = np.lexsort((own[some], docs[some]))
                    own, docs = own[some][order], docs[some][order]
                    new = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (docs[1:] != docs[:-1]))[:len(own)])
                    found.append((own[new], docs[new], np.diff(np.append(new, len(own)))))
                    ids.append(batch["id"].slice(low, high - low))
                    sizes.append(np.diff(cuts))
                    held += high - low
        if held:
            yield pack(block, ids, sizes, found)

    return post


def _accumulate(n_docs: int, n_words: int, best: int | None):
    """Add an owner's postings to a bundle; with ``best``, give that many documents of each query instead."""
    def accumulate(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        carried = {name: bundle[name].combine_chunks().flatten().to_numpy() for name in ("ids", "sizes", "queries", "docs", "scores")}
        length = 10 + 90 * carried["sizes"] * n_docs // max(n_words, 1)
        queries = [x.values.to_numpy() for x in postings["queries"]]
        width = 1 + max([carried["queries"].max(initial=-1), *(x.max() for x in queries)])
        scores = np.zeros((width, len(length)), dtype=np.int64)
        scores[carried["queries"], carried["docs"]] = carried["scores"]
        for own, docs, counts, weight in zip(queries, postings["docs"], postings["counts"], postings["weight"].to_pylist()):
            docs, counts = docs.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
            scores[own[:, None], docs] += weight * (1_000_000_000 * counts // (1000 * counts + 8 * length[docs]))
        if best is None:
            at, docs = np.nonzero(scores)
            kept = {"queries": at.astype(np.int32), "docs": docs.astype(np.int32), "scores": scores[at, docs]}
            return pa.table({name: bundle[name] if name not in kept else pa.array([kept[name]]) for name in bundle.column_names})
        found = []
        for query, row in enumerate(scores):
            least = np.partition(row, -best)[-best] if len(row) > best else 0
            docs = np.flatnonzero(row >= max(least, 1))
            docs = docs[np.lexsort((carried["ids"][docs], -row[docs]))][:best]
            found.append((np.full(len(docs), query, dtype=np.int32), carried["ids"][docs], row[docs]))
        query, ids, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 3
        return pa.table({"bundle": pa.array(np.full(len(query), bundle["bundle"][0].as_py()), pa.int32()), "slot": pa.array(query, pa.int32()),
                         "doc_id": pa.array(ids, pa.int64()), "score": pa.array(score, pa.int64())})

    return accumulate


def _share_out(queries: DataFrame) -> tuple[Staged, Staged, int]:
    """The place of each query (``bundle``, ``slot``), the places of each word's queries, and the number of bundles."""
    ids = queries.select("query").distinct()
    bundles = max(-(-ids.count() // BUNDLE_QUERIES), 1)
    places = Staged(ids.withColumn("bundle", F.pmod(F.xxhash64("query"), F.lit(bundles)).cast("int")).withColumn(
        "slot", F.row_number().over(Window.partitionBy("bundle").orderBy("query")) - 1), "queries")
    kind = queries.schema["query"].dataType.simpleString()
    words = queries.mapInArrow(_words, f"query {kind}, word bigint").distinct()
    placed = words.join(places.read().withColumnRenamed("query", "of"), F.col("query").eqNullSafe(F.col("of")))
    return places, Staged(placed.groupBy("word", "bundle").agg(F.collect_list("slot").alias("queries")), "query-words"), bundles


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = 10, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``best`` documents of each query: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Words are runs of letters, digits and non-ASCII characters; the case of A-Z is ignored.
    Each word of a query counts once. Scores are whole numbers, so they do not depend on the
    order of summing; documents with a score of 0 are left out, and equal scores are ranked by id.
    Null texts have no words. Rows of ``queries`` that share an id are one query, and rows of
    ``docs`` without an id are left out; those that share one are ranked each for itself.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text"))
    corpus = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")).filter("id is not null")
    with short_lived_shuffles(spark):
        places, query_words, bundles = _share_out(asked)
        wanted = np.zeros(_FILTER, dtype=bool)
        wanted[query_words.read().select(F.pmod("word", F.lit(_FILTER)).alias("at")).distinct().toPandas()["at"].to_numpy(dtype=np.int64)] = True
        postings = Staged(corpus.mapInArrow(_post(spark.sparkContext.broadcast(np.packbits(wanted))), "block bigint, word bigint, "
                                            "ids array<bigint>, docs array<int>, counts array<int>"), "postings")
        blocks, posted = postings.read().filter("word is null"), postings.read().filter("word is not null")
        n_docs, n_words = blocks.select(F.explode("counts").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = posted.groupBy("word").agg(F.sum(F.size("docs")).alias("held"))
        rare, medium = (share * n_docs for share in OWNER_SHARES)
        owned = (query_words.read().join(held, "word")
                 .withColumn("weight", F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("held") + 1))))
                 .withColumn("owner", F.when(F.col("held") <= rare, 0).when(F.col("held") <= medium, 1).otherwise(2))
                 .filter("weight > 0").select("word", "bundle", "queries", "weight", "owner"))
        dealt = Staged(posted.join(owned, "word").select("block", "bundle", "queries", "docs", "counts", "weight", "owner"), "owned-postings", "owner")
        none = F.array()
        carried = blocks.select(
            "block", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"), "ids", F.col("counts").cast("array<bigint>").alias("sizes"),
            none.cast("array<int>").alias("queries"), none.cast("array<int>").alias("docs"), none.cast("array<bigint>").alias("scores"))
        for owner in range(3):
            last = owner == 2
            carried = carried.groupBy("block", "bundle").cogroup(
                dealt.read().filter(F.col("owner") == owner).groupBy("block", "bundle")).applyInArrow(
                _accumulate(n_docs, n_words, best if last else None), "bundle int, slot int, doc_id bigint, score bigint" if last else _CARRIED)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found = carried.join(places.read(), ["bundle", "slot"]).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
        return found.select(F.col("query").alias(query_id), "rank", "doc_id", "score")
