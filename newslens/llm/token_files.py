"""Token files: ids ranked by frequency, in one to four bytes each.

A folder of token files holds

* ``blocks``: Parquet, one row per block of consecutive documents, in folders
  numbered by range of document id: ``first`` (ids of the range before the block),
  ``doc_ids``, ``lengths`` (ids per document), ``control`` and ``data``. Each id is
  written as its frequency rank in as few whole bytes as it needs. The byte counts
  stand apart from the data, four to a control byte, so one table lookup per control
  byte tells where every byte goes;
* ``ranks``: the token id of each rank, with its count.

Blocks follow ascending document id (nulls first; rows with equal ids by a hash of
their text). Every id of every text is kept, and an end id closes each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.llm.encoding import encoder, read_definition
from newslens.llm.staging import Staged, short_lived_shuffles

#: A block is closed once it holds this many ids; a longer document has a block to itself.
BLOCK_IDS = 500_000

_BLOCK = "first bigint, doc_ids array<bigint>, lengths array<int>"

_COUNTS = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)])
#: For each control byte, which of its four values' sixteen bytes are stored.
_STORED = (np.arange(4) < _COUNTS[:, :, None]).reshape(256, 16)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = np.zeros(-(-len(ranks) // 4) * 4, dtype="<u4")
    values[:len(ranks)] = ranks
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = extra.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    return control.tobytes(), values.view(np.uint8).reshape(-1, 16)[_STORED[control]].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` values that ``pack_ranks`` stored."""
    stored = _STORED[np.frombuffer(control, dtype=np.uint8)]
    values = np.zeros(stored.shape, dtype=np.uint8)
    values[stored] = np.frombuffer(data, dtype=np.uint8)
    return values.reshape(-1).view("<u4")[:count]


def _encode_blocks(definition: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition)
        end, part = end_id.to_bytes(own.width, "little"), TaskContext.get().partitionId()
        doc_ids, lengths, packed, first, held = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "first": pa.array([first], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int32())),
                "ids": pa.array([b"".join(packed)], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids = own.encode(text.as_py()) + end
                doc_ids.append(doc_id)
                lengths.append(len(ids) // own.width)
                packed.append(ids)
                held += lengths[-1]
                if held >= BLOCK_IDS:
                    yield block()
                    first += held
                    doc_ids, lengths, packed, held = [], [], [], 0
        if doc_ids:
            yield block()

    return encode


def _count_ids(width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch[0]:
                found = np.bincount(np.frombuffer(ids.as_buffer(), dtype=f"<u{width}"))
                if len(found) > len(total):
                    found, total = total, found
                total[:len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(seen, pa.int64()),
                                          "n": pa.array(total[seen], pa.int64())})

    return count


def _rank_blocks(width: int, by_rank: np.ndarray):
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, dtype="<u4")
    ranks[by_rank] = np.arange(len(by_rank))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [pack_ranks(ranks[np.frombuffer(x.as_buffer(), dtype=f"<u{width}")])
                     for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in ("part", "first", "doc_ids", "lengths")),
                 pa.array([c for c, _ in coded], pa.binary()),
                 pa.array([d for _, d in coded], pa.binary())],
                names=["part", "first", "doc_ids", "lengths", "control", "data"])

    return rank


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text of ``docs`` and write token files to ``folder``.

    Null and empty texts hold the end id alone; an empty table gives empty files.
    Repeated rows are written as often as they occur, and other columns are ignored.
    """
    spark, definition = docs.sparkSession, read_definition(tokenizer_path)
    width = encoder(definition).width
    with short_lived_shuffles(spark):
        order = ["doc_id", F.xxhash64("text")]
        rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        staged = Staged(
            rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_encode_blocks(definition, end_id), f"part int, {_BLOCK}, ids binary"),
            "encoded")
        ranked = (staged.read().select("ids").mapInArrow(_count_ids(width), "id bigint, n bigint")
                  .groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id"))
        # one row per token of the vocabulary at most
        counts = ranked.toPandas()
        by_rank = counts["id"].to_numpy(dtype=np.int64)
        counts.insert(0, "rank", np.arange(len(counts)))
        spark.createDataFrame(counts, "rank bigint, id bigint, n bigint").coalesce(1) \
            .write.parquet(f"{folder}/ranks")
        (staged.read().mapInArrow(_rank_blocks(width, by_rank),
                                  f"part int, {_BLOCK}, control binary, data binary")
         .sortWithinPartitions("part", "first").write.partitionBy("part")
         .option("compression", "none").parquet(f"{folder}/blocks"))
        staged.discard()


def _read_blocks(by_rank: np.ndarray):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lengths = batch["lengths"][row].values.to_numpy()
                ends = np.cumsum(lengths, dtype=np.int64)
                ids = by_rank[unpack_ranks(batch["control"][row].as_py(), batch["data"][row].as_py(),
                                           int(ends[-1]))]
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values,
                     pa.array(batch["start"][row].as_py() + ends - lengths, pa.int64()),
                     pa.array(lengths, pa.int64()),
                     pa.Array.from_buffers(pa.binary(), len(lengths),
                                           [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""
    by_rank = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()["id"].to_numpy(dtype="<u4")
    blocks = spark.read.schema(f"{_BLOCK}, control binary, data binary, part int").parquet(f"{folder}/blocks")
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    # one row per range of document ids
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.groupBy("part").agg(F.sum(total).alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (blocks.join(F.broadcast(starts), "part")
            .select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "lengths", "control", "data")
            .mapInArrow(_read_blocks(by_rank), "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
