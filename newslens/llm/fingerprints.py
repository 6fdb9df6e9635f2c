"""Document fingerprints by a homomorphic multiset hash of paragraphs.

Every paragraph (line) hashes to a wide vector of 16-bit numbers, and a document's
fingerprint is the sum of its paragraphs' vectors modulo 2**16. So the order of paragraphs
does not matter, and a fingerprint follows an edit by adding the vectors of new paragraphs
and subtracting those of deleted ones, without the rest of the text.

The first numbers of a vector are a strong hash of the whole paragraph: they make
fingerprints of different multisets differ. The others count the paragraph's 5-word
shingles with random signs, so that the product of two fingerprints estimates how much
their documents share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.llm.near_duplicates import shingles
from newslens.llm.word_hashes import hashed_words

#: Numbers of a fingerprint that tell paragraphs apart, and those that measure likeness.
STRONG, SKETCH = 32, 224
WIDTH = STRONG + SKETCH


def _add_sketches(sums: np.ndarray, paragraphs: pa.Array, owner: np.ndarray) -> None:
    """Count the shingles of each paragraph into its owner's row of ``sums``."""
    for first, end, words, offsets in hashed_words(paragraphs):
        hashes, counts = shingles(words, offsets)
        slots = np.repeat(owner[first:end], counts) * SKETCH + (hashes % np.uint64(SKETCH)).astype(np.int64)
        low, signs = int(owner[first]) * SKETCH, np.where(hashes >> np.uint64(63), -1.0, 1.0)
        found = np.bincount(slots - low, signs, (int(owner[end - 1]) + 1) * SKETCH - low).astype(np.int64)
        sums[owner[first]:owner[end - 1] + 1, STRONG:] += found.reshape(-1, SKETCH).astype(np.uint16)


def multiset_hashes(texts: pa.Array) -> np.ndarray:
    """One row of ``WIDTH`` numbers per text. A null text is an empty one."""
    sums = np.zeros((len(texts), WIDTH), dtype=np.uint16)
    if not len(texts):
        return sums
    parts = pc.split_pattern(texts.fill_null("").cast(pa.large_string()), "\n")
    paragraphs, offsets = parts.flatten(), np.asarray(parts.offsets)
    starts = offsets[:-1] - offsets[0]
    digests = b"".join(hashlib.blake2b(x.as_buffer(), digest_size=2 * STRONG).digest() for x in paragraphs)
    sums[:, :STRONG] = np.add.reduceat(np.frombuffer(digests, dtype="<u2").reshape(-1, STRONG), starts, axis=0, dtype=np.uint16)
    _add_sketches(sums, paragraphs, np.repeat(np.arange(len(texts)), np.diff(offsets)))
    return sums


def _overlap(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The ``likeness`` of each row of ``x`` and the same row of ``y``."""
    left, right = (v[:, STRONG:].astype(np.int16).astype(float) for v in (x, y))
    both = np.maximum((left * left).sum(axis=1) + (right * right).sum(axis=1), 1)
    return np.where((x == y).all(axis=1), 1.0, np.clip(2 * (left * right).sum(axis=1) / both, 0, 1))


def _pack(sums: np.ndarray) -> pa.Array:
    """Fingerprints as binary values."""
    return pa.array([row.tobytes() for row in sums.astype("<u2")], pa.binary())


def _unpack(fingerprints: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(fingerprints.to_pylist()), dtype="<u2").reshape(-1, WIDTH)


@F.arrow_udf(T.BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of a text; null counts as empty."""
    return _pack(multiset_hashes(texts))


@F.arrow_udf(T.BinaryType())
def edited_fingerprint(fingerprints: pa.Array, deleted: pa.Array, inserted: pa.Array) -> pa.Array:
    """The fingerprint after an edit, from the lines it deletes and those it inserts (null: none)."""
    sums = _unpack(fingerprints)
    for lines, add in ((deleted, False), (inserted, True)):
        change = np.where(np.asarray(lines.is_valid())[:, None], multiset_hashes(lines), np.uint16(0))
        sums = sums + change if add else sums - change
    return _pack(sums)


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The estimated share of 5-word shingles that two documents have in common, 0 to 1.

    Twice the shared ones over those of both; the error is about 0.07. Equal fingerprints
    give 1. Documents without words are like no other.
    """
    return pa.array(_overlap(_unpack(a), _unpack(b)))


@F.arrow_udf(T.StructType([T.StructField("fingerprint", T.BinaryType()), T.StructField("likeness", T.DoubleType())]))
def compared_fingerprint(texts: pa.Array, others: pa.Array) -> pa.Array:
    """The fingerprint of a text, and its likeness to another one, such as that of an earlier version."""
    sums = multiset_hashes(texts)
    return pa.StructArray.from_arrays([_pack(sums), pa.array(_overlap(sums, _unpack(others)))], names=["fingerprint", "likeness"])
