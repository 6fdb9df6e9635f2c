"""64-bit hashes of the words of Arrow text columns, white-space separated ones by default.

The hash of a word is a polynomial over its bytes. Running sums of all terms give the
hashes of all words at once, with no Python object per word. A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at a time.
_PIECE = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _terms() -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    letters[65:91] += np.uint64(32)
    return mix(letters + np.uint64(1))


_TERMS = _terms()
#: Which bytes are part of a word, where white space separates words.
NOT_SPACE = np.array([b not in b" \t\n\x0b\f\r" for b in range(256)])
#: The same where words are runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        factors = np.full(max(n, _PIECE + (1 << 16)), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def _hash_piece(data: np.ndarray, rows: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in ``data``; none crosses an offset in ``rows``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = rows[(rows > 0) & (rows < len(data))]
    cut = cut[inside[cut] & inside[cut + 1]]
    begins[cut] = ends[cut] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_TERMS[data] * _power(_BASE, len(data)), out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])


def hashed_words(texts: pa.Array, group: int = _PIECE,
                 in_word: np.ndarray = NOT_SPACE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Groups of rows of about ``group`` bytes: first row, end row, the hashes of all
    their words in order, and the offset of each row's first word, with the end last.
    A null text has no words."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + group, "right")) - 1)
        starts, hashes, at = [], [], int(offsets[row])
        while at < offsets[end]:
            stop = min(at + max(_PIECE, group), int(offsets[end]))
            while stop < offsets[end] and in_word[data[stop]]:
                stop += 1
            found, values = _hash_piece(data[at:stop], offsets[row:end + 1] - at, in_word)
            starts.append(found + at)
            hashes.append(values)
            at = stop
        joined = np.concatenate(starts) if starts else np.zeros(0, dtype=np.int64)
        yield (row, end, np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64),
               np.searchsorted(joined, offsets[row:end + 1]))
        row = end
