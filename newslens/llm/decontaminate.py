"""Benchmark decontamination with a generalised suffix automaton.

Test items are normalised to words and join one automaton, which never runs across the
end of an item. Documents stream through it: after each word it holds the length of the
longest run of words that ends there and occurs in some item. Where that length reaches
the window, the words of the run are hit. Words and word pairs that no item has cannot
be part of a window, so only stretches of known pairs are streamed.

Items are dealt into automata of bounded size; documents pass through each in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words of test items per automaton: about 300 bytes each in every Python worker.
AUTOMATON_WORDS = 500_000

#: Separators become spaces and A-Z lower case; every other byte is part of a word.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))

_FOUND = [T.StructField("n_words", T.LongType()),
          T.StructField("hits", T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
          T.StructField("items", T.ArrayType(T.StringType()))]


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.encode().translate(_NORMAL).split() if text else []


class ItemAutomaton:
    """A suffix automaton over the word ids of many items, for windows of ``window`` words.

    An item of fewer words, but not none, is one window.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window, self.words = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Items by the state that their windows reach, keyed by state and window length.
        self.owners: dict[tuple[int, int], set[str]] = {}
        coded = [(item, [self.words.setdefault(w, len(self.words)) for w in words]) for item, words in items if words]
        for _, ids in coded:
            last = 0
            for word in ids:
                last = self._extend(last, word)
        self.shorter = sorted({len(ids) for _, ids in coded if len(ids) < window}, reverse=True)
        for item, ids in coded:
            size, state, matched = min(window, len(ids)), 0, 0
            for word in ids:
                state, matched = self._step(state, matched, word)
                if matched >= size:
                    self.owners.setdefault((self._suffix(state, size), size), set()).add(item)
        self.least = min([window, *self.shorter])
        pairs = {a * len(self.words) + b for _, ids in coded for a, b in zip(ids, ids[1:])}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, known, word)
        state = self._add({}, self.length[last] + 1, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            after = self.next[last][word]
            whole = self.length[after] == self.length[last] + 1
            self.link[state] = after if whole else self._split(last, after, word)
        return state

    def _add(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, state: int, word: int) -> int:
        """Give the strings of ``state`` that end a path through ``last`` a state of their own."""
        copy = self._add(dict(self.next[state]), self.length[last] + 1, self.link[state])
        self.link[state] = copy
        while last != -1 and self.next[last].get(word) == state:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        after = self.next[state].get(word)
        return (0, 0) if after is None else (after, matched + 1)

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def stretches(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of words that could hold a window: all pairs in them occur in items."""
        if self.least == 1:
            good = ids >= 0
        else:
            code = ids[:-1] * len(self.words) + ids[1:]
            code[(ids[:-1] < 0) | (ids[1:] < 0)] = -1
            at = np.searchsorted(self.pairs, code)
            good = self.pairs[np.minimum(at, len(self.pairs) - 1)] == code if len(self.pairs) else code > code
        edges = np.diff(np.concatenate([[0], good.astype(np.int8), [0]]))
        more = int(self.least > 1)
        for first, end in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
            if end - first + more >= self.least:
                yield int(first), int(end) + more

    def matches(self, ids: np.ndarray, first: int, end: int) -> Iterator[tuple[int, int, set[str]]]:
        """Each run of hit words that ends at a word of the range, with the items of its last window."""
        state = matched = 0
        for at in range(first, end):
            state, matched = self._step(state, matched, int(ids[at]))
            if matched >= self.window:
                yield at + 1 - matched, at + 1, self.owners[self._suffix(state, self.window), self.window]
            for size in self.shorter:
                if size <= matched and (owner := self.owners.get((self._suffix(state, size), size))):
                    yield at + 1 - size, at + 1, owner


def _scan(automaton: ItemAutomaton, words: list[list[bytes]]) -> Iterator[tuple[list[tuple[int, int]], list[str]]]:
    """Merged hit ranges and item ids of each document."""
    get, starts, flat = automaton.words.get, [], []
    for own in words:
        starts.append(len(flat))
        flat += [get(w, -1) for w in own]
        flat.append(-1)
    ids = np.array(flat, dtype=np.int64)
    hits: list[list[tuple[int, int]]] = [[] for _ in words]
    items: list[set[str]] = [set() for _ in words]
    for first, end in automaton.stretches(ids) if len(ids) > 1 else ():
        doc = int(np.searchsorted(starts, first, "right")) - 1
        for a, b, owners in automaton.matches(ids, first, end):
            hits[doc].append((a - starts[doc], b - starts[doc]))
            items[doc] |= owners
    return zip(map(merge_ranges, hits), map(sorted, items))


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def _automata(items: DataFrame, item_id: str, text: str, window: int) -> list[ItemAutomaton]:
    """The items dealt into automata, read to the driver one item at a time."""
    found, group, held = [], [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        if row[0] is None or not (words := normal_words(row[1])):
            continue
        group.append((row[0], words))
        held += len(words)
        if held >= AUTOMATON_WORDS:
            found.append(ItemAutomaton(group, window))
            group, held = [], 0
    return [*found, ItemAutomaton(group, window)] if group or not found else found


def _chunks(texts: list[str | None], size: int = 1 << 20) -> Iterator[list[str | None]]:
    chunk, held = [], 0
    for text in texts:
        chunk.append(text)
        held += len(text or "")
        if held >= size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (ranges of hit words, end exclusive) and ``items``.

    ``items`` lists, as sorted strings, the ids of test items with a window in the text.
    Null and empty texts have no words, items with a null id or no words are left out,
    and equal items are all named. Columns of ``docs`` with the result's names are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("n_words", "hits", "items")]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept))
    schema = T.StructType([*docs.schema.fields, *_FOUND])
    for turn, automaton in enumerate(_automata(items, item_id, item_text, window)):
        shared = spark.sparkContext.broadcast(automaton)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, first=turn == 0) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, hits, named = [], [], []
                for chunk in _chunks(batch[text].to_pylist()):
                    words = [normal_words(x) for x in chunk]
                    counts += map(len, words)
                    for ranges, owners in _scan(shared.value, words):
                        hits.append(ranges)
                        named.append(owners)
                if not first:
                    hits = [merge_ranges([(x["first"], x["end"]) for x in a] + b)
                            for a, b in zip(batch["hits"].to_pylist(), hits)]
                    named = [sorted({*a, *b}) for a, b in zip(batch["items"].to_pylist(), named)]
                spans = pa.array([[{"first": a, "end": b} for a, b in x] for x in hits],
                                 pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in kept), pa.array(counts, pa.int64()), spans, pa.array(named, pa.list_(pa.string()))],
                    names=[*kept, "n_words", "hits", "items"])

        docs = docs.mapInArrow(scan, schema)
    return docs


def remove_contamination(found: DataFrame, max_coverage: float = 0.5, text: str = "text") -> DataFrame:
    """Cut the hit ranges out of the texts of ``find_contamination``'s result.

    A document of whose words more than ``max_coverage`` are hit is dropped; texts
    without a hit are unchanged.
    """
    columns = [c for c in found.columns if c not in ("n_words", "hits", "items")]
    covered = F.aggregate("hits", F.lit(0), lambda s, x: s + x["end"] - x["first"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut_words(x, [(h["first"], h["end"]) for h in hits]) if hits else x
                     for x, hits in zip(batch[text].to_pylist(), batch["hits"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == text else batch[c] for c in columns], names=columns)

    return (found.filter(covered <= max_coverage * F.col("n_words")).select(*columns, "hits")
            .mapInArrow(cut, found.select(*columns).schema))


def cut_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``ranges`` and what stands between and after them."""
    data = text.encode()
    inside = np.frombuffer(b" " + data.translate(_NORMAL) + b" ", dtype=np.uint8) != 32
    starts = [*np.flatnonzero(inside[1:] & ~inside[:-1]), len(data)]
    kept, at = [], 0
    for first, end in ranges:
        kept.append(data[at:starts[first]])
        at = starts[end]
    return b"".join([*kept, data[at:]]).decode()
