"""Encoding whole texts with a ``tokenizers`` file, each distinct word once per worker.

A byte-level BPE never merges across a single space between two other characters,
and what stands left of such a space does not depend on what follows it. So a text
is the concatenation of its space-separated words, and a worker looks up the ids of
words it has met. Texts with runs of white space are cut only where the rule holds.
"""

from __future__ import annotations

import json
import re
import struct

_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")

#: Words remembered by a worker, about 200 bytes each; the frequent ones come first.
_REMEMBERED = 250_000

_encoders: dict[str, WordEncoder | TextEncoder] = {}


class _Unsplittable(Exception):
    """A space of this text stands beside other white space."""


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes whole texts with any tokenizer; ids are little-endian, ``width`` bytes each."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        #: Texts that have an id of their own wherever they stand.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def encode(self, text: str | None) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids) if text else b""


class WordEncoder(TextEncoder, dict):
    """A ``TextEncoder`` for byte-level BPE that remembers the ids of words after a space."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.letters = _byte_letters()
        self.model = self.tokenizer.model
        self.ends: dict[str, bytes] = {}

    def _merge(self, piece: str) -> bytes:
        """Ids of one piece of the pattern, straight from the merges."""
        return self.pack([token.id for token in self.model.tokenize(piece)])

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsplittable
        stem = word.rstrip(".,")
        if not (stem.isalpha() and max(stem) < "ɐ"):
            packed = super().encode(" " + word)
        elif len(stem) < len(word):
            # the pattern parts letters from the punctuation after them
            end = word[len(stem):]
            packed = self[stem] + (self.ends.get(end) or self.ends.setdefault(end, self._merge(end)))
        else:
            packed = self._merge((" " + stem).encode().decode("latin-1").translate(self.letters))
        if len(self) < _REMEMBERED and len(word) < 40:
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        if not text or any(token in text for token in self.special):
            return super().encode(text)
        first, *rest = text.split(" ")
        try:
            if not first or first[-1].isspace():
                raise _Unsplittable
            found = b"".join(map(self.__getitem__, rest))
        except _Unsplittable:
            first, *rest = _SAFE_SPACE.split(text)
            found = b"".join(self[x] if x[-1:].strip() else TextEncoder.encode(self, " " + x)
                             for x in rest)
        return TextEncoder.encode(self, first) + found


def encoder(definition: str) -> TextEncoder:
    """This process's encoder for a tokenizer file's content."""
    if definition not in _encoders:
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        by_word = (parts["model"]["type"] == "BPE" and not parts.get("normalizer")
                   and not parts["model"].get("ignore_merges") and not parts["model"].get("dropout")
                   and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                   and not split.get("add_prefix_space"))
        _encoders[definition] = WordEncoder(definition) if by_word else TextEncoder(definition)
    return _encoders[definition]


def read_definition(path: str) -> str:
    """The content of a tokenizer file on the driver; tasks get it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()
