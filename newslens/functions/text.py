"""Text cleaning and tokenising as Spark SQL expressions."""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentence punctuation that normalisation deletes.
SENTENCE_PUNCTUATION = ",.!?"
# A token is a maximal run of letters, with their accents, and underscores.
TOKEN_PATTERN = r"[\p{L}\p{M}_]+"
MIN_TOKEN_CHARS = 2
MAX_TOKEN_CHARS = 15


def clean_content(content: Column) -> Column:
    """Single-line, comma-free content: newline to space, commas deleted."""
    return F.translate(content, "\n,", " ")


def normalize_text(content: Column) -> Column:
    """Delete ``, . ! ?`` and lower-case; deleting joins words (act.Next → actnext)."""
    for mark in SENTENCE_PUNCTUATION:
        content = F.replace(content, F.lit(mark), F.lit(""))
    return F.lower(content)


@functools.lru_cache(maxsize=1)
def accent_map() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    Built from the Unicode database by rule: for every character with a
    canonical decomposition, drop the combining marks of its full
    decomposition; when one character remains, map to it.
    """
    sources, targets = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        decomposition = unicodedata.decomposition(ch)
        if not decomposition or decomposition.startswith("<"):
            continue
        base = "".join(c for c in unicodedata.normalize("NFD", ch)
                       if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            sources.append(ch)
            targets.append(base)
    return "".join(sources), "".join(targets)


def strip_accents(text: Column) -> Column:
    """Remove accents: precomposed letters map to their base, combining marks are dropped.

    All of them, also those that take up space, so that a vowel sign does not split a word.
    """
    sources, targets = accent_map()
    return F.regexp_replace(F.translate(text, sources, targets), r"\p{M}", "")


def tokenize_normalized(text: Column) -> Column:
    """Tokens of normalised text: accents removed, runs of letters/underscores,
    2 to 15 characters, not starting with '_'. Null text gives null."""
    # a character and its base letter are both letters or both none, so accents
    # can go after splitting, from the few tokens that have any
    runs = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    plain = F.transform(runs, lambda t: F.when(F.length(t) == F.octet_length(t), t).otherwise(strip_accents(t)))
    return F.filter(plain, lambda t: (F.length(t) >= MIN_TOKEN_CHARS)
                    & (F.length(t) <= MAX_TOKEN_CHARS) & ~t.startswith("_"))


def tokenize(content: Column) -> Column:
    """Tokens of raw content: normalise, then tokenise."""
    return tokenize_normalized(normalize_text(content))


def drop_words(tokens: Column, words: list[str]) -> Column:
    """Tokens not in ``words``, order and repeats kept. Null stays null.

    ``words`` is a bounded lookup list. Catalyst turns the membership test
    into a hash-set lookup (``InSet``), so the cost per token does not grow
    with the list.
    """
    if not words:
        return tokens
    stop = sorted(set(words))
    return F.filter(tokens, lambda t: ~t.isin(stop))


def word_count(content: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.size(F.regexp_extract_all(content, F.lit(r"(?U)\S+"), 0))


def located_matches(text: Column, pattern: str) -> Column:
    """array<struct<start, name>>: every match of ``pattern`` with its 1-based start.

    A second pattern, anchored at the end of the previous match, captures the text
    before each match together with the match, so one fold over (gap, name) pairs
    yields the starts in a single pass.
    """
    stepped = r"(?s)\G(.*?)(" + pattern + ")"
    gaps = F.regexp_extract_all(text, F.lit(stepped), 1)
    names = F.regexp_extract_all(text, F.lit(stepped), 2)
    init = F.struct(F.lit(0).alias("pos"), F.array().cast("array<struct<start:int,name:string>>").alias("out"))

    def step(acc, z):
        end = acc["pos"] + F.length(z["gap"])
        return F.struct((end + F.length(z["name"])).alias("pos"),
                        F.array_append(acc["out"], F.struct((end + 1).alias("start"), z["name"].alias("name"))).alias("out"))

    pairs = F.arrays_zip(gaps.alias("gap"), names.alias("name"))
    return F.aggregate(pairs, init, step, lambda acc: acc["out"])
