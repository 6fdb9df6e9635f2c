"""Names that the gazetteer does not list yet, read off their capital letters.

A name word starts with a capital and has a small letter; ``O'Daly`` and ``Jean-Luc`` are
one word each. Two or three name words in a row, a single space apart, are a candidate
name unless some of it belongs to a name that the gazetteer knows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import located_matches
from newslens.operators.entities import Gazetteer

MIN_WORDS, MAX_WORDS = 2, 3

_LETTER = r"[\p{L}\p{M}]"
_NOT_SMALL = r"[\p{L}\p{M}&&[^\p{Ll}]]"
# an apostrophe or hyphen inside a word stands between a letter and a capital
_JOINT = rf"(?<={_LETTER})['-](?=\p{{Lu}})"
# possessive repeats: a word is taken whole or not at all, and long texts need no backtracking
_WORD = (rf"(?<![\p{{L}}\p{{M}}\p{{N}}])(?<!{_LETTER}['-])(?=\p{{Lu}})"
         rf"(?={_NOT_SMALL}*+(?:{_JOINT}{_NOT_SMALL}++)*+\p{{Ll}})"
         rf"{_LETTER}++(?:{_JOINT}{_LETTER}++)*+(?!\p{{N}})")
NAME_SEQUENCE = rf"{_WORD}(?: {_WORD})*+"


def candidate_mentions(content: Column, gazetteer: Gazetteer) -> Column:
    """array<struct<start, name>>: the candidate names of a text; null for null."""
    sequences = F.filter(located_matches(content, NAME_SEQUENCE),
                         lambda s: F.size(F.split(s["name"], " ")).between(MIN_WORDS, MAX_WORDS))
    known = located_matches(content, gazetteer.pattern)

    def free(both: Column) -> Column:
        return F.filter(both["sequences"], lambda s: ~F.exists(
            both["known"], lambda m: (m["start"] < s["start"] + F.length(s["name"])) & (s["start"] < m["start"] + F.length(m["name"]))))

    # a one-element array names the two lists, so each is found once per text
    return F.transform(F.array(F.struct(sequences.alias("sequences"), known.alias("known"))), free)[0]


def candidate_names(articles: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Each candidate name with the articles that hold it and the places where it stands."""
    names = articles.select(F.transform(candidate_mentions(F.col("content"), gazetteer), lambda m: m["name"]).alias("names"))
    # the first place of a name in an article counts the article
    places = F.transform("names", lambda n, i: F.struct(n.alias("name"), (F.array_position("names", n) == i + 1).cast("bigint").alias("first")))
    return (names.select(F.explode(places).alias("p")).groupBy(F.col("p.name").alias("name"))
            .agg(F.sum("p.first").alias("articles"), F.count(F.lit(1)).alias("mentions")))
