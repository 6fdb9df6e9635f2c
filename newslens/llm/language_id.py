"""Language identification by words first, then by ever shorter character n-grams.

Training counts every word of every labelled text. A word is known where its share of
its language's words reaches ``min_share`` times the number of languages, so at most
``1 / min_share`` words are known in all; they and their n-grams are broadcast. A known
word is scored by its log frequency per language, an unseen one by its longest n-grams
that known words have.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.staging import Staged, short_lived_shuffles

#: Longest n-gram; words are marked at both ends.
LONGEST = 4
UNDETERMINED = "und"

_ALNUM = re.compile(r"[^\W\d_]+")
#: Distinct words counted before they are handed on, and words scored at a time.
_HELD = 300_000


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    words = _ALNUM.findall(text.lower()) if text else []
    return words if "".join(words).isalpha() or not words else [
        w for x in words for w in "".join(c if c.isalpha() else " " for c in x).split()]


def ngrams(word: str, size: int) -> list[str]:
    marked = f" {word} "
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their numbers, by language."""
    seen: dict[str, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, counts in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.string()),
                 pa.array(list(counts.values()), pa.int64())], names=["lang", "word", "n"])

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            seen[lang].update(letter_words(text.as_py()))
            if len(seen[lang]) >= _HELD:
                yield from rows()
                seen.clear()
    yield from rows()


def _log_shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.5) / (totals + 0.5 * (len(counts) + 1))).astype(np.float32)


class LanguageModel(dict):
    """Log frequencies per language: a row of ``scores`` for every known word.

    As a dictionary it maps words to rows. Unseen words get rows as they come, and lose
    them once there are too many.
    """

    def __init__(self, known: pd.DataFrame, totals: dict[str, int]):
        """``known`` has the ``lang``, ``word`` and ``n`` of known words, ``totals`` all words by language."""
        super().__init__()
        self.languages = sorted(totals)
        table = known.pivot_table(index="word", columns="lang", values="n", aggfunc="sum").reindex(columns=self.languages).fillna(0)
        self.known = {word: row for row, word in enumerate(table.index)}
        self.scores = _log_shares(table.to_numpy(), np.array([totals[x] for x in self.languages]))
        self.end = 0
        self.grams = []
        for size in range(1, LONGEST + 1):
            grams = [ngrams(word, size) for word in self.known]
            rows: dict[str, int] = {}
            at = [rows.setdefault(g, len(rows)) for own in grams for g in own]
            counts = np.zeros((len(rows), len(self.languages)))
            np.add.at(counts, at, np.repeat(table.to_numpy() > 0, [len(own) for own in grams], axis=0))
            self.grams.append((rows, _log_shares(counts, counts.sum(axis=0))))

    def __reduce__(self):
        return _restored, (self.__dict__,)

    def _learn(self, words: set[str]) -> None:
        """Rows for unseen words: the mean over the longest n-grams of which any is known."""
        if not len(self) or self.end + len(words) > len(self.scores):
            self.clear()
            self.update(self.known)
            self.end = len(self.known)
            room = np.zeros((max(2 * _HELD, len(words)), len(self.languages)), dtype=np.float32)
            self.scores = np.concatenate([self.scores[:self.end], room])
        unseen = [w for w in words if w not in self]
        first = self.end
        self.update(zip(unseen, range(first, first + len(unseen))))
        self.end += len(unseen)
        self.scores[first:self.end] = 0
        for size in range(LONGEST, 0, -1):
            (rows, scores), longer = self.grams[size - 1], []
            found, owners = [], []
            for word in unseen:
                own = [row for g in ngrams(word, size) if (row := rows.get(g)) is not None]
                if own:
                    found += own
                    owners.append((self[word], len(own)))
                else:
                    longer.append(word)
            if found:
                at, sizes = np.array(owners).T
                sums = np.add.reduceat(scores[found], np.cumsum(sizes) - sizes, axis=0)
                self.scores[at] = sums / sizes[:, None]
            unseen = longer

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text, and its probability among all languages."""
        held: list[list[str]] = []
        size = 0
        for text in texts:
            held.append(letter_words(text))
            size += len(held[-1])
            if size >= _HELD:
                yield from self._predict(held)
                held, size = [], 0
        yield from self._predict(held)

    def _predict(self, texts: list[list[str]]) -> Iterator[tuple[str, float]]:
        self._learn({w for words in texts for w in words})
        for words in texts:
            if not words or not self.languages:
                yield UNDETERMINED, 0.0
                continue
            total = self.scores[list(map(self.__getitem__, words))].sum(axis=0, dtype=np.float64)
            best = int(np.argmax(total))
            yield self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _restored(state: dict) -> LanguageModel:
    model = LanguageModel.__new__(LanguageModel)
    model.__dict__.update(state)
    return model


def fit_languages(labelled: DataFrame, min_share: float = 5e-6, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all rows with a text and a language."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    with short_lived_shuffles(labelled.sparkSession):
        counts = Staged(rows.mapInArrow(_count, "lang string, word string, n bigint").groupBy("lang", "word").agg(
            F.sum("n").alias("n")), "language-words").read()
        # one row per language
        totals = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).toLocalIterator()}
        least = F.lit(None)
        for name, total in totals.items():
            least = F.when(F.col("lang") == name, total * min_share * len(totals)).otherwise(least)
        return LanguageModel(counts.filter(F.col("n") >= least).toPandas(), totals)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``lang_pred`` and ``score`` (0 to 1).

    Texts that are null or have no letter are ``und`` with score 0. Equal scores go to the
    language first in order. Columns of ``docs`` with the result's names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (text, "lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shared.value.predict(x.as_py() for x in batch[text]))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=[*kept, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return docs.select(*kept, text).mapInArrow(predict, f"{fields}, lang_pred string, score double")
