"""Repeatable Bernoulli sampling and small slices of articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 100
_TWO_POW_63 = float(2 ** 63)


def unit_hash(seed: int, *cols: Column) -> Column:
    """A pseudo-random number in [0, 1) fixed by ``seed`` and the columns."""
    h = F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return h.cast("double") / F.lit(_TWO_POW_63)


def sample_articles(df: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED,
                    key: tuple[str, ...] = ("crt",)) -> DataFrame:
    """Keep each row with probability ``fraction``, rows unchanged.

    The draw is a hash of the seed and the row key, so it is the same on any
    cluster size, file split or recomputation after an executor is lost, and
    it needs no shuffle: a plain filter that runs next to the scan.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(unit_hash(seed, *[F.col(k) for k in key]) < F.lit(fraction))


def limit_articles(df: DataFrame, n: int = 10, order: str = "crt") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` value (a top-k, not a full sort)."""
    return df.orderBy(F.col(order).asc_nulls_last()).limit(n)
