"""Mixing sources to target weights by words.

Every document gets a hash of its id and text as a random key. Within its source the
documents are taken in key order until the source's budget is spent, after as many
whole epochs as the budget holds. Sums per source and key range find the range in which
a budget ends, and only the documents of that range are sorted, so no task sees a
whole source. What a budget still lacks is closed by the one remaining document
whose size fits best.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.staging import Staged, short_lived_shuffles

WORD = r"[^\x20\x09-\x0D]+"

_KEY_BITS, _RANGE_BITS = 63, 12

#: Rows of the per-source table up to which it is broadcast; beyond that it is joined by shuffle.
_BROADCAST_SOURCES = 100_000


def _size(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key(doc_id: str, text: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id, text).bitwiseAND(F.lit((1 << _KEY_BITS) - 1))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """``target`` for each row of ``sizes`` (``source``, ``source_size``).

    Sources in code point order (null last) take the weights in turn and share the
    total by weight. A target stops at ``max_epochs`` times its source's size, and the
    excess is shared by weight among the others, until no target is above its stop.
    """
    # one row per source in all of these windows
    everything, in_order = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    by_stop = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    stop, weight = F.col("stop"), F.col("weight")
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(stop).over(before), F.lit(0)))
             / (F.sum(weight).over(everything) - F.coalesce(F.sum(weight).over(before), F.lit(0))))
    return (sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1))
            .withColumn("stop", (F.col("source_size") * max_epochs).cast("double"))
            .withColumn("fills_at", stop / weight)
            .withColumn("level", level).withColumn("place", F.row_number().over(by_stop))
            .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("fills_at"), F.col("level")),
                                          F.when(F.col("level") <= F.col("fills_at"), F.col("place")))
                        .over(everything))
            .select("source", "source_size",
                    F.least(stop, F.coalesce(F.col("level") * weight, stop)).alias("target")))


def _cuts(rows: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Per source: target, whole epochs, the last key taken once more, and the closing key."""
    ranges = (rows.groupBy("source", F.shiftright("key", _KEY_BITS - _RANGE_BITS).alias("range"))
              .agg(F.sum("size").alias("words")))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("epochs", epochs)
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    same = F.col("t.source").eqNullSafe(F.col("r.source"))
    # at most 2 ** _RANGE_BITS rows per source
    so_far = F.sum("words").over(Window.partitionBy("r.source").orderBy("range"))
    ends = (ranges.alias("r").join(targets.alias("t"), same)
            .select("t.*", "range", (so_far - F.col("words")).alias("before"), so_far.alias("after"))
            .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("after"))))
    in_range = (F.col("t.source").eqNullSafe(F.col("r.source"))
                & (F.shiftright("key", _KEY_BITS - _RANGE_BITS) == F.col("range")))
    taken = F.col("before") + F.sum("size").over(Window.partitionBy("r.source").orderBy("key"))
    last = (rows.alias("r").join(ends.alias("t"), in_range)
            .select("t.*", "key", taken.alias("taken")).withColumn("fits", F.col("taken") <= F.col("rest"))
            .groupBy("source", "source_size", "target", "epochs", "rest", "range", "before")
            .agg(F.max(F.when(F.col("fits"), F.col("key"))).alias("key"),
                 F.max(F.when(F.col("fits"), F.col("taken"))).alias("taken"))
            .select("source", "source_size", "target", "epochs",
                    F.coalesce("key", F.shiftleft(F.col("range"), _KEY_BITS - _RANGE_BITS) - 1).alias("last_key"),
                    (F.col("rest") - F.coalesce("taken", "before")).alias("gap")))
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (rows.alias("r").join(last.alias("t"), same & (F.col("key") > F.col("last_key")) & (off < F.col("gap")))
               .groupBy("t.source").agg(F.min(F.struct(off.alias("off"), "key"))["key"].alias("closing_key")))
    whole = targets.alias("t").join(last.alias("r"), same, "left").select(
        "t.source", "t.source_size", "t.target", "t.epochs", "last_key")
    return whole.alias("t").join(closing.alias("r"), same, "left").select("t.*", "closing_key")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 0,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``taken``.

    ``taken`` is ``size`` times the number of copies that the mix takes, 0 to
    ``max_epochs``; the sum over a source comes as near to ``target`` as one closing
    document allows. The result depends on the rows and ``seed`` alone. A null text has
    size 0, null sources are one source, and rows equal in id and text are taken
    alike. Columns of ``docs`` with the names of the result's are replaced.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(source).alias("source"), _size(text).alias("size"), _key(doc_id, text, seed).alias("key"))
    with short_lived_shuffles(spark):
        staged = Staged(rows, "sizes")
        cuts = Staged(_cuts(staged.read(), weights, max_epochs).coalesce(1), "cuts").read()
        staged.discard()
    cuts = cuts.select(F.struct(*cuts.columns).alias("_cut"))
    if cuts.count() <= _BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    key, cut = F.col("_key"), F.col("_cut")
    again = (key <= cut["last_key"]) | (key == cut["closing_key"])
    found = {"size": F.col("_size"), "source_size": cut["source_size"], "target": cut["target"],
             "taken": (F.col("_size") * (cut["epochs"] + F.when(again, 1).otherwise(0))).cast("long")}
    return (docs.withColumns({"_size": _size(text), "_key": _key(doc_id, text, seed)})
            .join(cuts, F.col(source).eqNullSafe(cut["source"]), "left")
            .withColumns(found).drop("_size", "_key", "_cut"))


def take_mix(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix_sources`` that the mix takes, each as often as it is taken."""
    copies = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0).cast("int")
    return (mixed.withColumn("_copies", F.explode(F.array_repeat(F.lit(True), copies)))
            .drop("_copies", "size", "source_size", "target", "taken"))
