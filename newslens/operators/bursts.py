"""Months in which a topic was in the news far more than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.operators.reports import topic_month_change


def _gain(articles: Column, others: Column, usual: Column) -> Column:
    """How much better a burst explains a month's articles than the usual share does."""
    # a burst doubles the share, or halves the way to 1 where that is nearer
    burst = F.least(2 * usual, (1 + usual) / 2)
    return F.when((usual > 0) & (usual < 1), articles * F.log(burst / usual) + others * F.log((1 - burst) / (1 - usual))).otherwise(0.0)


def _best_months(gains: Column) -> Column:
    """One flag per month: the set of months with the greatest sum of gains less ln(months) for
    each unbroken run; of equal ones the smallest set.

    Goes through the months once with the best choice that ends outside a burst and the
    best that ends inside one, after the two-state automaton of Kleinberg (2002).
    """
    price = F.log(F.size(gains))

    def choice(total: Column, months: Column, flags: Column) -> Column:
        return F.struct(total.alias("total"), months.alias("saved"), flags.alias("flags"))

    def extended(state: Column, gain: Column, inside: bool) -> Column:
        return choice(state["total"] + gain, state["saved"] - int(inside), F.array_append(state["flags"], F.lit(inside)))

    def month(states: Column, gain: Column) -> Column:
        outside, inside = states["outside"], states["inside"]
        return F.struct(F.greatest(extended(outside, F.lit(0.0), False), extended(inside, F.lit(0.0), False)).alias("outside"),
                        F.greatest(extended(outside, gain - price, True), extended(inside, gain, True)).alias("inside"))

    none = F.array().cast("array<boolean>")
    start = F.struct(choice(F.lit(0.0), F.lit(0), none).alias("outside"), choice(F.lit(float("-inf")), F.lit(0), none).alias("inside"))
    return F.aggregate(gains, start, month, lambda s: F.greatest(s["outside"], s["inside"])["flags"])


def topic_bursts(tagged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalog topic and month with its articles, their ``gain`` and whether it is a burst month.

    Articles are first counted by topic and month, so all that follows handles one row per
    topic and calendar month.
    """
    counts = topic_month_change(tagged, catalog).select("topic_id", "month", "articles")
    total = F.sum("articles").over(Window.partitionBy("month"))
    whole = Window.partitionBy("topic_id")
    shares = counts.withColumn("total", total).withColumn("usual", F.sum("articles").over(whole) / F.sum("total").over(whole))
    gains = shares.select("topic_id", "month", "articles", _gain(F.col("articles"), F.col("total") - F.col("articles"), F.col("usual")).alias("gain"))
    months = gains.groupBy("topic_id").agg(F.array_sort(F.collect_list(F.struct("month", "articles", "gain"))).alias("months"))
    flags = _best_months(F.transform("months", lambda m: m["gain"])).alias("bursts")
    return (months.select("topic_id", "months", flags).select("topic_id", F.explode(F.arrays_zip("months", "bursts")).alias("m"))
            .select("topic_id", "m.months.*", F.col("m.bursts").alias("burst")))
