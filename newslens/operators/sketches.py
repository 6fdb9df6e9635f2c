"""Approximate people statistics over tagged articles.

Distinct counts use HyperLogLog++ sketches, which merge map-side: the
shuffle carries one fixed-size sketch per task and group, never the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.dates import utc_month
from newslens.functions.names import parse_name_list
from newslens.operators.reports import count_by_person

RSD = 0.01


def approx_distinct_people(tagged: DataFrame, rsd: float = RSD) -> DataFrame:
    names = tagged.select(F.explode(parse_name_list(F.col("persons"))).alias("name"))
    return names.agg(F.approx_count_distinct("name", rsd).cast("double").alias("distinct_people"))


def approx_distinct_people_by_month(tagged: DataFrame, rsd: float = RSD) -> DataFrame:
    """Per UTC month with articles (null month included), distinct names; 0
    for a month whose articles name nobody."""
    rows = tagged.select(utc_month(F.col("published_date")).alias("month"),
                         F.explode_outer(parse_name_list(F.col("persons"))).alias("name"))
    return (rows.groupBy("month")
            .agg(F.approx_count_distinct("name", rsd).cast("double").alias("distinct_people")))


def frequent_people(tagged: DataFrame, share: float = 0.01) -> DataFrame:
    """People named in at least ``share`` of all articles, with their counts.

    Counting is an ordinary distributed aggregation (bounded memory per task,
    spilling when needed) and yields exact counts; the threshold is a scalar
    subquery over the row count, so nothing is collected.
    """
    total = tagged.select(F.count(F.lit(1))).scalar()
    return (count_by_person(tagged)
            .where(F.col("appearance_number") >= total * F.lit(share)))
