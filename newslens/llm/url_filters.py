"""Block lists applied as they stood when each page was fetched.

List entries carry the day on which a host was listed or delisted. They become
validity intervals, kept as one timeline per host; every captured page is joined to the
timelines of its host and parent domains, and judged by the entries in force that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def url_host(url: Column) -> Column:
    """The lower-case host of a URL without a final dot; null where there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def _domains(host: Column) -> Column:
    """A host and its parent domains."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """One row per ``host`` with its ``timeline``: ``list``, ``from`` and ``until`` (exclusive; null: still in force).

    ``entries`` has ``host``, ``list``, ``listed`` (boolean) and ``day``. The last state of
    a host on a list holds until the next entry; of several on one day, a listing wins.
    Entries with a null are left out.
    """
    # days bound the number of changes that one host can have on a list
    states = (entries.select(F.lower("host").alias("host"), "list", F.col("day").cast("date").alias("day"), "listed").dropna()
              .groupBy("host", "list", "day").agg(F.max("listed").alias("listed")))
    days = states.groupBy("host", "list").agg(F.array_sort(F.collect_list(F.struct("day", "listed"))).alias("days"))
    intervals = F.transform("days", lambda x, i: F.struct(
        F.col("list").alias("list"), x["day"].alias("from"), F.get("days", i + 1)["day"].alias("until"), x["listed"].alias("listed")))
    return (days.select("host", F.filter(intervals, lambda x: x["listed"]).alias("intervals"))
            .groupBy("host").agg(F.flatten(F.collect_list("intervals")).alias("timeline")))


def filter_urls(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched") -> DataFrame:
    """``captures`` with ``host``, ``lists`` (those in force for it at ``fetched``, sorted) and ``blocked``.

    Hosts are judged once per day, however many pages they have. A null or malformed URL
    has a null host; it and pages without a fetch time are on no list. Columns of
    ``captures`` with the result's names are replaced.
    """
    rows = captures.withColumns({"host": url_host(F.col(url)), "_day": F.to_date(fetched)}).drop("lists", "blocked")
    visits = rows.select("host", "_day").dropna().distinct()
    in_force = F.transform(F.filter("timeline", lambda x: (x["from"] <= F.col("_day")) & F.coalesce(F.col("_day") < x["until"], F.lit(True))),
                           lambda x: x["list"])
    judged = (visits.select("host", "_day", F.explode(_domains(F.col("host"))).alias("domain"))
              .join(validity_intervals(entries).withColumnRenamed("host", "domain"), "domain")
              .select("host", "_day", in_force.alias("lists")).filter(F.size("lists") > 0)
              .groupBy("host", "_day").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("lists")))).alias("lists")))
    return (rows.join(judged, ["host", "_day"], "left")
            .withColumn("blocked", F.col("lists").isNotNull())
            .withColumn("lists", F.coalesce("lists", F.array().cast("array<string>"))).drop("_day")
            .select(*(c for c in captures.columns if c not in ("host", "lists", "blocked")), "host", "lists", "blocked"))
