"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.staging import Staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node in ``edges`` (``a``, ``b``).

    Every round gives each node the least label among its neighbours', then follows
    that label to the label's own, so paths halve instead of shrinking by one. Each
    round is written out once, and no edges reach the driver.
    """
    both = Staged(edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct(), "edges").read()
    labels = Staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels").read()
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near")))
        nearer = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("further"))
        moved = Staged(nearer.join(jump, F.col("label") == F.col("via"), "left").select(
            "node", "old", F.least("label", F.coalesce("further", "label")).alias("label")), "labels").read()
        labels = moved.select("node", "label")
        if moved.filter("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")


def united(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """The components ``groups`` after new ``edges``; ``groups`` itself if none leads from one to another."""
    of_a, of_b = groups.toDF("a", "group_a"), groups.toDF("b", "group_b")
    between = edges.join(of_a, "a", "left").join(of_b, "b", "left").filter("coalesce(group_a, a) <> coalesce(group_b, b)")
    between = Staged(between.select("a", "b"), "edges").read()
    return groups if between.isEmpty() else components(groups.toDF("a", "b").union(between))
