"""Central people in the network of people named together."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.operators.reports import person_cooccurrence
from newslens.session import ensure_checkpoint_dir

DAMPING = 0.85
#: Steps of the walk between two looks at how much the scores still move.
STEPS = 4


def person_centrality(tagged: DataFrame, damping: float = DAMPING, tolerance: float = 1e-7) -> DataFrame:
    """Each linked person's number of links and share of the visits of a random walk.

    The walk moves to a person named in the same articles, in proportion to their number,
    or with probability 1 - ``damping`` to anyone. It starts near its goal, at everyone's
    share of all link weights, and ends when no score moves by more than ``tolerance`` of
    itself. The links are laid out by their start once; a step then shuffles one row per
    person and partial sums, whatever the number of links a person has.
    """
    ensure_checkpoint_dir(tagged.sparkSession)
    pairs = person_cooccurrence(tagged).checkpoint()
    n, weight = (pairs.select(F.explode(F.array("person_a", "person_b")).alias("name"), "articles")
                 .agg(F.countDistinct("name"), F.sum("articles")).first())
    ends = F.array(F.struct(F.col("person_a").alias("source"), F.col("person_b").alias("name")),
                   F.struct(F.col("person_b").alias("source"), F.col("person_a").alias("name")))
    both = pairs.select(F.explode(ends).alias("link"), "articles").select("link.*", "articles")
    people = both.groupBy("name").agg(F.sum("articles").alias("strength"), F.count(F.lit(1)).alias("links"))
    # everyone also has a link of weight 0 to themselves, which hands on the own row
    own = people.select(F.col("name").alias("source"), "name", F.lit(0).cast("bigint").alias("articles"), "strength", "links")
    links = (both.withColumns({"strength": F.lit(None).cast("bigint"), "links": F.lit(None).cast("bigint")}).unionByName(own)
             .repartition("source").persist(StorageLevel.MEMORY_AND_DISK))
    scores = people.select("name", "links", (F.col("strength") / F.lit(weight)).alias("score"), (F.lit(1.0) / F.lit(weight)).alias("handed_on"))
    moved = 1.0
    while n and moved > tolerance:
        for _ in range(STEPS):
            given = scores.select(F.col("name").alias("source"), F.col("score").alias("before"), "handed_on")
            sums = links.join(given, "source").groupBy("name").agg(
                F.sum(F.col("articles") * F.col("handed_on")).alias("received"), F.max("strength").alias("strength"),
                F.max("links").alias("links"), F.max(F.when(F.col("source") == F.col("name"), F.col("before"))).alias("before"))
            score = F.lit((1 - damping) / n) + damping * F.col("received")
            scores = sums.select("name", "links", score.alias("score"), (score / F.col("strength")).alias("handed_on"), "before")
        scores = scores.checkpoint()
        moved = scores.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0]
    links.unpersist()
    return scores.select("name", "links", "score")
