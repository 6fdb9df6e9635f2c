"""Counts and reports over tagged articles (one row per article with its
stored person list text and topic number) and the topic catalog.

Every count aggregates before it joins the catalog, so the join sees one
row per group rather than one per article; the catalog join is a plain
equi-join that Spark turns into a broadcast when its measured size allows.
Counting uses partial (map-side) aggregation, so a person named in a large
share of all articles collapses to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions.dates import utc_month
from newslens.functions.names import distinct_names, parse_name_list
from newslens.operators.sampling import DEFAULT_SEED, sample_articles

CATALOG_COLUMNS = ("label", "terms", "weights")


def _person_names(tagged: DataFrame):
    """Each name once per article, from stored list text or a real array."""
    if isinstance(tagged.schema["persons"].dataType, T.ArrayType):
        return F.array_distinct(F.col("persons"))
    return distinct_names(F.col("persons"))


def _maybe_sample(tagged: DataFrame, fraction: float | None, seed: int) -> DataFrame:
    return tagged if fraction is None else sample_articles(tagged, fraction, seed)


def parse_persons(tagged: DataFrame) -> DataFrame:
    """crt and the real list of names from the stored list text."""
    return tagged.select("crt", parse_name_list(F.col("persons")).alias("persons_list"))


def explode_persons(tagged: DataFrame) -> DataFrame:
    """One row per article and distinct name, with the article's topic."""
    return tagged.select("crt", F.explode(_person_names(tagged)).alias("name"), "topic")


def month_bucket(tagged: DataFrame) -> DataFrame:
    """crt and the UTC publication month (null when the date is unreadable)."""
    return tagged.select("crt", utc_month(F.col("published_date")).alias("month"))


def count_by_topic(tagged: DataFrame) -> DataFrame:
    """Articles per stored topic value; null and unknown topics kept."""
    return tagged.groupBy("topic").agg(F.count(F.lit(1)).alias("appearance_number"))


def count_by_person(tagged: DataFrame) -> DataFrame:
    """Articles naming each person (each name once per article)."""
    return (explode_persons(tagged).groupBy("name")
            .agg(F.count(F.lit(1)).alias("appearance_number")))


def count_by_person_topic(tagged: DataFrame) -> DataFrame:
    """Articles per (person, topic) pair; null and unknown topics kept."""
    return (explode_persons(tagged).groupBy("name", "topic")
            .agg(F.count(F.lit(1)).alias("appearance_number")))


def count_by_month_topic(tagged: DataFrame) -> DataFrame:
    """Non-null crt values per (UTC month, topic); empty months get no row."""
    return (tagged.select(utc_month(F.col("published_date")).alias("month"), "topic", "crt")
            .groupBy("month", "topic")
            .agg(F.count("crt").alias("appearance_number")))


def _catalog(catalog: DataFrame) -> DataFrame:
    return catalog.select("topic_id", *CATALOG_COLUMNS)


def top_topics(tagged: DataFrame, catalog: DataFrame, k: int = 10,
               fraction: float | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """The k most covered catalog topics; ties go to the smaller topic id."""
    counts = count_by_topic(_maybe_sample(tagged, fraction, seed)).where(F.col("topic").isNotNull())
    joined = counts.join(_catalog(catalog), counts.topic == F.col("topic_id"), "inner")
    return (joined.select(F.col("topic_id").alias("id_of_the_topic"), "appearance_number",
                          *CATALOG_COLUMNS)
            .orderBy(F.desc("appearance_number"), F.asc("id_of_the_topic"))
            .limit(k))


def top_people(tagged: DataFrame, k: int = 10, fraction: float | None = None,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """The k people named in the most articles; ties by name (byte order)."""
    return (count_by_person(_maybe_sample(tagged, fraction, seed))
            .orderBy(F.desc("appearance_number"), F.asc("name"))
            .limit(k))


def frequent_person_topics(tagged: DataFrame, catalog: DataFrame, k: int = 10,
                           fraction: float | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """The k most frequent (person, catalog topic) pairs with their topic id;
    ties resolve by name and then by the smaller topic id."""
    counts = (count_by_person_topic(_maybe_sample(tagged, fraction, seed))
              .where(F.col("topic").isNotNull()))
    joined = counts.join(_catalog(catalog), counts.topic == F.col("topic_id"), "inner")
    return (joined.orderBy(F.desc("appearance_number"), F.asc("name"), F.asc("topic_id"))
            .limit(k).select("name", "topic_id", "appearance_number", *CATALOG_COLUMNS))


def top_person_topics(tagged: DataFrame, catalog: DataFrame, k: int = 10,
                      fraction: float | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """The pairs of :func:`frequent_person_topics`, topics shown by their catalog columns."""
    return frequent_person_topics(tagged, catalog, k, fraction, seed).drop("topic_id")


def topic_timeline(tagged: DataFrame, catalog: DataFrame, limit: int = 500) -> DataFrame:
    """Monthly article volume per catalog topic, first ``limit`` rows by topic
    then month (the null month first)."""
    counts = count_by_month_topic(tagged).where(F.col("topic").isNotNull())
    joined = counts.join(_catalog(catalog), counts.topic == F.col("topic_id"), "inner")
    return (joined.select(F.col("month").alias("published_date"), "appearance_number",
                          "topic_id", *CATALOG_COLUMNS)
            .orderBy(F.asc("topic_id"), F.asc_nulls_first("published_date"))
            .limit(limit))


def unlabeled_topic_articles(tagged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Articles whose topic is null or not in the catalog, with the reason."""
    ids = catalog.select(F.col("topic_id").alias("topic")).where(F.col("topic").isNotNull())
    unknown = (tagged.where(F.col("topic").isNotNull()).select("crt", "topic")
               .join(ids, "topic", "left_anti")
               .withColumn("reason", F.lit("unknown_topic")))
    missing = (tagged.where(F.col("topic").isNull()).select("crt", "topic")
               .withColumn("reason", F.lit("null_topic")))
    return missing.unionByName(unknown).select("crt", "topic", "reason")


def top_people_per_topic(tagged: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k most named people within each catalog topic.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so only k candidates per topic and task are exchanged even when
    one topic holds most articles.
    """
    counts = count_by_person_topic(tagged).where(F.col("topic").isNotNull())
    ids = catalog.select(F.col("topic_id"))
    labelled = counts.join(ids, counts.topic == F.col("topic_id"), "inner")
    w = Window.partitionBy("topic_id").orderBy(F.desc("appearance_number"), F.asc("name"))
    return (labelled.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("topic_id", "rank", "name", "appearance_number"))


def person_monthly_timeline(tagged: DataFrame) -> DataFrame:
    """Articles per (person, UTC month); the null month is one group."""
    return (tagged.select(F.explode(distinct_names(F.col("persons"))).alias("name"),
                          utc_month(F.col("published_date")).alias("month"))
            .groupBy("name", "month")
            .agg(F.count(F.lit(1)).alias("appearance_number")))


def topic_share_by_month(tagged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each catalog topic's share of the month's catalog-labelled articles."""
    counts = count_by_month_topic(tagged).where(F.col("topic").isNotNull())
    labelled = (counts.join(catalog.select("topic_id"), counts.topic == F.col("topic_id"))
                .select("month", "topic_id", "appearance_number"))
    per_month = Window.partitionBy("month")
    return (labelled
            .withColumn("month_total", F.sum("appearance_number").over(per_month))
            .withColumn("share", F.col("appearance_number") / F.col("month_total")))


def section_topic_counts(tagged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Articles per (section as stored, catalog topic)."""
    counts = (tagged.where(F.col("topic").isNotNull())
              .groupBy("section", "topic").agg(F.count(F.lit(1)).alias("appearance_number")))
    return (counts.join(catalog.select("topic_id"), counts.topic == F.col("topic_id"))
            .select("section", "topic_id", "appearance_number"))


def topic_month_change(tagged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly volume per catalog topic over a gap-free calendar span, with the
    change from the previous month.

    The span's ends are scalar subqueries over the aggregated counts; the
    grid is built by exploding a month sequence per catalog topic, so no
    cartesian product is planned.
    """
    counts = count_by_month_topic(tagged).where(
        F.col("month").isNotNull() & F.col("topic").isNotNull())
    ids = catalog.select("topic_id").where(F.col("topic_id").isNotNull()).distinct()
    labelled = (counts.join(ids, counts.topic == F.col("topic_id"))
                .select("topic_id", "month", F.col("appearance_number").alias("articles")))
    first = labelled.select(F.min("month")).scalar()
    last = labelled.select(F.max("month")).scalar()
    def to_date(month):
        return F.to_date(F.concat(month, F.lit("-01")))

    grid = ids.select(
        "topic_id",
        F.explode(F.sequence(to_date(first), to_date(last), F.expr("INTERVAL 1 MONTH")))
        .alias("day"),
    ).select("topic_id", F.date_format("day", "yyyy-MM").alias("month"))
    filled = (grid.join(labelled, ["topic_id", "month"], "left")
              .withColumn("articles", F.coalesce(F.col("articles"), F.lit(0).cast("bigint"))))
    w = Window.partitionBy("topic_id").orderBy("month")
    return (filled.withColumn("previous", F.lag("articles").over(w))
            .withColumn("change", F.col("articles") - F.col("previous"))
            .select("topic_id", "month", "articles", "previous", "change"))


def person_cooccurrence(tagged: DataFrame) -> DataFrame:
    """Articles naming each unordered pair of different people together.

    Pairs come from one article's own short name list (the pairs are the
    result itself); partial aggregation merges them before the shuffle.
    """
    names = tagged.select(F.array_sort(distinct_names(F.col("persons"))).alias("names"))
    # the two-name condition sits inside the expression: a filter on names
    # would be pushed below the projection and parse every list twice
    pairs = names.select(
        F.explode(F.expr(
            "CASE WHEN size(names) >= 2 THEN "
            "flatten(transform(sequence(0, size(names) - 2), i -> "
            "transform(slice(names, i + 2, size(names)), b -> "
            "named_struct('person_a', names[i], 'person_b', b)))) END")).alias("p"))
    return (pairs.groupBy(F.col("p.person_a").alias("person_a"),
                          F.col("p.person_b").alias("person_b"))
            .agg(F.count(F.lit(1)).alias("articles")))


AFFINITY_MIN_ARTICLES = 1
AFFINITY_MIN_PAIR_ARTICLES = 1


def person_topic_affinity(tagged: DataFrame, catalog: DataFrame,
                          min_articles: int = AFFINITY_MIN_ARTICLES,
                          min_pair_articles: int = AFFINITY_MIN_PAIR_ARTICLES) -> DataFrame:
    """Each person's most over-represented catalog topic.

    A person named in ``person_articles`` articles with a catalog topic, of
    which ``pair_articles`` carry topic t, has share = pair / person; the
    topic's share of all articles with a catalog topic is ``topic_share``.
    lift = share / topic_share, and z_score is the binomial standard score
    (pair - person * topic_share) / sqrt(person * topic_share * (1 - topic_share)).
    One row per person with at least ``min_articles`` articles: among topics
    sharing at least ``min_pair_articles`` of them (so one stray article in a
    rare topic does not count), the topic with the highest z_score (then more
    shared articles, then the smaller id), kept only when its share is above
    the topic's overall share.

    Everything is computed from the (person, topic) and topic counts, which
    are aggregated map-side; the per-person window sees at most one row per
    catalog topic, however many articles name the person.
    """
    ids = catalog.select("topic_id", "label")
    topic_counts = count_by_topic(tagged)
    totals = (topic_counts.join(ids, topic_counts.topic == F.col("topic_id"), "inner")
              .select("topic_id", "label", F.col("appearance_number").alias("topic_articles")))
    totals = totals.withColumn(
        "topic_share", F.col("topic_articles") / F.sum("topic_articles").over(Window.partitionBy()))
    pair_counts = count_by_person_topic(tagged)
    pairs = (pair_counts.join(ids.select("topic_id"), pair_counts.topic == F.col("topic_id"),
                              "inner")
             .select("name", "topic_id", F.col("appearance_number").alias("pair_articles")))
    people = (pairs.withColumn("person_articles",
                               F.sum("pair_articles").over(Window.partitionBy("name")))
              .where(F.col("person_articles") >= min_articles))
    n, k, p = F.col("person_articles"), F.col("pair_articles"), F.col("topic_share")
    scored = people.where(F.col("pair_articles") >= min_pair_articles).join(
        totals, "topic_id").select(
        "name", "topic_id", "label", "person_articles", "pair_articles",
        (k / n).alias("share"), "topic_share", (k / n / p).alias("lift"),
        F.when(p < 1, (k - n * p) / F.sqrt(n * p * (1 - p))).alias("z_score"))
    best = Window.partitionBy("name").orderBy(F.desc_nulls_last("z_score"),
                                              F.desc("pair_articles"), F.asc("topic_id"))
    return (scored.withColumn("_r", F.row_number().over(best))
            .where((F.col("_r") == 1) & (F.col("share") > F.col("topic_share")))
            .drop("_r"))


# --- reference SQL (DuckDB, tables registered as views under their names) ---

def _names_sql(col: str) -> str:
    """DuckDB: the names of a stored list text, quotes stripped."""
    return ("list_transform(regexp_extract_all(" + col + ", '''[^'']*''|\"[^\"]*\"'), "
            "lambda x: substr(x, 2, length(x) - 2))")


_ISO = r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?"


def _month_sql(col: str) -> str:
    """DuckDB: UTC 'yyyy-MM' of an ISO date or date-time text, else null."""
    def part(i: int) -> str:
        return f"regexp_extract({col}, '^{_ISO}$', {i})"
    canonical = (f"{part(1)} || 'T' || coalesce(nullif({part(2)}, ''), '00:00') || ':' || "
                 f"coalesce(nullif({part(3)}, ''), '00') || "
                 f"CASE WHEN {part(4)} IN ('', 'Z') THEN '+00:00' ELSE {part(4)} END")
    return (f"CASE WHEN regexp_full_match({col}, '{_ISO}') THEN "
            f"strftime(try_cast({canonical} AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y-%m') END")


_NAMES = _names_sql("persons")
_MONTH = _month_sql("published_date")

COUNT_BY_TOPIC_SQL = """
SELECT topic, count(*) AS appearance_number FROM tagged_articles GROUP BY topic
"""

COUNT_BY_PERSON_SQL = f"""
SELECT name, count(*) AS appearance_number
FROM (SELECT unnest(list_distinct({_NAMES})) AS name FROM tagged_articles)
GROUP BY name
"""

COUNT_BY_PERSON_TOPIC_SQL = f"""
SELECT name, topic, count(*) AS appearance_number
FROM (SELECT topic, unnest(list_distinct({_NAMES})) AS name FROM tagged_articles)
GROUP BY name, topic
"""

COUNT_BY_MONTH_TOPIC_SQL = f"""
SELECT month, topic, count(crt) AS appearance_number
FROM (SELECT {_MONTH} AS month, topic, crt FROM tagged_articles)
GROUP BY month, topic
"""

TOP_TOPICS_SQL = f"""
WITH c AS ({COUNT_BY_TOPIC_SQL})
SELECT c.topic AS id_of_the_topic, c.appearance_number, t.label, t.terms, t.weights
FROM c JOIN topic_catalog t ON c.topic = t.topic_id
ORDER BY appearance_number DESC, id_of_the_topic LIMIT 10
"""

TOP_PEOPLE_SQL = f"""
WITH c AS ({COUNT_BY_PERSON_SQL})
SELECT name, appearance_number FROM c ORDER BY appearance_number DESC, name LIMIT 10
"""

TOP_PERSON_TOPICS_SQL = f"""
WITH c AS ({COUNT_BY_PERSON_TOPIC_SQL})
SELECT name, appearance_number, label, terms, weights FROM (
  SELECT c.name, c.appearance_number, t.topic_id, t.label, t.terms, t.weights
  FROM c JOIN topic_catalog t ON c.topic = t.topic_id
  ORDER BY c.appearance_number DESC, c.name, t.topic_id LIMIT 10)
"""

TOPIC_TIMELINE_SQL = f"""
WITH c AS ({COUNT_BY_MONTH_TOPIC_SQL})
SELECT c.month AS published_date, c.appearance_number, t.topic_id, t.label, t.terms, t.weights
FROM c JOIN topic_catalog t ON c.topic = t.topic_id
ORDER BY t.topic_id, published_date NULLS FIRST LIMIT 500
"""

UNLABELED_TOPIC_ARTICLES_SQL = """
SELECT crt, topic, CASE WHEN topic IS NULL THEN 'null_topic' ELSE 'unknown_topic' END AS reason
FROM tagged_articles
WHERE topic IS NULL
   OR topic NOT IN (SELECT topic_id FROM topic_catalog WHERE topic_id IS NOT NULL)
"""

TOP_PEOPLE_PER_TOPIC_SQL = f"""
WITH c AS ({COUNT_BY_PERSON_TOPIC_SQL}),
l AS (SELECT t.topic_id, c.name, c.appearance_number
      FROM c JOIN topic_catalog t ON c.topic = t.topic_id)
SELECT topic_id, rank, name, appearance_number FROM (
  SELECT topic_id, name, appearance_number,
         CAST(row_number() OVER (PARTITION BY topic_id
                                 ORDER BY appearance_number DESC, name) AS INTEGER) AS rank
  FROM l)
WHERE rank <= 10
"""

EXPLODE_PERSONS_SQL = f"""
SELECT crt, unnest(list_distinct({_NAMES})) AS name, topic FROM tagged_articles
"""

PARSE_NAME_LIST_SQL = f"""
SELECT crt, {_NAMES} AS persons_list FROM tagged_articles
"""

MONTH_BUCKET_SQL = f"""
SELECT crt, {_MONTH} AS month FROM tagged_articles
"""

PERSON_MONTHLY_TIMELINE_SQL = f"""
SELECT name, month, count(*) AS appearance_number
FROM (SELECT {_MONTH} AS month, unnest(list_distinct({_NAMES})) AS name FROM tagged_articles)
GROUP BY name, month
"""

TOPIC_SHARE_BY_MONTH_SQL = f"""
WITH c AS ({COUNT_BY_MONTH_TOPIC_SQL}),
l AS (SELECT c.month, t.topic_id, c.appearance_number
      FROM c JOIN topic_catalog t ON c.topic = t.topic_id)
SELECT month, topic_id, appearance_number,
       CAST(sum(appearance_number) OVER (PARTITION BY month) AS BIGINT) AS month_total,
       appearance_number / sum(appearance_number) OVER (PARTITION BY month) AS share
FROM l
"""

SECTION_TOPIC_COUNTS_SQL = """
SELECT a.section, t.topic_id, count(*) AS appearance_number
FROM tagged_articles a JOIN topic_catalog t ON a.topic = t.topic_id
GROUP BY a.section, t.topic_id
"""

PERSON_COOCCURRENCE_SQL = f"""
WITH n AS (SELECT list_sort(list_distinct({_NAMES})) AS names FROM tagged_articles),
i AS (SELECT names, unnest(range(1, len(names) + 1)) AS i FROM n WHERE len(names) >= 2),
p AS (SELECT names[i] AS person_a, unnest(list_slice(names, i + 1, len(names))) AS person_b
      FROM i)
SELECT person_a, person_b, count(*) AS articles FROM p GROUP BY person_a, person_b
"""

TOPIC_MONTH_CHANGE_SQL = f"""
WITH c AS (
  SELECT a.month, t.topic_id, count(a.crt) AS n
  FROM (SELECT {_MONTH} AS month, topic, crt FROM tagged_articles) a
  JOIN topic_catalog t ON a.topic = t.topic_id
  WHERE a.month IS NOT NULL GROUP BY a.month, t.topic_id),
span AS (SELECT min(month) AS lo, max(month) AS hi FROM c),
months AS (
  SELECT strftime(unnest(generate_series(strptime(lo || '-01', '%Y-%m-%d'),
                                         strptime(hi || '-01', '%Y-%m-%d'),
                                         INTERVAL 1 MONTH)), '%Y-%m') AS month
  FROM span WHERE lo IS NOT NULL),
grid AS (SELECT DISTINCT t.topic_id, m.month
         FROM topic_catalog t, months m WHERE t.topic_id IS NOT NULL),
f AS (SELECT g.topic_id, g.month, coalesce(c.n, 0) AS articles
      FROM grid g LEFT JOIN c ON g.topic_id = c.topic_id AND g.month = c.month)
SELECT topic_id, month, articles,
       lag(articles) OVER (PARTITION BY topic_id ORDER BY month) AS previous,
       articles - lag(articles) OVER (PARTITION BY topic_id ORDER BY month) AS change
FROM f
"""

PERSON_TOPIC_AFFINITY_SQL = f"""
WITH pairs AS (
  SELECT c.name, t.topic_id, c.appearance_number AS pair_articles
  FROM ({COUNT_BY_PERSON_TOPIC_SQL}) c JOIN topic_catalog t ON c.topic = t.topic_id),
totals AS (
  SELECT t.topic_id, t.label, c.appearance_number AS topic_articles,
         c.appearance_number / sum(c.appearance_number) OVER () AS topic_share
  FROM ({COUNT_BY_TOPIC_SQL}) c JOIN topic_catalog t ON c.topic = t.topic_id),
people AS (
  SELECT *, sum(pair_articles) OVER (PARTITION BY name) AS person_articles FROM pairs),
scored AS (
  SELECT p.name, p.topic_id, t.label, p.person_articles, p.pair_articles,
         p.pair_articles / p.person_articles AS share, t.topic_share,
         p.pair_articles / p.person_articles / t.topic_share AS lift,
         CASE WHEN t.topic_share < 1
              THEN (p.pair_articles - p.person_articles * t.topic_share)
                   / sqrt(p.person_articles * t.topic_share * (1 - t.topic_share)) END AS z_score
  FROM people p JOIN totals t ON p.topic_id = t.topic_id
  WHERE p.person_articles >= 1 AND p.pair_articles >= 1)
SELECT name, topic_id, label, person_articles, pair_articles, share, topic_share, lift, z_score
FROM (SELECT *, row_number() OVER (PARTITION BY name
                                   ORDER BY z_score DESC NULLS LAST, pair_articles DESC,
                                            topic_id) AS r
      FROM scored)
WHERE r = 1 AND share > topic_share
"""
