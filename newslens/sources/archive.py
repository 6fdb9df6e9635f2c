"""The news archive: day files of JSON ``{"articles": [...]}``, one per outlet and day.

A delivery is one row ``(file_path, body, size_bytes, landed_at)``. A folder
tree of day files reads into the same shape with :func:`read_day_files`, so
the parsing below serves both a landed table and files on disk.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions.text import clean_content
from newslens.operators.numbering import running_offsets
from newslens.session import ensure_checkpoint_dir

FIELDS = ("title", "published_date", "authors", "description", "section", "content", "link")
# Day files parsed together
BODIES_AT_ONCE = 64
_ARTICLES = pa.list_(pa.struct([(f, pa.string()) for f in FIELDS]))


def read_day_files(spark: SparkSession, root: str,
                   pattern: str = "*/*/*/articles") -> DataFrame:
    """Day files below ``root`` (``<year>/<month>/<day>/articles`` by default)
    as deliveries; the file's modification time stands for its landing time."""
    raw = spark.read.text(f"{root.rstrip('/')}/{pattern}", wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("file_path"),
                      F.col("value").alias("body"),
                      F.col("_metadata.file_size").alias("size_bytes"),
                      F.col("_metadata.file_modification_time").alias("landed_at"))


class _Number(str):
    """A number's own text."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _text(value: object) -> str | None:
    """A string as it is, null as null, anything else as compact JSON text."""
    if value is None or isinstance(value, str):
        return None if value is None else value.encode("utf-8", "replace").decode()
    return _json(value).encode("utf-8", "replace").decode()


def _json(value: object) -> str:
    if isinstance(value, _Number):
        return value
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json(k)}:{_json(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def read_body(body: str | None) -> tuple[str | None, list[dict[str, str | None]]]:
    """Why a day file gives no articles, or null, and its articles.

    The body must be JSON as the standard has it. An element that is not an object is
    an article without fields, so its neighbours keep their places.
    """
    if not body or not body.strip():
        return "empty", []
    try:
        value = json.loads(body, parse_int=_Number, parse_float=_Number, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return "malformed", []
    articles = value.get("articles") if isinstance(value, dict) else None
    if not isinstance(articles, list):
        return "no_articles", []
    found = [{f: _text(a.get(f)) if isinstance(a, dict) else None for f in FIELDS} for a in articles]
    return (None if found else "empty_list"), found


def _parts(bodies: pa.Array) -> Iterator[pa.StructArray]:
    """Reason and articles of a few bodies at a time, so that only theirs are held as Python objects."""
    for start in range(0, len(bodies), BODIES_AT_ONCE):
        found = [read_body(body.as_py()) for body in bodies.slice(start, BODIES_AT_ONCE)]
        yield pa.StructArray.from_arrays([pa.array([r for r, _ in found], pa.string()), pa.array([a for _, a in found], _ARTICLES)],
                                         names=["reason", "articles"])


_PARSED = T.StructType([T.StructField("reason", T.StringType()), T.StructField("articles", T.ArrayType(
    T.StructType([T.StructField(f, T.StringType()) for f in FIELDS])))])


@F.arrow_udf(_PARSED)
def _read_bodies(bodies: pa.Array) -> pa.Array:
    return pa.concat_arrays(list(_parts(bodies)))


def parse_articles(body: Column) -> Column:
    """The articles of a day file; an empty array when it has none."""
    return _read_bodies(body)["articles"]


def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with ``reason`` and ``articles`` in place of their last column, the body, handed on part by part."""
    for batch in batches:
        start = 0
        for part in _parts(batch.column(batch.num_columns - 1)):
            kept = [column.slice(start, len(part)) for column in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, *part.flatten()], names=[*batch.schema.names[:-1], "reason", "articles"])
            start += len(part)


def _parsed(deliveries: DataFrame) -> DataFrame:
    """Deliveries with the ``reason`` why they give no articles and their ``articles`` in place of the body."""
    kept = deliveries.drop("body")
    return deliveries.select(*kept.columns, "body").mapInArrow(parse_batches, T.StructType([*kept.schema, *_PARSED]))


def counted_deliveries(day_files: DataFrame) -> DataFrame:
    """Per file_path the delivery that counts: latest landed_at, then the
    greatest body. One aggregation; repeated rows collapse map-side."""
    latest = F.max(F.struct("landed_at", "body", "size_bytes"))
    return (day_files.groupBy("file_path").agg(latest.alias("d"))
            .select("file_path", "d.landed_at", "d.body", "d.size_bytes"))


def parsed_deliveries(day_files: DataFrame) -> DataFrame:
    """Each counted delivery with its ``articles``, or the ``reason`` why there are none.

    Parsed once and kept in the shared folder: numbering and articles both read it.
    """
    ensure_checkpoint_dir(day_files.sparkSession)
    return _parsed(counted_deliveries(day_files)).select("file_path", "landed_at", "size_bytes", "reason", "articles").checkpoint()


def _explode_articles(deliveries: DataFrame, keep: list[str]) -> DataFrame:
    parsed = deliveries.select(*keep, F.posexplode("articles").alias("position", "a"))
    return parsed.select(*keep, F.col("position").cast("int").alias("position"),
                         *[F.col(f"a.{f}").alias(f) for f in FIELDS])


def flatten_articles(day_files: DataFrame) -> DataFrame:
    """One row per article element of every delivery, content as delivered."""
    return _explode_articles(_parsed(day_files.select("file_path", "landed_at", "body")), ["file_path", "landed_at"])


def numbered_articles(deliveries: DataFrame) -> DataFrame:
    """The article table of parsed deliveries.

    crt runs 0..N-1 by file_path then position. Each file's first number is a
    running sum of article counts over files, computed on one row per file
    with range partitions, so the articles themselves are never sorted
    globally.
    """
    sizes = deliveries.select("file_path", F.size("articles").alias("n")).where(F.col("n") > 0)
    offsets = running_offsets(sizes, [F.col("file_path")], "n", "first_crt").select(
        "file_path", "first_crt")
    articles = _explode_articles(deliveries, ["file_path"])
    return (articles.join(offsets, "file_path")
            .select((F.col("first_crt") + F.col("position")).cast("bigint").alias("crt"),
                    "file_path", "position", "title", "published_date", "authors",
                    "description", "section", clean_content(F.col("content")).alias("content"),
                    "link"))


def skipped_files(deliveries: DataFrame) -> DataFrame:
    """Parsed deliveries that give no articles, with the reason."""
    return deliveries.select("file_path", "landed_at", "size_bytes", "reason").where(F.col("reason").isNotNull())


def ingest_articles(day_files: DataFrame) -> DataFrame:
    """The numbered article table of the counted deliveries."""
    return numbered_articles(parsed_deliveries(day_files))


def store_articles(day_files: DataFrame, path: str) -> DataFrame:
    """Write the article table to ``<path>/articles`` and the skipped files to ``<path>/skipped_files``.

    Both come from one parse of the bodies. Returns the stored articles.
    """
    deliveries = parsed_deliveries(day_files)
    numbered_articles(deliveries).write.mode("overwrite").parquet(f"{path}/articles")
    skipped_files(deliveries).write.mode("overwrite").parquet(f"{path}/skipped_files")
    return day_files.sparkSession.read.parquet(f"{path}/articles")


def _reasons(day_files: DataFrame) -> DataFrame:
    """Counted deliveries with the reason why they give no articles, null if they do."""
    return _parsed(counted_deliveries(day_files)).drop("articles")


def bad_files(day_files: DataFrame) -> DataFrame:
    """Counted deliveries that give no articles, with the reason."""
    return skipped_files(_reasons(day_files))


def archive_gaps(day_files: DataFrame) -> DataFrame:
    """The longest stretches of days without articles, per outlet, between its first and last file.

    Paths read ``archive/<outlet>/YYYY/MM/DD/articles``; others are left out, as are
    impossible dates. ``bad_files`` counts the days whose file was delivered but gives no
    articles. A stretch lies between two covered days, so no calendar is generated, and an
    outlet has one row per day at most.
    """
    path = r"^archive/([^/]+)/(\d{4}/\d{2}/\d{2})/articles$"
    dated = _reasons(day_files).where(F.col("file_path").rlike(path)).select(
        F.regexp_extract("file_path", path, 1).alias("outlet"),
        F.try_to_date(F.regexp_extract("file_path", path, 2), "yyyy/MM/dd").alias("day"), F.col("reason").isNull().alias("covered"))
    by_day = Window.partitionBy("outlet").orderBy("day")
    # every covered day opens a group with the files up to the next one
    groups = (dated.where(F.col("day").isNotNull()).withColumn("group", F.count_if("covered").over(by_day))
              .groupBy("outlet", "group").agg(F.min("day").alias("first"), F.max("day").alias("last"), F.count_if(~F.col("covered")).alias("bad"),
                                              F.bool_or("covered").alias("opened")))
    following = F.lead("first").over(Window.partitionBy("outlet").orderBy("group"))
    stretches = groups.select("outlet", F.when(F.col("opened"), F.date_add("first", 1)).otherwise(F.col("first")).alias("first_day"),
                              F.coalesce(F.date_sub(following, 1), "last").alias("last_day"), F.col("bad").cast("int").alias("bad_files"))
    days = F.datediff("last_day", "first_day") + 1
    return stretches.where(days > 0).select("outlet", "first_day", "last_day", days.alias("days"), "bad_files")


def union_batches(stored: DataFrame, ingested: DataFrame) -> DataFrame:
    """Stored articles and newly ingested ones, columns matched by name."""
    left = stored.withColumn("batch", F.lit("stored"))
    right = ingested.drop("position").withColumn("batch", F.lit("archive"))
    both = left.unionByName(right, allowMissingColumns=True)
    return both.select("batch", "crt", "file_path", *FIELDS)


# --- reference SQL (DuckDB, tables registered as views under their names) ---

ARCHIVE_GAPS_SQL = r"""
WITH latest AS (
  SELECT file_path, arg_max(body, (landed_at, body)) AS body FROM day_files GROUP BY file_path),
files AS (
  SELECT regexp_extract(file_path, '^archive/([^/]+)/', 1) AS outlet,
         try_strptime(regexp_extract(file_path, '(\d{4}/\d{2}/\d{2})/articles$', 1), '%Y/%m/%d')::DATE AS day,
         CASE WHEN json_valid(body) THEN coalesce(json_array_length(body, '$.articles'), 0) > 0 ELSE false END AS covered
  FROM latest WHERE regexp_matches(file_path, '^archive/[^/]+/\d{4}/\d{2}/\d{2}/articles$')),
spans AS (SELECT outlet, min(day) AS first, max(day) AS last FROM files GROUP BY outlet),
calendar AS (SELECT outlet, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS day FROM spans),
missing AS (
  SELECT c.outlet, c.day, f.day IS NOT NULL AS delivered,
         c.day - (row_number() OVER (PARTITION BY c.outlet ORDER BY c.day))::INTEGER AS stretch
  FROM calendar c LEFT JOIN files f USING (outlet, day) WHERE NOT coalesce(f.covered, false))
SELECT outlet, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days,
       count_if(delivered)::INTEGER AS bad_files
FROM missing GROUP BY outlet, stretch
"""
