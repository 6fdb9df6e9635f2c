"""Publication months from raw date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date, optionally followed by 'T' or one space and a time of day
# (HH:MM, optional :SS and fraction) with an optional offset (Z or +HH:MM).
ISO_DATE_TIME = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?\z"
)


def parse_instant(text: Column) -> Column:
    """The instant written in ``text``, or null when it is not ISO-8601.

    A missing offset means UTC. Impossible dates (2021-02-30) and times give
    null. The result does not depend on the session time zone.
    """
    ok = text.rlike(ISO_DATE_TIME)
    day = F.regexp_extract(text, ISO_DATE_TIME, 1)
    clock = F.regexp_extract(text, ISO_DATE_TIME, 2)
    secs = F.regexp_extract(text, ISO_DATE_TIME, 3)
    zone = F.regexp_extract(text, ISO_DATE_TIME, 4)
    canonical = F.concat(
        day, F.lit("T"),
        F.when(clock == "", F.lit("00:00")).otherwise(clock), F.lit(":"),
        F.when(secs == "", F.lit("00")).otherwise(secs),
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    parsed = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(ok, parsed)


def utc_month(text: Column) -> Column:
    """UTC 'yyyy-MM' of an ISO date or date-time text; null when unreadable.

    The day is taken from the instant's epoch seconds, so an offset can move
    an article into the next month and no session time zone is involved.
    """
    return F.substring(utc_day(parse_instant(text)).cast("string"), 1, 7)


def utc_day(instant: Column) -> Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))
