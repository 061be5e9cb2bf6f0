"""Helpers for timezone-naive timestamps. None depend on the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO 8601 date with an optional time and UTC offset. Group 1 captures everything but the offset.
ISO_8601 = (
    r"\A(\d{4}-\d{2}-\d{2}(?:\z|[T ]\d{2}(?::\d{2}(?::\d{2}(?:[.,]\d+)?)?)?))"
    r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
)

# A full timestamp in ISO 8601 basic format (no dashes or colons), e.g. 20260801T101500Z.
_BASIC_ISO_8601 = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"

MICROS_PER_HOUR = 3_600_000_000


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def timestamp_ntz_literal(dt: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit(dt)` would shift it by the system time zone."""
    return F.lit(dt and as_utc(dt).isoformat()).cast("timestamp_ntz")


def parse_time(text: Column, strict: bool = False) -> Column:
    """Parse an ISO 8601 string, discarding any UTC offset without shifting the time.

    Malformed or invalid timestamps return null, or fail the job if `strict` is set.
    """
    reformatted = F.regexp_replace(text, _BASIC_ISO_8601, "$1-$2-$3T$4:$5:$6")
    extended_iso = F.when(F.substring(text, 9, 1) == "T", reformatted).otherwise(text)
    naive_iso = F.translate(F.regexp_extract(extended_iso, ISO_8601, 1), ",", ".")
    parsed = naive_iso.try_cast("timestamp_ntz")
    if not strict:
        return parsed
    parse_error = F.raise_error(
        F.concat(F.lit("not an ISO 8601 time: '"), text, F.lit("'"))
    )
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed microseconds. `timestamp_diff` would use the session time zone."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return F.datediff(end.cast("date"), start.cast("date")).cast("long")
