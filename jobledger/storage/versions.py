"""History table partitioning: open versions are stored separately, closed versions by end month.

Closed versions are immutable, so snapshots do not rewrite their partitions. Versions that ended
before a given time cannot affect a point-in-time query, so earlier months are pruned. Upserts and
attached files can mix all states, and are always scanned until they are compacted into this layout.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.times import as_utc
from jobledger.storage.table import Part, Table

OPEN = "open"
CLOSED = "closed"
EXPIRED = "expired"


def build_partition_label(is_expired: Column) -> Column:
    """Where a version belongs: `open`, or a label such as `closed-2026-08` or `expired-2026-09`."""
    valid_to = F.col("dbt_valid_to")
    end_date = F.least(
        F.greatest(valid_to.cast("date"), F.lit(date(1900, 1, 1))), F.lit(date.max)
    )
    state = F.when(is_expired, EXPIRED).otherwise(CLOSED)
    month_label = F.format_string(
        "%s-%04d-%02d", state, F.year(end_date), F.month(end_date)
    )
    return F.when(valid_to.isNull(), OPEN).otherwise(month_label)


def filter_parts_by_state(
    parts: list[Part] | tuple[Part, ...], *states: str
) -> list[Part]:
    """Return the parts whose partition label matches one of `states`."""
    return [part for part in parts if part.label.partition("-")[0] in states]


def get_closed_parts(history: Table) -> list[Part]:
    """Return the parts known to contain only closed versions."""
    return filter_parts_by_state(history.head.parts, CLOSED, EXPIRED)


def get_possibly_open_parts(history: Table) -> list[Part]:
    """Return the parts that may contain open versions: open parts, upserts and attached files."""
    closed_parts = set(get_closed_parts(history))
    return [part for part in history.head.parts if part not in closed_parts]


def get_open_parts(history: Table) -> list[Part] | None:
    """Return the open-version parts, or None if upserts or attached files may mix states."""
    parts = get_possibly_open_parts(history)
    return parts if parts == filter_parts_by_state(parts, OPEN) else None


def read_possibly_open_versions(
    history: Table, prefilter: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Read all open versions. The result may also include some closed versions."""
    return history.read(get_possibly_open_parts(history), prefilter)


def read_versions_since(history: Table, start_time: datetime) -> DataFrame:
    """Read all versions valid at or after `start_time`, pruning partitions for earlier months."""
    start_month = as_utc(start_time).isoformat()[:7]
    pruned_parts = {
        part
        for part in get_closed_parts(history)
        if "" < part.label.partition("-")[2] < start_month
    }
    return history.read(
        [part for part in history.head.parts if part not in pruned_parts]
    )
