"""Point-in-time queries on the history table. Each prunes the months before its earliest timestamp."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.plans import versions
from jobledger.storage import Warehouse
from jobledger.storage.versions import read_versions_since


def postings_as_of(warehouse: Warehouse, timestamp: datetime) -> DataFrame:
    """Return the versions that were valid at `timestamp`."""
    return versions.as_of(
        read_versions_since(warehouse.history(), timestamp), timestamp
    )


def changes_between(
    warehouse: Warehouse, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return the postings whose pay or description differs between the two timestamps."""
    history = read_versions_since(warehouse.history(), min(start_time, end_time))
    return versions.net_changes(history, start_time, end_time)


def pay_at(warehouse: Warehouse, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the count and average pay of the versions valid at each timestamp, by category."""
    return versions.pay_at(
        read_versions_since(warehouse.history(), min(timestamps)), timestamps
    )


def answer_lookups(warehouse: Warehouse, lookups: DataFrame) -> DataFrame:
    """Return the version valid for each (`posting_id`, `as_of`) lookup, or nulls if there is none."""
    (earliest,) = lookups.agg(F.min("as_of")).first()
    history = read_versions_since(warehouse.history(), earliest or datetime.max)
    return versions.lookup_versions_as_of(lookups, history)
