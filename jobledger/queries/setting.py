"""Shared query setup: the snapshot time and warehouses seeded from the input tables."""

from datetime import datetime

from jobledger.sources.dataset import (
    STAGING_POSTINGS,
    RAW_POSTINGS,
    SNAPSHOT_POSTINGS,
    Dataset,
)
from jobledger.storage import Warehouse

SNAPSHOT_TIME = datetime(2026, 11, 1)


def create_seeded_warehouse(dataset: Dataset, *tables: str) -> Warehouse:
    """Create a warehouse and seed its raw table, buffer or history from the named input tables."""
    warehouse = Warehouse.scratch(dataset.spark)
    targets = {
        RAW_POSTINGS: warehouse.raw,
        STAGING_POSTINGS: warehouse.buffer,
        SNAPSHOT_POSTINGS: warehouse.history,
    }
    for table in tables:
        targets[table]().attach(dataset.path(table))
    return warehouse
