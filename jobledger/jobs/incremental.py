"""Update stored tables incrementally from new captures, writing only the rows that change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger import schemas
from jobledger.jobs.followers import sync_aggregates
from jobledger.jobs.latest import build_initial_rows, latest_table, build_upsert_rows
from jobledger.operators.changesets import ADDED, CHANGE_KIND, CHANGED
from jobledger.operators.joins import join_on, prefilter_by_keys
from jobledger.plans import marts
from jobledger.plans.postings import drop_null_ids, latest_captures, capture_sort_key
from jobledger.scratch import materialize
from jobledger.storage import Table, Warehouse

LATEST = "intermediate.latest_postings"
COMPANY_POSTINGS = "intermediate.company_postings"
COMPANIES = "marts.dim_companies_incremental"
CATEGORIES = "marts.dim_categories_incremental"

_POSTING_KEY = ["posting_id"]


def upsert_latest(warehouse: Warehouse, captures: DataFrame) -> DataFrame:
    """Upsert captures into the one-row-per-posting table, and return the rows that were written.

    A posting is replaced only by a later run, so the upsert is idempotent.
    """
    table = warehouse.table(LATEST, schemas.CAPTURE_SCHEMA, _POSTING_KEY)
    batch = latest_captures(drop_null_ids(captures))
    stored = prefilter_by_keys(table.read(), captures, _POSTING_KEY)
    stored_loaded_at = F.col("stored.loaded_at")
    changes = (
        batch.join(
            stored.select(*_POSTING_KEY, F.struct("loaded_at").alias("stored")),
            _POSTING_KEY,
            "left",
        )
        .filter(stored_loaded_at.isNull() | (F.col("loaded_at") > stored_loaded_at))
        .withColumn(
            CHANGE_KIND, F.when(F.col("stored").isNull(), ADDED).otherwise(CHANGED)
        )
    )
    return table.read_changes(table.upsert(changes)).select(*batch.columns, CHANGE_KIND)


def find_superseding_rows(table: Table, batch: DataFrame) -> DataFrame:
    """Return the rows of `batch` (one per posting) that are new or supersede a row in `table`.

    The `displaced` struct holds the superseded row, if any. The result is materialized.
    """
    stored = prefilter_by_keys(table.read(), batch, _POSTING_KEY)
    stored_sort_keys = stored.select(
        *_POSTING_KEY, capture_sort_key().alias("displaced")
    )
    joined = join_on(batch, stored_sort_keys, _POSTING_KEY, "left", nulls_match=True)
    supersedes_stored = F.col("displaced").isNull() | (
        capture_sort_key() < F.col("displaced")
    )
    return materialize(joined.filter(supersedes_stored), "displacements")


def refresh_companies(warehouse: Warehouse, captures: DataFrame) -> DataFrame:
    """Update the stored company dimension from new captures, and return the changed rows.

    A superseded capture is retracted from its company's aggregates, and the new capture is added to
    those of its own company. After an interruption, repeat the call to resume.
    """
    latest = _merge_captures(latest_table(warehouse, COMPANY_POSTINGS), captures)
    return sync_aggregates(warehouse, COMPANIES, latest, marts.company_aggregates())


def refresh_categories(warehouse: Warehouse, captures: DataFrame) -> DataFrame:
    """Update the stored category dimension in the same way as `refresh_companies`."""
    latest = _merge_captures(latest_table(warehouse, COMPANY_POSTINGS), captures)
    return sync_aggregates(warehouse, CATEGORIES, latest, marts.category_aggregates())


def _merge_captures(latest: Table, captures: DataFrame) -> Table:
    latest.upsert(
        build_upsert_rows(latest, captures)
        if latest.head.parts
        else build_initial_rows(captures)
    )
    return latest
