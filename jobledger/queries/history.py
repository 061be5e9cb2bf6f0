"""Queries that update and analyze the SCD Type 2 version history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobledger.jobs import questions, rollback, snapshots
from jobledger.plans import versions
from jobledger.plans.history import VALID_TO, VALID_FROM, capture_chain
from jobledger.plans.postings import deduplicate, drop_null_ids
from jobledger.plans.rollback import find_load_with_most_versions
from jobledger.queries.setting import SNAPSHOT_TIME, create_seeded_warehouse
from jobledger.schemas import TRACKED_COLUMNS
from jobledger.sources.dataset import RAW_POSTINGS, SNAPSHOT_POSTINGS, Dataset
from jobledger.storage import Warehouse

BACKFILL_TABLE = "snapshots.backfilled_postings"

MONTH_STARTS = (datetime(2026, 7, 1), datetime(2026, 8, 1), datetime(2026, 9, 1))


def snapshot_initial(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Create the initial history, with one open version per posting."""
    latest = deduplicate(drop_null_ids(Dataset(spark, data_dir).captures))
    return snapshots.take_snapshot(Warehouse.scratch(spark), latest, run_time).read()


def snapshot_run(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Apply a snapshot to the existing history and return the result."""
    dataset = Dataset(spark, data_dir)
    latest = deduplicate(drop_null_ids(dataset.captures))
    warehouse = create_seeded_warehouse(dataset, SNAPSHOT_POSTINGS)
    return snapshots.take_snapshot(warehouse, latest, run_time, trust_time=True).read()


def snapshot_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next snapshot, classifying postings as new, changed, unchanged or absent."""
    dataset = Dataset(spark, data_dir)
    return versions.pending_changes(dataset.captures, dataset.versions)


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from all captures, as if a snapshot had run after every load."""
    backfilled = capture_chain(Dataset(spark, data_dir).captures).select(
        "posting_id",
        "version_number",
        "title",
        "company",
        "category",
        *TRACKED_COLUMNS,
        VALID_FROM,
        VALID_TO
    )
    return Warehouse.scratch(spark).publish(BACKFILL_TABLE, backfilled)


def snapshot_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all missed loads in order and return the updated history."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset, SNAPSHOT_POSTINGS)
    history = snapshots.catch_up(warehouse, dataset.captures)
    return history.read().select(
        "posting_id", "title", *TRACKED_COLUMNS, "loaded_at", VALID_FROM, VALID_TO
    )


def snapshot_expire_unseen(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Expire postings not seen for 30 days and return the updated history."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset, SNAPSHOT_POSTINGS)
    history = snapshots.expire_unseen(warehouse, dataset.captures, run_time)
    return history.select("dbt_scd_id", "posting_id", VALID_FROM, VALID_TO, "expired")


def load_rollback(
    spark: SparkSession, data_dir: str, load: datetime | None = None
) -> DataFrame:
    """Roll back a load (default: the one with most versions) and report each version's action."""
    dataset = Dataset(spark, data_dir)
    load = load or find_load_with_most_versions(dataset.captures, dataset.versions)
    return rollback.rollback_load(
        create_seeded_warehouse(dataset, RAW_POSTINGS, SNAPSHOT_POSTINGS), load
    )


def versions_as_of(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2026, 8, 15)
) -> DataFrame:
    """Return the posting versions that were valid at `time`."""
    return versions.as_of(Dataset(spark, data_dir).versions, time)


def versions_for_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row of the lookups table to the version valid at its timestamp."""
    dataset = Dataset(spark, data_dir)
    return versions.lookup_versions_as_of(dataset.lookups, dataset.versions)


def pay_at_month_starts(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Report postings and pay by category at month starts, from the month-partitioned history."""
    warehouse = create_seeded_warehouse(Dataset(spark, data_dir), SNAPSHOT_POSTINGS)
    snapshots.partition_history(warehouse)
    return questions.pay_at(warehouse, times)


def salary_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all salary changes, including raises, cuts, disclosures and withdrawals."""
    return versions.salary_changes(Dataset(spark, data_dir).versions)


def history_diff(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = datetime(2026, 8, 1),
    later: datetime = datetime(2026, 9, 15),
) -> DataFrame:
    """Return the net changes to postings between two timestamps."""
    return versions.net_changes(Dataset(spark, data_dir).versions, earlier, later)


def untracked_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale titles, companies, locations and categories that snapshots will not update."""
    dataset = Dataset(spark, data_dir)
    return versions.stale_labels(dataset.versions, dataset.captures)


def snapshot_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integrity violations in each posting's version chain."""
    return versions.find_chain_violations(Dataset(spark, data_dir).versions)


def snapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair overlapping versions in the stored history and return the applied repairs."""
    return snapshots.repair_chains(
        create_seeded_warehouse(Dataset(spark, data_dir), SNAPSHOT_POSTINGS)
    )
