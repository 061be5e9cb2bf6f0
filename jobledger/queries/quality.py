"""Data quality checks and load reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobledger.jobs import cycle
from jobledger.jobs.checks import quarantine, run_checks
from jobledger.plans import checks, loads, sketches
from jobledger.plans.postings import get_current_versions
from jobledger.queries.setting import SNAPSHOT_TIME, create_seeded_warehouse
from jobledger.sources.dataset import STAGING_POSTINGS, RAW_POSTINGS, PAGES, Dataset
from jobledger.storage import Warehouse

DAILY_SUMMARIES = "marts.daily_summaries"


def data_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures for each of the eight data checks and store the failing rows."""
    return run_checks(Warehouse.scratch(spark), Dataset(spark, data_dir).captures)


def checks_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per data check after each buffered load, using only that load's rows."""
    warehouse = create_seeded_warehouse(
        Dataset(spark, data_dir), RAW_POSTINGS, STAGING_POSTINGS
    )
    cycle.run_cycle(warehouse, clock=lambda: SNAPSHOT_TIME)
    return warehouse.read(cycle.CHECKS_BY_LOAD)


def quarantine_invalid_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine captures that would block the build and return them with their failure reasons."""
    quarantine_table, _ = quarantine(
        create_seeded_warehouse(Dataset(spark, data_dir), RAW_POSTINGS)
    )
    return quarantine_table.read()


def repeated_posting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate posting IDs in the raw table, the buffer and the current versions."""
    dataset = Dataset(spark, data_dir)
    relations = {
        table: dataset.read(table) for table in (RAW_POSTINGS, STAGING_POSTINGS)
    }
    relations["int_postings_current"] = get_current_versions(dataset.versions)
    return checks.find_duplicate_ids(relations)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2026, 10, 28),
    warn_after_hours: float = 48,
    error_after_hours: float = 168,
) -> DataFrame:
    """Check the age of each source's latest load against the warning and error thresholds."""
    sources = {
        table: Dataset(spark, data_dir).read(table)
        for table in (RAW_POSTINGS, STAGING_POSTINGS, PAGES)
    }
    return checks.check_freshness(sources, now, warn_after_hours, error_after_hours)


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load activity, including missed and duplicate runs."""
    return loads.daily_activity(Dataset(spark, data_dir).captures)


def edits_lost_by_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the posting updates that an insert-only merge would discard, per buffered run."""
    dataset = Dataset(spark, data_dir)
    return loads.lost_edits(dataset.buffered, dataset.captures)


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's listing duration, capture count and discovery lag."""
    return loads.lifetimes(Dataset(spark, data_dir).captures)


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of postings still listed after each number of days, per category."""
    return loads.listing_survival(Dataset(spark, data_dir).captures)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings and companies per category and period from daily summaries."""
    daily_df = sketches.daily_summaries(Dataset(spark, data_dir).captures)
    return sketches.distinct_by_period(
        Warehouse.scratch(spark).publish(DAILY_SUMMARIES, daily_df)
    )


def frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that account for at least 0.5% of captures, with estimated counts."""
    return sketches.dominant_titles(Dataset(spark, data_dir).captures, share=0.005)
