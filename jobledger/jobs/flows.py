"""Pipelines that chain several jobs."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from jobledger.functions.times import utc_now
from jobledger.jobs.build import BuildResult, build
from jobledger.jobs.fetch import fetch_run
from jobledger.jobs.ingest import (
    MERGE_KEYS_BY_CAPTURE,
    IngestSettings,
    RunAudit,
    load_runs,
    run_ingest,
)
from jobledger.jobs.snapshots import sync_from_raw_table
from jobledger.sources.service import DEFAULT_TERMS, SearchClient
from jobledger.storage import Table, Warehouse


def fetch_and_ingest(
    spark: SparkSession,
    settings: IngestSettings,
    client: SearchClient,
    terms: Sequence[str] = DEFAULT_TERMS,
    run_time: datetime | None = None,
) -> list[RunAudit]:
    """Run the daily job: fetch a run (timestamped now by default), then ingest all pending runs."""
    settings.require_complete()
    fetch_run(spark, client, terms, run_time or utc_now(), settings.pages)
    return run_ingest(spark, settings)


def pages_to_marts(
    spark: SparkSession, settings: IngestSettings, run_time: datetime
) -> BuildResult:
    """Load all pending runs, then build every layer. This also initializes an empty warehouse."""
    run_ingest(spark, settings)
    warehouse = Warehouse(spark, settings.warehouse)
    warehouse.raw().create()
    warehouse.buffer().create()
    return build(warehouse, run_time)


def pages_to_history(spark: SparkSession, settings: IngestSettings) -> Table:
    """Load the pending runs, keeping every capture, and sync the history table after each one.

    A run that was loaded just before an interruption is picked up by the next sync.
    """
    settings.require_complete()
    warehouse = Warehouse(spark, settings.warehouse)
    history = None
    for audit in load_runs(spark, replace(settings, match_on=MERGE_KEYS_BY_CAPTURE)):
        if not audit.skipped:
            history = sync_from_raw_table(warehouse)
    return history or sync_from_raw_table(warehouse)
