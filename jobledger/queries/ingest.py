"""Queries that fetch search result pages and ingest them into the raw table."""

from collections.abc import Mapping
from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger import schemas
from jobledger.jobs import exports, flows, incremental, ingest
from jobledger.jobs.build import SUMMARY
from jobledger.jobs.fetch import fetch_pages, replay_fetch
from jobledger.operators.changesets import ADDED, CHANGE_KIND, CHANGED
from jobledger.plans import searches
from jobledger.plans.history import VALID_TO, VALID_FROM
from jobledger.plans.marts import sort_by_posting_count
from jobledger.queries.setting import SNAPSHOT_TIME, create_seeded_warehouse
from jobledger.scratch import new_scratch_path
from jobledger.session import create_small_dataframe
from jobledger.sources.dataset import (
    STAGING_POSTINGS,
    RAW_POSTINGS,
    PAGES,
    Dataset,
    read_parquet_files,
)
from jobledger.sources.pages import PAGE_KEY, classify_pages, extract_search_results
from jobledger.sources.recording import RECORDED_URL
from jobledger.sources.service import SearchClient
from jobledger.storage import Warehouse

# Dummy credentials for replays, which never call the live service.
REPLAY_CREDENTIALS = {"app_id": "4000", "app_key": "k7-test"}

_AUDIT_SCHEMA = (
    "loaded_at timestamp_ntz, terms long, pages_accepted long, rows_staged long, "
    "rows_inserted long, table_rows long, skipped boolean"
)


def _build_ingest_settings(
    warehouse: Warehouse, data_dir: str
) -> ingest.IngestSettings:
    return ingest.IngestSettings(
        warehouse.root,
        Dataset(warehouse.spark, data_dir).path(PAGES),
        retry_delay_seconds=1,
    )


def live_search_fetch(
    spark: SparkSession, data_dir: str, client: SearchClient | None = None
) -> DataFrame:
    """Refetch every search recorded in the landed pages and return the newly landed pages.

    Pass a client to fetch over HTTP. Otherwise, responses are replayed from the recorded pages.
    """
    recorded_pages = Dataset(spark, data_dir).pages
    landing_dir = new_scratch_path(spark, "landed")
    if client:
        fetch_pages(recorded_pages, client, landing_dir)
    else:
        replay_fetch(
            recorded_pages, _make_replay_client(REPLAY_CREDENTIALS), landing_dir
        )
    return read_parquet_files(spark, landing_dir, schemas.PAGE_SCHEMA)


def search_request_log(
    spark: SparkSession,
    data_dir: str,
    credentials: Mapping[str, str] = REPLAY_CREDENTIALS,
) -> DataFrame:
    """Replay a fetch from recorded pages and return each request with its outcome and delay."""
    client = _make_replay_client(credentials)
    landing_dir = new_scratch_path(spark, "landed")
    requests = replay_fetch(Dataset(spark, data_dir).pages, client, landing_dir)
    pause_seconds = F.round("pause_seconds").cast("int").alias("pause_seconds")
    return requests.select(*PAGE_KEY, "outcome", "body", pause_seconds, "message")


def _make_replay_client(credentials: Mapping[str, str]) -> SearchClient:
    return SearchClient(RECORDED_URL, credentials, may_echo_credentials=False)


def page_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed page is accepted for loading, or why it is rejected."""
    return classify_pages(Dataset(spark, data_dir).pages).select(
        *PAGE_KEY, "outcome", "result_count"
    )


def paged_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted pages into one row per search result, with source metadata."""
    return extract_search_results(Dataset(spark, data_dir).pages)


def term_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch counts and the pagination stop reason per run and term."""
    return searches.build_fetch_report(classify_pages(Dataset(spark, data_dir).pages))


def term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search term's yield of distinct, exclusive and new postings."""
    dataset = Dataset(spark, data_dir)
    return searches.term_yield(dataset.pages, dataset.captures)


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report response fields and JSON types per run, including fields that are not loaded."""
    return searches.profile_fields(Dataset(spark, data_dir).pages)


def flatten_documents(
    spark: SparkSession, data_dir: str, loaded_at: datetime = datetime(2026, 10, 28)
) -> DataFrame:
    """Flatten one run's documents, add `loaded_at`, append to the load buffer and return it."""
    warehouse = Warehouse.scratch(spark)
    ingest.buffer_documents(warehouse, Dataset(spark, data_dir).documents, loaded_at)
    return warehouse.buffer().read().toDF(*schemas.CAPTURE_COLUMNS)


def buffer_merge_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert buffered rows with new posting ids and return the raw table."""
    warehouse = create_seeded_warehouse(
        Dataset(spark, data_dir), RAW_POSTINGS, STAGING_POSTINGS
    )
    ingest.merge_buffer(warehouse, ingest.MERGE_KEYS_BY_POSTING)
    return warehouse.raw().read()


def buffer_merge_every_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert buffered rows with new (posting id, run) keys and return the raw table."""
    warehouse = create_seeded_warehouse(
        Dataset(spark, data_dir), RAW_POSTINGS, STAGING_POSTINGS
    )
    ingest.merge_buffer(warehouse, ingest.MERGE_KEYS_BY_CAPTURE)
    return warehouse.raw().read()


def ingest_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed runs and return the raw table."""
    warehouse = create_seeded_warehouse(Dataset(spark, data_dir), RAW_POSTINGS)
    ingest.run_ingest(spark, _build_ingest_settings(warehouse, data_dir))
    return warehouse.raw().read()


def ingest_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed runs and report the fetched, staged and inserted counts for each."""
    warehouse = create_seeded_warehouse(Dataset(spark, data_dir), RAW_POSTINGS)
    audits = ingest.run_ingest(spark, _build_ingest_settings(warehouse, data_dir))
    return create_small_dataframe(
        spark, [astuple(audit) for audit in audits], _AUDIT_SCHEMA
    )


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion with rows left buffered by interrupted runs and return the inserted rows."""
    warehouse = create_seeded_warehouse(
        Dataset(spark, data_dir), RAW_POSTINGS, STAGING_POSTINGS
    )
    existing_parts = warehouse.raw().head.parts
    ingest.run_ingest(spark, _build_ingest_settings(warehouse, data_dir))
    raw = warehouse.raw()
    return raw.read([part for part in raw.head.parts if part not in existing_parts])


def pages_to_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline in an empty warehouse, from landed pages to the category pay summary."""
    warehouse = Warehouse.scratch(spark)
    flows.pages_to_marts(
        spark, _build_ingest_settings(warehouse, data_dir), SNAPSHOT_TIME
    )
    return sort_by_posting_count(warehouse.read(SUMMARY))


def pages_to_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history by loading every capture and taking a snapshot after each run."""
    history = flows.pages_to_history(
        spark, _build_ingest_settings(Warehouse.scratch(spark), data_dir)
    )
    return history.read().select(
        "posting_id", "title", "company", *schemas.TRACKED_COLUMNS, VALID_FROM, VALID_TO
    )


def latest_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the buffer into the latest-postings table and return each row with its action."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    incremental.upsert_latest(warehouse, dataset.captures)
    upserted = incremental.upsert_latest(warehouse, dataset.buffered)
    change_kind = F.col(CHANGE_KIND)
    action = (
        F.when(change_kind == ADDED, "inserted")
        .when(change_kind == CHANGED, "updated")
        .otherwise("kept")
    )
    return (
        warehouse.read(incremental.LATEST)
        .join(upserted.select("posting_id", change_kind), "posting_id", "left")
        .select(*schemas.CAPTURE_COLUMNS, action.alias("action"))
    )


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw table by load day, dropping exact duplicates, and return per-day stats."""
    captures = Dataset(spark, data_dir).captures
    return exports.compact_captures(captures, new_scratch_path(spark, "compacted"))
