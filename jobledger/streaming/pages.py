"""Streaming ingestion of search result pages into the raw table.

A run's pages may span any number of micro-batches and arrive out of order or more than once.
`track_paging_progress` uses their headers to decide which to accept. A page that arrives before its
predecessors is buffered in a table with its results, then loaded with the batch that fills the
gap. This keeps result payloads out of both the state store and shuffles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.times import epoch_micros
from jobledger.jobs.ingest import MERGE_KEYS_BY_POSTING, find_rows_to_insert
from jobledger.operators.changesets import ADDED, CHANGE_KIND, REMOVED
from jobledger.operators.joins import lookup_join, make_key_prefilter
from jobledger.operators.sizing import repartition_small_input
from jobledger.schemas import CAPTURE_COLUMNS
from jobledger.scratch import materialize
from jobledger.session import run_concurrently
from jobledger.sources.pages import (
    PAGE_KEY,
    TERM_KEY,
    documents_to_captures,
    parse_posting_results,
    explode_results,
)
from jobledger.storage import Table, Warehouse
from jobledger.storage.keys import RawKeyIndex
from jobledger.streaming.paging import PROGRESS_SCHEMA, track_paging_progress
from jobledger.streaming.runner import MicroBatch, run_stream

PAGING_PROGRESS = "live.paging_progress"
PENDING_PAGES = "live.early_pages"

# Metadata on the raw table: its latest run when the stream started, in epoch microseconds.
_LAST_RUN_BEFORE_STREAM_KEY = "last_run_before_stream"


def ingest_pages(
    warehouse: Warehouse, pages: DataFrame, every: str | None = None
) -> Table:
    """Append to the raw table all rows for each posting id from the first run that delivers it.

    Runs should arrive in time order: a late run adds only the ids that no other run contains.
    `live.paging_progress` tracks pagination progress per run and search term.
    """
    raw = warehouse.raw().create()
    progress_table = warehouse.table(PAGING_PROGRESS, PROGRESS_SCHEMA, TERM_KEY)
    page_columns = [*PAGE_KEY, parse_posting_results().alias("results")]
    pending_table = warehouse.table(
        PENDING_PAGES, pages.select(*page_columns).schema, PAGE_KEY
    )

    def process_batch(batch: MicroBatch) -> None:
        row_id = F.monotonically_increasing_id().alias("copy")
        rows = repartition_small_input(batch.rows).select(
            *page_columns, "progress", row_id
        )
        rows = materialize(rows, "pages", warehouse.spark)
        progress = rows.filter(F.isnotnull("progress")).select("progress.*")
        pending_pages = pending_table.read(
            narrow=make_key_prefilter(pending_table.read(), progress, TERM_KEY)
        )
        candidate_pages = _union_with_pending_pages(
            rows.drop("progress"), pending_pages
        )
        page_statuses = _classify_batch_pages(candidate_pages, progress)

        def load_captures() -> None:
            if not batch.is_in(raw):
                captures = documents_to_captures(
                    explode_results(candidate_pages, page_statuses.filter("is_due"))
                )
                _insert_new_captures(
                    warehouse, raw, captures.select(*CAPTURE_COLUMNS), batch.marks
                )

        _, pending_part, progress_part = run_concurrently(
            warehouse.spark,
            load_captures,
            lambda: pending_table.write_changes(
                _get_pending_page_changes(candidate_pages, page_statuses)
            ),
            lambda: progress_table.write_changes(progress),
        )
        if not batch.is_in(pending_table):
            pending_table.commit_changes(pending_part, **batch.marks)
        progress_table.commit_changes(progress_part, **batch.marks)

    progress = track_paging_progress(pages).select(F.struct("*").alias("progress"))
    combined_stream = pages.unionByName(progress, allowMissingColumns=True)
    run_stream(combined_stream, progress_table, process_batch, "update", every)
    return raw


def _union_with_pending_pages(
    incoming_pages: DataFrame, pending_pages: DataFrame
) -> DataFrame:
    """Union incoming and pending pages that have results. Pending pages sort first by `copy`."""
    pages = incoming_pages.unionByName(pending_pages, allowMissingColumns=True)
    sort_key = F.struct(
        F.isnotnull("copy").alias("is_new"), F.col("copy").alias("number"), *PAGE_KEY
    )
    pages_with_counts = pages.withColumns(
        {"copy": sort_key, "result_count": F.array_size("results")}
    )
    return pages_with_counts.filter(F.col("result_count") > 0)


def _classify_batch_pages(candidate_pages: DataFrame, progress: DataFrame) -> DataFrame:
    """Deduplicate and classify the pages for the batch's search terms.

    Returns one `copy` per page, with flags for ready to load (`is_due`) and pending (`is_early`).
    """
    distinct_pages = candidate_pages.groupBy(*PAGE_KEY).agg(F.min("copy").alias("copy"))
    page = F.col("page")
    return lookup_join(distinct_pages, progress, TERM_KEY, "inner").select(
        "copy",
        page.between(F.col("accepted_before") + 1, F.col("pages_accepted")).alias(
            "is_due"
        ),
        (~F.col("finished") & (page > F.col("pages_accepted"))).alias("is_early"),
    )


def _get_pending_page_changes(
    candidate_pages: DataFrame, page_statuses: DataFrame
) -> DataFrame:
    """Build a changeset that inserts new out-of-order pages and deletes those no longer pending."""
    status_changes = page_statuses.filter(F.col("is_early") == F.col("copy.is_new"))
    change_kind = F.when(F.col("is_early"), ADDED).otherwise(REMOVED)
    prefiltered_pages = make_key_prefilter(candidate_pages, status_changes, ["copy"])(
        candidate_pages
    )
    return prefiltered_pages.join(status_changes, "copy").withColumns(
        {
            CHANGE_KIND: change_kind,
            "results": F.when(F.col("is_early"), F.col("results")),
        }
    )


def _insert_new_captures(
    warehouse: Warehouse, raw: Table, captures: DataFrame, metadata: dict
) -> None:
    """Append captures with new posting ids to the raw table.

    Rows for an existing id are also appended if they share its run and this stream is loading it.
    """
    incoming = materialize(captures, "results")
    key_index = RawKeyIndex(warehouse)
    last_run_before_stream = raw.mark(_LAST_RUN_BEFORE_STREAM_KEY, key_index.last_run)
    is_stream_run = (
        F.lit(True)
        if last_run_before_stream is None
        else epoch_micros(F.col("loaded_at")) > last_run_before_stream
    )
    existing_keys = key_index.sightings(incoming).withColumn(
        "unfinished", F.when(is_stream_run, F.col("loaded_at"))
    )
    new_rows = find_rows_to_insert(
        incoming,
        existing_keys,
        MERGE_KEYS_BY_POSTING,
        "loaded_at",
        unfinished="unfinished",
    )
    raw.append(
        new_rows, **metadata, **{_LAST_RUN_BEFORE_STREAM_KEY: last_run_before_stream}
    )
