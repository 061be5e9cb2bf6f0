"""Daily ingestion of landed pages into the raw table, staged through the load buffer.

Each run takes three commits: append its rows to the buffer, merge the buffer into the raw table,
and clear the buffer. The metadata on those commits tells a restarted job where to resume.
A merge reads only the raw table's bucketed key index, never the table itself.
"""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jobledger import schemas
from jobledger.operators.joins import is_small, lookup_join, prefilter_by_keys
from jobledger.scratch import materialize
from jobledger.session import create_small_dataframe, run_concurrently
from jobledger.settings import require_settings
from jobledger.sources.dataset import read_parquet_files
from jobledger.sources.pages import (
    ACCEPTED,
    documents_to_captures,
    flatten_documents,
    classify_parsed_pages,
    parse_postings,
    explode_results,
)
from jobledger.storage import Part, Table, Warehouse
from jobledger.storage.keys import RawKeyIndex

log = logging.getLogger(__name__)

# Merge keys. The first keeps only the run in which an id first appears; the second keeps every
# run's capture, which lets later updates reach the history table.
MERGE_KEYS_BY_POSTING = ("posting_id",)
MERGE_KEYS_BY_CAPTURE = ("posting_id", "loaded_at")

# Buffer metadata: the runs staged so far, and whether the last one is still waiting to be merged.
_STAGED_RUNS = "staged_runs"
_IN_FLIGHT = "in_flight"
# Buffer metadata: how many times it has been cleared. Raw table metadata: that count at the last
# merge, and how many buffer parts the merge consumed.
_EMPTIED, _MERGED = "emptied", "merged"

_EMPTY_PART = Part("", 0)
_RUN_PREFIX = "run-"


@dataclass(frozen=True)
class IngestSettings:
    """Source and target paths, merge keys, and the retry policy for failed writes."""

    warehouse: str | None
    pages: str | None
    match_on: Sequence[str] = MERGE_KEYS_BY_POSTING
    retries: int = 2
    retry_delay_seconds: float = 300

    def require_complete(self) -> None:
        require_settings(
            warehouse=self.warehouse, pages=self.pages, match_on=self.match_on
        )


@dataclass(frozen=True)
class MergeResult:
    """Row counts from a merge."""

    rows_inserted: int
    table_rows: int


@dataclass(frozen=True)
class BufferedLoad:
    """The buffered rows of one run."""

    loaded_at: datetime | None
    part: Part


@dataclass(frozen=True)
class RunAudit:
    """Fetch and write metrics for one run."""

    loaded_at: datetime
    terms: int
    pages_accepted: int
    rows_staged: int
    rows_inserted: int
    table_rows: int
    skipped: bool


def buffer_documents(
    warehouse: Warehouse, documents: DataFrame, loaded_at: datetime
) -> int:
    """Flatten, timestamp and append one run's documents to the buffer. Return the row count."""
    rows_written = (
        warehouse.buffer().create().append(flatten_documents(documents, loaded_at)).rows
    )
    log.info("buffered %d rows of run %s", rows_written, loaded_at)
    return rows_written


def merge_buffer(
    warehouse: Warehouse,
    match_on: Sequence[str] = MERGE_KEYS_BY_POSTING,
    new_rows: Part | None = None,
) -> MergeResult:
    """Insert the buffered rows that have no match in the raw table, then clear the buffer.

    The merge is insert-only, and null keys never match. If it fails, the buffer keeps its rows; if
    only clearing the buffer fails, the next call does not reinsert them. `new_rows` optionally holds
    the precomputed rows to insert.
    """
    raw = warehouse.raw().create()
    buffer = warehouse.buffer().create()
    rows_inserted = _merge(
        warehouse, raw, buffer, len(buffer.head.parts), match_on, new_rows
    )
    _release_buffer_parts(buffer, len(buffer.head.parts))
    log.info("inserted %d rows; the raw table now has %d", rows_inserted, raw.count())
    return MergeResult(rows_inserted, raw.count())


def buffered_loads(warehouse: Warehouse) -> list[BufferedLoad]:
    """Rewrite the buffer as one part per load if needed, and return the loads oldest first."""
    raw = warehouse.raw().create()
    buffer = warehouse.buffer().create()
    unmerged_parts = _get_unmerged_parts(raw, buffer)
    labels = [part.label for part in unmerged_parts]
    if "" in labels or labels != sorted(set(labels)):
        load_parts = buffer.write_by(
            buffer.read(unmerged_parts), F.coalesce(_run_label(), F.lit(_RUN_PREFIX))
        )
        buffer.commit([*buffer.head.parts[: -len(unmerged_parts)], *load_parts])
    return [
        BufferedLoad(_parse_run_label(part.label), part) for part in buffer.head.parts
    ]


def merge_first_load(warehouse: Warehouse) -> int:
    """Insert every new capture from the first load in `buffered_loads`. This is idempotent."""
    return _merge(
        warehouse, warehouse.raw(), warehouse.buffer(), 1, MERGE_KEYS_BY_CAPTURE
    )


def release_first_load(warehouse: Warehouse) -> None:
    """Remove the load merged by `merge_first_load` from the buffer."""
    _release_buffer_parts(warehouse.buffer(), 1)


def _merge(
    warehouse: Warehouse,
    raw: Table,
    buffer: Table,
    part_count: int,
    match_on: Sequence[str],
    new_rows: Part | None = None,
) -> int:
    """Merge the first `part_count` buffer parts, skipping merged ones; return the inserted row count."""
    unmerged_parts = [
        part
        for part in _get_unmerged_parts(raw, buffer)
        if part in buffer.head.parts[:part_count]
    ]
    if not unmerged_parts:
        return 0
    if new_rows is None:
        batch = _as_captures(buffer.read(unmerged_parts))
        if raw.count():
            existing_keys = _get_existing_keys(warehouse, batch, match_on)
            existing_keys = (
                existing_keys
                if is_small(batch)
                else materialize(existing_keys, "known-keys")
            )
            batch = lookup_join(batch, existing_keys, match_on, "left_anti")
        new_rows = raw.write(batch)
    return raw.add(new_rows, **{_MERGED: (buffer.mark(_EMPTIED, 0), part_count)}).rows


def _release_buffer_parts(buffer: Table, part_count: int) -> None:
    metadata = {_EMPTIED: buffer.mark(_EMPTIED, 0) + 1, _IN_FLIGHT: False}
    buffer.commit(buffer.head.parts[part_count:], **metadata)


def _get_existing_keys(
    warehouse: Warehouse, batch: DataFrame, match_on: Sequence[str]
) -> DataFrame:
    """Return the raw table's merge keys that also occur in `batch`. Other keys may be included."""
    if set(match_on) not in ({*MERGE_KEYS_BY_POSTING}, {*MERGE_KEYS_BY_CAPTURE}):
        return prefilter_by_keys(warehouse.raw().read(), batch, match_on).select(
            *match_on
        )
    return RawKeyIndex(warehouse).sightings(
        batch, only_its_runs="loaded_at" in match_on
    )


def run_ingest(spark: SparkSession, settings: IngestSettings) -> list[RunAudit]:
    """Load all pending landed runs. This is the entry point for schedulers and the CLI."""
    return list(load_runs(spark, settings))


def load_runs(spark: SparkSession, settings: IngestSettings) -> Iterator[RunAudit]:
    """Load the pending runs in chronological order, yielding an audit record after each.

    The pages of all runs are parsed together, and a single pass determines which rows each run
    inserts; only the commits happen per run. Rows left in the buffer by other writers are merged
    with the first run that has results.
    """
    settings.require_complete()
    warehouse = Warehouse(spark, settings.warehouse)
    if warehouse.buffer().mark(_IN_FLIGHT):
        _with_retries(settings, merge_buffer, warehouse, settings.match_on)

    landed_pages = read_parquet_files(spark, settings.pages, schemas.PAGE_SCHEMA)
    pages = pending_pages(landed_pages, warehouse.buffer().mark(_STAGED_RUNS, []))
    runs, staged_parts, insert_parts = _with_retries(
        settings, _stage_runs, warehouse, pages, settings
    )
    table_rows = warehouse.raw().count()
    for run in runs:
        part = staged_parts.get(run.label)
        rows_before = table_rows
        if part:
            load_args = (
                warehouse,
                run.loaded_at,
                part,
                insert_parts.get(part.label, _EMPTY_PART),
            )
            table_rows = _with_retries(settings, _load_run, *load_args).table_rows
        else:
            log.warning(
                "run %s has no results; nothing is written for it", run.loaded_at
            )
        yield RunAudit(
            loaded_at=run.loaded_at,
            terms=run.terms,
            pages_accepted=run.pages_accepted,
            rows_staged=part.rows if part else 0,
            rows_inserted=table_rows - rows_before,
            table_rows=table_rows,
            skipped=part is None,
        )


def pending_pages(pages: DataFrame, loaded_runs: Sequence[str]) -> DataFrame:
    """Return the pages of runs that are not in `loaded_runs`.

    Parquet predicate pushdown does not support `timestamp_ntz`, so scan only the timestamps to find
    the first and last file with pending runs. Run directories sort chronologically, and files
    outside that range are pruned from further reads.
    """
    if not loaded_runs:
        return pages
    timestamps = [(datetime.fromisoformat(run),) for run in loaded_runs]
    loaded_times = create_small_dataframe(
        pages.sparkSession, timestamps, "loaded_at timestamp_ntz"
    )
    file_path = F.col("_metadata.file_path")
    pending = pages.select("loaded_at", file_path.alias("file")).join(
        loaded_times, "loaded_at", "left_anti"
    )
    min_path, max_path = pending.agg(F.min("file"), F.max("file")).first()
    return pages.filter(file_path.between(min_path, max_path)).join(
        loaded_times, "loaded_at", "left_anti"
    )


def find_rows_to_insert(
    incoming: DataFrame,
    existing_keys: DataFrame,
    match_on: Sequence[str],
    batch_column: str,
    unfinished: str | None = None,
) -> DataFrame:
    """Compute, in one pass, the rows that merging batches in `batch_column` order would insert.

    These are the rows with a null merge key column and, for each key not in `existing_keys`, all its
    rows from the first batch that contains it. If the `unfinished` column of `existing_keys` names a
    batch for a key, that batch was only partially merged, and its remaining rows for the key are
    inserted too.
    """
    keys = list(match_on)
    resumed_batch = F.min(unfinished) if unfinished else F.lit(None)
    stored = existing_keys.groupBy(*keys).agg(
        F.count("*").alias("_stored"), resumed_batch.alias("_resumed")
    )
    first_batches = (
        incoming.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min(batch_column).alias("_first"))
    )
    insert_batch = F.when(F.isnull("_stored"), F.col("_first")).otherwise(
        F.col("_resumed")
    )
    insert_keys = (
        first_batches.join(stored, keys, "left")
        .select(*keys, insert_batch.alias("_debut"))
        .dropna()
    )
    insert_keys = materialize(insert_keys, "debuts")
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    should_insert = has_null_key | (F.col(batch_column) == F.col("_debut"))
    return (
        lookup_join(incoming, insert_keys, keys)
        .filter(should_insert)
        .select(*incoming.columns)
    )


def _stage_runs(
    warehouse: Warehouse, pages: DataFrame, settings: IngestSettings
) -> tuple[list[Row], dict[str, Part], dict[str, Part]]:
    """Write uncommitted buffer and raw parts; return the runs in time order and the parts by label."""
    parsed = parse_postings(pages)
    classified = materialize(classify_parsed_pages(parsed), "judged")
    runs = _summarise_runs(classified).collect()
    first_label = next((run.label for run in runs if run.results), None)
    if first_label is None:
        return runs, {}, {}
    raw, buffer = warehouse.raw(), warehouse.buffer()
    captures = documents_to_captures(
        explode_results(parsed, classified.filter(F.col("outcome") == ACCEPTED))
    )
    staged_parts, _ = run_concurrently(
        warehouse.spark,
        lambda: buffer.write_by(captures, _run_label()),
        lambda: RawKeyIndex(warehouse),
    )
    unmerged = _as_captures(buffer.read(_get_unmerged_parts(raw, buffer))).withColumn(
        "batch", F.lit(first_label)
    )
    incoming = (
        _as_captures(buffer.read(staged_parts))
        .withColumn("batch", _run_label())
        .union(unmerged)
    )
    existing_keys = _get_existing_keys(warehouse, incoming, settings.match_on)
    new_rows = find_rows_to_insert(incoming, existing_keys, settings.match_on, "batch")
    insert_parts = raw.write_by(new_rows, F.col("batch"))
    return (
        runs,
        {part.label: part for part in staged_parts},
        {part.label: part for part in insert_parts},
    )


def _load_run(
    warehouse: Warehouse, run: datetime, part: Part, new_rows: Part
) -> MergeResult:
    """Buffer and merge one run. A retry resumes from the last successful commit."""
    buffer = warehouse.buffer()
    staged_runs = buffer.mark(_STAGED_RUNS, [])
    if run.isoformat() not in staged_runs:
        buffer.add(
            part, **{_STAGED_RUNS: [*staged_runs, run.isoformat()], _IN_FLIGHT: True}
        )
    return merge_buffer(warehouse, new_rows=new_rows)


def _get_unmerged_parts(raw: Table, buffer: Table) -> Sequence[Part]:
    """Return the buffer's parts, excluding any that were merged but not yet cleared."""
    clear_count_at_merge, merged_count = raw.mark(_MERGED, (None, 0))
    return buffer.head.parts[
        merged_count if clear_count_at_merge == buffer.mark(_EMPTIED, 0) else 0 :
    ]


def _as_captures(buffered: DataFrame) -> DataFrame:
    return buffered.toDF(*schemas.CAPTURE_COLUMNS)


def _run_label() -> Column:
    """Build a run label from `loaded_at` that sorts chronologically."""
    digits = F.rpad(F.translate(F.col("loaded_at").cast("string"), "-: .", ""), 20, "0")
    return F.concat(F.lit(_RUN_PREFIX), digits)


def _parse_run_label(label: str) -> datetime | None:
    digits = label.removeprefix(_RUN_PREFIX)
    return datetime.strptime(digits, "%Y%m%d%H%M%S%f") if digits else None


def _summarise_runs(classified_pages: DataFrame) -> DataFrame:
    return (
        classified_pages.groupBy("loaded_at")
        .agg(
            F.count_distinct("term").alias("terms"),
            F.count_if(F.col("outcome") == ACCEPTED).alias("pages_accepted"),
            F.sum("result_count").alias("results"),
        )
        .withColumn("label", _run_label())
        .orderBy("loaded_at")
    )


def _with_retries(settings: IngestSettings, func: Callable, *args):
    for attempts_left in range(settings.retries, 0, -1):
        try:
            return func(*args)
        except Exception:
            log.exception("a write failed; attempts left: %d", attempts_left)
            time.sleep(settings.retry_delay_seconds)
    return func(*args)
