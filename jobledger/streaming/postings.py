"""Per-posting tables from a stream of captures: the latest capture, versions and listing spells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobledger import schemas
from jobledger.operators.joins import semi_join
from jobledger.plans.history import VALID_TO, VALID_FROM, capture_chain
from jobledger.plans.loads import daily_sessions, merge_sessions
from jobledger.plans.postings import (
    drop_null_ids,
    latest_captures,
    capture_sort_key,
    drop_null_load_times,
)
from jobledger.scratch import materialize
from jobledger.storage import Table, Warehouse
from jobledger.streaming.runner import MicroBatch, run_stream

LATEST_POSTINGS = "live.latest_postings"
CAPTURE_LOG = "live.run_captures"
POSTING_VERSIONS = "live.posting_versions"
LISTING_SPELLS = "live.listing_spells"

_POSTING_KEY = ["posting_id"]
_VERSION_COLUMNS = [
    "posting_id",
    "title",
    *schemas.TRACKED_COLUMNS,
    VALID_FROM,
    VALID_TO,
]
_VERSION_SCHEMA = StructType(
    [schemas.VERSION_SCHEMA[name] for name in _VERSION_COLUMNS]
)


def track_latest(
    warehouse: Warehouse, captures: DataFrame, every: str | None = None
) -> Table:
    """Maintain the latest capture and the capture count for each posting.

    Spark's state store holds the latest capture so far, so a batch only upserts the affected
    postings instead of reading or rewriting the table.
    """
    latest_df = (
        drop_null_ids(captures)
        .groupBy(*_POSTING_KEY)
        .agg(F.min(capture_sort_key()).alias("winner"), F.count("*").alias("captures"))
        .select(
            *_POSTING_KEY,
            *[f"winner.{name}" for name in schemas.CAPTURE_COLUMNS[1:]],
            "captures",
        )
    )
    table = warehouse.table(LATEST_POSTINGS, latest_df.schema, _POSTING_KEY)
    run_stream(
        latest_df,
        table,
        lambda batch: table.upsert(batch.rows, **batch.marks),
        "update",
        every,
    )
    return table


def track_versions(
    warehouse: Warehouse, captures: DataFrame, every: str | None = None
) -> Table:
    """Maintain SCD Type 2 history, with each version valid from the load where it first appeared.

    A late-arriving capture can split, shift or remove versions, so one capture per posting and run
    is logged. Each batch rebuilds the affected postings' history from that log and writes the diff.
    """
    capture_log = warehouse.table(CAPTURE_LOG, schemas.CAPTURE_SCHEMA)
    versions_table = warehouse.table(
        POSTING_VERSIONS, _VERSION_SCHEMA, [*_POSTING_KEY, VALID_FROM]
    )

    def process_batch(batch: MicroBatch) -> None:
        valid_df = drop_null_load_times(drop_null_ids(batch.rows))
        staged_part = capture_log.write(
            latest_captures(valid_df, per=[*_POSTING_KEY, "loaded_at"])
        )
        if not batch.is_in(versions_table):
            incoming_df = capture_log.read([staged_part])
            existing_df = materialize(
                semi_join(capture_log.read(), incoming_df, _POSTING_KEY),
                "earlier-captures",
            )
            rebuilt_df = capture_chain(incoming_df.unionByName(existing_df))
            versions_table.revise(
                semi_join(versions_table.read(), incoming_df, _POSTING_KEY),
                rebuilt_df,
                **batch.marks,
            )
        capture_log.add(staged_part, **batch.marks)

    run_stream(captures, capture_log, process_batch, every=every)
    return versions_table.create()


def track_spells(
    warehouse: Warehouse, captures: DataFrame, every: str | None = None
) -> Table:
    """Maintain the periods (spells) during which each posting was continuously listed.

    Each batch is merged with the stored spells of its postings, so no other state is needed.
    """
    spells_table = warehouse.table(
        LISTING_SPELLS, daily_sessions(captures).schema, [*_POSTING_KEY, "spell_start"]
    )

    def process_batch(batch: MicroBatch) -> None:
        incoming_df = materialize(daily_sessions(batch.rows), "spells", warehouse.spark)
        existing_df = semi_join(spells_table.read(), incoming_df, _POSTING_KEY)
        spells_table.revise(
            existing_df,
            merge_sessions(incoming_df.unionByName(existing_df)),
            **batch.marks,
        )

    run_stream(captures, spells_table, process_batch, every=every)
    return spells_table
