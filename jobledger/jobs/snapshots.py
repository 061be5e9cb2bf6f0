"""Jobs that update the history table.

A snapshot upserts only the versions that it closes and opens. Once several upserts accumulate they
are compacted, and the closed versions, which are immutable, are partitioned by end month. Every job
takes effect in a single commit, so an interrupted job leaves the previous history intact.
"""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.changes import is_distinct_from
from jobledger.functions.times import as_utc, timestamp_ntz_literal, parse_time
from jobledger.operators.joins import lookup_join, make_key_prefilter
from jobledger.plans import history as chains
from jobledger.plans.postings import deduplicate, drop_null_ids, drop_null_load_times
from jobledger.plans.versions import DROPPED, chain_repairs
from jobledger.scratch import materialize
from jobledger.storage import Part, Table, Warehouse
from jobledger.storage.derived import get_change_backlog
from jobledger.storage.table import MAX_CHANGE_PARTS
from jobledger.storage.versions import (
    EXPIRED,
    build_partition_label,
    filter_parts_by_state,
    get_open_parts,
    get_closed_parts,
    get_possibly_open_parts,
    read_possibly_open_versions,
)

log = logging.getLogger(__name__)

REPAIRS = "quality.history_repairs"

# History table metadata keys: the last snapshot time, the last raw part processed, and the earliest
# load time at which the last expiry run considered a posting still listed.
_LAST_RUN = "last_run"
_FOLLOWED = "followed"
_LISTED_SINCE = "listed_since"


def _rewrite_unsettled_versions(
    history: Table, versions: DataFrame, **metadata
) -> list[Part]:
    """Replace the possibly open versions with `versions` and return the newly written parts."""
    is_expired = F.col(EXPIRED) if EXPIRED in versions.columns else F.lit(False)
    parts = history.write_by(versions, build_partition_label(is_expired))
    history.commit([*get_closed_parts(history), *parts], **metadata)
    return parts


def _get_metadata_time(history: Table, name: str) -> datetime | None:
    value = history.mark(name)
    return value and datetime.fromisoformat(value)


def _drop_expired_captures(history: Table, rows: DataFrame) -> DataFrame:
    """Drop captures of expired postings unless they were loaded at or after the expiry cutoff."""
    expired_parts = filter_parts_by_state(history.head.parts, EXPIRED)
    if not expired_parts:
        return rows
    cutoff = timestamp_ntz_literal(_get_metadata_time(history, _LISTED_SINCE))
    is_recent = F.coalesce(F.col("loaded_at") >= cutoff, F.lit(False))
    older_unexpired = lookup_join(
        rows.filter(~is_recent),
        history.read(expired_parts),
        ["posting_id"],
        "left_anti",
    )
    return rows.filter(is_recent).unionByName(older_unexpired)


def _get_last_snapshot_time(history: Table) -> datetime | None:
    """Return the last snapshot time or, for attached files, the start of their latest version."""
    last_run = _get_metadata_time(history, _LAST_RUN)
    if last_run or not history.head.parts:
        return last_run
    return history.read().agg(F.max(chains.VALID_FROM)).first()[0]


def next_run_time(warehouse: Warehouse, now: datetime) -> datetime:
    """Return `now` or one second after the last snapshot, whichever is later."""
    last_run = _get_last_snapshot_time(warehouse.history())
    return (
        max(as_utc(now), last_run + timedelta(seconds=1)) if last_run else as_utc(now)
    )


def _merge_version_chain(
    history: Table,
    chain: DataFrame,
    run_time: datetime,
    metadata: dict,
    is_sparse: bool = False,
) -> None:
    """Merge `chain` into the history.

    Set `is_sparse` when the chain covers few postings, to filter out the rest before the merge.
    """
    metadata = metadata | {_LAST_RUN: run_time.isoformat()}
    if not any(part.rows for part in history.head.parts):
        _rewrite_unsettled_versions(history, chains.as_versions(chain), **metadata)
    else:
        prefilter = (
            make_key_prefilter(
                read_possibly_open_versions(history), chain, ["posting_id"]
            )
            if is_sparse
            else None
        )
        changes = history.write_changes(
            chains.compute_history_changes(
                read_possibly_open_versions(history, prefilter), chain
            )
        )
        if history.outstanding_changes < MAX_CHANGE_PARTS:
            history.add(changes, **metadata)
        else:
            _rewrite_unsettled_versions(
                history,
                history.read([*get_possibly_open_parts(history), changes]),
                **metadata,
            )
    log.info("advanced the history through %s", run_time)


def take_snapshot(
    warehouse: Warehouse,
    postings: DataFrame | Table,
    run_time: datetime,
    keep_expired: bool = False,
    trust_time: bool = False,
) -> Table:
    """Snapshot the deduplicated `postings` into the history at `run_time`, creating it if needed.

    If `postings` is a table, only the rows upserted since its last snapshot are read, unless
    another job has modified the history in the meantime.

    Repeating the last run is a no-op. An earlier time is rejected because it would corrupt the
    version chains; with `trust_time`, attached files are not scanned for later versions. An expired
    posting reopens like any other, or with `keep_expired` only once it has been captured again.
    """
    history = warehouse.history()
    run_time = as_utc(run_time)
    last_run = (
        _get_metadata_time(history, _LAST_RUN)
        if trust_time
        else _get_last_snapshot_time(history)
    )
    if last_run and run_time < last_run:
        raise ValueError(
            f"the history already reaches {last_run}, which is after {run_time}"
        )
    if run_time == last_run:
        return history

    metadata, is_sparse = {}, False
    if isinstance(postings, Table):
        backlog = get_change_backlog(
            history, postings, recipe="keep expired" if keep_expired else ""
        )
        postings = postings.read(backlog.waiting)
        metadata = backlog.marks
        is_sparse = not backlog.afresh
    active_postings = (
        _drop_expired_captures(history, postings) if keep_expired else postings
    )
    _merge_version_chain(
        history,
        chains.snapshot_chain(active_postings, run_time),
        run_time,
        metadata,
        is_sparse,
    )
    return history


def partition_history(warehouse: Warehouse) -> Table:
    """Compact upserts and attached files into monthly partitions that queries can prune."""
    history = warehouse.history()
    if get_open_parts(history) is None:
        versions = read_possibly_open_versions(history).withColumn(
            "folder", build_partition_label(F.lit(False))
        )
        _rewrite_unsettled_versions(history, versions.hint("rebalance", "folder"))
    return history


def catch_up(
    warehouse: Warehouse, captures: DataFrame, keep_expired: bool = False, **metadata
) -> Table:
    """Backfill every load after the history's latest version, each at its own load time.

    Equivalent to taking one snapshot per missed load, but the captures are read only once.
    """
    history = warehouse.history()
    last_run = _get_last_snapshot_time(history)
    pending = (
        captures.filter(F.col("loaded_at") > timestamp_ntz_literal(last_run))
        if last_run
        else captures
    )
    first_load, last_load = pending.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first_load is None:
        return history.create()

    valid_captures = drop_null_load_times(drop_null_ids(captures))
    valid_captures = (
        _drop_expired_captures(history, valid_captures)
        if keep_expired
        else valid_captures
    )
    if first_load == last_load:
        chain = chains.snapshot_chain(deduplicate(valid_captures), last_load)
    else:
        raw_chain = chains.capture_chain(valid_captures, first_load)
        chain = materialize(
            raw_chain.withColumn("created", parse_time(F.col("created"))), "chain"
        )
    _merge_version_chain(history, chain, last_load, metadata)
    return history


def sync_from_raw_table(warehouse: Warehouse, keep_expired: bool = False) -> Table:
    """Run `catch_up` on the raw table, reading only the parts added since the last call.

    A late-arriving load may be no newer than the last snapshot, in which case all parts are read.
    """
    raw = warehouse.raw()
    history = warehouse.history()
    paths = [part.path for part in raw.head.parts]
    last_processed = history.mark(_FOLLOWED)
    captures = raw.read()
    if last_processed in paths:
        new_captures = raw.read(raw.head.parts[paths.index(last_processed) + 1 :])
        if new_captures.filter(
            F.col("loaded_at")
            <= timestamp_ntz_literal(_get_metadata_time(history, _LAST_RUN))
        ).isEmpty():
            captures = new_captures
    return catch_up(
        warehouse, captures, keep_expired, **{_FOLLOWED: paths[-1] if paths else None}
    )


def expire_unseen(
    warehouse: Warehouse,
    captures: DataFrame,
    run_time: datetime,
    grace_period: timedelta = timedelta(days=30),
) -> DataFrame:
    """Close the open versions of postings not captured within `grace_period` of the last load.

    Later snapshots need `keep_expired` to leave them closed while the raw table still holds their
    old captures. Returns the full history, with `expired` flagging the versions closed by this run.
    """
    history = warehouse.history()
    last_load = captures.agg(F.max("loaded_at")).first()[0]
    cutoff = last_load and last_load - grace_period
    flagged = chains.flag_expired(
        read_possibly_open_versions(history), captures, cutoff
    )
    valid_to = F.when(F.col("expired"), timestamp_ntz_literal(run_time)).otherwise(
        F.col(chains.VALID_TO)
    )
    metadata = {_LISTED_SINCE: cutoff and cutoff.isoformat()}
    parts = _rewrite_unsettled_versions(
        history, flagged.withColumn(chains.VALID_TO, valid_to), **metadata
    )

    return _with_expired_flag(history, filter_parts_by_state(parts, EXPIRED))


def _with_expired_flag(history: Table, expired_parts: list[Part]) -> DataFrame:
    """Return all versions, with `expired` set to true for those in `expired_parts`."""
    other_parts = [part for part in history.head.parts if part not in expired_parts]
    return (
        history.read(expired_parts)
        .withColumn(EXPIRED, F.lit(True))
        .unionByName(history.read(other_parts).withColumn(EXPIRED, F.lit(False)))
    )


def revise_history(
    history: Table, transform: Callable[[DataFrame], DataFrame], **metadata
) -> None:
    """Rewrite all versions, including closed ones. `transform` must preserve its input columns."""
    versions = transform(
        _with_expired_flag(history, filter_parts_by_state(history.head.parts, EXPIRED))
    )
    history.commit(
        history.write_by(versions, build_partition_label(F.col(EXPIRED))), **metadata
    )


def repair_chains(warehouse: Warehouse) -> DataFrame:
    """Rewrite the history without overlaps and empty intervals, and return the logged repairs."""
    history = warehouse.history()
    repairs = warehouse.table(REPAIRS, chain_repairs(history.read([])).schema)
    repairs_part = repairs.write(chain_repairs(history.read()))
    fixes = repairs.read([repairs_part]).select(
        "dbt_scd_id", "repair", "repaired_valid_to"
    )

    def apply_repairs(versions: DataFrame) -> DataFrame:
        return (
            versions.join(fixes, "dbt_scd_id", "left")
            .filter(is_distinct_from(F.col("repair"), F.lit(DROPPED)))
            .withColumn(
                chains.VALID_TO, F.coalesce("repaired_valid_to", chains.VALID_TO)
            )
        )

    if repairs_part.rows:
        repairs.add(repairs_part)
        revise_history(history, apply_repairs)
    return repairs.read([repairs_part])
