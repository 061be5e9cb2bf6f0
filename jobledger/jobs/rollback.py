"""Roll back a bad load, which the insert-only merge would never correct.

A rollback takes three commits: the log of planned changes, the history table, and the raw table.
Each table stays readable throughout, and an interrupted rollback resumes from the last commit.
"""

import logging
from datetime import datetime
from posixpath import dirname
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.changes import is_distinct_from
from jobledger.functions.times import as_utc, timestamp_ntz_literal
from jobledger.jobs.snapshots import revise_history
from jobledger.plans.history import VALID_TO, VALID_FROM
from jobledger.plans.rollback import KEPT, REMOVED, is_from_load, plan_rollback
from jobledger.storage import Table, Warehouse

log = logging.getLogger(__name__)

WITHDRAWAL = "quality.last_withdrawal"

# Rollback log metadata: the load time and its raw row count. History and raw table metadata: the
# last rollback log commit applied.
_LOAD = "load"
_RAW_ROWS = "raw_rows"
_APPLIED = "withdrawal"


def rollback_load(warehouse: Warehouse, loaded_at: datetime | None) -> DataFrame:
    """Remove a load from the raw and history tables, and restore the versions it superseded.

    Returns every pre-rollback version with its `action` and resulting end time. The run stays marked
    as loaded, so its pages are not reingested. Rolling back a load is idempotent.
    """
    raw = warehouse.raw()
    history = warehouse.history()
    rollback_log = warehouse.table(WITHDRAWAL)
    loaded_at_iso = loaded_at and as_utc(loaded_at).isoformat()
    in_progress = (
        history.mark(_APPLIED) == rollback_log.head.number != raw.mark(_APPLIED)
    )
    if in_progress and rollback_log.mark(_LOAD) != loaded_at_iso:
        raise RuntimeError(
            f"first finish withdrawing the load of {rollback_log.mark(_LOAD)}"
        )
    if not in_progress:
        changes = plan_rollback(history.read(), loaded_at)
        rollback_log = warehouse.table(WITHDRAWAL, changes.schema)
        raw_row_count = raw.read().filter(is_from_load(loaded_at)).count()
        rollback_log.replace(
            changes, **{_LOAD: loaded_at_iso, _RAW_ROWS: raw_row_count}
        )
        _apply_to_history(history, rollback_log)
    _apply_to_raw(raw, rollback_log, loaded_at)
    log.info("withdrew %d raw rows of load %s", rollback_log.mark(_RAW_ROWS), loaded_at)

    changes = rollback_log.read()
    report_columns = ["dbt_scd_id", "posting_id", VALID_FROM, VALID_TO]
    unchanged = (
        history.read()
        .join(changes, "dbt_scd_id", "left_anti")
        .select(*report_columns, F.lit(KEPT))
    )
    return changes.union(unchanged).withColumns(
        {
            "withdrawn_load": timestamp_ntz_literal(loaded_at),
            "raw_rows_removed": F.lit(rollback_log.mark(_RAW_ROWS)).cast("long"),
        }
    )


def _apply_to_history(history: Table, rollback_log: Table) -> None:
    metadata = {_APPLIED: rollback_log.head.number}
    if not rollback_log.count():
        history.commit(history.head.parts, **metadata)
        return
    changes = rollback_log.read().select(
        "dbt_scd_id", "action", F.col(VALID_TO).alias("until")
    )

    def apply_changes(versions: DataFrame) -> DataFrame:
        valid_to = F.when(F.col("action").isNull(), F.col(VALID_TO)).otherwise(
            F.col("until")
        )
        joined = versions.join(changes, "dbt_scd_id", "left")
        return joined.filter(
            is_distinct_from(F.col("action"), F.lit(REMOVED))
        ).withColumn(VALID_TO, valid_to)

    revise_history(history, apply_changes, **metadata)


def _apply_to_raw(raw: Table, rollback_log: Table, loaded_at: datetime | None) -> None:
    """Delete the load's rows from the raw table, rewriting only the parts that contain them."""
    parts = list(raw.head.parts)
    if rollback_log.mark(_RAW_ROWS):
        parent_dir = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
        dir_rows = (
            raw.read()
            .filter(is_from_load(loaded_at))
            .select(parent_dir)
            .distinct()
            .collect()
        )
        load_dirs = {unquote(urlsplit(path).path) for (path,) in dir_rows}

        def contains_load(path: str) -> bool:
            return any(
                f"{load_dir}/".startswith(f"{path}/") or load_dir == dirname(path)
                for load_dir in load_dirs
            )

        affected_parts = [
            part for part in parts if contains_load(urlsplit(part.path).path)
        ]
        rewritten_part = raw.write(
            raw.read(affected_parts).filter(~is_from_load(loaded_at))
        )
        parts = [
            part
            for part in [*parts, rewritten_part]
            if part.rows and part not in affected_parts
        ]
    raw.commit(parts, **{_APPLIED: rollback_log.head.number})
