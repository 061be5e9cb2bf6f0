"""Build and incrementally update the SCD Type 2 history.

A *chain* is the sequence of versions derived from a set of captures: postings with
`dbt_valid_from`, `dbt_valid_to` and a 1-based `version_number`. A snapshot produces one version
per posting; a backlog of runs can produce several. `compute_history_changes` computes the changes
needed to merge any chain into the stored history.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.changes import is_distinct_from
from jobledger.functions.times import timestamp_ntz_literal
from jobledger.operators.changesets import ADDED, CHANGE_KIND, CHANGED
from jobledger.operators.joins import find_hot_keys, has_hot_keys, lookup_join
from jobledger.operators.pick import first_per_key
from jobledger.operators.timelines import apply_over_timelines, with_neighbours
from jobledger.operators.unions import union_by_name
from jobledger.plans.postings import (
    drop_null_ids,
    is_open,
    capture_order,
    drop_null_load_times,
)
from jobledger.schemas import CAPTURE_COLUMNS, TRACKED_COLUMNS, VERSION_COLUMNS

VALID_FROM = "dbt_valid_from"
VALID_TO = "dbt_valid_to"

_ID = ["posting_id"]


def version_id() -> Column:
    """Return a deterministic surrogate key from the posting id and the version's start time."""
    return F.md5(F.concat_ws("|", "posting_id", F.col(VALID_FROM).cast("string")))


def snapshot_chain(postings: DataFrame, run_time: datetime) -> DataFrame:
    """Build a chain from one snapshot of deduplicated postings, dropping untrackable null ids."""
    return drop_null_ids(postings).withColumns(
        {
            VALID_FROM: timestamp_ntz_literal(run_time),
            VALID_TO: timestamp_ntz_literal(None),
            "version_number": F.lit(1).cast("long"),
        }
    )


def capture_chain(captures: DataFrame, first_run: datetime | None = None) -> DataFrame:
    """Build, in a single pass, the chain equivalent to taking a snapshot after every load.

    If `first_run` is set, snapshots start at that load, which includes all earlier captures.
    `created` remains a string.
    """
    tracked_values = F.struct(*TRACKED_COLUMNS)

    def build_versions(df: DataFrame) -> DataFrame:
        deduplicated = first_per_key(df, ["posting_id", VALID_FROM], capture_order())
        with_previous = with_neighbours(
            deduplicated, "posting_id", VALID_FROM, tracked_values
        )
        changes = with_previous.filter(
            is_distinct_from(tracked_values, F.col("previous"))
        )
        return with_neighbours(
            changes, "posting_id", VALID_FROM, F.col(VALID_FROM)
        ).select(
            *CAPTURE_COLUMNS,
            VALID_FROM,
            F.col("following").alias(VALID_TO),
            F.col("position").alias("version_number"),
        )

    snapshot_time = F.greatest("loaded_at", timestamp_ntz_literal(first_run))
    valid_captures = drop_null_load_times(drop_null_ids(captures)).withColumn(
        VALID_FROM, snapshot_time
    )
    return apply_over_timelines(
        valid_captures, "posting_id", VALID_FROM, build_versions
    )


def as_versions(chain: DataFrame) -> DataFrame:
    """Convert a typed chain to the history table schema."""
    with_metadata = chain.withColumns(
        {"dbt_scd_id": version_id(), "dbt_updated_at": F.col(VALID_FROM)}
    )
    return with_metadata.select(*VERSION_COLUMNS)


def compute_history_changes(history: DataFrame, chain: DataFrame) -> DataFrame:
    """Return the versions `changed` or `added` by merging a typed chain into the history.

    An open version whose tracked columns match its posting's first new version is used in place of
    that version and keeps its own untracked values. Any other open version of that posting is
    closed at the start of the chain. Postings missing from the chain stay open.

    Both sides are shuffled once by id, and a single merge emits both closed and inserted rows. A
    chain that was deduplicated by id is already partitioned by id and is not shuffled again.
    """
    is_first = F.col("version_number") == 1
    open_versions = drop_null_ids(history).filter(is_open())
    old = _as_version_struct(open_versions, "old")
    new = _as_version_struct(as_versions(chain.filter(is_first)), "new")
    later_versions = as_versions(chain.filter(~is_first)).withColumn(
        CHANGE_KIND, F.lit(ADDED)
    )
    if not has_hot_keys(open_versions, _ID):
        return union_by_name([_merge(old, new), later_versions])
    hot_keys = find_hot_keys(open_versions, _ID)
    cold_changes = _merge(hot_keys.cold(old), hot_keys.cold(new))
    return union_by_name(
        [
            cold_changes,
            _merge_hot_keys(hot_keys.hot(old), hot_keys.hot(new)),
            later_versions,
        ]
    )


def _as_version_struct(versions: DataFrame, name: str) -> DataFrame:
    return versions.selectExpr(*_ID, f"struct({', '.join(VERSION_COLUMNS)}) AS {name}")


def _matches_open_version() -> Column:
    conditions = [f"old.{name} <=> new.{name}" for name in TRACKED_COLUMNS]
    return F.expr(" AND ".join(["old IS NOT NULL", *conditions]))


def _closed_version() -> Column:
    """Return the old version with `dbt_valid_to` set, or null if it stays open."""
    valid_to = F.when(_matches_open_version(), F.col("new")[VALID_TO]).otherwise(
        F.col("new")[VALID_FROM]
    )
    closed = (
        F.col("old")
        .withField(VALID_TO, valid_to)
        .withField(CHANGE_KIND, F.lit(CHANGED))
    )
    return F.when(valid_to.isNotNull(), closed)


def _added_version() -> Column:
    return F.col("new").withField(CHANGE_KIND, F.lit(ADDED))


def _explode_versions(df: DataFrame, *versions: Column) -> DataFrame:
    exploded = df.select(F.explode(F.array(*versions)).alias("version"))
    return exploded.filter(F.isnotnull("version")).select("version.*")


def _merge(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the closed and added versions from joining new versions to open ones.

    A corrupt history can have several open versions per id. The window adds each new version at
    most once and does not need the rows in any particular order.
    """
    id_window = Window.partitionBy(*_ID)
    row_number = F.count("*").over(
        id_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    should_insert = (row_number == 1) & ~F.bool_or(_matches_open_version()).over(
        id_window
    )
    joined = new.join(old, _ID, "left").withColumn("opens", should_insert)
    return _explode_versions(
        joined, _closed_version(), F.when(F.col("opens"), _added_version())
    )


def _merge_hot_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Broadcast variant of `_merge` for the bounded set of ids too skewed for a single task."""
    joined = old.join(F.broadcast(new), _ID)
    matched_ids = joined.filter(_matches_open_version()).select(*_ID).distinct()
    return union_by_name(
        [
            _explode_versions(joined, _closed_version()),
            _explode_versions(
                new.join(matched_ids, _ID, "left_anti"), _added_version()
            ),
        ]
    )


def flag_expired(
    history: DataFrame, captures: DataFrame, since: datetime | None
) -> DataFrame:
    """Flag open versions as `expired` if their posting has no capture at or after `since`."""
    recent_ids = (
        drop_null_ids(captures)
        .filter(F.col("loaded_at") >= timestamp_ntz_literal(since))
        .select("posting_id", F.lit(True).alias("_seen"))
        .distinct()
    )
    open_versions = lookup_join(history.filter(is_open()), recent_ids, ["posting_id"])
    return (
        history.filter(~is_open())
        .withColumn("expired", F.lit(False))
        .unionByName(
            open_versions.withColumn("expired", F.col("_seen").isNull()).drop("_seen")
        )
    )
