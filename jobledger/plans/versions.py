"""Queries over the SCD Type 2 history. None of them assumes that version chains are valid."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.changes import is_distinct_from, tracked_state
from jobledger.functions.pay import has_salary, midpoint
from jobledger.functions.times import days_between, timestamp_ntz_literal
from jobledger.operators.intervals import point_in_time_join
from jobledger.operators.joins import lookup_join
from jobledger.operators.pick import first_per_key
from jobledger.operators.timelines import apply_over_timelines, with_neighbours
from jobledger.operators.unions import union_by_name
from jobledger.plans.history import VALID_TO, VALID_FROM
from jobledger.plans.postings import drop_null_ids, is_open, latest_captures
from jobledger.schemas import TRACKED_COLUMNS

UNTRACKED_LABELS = ["title", "company", "location", "category"]
SALARY_BOUNDS = ["salary_min", "salary_max"]
DROPPED = "dropped"


def valid_at(timestamp: datetime) -> Column:
    """Return a predicate for versions valid at `timestamp` (start inclusive, end exclusive)."""
    return (F.col(VALID_FROM) <= timestamp_ntz_literal(timestamp)) & (
        is_open() | (F.col(VALID_TO) > timestamp_ntz_literal(timestamp))
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions that were valid at `timestamp`."""
    return history.filter(valid_at(timestamp))


def pay_at(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Compute total and salaried posting counts and average salary per timestamp and category."""
    valid_timestamps = F.array(
        *[F.when(valid_at(ts), timestamp_ntz_literal(ts)) for ts in set(timestamps)]
    )
    return (
        history.select(
            F.explode(valid_timestamps).alias("as_of"),
            "category",
            midpoint().alias("pay"),
        )
        .filter(F.isnotnull("as_of"))
        .groupBy("as_of", "category")
        .agg(
            F.count("*").alias("postings"),
            F.count("pay").alias("salaried"),
            F.avg("pay").alias("avg_salary"),
        )
    )


def latest_open_versions(history: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `columns` from the latest open version for each non-null posting id."""
    versions = (
        drop_null_ids(history)
        .filter(is_open())
        .select("posting_id", VALID_FROM, *columns)
    )
    return first_per_key(versions, ["posting_id"], [F.desc(VALID_FROM)]).drop(
        VALID_FROM
    )


def lookup_versions_as_of(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """Join each (posting, time) lookup to the version valid at that time, or nulls if unmatched."""
    version_columns = ["dbt_scd_id", "title", *SALARY_BOUNDS, VALID_FROM, VALID_TO]
    versions = history.select("posting_id", *version_columns)
    joined = point_in_time_join(
        lookups, versions, "posting_id", "as_of", VALID_FROM, VALID_TO
    )
    return joined.select(*lookups.columns, *version_columns)


def pending_changes(captures: DataFrame, history: DataFrame) -> DataFrame:
    """Preview each posting's change type and changed tracked columns for the next snapshot."""
    source = latest_captures(drop_null_ids(captures), ["posting_id", *TRACKED_COLUMNS])
    joined = source.select("posting_id", tracked_state().alias("new")).join(
        latest_open_versions(history, tracked_state().alias("old")),
        "posting_id",
        "full",
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "absent")
        .when(old != new, "changed")
        .otherwise("unchanged")
    )
    is_matched = old.isNotNull() & new.isNotNull()
    return joined.select(
        "posting_id",
        change_kind.alias("change_kind"),
        *[
            F.when(is_matched, is_distinct_from(old[name], new[name])).alias(
                f"{name}_changed"
            )
            for name in TRACKED_COLUMNS
        ],
    )


def net_changes(history: DataFrame, earlier: datetime, later: datetime) -> DataFrame:
    """Return postings whose tracked state differs between two timestamps, in one history scan."""
    timestamped_state = F.struct(VALID_FROM, tracked_state().alias("state"))
    states = (
        drop_null_ids(history)
        .filter(valid_at(earlier) | valid_at(later))
        .select("posting_id", VALID_FROM, VALID_TO, timestamped_state.alias("dated"))
        .groupBy("posting_id")
        .agg(
            F.max(F.when(valid_at(earlier), F.col("dated")))["state"].alias("old"),
            F.max(F.when(valid_at(later), F.col("dated")))["state"].alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    description_changed = F.when(
        change_kind == "changed",
        is_distinct_from(old["description"], new["description"]),
    )
    return states.filter(is_distinct_from(old, new)).select(
        "posting_id",
        change_kind.alias("change_kind"),
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in SALARY_BOUNDS
        ],
        description_changed.alias("description_changed"),
    )


def _with_adjacent_versions(versions: DataFrame, value: Column) -> DataFrame:
    """Add the lag (`previous`) and lead (`following`) of `value` per posting, dropping null ids."""

    def add_neighbours(timelines: DataFrame) -> DataFrame:
        return with_neighbours(timelines, "posting_id", VALID_FROM, value)

    return apply_over_timelines(
        drop_null_ids(versions), "posting_id", VALID_FROM, add_neighbours
    )


def salary_changes(history: DataFrame) -> DataFrame:
    """Return one event for each version whose salary differs from the previous version."""
    previous = F.col("previous")
    transitions = _with_adjacent_versions(
        history.select("posting_id", "company", VALID_FROM, *SALARY_BOUNDS),
        F.struct(VALID_FROM, *SALARY_BOUNDS),
    ).filter(previous.isNotNull())
    events = transitions.select(
        "posting_id",
        F.col(VALID_FROM).alias("changed_at"),
        "company",
        *[previous[name].alias(f"old_{name}") for name in SALARY_BOUNDS],
        *[F.col(name).alias(f"new_{name}") for name in SALARY_BOUNDS],
        days_between(previous[VALID_FROM], F.col(VALID_FROM)).alias(
            "days_since_previous"
        ),
    )
    min_changed, max_changed = [
        is_distinct_from(F.col(f"old_{name}"), F.col(f"new_{name}"))
        for name in SALARY_BOUNDS
    ]
    has_old_salary = has_salary("old_")
    has_new_salary = has_salary("new_")
    change_kind = (
        F.when(~has_old_salary & ~has_new_salary, "incomplete")
        .when(~has_old_salary, "disclosed")
        .when(~has_new_salary, "withdrawn")
        .when(midpoint("new_") > midpoint("old_"), "raise")
        .when(midpoint("new_") < midpoint("old_"), "cut")
        .otherwise("reshaped")
    )
    return events.filter(min_changed | max_changed).select(
        *events.columns[:-1], change_kind.alias("change_kind"), "days_since_previous"
    )


def find_chain_violations(history: DataFrame) -> DataFrame:
    """Check version chain integrity and return one row per version and violation."""
    versions = history.select(
        "dbt_scd_id", "posting_id", VALID_FROM, VALID_TO, tracked_state().alias("state")
    )
    null_id_versions = versions.filter(F.col("posting_id").isNull())
    with_adjacent = union_by_name(
        [
            _with_adjacent_versions(versions, F.struct(VALID_FROM, "state")),
            null_id_versions,
        ]
    )
    has_id = F.col("posting_id").isNotNull()
    valid_to = F.col(VALID_TO)
    successor = F.col("following")
    checks = {
        "null_id": ~has_id,
        "empty_interval": valid_to <= F.col(VALID_FROM),
        "left_open": valid_to.isNull() & successor.isNotNull(),
        "overlap": valid_to > successor[VALID_FROM],
        "gap": valid_to < successor[VALID_FROM],
        "no_change": F.col("state") == successor["state"],
        "closed_last": has_id & successor.isNull() & valid_to.isNotNull(),
    }
    violations = F.array(
        *[F.when(condition, name) for name, condition in checks.items()]
    )
    violation = F.explode(F.array_compact(violations)).alias("problem")
    return with_adjacent.select("dbt_scd_id", violation, "posting_id", VALID_FROM)


def chain_repairs(history: DataFrame) -> DataFrame:
    """Plan the repairs that eliminate overlapping versions for each non-null posting id.

    A version with an empty interval is `dropped`. One that overlaps its successor is `closed` (if
    open) or `shortened` at the successor's start. Gaps are kept because expiry also creates them.
    """
    versions = drop_null_ids(history).select(
        "dbt_scd_id", "posting_id", VALID_FROM, VALID_TO
    )
    is_empty = F.coalesce(F.col(VALID_TO) <= F.col(VALID_FROM), F.lit(False))
    next_valid_from = F.col("following")
    overlapping = _with_adjacent_versions(
        versions.filter(~is_empty), F.col(VALID_FROM)
    ).filter(
        next_valid_from.isNotNull() & (is_open() | (F.col(VALID_TO) > next_valid_from))
    )
    repair = F.when(is_empty, DROPPED).when(is_open(), "closed").otherwise("shortened")
    return union_by_name([overlapping, versions.filter(is_empty)]).select(
        *versions.columns,
        repair.alias("repair"),
        next_valid_from.alias("repaired_valid_to"),
    )


def stale_labels(history: DataFrame, captures: DataFrame) -> DataFrame:
    """Find stale untracked values in open versions whose tracked columns have not changed."""
    required_columns = ["posting_id", *UNTRACKED_LABELS, *TRACKED_COLUMNS]

    def build_comparison_struct(alias: str) -> Column:
        return F.struct(*UNTRACKED_LABELS, tracked_state().alias("state")).alias(alias)

    stored = (
        drop_null_ids(history)
        .filter(is_open())
        .select("dbt_scd_id", "posting_id", build_comparison_struct("stored"))
    )
    latest = latest_captures(drop_null_ids(captures), required_columns).select(
        "posting_id", build_comparison_struct("latest")
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("stored")[name].alias("stored_value"),
            F.col("latest")[name].alias("latest_value"),
        )
        for name in UNTRACKED_LABELS
    ]
    return (
        lookup_join(stored, latest, ["posting_id"], "inner")
        .filter(F.col("stored.state") == F.col("latest.state"))
        .select("dbt_scd_id", "posting_id", F.inline(F.array(*comparisons)))
        .filter(is_distinct_from(F.col("stored_value"), F.col("latest_value")))
    )
