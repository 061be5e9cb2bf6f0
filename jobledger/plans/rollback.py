"""Plan the changes to the version history needed to roll back a load."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.times import timestamp_ntz_literal
from jobledger.operators.joins import lookup_join
from jobledger.plans.history import VALID_TO, VALID_FROM
from jobledger.plans.postings import drop_null_ids, drop_null_load_times
from jobledger.scratch import materialize, temporary_results

REMOVED = "removed"
REOPENED = "reopened"
EXTENDED = "extended"
KEPT = "kept"

_END_JOIN_KEYS = ["posting_id", VALID_TO]


def is_from_load(loaded_at: datetime | None) -> Column:
    """Return a predicate for rows from the given load. None matches no rows."""
    return F.coalesce(
        F.col("loaded_at") == timestamp_ntz_literal(loaded_at), F.lit(False)
    )


def find_load_with_most_versions(
    captures: DataFrame, history: DataFrame
) -> datetime | None:
    """Return the raw table's load time with the most versions, preferring the latest on ties."""
    version_counts = history.groupBy("loaded_at").count()
    loads = (
        drop_null_load_times(captures)
        .select("loaded_at")
        .distinct()
        .join(version_counts, "loaded_at")
    )
    top_load = loads.orderBy(F.desc("count"), F.desc("loaded_at")).first()
    return top_load and top_load["loaded_at"]


def plan_rollback(history: DataFrame, loaded_at: datetime | None) -> DataFrame:
    """Return the versions affected by a rollback, with their `action` and new `dbt_valid_to`.

    Versions from the load are removed. A version they superseded is extended or reopened to cover
    their validity intervals, across any number of consecutive removed versions.
    """
    output_columns = ["dbt_scd_id", "posting_id", VALID_FROM]
    removed = history.filter(is_from_load(loaded_at))
    remaining = history.filter(~is_from_load(loaded_at)).select(
        *output_columns, VALID_TO
    )
    predecessors = lookup_join(
        remaining, _merge_removed_intervals(removed), _END_JOIN_KEYS, "inner"
    )
    action = (
        F.when(F.col("until").isNull(), REOPENED).otherwise(EXTENDED).alias("action")
    )
    return removed.select(
        *output_columns, VALID_TO, F.lit(REMOVED).alias("action")
    ).union(predecessors.select(*output_columns, "until", action))


def _merge_removed_intervals(removed: DataFrame) -> DataFrame:
    """Find the end (`until`) of the contiguous removed intervals for each posting and start time.

    Each iteration joins every interval to its successor, doubling the number of versions covered.
    """
    non_empty = drop_null_ids(removed).filter(
        F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.col(VALID_FROM))
    )
    interval_end = F.when(~F.bool_or(F.col(VALID_TO).isNull()), F.max(VALID_TO)).alias(
        "until"
    )
    intervals = (
        non_empty.groupBy("posting_id", VALID_FROM)
        .agg(interval_end)
        .withColumnRenamed(VALID_FROM, VALID_TO)
    )
    with temporary_results() as temp_results:
        intervals = materialize(intervals, "vacancies")
        while True:
            next_intervals = intervals.select(
                "posting_id",
                F.col(VALID_TO).alias("until"),
                F.struct("until").alias("next"),
            )
            joined = lookup_join(intervals, next_intervals, ["posting_id", "until"])
            if joined.filter(F.col("next").isNotNull()).isEmpty():
                return temp_results.keep(intervals)
            merged_end = F.coalesce("next", F.struct("until"))["until"].alias("until")
            merged = materialize(
                joined.select(*_END_JOIN_KEYS, merged_end), "vacancies"
            )
            temp_results.release(intervals)
            intervals = merged
