"""Reports on load activity and posting lifetimes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.changes import is_distinct_from, tracked_state
from jobledger.functions.times import days_between, parse_time
from jobledger.operators.joins import lookup_join, prefilter_by_keys
from jobledger.operators.unions import sum_by_key
from jobledger.plans.postings import (
    drop_null_ids,
    latest_captures,
    drop_null_load_times,
)
from jobledger.schemas import TRACKED_COLUMNS

# A posting that reappears after a gap longer than this starts a new session.
MAX_SESSION_GAP = timedelta(days=14)


def load_day() -> Column:
    return F.col("loaded_at").cast("date").alias("load_day")


def lifetimes(captures: DataFrame) -> DataFrame:
    """Compute each posting's first and last seen times, capture counts and discovery lag."""
    first_seen = F.col("first_seen")
    last_seen = F.col("last_seen")
    first_created = F.col("first_created")
    return (
        drop_null_load_times(drop_null_ids(captures))
        .groupBy("posting_id")
        .agg(
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
            F.count("*").alias("captures"),
            F.count_distinct("loaded_at").alias("runs"),
            F.min(parse_time(F.col("created"))).alias("first_created"),
        )
        .select(
            "posting_id",
            first_seen,
            last_seen,
            "captures",
            "runs",
            (days_between(first_seen, last_seen) + 1).alias("days_listed"),
            first_created,
            days_between(first_created, first_seen).alias("days_to_discovery"),
        )
    )


def listing_survival(
    captures: DataFrame, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Estimate the share of postings still listed after each duration in days, per category.

    Uses the Kaplan-Meier (1958) estimator. A posting has ended if it was last seen more than
    `max_gap` before the latest load. The rest are right-censored and count only while at risk;
    averaging their observed lifetimes would underestimate listing duration. A posting is assigned
    the category from its first run, or the minimum category if that run has several.
    """
    valid_captures = drop_null_load_times(drop_null_ids(captures))
    sort_key = F.struct(
        "loaded_at", F.isnull("category").alias("unlabelled"), "category"
    )
    postings = valid_captures.groupBy("posting_id").agg(
        F.min(sort_key).alias("debut"), F.max("loaded_at").alias("last_seen")
    )
    last_load = captures.agg(F.max("loaded_at")).scalar()
    # Window partitions stay small: one row per distinct duration in days.
    ascending_window = Window.partitionBy("category").orderBy("days_listed")
    descending_window = Window.partitionBy("category").orderBy(F.desc("days_listed"))
    conditional_survival = 1 - F.col("ended") / F.col("at_risk")
    return (
        postings.select(
            "debut.category",
            (days_between(F.col("debut.loaded_at"), F.col("last_seen")) + 1).alias(
                "days_listed"
            ),
            (last_load - F.col("last_seen") > F.lit(max_gap)).alias("has_ended"),
        )
        .groupBy("category", "days_listed")
        .agg(
            F.count_if("has_ended").alias("ended"),
            F.count_if(~F.col("has_ended")).alias("running"),
        )
        .withColumn(
            "at_risk", F.sum(F.col("ended") + F.col("running")).over(descending_window)
        )
        .withColumn(
            "survival",
            F.round(F.product(conditional_survival).over(ascending_window), 9),
        )
    )


def daily_activity(captures: DataFrame) -> DataFrame:
    """Count runs, captures, postings and new postings for every day from first to last load."""
    loads = drop_null_load_times(captures)
    one = F.lit(1)
    runs = loads.groupBy("loaded_at").agg(F.count("*").alias("captures"))
    date_range = runs.agg(
        F.sequence(F.min(load_day()), F.max(load_day())).alias("days")
    )
    posting_days = drop_null_ids(loads).select("posting_id", load_day()).distinct()
    first_seen_days = posting_days.groupBy("posting_id").agg(
        F.min("load_day").alias("load_day")
    )
    daily_counts = sum_by_key(
        ["load_day"],
        date_range.select(F.explode("days").alias("load_day")),
        runs.select(load_day(), one.alias("runs"), "captures"),
        posting_days.select("load_day", one.alias("postings")),
        first_seen_days.select("load_day", one.alias("new_postings")),
    )
    status = F.when(F.col("runs") == 0, "missed").when(F.col("runs") == 1, "normal")
    return daily_counts.withColumn("day_status", status.otherwise("repeated"))


def lost_edits(buffered: DataFrame, captures: DataFrame) -> DataFrame:
    """Count the rows and edits that an insert-only merge would drop, per buffered run."""
    matching_captures = prefilter_by_keys(
        drop_null_ids(captures), buffered, ["posting_id"]
    )
    existing = latest_captures(
        matching_captures, ["posting_id", *TRACKED_COLUMNS]
    ).select("posting_id", tracked_state().alias("old"))
    incoming = buffered.select("loaded_at", "posting_id", tracked_state().alias("new"))

    def any_changed(*columns: str) -> Column:
        old, new = [
            F.struct(*[F.col(side)[name] for name in columns])
            for side in ("old", "new")
        ]
        return F.bool_or(F.col("old").isNotNull() & is_distinct_from(old, new))

    per_posting = (
        lookup_join(incoming, existing, ["posting_id"])
        .groupBy("loaded_at", "posting_id")
        .agg(
            F.count("*").alias("rows"),
            F.count("old").alias("dropped"),
            any_changed("salary_min", "salary_max").alias("pay"),
            any_changed("description").alias("text"),
        )
    )
    return per_posting.groupBy("loaded_at").agg(
        F.sum("rows").alias("buffered_rows"),
        F.sum("dropped").alias("dropped_rows"),
        F.count_if("pay").alias("salary_edits"),
        F.count_if("text").alias("description_edits"),
        F.count_if(F.col("pay") | F.col("text")).alias("edited_postings"),
    )


def daily_sessions(captures: DataFrame) -> DataFrame:
    """Aggregate captures into one session per posting and day, as input for `merge_sessions`."""
    return (
        drop_null_load_times(drop_null_ids(captures))
        .groupBy("posting_id", load_day())
        .agg(
            F.min("loaded_at").alias("spell_start"),
            F.max("loaded_at").alias("spell_end"),
            F.count("*").alias("captures"),
            F.max("salary_max").alias("top_salary"),
        )
        .drop("load_day")
    )


def merge_sessions(
    sessions: DataFrame, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Merge each posting's sessions that overlap or are at most `max_gap` apart.

    `max_gap` must be at least one day. The input has at most one or two rows per posting and day,
    so the date range bounds the size of each window partition.
    """
    window = Window.partitionBy("posting_id").orderBy("spell_start", "spell_end")
    max_previous_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_after_gap", F.col("spell_start") - max_previous_end > F.lit(max_gap)
        )
        .withColumn("_spell", F.count_if("_after_gap").over(window))
        .groupBy("posting_id", "_spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("captures").alias("captures"),
            F.max("top_salary").alias("top_salary"),
        )
        .drop("_spell")
    )
