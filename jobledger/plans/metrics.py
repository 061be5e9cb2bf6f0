"""Shared metric definitions for the fact table, and the views that aggregate them.

Metrics are formulas over *measures*, which are plain sums and counts. Measures are additive and
roll up to coarser grains, so every view below reads the facts once and is still exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.changes import is_distinct_from
from jobledger.functions.pay import has_salary, midpoint
from jobledger.operators.intervals import sum_over_spans
from jobledger.plans.history import VALID_TO, VALID_FROM
from jobledger.plans.marts import CALENDAR_END, CALENDAR_START


@dataclass(frozen=True)
class Metric:
    """A metric's display name and its SQL formula over `MEASURES`."""

    label: str
    formula: str


MEASURES = ["midpoint_sum", "midpoint_count", "id_count"]

METRICS = {
    "avg_salary": Metric("Average Salary", "try_divide(midpoint_sum, midpoint_count)"),
    "active_postings": Metric("Active Postings", "coalesce(id_count, 0)"),
}

ENTITIES = ["posting_id", "company", "category"]
COARSE_GRAINS = ["week", "month", "quarter", "year"]

# Supported group-by dimensions. Time grains are based on `created`, and weeks start on Monday.
GROUPINGS = {
    **{entity: entity for entity in ENTITIES},
    "metric_day": "CAST(created AS DATE)",
    **{
        f"metric_{grain}": f"trunc(CAST(created AS DATE), '{grain}')"
        for grain in COARSE_GRAINS
    },
}


def _get_definition(name: str, definitions: dict, kind: str):
    if name not in definitions:
        raise ValueError(
            f"unknown {kind} '{name}'; choose from {', '.join(definitions)}"
        )
    return definitions[name]


def grouping(name: str) -> Column:
    """Return the named grouping column. Accepts dbt names, e.g. `metric_time__day` for `metric_day`."""
    return F.expr(
        _get_definition(name.replace("_time__", "_"), GROUPINGS, "grouping")
    ).alias(name)


def metric_columns(names: Sequence[str] = tuple(METRICS)) -> list[Column]:
    """Return expressions that compute the named metrics from measure columns."""
    return [
        F.expr(_get_definition(name, METRICS, "metric").formula).alias(name)
        for name in names
    ]


def aggregate_measures(facts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate the facts into measures, grouped by `group_cols`."""
    aggs = [F.sum(midpoint()), F.count(midpoint()), F.count("posting_id")]
    return facts.groupBy(*group_cols).agg(
        *[expr.alias(name) for expr, name in zip(aggs, MEASURES)]
    )


def _measure_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURES]


def query_metrics(
    facts: DataFrame,
    metrics: Sequence[str] = tuple(METRICS),
    group_by: Sequence[str] = (),
    where: Column | str | None = None,
) -> DataFrame:
    """Compute the requested metrics. Empty groups are omitted, and nulls form their own group."""
    filtered = facts if where is None else facts.filter(where)
    return aggregate_measures(filtered, *map(grouping, group_by)).select(
        *group_by, *metric_columns(metrics)
    )


def by_time_grain(facts: DataFrame) -> DataFrame:
    """Compute the metrics for every week, month, quarter and year that has facts."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("metric_day", grain).alias("period_start"),
        )
        for grain in COARSE_GRAINS
    ]
    return (
        aggregate_measures(facts, grouping("metric_day"))
        .select(F.inline(F.array(*periods)), *MEASURES)
        .groupBy("grain", "period_start")
        .agg(*_measure_sums())
        .select("grain", "period_start", *metric_columns())
    )


def by_entity(facts: DataFrame) -> DataFrame:
    """Return the union of the metrics per posting, per company, per category and in total."""

    def select_entity_metrics(
        measures: DataFrame, entity: str, value: Column
    ) -> DataFrame:
        return measures.select(
            F.lit(entity).alias("entity"),
            value.cast("string").alias("entity_value"),
            *metric_columns(),
        )

    base_measures = aggregate_measures(facts, "company", "category")
    unioned = select_entity_metrics(
        aggregate_measures(facts, "posting_id"), "posting_id", F.col("posting_id")
    )
    for entity in ("company", "category"):
        unioned = unioned.union(
            select_entity_metrics(
                base_measures.groupBy(entity).agg(*_measure_sums()),
                entity,
                F.col(entity),
            )
        )
    return unioned.union(
        select_entity_metrics(base_measures.agg(*_measure_sums()), "total", F.lit(None))
    )


def cube(facts: DataFrame) -> DataFrame:
    """Compute a metrics cube over company, category and month. Grouping flags identify subtotals."""
    flags = {
        "by_company": "company",
        "by_category": "category",
        "by_month": "created_month",
    }
    return (
        aggregate_measures(
            facts,
            "company",
            "category",
            grouping("metric_month").alias("created_month"),
        )
        .cube(*flags.values())
        .agg(
            *_measure_sums(),
            *[(F.grouping(column) == 0).alias(flag) for flag, column in flags.items()],
        )
        .select(*flags, *flags.values(), *metric_columns())
    )


def on_calendar(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the metrics for every calendar day, with a running total of postings."""
    daily = aggregate_measures(facts, grouping("metric_day").alias("date_day"))
    # A single partition is safe here: it holds only one row per calendar day.
    cumulative_window = Window.partitionBy(F.lit(0)).orderBy("date_day")
    return (
        calendar.join(daily, "date_day", "left")
        .select("date_day", *metric_columns())
        .withColumn(
            "postings_to_date", F.sum("active_postings").over(cumulative_window)
        )
    )


def rolling_metrics(facts: DataFrame, days: int = 28) -> DataFrame:
    """Compute the metrics and distinct company count over a rolling window of `days` days.

    Returns one row per category and day with facts. A company emits +1 on each day it has facts
    and -1 either `days` later or on its next day with facts, whichever comes first. The running
    sum of these deltas is the exact distinct count.
    """
    dated_facts = facts.filter(F.col("created").isNotNull())
    day = F.col("metric_day")
    base_measures = aggregate_measures(
        dated_facts, "category", "company", grouping("metric_day")
    )
    company_window = Window.partitionBy("category", "company").orderBy(day)
    exit_day = F.least(F.date_add(day, days), F.lead(day).over(company_window))
    company_delta = F.col("company").isNotNull().cast("long")
    entry_event = F.struct(day, company_delta.alias("step"), *MEASURES)
    exit_event = F.struct(
        F.col("until").alias("metric_day"),
        (-company_delta).alias("step"),
        *[F.lit(None).alias(name) for name in MEASURES],
    )
    daily = (
        base_measures.withColumn("until", exit_day)
        .select("category", F.inline(F.array(entry_event, exit_event)))
        .groupBy("category", day)
        .agg(F.sum("step").alias("step"), *_measure_sums())
    )
    cumulative_window = Window.partitionBy("category").orderBy(F.unix_date(day))
    rolling_window = cumulative_window.rangeBetween(1 - days, 0)
    return (
        daily.select(
            "category",
            day,
            F.col("midpoint_count").isNotNull().alias("has_facts"),
            *[F.sum(name).over(rolling_window).alias(name) for name in MEASURES],
            F.sum("step").over(cumulative_window).alias("company_count"),
        )
        .filter("has_facts")
        .select("category", day, *metric_columns(), "company_count")
    )


def month_over_month(facts: DataFrame) -> DataFrame:
    """Compare each category's monthly metrics with the previous calendar month."""
    dated_facts = facts.filter(F.col("created").isNotNull())
    monthly = aggregate_measures(
        dated_facts, "category", grouping("metric_month").alias("created_month")
    ).select("category", "created_month", *metric_columns())
    window = Window.partitionBy("category").orderBy("created_month")
    is_consecutive = ~is_distinct_from(
        F.lag("created_month").over(window), F.add_months("created_month", -1)
    )
    previous_postings = F.when(
        is_consecutive, F.lag("active_postings").over(window)
    ).otherwise(0)
    return monthly.withColumns(
        {
            "previous_avg_salary": F.when(
                is_consecutive, F.lag("avg_salary").over(window)
            ),
            "previous_postings": previous_postings,
        }
    ).withColumn("salary_ratio", F.try_divide("avg_salary", "previous_avg_salary"))


def restated_daily(history: DataFrame) -> DataFrame:
    """Compute metrics per category as of each midnight, through the day after the last snapshot."""
    num_days = (CALENDAR_END - CALENDAR_START).days

    def to_day_offset(timestamp: Column) -> Column:
        return F.datediff(timestamp.cast("date"), F.lit(CALENDAR_START))

    def ceil_to_day_offset(timestamp: Column) -> Column:
        is_after_midnight = timestamp > timestamp.cast("date").cast("timestamp_ntz")
        return to_day_offset(timestamp) + is_after_midnight.cast("int")

    intervals = aggregate_measures(
        history.filter(has_salary()),
        "category",
        F.greatest(ceil_to_day_offset(F.col(VALID_FROM)), F.lit(0)).alias("start"),
        F.least(ceil_to_day_offset(F.col(VALID_TO)), F.lit(num_days)).alias("end"),
    )
    last_day = history.agg(to_day_offset(F.max(VALID_FROM)) + 1).scalar()
    return (
        sum_over_spans(intervals, ["category"], MEASURES, num_days)
        .filter(F.col("point") <= last_day)
        .select(
            F.date_add(F.lit(CALENDAR_START), F.col("point")).alias("date_day"),
            "category",
            *metric_columns(),
        )
    )
