"""Streaming monitors for captures: daily metrics, load quality and salary alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger import schemas
from jobledger.functions.changes import is_distinct_from
from jobledger.functions.pay import has_salary
from jobledger.functions.times import parse_time
from jobledger.jobs.incremental import find_superseding_rows
from jobledger.operators.filters import KeyBloomFilter
from jobledger.operators.joins import join_on, lookup_join, prefilter_by_keys
from jobledger.operators.unions import union_by_name
from jobledger.plans.metrics import grouping, query_metrics
from jobledger.plans.postings import drop_null_ids, latest_captures, stage
from jobledger.plans.versions import SALARY_BOUNDS, latest_open_versions
from jobledger.scratch import materialize
from jobledger.storage import Table, Warehouse
from jobledger.streaming.runner import MicroBatch, run_stream

METRIC_POSTINGS = "live.metric_postings"
DAILY_METRICS = "live.daily_metrics"
RUN_COUNTS = "live.run_tallies"
LOAD_QUALITY = "live.load_quality"
SALARY_ALERTS = "live.salary_alerts"

_POSTING_KEY = ["posting_id"]
_METRIC_GROUP_KEY = ["metric_day", "category"]
_CAPTURE_KEY = ["loaded_at", "posting_id"]
_COUNT_COLUMNS = ["captures", "null_ids", "null_titles", "missing_salaries"]
_ALERT_KEY = [*_POSTING_KEY, *SALARY_BOUNDS]
_ALERT_SCHEMA = schemas.build_struct(
    posting_id=schemas.TEXT,
    salary_min=schemas.MONEY,
    salary_max=schemas.MONEY,
    old_salary_min=schemas.MONEY,
    old_salary_max=schemas.MONEY,
    company=schemas.TEXT,
)


def _compute_daily_metrics(
    latest_postings: DataFrame, group_filter: KeyBloomFilter | None = None
) -> DataFrame:
    with_salary = stage(latest_postings.filter(has_salary())).select(
        "*", grouping("metric_day")
    )
    return query_metrics(
        group_filter.narrow(with_salary) if group_filter else with_salary,
        group_by=_METRIC_GROUP_KEY,
    )


def _get_affected_groups(changes: DataFrame) -> KeyBloomFilter:
    """Build a Bloom filter of the changed postings' old and new (day, category) groups."""
    columns = ["created", "category"]
    old_and_new = changes.select(*columns).union(
        changes.select("displaced.*").select(*columns)
    )
    parsed = old_and_new.withColumn("created", parse_time(F.col("created")))
    return KeyBloomFilter(
        parsed.select(grouping("metric_day"), "category"), _METRIC_GROUP_KEY
    )


def track_daily_metrics(
    warehouse: Warehouse, captures: DataFrame, every: str | None = None
) -> Table:
    """Maintain metrics by creation day and category, using each posting's latest capture.

    Each batch recomputes the old and new groups of its postings. Re-aggregating them, instead of
    subtracting old contributions, prevents rounding errors from accumulating.
    """
    postings = warehouse.table(METRIC_POSTINGS, schemas.CAPTURE_SCHEMA, _POSTING_KEY)
    metrics = warehouse.table(
        DAILY_METRICS, _compute_daily_metrics(captures).schema, _METRIC_GROUP_KEY
    )

    def process_batch(batch: MicroBatch) -> None:
        incoming = latest_captures(drop_null_ids(batch.rows))
        if not postings.head.parts:
            part = postings.write_changes(incoming)
            old_metrics = metrics.read()
            new_metrics = _compute_daily_metrics(postings.read_changes(part))
        else:
            changes = find_superseding_rows(
                postings, materialize(incoming, "batch", warehouse.spark)
            )
            part = postings.write_changes(changes)
            affected_groups = _get_affected_groups(changes)
            old_metrics = affected_groups.narrow(metrics.read())
            new_metrics = _compute_daily_metrics(
                postings.read([*postings.head.parts, part]), affected_groups
            )
        if not batch.is_in(metrics):
            metrics.revise(old_metrics, new_metrics, **batch.marks)
        postings.commit_changes(part, **batch.marks)

    run_stream(captures, postings, process_batch, every=every)
    return metrics.create()


def _aggregate_quality_counts(captures: DataFrame) -> DataFrame:
    return captures.groupBy(*_CAPTURE_KEY).agg(
        F.count("*").alias("captures"),
        F.count_if(F.col("posting_id").isNull()).alias("null_ids"),
        F.count_if(F.col("title").isNull()).alias("null_titles"),
        F.count_if(~has_salary()).alias("missing_salaries"),
    )


def _compute_quality_by_run(counts: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "repeated_ids")]
    passed = F.col("loaded_at").isNotNull() & (
        F.col("null_ids") + F.col("null_titles") == 0
    )
    return counts.groupBy("loaded_at").agg(*totals).withColumn("passed", passed)


def track_load_quality(
    warehouse: Warehouse, captures: DataFrame, every: str | None = None
) -> Table:
    """Maintain per-load counts of nulls, missing salaries and duplicate ids.

    Each batch adds its counts to the report. Counts are also logged per run and posting, so an id
    is counted as a duplicate exactly once, in the batch that contains its second row.
    """
    count_log = warehouse.table(RUN_COUNTS, _aggregate_quality_counts(captures).schema)
    empty_counts = count_log.read([]).withColumn("repeated_ids", F.lit(0))
    report = warehouse.table(LOAD_QUALITY, _compute_quality_by_run(empty_counts).schema)

    def process_batch(batch: MicroBatch) -> None:
        part = count_log.write(_aggregate_quality_counts(batch.rows))
        batch_counts = count_log.read([part])
        logged_counts = prefilter_by_keys(count_log.read(), batch_counts, _CAPTURE_KEY)
        prior_totals = logged_counts.groupBy(*_CAPTURE_KEY).agg(
            F.sum("captures").alias("earlier")
        )
        prior_count = F.coalesce("earlier", F.lit(0))
        is_new_duplicate = (
            F.isnotnull("posting_id")
            & (prior_count < 2)
            & (prior_count + F.col("captures") >= 2)
        )
        increments = join_on(
            batch_counts, prior_totals, _CAPTURE_KEY, "left", nulls_match=True
        ).select(
            "loaded_at",
            *_COUNT_COLUMNS,
            is_new_duplicate.cast("long").alias("repeated_ids"),
        )
        if not batch.is_in(report):
            report.replace(
                _compute_quality_by_run(union_by_name([report.read(), increments])),
                **batch.marks,
            )
        count_log.add(part, **batch.marks)

    run_stream(captures, count_log, process_batch, every=every)
    return report.create()


def _detect_salary_changes(salaries: DataFrame, history: DataFrame) -> DataFrame:
    old_bounds = [F.col(name).alias(f"old_{name}") for name in SALARY_BOUNDS]
    baselines = latest_open_versions(
        prefilter_by_keys(history, salaries, _POSTING_KEY), *old_bounds, "company"
    )
    min_changed, max_changed = [
        is_distinct_from(F.col(name), F.col(f"old_{name}")) for name in SALARY_BOUNDS
    ]
    return lookup_join(salaries, baselines, _POSTING_KEY, "inner").filter(
        min_changed | max_changed
    )


def alert_on_pay(
    warehouse: Warehouse,
    captures: DataFrame,
    history: DataFrame,
    every: str | None = None,
) -> Table:
    """Append one alert per posting and salary range that differs from its open version."""
    alerts = warehouse.table(SALARY_ALERTS, _ALERT_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        distinct_salaries = drop_null_ids(batch.rows).select(*_ALERT_KEY).distinct()
        salaries = materialize(distinct_salaries, "offers", warehouse.spark)
        existing_alerts = prefilter_by_keys(
            alerts.read(), salaries, _POSTING_KEY
        ).select(*_ALERT_KEY)
        new_alerts = join_on(
            _detect_salary_changes(salaries, history),
            existing_alerts,
            _ALERT_KEY,
            "left_anti",
            nulls_match=True,
        )
        alerts.append(new_alerts, **batch.marks)

    run_stream(captures, alerts, process_batch, every=every)
    return alerts
