"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.operators.sizing import merge_group
from jobledger.plans.loads import load_day
from jobledger.plans.postings import drop_null_load_times

# 2^14 HyperLogLog buckets give a standard error of 0.8%, in at most 16 KB.
_HLL_BITS = 14

# With this many counters, the error in a title's count is below 0.05% of the total row count.
_TITLE_COUNTERS = 10_000


def _distinct_sketch(column_name: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    hashed = F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name))
    return F.hll_sketch_agg(hashed, _HLL_BITS)


def daily_summaries(captures: DataFrame) -> DataFrame:
    """Compute row counts and HLL sketches of ids and companies per load day and category."""
    return (
        drop_null_load_times(captures)
        .groupBy(load_day(), "category")
        .agg(
            F.count("*").alias("captures"),
            _distinct_sketch("posting_id").alias("postings"),
            _distinct_sketch("company").alias("companies"),
        )
    )


def distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct counts per category by week, month and all time."""
    period_starts = {grain: F.trunc("load_day", grain) for grain in ("week", "month")}
    period_starts["all"] = F.lit(None).cast("date")
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        summaries.select(F.inline(F.array(*periods)), "*")
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("captures").alias("captures"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
                for name in ("postings", "companies")
            ],
        )
    )


def dominant_titles(captures: DataFrame, share: float = 0.005) -> DataFrame:
    """Estimate counts for titles that make up at least `share` of the captures with a title.

    Each task keeps a frequent-items sketch, so no titles are shuffled. The threshold is 90% of
    `share` to allow for estimation error.
    """
    threshold = share * 0.9
    num_counters = max(_TITLE_COUNTERS, round(50 / share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("title"), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_titles = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(int(1 / threshold) + 1)
    )
    return (
        captures.filter(F.col("title").isNotNull())
        .groupBy(merge_group())
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("rows"))
        .agg(top_titles.alias("leaders"), F.sum("rows").alias("total_captures"))
        .select(F.inline("leaders").alias("title", "approx_captures"), "total_captures")
        .filter(F.col("approx_captures") >= threshold * F.col("total_captures"))
    )
