"""Range joins and aggregations that avoid a cross join of points and intervals.

An integer interval is the union of a few aligned cells, where cell `c` at level `l` is
[c * 2^l, (c + 1) * 2^l). A point lies in one cell per level, so intervals can be aggregated by
cell and matched to points with an equi-join. This is a segment tree stored as rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.times import epoch_micros
from jobledger.operators.filters import KeyBloomFilter
from jobledger.operators.joins import (
    get_hot_key_threshold,
    lookup_join,
    prefilter_by_keys,
)
from jobledger.operators.pick import first_per_key
from jobledger.operators.sizing import repartition_small_input
from jobledger.scratch import materialize

# Every timestamp lies within 2^58 microseconds of the Unix epoch.
_TIME_LEVELS = 59
_END_OF_TIME = 2**58

# Maximum number of intervals per key for the array-based join.
_MAX_ARRAY_INTERVALS = 256


def _shift_right(value: Column, level: Column) -> Column:
    return F.call_function("shiftright", value, level)


def _explode_levels(df: DataFrame, num_levels: int) -> DataFrame:
    return df.withColumn(
        "_level", F.explode(F.sequence(F.lit(0), F.lit(num_levels - 1)))
    )


def _explode_cells(
    df: DataFrame, start: Column, end: Column, num_levels: int
) -> DataFrame:
    """Explode each row into the fewest (`_level`, `_cell`) cells that exactly cover [start, end)."""
    start_cell = -_shift_right(-start, F.col("_level"))
    end_cell = _shift_right(end, F.col("_level"))
    boundary_cells = F.array(
        F.when(start_cell % 2 != 0, start_cell), F.when(end_cell % 2 != 0, end_cell - 1)
    )
    return (
        _explode_levels(df, num_levels)
        .filter(start_cell < end_cell)
        .withColumn("_cell", F.explode(boundary_cells))
        .filter(F.col("_cell").isNotNull())
    )


def sum_over_spans(
    spans: DataFrame, group_cols: Sequence[str], amount_cols: Sequence[str], length: int
) -> DataFrame:
    """Sum `amount_cols` per group and `point` over the spans with `start` <= point < `end`.

    Spans must lie within [0, length]. Points not covered by any span are omitted. Amounts are
    never subtracted, so spans that have ended leave no floating-point error in the sums.
    """
    sums = [F.sum(name).alias(name) for name in amount_cols]
    span_totals = spans.groupBy(*group_cols, "start", "end").agg(*sums)
    cells = _explode_cells(
        span_totals, F.col("start"), F.col("end"), length.bit_length()
    )
    points = F.expr(
        "sequence(shiftleft(_cell, _level), shiftleft(_cell + 1, _level) - 1)"
    )
    return (
        cells.groupBy(*group_cols, "_level", "_cell")
        .agg(*sums)
        .withColumn("point", F.explode(points))
        .groupBy(*group_cols, "point")
        .agg(*sums)
    )


def point_in_time_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each point to the latest-starting interval that has the same key and contains it.

    An interval matches when `start_col` <= `time_col` < `end_col`. A null end is open-ended, and
    intervals may overlap. Interval columns are null for unmatched points. Ties on start are broken
    by the longest interval, then by the greatest remaining column values. Keys with few intervals
    use an array search and keys with many use segment tree cells; both give the same result.
    """
    intervals = prefilter_by_keys(
        intervals.filter(F.col(key).isNotNull()), points, [key]
    )
    threshold = min(_MAX_ARRAY_INTERVALS, get_hot_key_threshold(intervals))
    hot_keys = intervals.groupBy(key).count().filter(F.col("count") > threshold)
    if hot_keys.isEmpty():
        return _join_via_arrays(points, intervals, key, time_col, start_col, end_col)

    hot_keys = materialize(hot_keys, "crowded")

    def filter_by_hot_keys(df: DataFrame, how: str) -> DataFrame:
        return materialize(lookup_join(df, hot_keys, [key], how), "side")

    cold_inputs = filter_by_hot_keys(points, "left_anti"), filter_by_hot_keys(
        intervals, "left_anti"
    )
    hot_inputs = filter_by_hot_keys(points, "left_semi"), filter_by_hot_keys(
        intervals, "left_semi"
    )
    columns = key, time_col, start_col, end_col
    return _join_via_arrays(*cold_inputs, *columns).unionByName(
        _join_via_cells(*hot_inputs, *columns)
    )


def _interval_sort_key(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> Column:
    """Pack an interval into a struct that sorts highest for the preferred match."""
    other_cols = [
        name for name in intervals.columns if name not in (key, start_col, end_col)
    ]
    return F.struct(
        start_col, F.isnull(end_col).alias("_is_open"), end_col, *other_cols
    )


def _join_via_arrays(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Implement `point_in_time_join` for keys that are known to have few intervals."""

    def contains_point(interval: Column) -> Column:
        ends_after_point = interval[end_col].isNull() | (
            interval[end_col] > F.col(time_col)
        )
        return (interval[start_col] <= F.col(time_col)) & ends_after_point

    sort_key = _interval_sort_key(intervals, key, start_col, end_col)
    timelines = intervals.groupBy(key).agg(F.collect_list(sort_key).alias("_timeline"))
    return (
        lookup_join(points, timelines, [key])
        .withColumn("_match", F.array_max(F.filter("_timeline", contains_point)))
        .select(*points.columns, "_match.*")
        .drop("_is_open")
    )


def _join_via_cells(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Implement `point_in_time_join` in linear time for keys with any number of intervals."""
    cell_keys = [key, "_level", "_cell"]
    latest_start = F.max(start_col).alias(start_col)
    spans = repartition_small_input(intervals).select(
        key,
        start_col,
        epoch_micros(F.col(start_col)).alias("_from"),
        F.coalesce(epoch_micros(F.col(end_col)), F.lit(_END_OF_TIME)).alias("_until"),
    )
    cells = _explode_cells(spans, F.col("_from"), F.col("_until"), _TIME_LEVELS)
    times = repartition_small_input(points.select(key, time_col).distinct()).withColumn(
        "_time", epoch_micros(F.col(time_col))
    )
    probes = _explode_levels(times, _TIME_LEVELS).select(
        key,
        time_col,
        "_level",
        _shift_right(F.col("_time"), F.col("_level")).alias("_cell"),
    )
    latest_per_cell = materialize(cells.groupBy(*cell_keys).agg(latest_start), "cells")
    # Most probes of small cells have no match, so filter them out before the shuffle.
    candidates = KeyBloomFilter(latest_per_cell, cell_keys).narrow(probes)
    starts = (
        lookup_join(candidates, latest_per_cell, cell_keys, "inner")
        .groupBy(key, time_col)
        .agg(latest_start)
    )
    points_with_start = lookup_join(
        points, materialize(starts, "starts"), [key, time_col]
    )
    longest_intervals = first_per_key(
        intervals,
        [key, start_col],
        [_interval_sort_key(intervals, key, start_col, end_col).desc()],
    )
    return lookup_join(
        materialize(points_with_start, "dated"), longest_intervals, [key, start_col]
    )
