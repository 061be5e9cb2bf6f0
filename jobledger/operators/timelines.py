"""Time-ordered window operations per key, with skew handling for hot keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.operators.joins import find_hot_keys, get_hot_key_threshold
from jobledger.scratch import materialize

_SLICE = "_slice"

# Target slice size is the hot key threshold divided by this factor, but at least _MIN_SLICE_ROWS.
_SLICES_PER_HOT_SHARE = 10
_MIN_SLICE_ROWS = 500


def apply_over_timelines(
    df: DataFrame, key: str, time_col: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a `transform` that uses `with_neighbours`, processing hot keys separately.

    Non-hot keys are shuffled once by key, and all windows in `transform` reuse that shuffle. Hot
    keys are split into time slices. `transform` must preserve all columns until it has called
    `with_neighbours`. Neither `key` nor `time_col` may contain nulls.
    """
    hot_keys = find_hot_keys(df, [key])
    if hot_keys is None:
        return transform(df.repartition(key))
    cold_df = transform(hot_keys.cold(df).repartition(key))
    return cold_df.unionByName(
        transform(_assign_slices(hot_keys.hot(df), key, time_col)).drop(_SLICE)
    )


def _assign_slices(hot_df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Assign rows to slices of roughly equal size, even when timestamps are skewed.

    Slice ids are range partition ids, materialized so that they stay consistent across reads.
    """
    rows_per_slice = max(
        get_hot_key_threshold(hot_df) // _SLICES_PER_HOT_SHARE, _MIN_SLICE_ROWS
    )
    shuffle_partitions = int(
        hot_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = hot_df.repartitionByRange(
        max(shuffle_partitions, hot_df.count() // rows_per_slice), key, time_col
    )
    return materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()), "slices")


def with_neighbours(df: DataFrame, key: str, time_col: str, value: Column) -> DataFrame:
    """Add the lag (`previous`) and lead (`following`) of `value`, and the row number (`position`).

    Use within `apply_over_timelines`. Windows are partitioned by key. For hot keys they run per
    slice, and a second window over one summary row per slice supplies values across slice
    boundaries. Timestamps must be unique per key, and `value` must not be null (wrap it in a
    struct). The result can be filtered and passed in again.
    """
    df = df.drop("previous", "following", "position")
    partition_cols = [key, _SLICE] if _SLICE in df.columns else [key]
    window = Window.partitionBy(*partition_cols).orderBy(time_col)
    windowed = df.withColumns(
        {
            "previous": F.lag(value).over(window),
            "following": F.lead(value).over(window),
            "position": F.row_number().over(window).cast("long"),
        }
    )
    if _SLICE not in partition_cols:
        return windowed
    return windowed.join(
        _slice_boundaries(df, key, time_col, value), partition_cols
    ).select(
        *df.columns,
        F.coalesce("previous", "_before").alias("previous"),
        F.coalesce("following", "_after").alias("following"),
        (F.col("position") + F.col("_offset")).alias("position"),
    )


def _slice_boundaries(
    df: DataFrame, key: str, time_col: str, value: Column
) -> DataFrame:
    """Return the preceding value, following value and row offset for each slice of a hot key."""
    slice_window = Window.partitionBy(key).orderBy(_SLICE)
    return (
        df.groupBy(key, _SLICE)
        .agg(
            F.min_by(value, time_col).alias("_first"),
            F.max_by(value, time_col).alias("_last"),
            F.count("*").alias("_rows"),
        )
        .select(
            key,
            _SLICE,
            F.lag("_last").over(slice_window).alias("_before"),
            F.lead("_first").over(slice_window).alias("_after"),
            (F.sum("_rows").over(slice_window) - F.col("_rows")).alias("_offset"),
        )
    )
