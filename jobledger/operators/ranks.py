"""Exact ranks and quantiles, computed without collecting a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values are binned on a logarithmic scale; each bin has a relative width of about 0.4%.
_BINS_PER_LOG_UNIT = 256


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return rank statistics for each group and distinct non-null value of `value_col`.

    Within a group, `ties` counts the rows with that value, `below` the rows with a smaller value,
    and `total` all non-null rows. Running sums are computed within narrow value bins and then
    across the small number of bins.
    """
    numeric_value = F.col(value_col).cast("double")
    bin_index = F.signum(numeric_value) * F.rint(
        F.log1p(F.abs(numeric_value)) * _BINS_PER_LOG_UNIT
    )
    value_counts = (
        df.filter(numeric_value.isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("ties"))
        .withColumn("_bin", F.struct(*group_cols, bin_index.alias("_scale")))
    )
    group_window = Window.partitionBy(
        *[F.col("_bin")[name] for name in group_cols] or [F.lit(0)]
    )
    bin_offsets = (
        value_counts.groupBy("_bin")
        .agg(F.sum("ties").alias("_rows"))
        .select(
            "_bin",
            (
                F.sum("_rows").over(group_window.orderBy("_bin._scale"))
                - F.col("_rows")
            ).alias("_offset"),
            F.sum("_rows").over(group_window).alias("total"),
        )
    )
    offset_in_bin = F.sum("ties").over(
        Window.partitionBy("_bin").orderBy(value_col)
    ) - F.col("ties")
    return (
        value_counts.withColumn("_in_bin", offset_in_bin)
        .join(bin_offsets, "_bin")
        .select(
            *group_cols,
            value_col,
            "ties",
            (F.col("_offset") + F.col("_in_bin")).alias("below"),
            "total",
        )
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate `value_ranks` output to the interpolated value at a zero-based `position`."""
    cumulative_count = F.col("below") + F.col("ties")
    lower = F.min(F.when(cumulative_count > F.floor(position), F.col(value_col)))
    upper = F.min(F.when(cumulative_count > F.ceil(position), F.col(value_col)))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's `total` and one column per named quantile, matching `percentile_cont`."""
    last_index = F.col("total") - 1
    return (
        value_ranks(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.max("total").alias("total"),
            *[
                value_at(value_col, last_index * quantile).alias(name)
                for name, quantile in quantiles.items()
            ],
        )
    )


def count_ranks(
    df: DataFrame, group_cols: Sequence[str], count_col: str, descending: bool
) -> DataFrame:
    """Return the `rank` and group `total` for each group and distinct value of `count_col`.

    Window partitions stay small even for large groups: k distinct counts sum to at least k * k / 2.
    """
    group_window = Window.partitionBy(*group_cols or [F.lit(0)])
    rank_window = group_window.orderBy(
        F.desc(count_col) if descending else F.asc(count_col)
    )
    preceding_count = F.sum("_ties").over(rank_window) - F.col("_ties")
    return (
        df.groupBy(*group_cols, count_col)
        .agg(F.count("*").alias("_ties"))
        .select(
            *group_cols,
            count_col,
            (preceding_count + 1).alias("rank"),
            F.sum(F.col(count_col) * F.col("_ties")).over(group_window).alias("total"),
        )
    )
