"""Helpers for unioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum each non-key column by key, defaulting to 0.

    This combines counts from several sources in one aggregation, without outer joins.
    """
    unioned = union_by_name(dfs)
    value_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in value_cols]
    )
