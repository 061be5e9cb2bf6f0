"""Helpers for tuning parallelism to the input size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's default minimum file split size.
_LEAST_SPLIT_BYTES = 4 << 20

_MERGE_GROUPS = 512


def input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the files and local data that `rows` is computed from."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input with too few splits across all cores before expensive per-row work.

    Larger inputs are returned unchanged: their files yield enough tasks without an extra shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    has_few_splits = input_bytes(rows) < num_cores * _LEAST_SPLIT_BYTES
    return rows.repartition(num_cores) if has_few_splits else rows


def merge_group() -> Column:
    """Return an extra grouping key (a salt) for merging per-partition sketches in two stages.

    Without it, one task would receive a sketch from every file split.
    """
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
