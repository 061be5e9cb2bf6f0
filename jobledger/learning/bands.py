"""Refit the three experience levels to market data using k-medians on `salary_max`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.pay import LEVELS
from jobledger.operators.ranks import value_at, value_ranks
from jobledger.scratch import materialize
from jobledger.session import create_small_dataframe

# The fixed experience level thresholds are the midpoints between these centres.
INITIAL_CENTRES = (105_000.0, 135_000.0, 165_000.0)

_SCHEMA = (
    "experience_level string, centre_salary double, posting_count long, "
    "lowest_salary double, highest_salary double, relabelled long"
)


def _nearest_centre_index(centres: Sequence[float]) -> Column:
    """Return the index of the centre nearest to `salary_max`. Ties go to the higher centre."""
    distances = [
        F.struct(
            F.abs(F.col("salary_max") - centre).alias("distance"),
            F.lit(-index).alias("order"),
        )
        for index, centre in enumerate(centres)
    ]
    return -F.least(*distances)["order"]


def fit_bands(facts: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Return each level's fitted centre, fact count, salary range and number of relabelled facts.

    A fact is relabelled if the fixed thresholds assign it to a different level.

    The facts are read once to rank their distinct salaries. Each band is a contiguous range of
    ranks, so its median is the salary at a known rank, and unchanged band sizes imply convergence.
    """
    ranks = materialize(value_ranks(facts, [], "salary_max"), "ranks")
    centres, bands = list(INITIAL_CENTRES), None
    for _ in range(max_iterations):
        band = _nearest_centre_index(centres)
        band_stats = ranks.groupBy(band.alias("band")).agg(
            F.sum("ties").alias("size"),
            F.min("salary_max").alias("lowest"),
            F.max("salary_max").alias("highest"),
            F.sum(
                (band != _nearest_centre_index(INITIAL_CENTRES)).cast("long")
                * F.col("ties")
            ).alias("moved"),
            F.min("below").alias("below"),
        )
        previous_bands, bands = bands, {row.band: row for row in band_stats.collect()}
        if not bands or bands == previous_bands:
            break
        median_ranks = [F.lit(row.below + (row.size - 1) / 2) for row in bands.values()]
        medians = ranks.agg(
            *[value_at("salary_max", rank) for rank in median_ranks]
        ).first()
        for index, median in zip(bands, medians, strict=True):
            centres[index] = median

    rows = []
    for index, (level, centre) in enumerate(zip(LEVELS, centres, strict=True)):
        row = bands.get(index)
        stats = (
            (row.size, row.lowest, row.highest, row.moved)
            if row
            else (0, None, None, 0)
        )
        rows.append((level, centre, *stats))
    return create_small_dataframe(facts.sparkSession, rows, _SCHEMA)
