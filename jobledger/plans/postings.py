"""Staging and intermediate models that transform raw captures into the fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.pay import (
    experience_level,
    has_salary,
    midpoint,
    round_to_dollars,
)
from jobledger.functions.times import epoch_micros, parse_time
from jobledger.operators.pick import first_per_key
from jobledger.schemas import CAPTURE_COLUMNS, POSTING_COLUMNS

PREVIEW_LENGTH = 100

CURRENT_COLUMNS = [*POSTING_COLUMNS, "dbt_valid_from", "dbt_valid_to"]

# Duplicates of a posting within one run can differ. Break ties on these columns, ascending.
TIE_BREAKERS = [
    name for name in CAPTURE_COLUMNS if name not in ("posting_id", "loaded_at")
]


def capture_order(tie_breakers: Sequence[str] = tuple(TIE_BREAKERS)) -> list[Column]:
    """Return the sort order for a posting's captures: latest load first, then tie-breakers."""
    return [F.desc_nulls_last("loaded_at"), *map(F.asc_nulls_last, tie_breakers)]


def capture_sort_key() -> Column:
    """Build a struct that sorts by `capture_order`, so `min` selects the latest capture."""
    fields = [
        F.col("loaded_at").isNull().alias("no_loaded_at"),
        (-epoch_micros(F.col("loaded_at"))).alias("age"),
        F.col("loaded_at"),
    ]
    for name in TIE_BREAKERS:
        fields += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    return F.struct(*fields)


def drop_null_ids(rows: DataFrame) -> DataFrame:
    """Drop rows with a null `posting_id`."""
    return rows.filter(F.col("posting_id").isNotNull())


def drop_null_load_times(rows: DataFrame) -> DataFrame:
    """Drop rows with a null `loaded_at`."""
    return rows.filter(F.col("loaded_at").isNotNull())


def latest_captures(
    captures: DataFrame,
    columns: Sequence[str] = tuple(CAPTURE_COLUMNS),
    per: Sequence[str] = ("posting_id",),
) -> DataFrame:
    """Return `columns` from each posting's latest capture. Null ids are grouped as one posting.

    Tie-breakers after the last requested column cannot affect the result and are not read.
    """
    last_index = max(
        (TIE_BREAKERS.index(name) for name in columns if name in TIE_BREAKERS),
        default=-1,
    )
    return first_per_key(
        captures, per, capture_order(TIE_BREAKERS[: last_index + 1])
    ).select(*columns)


def stage(captures: DataFrame, strict: bool = False) -> DataFrame:
    """Parse `created` as a timestamp. Invalid values become null, or fail the job if `strict`."""
    return captures.select(*CAPTURE_COLUMNS).withColumn(
        "created", parse_time(F.col("created"), strict)
    )


def deduplicate(captures: DataFrame) -> DataFrame:
    """Return one staged row per posting. Tie-breaking uses the raw, unparsed `created` value."""
    return stage(latest_captures(captures)).select(*POSTING_COLUMNS)


def is_open() -> Column:
    """Return a predicate for open versions, whose `dbt_valid_to` is null."""
    return F.col("dbt_valid_to").isNull()


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the open versions in the history."""
    return history.filter(is_open()).select(*CURRENT_COLUMNS)


def enrich(postings: DataFrame) -> DataFrame:
    """Keep postings with both salary bounds and add midpoint, level and description preview."""
    return postings.filter(has_salary()).withColumns(
        {
            "salary_midpoint": round_to_dollars(midpoint()),
            "experience_level": experience_level(),
            "description_preview": F.left("description", F.lit(PREVIEW_LENGTH)),
        }
    )


def facts(history: DataFrame) -> DataFrame:
    """Build the fact table from open versions that have both salary bounds."""
    return enrich(get_current_versions(history))
