"""Maintain the latest capture of each posting, writing only the rows a batch adds or supersedes.

Each written row includes the values it replaces. The table's upserts therefore form a complete
change feed, which the history and dimension tables consume without a full table scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobledger import schemas
from jobledger.functions.times import parse_time
from jobledger.operators.changesets import ADDED, CHANGE_KIND, CHANGED, DISPLACED
from jobledger.operators.joins import join_on, make_key_prefilter
from jobledger.operators.unions import union_by_name
from jobledger.plans.marts import DIMENSION_INPUTS
from jobledger.plans.postings import latest_captures, capture_sort_key
from jobledger.storage import Table, Warehouse

# The raw `created` string can break a tie with a later batch, so store it with the parsed timestamp.
PRIVATE_COLUMNS = ["created_text", DISPLACED]

# Columns that the dimensions and data quality checks need to retract a row.
_RETRACTED_COLUMNS = [*DIMENSION_INPUTS, "title"]

_POSTING_KEY = ["posting_id"]
_SCHEMA = StructType([schemas.VERSION_SCHEMA[name] for name in schemas.POSTING_COLUMNS])
_SCHEMA.add("created_text", schemas.TEXT)
_SCHEMA.add(
    DISPLACED, StructType([schemas.CAPTURE_SCHEMA[name] for name in _RETRACTED_COLUMNS])
)


def latest_table(warehouse: Warehouse, name: str) -> Table:
    """Return the named table of latest captures. All null ids are treated as one posting."""
    return warehouse.table(name, _SCHEMA, _POSTING_KEY)


def build_initial_rows(captures: DataFrame) -> DataFrame:
    """Build the rows for the initial load of a latest-captures table from `captures`."""
    null_struct = F.lit(None).cast(_SCHEMA[DISPLACED].dataType)
    return _as_changes(latest_captures(captures).withColumn(DISPLACED, null_struct))


def build_upsert_rows(latest: Table, captures: DataFrame) -> DataFrame:
    """Build the rows for an idempotent upsert of `captures` into `latest`.

    Stored rows for other postings are filtered out during the scan. If all captures are newer than
    all stored rows, as in a typical daily load, ties are impossible and the large columns are pruned.
    """
    prefilter = make_key_prefilter(latest.read(), captures, _POSTING_KEY)
    stored = latest.read(narrow=prefilter).withColumn("created", F.col("created_text"))
    needs_comparison = not _all_captures_are_newer(captures, latest)
    sort_key_columns = (
        [capture_sort_key().alias("standing")] if needs_comparison else []
    )
    stored_values = stored.select(
        *_POSTING_KEY, F.struct(*_RETRACTED_COLUMNS).alias(DISPLACED), *sort_key_columns
    )
    joined = join_on(
        latest_captures(captures), stored_values, _POSTING_KEY, "left", nulls_match=True
    )
    if needs_comparison:
        joined = joined.filter(
            F.isnull("standing") | (capture_sort_key() < F.col("standing"))
        )
    return _as_changes(joined.drop("standing"))


def _all_captures_are_newer(captures: DataFrame, latest: Table) -> bool:
    stored_times = latest.read_changes(*latest.head.parts).select(
        F.col("loaded_at").alias("held")
    )
    load_times = union_by_name(
        [
            captures.select("loaded_at", F.isnull("loaded_at").alias("undated")),
            stored_times,
        ]
    )
    are_newer = ~F.bool_or("undated") & (F.min("loaded_at") > F.max("held"))
    return bool(load_times.agg(are_newer).first()[0])


def _as_changes(upsert_rows: DataFrame) -> DataFrame:
    change_kind = F.when(F.isnull(DISPLACED), ADDED).otherwise(CHANGED)
    created_columns = {
        "created_text": F.col("created"),
        "created": parse_time(F.col("created")),
    }
    return upsert_rows.withColumns({**created_columns, CHANGE_KIND: change_kind})
