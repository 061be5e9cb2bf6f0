"""Changesets between two snapshots of a table with one row per key. Key matching is null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.changes import is_distinct_from
from jobledger.operators.joins import join_on
from jobledger.operators.pick import first_per_key

CHANGE_KIND = "change_kind"
ADDED = "added"
CHANGED = "changed"
REMOVED = "removed"

# Optional struct column holding the values that a change replaces (its pre-image).
DISPLACED = "displaced"


def compute_changeset(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per added, changed or removed key, with its new values (null if removed)."""
    values = F.struct(*[name for name in new_df.columns if name not in keys])
    before, after = F.col("_old"), F.col("_new")
    change_kind = (
        F.when(before.isNull(), ADDED).when(after.isNull(), REMOVED).otherwise(CHANGED)
    )
    joined = join_on(
        old_df.select(*keys, values.alias("_old")),
        new_df.select(*keys, values.alias("_new")),
        keys,
        "full",
        nulls_match=True,
    )
    return joined.filter(is_distinct_from(before, after)).select(
        *keys, change_kind.alias(CHANGE_KIND), "_new.*"
    )


def apply_changes(
    base: DataFrame, changes: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Merge changesets into `base`, applying the latest change per key by `sequence_col`."""
    latest_changes = first_per_key(changes, keys, [F.desc(sequence_col)])
    changed_keys = changes.select(*keys).distinct()
    unchanged = join_on(base, changed_keys, keys, "left_anti", nulls_match=True)
    return unchanged.unionByName(
        latest_changes.filter(F.col(CHANGE_KIND) != REMOVED).select(*base.columns)
    )
