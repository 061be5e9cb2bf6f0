"""Maintain derived tables incrementally from a source table's upserts.

Each derived table checkpoints the upserts it has processed as part of its commit, so it catches up
automatically after an interruption. A full refresh is needed only if the source or the derived
table was rewritten, as happens when a dozen upserts are compacted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobledger.functions.changes import is_distinct_from
from jobledger.functions.pay import round_to_dollars
from jobledger.operators.changesets import ADDED, CHANGE_KIND, DISPLACED, REMOVED
from jobledger.operators.joins import make_key_prefilter
from jobledger.operators.retractable import SIGN, RetractableAggregates
from jobledger.operators.unions import union_by_name
from jobledger.plans import marts, postings
from jobledger.storage import Part, Table, Warehouse
from jobledger.storage.derived import get_backlog, get_change_backlog
from jobledger.storage.versions import get_open_parts, read_possibly_open_versions
from jobledger.storage.warehouse import build_view_metadata

_VERSION_KEY = ["dbt_scd_id"]


def sync_open_versions(warehouse: Warehouse, name: str) -> Table:
    """Sync the named table with the open versions in the history table."""
    history = warehouse.history()
    schema = StructType(
        [history.schema[column] for column in postings.CURRENT_COLUMNS + _VERSION_KEY]
    )
    target = warehouse.table(name, schema, _VERSION_KEY)
    backlog = get_change_backlog(target, history)
    metadata = backlog.marks | build_view_metadata(private=_VERSION_KEY)
    if backlog.afresh and (parts := get_open_parts(history)) is not None:
        # The history table stores open versions in separate files, so reuse those files directly.
        target.commit(parts, **metadata)
    elif backlog.afresh:
        target.replace(
            read_possibly_open_versions(history).filter(postings.is_open()), **metadata
        )
    elif backlog.waiting:
        # A backfill also inserts versions that were never open. Filter those out.
        changes = history.read_changes(*backlog.waiting)
        changes = changes.filter(postings.is_open() | (F.col(CHANGE_KIND) != ADDED))
        change_kind = F.when(postings.is_open(), ADDED).otherwise(REMOVED)
        target.upsert(
            _net_changes(
                changes.withColumn(CHANGE_KIND, change_kind), len(backlog.waiting)
            ),
            **metadata,
        )
    return target


def sync_derived_versions(
    warehouse: Warehouse,
    name: str,
    source: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> Table:
    """Sync the named table with `transform` applied to a table maintained by `sync_open_versions`.

    `transform` may filter rows and add columns, but must process each row independently.
    """
    target = warehouse.table(name, transform(source.read([])).schema, _VERSION_KEY)
    backlog = get_change_backlog(target, source)
    metadata = backlog.marks | build_view_metadata(private=_VERSION_KEY)
    if backlog.afresh:
        target.replace(transform(source.read()), **metadata)
    elif backlog.waiting:
        target.upsert(
            transform(
                _net_changes(
                    source.read_changes(*backlog.waiting), len(backlog.waiting)
                )
            ),
            **metadata,
        )
    return target


def _net_changes(changes: DataFrame, upsert_count: int) -> DataFrame:
    """Drop versions that were added by one upsert and removed by a later one."""
    if upsert_count == 1:
        return changes
    change_count = F.count("*").over(Window.partitionBy(*_VERSION_KEY))
    return changes.withColumn("_mentions", change_count).filter(F.col("_mentions") == 1)


def sync_aggregates(
    warehouse: Warehouse, name: str, source: Table, aggregates: RetractableAggregates
) -> DataFrame:
    """Sync the named mart with `aggregates` of `source`, in whole dollars, and return its changes.

    Additions and retractions from `source` are appended to a ledger, `intermediate.<mart>_ledger`.
    Only groups with new entries are re-aggregated, and only those that changed are written.
    """
    ledger = _sync_with_ledger(warehouse, ledger_of(name), source, aggregates)

    def compute_rounded_aggregates(entries: DataFrame) -> DataFrame:
        unrounded = aggregates.figures(entries)
        amount_columns = [
            column for column, dtype in unrounded.dtypes if dtype == "double"
        ]
        return unrounded.withColumns(
            {column: round_to_dollars(F.col(column)) for column in amount_columns}
        )

    key = [aggregates.key]
    mart = warehouse.table(name, aggregates.figures_schema(source.schema), key)
    backlog = get_backlog(mart, ledger)
    change_parts = []
    if backlog.is_due:
        prefilter = (
            None
            if backlog.afresh
            else make_key_prefilter(ledger.read(), ledger.read(backlog.waiting), key)
        )
        existing = mart.read(narrow=prefilter)
        updated = compute_rounded_aggregates(ledger.read(narrow=prefilter))
        metadata = backlog.marks | build_view_metadata(order=marts.MART_SORT_ORDER)
        change_parts.append(mart.revise(existing, updated, **metadata))
    warehouse.register(name, mart)
    return mart.read_changes(*change_parts).select(
        *key, CHANGE_KIND, *mart.schema.names[1:]
    )


def ledger_of(mart: str) -> str:
    """Return the ledger table name for a mart maintained by `sync_aggregates`."""
    return f"intermediate.{mart.split('.')[1]}_ledger"


def _sync_with_ledger(
    warehouse: Warehouse, name: str, source: Table, aggregates: RetractableAggregates
) -> Table:
    ledger = warehouse.table(name, aggregates.ledger_schema(source.schema))
    backlog = get_change_backlog(ledger, source)
    if backlog.afresh:
        ledger.replace(
            aggregates.entries(source.read().withColumn(SIGN, F.lit(1))),
            **backlog.marks,
        )
    elif backlog.waiting:
        entries = aggregates.entries(
            _signed_changes(source, backlog.waiting), ledger.read()
        )
        ledger.append(entries, **backlog.marks)
    return ledger


def _signed_changes(source: Table, upserts: tuple[Part, ...]) -> DataFrame:
    """Return the rows these upserts added, with sign +1, and those they retracted, with sign -1.

    Most captures have the same values as the row they replace. Such pairs cancel out, so they are
    dropped before the shuffle and the ledger lookup.
    """
    sign = F.when(F.col(CHANGE_KIND) == REMOVED, -1).otherwise(1)
    changes = source.read_changes(*upserts).withColumn(SIGN, sign)
    if DISPLACED not in changes.columns:
        return changes
    new_values = F.struct(*source.schema[DISPLACED].dataType.names)
    changed_rows = changes.filter(is_distinct_from(F.col(DISPLACED), new_values))
    retractions = changed_rows.filter(F.isnotnull(DISPLACED)).select(f"{DISPLACED}.*")
    return union_by_name([changed_rows, retractions.withColumn(SIGN, F.lit(-1))])
