"""Build and publish the models, from the raw table to the marts.

    raw -> stg_postings
        -> int_postings_deduplicated -> dim_companies, dim_categories
               -> snap_postings -> int_postings_current -> int_postings_enriched = fct_postings
                                                               -> agg_postings_by_category
    time_spine

Builds are incremental. Staging and deduplication process only the new parts of the raw table, and
each downstream relation processes only the upserts from its upstream relation.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from jobledger.jobs.checks import CheckRunner
from jobledger.jobs.followers import (
    sync_open_versions,
    sync_aggregates,
    sync_derived_versions,
)
from jobledger.jobs.latest import (
    PRIVATE_COLUMNS,
    build_initial_rows,
    latest_table,
    build_upsert_rows,
)
from jobledger.jobs.snapshots import take_snapshot
from jobledger.plans import checks, marts, postings
from jobledger.session import run_concurrently
from jobledger.storage import Part, Table, Warehouse
from jobledger.storage.derived import Backlog, get_backlog
from jobledger.storage.versions import read_possibly_open_versions
from jobledger.storage.warehouse import HISTORY_TABLE, RAW_TABLE, build_view_metadata

STAGED = "staging.stg_postings"
DEDUPLICATED = "intermediate.int_postings_deduplicated"
CURRENT = "intermediate.int_postings_current"
ENRICHED = "intermediate.int_postings_enriched"
FACTS = "marts.fct_postings"
SUMMARY = "marts.agg_postings_by_category"
COMPANIES = "marts.dim_companies"
CATEGORIES = "marts.dim_categories"
CALENDAR = "marts.time_spine"

MODELS = [
    STAGED,
    DEDUPLICATED,
    CURRENT,
    ENRICHED,
    FACTS,
    SUMMARY,
    COMPANIES,
    CATEGORIES,
    CALENDAR,
]
RELATIONS = [*MODELS, HISTORY_TABLE]


@dataclass(frozen=True)
class BuildResult:
    """The built tables, as of the end of the build, and the number of check failures."""

    tables: dict[str, Table]
    failures: int = 0

    @cached_property
    def built(self) -> dict[str, int]:
        """The row count of each relation that was built."""
        return {name: table.count() for name, table in self.tables.items()}

    @property
    def failed(self) -> bool:
        return self.failures > 0


def publish_staged(
    warehouse: Warehouse, captures: DataFrame, strict: bool = False
) -> DataFrame:
    """Cast and publish all captures. With `strict`, an unparseable `created` fails the job."""
    return warehouse.publish(STAGED, postings.stage(captures, strict))


def publish_deduplicated(warehouse: Warehouse, captures: DataFrame) -> DataFrame:
    """Publish each posting's latest capture."""
    return warehouse.publish(DEDUPLICATED, postings.deduplicate(captures))


def publish_current(warehouse: Warehouse, history_df: DataFrame) -> DataFrame:
    """Publish the current (open) posting versions."""
    return warehouse.publish(CURRENT, postings.get_current_versions(history_df))


def publish_facts(warehouse: Warehouse, current_df: DataFrame) -> DataFrame:
    """Publish the enriched model and alias it as the fact table, sharing the same files."""
    facts_df = warehouse.publish(ENRICHED, postings.enrich(current_df))
    warehouse.publish_alias(FACTS, warehouse.table(ENRICHED))
    return facts_df


def _publish_mart(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    return warehouse.publish(
        name, marts.sort_by_posting_count(df), marts.MART_SORT_ORDER
    )


def publish_summary(warehouse: Warehouse, facts_df: DataFrame) -> DataFrame:
    """Publish the salary summary by category, sorted by descending posting count."""
    return _publish_mart(warehouse, SUMMARY, marts.category_summary(facts_df))


def publish_companies(warehouse: Warehouse, latest_df: DataFrame) -> DataFrame:
    """Publish the company dimension, sorted by descending posting count."""
    return _publish_mart(warehouse, COMPANIES, marts.company_dimension(latest_df))


def publish_categories(warehouse: Warehouse, latest_df: DataFrame) -> DataFrame:
    """Publish the category dimension, sorted by descending posting count."""
    return _publish_mart(warehouse, CATEGORIES, marts.category_dimension(latest_df))


def publish_calendar(warehouse: Warehouse) -> DataFrame:
    """Publish the daily time spine used by metrics."""
    return warehouse.publish(CALENDAR, marts.calendar(warehouse.spark))


def build(
    warehouse: Warehouse,
    run_time: datetime,
    strict: bool = False,
    report_checks: bool = False,
    **snapshot_options,
) -> BuildResult:
    """Build every layer from the raw table, taking a snapshot at `run_time`.

    With `strict`, an unparseable `created` fails the build before anything else is published. With
    `report_checks`, the data checks run as in `checked_build`, but failures are non-blocking.
    `snapshot_options` are passed to `take_snapshot`.
    """
    runner = _BuildRunner(
        warehouse, warehouse.raw(), CheckRunner(warehouse) if report_checks else None
    )

    def build_downstream_layers() -> None:
        runner.deduplicate()
        runner.publish_marts(run_time, **snapshot_options)

    tasks = [
        lambda: runner.stage(strict),
        build_downstream_layers,
        runner.check_raw,
        runner.publish_fixtures,
    ]
    if strict:
        tasks.pop(0)()
    run_concurrently(warehouse.spark, *tasks)
    return runner.result()


def checked_build(
    warehouse: Warehouse,
    run_time: datetime,
    captures: Table | DataFrame | None = None,
    strict: bool = False,
    **snapshot_options,
) -> BuildResult:
    """Like `build`, but a failed check blocks publishing that relation and everything downstream.

    Checked models follow write-audit-publish, so readers keep seeing the last good state. Results
    of the checks that ran are written to `quality.check_report`, and failing rows to
    `quality.failed_rows`. If given, `captures` is used instead of the raw table.
    """
    captures = warehouse.raw() if captures is None else captures
    runner = _BuildRunner(
        warehouse, captures, CheckRunner(warehouse), stop_on_failure=True
    )

    def build_checked_layers() -> None:
        if runner.check_raw() and runner.stage(strict) and runner.deduplicate():
            runner.publish_marts(run_time, **snapshot_options)

    run_concurrently(warehouse.spark, build_checked_layers, runner.publish_fixtures)
    return runner.result()


def refresh_models(warehouse: Warehouse) -> BuildResult:
    """Fully refresh all nine models from the raw table and the existing history."""
    spark = warehouse.spark
    captures = warehouse.raw().read()
    history = warehouse.history()

    def refresh_dimensions() -> None:
        latest_df = publish_deduplicated(warehouse, captures)
        run_concurrently(
            spark,
            lambda: publish_companies(warehouse, latest_df),
            lambda: publish_categories(warehouse, latest_df),
        )

    def refresh_facts() -> None:
        current_df = postings.get_current_versions(read_possibly_open_versions(history))
        publish_summary(warehouse, publish_facts(warehouse, current_df))

    run_concurrently(
        spark,
        refresh_dimensions,
        refresh_facts,
        lambda: publish_current(warehouse, read_possibly_open_versions(history)),
        lambda: publish_staged(warehouse, captures),
        lambda: publish_calendar(warehouse),
    )
    return BuildResult({name: warehouse.table(name) for name in MODELS})


class _BuildRunner:
    """Runs the steps of one build. Steps with data checks return whether the build can continue."""

    def __init__(
        self,
        warehouse: Warehouse,
        captures: Table | DataFrame,
        check_runner: CheckRunner | None,
        stop_on_failure: bool = False,
    ):
        self._warehouse = warehouse
        self._captures = captures
        self._gate = check_runner
        self._stop_on_failure = stop_on_failure
        self._built = {CALENDAR}

    def publish_fixtures(self) -> None:
        """Publish the time spine if it is missing, and register it and the raw table."""
        warehouse = self._warehouse
        if warehouse.table(CALENDAR).exists:
            warehouse.register(CALENDAR)
        else:
            publish_calendar(warehouse)
        if warehouse.raw().exists:
            warehouse.register(RAW_TABLE)

    def check_raw(self) -> bool:
        if isinstance(self._captures, Table):
            return self._may_publish(
                checks.RAW, self._captures, self._captures.head.parts
            )
        return self._gate.passes_rows(checks.RAW, self._captures)

    def stage(self, strict: bool) -> bool:
        """Cast captures to the staging schema. For a `Table` source, read only new parts."""
        captures = self._captures
        if not isinstance(captures, Table):
            return self._replace(STAGED, postings.stage(captures, strict))
        staged = self._warehouse.table(STAGED, postings.stage(captures.read([])).schema)
        backlog = get_backlog(
            staged, captures, recipe="strict" if strict else "lenient"
        )
        pending_df = captures.read(backlog.waiting)
        return self._advance(
            STAGED, staged, backlog, lambda: postings.stage(pending_df, strict)
        )

    def deduplicate(self) -> bool:
        """Keep each posting's latest capture. For a `Table` source, upsert from new parts only."""
        captures = self._captures
        if not isinstance(captures, Table):
            return self._replace(DEDUPLICATED, postings.deduplicate(captures))
        latest = latest_table(self._warehouse, DEDUPLICATED)
        backlog = get_backlog(latest, captures)
        backlog.marks.update(build_view_metadata(PRIVATE_COLUMNS))
        pending_df = captures.read(backlog.waiting)
        if backlog.afresh:
            return self._advance(
                DEDUPLICATED, latest, backlog, lambda: build_initial_rows(pending_df)
            )
        return self._advance(
            DEDUPLICATED, latest, backlog, lambda: build_upsert_rows(latest, pending_df)
        )

    def publish_marts(self, run_time: datetime, **snapshot_options) -> None:
        """Sync the history and the unchecked downstream models with the deduplicated postings."""
        warehouse = self._warehouse
        spark = self._warehouse.spark
        latest = warehouse.table(DEDUPLICATED)

        def sync_facts(current: Table) -> None:
            enriched = sync_derived_versions(
                warehouse, ENRICHED, current, postings.enrich
            )
            warehouse.register(ENRICHED, enriched)
            warehouse.publish_alias(FACTS, enriched)

        def sync_history_and_downstream() -> None:
            history = take_snapshot(warehouse, latest, run_time, **snapshot_options)
            current = sync_open_versions(warehouse, CURRENT)
            run_concurrently(
                spark,
                lambda: sync_facts(current),
                lambda: sync_aggregates(
                    warehouse, SUMMARY, current, marts.summary_aggregates()
                ),
                lambda: warehouse.register(HISTORY_TABLE, history),
                lambda: warehouse.register(CURRENT, current),
            )

        run_concurrently(
            spark,
            sync_history_and_downstream,
            lambda: sync_aggregates(
                warehouse, COMPANIES, latest, marts.company_aggregates()
            ),
            lambda: sync_aggregates(
                warehouse, CATEGORIES, latest, marts.category_aggregates()
            ),
        )
        self._built.update(RELATIONS)

    def result(self) -> BuildResult:
        """Publish the check report if checks are enabled, and return the build result."""
        if self._gate:
            self._gate.publish_report()
        tables = {
            name: self._warehouse.table(name)
            for name in RELATIONS
            if name in self._built
        }
        return BuildResult(tables, self._gate.failures if self._gate else 0)

    def _replace(self, name: str, df: DataFrame) -> bool:
        full_refresh = Backlog((), (), {}, afresh=True)
        table = self._warehouse.table(name, df.schema)
        return self._advance(name, table, full_refresh, lambda: df)

    def _advance(
        self, name: str, table: Table, backlog: Backlog, build_df: Callable
    ) -> bool:
        """Write a checked model's next part and commit it unless a blocking check fails."""
        relation = name.split(".")[1]
        is_upsert = bool(table.keys) and not backlog.afresh
        write_fn = table.write_changes if is_upsert else table.write
        parts, check_runner = backlog.kept, self._gate
        if backlog.is_due:
            parts += (
                (
                    check_runner.write(relation, table, build_df(), write_fn)
                    if check_runner
                    else write_fn(build_df())
                ),
            )
        if not self._may_publish(relation, table, parts):
            return False
        if backlog.is_due and is_upsert:
            table.commit_changes(parts[-1], **backlog.marks)
        elif backlog.is_due:
            table.commit(parts, **backlog.marks)
        self._warehouse.register(name, table)
        self._built.add(name)
        return True

    def _may_publish(
        self, relation: str, table: Table, parts: tuple[Part, ...]
    ) -> bool:
        passed = not self._gate or self._gate.passes(relation, table, parts)
        return passed or not self._stop_on_failure
