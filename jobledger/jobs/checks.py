"""Run data quality checks and persist their results and failing rows."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobledger import schemas
from jobledger.operators.changesets import DISPLACED
from jobledger.operators.unions import union_by_name
from jobledger.plans import checks
from jobledger.plans.postings import latest_captures
from jobledger.session import create_small_dataframe
from jobledger.storage import Part, Table, Warehouse
from jobledger.storage.derived import get_backlog

log = logging.getLogger(__name__)

REPORT = "quality.check_report"
FAILED_ROWS = "quality.failed_rows"
QUARANTINE = "quality.quarantined_postings"
VALID = "quality.valid_postings"

_QUARANTINE_SCHEMA = StructType(
    [*schemas.CAPTURE_SCHEMA, *schemas.build_struct(reasons=schemas.TEXT)]
)

# Metadata key on the failed-rows table that stores the check results for each relation's parts.
_CHECK_RESULTS_KEY = "verdicts"


@dataclass(frozen=True)
class _CheckResult:
    """Failure counts per check for a set of parts, and the path to their failing rows."""

    paths: list[str]
    failures: dict[str, int]
    evidence: str | None


class CheckRunner:
    """Runs data quality checks one relation at a time, validating each table part only once.

    Parts are immutable, so results are cached with the failing rows and stay valid as long as the
    table references the part. Nulls are counted during the write. A part is reread only to retrieve
    its failing rows and to check for duplicate values.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._evidence = warehouse.table(FAILED_ROWS, checks.FAILURE)
        self._found = {part.path: part for part in self._evidence.head.parts}
        self._verdicts = {
            relation: [
                _CheckResult(**result)
                for result in stored_results
                if result["evidence"] in (None, *self._found)
            ]
            for relation, stored_results in self._evidence.mark(
                _CHECK_RESULTS_KEY, {}
            ).items()
        }
        self._checked: dict[str, Counter] = {}

    @property
    def failures(self) -> int:
        return sum(counts.total() for counts in self._checked.values())

    def write(
        self, relation: str, table: Table, df: DataFrame, write_fn: Callable
    ) -> Part:
        """Write `df` with `write_fn` and check it, subtracting the failures of replaced rows."""
        relation_checks = checks.get_checks(relation)
        observation = Observation()
        not_null_columns = {
            check.title: check.column
            for check in relation_checks
            if check.name == checks.NOT_NULL
        }
        count_exprs = [
            F.count_if(F.isnull(column)).alias(title)
            for title, column in not_null_columns.items()
        ]
        if DISPLACED in df.columns:
            replaced_row = F.col(DISPLACED)
            count_exprs += [
                F.count_if(
                    replaced_row.isNotNull() & replaced_row[column].isNull()
                ).alias(f"gone {title}")
                for title, column in not_null_columns.items()
            ]
        part = write_fn(df.observe(observation, *count_exprs))
        null_counts = observation.get

        pending_checks = [
            check
            for check in relation_checks
            if null_counts.get(check.title, part.rows)
        ]
        written_df = table.read_changes(part).select(*schemas.CAPTURE_COLUMNS)
        result = self._inspect(written_df, pending_checks, [part.path])
        for title in not_null_columns:
            result.failures[title] = null_counts[title] - null_counts.get(
                f"gone {title}", 0
            )
        self._verdicts.setdefault(relation, []).append(result)
        return part

    def passes(self, relation: str, table: Table, parts: Sequence[Part]) -> bool:
        """Return whether `parts` pass the relation's checks, reusing cached results if valid."""
        parts_by_path = {part.path: part for part in parts if part.rows}
        cached_results = self._verdicts.get(relation, [])
        results = [
            result
            for result in cached_results
            if result.paths and parts_by_path.keys() >= set(result.paths)
        ]
        checked_paths = {path for result in results for path in result.paths}
        if checked_paths != parts_by_path.keys():
            if table.keys:
                # Invalidate cached results: an unchecked upsert may have replaced counted rows.
                results, checked_paths = [], set()
            unchecked_paths = [
                path for path in parts_by_path if path not in checked_paths
            ]
            df = table.read([parts_by_path[path] for path in unchecked_paths]).select(
                *schemas.CAPTURE_COLUMNS
            )
            results.append(
                self._inspect(df, checks.get_checks(relation), unchecked_paths)
            )
        return self._conclude(relation, results)

    def passes_rows(self, relation: str, df: DataFrame) -> bool:
        """Return whether a DataFrame not backed by a table passes the relation's checks."""
        return self._conclude(
            relation, [self._inspect(df, checks.get_checks(relation), [])]
        )

    def publish_report(self) -> DataFrame:
        """Publish the report and the failing rows for the checks that ran.

        A failing row replaced by an upsert is excluded from the counts, but remains in the
        failed-rows table as long as its source part is still referenced.
        """
        run_results = [
            result for relation in self._checked for result in self._verdicts[relation]
        ]
        serialized_results = {
            relation: list(map(asdict, results))
            for relation, results in self._verdicts.items()
        }
        failure_parts = [
            self._found[result.evidence] for result in run_results if result.evidence
        ]
        self._evidence.commit(failure_parts, **{_CHECK_RESULTS_KEY: serialized_results})
        rows = [
            (
                *astuple(check),
                failures := self._checked[check.relation][check.title],
                not failures,
            )
            for check in checks.get_checks(*self._checked)
        ]
        report_df = create_small_dataframe(
            self._warehouse.spark, rows, checks.REPORT_COLUMNS
        )
        return self._warehouse.publish(REPORT, report_df)

    def _inspect(
        self, df: DataFrame, pending_checks: list[checks.Check], paths: list[str]
    ) -> _CheckResult:
        """Write and count the failing rows in a single pass."""
        if not pending_checks:
            return _CheckResult(paths, {}, None)
        title = F.concat_ws(" ", "column_name", "check_name")
        observation = Observation()
        count_exprs = [
            F.count_if(title == check.title).alias(check.title)
            for check in pending_checks
        ]
        failure_part = self._evidence.write(
            checks.failure_log(df, pending_checks).observe(observation, *count_exprs)
        )
        self._found[failure_part.path] = failure_part
        return _CheckResult(
            paths,
            dict(observation.get),
            failure_part.path if failure_part.rows else None,
        )

    def _conclude(self, relation: str, results: list[_CheckResult]) -> bool:
        self._verdicts[relation], failure_counts = results, Counter()
        for result in results:
            failure_counts.update(result.failures)
        self._checked[relation] = failure_counts
        if failure_counts.total():
            log.error("%s has %d check failures", relation, failure_counts.total())
        return not failure_counts.total()


def run_checks(warehouse: Warehouse, captures: DataFrame) -> DataFrame:
    """Run all checks on the raw table and its derived layers, then store and return the report.

    Failing rows are stored in `quality.failed_rows`. Staging does not modify any checked column, so
    its checks share the raw table's scan.
    """
    latest_df = latest_captures(captures, checks.REQUIRED_COLUMNS)
    failure_logs = [
        checks.failure_log(captures, checks.get_checks(checks.RAW, checks.STAGED)),
        checks.failure_log(latest_df, checks.get_checks(checks.DEDUPLICATED)),
    ]
    failed_rows_df = warehouse.publish(FAILED_ROWS, union_by_name(failure_logs))
    return warehouse.publish(REPORT, checks.check_report(failed_rows_df))


def quarantine(warehouse: Warehouse) -> tuple[Table, Table]:
    """Split the raw table into a quarantine table (with rejection reasons) and a valid table.

    Reads only the raw parts added since the last call, in a single pass, and returns both tables.
    """
    raw_table = warehouse.raw()
    quarantine_table = warehouse.table(QUARANTINE, _QUARANTINE_SCHEMA)
    valid_table = warehouse.table(VALID, schemas.CAPTURE_SCHEMA)
    # An interruption between the two commits leaves the tables out of sync, so both are rebuilt.
    out_of_sync = (
        get_backlog(quarantine_table, raw_table).waiting
        != get_backlog(valid_table, raw_table).waiting
    )
    pending_parts = get_backlog(valid_table, raw_table, start_over=out_of_sync).waiting
    checked_df = raw_table.read(pending_parts).withColumn(
        "reasons", checks.rejection_reasons()
    )
    is_valid = F.col("reasons") == ""
    parts = (
        quarantine_table.write_split(
            checked_df, {"valid": is_valid, "faulty": ~is_valid}
        )
        if pending_parts
        else []
    )
    for label, table in [("faulty", quarantine_table), ("valid", valid_table)]:
        backlog = get_backlog(table, raw_table, start_over=out_of_sync)
        table.commit(
            [*backlog.kept, *[part for part in parts if part.label == label]],
            **backlog.marks,
        )
    return quarantine_table, valid_table
