"""Helpers to build small inputs and to compare results."""

import json
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobledger import schemas
from jobledger.operators.joins import HOT_KEY_SETTING
from jobledger.queries import sql
from jobledger.sources import dataset
from jobledger.storage import Table


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet dataset and return its directory. Unspecified tables are written empty."""
    for name, schema in dataset.SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in dataset.SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples, ignoring small floating-point differences when sorting."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.select(columns) if columns else table

    def sort_key(row: tuple) -> list:
        exact_values = [value for value in row if not isinstance(value, float | None)]
        rounded_floats = [
            float(f"{value:.9e}") for value in row if isinstance(value, float)
        ]
        return [[value is None for value in row], exact_values, rounded_floats]

    return sorted(
        zip(*[column.to_pylist() for column in table.columns], strict=True),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order, including duplicates.

    Floats are compared with a tolerance because summation order can affect them.
    """
    left = to_sorted_tuples(actual)
    right = to_sorted_tuples(expected)
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for actual_row, expected_row in zip(left, right, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float) and isinstance(b, float) and math.isclose(a, b)
            )
            assert is_close or a == b, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    expected = run_sql(data_dir, sql.statement(query_name))
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def captures(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a captures DataFrame with defaults for `title` and `loaded_at`."""
    defaults = {"title": "Analyst", "loaded_at": at("2026-08-01")}
    return make_df(spark, schemas.CAPTURE_SCHEMA, [defaults | row for row in rows])


def page(
    run: str, term: str, page_num: int, results: list, pagecount=1, **fields
) -> dict:
    """Build a valid landed API page record. Use `fields` to override its status or body."""
    body = json.dumps({"results": results, "pagecount": pagecount})
    return {
        "loaded_at": at(run),
        "term": term,
        "page": page_num,
        "status": "ok",
        "body": body,
    } | fields


class Stopped(RuntimeError):
    """Raised to simulate a killed job or a failed write."""


@contextmanager
def failing_commits(*numbers: int) -> Iterator[list]:
    """Fail the given commit attempts (1-based). Yield a list of the attempted table paths."""
    original_commit, attempts = Table.commit, []

    def flaky_commit(table: Table, parts, **metadata) -> None:
        attempts.append(table.folder)
        if len(attempts) in numbers:
            raise Stopped(f"commit {len(attempts)}")
        original_commit(table, parts, **metadata)

    with mock.patch.object(Table, "commit", flaky_commit):
        yield attempts


@contextmanager
def failing_commit_to(*tables: str, nth: int = 1) -> Iterator[None]:
    """Fail the `nth` commit to each table whose path ends with one of `tables`."""
    original_commit, attempts = Table.commit, []

    def flaky_commit(table: Table, parts, **metadata) -> None:
        attempts.append(table.folder)
        if table.folder.endswith(tables) and attempts.count(table.folder) == nth:
            raise Stopped(table.folder)
        original_commit(table, parts, **metadata)

    with mock.patch.object(Table, "commit", flaky_commit):
        yield


@contextmanager
def with_hot_keys(spark: SparkSession, enabled: bool = True) -> Iterator[None]:
    """Treat keys with more than two rows as hot keys.

    This lets small inputs exercise both the skewed and non-skewed code paths.
    """
    if enabled:
        spark.conf.set(HOT_KEY_SETTING, "2")
    try:
        yield
    finally:
        spark.conf.unset(HOT_KEY_SETTING)
