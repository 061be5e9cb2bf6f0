"""Materialize intermediate results in a directory shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobledger.files import get_filesystem_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the directory for intermediate results, accessible to all executors.

    Uses `spark.checkpoint.dir` or the context's checkpoint directory. If neither is set, the
    checkpoint directory is set to `fallback`, which defaults to a temporary one in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if fallback is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        fallback = tempfile.mkdtemp(prefix="jobledger-")
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


class Results:
    """Tracks the DataFrames materialized within one `temporary_results` block for cleanup."""

    def __init__(self, outer: "Results | None"):
        self._outer = outer
        self._copies: list[tuple[DataFrame, str]] = []

    def add(self, copy: DataFrame, path: str) -> None:
        """Register `path`, the directory backing `copy`, for deletion when the block exits."""
        self._copies.append((copy, path))

    def keep(self, copy: DataFrame) -> DataFrame:
        """Exclude `copy` from this block's cleanup and move it to the enclosing block, if any."""
        for path in self._forget(copy):
            if self._outer:
                self._outer.add(copy, path)
        return copy

    def release(self, copy: DataFrame | None = None) -> None:
        """Delete the files of one or all tracked DataFrames, which must not be read afterwards."""
        for df in [copy] if copy is not None else [df for df, _ in self._copies]:
            for path in self._forget(df):
                fs, hadoop_path = get_filesystem_and_path(df.sparkSession, path)
                fs.delete(hadoop_path, True)

    def _forget(self, copy: DataFrame) -> list[str]:
        paths = [path for df, path in self._copies if df is copy]
        self._copies = [(df, path) for df, path in self._copies if df is not copy]
        return paths


_results: ContextVar[Results | None] = ContextVar("results", default=None)


def materialize(
    rows: DataFrame, purpose: str, spark: SparkSession | None = None
) -> DataFrame:
    """Compute `rows` once by writing them to the shared directory and reading them back.

    The result survives executor loss, truncates the lineage and gives the planner an accurate size.
    Pass `spark` to read it in a different session from the one that wrote it.
    """
    return materialize_sequentially(
        spark or rows.sparkSession, [rows], rows.schema, purpose
    )


def materialize_sequentially(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: StructType, purpose: str
) -> DataFrame:
    """Materialize the DataFrames one at a time and return their union."""
    base_dir = new_scratch_path(spark, purpose)
    scope = _results.get()
    result_df = None
    paths = []
    try:
        for df in dfs:
            paths.append(f"{base_dir}/{len(paths)}")
            df.write.parquet(paths[-1])
        result_df = spark.read.schema(schema).parquet(*paths)
    finally:
        if scope:
            scope.add(spark.range(0) if result_df is None else result_df, base_dir)
    return result_df


@contextmanager
def temporary_results() -> Iterator[Results]:
    """Delete the results materialized within the block on exit, except those passed to `keep`."""
    scope = Results(_results.get())
    token = _results.set(scope)
    try:
        yield scope
    finally:
        _results.reset(token)
        scope.release()
