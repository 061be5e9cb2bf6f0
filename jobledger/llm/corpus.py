"""Shared helpers for corpus operators: input columns, row keys and batched text processing."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobledger.llm.workers import tidy_task
from jobledger.operators.filters import MAX_FILTER_KEYS, KeyBloomFilter
from jobledger.operators.sizing import repartition_small_input
from jobledger.scratch import materialize
from jobledger.shipping import ship_library

# Tasks process texts in slices of about this size to bound memory usage.
SLICE_BYTES = 1 << 20

# Cap Arrow batch size: text rows are large, and transfer to Python holds several copies of a batch.
BATCH_BYTES = 4 * SLICE_BYTES
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a directory of corpus tables."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, `row_key`, `text` and `extra_columns`, to avoid later name collisions."""
    base_columns = [
        "doc_id",
        row_key().alias("row_key"),
        sanitized_text().alias("text"),
    ]
    return repartition_small_input(docs.select(*base_columns, *extra_columns))


def packed(docs: DataFrame) -> DataFrame:
    """Return `row_key` and a `row` struct that nests all columns to avoid name collisions."""
    return docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))


def written(df: DataFrame, label: str) -> DataFrame:
    """Materialize a table that grows with the corpus, with a sort-merge hint to prevent broadcast.

    Its compressed size is a poor estimate of the memory a broadcast would need, and a small
    corpus should exercise the same query plan as a large one.
    """
    return materialize(df, label).hint("merge")


def left_join_with_prefilter(packed_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join `packed` rows to a materialized table that has at most one row per `row_key`.

    Rows ruled out by a bounded-size Bloom filter bypass the join, so their texts are not shuffled.
    If `lookup_df` exceeds the filter's capacity, all rows are joined.
    """
    if lookup_df.count() > MAX_FILTER_KEYS:
        return packed_df.join(lookup_df, "row_key", "left")
    bloom_filter = KeyBloomFilter(lookup_df.select("row_key.doc_id"), ["doc_id"])
    keyed_df = packed_df.withColumn("doc_id", F.col("row.doc_id"))
    joined_df = bloom_filter.narrow(keyed_df).join(lookup_df, "row_key", "left")
    return joined_df.unionByName(
        bloom_filter.rest(keyed_df), allowMissingColumns=True
    ).drop("doc_id")


def common_prefix_length(left: Column | str, right: Column | str) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(matches, False), False) - 1


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split items into consecutive slices, each of total size at most `limit` excluding its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices bounded by the byte size of `column`."""
    for batch in batches:
        yield from (batch[part] for part in slice_by_size(_byte_sizes(batch[column])))


def split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches where the integer column `key` changes, yielding (key, slice) pairs."""
    for batch in batches:
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        for start, stop in pairwise([*starts.tolist(), len(keys)]):
            yield int(keys[start]), batch[start:stop]


def map_text_column(
    spark: SparkSession,
    func: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    column: str | Column,
) -> Column:
    """Map `column` to a `schema_ddl` struct. `func` takes a slice and returns one array per field."""
    _configure_session(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with tidy_task():
            for texts in (
                batch[part]
                for batch in batches
                for part in slice_by_size(_byte_sizes(batch))
            ):
                results = zip(func(texts), arrow_fields, strict=True)
                arrays = [
                    _to_arrow_array(values, field.type) for values, field in results
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return apply(column)


def with_fields(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    column: str = "text",
) -> DataFrame:
    """Append the columns in `schema_ddl` to `df`, computed by applying `func` to `column`."""
    result = map_text_column(df.sparkSession, func, schema_ddl, column)
    return df.withColumn("_result", result).select(*df.columns, "_result.*")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition. It must yield sequences of arrays in `schema_ddl` order."""
    _configure_session(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tidy_task():
            for results in func(batches):
                pairs = zip(results, schema, strict=True)
                yield pa.record_batch(
                    [_to_arrow_array(values, field.type) for values, field in pairs],
                    schema,
                )

    return df.mapInArrow(apply, schema_ddl)


def _configure_session(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless it is already configured."""
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def _byte_sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy() + 1


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
