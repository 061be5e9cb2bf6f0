from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from jobledger import schemas
from jobledger.storage import table as table_module
from tests.support import make_df, write_parquet, to_sorted_tuples

SCHEMA = schemas.build_struct(k=schemas.TEXT, v=schemas.MONEY)


def rows(spark, **values):
    return make_df(
        spark, SCHEMA, [{"k": key, "v": value} for key, value in values.items()]
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("test.pay", SCHEMA)
    table.append(rows(spark, a=1.0))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            rows(spark, b=2.0).withColumn(
                "v", F.raise_error(F.lit("disk full")).cast("double")
            )
        )
    assert to_sorted_tuples(warehouse.read("test.pay")) == [("a", 1.0)]


def test_retried_tasks_write_and_count_rows_once(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    df = spark.range(40_000, numPartitions=2).selectExpr(
        "string(id) AS k", "double(id) AS v"
    )
    flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    table = warehouse.table("test.pay", SCHEMA)
    parts = [
        table.write(flaky_df),
        *table.write_split(flaky_df, {"low": F.col("v") < 10, "high": F.lit(True)}),
    ]
    assert [part.rows for part in parts] == [40_000, 10, 39_990]
    assert [table.read([part]).count() for part in parts] == [40_000, 10, 39_990]


def test_reader_keeps_snapshot_and_stale_writer_is_rejected(spark, warehouse):
    warehouse.table("test.pay", SCHEMA).append(rows(spark, a=1.0), run="first")
    snapshot_df = warehouse.read("test.pay")
    stale_table = warehouse.table("test.pay")
    warehouse.table("test.pay").replace(rows(spark, b=2.0))
    assert to_sorted_tuples(snapshot_df) == [("a", 1.0)]
    with pytest.raises(FileExistsError):
        stale_table.clear()
    assert to_sorted_tuples(warehouse.read("test.pay")) == [("b", 2.0)]
    assert warehouse.table("test.pay").mark("run") == "first"


def test_columns_are_matched_by_name(spark, warehouse):
    table = warehouse.table("test.pay", SCHEMA)
    table.append(
        rows(spark, a=1.0).select(F.col("v").alias("V"), F.lit(0).alias("extra"), "k")
    )
    assert to_sorted_tuples(table.read()) == [("a", 1.0)]
    with pytest.raises(ValueError, match="lack"):
        table.append(rows(spark, a=1.0).drop("v"))


def test_attached_files_are_read_in_place_and_not_deleted_on_clear(warehouse, tmp_path):
    path = write_parquet(tmp_path / "old.parquet", SCHEMA, [{"k": "a", "v": 1.0}])
    table = warehouse.table("test.pay", SCHEMA).attach(path).attach(path)
    assert table.count() == 1 and to_sorted_tuples(table.read()) == [("a", 1.0)]
    table.clear()
    assert table.read().isEmpty() and Path(path).exists()


def test_upserts_are_compacted_without_changing_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_CHANGE_PARTS", 2)
    table = warehouse.table("test.pay", SCHEMA, ["k"])
    table.upsert(rows(spark, a=1.0, b=1.0, c=1.0))
    table.upsert(rows(spark, a=2.0, d=2.0))
    table.revise(table.read().filter("k IN ('a', 'b', 'c')"), rows(spark, a=3.0, c=1.0))
    assert [part.rows for part in table.head.parts] == [3, 2, 2]
    assert to_sorted_tuples(warehouse.read("test.pay")) == [
        ("a", 3.0),
        ("c", 1.0),
        ("d", 2.0),
    ]
    table.upsert(rows(spark, b=4.0))
    assert len(table.head.parts) == 1 and table.count() == 4
    assert to_sorted_tuples(table.read()) == [
        ("a", 3.0),
        ("b", 4.0),
        ("c", 1.0),
        ("d", 2.0),
    ]


def test_published_tables_are_readable_by_name(spark, warehouse):
    warehouse.publish("marts.published_pay", rows(spark, a=1.0))
    warehouse.publish("marts.published_pay", rows(spark, b=2.0))
    assert to_sorted_tuples(spark.sql("SELECT * FROM published_pay")) == [("b", 2.0)]
    assert warehouse.names() == ["marts.published_pay"]
    with pytest.raises(LookupError):
        warehouse.read("marts.absent")


def test_superseded_folders_returns_only_unreferenced_folders(spark, warehouse):
    table = warehouse.table("test.pay", SCHEMA)
    replaced_part = table.append(rows(spark, a=1.0))
    low_part, high_part = table.write_split(
        rows(spark, a=1.0, b=2.0), {"low": F.col("v") < 2, "high": F.lit(True)}
    )
    other_table_part = table.write(rows(spark, c=3.0))
    table.commit([high_part])
    warehouse.table("test.other", SCHEMA).commit([other_table_part])
    assert warehouse.superseded_folders() == [replaced_part.path, low_part.path]


def test_table_opens_at_latest_commit_without_directory_listing(spark, warehouse):
    table = warehouse.raw()
    for commit_number in range(1, 20):
        table.commit([], last=commit_number)
        assert warehouse.raw().mark("last") == commit_number
