"""Tests for the raw table's bucketed key index."""

from unittest import mock

import pytest

from jobledger.jobs import ingest
from jobledger.jobs.rollback import rollback_load
from jobledger.storage import Table, keys
from jobledger.storage.keys import RawKeyIndex
from tests.support import Stopped, at, captures, failing_commit_to, to_sorted_tuples


def run(spark, day, *ids):
    loaded_at = day and at(f"2026-08-{day:02}")
    return captures(
        spark, *[{"posting_id": id_, "loaded_at": loaded_at} for id_ in ids]
    )


def merge_batch(warehouse, batch_df, merge_keys=ingest.MERGE_KEYS_BY_POSTING):
    warehouse.buffer().append(batch_df)
    return ingest.merge_buffer(warehouse, merge_keys).rows_inserted


@pytest.fixture
def many_partitions(spark):
    """Use more shuffle partitions than buckets, which can make Spark shuffle the bucketed side."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize(
    ("hashed", "join"), [(1 << 20, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_index_side_of_join_is_never_shuffled(
    spark, warehouse, many_partitions, hashed, join
):
    warehouse.raw().append(run(spark, 1, *map(str, range(50)), "1", None))
    RawKeyIndex(warehouse)
    warehouse.raw().append(run(spark, 2, "1", "new"))
    with mock.patch.object(keys, "_HASHED_BYTES", hashed):
        matches_df = RawKeyIndex(warehouse).sightings(
            run(spark, 3, "1", "1", "new", "unknown", None)
        )
    load_days = sorted((id_, loaded_at.day) for id_, loaded_at in matches_df.collect())
    assert load_days == [("1", 1), ("1", 2), ("new", 2)]
    plan = (
        matches_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    plan_above_scan, scan = plan.split("FileScan")
    assert join in plan_above_scan and "Exchange" not in plan_above_scan
    assert "Bucketed: true" in scan


def test_merge_reads_only_raw_rows_from_previous_load(spark, warehouse):
    merge_batch(warehouse, run(spark, 1, *"abcdefgh"))
    merge_batch(warehouse, run(spark, 2, "a", "x"))
    raw = warehouse.raw()
    with mock.patch.object(
        Table, "read", autospec=True, side_effect=Table.read
    ) as read_spy:
        assert merge_batch(warehouse, run(spark, 3, "b", "x", "y", "y", None)) == 3
    calls = [call.args for call in read_spy.call_args_list]
    assert [call[1] for call in calls if call[0].folder == raw.folder] == [
        raw.head.parts[1:]
    ]


def test_merge_by_capture_reads_no_index_files_for_new_run(spark, warehouse, hot_keys):
    existing_df = (
        run(spark, 1, "a").union(run(spark, 3, "a")).union(run(spark, None, "b"))
    )
    warehouse.raw().append(existing_df)
    assert (
        not RawKeyIndex(warehouse)
        .sightings(run(spark, 4, "a"), only_its_runs=True)
        .inputFiles()
    )
    late_df = (
        run(spark, 1, "a", "b").union(run(spark, 2, "a")).union(run(spark, None, "b"))
    )
    assert merge_batch(warehouse, late_df, ingest.MERGE_KEYS_BY_CAPTURE) == 3


def test_segments_are_compacted_and_bucket_count_grows_with_table(spark, warehouse):
    layouts = []
    with mock.patch.object(keys, "ROWS_PER_BUCKET", 1):
        for day, ids in enumerate(["abcde", "f", "g", "hi"], 1):
            warehouse.raw().append(run(spark, day, *ids))
            index = RawKeyIndex(warehouse)
            layouts.append(
                (index.buckets, [segment.rows for segment in index.segments])
            )
        assert index.sightings(run(spark, 9, *"aiz")).count() == 2
    assert layouts == [(8, [5]), (8, [5, 1]), (8, [5, 2]), (32, [9])]


def test_index_recovers_from_failed_commit_and_drops_rolled_back_keys(spark, warehouse):
    merge_batch(warehouse, run(spark, 1, "a"))
    with failing_commit_to("posting_keys"), pytest.raises(Stopped):
        merge_batch(warehouse, run(spark, 2, "a", "b"))
    assert ingest.merge_buffer(warehouse).rows_inserted == 1
    assert merge_batch(warehouse, run(spark, 3, "b")) == 0
    rollback_load(warehouse, at("2026-08-02"))
    assert merge_batch(warehouse, run(spark, 4, "a", "b")) == 1
    assert to_sorted_tuples(warehouse.raw().read(), "posting_id") == [("a",), ("b",)]


def test_merge_supports_custom_keys(spark, warehouse):
    merge_batch(warehouse, run(spark, 1, "a"))
    batch_df = captures(
        spark, {"posting_id": "a"}, {"posting_id": "a", "title": "Other"}
    )
    assert merge_batch(warehouse, batch_df, ["posting_id", "title"]) == 1
