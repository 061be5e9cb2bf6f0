import pytest

from jobledger.jobs.rollback import rollback_load
from jobledger.queries import history as queries
from jobledger.queries.setting import create_seeded_warehouse
from jobledger.sources import dataset
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    failing_commits,
    to_sorted_tuples,
    write_dataset,
)

GOOD, BAD = at("2026-08-01"), at("2026-08-02")

# Version ID -> (posting ID, load time, start day, end day, expected action, end day after rollback).
VERSIONS = {
    "a1": ("a", GOOD, 1, 2, "reopened", None),
    **{f"a{day}": ("a", BAD, day, day + 1, "removed", day + 1) for day in range(2, 7)},
    "a7": ("a", BAD, 7, None, "removed", None),
    "b1": ("b", GOOD, 1, 2, "extended", 4),
    "b2": ("b", BAD, 2, 4, "removed", 4),
    "b3": ("b", None, 4, None, "kept", None),
    "c1": ("c", GOOD, 1, 2, "kept", 2),
    "c2": ("c", BAD, 2, 2, "removed", 2),
    "c3": ("c", BAD, 3, None, "removed", None),
    "n1": (None, GOOD, 1, 2, "kept", 2),
    "n2": (None, BAD, 2, None, "removed", None),
}


def day(day_of_month):
    return day_of_month and at(f"2026-08-{day_of_month:02}")


@pytest.fixture
def data_dir(tmp_path):
    versions = [
        {
            "dbt_scd_id": version_id,
            "posting_id": posting_id,
            "title": version_id,
            "loaded_at": loaded_at,
        }
        | {"dbt_valid_from": day(start), "dbt_valid_to": day(end)}
        for version_id, (posting_id, loaded_at, start, end, *_) in VERSIONS.items()
    ]
    raw = [("a", BAD), ("a", BAD), (None, BAD), ("a", GOOD), ("b", None)]
    raw = [
        {"posting_id": posting_id, "loaded_at": loaded_at}
        for posting_id, loaded_at in raw
    ]
    return write_dataset(
        tmp_path / "some data", snap_postings=versions, raw_postings=raw
    )


def assert_rolled_back(report_df):
    assert set(to_sorted_tuples(report_df, "dbt_scd_id", "action", "dbt_valid_to")) == {
        (version_id, row[4], day(row[5])) for version_id, row in VERSIONS.items()
    }
    assert to_sorted_tuples(report_df, "withdrawn_load", "raw_rows_removed") == [
        (BAD, 3)
    ] * len(VERSIONS)


def test_rollback_extends_superseded_versions_over_consecutive_removed_versions(
    spark, data_dir, hot_keys
):
    assert_rolled_back(queries.load_rollback(spark, data_dir))


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_rollback_resumes_after_failure_and_is_idempotent(spark, data_dir, commit):
    warehouse = create_seeded_warehouse(
        dataset.Dataset(spark, data_dir),
        dataset.RAW_POSTINGS,
        dataset.SNAPSHOT_POSTINGS,
    )
    with failing_commits(commit), pytest.raises(Stopped):
        rollback_load(warehouse, BAD)
    assert warehouse.raw().read().count() == 5
    assert_rolled_back(rollback_load(warehouse, BAD))
    raw_df = warehouse.raw().read()
    history_df = warehouse.history().read()
    assert set(to_sorted_tuples(raw_df, "posting_id", "loaded_at")) == {
        ("a", GOOD),
        ("b", None),
    }
    assert set(to_sorted_tuples(history_df, "title", "dbt_valid_to")) == {
        (version_id, day(row[5]))
        for version_id, row in VERSIONS.items()
        if row[4] != "removed"
    }
    assert rollback_load(warehouse, BAD).filter("action <> 'kept'").isEmpty()
    assert_same_rows(warehouse.raw().read(), raw_df)
    assert_same_rows(warehouse.history().read(), history_df)


def test_rollback_is_noop_when_no_load_is_in_both_tables(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path, snap_postings=[{"dbt_scd_id": "a", "loaded_at": GOOD}]
    )
    report_df = queries.load_rollback(spark, dataset_dir)
    assert to_sorted_tuples(
        report_df, "action", "withdrawn_load", "raw_rows_removed"
    ) == [("kept", None, 0)]
