"""Test point-in-time queries on a history table partitioned by the month of `dbt_valid_to`."""

import re
from datetime import datetime, timedelta

import pytest

from jobledger import schemas
from jobledger.jobs import questions, snapshots
from jobledger.plans import postings, versions
from jobledger.queries.setting import create_seeded_warehouse
from jobledger.sources import dataset
from tests import messy
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    to_sorted_tuples,
)


def get_scanned_partitions(df) -> list[str]:
    return sorted({re.search(r"part=([^/]*)", file)[1] for file in df.inputFiles()})


@pytest.fixture
def arranged(spark, warehouse):
    end_times = [
        "0001-01-01",
        "2026-06-30T23:59:59.999999",
        "2026-07-01",
        "2026-08-20",
        "9999-12-31",
    ]
    version_rows = [
        {
            "dbt_scd_id": str(index),
            "posting_id": str(index),
            "dbt_valid_to": end and at(end),
        }
        | {"dbt_valid_from": at("2026-01-01")}
        for index, end in enumerate([*end_times, None])
    ]
    warehouse.history().append(make_df(spark, schemas.VERSION_SCHEMA, version_rows))
    snapshots.partition_history(warehouse)
    return warehouse


def test_queries_prune_partitions_for_earlier_months(spark, arranged):
    partitions_from_july = [
        "closed-2026-07",
        "closed-2026-08",
        "closed-9999-12",
        "open",
    ]
    as_of_df = questions.postings_as_of(arranged, at("2026-07-01"))
    assert get_scanned_partitions(as_of_df) == partitions_from_july
    assert to_sorted_tuples(as_of_df, "posting_id") == [("3",), ("4",), ("5",)]
    june_30_in_utc = at("2026-07-01T01:00+02:00")
    assert questions.postings_as_of(arranged, june_30_in_utc).count() == 5

    changes_df = questions.changes_between(arranged, at("2026-08-01"), at("2026-09-01"))
    assert get_scanned_partitions(changes_df) == partitions_from_july[
        1:
    ] and to_sorted_tuples(changes_df, "posting_id") == [("3",)]
    lookups = [{"posting_id": "3", "as_of": at("2026-08-02")}, {"posting_id": "1"}]
    result_df = questions.answer_lookups(
        arranged, make_df(spark, schemas.LOOKUP_SCHEMA, lookups)
    )
    assert get_scanned_partitions(result_df) == partitions_from_july[1:]
    assert to_sorted_tuples(result_df, "posting_id", "dbt_scd_id") == [
        ("3", "3"),
        ("1", None),
    ]


def test_partition_history_is_noop_when_already_partitioned(arranged):
    head = arranged.history().head
    assert snapshots.partition_history(arranged).head == head


def test_results_match_full_scan_after_expiry_and_upserts(spark, messy_dir):
    data = dataset.Dataset(spark, messy_dir)
    warehouse = create_seeded_warehouse(data, dataset.SNAPSHOT_POSTINGS)
    assert_same_rows(snapshots.partition_history(warehouse).read(), data.versions)
    result_df = questions.answer_lookups(warehouse, data.lookups)
    assert_matches_sql(result_df, "versions_for_lookups", messy_dir)

    snapshots.expire_unseen(
        warehouse, data.captures, at("2026-10-20"), timedelta(days=1)
    )
    latest_df = postings.deduplicate(data.captures)
    history = snapshots.take_snapshot(warehouse, latest_df, at("2026-12-01"))
    for time in [
        *messy.SNAPSHOT_TIMES[1:4],
        at("2026-10-19"),
        at("2026-11-30"),
        datetime.max,
    ]:
        expected_df = versions.as_of(history.read(), time)
        assert_same_rows(questions.postings_as_of(warehouse, time), expected_df)
