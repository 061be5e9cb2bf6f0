from datetime import datetime, timedelta, timezone
from unittest import mock

import pytest
from pyspark.sql import functions as F

from jobledger.functions.times import timestamp_ntz_literal
from jobledger.jobs import snapshots
from jobledger.plans.postings import deduplicate
from jobledger.plans.versions import as_of, find_chain_violations
from jobledger.queries.setting import create_seeded_warehouse
from jobledger.sources import dataset
from tests import messy
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    captures,
    failing_commits,
    to_sorted_tuples,
)

T1 = at("2026-08-01")
T2 = at("2026-08-02")
T3 = at("2026-08-03")
VALIDITY_COLUMNS = ["posting_id", "dbt_valid_from", "dbt_valid_to"]


def run_snapshot(spark, warehouse, run_time, **postings):
    rows = [
        {"posting_id": posting_id, **values} for posting_id, values in postings.items()
    ]
    return snapshots.take_snapshot(
        warehouse, deduplicate(captures(spark, *rows)), run_time
    )


def test_only_tracked_column_changes_create_versions(spark, warehouse):
    low = {"salary_max": 100.0}
    high = {"salary_max": 200.0}
    run_snapshot(
        spark,
        warehouse,
        T1,
        back=low,
        swapped=low,
        relabelled={"category": "A"},
        gone=low,
    )
    run_snapshot(
        spark,
        warehouse,
        T2,
        back=high,
        swapped={"salary_min": 100.0},
        relabelled={"category": "B"},
    )
    history_df = run_snapshot(spark, warehouse, T3, back=low).read()
    assert set(to_sorted_tuples(history_df, *VALIDITY_COLUMNS)) == {
        ("back", T1, T2),
        ("back", T2, T3),
        ("back", T3, None),
        ("swapped", T1, T2),
        ("swapped", T2, None),
        ("relabelled", T1, None),
        ("gone", T1, None),
    }
    assert to_sorted_tuples(
        history_df.filter("posting_id = 'relabelled'"), "category"
    ) == [("A",)]
    assert len(set(to_sorted_tuples(history_df, "dbt_scd_id"))) == 7
    assert to_sorted_tuples(
        as_of(history_df, T2).filter("posting_id = 'back'"), "salary_max"
    ) == [(200.0,)]
    assert as_of(history_df, T1 - timedelta(microseconds=1)).isEmpty()


def test_update_writes_two_rows_and_compaction_separates_closed_versions(
    spark, warehouse
):
    unchanged = {f"other {index}": {} for index in range(20)}
    initial_parts = run_snapshot(
        spark, warehouse, T1, a={"description": "one"}, **unchanged
    ).head.parts
    history = run_snapshot(spark, warehouse, T2, a={"description": "two"}, **unchanged)
    assert history.head.parts[:-1] == initial_parts and history.head.parts[-1].rows == 2

    with mock.patch.object(snapshots, "MAX_CHANGE_PARTS", 0):
        history = run_snapshot(
            spark, warehouse, T3, a={"description": "three"}, **unchanged
        )
        (closed_part,) = [
            part for part in history.head.parts if part.label == "closed-2026-08"
        ]
        history = run_snapshot(
            spark, warehouse, at("2026-08-04"), a={"description": "four"}
        )
    assert closed_part in history.head.parts and history.count() == 24
    assert snapshots.read_possibly_open_versions(history).count() == 21


def test_attached_history_rejects_out_of_order_snapshot(spark, messy_dir):
    warehouse = create_seeded_warehouse(
        dataset.Dataset(spark, messy_dir), dataset.SNAPSHOT_POSTINGS
    )
    with pytest.raises(ValueError, match="already reaches"):
        run_snapshot(spark, warehouse, min(messy.SNAPSHOT_TIMES), a={})


def test_snapshots_are_idempotent_ordered_and_atomic(spark, warehouse):
    initial_rows = to_sorted_tuples(
        run_snapshot(spark, warehouse, T2, a={"salary_max": 1.0}).read()
    )
    same_instant = datetime(2026, 8, 2, 2, tzinfo=timezone(timedelta(hours=2)))
    run_snapshot(spark, warehouse, same_instant, a={"salary_max": 2.0})
    with pytest.raises(ValueError, match="already reaches"):
        run_snapshot(spark, warehouse, T1, a={"salary_max": 2.0})
    with failing_commits(1), pytest.raises(Stopped):
        run_snapshot(spark, warehouse, T3, a={"salary_max": 2.0})
    assert to_sorted_tuples(warehouse.history().read()) == initial_rows
    assert (
        to_sorted_tuples(
            run_snapshot(spark, warehouse, T3, a={"salary_max": 1.0}).read()
        )
        == initial_rows
    )


def test_backfill_matches_one_snapshot_per_load(spark, messy_dir):
    raw_df = dataset.Dataset(spark, messy_dir).captures
    sequential, resumed, single_pass = [
        create_seeded_warehouse(
            dataset.Dataset(spark, messy_dir), dataset.SNAPSHOT_POSTINGS
        )
        for _ in range(3)
    ]
    missed_runs = [run for run in messy.RUN_TIMES if run > max(messy.SNAPSHOT_TIMES)]
    for run in missed_runs:
        snapshots.take_snapshot(
            sequential,
            deduplicate(
                raw_df.filter(F.col("loaded_at") <= timestamp_ntz_literal(run))
            ),
            run,
        )
    snapshots.catch_up(
        resumed,
        raw_df.filter(F.col("loaded_at") <= timestamp_ntz_literal(missed_runs[1])),
    )
    for warehouse in (resumed, single_pass):
        assert_same_rows(
            snapshots.catch_up(warehouse, raw_df).read(), sequential.history().read()
        )


def test_expiration_preserves_other_columns_and_is_idempotent(spark, warehouse):
    initial_df = (
        run_snapshot(spark, warehouse, T1, edge={}, gone={}).read().drop("dbt_valid_to")
    )
    run_time = at("2026-09-30")
    last_seen = {
        "edge": run_time - timedelta(days=30),
        "gone": run_time - timedelta(days=30, microseconds=1),
        "new": run_time,
    }
    raw_df = captures(
        spark, *[{"posting_id": id_, "loaded_at": ts} for id_, ts in last_seen.items()]
    )
    result_df = snapshots.expire_unseen(warehouse, raw_df, run_time)
    assert set(
        to_sorted_tuples(result_df, "posting_id", "dbt_valid_to", "expired")
    ) == {
        ("edge", None, False),
        ("gone", run_time, True),
    }
    assert (
        snapshots.expire_unseen(warehouse, raw_df, run_time).filter("expired").isEmpty()
    )
    assert_same_rows(warehouse.history().read().drop("dbt_valid_to"), initial_df)


def test_repair_removes_overlapping_validity_intervals(spark, messy_dir):
    warehouse = create_seeded_warehouse(
        dataset.Dataset(spark, messy_dir), dataset.SNAPSHOT_POSTINGS
    )
    initial_count = warehouse.history().count()
    dropped_count = (
        snapshots.repair_chains(warehouse).filter("repair = 'dropped'").count()
    )
    history = warehouse.history()
    assert 0 < dropped_count == initial_count - history.count()
    violations = to_sorted_tuples(
        find_chain_violations(history.read().filter("posting_id IS NOT NULL")),
        "problem",
    )
    assert set(violations) <= {("gap",), ("no_change",), ("closed_last",)}
    assert (
        snapshots.repair_chains(warehouse).isEmpty()
        and warehouse.history().head == history.head
    )


def test_keep_expired_is_opt_in_and_skips_only_expired_postings(spark, warehouse):
    def load_batch(day, *ids):
        warehouse.raw().append(
            captures(spark, *[{"posting_id": i, "loaded_at": at(day)} for i in ids])
        )

    load_batch("2026-08-01", "gone", "back", "stays")
    load_batch("2026-09-30", "stays")
    snapshots.sync_from_raw_table(warehouse)
    snapshots.expire_unseen(warehouse, warehouse.raw().read(), at("2026-10-01"))
    load_batch("2026-10-02", "back")
    load_batch("2026-07-01", "old but never seen")
    warehouse.raw().append(
        captures(spark, {"posting_id": "unstamped", "loaded_at": None})
    )

    def snapshot_and_get_open_ids(day, **options):
        latest_df = deduplicate(warehouse.raw().read())
        history_df = snapshots.take_snapshot(
            warehouse, latest_df, at(day), **options
        ).read()
        return {
            id_
            for (id_,) in to_sorted_tuples(
                history_df.filter("dbt_valid_to IS NULL"), "posting_id"
            )
        }

    active_ids = {"back", "stays", "old but never seen", "unstamped"}
    assert snapshot_and_get_open_ids("2026-10-03", keep_expired=True) == active_ids
    assert snapshot_and_get_open_ids("2026-10-04") == active_ids | {"gone"}


def test_sync_from_raw_table_handles_late_arriving_load(spark, warehouse):
    def load_and_sync(loaded_at, **salaries):
        rows = [
            {"posting_id": id_, "salary_max": salary, "loaded_at": loaded_at}
            for id_, salary in salaries.items()
        ]
        warehouse.raw().append(captures(spark, *rows))
        return snapshots.sync_from_raw_table(warehouse).read()

    load_and_sync(T2, a=2.0)
    load_and_sync(T1, a=1.0, late=1.0)
    history_df = load_and_sync(T3, b=3.0)
    assert to_sorted_tuples(history_df, *VALIDITY_COLUMNS) == [
        ("a", T2, None),
        ("b", T3, None),
        ("late", T3, None),
    ]
