"""Tests for processing buffered loads into the marts one at a time, with failures at each stage."""

import pytest

from jobledger.jobs import build, cycle
from tests.support import Stopped, at, captures, failing_commit_to, to_sorted_tuples

DAYS = [at(f"2026-08-0{day}") for day in (1, 2, 3)]
NOW = at("2026-11-01")


def make_capture_row(day_index, posting_id, salary_max):
    salary = {"salary_min": 0.0, "salary_max": salary_max}
    return {
        "posting_id": posting_id,
        "category": "Data",
        "loaded_at": DAYS[day_index],
    } | salary


def run(warehouse):
    return cycle.run_cycle(warehouse, clock=lambda: NOW)


def test_each_load_is_processed_exactly_once_despite_failures(spark, warehouse):
    warehouse.raw().append(captures(spark, make_capture_row(0, "a", 100.0)))
    new_rows = [
        make_capture_row(2, "a", 500.0),
        make_capture_row(1, "a", 300.0),
        make_capture_row(1, "b", 100.0),
        make_capture_row(1, None, 9.0),
    ]
    warehouse.buffer().append(
        captures(spark, make_capture_row(0, "a", 999.0), *new_rows)
    )

    for table, nth in [
        ("postings_staging", 2),
        ("fct_postings", 1),
        ("checks_by_load", 2),
    ]:
        with failing_commit_to(table, nth=nth), pytest.raises(Stopped):
            run(warehouse)
        assert warehouse.buffer().count()
    assert run(warehouse) == [(DAYS[2], 3)] and run(warehouse) == []

    assert warehouse.raw().count() == 5 and warehouse.buffer().count() == 0
    salary_stats = to_sorted_tuples(
        spark.table(cycle.PAY_BY_LOAD), "loaded_at", "posting_count", "avg_salary"
    )
    assert salary_stats == [
        (DAYS[0], 1, 50.0),
        (DAYS[1], 2, 100.0),
        (DAYS[2], 2, 150.0),
    ]
    failures_df = spark.table(cycle.CHECKS_BY_LOAD).groupBy("loaded_at").sum("failures")
    assert to_sorted_tuples(failures_df) == [(DAYS[0], 0), (DAYS[1], 3), (DAYS[2], 3)]
    assert to_sorted_tuples(spark.table(build.CATEGORIES), "posting_count") == [(3,)]
    start_times = to_sorted_tuples(
        warehouse.history().read().filter("posting_id = 'a'"), "dbt_valid_from"
    )
    assert len(set(start_times)) == 3 and start_times[0] == (NOW,)


def test_empty_buffer_produces_empty_reports(warehouse):
    assert run(warehouse) == [] and warehouse.read(cycle.PAY_BY_LOAD).isEmpty()
