"""Incremental builds scale with the size of the daily change and match a full rebuild."""

from contextlib import contextmanager
from unittest import mock

import pytest

from jobledger.jobs import build, followers, latest, snapshots
from jobledger.jobs import checks as check_jobs
from jobledger.jobs.rollback import rollback_load
from jobledger.operators.retractable import SIGN, RetractableAggregates
from jobledger.plans import marts, postings
from jobledger.sources import dataset
from jobledger.storage import Table, Warehouse
from jobledger.storage import table as table_module
from tests.support import Stopped, assert_same_rows, at, captures, failing_commit_to


def posting(number, day=1, **values):
    defaults = {"company": f"firm {number % 10}", "category": f"kind {number % 4}"}
    salary = {"salary_min": 100.0 + number, "salary_max": 200.5 + number}
    return (
        {"posting_id": str(number), "loaded_at": at(f"2026-08-{day:02}")}
        | defaults
        | salary
        | values
    )


def load_and_build(warehouse, day, *rows, job=build.build, **options):
    warehouse.raw().append(captures(warehouse.spark, *rows))
    return job(warehouse, at(f"2026-11-{day:02}"), **options)


def assert_matches_full_rebuild(warehouse):
    latest_df = postings.deduplicate(warehouse.raw().read())
    history_df = warehouse.history().read()
    expected_tables = {
        build.DEDUPLICATED: latest_df,
        build.COMPANIES: marts.company_dimension(latest_df),
        build.CATEGORIES: marts.category_dimension(latest_df),
        build.CURRENT: postings.get_current_versions(history_df),
        build.FACTS: postings.facts(history_df),
        build.SUMMARY: marts.category_summary(postings.facts(history_df)),
    }
    for name, expected_df in expected_tables.items():
        assert warehouse.read(name).dtypes == expected_df.dtypes
        assert_same_rows(warehouse.read(name), expected_df)
    tracked_columns = ["posting_id", "salary_min", "salary_max", "description"]
    current_dfs = (expected_tables[build.CURRENT], postings.drop_null_ids(latest_df))
    assert_same_rows(*[df.select(*tracked_columns) for df in current_dfs])


def get_parts_by_table(warehouse):
    return {name: set(warehouse.table(name).head.parts) for name in warehouse.names()}


def test_single_update_writes_few_rows_per_table(warehouse, hot_keys):
    load_and_build(warehouse, 1, *map(posting, range(200)))
    before = get_parts_by_table(warehouse)
    updated_posting = posting(7, day=2, company="new firm", salary_max=900.0)
    load_and_build(warehouse, 2, updated_posting, posting(8, day=2))
    assert_matches_full_rebuild(warehouse)

    after = get_parts_by_table(warehouse)
    assert all(before[name] <= after[name] for name in before)
    rows_written = {
        name: sum(part.rows for part in after[name] - before[name]) for name in after
    }
    ledgers = map(
        followers.ledger_of, (build.COMPANIES, build.CATEGORIES, build.SUMMARY)
    )
    assert all(0 < rows_written.pop(name) <= 10 for name in ledgers)
    assert rows_written.pop(build.CALENDAR) == 0
    assert rows_written.pop(build.CATEGORIES) == rows_written.pop(build.SUMMARY) == 1
    assert set(rows_written.values()) == {2}

    build.build(warehouse, at("2026-11-03"))
    assert get_parts_by_table(warehouse) == after


def test_unchanged_captures_produce_no_ledger_entries(spark, warehouse):
    edge_values = {"category": None, "salary_min": None, "salary_max": float("nan")}
    table = latest.latest_table(warehouse, build.DEDUPLICATED)
    table.upsert(
        latest.build_initial_rows(
            captures(spark, posting(1), posting(2, **edge_values), posting(3))
        )
    )
    followers.sync_aggregates(
        warehouse, build.COMPANIES, table, marts.company_aggregates()
    )

    next_batch = (
        posting(1, 2),
        posting(2, 2, **edge_values),
        posting(3, 2, salary_max=None),
        posting(4, 2),
    )
    table.upsert(latest.build_upsert_rows(table, captures(spark, *next_batch)))
    spy_options = {"autospec": True, "side_effect": RetractableAggregates.entries}
    with mock.patch.object(
        RetractableAggregates, "entries", **spy_options
    ) as entries_spy:
        followers.sync_aggregates(
            warehouse, build.COMPANIES, table, marts.company_aggregates()
        )

    signed_changes = entries_spy.call_args.args[1].select("company", SIGN).collect()
    assert sorted(signed_changes) == [("firm 3", -1), ("firm 3", 1), ("firm 4", 1)]
    actual_df = warehouse.read(build.COMPANIES)
    expected_df = marts.company_dimension(table.read())
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_upsert_reads_stored_description_only_on_timestamp_tie(spark, warehouse):
    table = latest.latest_table(warehouse, build.DEDUPLICATED)
    part = table.upsert(latest.build_initial_rows(captures(spark, posting(1, day=2))))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def get_part_scans(day):
        upsert_df = latest.build_upsert_rows(table, captures(spark, posting(1, day)))
        plan = upsert_df._jdf.queryExecution().executedPlan().toString()
        return " ".join(line for line in plan.splitlines() if part.path in line)

    assert "salary_max" in get_part_scans(3) and "description" not in get_part_scans(3)
    assert "description" in get_part_scans(2)


def test_out_of_order_messy_loads_match_full_rebuild_across_compaction(
    spark, warehouse, messy_dir
):
    captures_df = dataset.Dataset(spark, messy_dir).captures
    with (
        mock.patch.object(table_module, "MAX_CHANGE_PARTS", 1),
        mock.patch.object(snapshots, "MAX_CHANGE_PARTS", 1),
    ):
        for day in (1, 2, 3, 4):
            warehouse.raw().append(captures_df.filter(f"pmod(hash(*), 4) = {day - 1}"))
            build.build(warehouse, at(f"2026-11-0{day}"), report_checks=True)
    assert_matches_full_rebuild(warehouse)
    expected_report_df = check_jobs.run_checks(Warehouse.scratch(spark), captures_df)
    assert_same_rows(warehouse.read(check_jobs.REPORT), expected_report_df)


@pytest.mark.parametrize(
    "stopped",
    [("snap_postings", "dim_companies"), ("int_postings_current", "categories_ledger")],
)
def test_stale_tables_catch_up_on_multiple_upserts_after_failed_commit(
    warehouse, stopped
):
    load_and_build(warehouse, 1, *map(posting, range(8)))
    with failing_commit_to(*stopped), pytest.raises(Stopped):
        load_and_build(
            warehouse, 2, posting(1, 2, salary_max=1.0, company="x"), posting(20, 2)
        )
    load_and_build(warehouse, 3, posting(1, 3, salary_max=None, category="y"))
    assert_matches_full_rebuild(warehouse)


def test_writes_by_other_jobs_trigger_full_rebuild(warehouse):
    load_and_build(
        warehouse, 1, *map(posting, range(6)), posting(1, day=2, salary_min=5.0)
    )
    rollback_load(warehouse, at("2026-08-02"))
    build.publish_companies(warehouse, captures(warehouse.spark, posting(99)))
    load_and_build(warehouse, 2, posting(2, day=3, company=None))
    assert_matches_full_rebuild(warehouse)


def test_build_handles_empty_raw_table_and_load_of_only_stale_rows(warehouse):
    assert (
        load_and_build(warehouse, 1, job=build.checked_build).built[build.SUMMARY] == 0
    )
    load_and_build(warehouse, 2, posting(1, day=5), job=build.checked_build)
    assert not load_and_build(
        warehouse, 3, posting(1, company="x"), job=build.checked_build
    ).failed
    assert_matches_full_rebuild(warehouse)


@contextmanager
def files_checked():
    """Yield the files that the data checks read to find failing rows."""
    original_write, files = Table.write, set()

    def write_spy(table, df):
        files.update(df.inputFiles() if table.folder.endswith("failed_rows") else [])
        return original_write(table, df)

    with mock.patch.object(Table, "write", write_spy):
        yield files


def test_later_builds_check_only_new_parts_and_retain_failures(warehouse):
    def run_checked_build(day, *rows):
        existing_parts = set().union(*get_parts_by_table(warehouse).values())
        with files_checked() as files:
            result = load_and_build(warehouse, day, *rows, job=build.checked_build)
        folders = {file.split("/")[-2] for file in files}
        assert not folders & {part.path.split("/")[-1] for part in existing_parts}
        return result.failures, sorted({file.split("/")[-4] for file in files})

    assert run_checked_build(1, *map(posting, range(6))) == (
        0,
        ["int_postings_deduplicated", "postings"],
    )
    assert run_checked_build(2, posting(1, day=2)) == (
        0,
        ["int_postings_deduplicated", "postings"],
    )
    assert run_checked_build(3, posting(2, day=3, title=None)) == (1, ["postings"])
    assert (
        run_checked_build(4) == (1, [])
        and warehouse.read(check_jobs.FAILED_ROWS).count() == 1
    )
    rollback_load(warehouse, at("2026-08-03"))
    assert (
        run_checked_build(5) == (0, [])
        and warehouse.read(check_jobs.FAILED_ROWS).isEmpty()
    )


def test_superseded_failures_are_not_counted_even_after_unchecked_build(warehouse):
    def build_and_count_failures(day, *rows):
        load_and_build(warehouse, day, *rows, report_checks=True)
        report_df = warehouse.read(check_jobs.REPORT).filter("relation LIKE 'int%'")
        return report_df.groupBy().sum("failures").first()[0]

    assert (
        build_and_count_failures(
            1, *[posting(number, title=None) for number in range(3)]
        )
        == 3
    )
    load_and_build(warehouse, 2, posting(0, day=2))
    assert build_and_count_failures(3, posting(1, day=3)) == 1
