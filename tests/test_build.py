"""Tests for the jobs that publish tables."""

import csv
import json
from unittest import mock

import pytest
from pyspark.sql import functions as F

from jobledger.jobs import build, exports, incremental
from jobledger.jobs import checks as check_jobs
from jobledger.plans import marts, postings
from jobledger.sources import dataset
from jobledger.storage import Table
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    captures,
    failing_commits,
    to_sorted_tuples,
)

RUN_TIME = at("2026-11-01")


@pytest.fixture
def raw(spark, messy_dir):
    return dataset.Dataset(spark, messy_dir).captures


def collect_relations(warehouse):
    return {name: to_sorted_tuples(warehouse.read(name)) for name in build.RELATIONS}


def test_build_and_refresh_are_idempotent(warehouse, raw):
    warehouse.raw().append(raw)
    result = build.build(warehouse, RUN_TIME)
    initial = collect_relations(warehouse)
    assert result.built == {name: len(rows) for name, rows in initial.items()} and all(
        initial.values()
    )
    assert initial[build.CURRENT] == to_sorted_tuples(
        postings.get_current_versions(warehouse.history().read())
    )
    build.build(warehouse, at("2026-11-02"))
    history_head = warehouse.history().head
    build.refresh_models(warehouse)
    assert (
        collect_relations(warehouse) == initial
        and warehouse.history().head == history_head
    )


def test_build_stages_only_new_raw_parts_unless_staging_was_overwritten(
    spark, warehouse
):
    def append_and_build(*rows, strict=False):
        warehouse.raw().append(captures(spark, *rows))
        build.build(warehouse, RUN_TIME, strict)
        assert_same_rows(
            warehouse.read(build.STAGED), postings.stage(warehouse.raw().read())
        )
        return [part.rows for part in warehouse.table(build.STAGED).head.parts]

    assert append_and_build({"posting_id": "a", "created": "soon"}) == [1]
    assert append_and_build({"posting_id": "b"}, {"posting_id": "c"}) == [1, 2]
    with pytest.raises(Exception, match="not an ISO 8601 time"):
        append_and_build({"posting_id": "d"}, strict=True)
    assert warehouse.table(build.DEDUPLICATED).count() == 3
    build.publish_staged(warehouse, captures(spark, {"posting_id": "other"}))
    assert append_and_build() == [4]


def test_failed_check_preserves_last_valid_tables(spark, warehouse):
    warehouse.raw().append(
        captures(spark, {"posting_id": "a", "salary_min": 1.0, "salary_max": 2.0})
    )
    assert not build.checked_build(warehouse, RUN_TIME).failed
    assert (
        to_sorted_tuples(warehouse.read(check_jobs.REPORT), "passed") == [(True,)] * 8
    )
    baseline = collect_relations(warehouse)

    warehouse.raw().append(captures(spark, {"posting_id": "b", "title": None}))
    result = build.checked_build(warehouse, at("2026-11-02"))
    assert (
        result.failed
        and list(result.built) == [build.CALENDAR]
        and collect_relations(warehouse) == baseline
    )
    failed_df = warehouse.read(check_jobs.REPORT).filter("NOT passed")
    assert to_sorted_tuples(failed_df, "relation", "column_name", "failures") == [
        ("raw_postings", "title", 1)
    ]
    ((record,),) = to_sorted_tuples(warehouse.read(check_jobs.FAILED_ROWS), "record")
    assert json.loads(record)["posting_id"] == "b"


def test_model_that_fails_checks_is_not_published(spark, warehouse, monkeypatch):
    monkeypatch.setattr(postings, "deduplicate", postings.stage)
    result = build.checked_build(
        warehouse, RUN_TIME, captures(spark, {"posting_id": "a"}, {"posting_id": "a"})
    )
    assert result.failures == 1 and set(result.built) == {build.CALENDAR, build.STAGED}
    assert (
        not warehouse.table(build.DEDUPLICATED).exists
        and not warehouse.history().exists
    )


def test_marts_sort_descending_and_chart_sorts_ascending(spark, warehouse, tmp_path):
    counts = {"Data": 3, None: 2, "": 2, ' Care, "night"': 1}
    salary = {"salary_min": 1.0, "salary_max": 2.0}
    captures_df = captures(
        spark,
        *[{"category": name, **salary} for name, n in counts.items() for _ in range(n)],
    )
    summary_df = build.publish_summary(warehouse, postings.enrich(captures_df))
    assert [
        row.category for row in marts.sort_by_posting_count(summary_df).collect()
    ] == list(counts)

    exports.export_chart(warehouse, str(tmp_path / "chart"))
    files = sorted((tmp_path / "chart").glob("*.csv"))
    rows = [
        row
        for file in files
        for row in list(csv.reader(file.read_text().splitlines()))[1:]
    ]
    assert rows == [
        [' Care, "night"', "1", "1"],
        ["", "2", "2"],
        ["", "2", "2"],
        ["Data", "3", "4"],
    ]


def test_incremental_quarantine_preserves_all_input_rows(warehouse, raw):
    def quarantine_and_verify():
        quarantine_table, valid_table = check_jobs.quarantine(warehouse)
        combined_df = (
            quarantine_table.read().drop("reasons").unionByName(valid_table.read())
        )
        assert_same_rows(combined_df, warehouse.raw().read())
        return valid_table

    warehouse.raw().append(raw)
    initial_parts = quarantine_and_verify().head.parts
    warehouse.raw().append(raw)
    assert quarantine_and_verify().head.parts[:1] == initial_parts
    warehouse.raw().append(raw)
    with failing_commits(2), pytest.raises(Stopped):
        quarantine_and_verify()
    assert to_sorted_tuples(postings.stage(quarantine_and_verify().read(), strict=True))


def test_compaction_preserves_distinct_rows_and_never_overwrites(
    warehouse, raw, tmp_path
):
    output_dir = str(tmp_path / "compact")
    day_count = exports.compact_captures(raw, output_dir).count()
    assert len(list((tmp_path / "compact").glob("load_day=*/*.parquet"))) == day_count
    assert_same_rows(warehouse.raw().attach(output_dir).read(), raw.distinct())
    with pytest.raises(Exception, match="already exists"):
        exports.compact_captures(raw, output_dir)


def test_upsert_is_idempotent(warehouse, raw):
    incremental.upsert_latest(warehouse, raw)
    initial_df = warehouse.read(incremental.LATEST)
    incremental.upsert_latest(warehouse, raw)
    assert_same_rows(warehouse.read(incremental.LATEST), initial_df)


def test_incremental_dimension_refresh_matches_full_rebuild_after_failure(
    warehouse, raw
):
    batches = [
        raw.filter(F.pmod(F.hash(*raw.columns), F.lit(3)) == bucket)
        for bucket in range(3)
    ]
    incremental.refresh_companies(warehouse, batches[0])
    with failing_commits(2), pytest.raises(Stopped):
        incremental.refresh_companies(warehouse, batches[1])
    for batch_df in batches[1:]:
        incremental.refresh_companies(warehouse, batch_df)
    assert_same_rows(
        warehouse.read(incremental.COMPANIES),
        marts.company_dimension(postings.latest_captures(raw)),
    )


def test_incremental_deduplication_matches_full_deduplication(
    spark, warehouse, messy_dir
):
    captures_df = dataset.Dataset(spark, messy_dir).captures
    for day in (1, 2, 3):
        warehouse.raw().append(captures_df.filter(f"pmod(hash(*), 3) = {day - 1}"))
        with mock.patch.object(
            Table, "read", autospec=True, side_effect=Table.read
        ) as read_spy:
            build.build(warehouse, at(f"2026-11-0{day}"))
        raw, calls = warehouse.raw(), [call.args for call in read_spy.call_args_list]
        parts_read = {
            part for call in calls if call[0].folder == raw.folder for part in call[1]
        }
        assert parts_read == {raw.head.parts[-1]}
    assert_same_rows(
        warehouse.read(build.DEDUPLICATED), postings.deduplicate(captures_df)
    )
