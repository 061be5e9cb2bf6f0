import logging
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from jobledger import schemas
from jobledger.jobs import ingest
from jobledger.jobs.flows import pages_to_history
from jobledger.settings import MissingSettingsError
from jobledger.sources.dataset import read_parquet_files
from tests.support import (
    Stopped,
    at,
    captures,
    failing_commits,
    make_df,
    write_parquet,
    page,
    to_sorted_tuples,
)

FIRST, SECOND = "2026-08-01", "2026-08-02"

PAGES = [
    page(FIRST, "data", 1, [{"id": "a", "salary_max": 100}, {"title": "no id"}]),
    page(FIRST, "sql", 1, [{"id": "a", "salary_max": 100}]),
    page(
        SECOND,
        "data",
        1,
        [{"id": "a", "salary_max": 200}, {"id": "b"}, {"title": "no id"}],
    ),
]
EXPECTED_RAW_KEYS = [
    ("a", at(FIRST)),
    ("a", at(FIRST)),
    ("b", at(SECOND)),
    (None, at(FIRST)),
    (None, at(SECOND)),
]


@pytest.fixture
def settings(warehouse, tmp_path):
    write_parquet(tmp_path / "pages" / "runs.parquet", schemas.PAGE_SCHEMA, PAGES)
    return ingest.IngestSettings(
        warehouse.root, str(tmp_path / "pages"), retry_delay_seconds=0
    )


def collect_raw_keys(warehouse):
    return to_sorted_tuples(warehouse.raw().read(), "posting_id", "loaded_at")


def test_each_run_is_loaded_once_even_if_it_arrives_late(spark, warehouse, settings):
    audits = ingest.run_ingest(spark, settings)
    assert [
        (a.terms, a.rows_staged, a.rows_inserted, a.table_rows) for a in audits
    ] == [
        (2, 3, 3, 3),
        (1, 3, 2, 5),
    ]
    assert (
        collect_raw_keys(warehouse) == EXPECTED_RAW_KEYS
        and warehouse.buffer().count() == 0
    )
    assert ingest.run_ingest(spark, settings) == []

    late_pages = [page("2026-07-01", "data", 1, [{"id": "a"}, {"id": "c"}])]
    write_parquet(
        Path(settings.pages) / "late" / "run.parquet", schemas.PAGE_SCHEMA, late_pages
    )
    assert [audit.rows_inserted for audit in ingest.run_ingest(spark, settings)] == [1]


def test_skips_files_of_already_loaded_runs(spark, settings):
    write_parquet(
        Path(settings.pages) / "new run.parquet",
        schemas.PAGE_SCHEMA,
        [page("2026-08-03", "data", 1, [])],
    )
    pages_df = read_parquet_files(spark, settings.pages, schemas.PAGE_SCHEMA)
    pending_df = ingest.pending_pages(
        pages_df, [at(FIRST).isoformat(), at(SECOND).isoformat()]
    )
    assert len(pending_df.collect()) == 1
    plan = pending_df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    assert plan.collectLeaves().head().metrics().apply("numFiles").value() == 1


@pytest.mark.parametrize("commit", range(1, 8))
def test_restart_after_any_failed_commit_produces_same_rows(
    spark, warehouse, settings, commit
):
    with failing_commits(commit), pytest.raises(Stopped):
        ingest.run_ingest(spark, replace(settings, retries=0))
    ingest.run_ingest(spark, settings)
    assert (
        collect_raw_keys(warehouse) == EXPECTED_RAW_KEYS
        and warehouse.buffer().count() == 0
    )


def test_backlog_deduplicates_against_existing_and_newly_inserted_ids(
    spark, warehouse, settings, hot_keys
):
    warehouse.raw().append(
        captures(spark, {"posting_id": "b"}, {"posting_id": "left over"})
    )
    warehouse.buffer().append(captures(spark, {"posting_id": "left over"}))
    assert [audit.rows_inserted for audit in ingest.run_ingest(spark, settings)] == [
        3,
        1,
    ]


def test_failed_run_is_retried_twice(spark, warehouse, settings):
    with failing_commits(3, 5):
        audits = ingest.run_ingest(spark, settings)
    assert collect_raw_keys(warehouse) == EXPECTED_RAW_KEYS and [
        audit.rows_inserted for audit in audits
    ] == [3, 2]


def test_third_failure_raises_and_preserves_buffered_rows(spark, warehouse, settings):
    with failing_commits(3, 4, 5), pytest.raises(Stopped):
        ingest.run_ingest(spark, settings)
    assert collect_raw_keys(warehouse) == [] and warehouse.buffer().count() == 3


def test_nothing_is_written_without_settings_or_results(
    spark, warehouse, settings, tmp_path, caplog
):
    with pytest.raises(MissingSettingsError, match="pages"):
        ingest.run_ingest(spark, replace(settings, pages=None))
    empty_or_failed_pages = [
        page(FIRST, "data", 1, []),
        page(SECOND, "data", 1, [{"id": "a"}], status="timeout"),
    ]
    pages_path = write_parquet(
        tmp_path / "fruitless.parquet", schemas.PAGE_SCHEMA, empty_or_failed_pages
    )
    with caplog.at_level(logging.WARNING):
        audits = ingest.run_ingest(spark, replace(settings, pages=pages_path))
    assert [(audit.pages_accepted, audit.skipped) for audit in audits] == [
        (1, True),
        (0, True),
    ]
    assert "no results" in caplog.text and not (tmp_path / "warehouse").exists()


def test_repeated_merge_inserts_only_rows_with_null_id(spark, warehouse):
    batch_df = captures(spark, {"posting_id": "a"}, {"posting_id": "a"}, {})
    merge_results = []
    for _ in range(2):
        warehouse.buffer().append(batch_df)
        merge_results.append(ingest.merge_buffer(warehouse))
    assert merge_results == [ingest.MergeResult(3, 3), ingest.MergeResult(1, 4)]


def test_buffer_stores_uppercase_column_names(spark, warehouse):
    documents_df = make_df(spark, schemas.DOCUMENT_SCHEMA, [{"id": "a"}, {"id": "a"}])
    assert ingest.buffer_documents(warehouse, documents_df, at(FIRST)) == 2
    (part,) = warehouse.buffer().head.parts
    arrow_table = pq.read_table(part.path.removeprefix("file:"))
    assert arrow_table.column_names == [
        name.upper() for name in schemas.CAPTURE_COLUMNS
    ]


@pytest.mark.parametrize("commit", [5, 9])
def test_loaded_run_is_applied_to_history_after_failed_snapshot_commit(
    spark, settings, commit
):
    with failing_commits(commit) as attempts, pytest.raises(Stopped):
        pages_to_history(spark, settings)
    assert attempts[-1].endswith("snap_postings")
    history_df = pages_to_history(spark, settings).read()
    assert set(
        to_sorted_tuples(
            history_df, "posting_id", "salary_max", "dbt_valid_from", "dbt_valid_to"
        )
    ) == {
        ("a", 100.0, at(FIRST), at(SECOND)),
        ("a", 200.0, at(SECOND), None),
        ("b", None, at(SECOND), None),
    }


def test_spark_job_count_does_not_grow_with_backlog_size(spark, tmp_path):
    def count_ingest_jobs(days: int) -> int:
        pages = [
            page(f"2026-08-{n + 1:02}", "data", 1, [{"id": str(n // 2)}])
            for n in range(days)
        ]
        pages_path = write_parquet(
            tmp_path / f"{days}.parquet", schemas.PAGE_SCHEMA, pages
        )
        sc = spark.sparkContext
        job_group = f"backlog of {days}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        audits = ingest.run_ingest(
            spark, ingest.IngestSettings(f"{tmp_path}/{days}", pages_path)
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert [audit.rows_inserted for audit in audits] == [1, 0] * (days // 2)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_ingest_jobs(16) <= count_ingest_jobs(2) + 2
