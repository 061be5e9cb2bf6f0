"""Test that each streaming job matches its batch SQL despite out-of-order input and restarts."""

import os
import random
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from jobledger import schemas
from jobledger.sources import dataset
from jobledger.streaming import monitors, pages, postings
from tests import messy
from tests.support import (
    assert_matches_sql,
    at,
    captures,
    failing_commits,
    write_parquet,
    page,
    to_sorted_tuples,
)

TABLES = messy.tables(seed=7)


def write_batch_files(input_dir, schema, batches, first=0):
    """Write one Parquet file per batch, with increasing mtimes so Spark reads them in order."""
    for batch_index, rows in enumerate(batches, first):
        path = write_parquet(input_dir / f"{batch_index}.parquet", schema, rows)
        os.utime(path, (1e9 + batch_index, 1e9 + batch_index))


def shuffle_into_three_batches(rows):
    rows = random.Random(11).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


def run_with_failure_and_restart(
    spark, input_dir, schema, batches, job, failing_commit
):
    """Process the first batch, inject a commit failure in the rest, then restart and finish."""

    def run_job():
        return job(
            dataset.stream_parquet_files(
                spark, str(input_dir), schema, files_per_batch=1
            )
        )

    write_batch_files(input_dir, schema, batches[:1])
    run_job()
    write_batch_files(input_dir, schema, batches[1:], first=1)
    with failing_commits(failing_commit), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_job()
    return run_job().read()


@pytest.mark.parametrize(
    ("name", "job", "failing_commit"),
    [
        ("stream_latest_postings", postings.track_latest, 1),
        ("stream_version_history", postings.track_versions, 2),
        ("stream_listing_spells", postings.track_spells, 1),
        ("stream_daily_metrics", monitors.track_daily_metrics, 2),
        ("stream_load_quality", monitors.track_load_quality, 2),
    ],
)
def test_capture_streams_match_sql(
    spark, warehouse, messy_dir, tmp_path, name, job, failing_commit
):
    batches = shuffle_into_three_batches(TABLES[dataset.RAW_POSTINGS])
    result_df = run_with_failure_and_restart(
        spark,
        tmp_path / "in",
        schemas.CAPTURE_SCHEMA,
        batches,
        lambda stream_df: job(warehouse, stream_df),
        failing_commit,
    )
    assert_matches_sql(result_df, name, messy_dir)


def test_alerts_are_raised_once(spark, warehouse, messy_dir, tmp_path):
    history_df = dataset.Dataset(spark, messy_dir).versions
    batches = shuffle_into_three_batches(TABLES[dataset.STAGING_POSTINGS])
    result_df = run_with_failure_and_restart(
        spark,
        tmp_path / "in",
        schemas.CAPTURE_SCHEMA,
        batches,
        lambda stream_df: monitors.alert_on_pay(warehouse, stream_df, history_df),
        1,
    )
    assert_matches_sql(result_df, "stream_salary_alerts", messy_dir)


def test_pages_are_ingested_run_by_run(spark, warehouse, messy_dir, tmp_path):
    page_rows = TABLES[dataset.PAGES]
    run_timestamps = sorted({row["loaded_at"] for row in page_rows})
    batches = [
        [row for row in page_rows if row["loaded_at"] in batch_timestamps]
        for batch_timestamps in (
            run_timestamps[:1],
            run_timestamps[1:2],
            run_timestamps[2:],
        )
    ]
    result_df = run_with_failure_and_restart(
        spark,
        tmp_path / "in",
        schemas.PAGE_SCHEMA,
        batches,
        lambda stream_df: pages.ingest_pages(warehouse, stream_df),
        2,
    )
    assert_matches_sql(result_df, "stream_ingest_pages", messy_dir)


def test_runs_split_across_micro_batches_match_batch_load(
    spark, warehouse, messy_dir, tmp_path
):
    """Micro-batch boundaries fall mid-run, and pages arrive out of order with some duplicates."""
    page_rows = random.Random(5).sample(
        TABLES[dataset.PAGES], len(TABLES[dataset.PAGES])
    )
    page_rows = sorted(page_rows + page_rows[::9], key=lambda row: row["loaded_at"])
    offsets = [
        0,
        len(page_rows) // 6,
        len(page_rows) // 2,
        5 * len(page_rows) // 6,
        len(page_rows),
    ]
    result_df = run_with_failure_and_restart(
        spark,
        tmp_path / "in",
        schemas.PAGE_SCHEMA,
        [page_rows[start:stop] for start, stop in pairwise(offsets)],
        lambda stream_df: pages.ingest_pages(warehouse, stream_df),
        4,
    )
    assert_matches_sql(result_df, "stream_ingest_pages", messy_dir)
    assert_matches_sql(
        warehouse.read(pages.PAGING_PROGRESS), "stream_paging_progress", messy_dir
    )


def test_pages_are_buffered_until_prior_pages_arrive_or_fail(
    spark, warehouse, tmp_path, hot_keys
):
    run_date = "2026-08-01"
    warehouse.raw().append(
        captures(spark, {"posting_id": "old", "loaded_at": at(run_date)})
    )

    def ingest_batch(batch_index, *page_rows):
        write_batch_files(
            tmp_path / "in", schemas.PAGE_SCHEMA, [page_rows], first=batch_index
        )
        stream_df = dataset.stream_parquet_files(
            spark, str(tmp_path / "in"), schemas.PAGE_SCHEMA
        )
        ids = [
            id_
            for (id_,) in to_sorted_tuples(
                pages.ingest_pages(warehouse, stream_df).read(), "posting_id"
            )
        ]
        return ids, to_sorted_tuples(
            warehouse.read(pages.PENDING_PAGES), "term", "page"
        )

    def make_page(term, number, **fields):
        return page(
            run_date,
            term,
            number,
            [{"id": f"{term}{number}"}, {"id": "old"}],
            3,
            **fields,
        )

    assert ingest_batch(
        0, make_page("a", 1), make_page("a", 3), make_page("b", 2), make_page("c", 2)
    ) == (
        ["a1", "old"],
        [("a", 3), ("b", 2), ("c", 2)],
    )
    assert ingest_batch(
        1,
        make_page("a", 1),
        make_page("a", 2),
        make_page("a", 3),
        make_page("b", 1, status="timeout"),
    ) == (
        ["a1", "a2", "a3", "old"],
        [("c", 2)],
    )


@pytest.mark.parametrize("job", [postings.track_latest, postings.track_spells])
def test_replaying_committed_batch_is_idempotent(spark, warehouse, tmp_path, job):
    def run_job():
        return job(
            warehouse,
            dataset.stream_parquet_files(
                spark, str(tmp_path / "in"), schemas.CAPTURE_SCHEMA
            ),
        )

    capture_rows = [{"posting_id": "a", "loaded_at": at("2026-08-01")}]
    write_batch_files(tmp_path / "in", schemas.CAPTURE_SCHEMA, [capture_rows])
    table = run_job()
    # Spark replays a batch when its entry is missing from the checkpoint commit log.
    for commit_file in (tmp_path / "warehouse").glob("*/*/checkpoint/commits/*0*"):
        commit_file.unlink()
    write_batch_files(tmp_path / "in", schemas.CAPTURE_SCHEMA, [capture_rows], first=1)
    assert to_sorted_tuples(table.read(), "captures") == [(1,)]
    run_job()
    assert to_sorted_tuples(run_job().read(), "captures") == [(2,)]


def test_late_arriving_capture_splits_version_and_merges_spells(
    spark, warehouse, tmp_path
):
    def make_capture(day, salary):
        return {
            "posting_id": "a",
            "salary_max": salary,
            "loaded_at": at(f"2026-08-{day:02d}"),
        }

    write_batch_files(
        tmp_path / "in",
        schemas.CAPTURE_SCHEMA,
        [[make_capture(1, 1.0), make_capture(29, 1.0)], [make_capture(15, 2.0)]],
    )
    stream_df = dataset.stream_parquet_files(
        spark, str(tmp_path / "in"), schemas.CAPTURE_SCHEMA, files_per_batch=1
    )
    versions_df = postings.track_versions(warehouse, stream_df).read()
    version_starts = [
        (valid_from.day, salary)
        for valid_from, salary in to_sorted_tuples(
            versions_df, "dbt_valid_from", "salary_max"
        )
    ]
    assert version_starts == [(1, 1.0), (15, 2.0), (29, 1.0)]
    spells_df = postings.track_spells(warehouse, stream_df).read()
    assert to_sorted_tuples(spells_df) == [
        ("a", at("2026-08-01"), at("2026-08-29"), 3, 2.0)
    ]
