"""Tests that run CLI commands in sequence against a single warehouse."""

import pytest

from jobledger import cli, queries, schemas
from tests.support import at, write_parquet, page, get_sample_dir, to_sorted_tuples

POSTING = {
    "title": "Analyst",
    "salary_min": 10,
    "category": {"label": "Data"},
    "created": "2026-07-30",
}


@pytest.fixture
def run(spark, warehouse, monkeypatch, capsys):
    """Provide a function that runs a CLI command, checks its exit code and returns its stdout."""
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    monkeypatch.setenv("JOBLEDGER_WAREHOUSE", warehouse.root)
    for name in ("PAGES", "URL", "APP_ID", "APP_KEY"):
        monkeypatch.delenv(f"JOBLEDGER_{name}", raising=False)

    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def test_end_to_end_workflow(spark, run, tmp_path):
    pages = [
        page(
            "2026-08-01",
            "data",
            1,
            [{"id": "a", "salary_max": 30, **POSTING}, {"id": "untitled"}],
        ),
        page("2026-08-02", "data", 1, [{"id": "a", "salary_max": 50, **POSTING}]),
    ]
    write_parquet(tmp_path / "pages" / "runs.parquet", schemas.PAGE_SCHEMA, pages)
    assert "table_rows=3" in run(
        "ingest", "--pages", tmp_path / "pages", "--every-capture"
    )
    assert "3 versions" in run("snapshot", "--catch-up")
    assert "pass" in run("freshness", "--at", "2026-08-03")
    run("freshness", "--at", "2026-09-03", status=1)

    run("check", status=1)
    assert "1 check failures" in run("build", "--at", "2026-08-03", status=1)
    assert "marts.fct_postings: 1 rows" in run(
        "build", "--at", "2026-08-03", "--quarantine", "--strict"
    )

    run(
        "metrics",
        "--metric",
        "avg_salary",
        "--group-by",
        "metric_time__day",
        "--out",
        tmp_path / "metric",
    )
    assert [
        (str(day), salary)
        for day, salary in to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "metric"))
        )
    ] == [("2026-07-30", 30.0)]
    assert "30.0" in run("as-of", "--at", "2026-08-01T12:00")
    assert "null_title" in run("sql", "SELECT reasons FROM quarantined_postings")
    assert "Data" in run("sql", "SELECT category FROM marts.agg_postings_by_category")
    assert "closed-2026-08: 1 versions" in run("arrange")
    assert "changed" in run(
        "as-of", "--since", "2026-08-01T12:00", "--at", "2026-08-03"
    )
    run("chart", tmp_path / "chart")
    assert "Data,1,1" in next((tmp_path / "chart").glob("*.csv")).read_text()
    assert "closed 1 versions" in run("expire", "--days", "0.5", "--at", "2026-08-04")
    assert "repaired_valid_to" in run("repair")
    assert "snapshots.snap_postings: 3 rows" in run("tables")
    assert "snap_postings" in run("tables", "--superseded")


def test_existing_files_can_be_attached_and_streamed(run, tmp_path):
    path = write_parquet(
        tmp_path / "old" / "captures.parquet",
        schemas.CAPTURE_SCHEMA,
        [{"posting_id": "a"}] * 2,
    )
    assert "raw has 2 rows" in run("attach", "raw", path)
    assert "staging.stg_postings: 2 rows" in run("refresh")
    assert "rows_after" in run("compact", tmp_path / "compact")
    assert "has 1 rows" in run("stream", "latest", tmp_path / "old")
    assert "has 0 rows" in run(
        "stream", "alerts", tmp_path / "old", "--files-per-batch", 1
    )
    pages_path = write_parquet(
        tmp_path / "pages.parquet",
        schemas.PAGE_SCHEMA,
        [page("2026-08-01", "data", 1, [{}])],
    )
    assert "has 3 rows" in run("stream", "pages", pages_path)


def test_buffered_files_are_loaded_into_marts_and_cataloged(run, tmp_path):
    row = {"posting_id": "a", "title": "Analyst", "loaded_at": at("2026-08-01")}
    run(
        "attach",
        "buffer",
        write_parquet(tmp_path / "load.parquet", schemas.CAPTURE_SCHEMA, [row]),
    )
    assert "load 2026-08-01 00:00:00: 0 check failures" in run("cycle")
    lookups = [{"lookup_id": 1, "posting_id": "a", "as_of": at("9000-01-01")}]
    lookups_path = write_parquet(
        tmp_path / "questions.parquet", schemas.LOOKUP_SCHEMA, lookups
    )
    assert "Analyst" in run("as-of", "--lookups", lookups_path)
    assert "marts.fct_postings" in run("catalog", "--show", 500)


def test_command_with_missing_settings_fails_before_writing(run, tmp_path):
    run("ingest", status=2)
    run(
        "ingest",
        "--pages",
        tmp_path / "pages",
        "--fetch",
        "--url",
        "https://search.example.test",
        status=2,
    )
    assert list(tmp_path.iterdir()) == []


def test_queries_and_metrics_can_be_listed_and_run(run):
    assert "active_postings: Active Postings" in run("metrics")
    assert len(run("query").splitlines()) == len(queries.get_query_registry())
    assert "api_pages" in run(
        "query", "source_freshness", "--data", get_sample_dir("sf0.001")
    )
