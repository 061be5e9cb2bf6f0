"""Tests for the models and metrics, with hand-computed expected values."""

from datetime import date

import pytest

from jobledger.plans import checks, marts, metrics, postings
from tests.support import at, captures, to_sorted_tuples

TIMESTAMP_CASES = {
    "2026-08-14T09:30:00Z": "2026-08-14 09:30",
    "2026-08-14T09:30:00+02:00": "2026-08-14 09:30",
    "2026-08-14T09:30:00.1234567-0500": "2026-08-14 09:30:00.123456",
    "2026-08-14T09:30:00,5": "2026-08-14 09:30:00.5",
    "2026-08-14T09:30": "2026-08-14 09:30",
    "2026-03-08T02:30:00Z": "2026-03-08 02:30",
    "2026-08-14": "2026-08-14",
    **dict.fromkeys(
        ["", "2026", "2026-8-4", " 2026-08-14", "2026-08-14\n", "2026-02-30", "now"]
    ),
    **dict.fromkeys(
        ["2026-08-14T25:00:00Z", "2026-08-14T09:30:00+25:00", "2026-08-14 junk", None]
    ),
}


def make_salary_row(low, high, **extra_fields):
    return {"salary_min": low, "salary_max": high, **extra_fields}


def make_facts_df(spark, *rows):
    return postings.enrich(postings.stage(captures(spark, *rows)))


def test_created_is_parsed_as_iso_8601_or_null(spark):
    staged_df = postings.stage(
        captures(
            spark, *[{"created": text, "description": text} for text in TIMESTAMP_CASES]
        )
    )
    expected = {
        text: timestamp and at(timestamp) for text, timestamp in TIMESTAMP_CASES.items()
    }
    assert dict(to_sorted_tuples(staged_df, "description", "created")) == expected


def test_strict_staging_rejects_malformed_timestamps_but_allows_nulls(spark):
    assert (
        len(
            to_sorted_tuples(
                postings.stage(
                    captures(spark, {}, {"created": "2026-08-14"}), strict=True
                )
            )
        )
        == 2
    )
    with pytest.raises(Exception, match="not an ISO 8601 time: 'soon'"):
        postings.stage(captures(spark, {"created": "soon"}), strict=True).collect()


def test_deduplicate_keeps_entire_latest_row_and_breaks_ties_by_column_order(spark):
    captures_df = captures(
        spark,
        {"posting_id": "a", "title": "Old", "company": "Kept?"},
        {
            "posting_id": "a",
            "title": "New",
            "loaded_at": at("2026-08-02"),
            **make_salary_row(1.0, 2.0),
        },
        {"posting_id": "a", "title": "A stampless one", "loaded_at": None},
        *[{"posting_id": "b", "title": title} for title in (None, "Y", "X", "x")],
        *[{"title": title} for title in ("No id", "Nor here")],
    )
    columns = ["posting_id", "title", "company", "salary_min", "salary_max"]
    assert set(to_sorted_tuples(postings.deduplicate(captures_df), *columns)) == {
        ("a", "New", None, 1.0, 2.0),
        ("b", "X", None, None, None),
        (None, "No id", None, None, None),
    }


def test_enrichment_boundaries(spark):
    rows = [
        make_salary_row(0.0, 119_999.0, description="😀" * 101),
        make_salary_row(1.0, 120_000.0, description=" short "),
        make_salary_row(-150_000.0, 149_999.0),
        make_salary_row(150_001.0, 150_000.0),
        make_salary_row(None, 150_000.0),
    ]
    derived_columns = ["salary_midpoint", "experience_level", "description_preview"]
    assert set(to_sorted_tuples(make_facts_df(spark, *rows), *derived_columns)) == {
        (60_000.0, "Junior", "😀" * 100),
        (60_001.0, "Mid-Level", " short "),
        (-1.0, "Mid-Level", None),
        (150_001.0, "Senior", None),
    }


def test_summary_rounds_midpoints_but_metric_does_not(spark):
    facts_df = make_facts_df(
        spark,
        make_salary_row(100_000.0, 100_001.0, posting_id="a"),
        make_salary_row(100_000.0, 100_000.0),
    )
    assert to_sorted_tuples(
        marts.category_summary(facts_df), "category", "posting_count", "avg_salary"
    ) == [(None, 2, 100_001.0)]
    assert to_sorted_tuples(metrics.query_metrics(facts_df)) == [(100_000.25, 1)]


def test_query_metrics_resolves_metrics_and_groupings_by_name(spark):
    days = ["2026-08-02", "2026-08-03", "2026-08-09"]
    facts_df = make_facts_df(
        spark,
        *[
            make_salary_row(1.0, 3.0, posting_id=day, created=day, company=day[-1])
            for day in days
        ],
    )
    weekly_df = metrics.query_metrics(
        facts_df, ["active_postings"], ["metric_time__week"]
    )
    assert weekly_df.columns == ["metric_time__week", "active_postings"]
    assert to_sorted_tuples(weekly_df) == [
        (date(2026, 7, 27), 1),
        (date(2026, 8, 3), 2),
    ]
    assert to_sorted_tuples(
        metrics.query_metrics(facts_df, ["avg_salary"], ["company"], "company = '9'")
    ) == [("9", 2.0)]
    with pytest.raises(ValueError, match="unknown metric 'pay'"):
        metrics.query_metrics(facts_df, ["pay"])
    with pytest.raises(ValueError, match="unknown grouping 'title'"):
        metrics.query_metrics(facts_df, group_by=["title"])


def test_calendar_excludes_end_date(spark):
    days = to_sorted_tuples(marts.calendar(spark))
    assert (len(days), days[0], days[-1]) == (
        3653,
        (date(2020, 1, 1),),
        (date(2029, 12, 31),),
    )


def test_freshness_warns_and_fails_only_above_thresholds(spark):
    load_dates = {
        "future": "2026-08-11",
        "edge": "2026-08-08",
        "late": "2026-08-03",
        "stale": "2026-08-02",
        "none": None,
    }
    sources = {
        name: captures(spark, {"loaded_at": day and at(day)})
        for name, day in load_dates.items()
    }
    report_df = checks.check_freshness(sources, at("2026-08-10"))
    assert set(to_sorted_tuples(report_df, "source_name", "age_hours", "status")) == {
        ("future", -24.0, "pass"),
        ("edge", 48.0, "pass"),
        ("late", 168.0, "warn"),
        ("stale", 192.0, "error"),
        ("none", None, "error"),
    }


def test_uniqueness_check_counts_duplicate_values_and_ignores_nulls(spark):
    captures_df = captures(
        spark,
        *[{"posting_id": id_} for id_ in ("a", "a", "a", "b", "b", "c", None, None)],
    )
    check = checks.Check("postings", "posting_id", checks.UNIQUE)
    assert to_sorted_tuples(check.failing_rows(captures_df)) == [("a", 3), ("b", 2)]
    report_df = checks.check_report(checks.failure_log(captures_df, [check]), [check])
    assert to_sorted_tuples(report_df) == [
        ("postings", "posting_id", "unique", 2, False)
    ]
