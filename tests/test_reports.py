"""Test each report on a small input against hand-computed results."""

from datetime import date

import pytest

from jobledger import queries
from tests.support import at, page, to_sorted_tuples, write_dataset

JUL_1, JUL_2, JUL_4, AUG_20 = map(
    at, ["2026-07-01", "2026-07-02", "2026-07-04", "2026-08-20"]
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, *columns: str, **tables) -> set[tuple]:
        indexed_versions = enumerate(tables.pop("versions", []))
        versions = [
            {"dbt_scd_id": f"v{n}", "dbt_valid_from": JUL_1} | row
            for n, row in indexed_versions
        ]
        dataset_dir = write_dataset(tmp_path, snap_postings=versions, **tables)
        rows = to_sorted_tuples(
            queries.get_query_registry()[name](spark, dataset_dir), *columns
        )
        assert len(set(rows)) == len(rows)
        return set(rows)

    return run_report


def make_salary_row(posting_id, low, high=None, **fields) -> dict:
    high = low if high is None else high
    return {
        "posting_id": posting_id,
        "salary_min": float(low),
        "salary_max": float(high),
    } | fields


def make_capture_row(posting_id, load_time=JUL_1, **fields) -> dict:
    return {"posting_id": posting_id, "loaded_at": load_time} | fields


def test_listing_survival(report):
    ended = [
        make_capture_row("a"),
        make_capture_row("b"),
        make_capture_row("b", JUL_4),
        make_capture_row("c"),
        make_capture_row("c", JUL_4),
    ]
    active = [
        make_capture_row("d", at("2026-08-19")),
        make_capture_row("d", AUG_20),
        make_capture_row("e"),
        make_capture_row("e", AUG_20),
    ]
    columns = "days_listed", "at_risk", "ended", "running", "survival"
    assert report("listing_survival", *columns, raw_postings=ended + active) == {
        (1, 5, 1, 0, 0.8),
        (2, 4, 0, 1, 0.8),
        (4, 3, 2, 0, 0.266666667),
        (51, 1, 0, 1, 0.266666667),
    }


def test_term_yield(report):
    pages = [
        *[page("2026-07-01", "x", 1, [{"id": "a"}, {"id": "a"}, {"id": "b"}, {}])] * 2,
        page("2026-07-01", "x", 2, [{"id": "beyond the last page"}]),
        page("2026-07-02", "y", 1, [{"id": "b"}]),
        page("2026-07-02", "z", 1, [{"id": "a"}], status="timeout"),
    ]
    assert report(
        "term_yield", api_pages=pages, raw_postings=[make_capture_row("b")]
    ) == {
        ("x", 4, 2, 1, 1),
        ("y", 1, 1, 0, 0),
        ("z", 0, 0, 0, 0),
    }


def test_page_schema_drift(report):
    pages = [
        *[page("2026-07-01", "x", 1, [{"id": "a"}, {"id": "b"}, {"id": 3}])] * 2,
        page("2026-07-02", "x", 7, [{"id": "a", "Perk": None}]),
    ]
    assert report("page_schema_drift", api_pages=pages) == {
        (JUL_1, "id", "string", 2, True, JUL_1),
        (JUL_1, "id", "number", 1, True, JUL_1),
        (JUL_2, "id", "string", 1, True, JUL_1),
        (JUL_2, "Perk", "null", 1, False, JUL_2),
    }


def test_metrics_as_of_each_day(report):
    versions = [
        make_salary_row("a", 10, dbt_valid_to=at("2026-07-03")),
        make_salary_row(None, 30, dbt_valid_from=at("2026-07-01 09:00")),
        make_salary_row("reversed", 99, dbt_valid_from=JUL_2, dbt_valid_to=JUL_1),
    ]
    assert report("metrics_as_of_each_day", versions=versions) == {
        (date(2026, 7, 1), None, 10.0, 1),
        (date(2026, 7, 2), None, 20.0, 1),
        (date(2026, 7, 3), None, 30.0, 0),
    }


def test_metrics_trailing_28_days(report):
    versions = [
        make_salary_row("a", 10, created=JUL_1, company="p"),
        make_salary_row("b", 20, created=at("2026-07-28 23:00"), company="q"),
        make_salary_row("c", 60, created=at("2026-07-29"), company="q"),
    ]
    assert report("metrics_trailing_28_days", versions=versions) == {
        (None, date(2026, 7, 1), 10.0, 1, 1),
        (None, date(2026, 7, 28), 15.0, 2, 2),
        (None, date(2026, 7, 29), 40.0, 2, 1),
    }


def test_metrics_month_over_month(report):
    salary_by_date = {"2026-07-31": 10, "2026-08-01": 15, "2026-10-01": 7}
    versions = [
        make_salary_row("a", salary, created=at(day))
        for day, salary in salary_by_date.items()
    ]
    assert report("metrics_month_over_month", versions=versions) == {
        (None, date(2026, 7, 1), 10.0, 1, None, 0, None),
        (None, date(2026, 8, 1), 15.0, 1, 10.0, 1, 1.5),
        (None, date(2026, 10, 1), 7.0, 1, None, 0, None),
    }


def test_metrics_cube_distinguishes_nulls_from_subtotals(report):
    versions = [make_salary_row("a", 10, company="p"), make_salary_row("b", 30)]
    company_rows = [(True, "p", 10.0, 1), (True, None, 30.0, 1), (False, None, 20.0, 2)]
    assert report("metrics_cube", versions=versions) == {
        (by_company, by_category, by_month, company, None, None, salary, count)
        for by_company, company, salary, count in company_rows
        for by_category in (True, False)
        for by_month in (True, False)
    }


def test_top_companies_includes_ties_at_rank_cutoff(report):
    posting_counts = {f"big {n}": 3 for n in range(9)} | {
        "tied": 2,
        "tied too": 2,
        "small": 1,
        None: 5,
    }
    versions = [
        make_salary_row("a", 10, company=name)
        for name, count in posting_counts.items()
        for _ in range(count)
    ]
    assert report("top_companies_per_category", versions=versions) == {
        *((None, f"big {n}", 1, 3, 3 / 32, 10.0) for n in range(9)),
        (None, "tied", 10, 2, 2 / 32, 10.0),
        (None, "tied too", 10, 2, 2 / 32, 10.0),
    }


def test_salary_outliers_excludes_boundary_values(report):
    versions = [
        make_salary_row(str(salary), salary)
        for salary in (-6, -5, 10, 12, 15, 18, 20, 35, 36)
    ]
    assert report(
        "salary_outliers", "midpoint", "q1", "q3", "side", versions=versions
    ) == {
        (-6.0, 10.0, 20.0, "low"),
        (36.0, 10.0, 20.0, "high"),
    }


def test_experience_level_mix(report):
    versions = [
        make_salary_row("a", 10),
        make_salary_row("b", 20),
        make_salary_row("c", 119_999),
        make_salary_row("d", 50_000, 150_000),
    ]
    assert report("experience_level_mix", versions=versions) == {
        (None, 3, 0, 1, 0.25, 20.0, None, 100_000.0)
    }


def test_mart_reconciliation(report):
    raw = [
        make_salary_row("same", 1),
        make_salary_row("moved", 1, category="new"),
        make_capture_row("unpaid"),
        make_salary_row(None, 1),
    ]
    versions = [
        make_salary_row("same", 2),
        make_salary_row("moved", 1),
        make_salary_row(None, 1),
    ]
    assert report("mart_reconciliation", raw_postings=raw, versions=versions) == {
        (None, 3, 1, 3, 1, 2),
        ("new", 1, 0, 0, 1, 0),
    }


def test_facts_against_dimensions(report, hot_keys):
    raw = [
        make_salary_row("a", 10, company="p", category="c"),
        make_salary_row("b", 15, company="p"),
    ]
    raw += [make_capture_row("c", company="p")]
    versions = [
        make_salary_row("a", 20, company="p", category="c"),
        make_salary_row("b", 5, company="unknown"),
    ]
    assert report("facts_against_dimensions", raw_postings=raw, versions=versions) == {
        ("a", JUL_1, "p", "c", 20.0, 3, 13.0, 10.0, 7.0, 10.0),
        ("b", JUL_1, "unknown", None, 5.0, None, None, None, None, None),
    }


def test_edits_lost_by_merge(report):
    raw = [
        make_salary_row("a", 1, loaded_at=JUL_1),
        make_salary_row("a", 2, loaded_at=JUL_2),
        make_capture_row("b"),
        make_capture_row("c"),
    ]
    staged = [
        make_salary_row("a", 1),
        make_salary_row("a", 3),
        make_capture_row("b", description=""),
        make_capture_row("c"),
        make_capture_row("new"),
        {},
    ]
    staged = [row | {"loaded_at": JUL_4} for row in staged]
    assert report("edits_lost_by_merge", raw_postings=raw, postings_staging=staged) == {
        (JUL_4, 6, 4, 1, 1, 2)
    }


def test_load_calendar(report):
    raw = [
        make_capture_row("a"),
        make_capture_row("a"),
        make_capture_row(None),
        make_capture_row("x", None),
    ]
    raw += [
        make_capture_row("a", at("2026-07-03")),
        make_capture_row("b", at("2026-07-03 18:00")),
    ]
    assert report("load_calendar", raw_postings=raw) == {
        (date(2026, 7, 1), 1, 3, 1, 1, "normal"),
        (date(2026, 7, 2), 0, 0, 0, 0, "missed"),
        (date(2026, 7, 3), 2, 2, 2, 1, "repeated"),
    }


def test_posting_lifetimes(report):
    raw = [
        make_capture_row("a", created="20260702T000000Z"),
        make_capture_row("a"),
        make_capture_row("a", JUL_4),
        make_capture_row(None),
    ]
    assert report(
        "posting_lifetimes", raw_postings=[*raw, make_capture_row("b", created="soon")]
    ) == {
        ("a", JUL_1, JUL_4, 3, 2, 4, JUL_2, -1),
        ("b", JUL_1, JUL_1, 1, 1, 1, None, None),
    }


def test_salary_change_events(report):
    salary_ranges = [
        (None, 5.0),
        (None, 6.0),
        (2.0, 6.0),
        (2.0, 6.0),
        (3.0, 5.0),
        (3.0, 9.0),
        (3.0, 4.0),
    ]
    versions = [
        {"posting_id": "a", "salary_min": low, "salary_max": high}
        | {"dbt_valid_from": at(f"2026-07-{2 * index + 1:02}")}
        for index, (low, high) in enumerate([*salary_ranges, (3.0, None)])
    ]
    columns = "old_salary_max", "new_salary_max", "change_kind", "days_since_previous"
    assert report("salary_change_events", *columns, versions=versions) == {
        (5.0, 6.0, "incomplete", 2),
        (6.0, 6.0, "disclosed", 2),
        (6.0, 5.0, "reshaped", 2),
        (5.0, 9.0, "raise", 2),
        (9.0, 4.0, "cut", 2),
        (4.0, None, "withdrawn", 2),
    }


def test_history_diff(report):
    before = {"dbt_valid_to": AUG_20}
    after = {"dbt_valid_from": AUG_20}
    versions = [
        make_salary_row("gone", 1, **before),
        make_salary_row("new", 2, **after),
        make_salary_row("same", 3),
    ]
    versions += [
        make_salary_row("back", 4, **before),
        make_salary_row("back", 4, **after),
    ]
    versions += [
        make_salary_row("text", 5, **before),
        make_salary_row("text", 5, description="", **after),
    ]
    assert report("history_diff", versions=versions) == {
        ("gone", "removed", 1.0, 1.0, None, None, None),
        ("new", "added", None, None, 2.0, 2.0, None),
        ("text", "changed", 5.0, 5.0, 5.0, 5.0, True),
    }


def test_untracked_drift(report):
    versions = [
        make_salary_row("a", 1, title="Cook"),
        make_salary_row("edited", 1, title="Cook"),
    ]
    raw = [
        make_salary_row("a", 1, title="cook", company=""),
        make_salary_row("edited", 2, title="Chef"),
    ]
    assert report("untracked_drift", raw_postings=raw, versions=versions) == {
        ("v0", "a", "title", "Cook", "cook"),
        ("v0", "a", "company", None, ""),
    }


def test_snapshot_change_detection(report):
    versions = [
        make_salary_row("same", 1),
        make_salary_row("raised", 1),
        make_salary_row("absent", 1),
    ]
    versions += [make_salary_row("closed", 1, dbt_valid_to=JUL_2)]
    raw = [
        make_salary_row("same", 1, title="other"),
        make_salary_row("raised", 1, 2),
        make_salary_row("closed", 1),
        make_salary_row(None, 1),
    ]
    assert report("snapshot_change_detection", raw_postings=raw, versions=versions) == {
        ("same", "unchanged", False, False, False),
        ("raised", "changed", False, True, False),
        ("absent", "absent", None, None, None),
        ("closed", "new", None, None, None),
    }


def test_repost_groups_are_transitive_across_edits(report):
    captures = [
        ("10", "one", JUL_4),
        ("2", "one", JUL_2),
        ("2", "two", None),
        ("3", "two", JUL_4),
    ]
    captures += [("4", "", JUL_1), ("5", "", None), (None, "two", JUL_1)]
    raw = [
        make_capture_row(posting_id, time, company="p", title="t", description=text)
        for posting_id, text, time in captures
    ]
    assert report("repost_groups", raw_postings=raw) == {
        *((posting_id, "10", 3, JUL_2) for posting_id in ("10", "2", "3")),
        ("4", "4", 1, JUL_1),
        ("5", "5", 1, None),
    }


def test_company_spelling_variants(report):
    names = ["Café  Bar", "café bar ", "café bar ", "Cafe Bar", " ", ""]
    raw = [
        make_capture_row(str(index), company=name) for index, name in enumerate(names)
    ]
    assert report("company_spelling_variants", raw_postings=raw) == {
        (names[0], names[1], 1, 2),
        (names[1], names[1], 2, 2),
    }


def test_dim_employers_merges_only_name_variants_of_same_employer(report):
    raw = [
        make_salary_row(str(n), 10, 20, company="Amazon", category="a")
        for n in range(98)
    ]
    raw += [make_salary_row("typo", 110, 220, company="amazn", category="b")]
    raw += [
        make_salary_row("legal", 10, 20, company="Amazon, Inc."),
        make_salary_row("blank", 1, company=" "),
    ]
    raw += [make_salary_row(f"other {n}", 5, 7, company="Amason") for n in range(10)]
    assert report("dim_employers", raw_postings=raw) == {
        ("Amazon", 100, 2, 22.0, 11.0),
        ("Amason", 10, 0, 7.0, 5.0),
    }


def test_manual_entries_resolve_to_canonical_posting_spellings(report):
    raw = [
        make_capture_row(str(n), company="Northwind Ltd", title="Data Engineer")
        for n in range(9)
    ]
    entries = [
        ("nortwind", "sr data enginer (remote)"),
        ("Southwind", "Cook"),
        (" ", None),
    ]
    entries = [
        {"entry_id": n, "company": c, "title": t} for n, (c, t) in enumerate(entries)
    ]
    columns = "entry_id", "employer", "role", "seniority"
    assert report(
        "entry_resolution", *columns, raw_postings=raw, manual_entries=entries
    ) == {
        (0, "Northwind Ltd", "Data Engineer", "senior"),
        (1, "Southwind", "Cook", None),
        (2, None, None, None),
    }
