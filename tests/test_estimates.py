"""Tests that sketch-based queries match exact results within their stated error bounds."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from jobledger.plans import pay, postings, sketches
from jobledger.queries import metrics as metric_queries
from jobledger.queries import quality
from jobledger.sources.dataset import Dataset
from tests.support import at, captures, run_sql, get_sample_dir, to_sorted_tuples


def assert_distinct_counts(estimates_df, rows):
    rows_by_group = defaultdict(list)
    for loaded_at, category, *values in rows:
        if loaded_at:
            day = loaded_at.date()
            period_starts = {
                "week": day - timedelta(days=day.weekday()),
                "month": day.replace(day=1),
                "all": None,
            }
            for grain, start in period_starts.items():
                rows_by_group[grain, start, category].append(values)
    actual = {row[:3]: row[3:] for row in to_sorted_tuples(estimates_df)}
    assert actual.keys() == rows_by_group.keys()
    for group, (count, *estimates) in actual.items():
        assert count == len(rows_by_group[group])
        for estimate, values in zip(
            estimates, zip(*rows_by_group[group], strict=True), strict=True
        ):
            exact_count = len(set(values) - {None})
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def assert_percentiles(estimates_df, rows):
    salaries_by_group = defaultdict(list)
    for category, level, salary_min, salary_max in rows:
        for group in (level, "All"):
            salaries_by_group[category, group].append((salary_min + salary_max) / 2)
    actual = {row[:2]: row[2:] for row in to_sorted_tuples(estimates_df)}
    assert actual.keys() == salaries_by_group.keys()
    for group, (count, *percentiles) in actual.items():
        values = salaries_by_group[group]
        assert count == len(values) and percentiles == sorted(percentiles)
        for percent, estimate in zip(pay.PERCENTILES, percentiles, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (percent + 1) / 100 * count
            )
            assert (
                sum(value <= estimate for value in values)
                >= (percent - 1) / 100 * count
            )


def assert_frequent_titles(estimates_df, titles):
    exact_counts = Counter(title for title in titles if title is not None)
    total = exact_counts.total()
    actual = {title: rest for title, *rest in to_sorted_tuples(estimates_df)}
    assert {
        title for title, n in exact_counts.items() if n >= 0.005 * total
    } <= actual.keys()
    for title, (estimate, reported_total) in actual.items():
        assert exact_counts[title] >= 0.004 * total and reported_total == total
        assert abs(estimate - exact_counts[title]) <= 0.001 * total


@pytest.fixture(params=["messy", "sample"])
def data_dir(request, messy_dir):
    return messy_dir if request.param == "messy" else get_sample_dir("sf0.01")


def test_distinct_counts(spark, data_dir):
    rows = to_sorted_tuples(
        run_sql(
            data_dir,
            "SELECT loaded_at, category, posting_id, company FROM raw_postings",
        )
    )
    assert_distinct_counts(quality.approx_distinct_counts(spark, data_dir), rows)


def test_percentiles(spark, data_dir):
    facts_df = postings.facts(Dataset(spark, data_dir).versions)
    rows = to_sorted_tuples(
        facts_df, "category", "experience_level", "salary_min", "salary_max"
    )
    assert_percentiles(metric_queries.approx_salary_quantiles(spark, data_dir), rows)


def test_frequent_titles(spark, data_dir):
    titles = run_sql(data_dir, "SELECT title FROM raw_postings")["title"].to_pylist()
    assert_frequent_titles(quality.frequent_titles(spark, data_dir), titles)


def test_estimates_stay_within_error_bounds_when_sketches_reach_capacity(spark):
    rng = random.Random(6)
    title_counts = {"": 500, "just in": 301, "just out": 239, "hot": 20_000}
    titles = [*Counter(title_counts).elements()]
    titles += [f"rare {index}" for index in range(60_000 - len(titles))]
    rng.shuffle(titles)
    captures_df = captures(
        spark,
        *[
            {
                "posting_id": f"p{rng.randrange(50_000)}",
                "title": title,
                "company": rng.choice([None, ""]),
                "salary_min": 0.0,
                "salary_max": rng.lognormvariate(11.5, 0.4),
                "loaded_at": at("2026-08-25") + timedelta(days=rng.randrange(10)),
            }
            for title in titles
        ],
    ).repartition(3)
    assert_frequent_titles(sketches.dominant_titles(captures_df), titles)
    assert_distinct_counts(
        sketches.distinct_by_period(sketches.daily_summaries(captures_df)),
        to_sorted_tuples(captures_df, "loaded_at", "category", "posting_id", "company"),
    )
    facts_df = postings.enrich(captures_df)
    assert_percentiles(
        pay.percentile_estimates(facts_df),
        to_sorted_tuples(
            facts_df, "category", "experience_level", "salary_min", "salary_max"
        ),
    )
