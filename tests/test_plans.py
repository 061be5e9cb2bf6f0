"""Test the physical plans that most affect performance on large inputs."""

from unittest import mock

import pytest

from jobledger import queries
from jobledger.operators import joins, sizing
from jobledger.operators.joins import HotColdSplit
from jobledger.plans import checks, history, marts, postings
from jobledger.sources import pages
from jobledger.sources.dataset import Dataset
from tests.support import at, get_sample_dir


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def data(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return Dataset(spark, get_sample_dir("sf0.001"))


def test_deduplication_applies_group_limit_before_its_only_shuffle(data):
    plan = get_executed_plan(postings.deduplicate(data.captures))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_history_rebuild_uses_one_shuffle(data):
    assert (
        get_executed_plan(history.capture_chain(data.captures)).count("Exchange") == 1
    )


def test_dimensions_prune_columns_not_needed_for_tie_breaking(data):
    assert "redirect_url" not in get_executed_plan(
        postings.latest_captures(data.captures, marts.DIMENSION_INPUTS)
    )


def test_category_summary_uses_predicate_pushdown_and_column_pruning(data):
    scan = get_executed_plan(
        marts.category_summary(postings.facts(data.versions))
    ).split("FileScan")[1]
    expected_filters = (
        "[IsNull(dbt_valid_to), IsNotNull(salary_min), IsNotNull(salary_max)]"
    )
    assert f"PushedFilters: {expected_filters}" in scan
    assert "description" not in scan and "title" not in scan


def test_counting_check_failures_reads_only_checked_columns(data):
    failure_count_df = (
        checks.failure_log(data.captures, checks.get_checks(checks.RAW))
        .groupBy()
        .count()
    )
    assert (
        "ReadSchema: struct<posting_id:string,title:string,loaded_at:"
        in get_executed_plan(failure_count_df)
    )


def test_snapshot_scans_captures_once(data, hot_keys):
    chain = history.snapshot_chain(
        postings.deduplicate(postings.drop_null_ids(data.captures)), at("2026-11-01")
    )
    changes_df = history.compute_history_changes(data.versions, chain)
    changes_df.collect()
    assert (
        get_executed_plan(changes_df)
        .split("== Initial Plan ==")[0]
        .count("raw_postings.parquet")
        == 1
    )


def test_snapshot_uses_one_sort_merge_join_with_one_shuffle_per_side(data):
    latest_df = postings.deduplicate(postings.drop_null_ids(data.captures))
    chain = history.snapshot_chain(latest_df, at("2026-11-01"))
    with mock.patch.object(joins, "is_small", return_value=False):
        plan = get_executed_plan(
            history.compute_history_changes(data.versions.hint("merge"), chain)
        )
    assert plan.count("Join") == plan.count("SortMergeJoin") == 1
    assert (
        plan.count("Exchange")
        == plan.count("Exchange hashpartitioning(posting_id")
        == 2
    )
    assert "Sort " not in plan.split("SortMergeJoin")[0]


@pytest.mark.parametrize(
    "name",
    [
        "paged_search_results",
        "page_schema_drift",
        "versions_for_lookups",
        "snapshot_integrity_audit",
        "metrics_as_of_each_day",
        "metrics_trailing_28_days",
        "salary_outliers",
        "load_calendar",
        "listing_survival",
    ],
)
def test_reports_avoid_python_udfs_and_cross_joins(spark, data, hot_keys, name):
    plan = get_executed_plan(queries.get_query_registry()[name](spark, data.folder))
    assert not [
        node for node in ("Python", "Arrow", "Cartesian", "NestedLoop") if node in plan
    ]


def test_page_bodies_are_not_shuffled_when_input_is_splittable(data, monkeypatch):
    monkeypatch.setattr(sizing, "_LEAST_SPLIT_BYTES", 1)
    with mock.patch.object(
        pages, "materialize", wraps=pages.materialize
    ) as materialize_spy:
        results_df = pages.extract_search_results(data.pages)
    plans = [
        get_executed_plan(df)
        for df in [
            results_df,
            *(call.args[0] for call in materialize_spy.call_args_list),
        ]
    ]
    (body_scan_plan,) = [plan for plan in plans if "body#" in plan]
    assert "Exchange" not in body_scan_plan


def test_hot_cold_split_is_scanned_once_per_join(spark, data, hot_keys):
    companies_df = data.captures.select("company")
    lookup_df = companies_df.distinct()
    joined_df = HotColdSplit(companies_df, ["company"]).join(lookup_df)
    assert joined_df.count() == companies_df.dropna().count()
    assert (
        get_executed_plan(joined_df).count("cold-rows")
        == get_executed_plan(joined_df).count("hot-rows")
        == 1
    )
    assert get_executed_plan(joined_df).count("raw_postings.parquet") <= 2
