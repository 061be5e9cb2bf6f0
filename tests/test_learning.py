"""Tests for the fitted models, validated against brute-force solutions or holdout rows."""

import math
import random
from collections import Counter
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobledger import schemas
from jobledger.functions.pay import LEVELS
from jobledger.learning import bands, employers, imputation, premiums, roles
from jobledger.queries import learning as queries
from jobledger.queries.learning import TEST_START
from jobledger.sources import dataset
from tests.support import (
    assert_same_rows,
    at,
    captures,
    make_df,
    get_sample_dir,
    to_sorted_tuples,
)


def paying(amount, **others):
    return {"salary_min": amount, "salary_max": amount, **others}


def k_medians(values):
    centres, initial_labels, previous_labels = list(bands.INITIAL_CENTRES), None, None
    for _ in range(20):
        labels = [
            max(range(3), key=lambda n: (-abs(value - centres[n]), n))
            for value in values
        ]
        clusters = [
            [value for value, label in zip(values, labels, strict=True) if label == n]
            for n in range(3)
        ]
        centres = [
            median(cluster) if cluster else centre
            for cluster, centre in zip(clusters, centres, strict=True)
        ]
        initial_labels = initial_labels or labels
        if labels == previous_labels:
            break
        previous_labels = labels
    reassigned_counts = [
        sum(
            final == n != initial
            for final, initial in zip(labels, initial_labels, strict=True)
        )
        for n in range(3)
    ]
    return [
        (
            centre,
            len(cluster),
            min(cluster, default=None),
            max(cluster, default=None),
            count,
        )
        for centre, cluster, count in zip(
            centres, clusters, reassigned_counts, strict=True
        )
    ]


@pytest.mark.parametrize(
    "values",
    [
        [],
        [120_000.0, 150_000.0, 150_000.0],
        [-5.0, 0.0, 40.0, 45.5, 100_000.0, 2e6],
        [round(random.Random(n).lognormvariate(11.3, 0.6), 1) for n in range(150)],
    ],
)
def test_bands_match_reference_k_medians(spark, values):
    fitted = {
        row[0]: row[1:]
        for row in to_sorted_tuples(
            bands.fit_bands(captures(spark, *map(paying, values)))
        )
    }
    assert fitted == dict(
        zip(LEVELS, map(pytest.approx, k_medians(values)), strict=True)
    )


def test_premiums_match_ridge_regression_solution(spark, hot_keys):
    rng = random.Random(8)
    valid_pairs = [("staffing", rng.choice(["a", "b", "c", ""])) for _ in range(200)]
    valid_pairs += [
        (f"c{number % 25}", "abcd"[number % 25 % 4]) for number in range(100)
    ] + [("", "alone")]
    salaries = [
        rng.lognormvariate(11 + len(company) / 10, 0.3) for company, _ in valid_pairs
    ]
    excluded_rows = [
        paying(45.0, company="hourly", category="a"),
        paying(9e4, category="a"),
        paying(9e4, company="c1"),
    ]
    rows = [
        paying(salary, company=pair[0], category=pair[1])
        for pair, salary in zip(valid_pairs, salaries, strict=True)
    ]

    companies, categories = [
        sorted(set(names)) for names in zip(*valid_pairs, strict=True)
    ]
    design = np.array(
        [
            [c == n for n in companies] + [k == n for n in categories]
            for c, k in valid_pairs
        ],
        float,
    )
    penalty = np.diag([5.0] * len(companies) + [0.0] * len(categories))
    coefficients = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log(salaries)
    )
    assert to_sorted_tuples(
        premiums.estimate_pay_premiums(captures(spark, *rows, *excluded_rows))
    ) == [
        (
            name,
            design[:, index].sum(),
            pytest.approx(math.exp(coefficients[index]), rel=1e-5),
        )
        for index, name in enumerate(companies)
    ]


def test_premiums_are_empty_without_usable_facts(spark):
    assert premiums.estimate_pay_premiums(
        captures(spark, paying(45.0, company="a", category="b"))
    ).isEmpty()


@pytest.fixture(scope="module")
def history(spark):
    return dataset.Dataset(spark, get_sample_dir("sf0.01")).versions


def modify_holdout_rows(history_df, **overrides):
    is_holdout = F.col("created") >= F.lit(TEST_START.isoformat()).cast("timestamp_ntz")
    return history_df.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def test_pay_estimates_beat_median_baseline_without_holdout_leakage(history):
    estimates_df = imputation.estimate_pay(history, TEST_START)
    rows = to_sorted_tuples(
        estimates_df, "row_use", "actual_midpoint", "predicted_midpoint"
    )
    baseline = median(actual for split, actual, _ in rows if split == "train")
    test_pairs = [
        (actual, predicted) for split, actual, predicted in rows if split == "test"
    ]
    assert len(test_pairs) >= 100 and all(math.isfinite(row[2]) for row in rows)
    assert median(abs(a - p) for a, p in test_pairs) <= 0.7 * median(
        abs(a - baseline) for a, _ in test_pairs
    )

    perturbed_df = imputation.estimate_pay(
        modify_holdout_rows(history, salary_max=F.lit(1e6)), TEST_START
    )
    assert_same_rows(
        *[
            df.select("dbt_scd_id", "predicted_midpoint")
            for df in (perturbed_df, estimates_df)
        ]
    )


def test_category_predictions_are_accurate_without_holdout_leakage(history):
    predictions_df = imputation.predict_categories(history, TEST_START)
    rows = to_sorted_tuples(predictions_df, "row_use", "category", "predicted_category")
    hits = [
        category == predicted for split, category, predicted in rows if split == "test"
    ]
    assert len(hits) >= 100 and sum(hits) / len(hits) >= 0.75
    assert {row[2] for row in rows} <= {
        category for split, category, _ in rows if split == "train"
    }

    perturbed_df = imputation.predict_categories(
        modify_holdout_rows(history, category=F.lit("Other")), TEST_START
    )
    assert_same_rows(
        *[
            df.select("dbt_scd_id", "predicted_category")
            for df in (perturbed_df, predictions_df)
        ]
    )


@pytest.mark.parametrize(
    ("rows", "pay", "category"),
    [
        ([{}, paying(9e4, category="Data", created=at("2026-09-01"))], 0.0, None),
        ([{}, paying(40.0, category="")], 40.0, None),
        ([{"title": "Unseen"}, paying(9e4, category="Data")], 9e4, "Data"),
    ],
)
def test_imputation_with_little_or_no_training_data(spark, rows, pay, category):
    versions_df = make_df(spark, schemas.VERSION_SCHEMA, rows)
    assert (
        to_sorted_tuples(
            imputation.estimate_pay(versions_df, TEST_START), "predicted_midpoint"
        )
        == [(pay,)] * 2
    )
    assert (
        to_sorted_tuples(
            imputation.predict_categories(versions_df, TEST_START), "predicted_category"
        )
        == [(category,)] * 2
    )


def test_company_names_resolve_to_canonical_employer(spark):
    expected = {
        "Northwind & Sons": ("Northwind & Sons", "same_name"),
        " NORTHWIND  and sons": ("Northwind & Sons", "formatting"),
        "The Northwind & Sons Co., L.L.C.": ("Northwind & Sons", "legal_form"),
        "Nortwhind & Sons, Inc.": ("Northwind & Sons", "misspelling"),
        "Southwind & Sons": ("Southwind & Sons", "same_name"),
        "Café Léon": ("Cafe Leon", "formatting"),
        "Cafe Leon": ("Cafe Leon", "same_name"),
        "Zed" + " Corporation" * 20_000: ("Zed", "legal_form"),
        "Zed": ("Zed", "same_name"),
        "Inc.": ("Inc.", "same_name"),
        "???": ("???", "same_name"),
        "株式会社": ("株式会社", "same_name"),
    }
    names = [*expected, *["Northwind & Sons"] * 8, "", " \t", None]
    postings_df = captures(
        spark,
        *[{"posting_id": str(n), "company": name} for n, name in enumerate(names)],
    )
    resolved_df = employers.resolve_employers(postings_df)
    assert {
        row[0]: row[1:]
        for row in to_sorted_tuples(resolved_df, "company", "employer", "matched_by")
    } == expected
    assert (
        employers.with_employers(postings_df, resolved_df)
        .filter("company = 'Northwind & Sons'")
        .count()
        == 12
    )


def test_titles_group_into_roles(spark):
    expected = {
        "Data Engineer": ("Data Engineer", None),
        "SENIOR DATA ENGINEER II (Remote)": ("Data Engineer", "senior"),
        "Sr. Data Eng - Denver, CO": ("Data Engineer", "senior"),
        "Remote – Lead Data Engineer / Évaluation": ("Data Engineer", "lead"),
        "Data Enginere": ("Data Engineer", None),
        "Junior Data Engineer Python": ("Data Engineer", "junior"),
        "Data Analyst, Nights": ("Data Analyst", None),
        "Contracts Paralegal": ("Contracts Paralegal", None),
        "1 " * 20_000 + "Data Analyst" + " IV" * 20_000: ("Data Analyst", None),
        "Team Lead": ("Team Lead", "lead"),
        "C++ Developer": ("C++ Developer", None),
        "分析师": ("分析师", None),
        "": (None, None),
        None: (None, None),
    }
    salary_rows = [
        paying(amount, title="Data Engineer") for amount in (45.0, 8e4, 9e4, 1e5)
    ]
    postings_df = captures(
        spark, *[{"title": title} for title in expected], *salary_rows
    )
    roles_df = roles.extract_title_roles(postings_df)
    assert {
        row[0]: row[1:]
        for row in to_sorted_tuples(roles_df, "title", "role", "seniority")
    } == expected
    pay_stats = {
        row[0]: row[1:]
        for row in to_sorted_tuples(roles.pay_by_role(postings_df, roles_df))
    }
    assert pay_stats["Data Engineer"] == (6, 10, 3, 85_000.0, 90_000.0, 95_000.0)
    assert pay_stats["Team Lead"] == (1, 1, 0, None, None, None)


def test_grouping_sample_data_preserves_posting_count(spark, history):
    data_dir = get_sample_dir("sf0.01")
    titles = to_sorted_tuples(
        queries.title_role_groups(spark, data_dir), "role", "postings"
    )
    assert (
        sum(count for _, count in titles)
        == history.filter("dbt_valid_to IS NULL").count()
    )
    assert len({role for role, _ in titles}) < len(titles) / 10

    with_company_df = dataset.Dataset(spark, data_dir).captures.filter(
        "trim(company) <> ''"
    )
    employer_rows = to_sorted_tuples(
        queries.dim_employers(spark, data_dir), "employer", "posting_count"
    )
    assert len(employer_rows) < with_company_df.select("company").distinct().count()


def test_preserves_role_words_and_does_not_merge_distinct_roles(spark):
    common_titles = ["Data Engineer", "Clinical Trial Data Quality Manager", "Nurse"]
    expected = {
        "Contract Manager": ("Contract Manager", None),
        "Senior Contract Manager": ("Contract Manager", "senior"),
        "Contract Data Engineer": ("Data Engineer", None),
        "Remote Sensing Analyst": ("Remote Sensing Analyst", None),
        "Lead Generation Specialist": ("Lead Generation Specialist", None),
        "Lead Nurse": ("Nurse", "lead"),
        "Principal": ("Principal", "principal"),
        "Remote": (None, None),
        "Remote - US - Data Engineer": ("Data Engineer", None),
        "Remote - US - Sound Designer": ("Sound Designer", None),
        "Baker - New York": ("Baker", None),
        "Banker": ("Banker", None),
        "Nurse Practitioner": ("Nurse Practitioner", None),
        "Data Engineering Manager": ("Data Engineering Manager", None),
        "Global Clinical Trial Data Quality Manager Oncology": (common_titles[1], None),
        **{title: (title, None) for title in common_titles},
    }
    postings_df = captures(
        spark, *[{"title": title} for title in [*expected, *common_titles * 5]]
    )
    role_rows = to_sorted_tuples(
        roles.extract_title_roles(postings_df), "title", "role", "seniority"
    )
    assert {row[0]: row[1:] for row in role_rows} == expected


def test_keeps_prefix_when_much_more_frequent_for_role_than_elsewhere(spark):
    counts = {"Manager": 30, "Contract Manager": 40, "Data Engineer": 60}
    counts |= {
        "Contract Data Engineer": 9,
        "Senior Living Advisor": 9,
        "Senior Cartographer": 1,
    }
    titles = [{"title": title} for title, count in counts.items() for _ in range(count)]
    roles_df = roles.extract_title_roles(
        captures(spark, *titles, {"title": "Sr. Senior Living Advisor"})
    )
    assert {
        row[0]: row[1:]
        for row in to_sorted_tuples(roles_df, "title", "role", "seniority")
    } == {
        "Manager": ("Manager", None),
        "Contract Manager": ("Contract Manager", None),
        "Data Engineer": ("Data Engineer", None),
        "Contract Data Engineer": ("Data Engineer", None),
        "Senior Living Advisor": ("Senior Living Advisor", None),
        "Sr. Senior Living Advisor": ("Senior Living Advisor", "senior"),
        "Senior Cartographer": ("Cartographer", "senior"),
    }


def test_noisy_titles_match_hand_labelled_roles(spark):
    expected = {
        "Principal - Tasajonth, QB": "Principal",
        "Urgent: Senior Principal": "Principal",
        "Remote - US - Principal": "Principal",
        "Fopebolx, QC - Account Manager": "Account Manager",
        "Part Time Principal Ledger Accountant": "Ledger Accountant",
        "Contract | Contract Manager": "Contract Manager",
        "TRAINEE HYBRID VEHICLE TECHNICIAN": "Hybrid Vehicle Technician",
        "Senior Living Coordinator IIcI": "Senior Living Coordinator",
        "Lead Generation Specialist / Évaluation": "Lead Generation Specialist",
        "Power Generation Sepcialist": "Power Generation Specialist",
        "Urgent: Healt and Safety Testing Officer": "Health And Safety Testing Officer",
        "Health and Safety Traininng Officer": "Health And Safety Training Officer",
        "prinipal release engineer": "Release Engineer",
        "Dashboar dDesigner": "Dashboard Designer",
        "Poject Coordinatoor": "Project Coordinator",
        "Systems Amdinistrater": "Systems Administrator",
        "Opratiuns Analyst": "Operations Analyst",
        "Stock Contractor": "Stock Contractor",
        "Mobile Game Developer": "Mobile Game Developer",
        "Urgent: Glass Blower - Vabekemp, QA": "Glass Blower",
        "Urgent: Remote - US": None,
    }
    sample_df = dataset.Dataset(spark, get_sample_dir("sf0.1")).entries.select("title")
    labelled_df = captures(spark, *[{"title": title} for title in expected]).select(
        "title"
    )
    role_rows = to_sorted_tuples(
        roles.extract_title_roles(sample_df.union(labelled_df)),
        "title",
        "role",
        "postings",
    )
    assert {
        title: role for title, role, _ in role_rows if title in expected
    } == expected
    role_counts = Counter()
    for _, role, posting_count in role_rows:
        role_counts[role] += posting_count
    assert not {"Urgent", "Us", "Remote"} & role_counts.keys()
    rare_roles = [role for role, count in role_counts.items() if count <= 2]
    assert len(rare_roles) <= len(role_counts) / 5, rare_roles


def test_term_can_vote_for_more_than_twenty_categories(spark):
    rows = [
        (str(n % 100), ["shared" if n % 100 < 30 else "other"]) for n in range(4000)
    ]
    train_df = spark.createDataFrame(rows, "category string, terms array<string>")
    category_sizes_df = train_df.groupBy("category").agg(F.count("*").alias("size"))
    votes_df = imputation._compute_term_votes(train_df, category_sizes_df).selectExpr(
        "term", "size(votes)"
    )
    assert to_sorted_tuples(votes_df) == [("shared", 30)]


def test_category_prediction_handles_high_cardinality_labels(spark):
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in schemas.VERSION_SCHEMA
    ]
    versions_df = spark.range(70_000).select("id", *null_columns)
    column_exprs = {
        "category": "string(id)",
        "title": "'Job ' || id",
        "description": "'same text'",
    }
    versions_df = versions_df.withColumns(
        {name: F.expr(value) for name, value in column_exprs.items()}
    )
    predictions_df = imputation.predict_categories(versions_df, TEST_START)
    assert predictions_df.filter("predicted_category = category").count() == 70_000
