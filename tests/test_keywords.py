"""Tests for keyword extraction from descriptions, with hand-computed expected rows."""

from jobledger.plans.keywords import keyword_demand
from tests.support import captures, to_sorted_tuples


def test_extracts_unigrams_and_whitespace_separated_bigrams(spark):
    composed = "caf\N{LATIN SMALL LETTER E WITH ACUTE}"
    both_forms = f"CAFE\N{COMBINING ACUTE ACCENT} {composed}"
    text = (
        f"SQL,  dbt\r\n\t{both_forms}\N{NO-BREAK SPACE}c++ 3\N{SUPERSCRIPT TWO} 𠀀1 sql"
    )
    keywords_df = keyword_demand(captures(spark, {"description": text}))
    unigrams = ["sql", "dbt", composed, "c", "3", "𠀀1"]
    bigrams = [f"dbt {composed}", f"{composed} {composed}", "𠀀1 sql"]
    assert to_sorted_tuples(keywords_df, "keyword", "postings") == sorted(
        (term, 1) for term in unigrams + bigrams
    )


def test_computes_keyword_share_lift_and_pay_per_category(spark, hot_keys):
    rows = [
        {
            "category": "Data",
            "description": "sql",
            "salary_min": 10.0,
            "salary_max": 21.0,
        },
        {"category": "Data", "description": "sql. SQL!", "salary_min": 99.0},
        {"category": "Data", "description": ""},
        {"category": "Data", "description": None},
        {"category": None, "description": "sql"},
        {"category": "data", "description": "- care -"},
    ]
    assert set(to_sorted_tuples(keyword_demand(captures(spark, *rows)))) == {
        ("Data", "sql", 2, 0.5, 1.0, 15.5),
        (None, "sql", 1, 1.0, 2.0, None),
        ("data", "care", 1, 1.0, 6.0, None),
    }


def test_empty_input_returns_no_keywords(spark):
    assert keyword_demand(captures(spark)).isEmpty()
