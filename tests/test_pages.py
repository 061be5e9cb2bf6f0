import json
import random
from collections import Counter

import pytest

from jobledger import schemas
from jobledger.sources.pages import (
    flatten_documents,
    classify_pages,
    extract_search_results,
)
from tests.support import at, make_df, page, to_sorted_tuples

RUN = "2026-08-07"

FULL_DOCUMENT = {
    "id": "42",
    "title": "Data Engineer",
    "company": {"display_name": "Northwind"},
    "location": {"display_name": "Denver, CO"},
    "salary_min": 95000.0,
    "salary_max": 125000.5,
    "description": "Pipelines\nand more",
    "created": "2026-08-02T10:00:00Z",
    "category": {"label": "Data"},
    "redirect_url": "https://jobs.example.test/42",
}
FLATTENED_ROW = (
    "42",
    "Data Engineer",
    "Northwind",
    "Denver, CO",
    95000.0,
    125000.5,
    "Pipelines\nand more",
)

# Search term -> (pages, expected outcomes, expected stop reason). Malformed bodies are synthetic.
CASES = {
    "two pages": (
        [(1, 2, {}), (2, 2, {}), (3, 2, {})],
        ["accepted", "accepted", "unreached"],
        "complete",
    ),
    "timeout": (
        [(1, 3, {}), (2, 3, {"status": "timeout"}), (3, 3, {})],
        ["accepted", "request_failed", "unreached"],
        "timeout",
    ),
    "gap": ([(1, 3, {}), (3, 3, {})], ["accepted", "unreached"], "missing"),
    "no first page": ([(0, 3, {}), (2, 3, {})], ["unreached", "unreached"], "missing"),
    "no pagecount": (
        [(1, None, {}), (2, 2, {})],
        ["accepted", "unreached"],
        "complete",
    ),
    "text pagecount": (
        [(1, "2", {}), (2, 2, {})],
        ["accepted", "unreached"],
        "complete",
    ),
    "growing": ([(1, 2, {}), (2, 3, {}), (3, 3, {})], ["accepted"] * 3, "complete"),
    "last possible page": (
        [(1, 1, {}), (2**31 - 1, 2**40, {})],
        ["accepted", "unreached"],
        "complete",
    ),
    "cut off": (
        [(1, 1, {"body": '{"results": [{"id": "1"}'})],
        ["bad_body"],
        "bad_body",
    ),
    "trailing text": ([(1, 1, {"body": "{}]"})], ["bad_body"], "bad_body"),
    "array": ([(1, 1, {"body": "[{}]"})], ["bad_body"], "bad_body"),
    "extra member": ([(1, 1, {"body": '{}, "a": 1'})], ["bad_body"], "bad_body"),
    "two objects": ([(1, 1, {"body": "{}, {}"})], ["bad_body"], "bad_body"),
    "closes early": ([(1, 1, {"body": "{}]} x"})], ["bad_body"], "bad_body"),
    "null": ([(1, 1, {"body": "null"})], ["bad_body"], "bad_body"),
    "not a number": ([(1, 1, {"body": '{"a": NaN}'})], ["bad_body"], "bad_body"),
    "raw line break": ([(1, 1, {"body": '{"a": ["x\ny"]}'})], ["bad_body"], "bad_body"),
    "broken pagecount": (
        [(1, 1, {"body": '{"pagecount": [1 2]}'})],
        ["bad_body"],
        "bad_body",
    ),
    "empty object": ([(1, 1, {"body": " {}\n"})], ["accepted"], "complete"),
    "repeated key": ([(1, 1, {"body": '{"a": 1, "a": 2}'})], ["accepted"], "complete"),
}


@pytest.fixture(scope="module")
def judged(spark):
    pages = [
        page(RUN, term, number, [], pagecount, **fields)
        for term, (page_specs, _, _) in CASES.items()
        for number, pagecount, fields in page_specs
    ]
    return to_sorted_tuples(
        classify_pages(make_df(spark, schemas.PAGE_SCHEMA, pages * 2)),
        "term",
        "page",
        "outcome",
        "stop_reason",
    )


@pytest.mark.parametrize("term", CASES)
def test_pagination_stops_at_first_bad_page_or_last_page(judged, term):
    _, outcomes, stop_reason = CASES[term]
    assert [row[2:] for row in judged if row[0] == term] == [
        (outcome, stop_reason) for outcome in outcomes
    ]


def test_extraction_preserves_order_and_tolerates_unexpected_types(spark):
    malformed_document = {
        "id": 7,
        "company": "Northwind",
        "location": None,
        "salary_min": "55000",
        "salary_max": 6e4,
        "x": 1,
    }
    pages = [
        page(RUN, "a", 1, [], 2),
        page(RUN, "a", 2, [FULL_DOCUMENT, malformed_document, None], 2),
        page(RUN, "b", 1, [FULL_DOCUMENT]),
    ]
    results_df = extract_search_results(make_df(spark, schemas.PAGE_SCHEMA, pages))
    assert set(
        to_sorted_tuples(
            results_df, "term", "page", "position", *schemas.CAPTURE_COLUMNS[:7]
        )
    ) == {
        ("a", 2, 1, *FLATTENED_ROW),
        ("a", 2, 2, "7", None, None, None, None, 60000.0, None),
        ("a", 2, 3, *[None] * 7),
        ("b", 1, 1, *FLATTENED_ROW),
    }


def test_duplicate_keys_and_non_object_elements_do_not_drop_results(spark):
    body = '{"results": [5, {"id": "a", "id": "b", "salary_min": 1.5}], "x": 1, "x": 2}'
    results_df = extract_search_results(
        make_df(spark, schemas.PAGE_SCHEMA, [page(RUN, "a", 1, [], body=body)])
    )
    assert set(
        to_sorted_tuples(results_df, "position", "posting_id", "salary_min")
    ) == {
        (1, None, None),
        (2, "b", 1.5),
    }


def test_flatten_documents_maps_fields_and_adds_load_timestamp(spark):
    documents_df = make_df(
        spark, schemas.DOCUMENT_SCHEMA, [FULL_DOCUMENT, {"id": "43", "title": "Clerk"}]
    )
    loaded_at = at("2026-03-08 02:30")
    assert to_sorted_tuples(flatten_documents(documents_df, loaded_at)) == [
        (
            *FLATTENED_ROW,
            "2026-08-02T10:00:00Z",
            "Data",
            "https://jobs.example.test/42",
            loaded_at,
        ),
        ("43", "Clerk", *[None] * 8, loaded_at),
    ]


def test_flatten_documents_returns_capture_schema_for_empty_input(spark):
    flattened_df = flatten_documents(
        make_df(spark, schemas.DOCUMENT_SCHEMA, []), at(RUN)
    )
    assert (
        flattened_df.isEmpty()
        and flattened_df.dtypes == make_df(spark, schemas.CAPTURE_SCHEMA, []).dtypes
    )


def test_corrupt_body_classification_matches_strict_json_parser(spark):
    # Fuzz a valid JSON body by applying one edit at a random offset.
    rng = random.Random(9)
    valid_body = json.dumps(
        {
            "hits": [1.5],
            "results": [FULL_DOCUMENT, None, 5, {"id": "x"}],
            "pagecount": 1,
        }
    )
    edits = [
        (rng.randrange(len(valid_body)), rng.choice([0, 1, 5])) for _ in range(1500)
    ]
    replacements = ["", *',]}"\\{[: \n0']
    bodies = [
        valid_body[:offset] + rng.choice(replacements) + valid_body[offset + length :]
        for offset, length in edits
    ]

    def classify_body(body):
        try:
            results = json.loads(body).get("results")
        except ValueError:
            return "bad_body", None
        return "accepted", len(results or [])

    pages_df = make_df(
        spark,
        schemas.PAGE_SCHEMA,
        [page(RUN, body, 1, [], body=body) for body in bodies],
    )
    classified = to_sorted_tuples(
        classify_pages(pages_df), "term", "outcome", "result_count"
    )
    assert {row[0]: row[1:] for row in classified} == {
        body: classify_body(body) for body in bodies
    }
    counts = Counter(
        term for (term,) in to_sorted_tuples(extract_search_results(pages_df), "term")
    )
    assert counts == {body: count for body, _, count in classified if count}
