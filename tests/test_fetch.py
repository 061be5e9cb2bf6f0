"""Tests for fetching search results, using a fake HTTP transport."""

import io
import json
import time
from dataclasses import replace
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import TaskContext

from jobledger import schemas
from jobledger.jobs.fetch import fetch_run
from jobledger.jobs.flows import fetch_and_ingest
from jobledger.jobs.ingest import IngestSettings
from jobledger.queries import ingest as queries
from jobledger.settings import MissingSettingsError
from jobledger.sources import service
from jobledger.sources.pages import extract_search_results
from jobledger.sources.recording import SimulatedClock
from jobledger.sources.service import RequestFailedError, SearchClient
from tests.support import assert_matches_sql, at, page, to_sorted_tuples, write_dataset

URL = "https://search.example.test/{country}/{page}"

# Dummy credentials for testing only.
CREDENTIALS = {"app_id": "1234", "app_key": "not a/real key"}


def fake_client(request_log) -> SearchClient:
    """Build a client with a canned response per search term. Log each request's term and page."""
    credentials = CREDENTIALS
    log_path = str(request_log)

    def transport(url, timeout):
        url_parts = urlsplit(url)
        params = {name: value for name, (value,) in parse_qs(url_parts.query).items()}
        _, country, page_num = url_parts.path.split("/")
        term, page_num = params["what"], int(page_num)
        assert (country, timeout, params["results_per_page"]) == ("us", 15, "50")
        assert credentials.items() <= params.items()
        with open(log_path, "a") as log:
            log.write(f"{term} {page_num}\n")
        if term == "slow" or (term, page_num) == ("fails later", 2):
            raise RequestFailedError("timeout")
        if term == "refused":
            raise RequestFailedError("http_error")
        if term == "garbled":
            return "<html>"
        pagecount = {"long": 5, "fails later": 9, "growing": min(page_num + 1, 3)}.get(
            term, 1
        )
        results = [{"id": f"{term} {page_num}", "redirect_url": url}]
        return json.dumps({"results": results, "pagecount": pagecount})

    return SearchClient(
        URL, CREDENTIALS, connections=2, transport=transport, clock=SimulatedClock()
    )


def test_pages_are_fetched_once_then_landed_and_ingested(
    spark, warehouse, tmp_path, caplog
):
    terms = ["short", "long", "growing", "fails later", "slow", "refused", "garbled"]
    settings = IngestSettings(warehouse.root, str(tmp_path / "pages"))
    client = fake_client(tmp_path / "requests.log")
    (audit,) = fetch_and_ingest(spark, settings, client, terms, at("2026-08-07 12:00"))

    accepted = {"short": 1, "long": 5, "growing": 3, "fails later": 1}
    expected = sorted(
        f"{term} {n + 1}" for term, pages in accepted.items() for n in range(pages)
    )
    assert [
        row[0] for row in to_sorted_tuples(warehouse.raw().read(), "posting_id")
    ] == expected
    assert (audit.loaded_at, audit.terms, audit.rows_inserted) == (
        at("2026-08-07 12:00"),
        7,
        10,
    )

    requests = (tmp_path / "requests.log").read_text().splitlines()
    failed_requests = ["fails later 2", "slow 1", "refused 1", "garbled 1"]
    assert sorted(requests) == sorted(expected + failed_requests)
    pages_df = spark.read.parquet(f"{settings.pages}/*")
    assert to_sorted_tuples(pages_df.filter("status <> 'ok'"), "term", "status") == [
        ("fails later", "timeout"),
        ("refused", "http_error"),
        ("slow", "timeout"),
    ]
    assert "term 'fails later' stops at page 2: timeout" in caplog.text
    assert "term 'garbled' stops at page 1: bad_body" in caplog.text
    all_output = (
        str(to_sorted_tuples(pages_df)) + repr(client) + " ".join(caplog.messages)
    )
    assert "=1234" not in all_output and "real" not in all_output


def test_task_retry_refetches_only_its_term_within_connection_limit(spark, tmp_path):
    base_client = fake_client(tmp_path / "requests.log")
    timing_log = str(tmp_path / "times.log")

    def transport(url, timeout):
        start = time.time()
        body = base_client.transport(url, timeout)
        time.sleep(0.2)
        with open(timing_log, "a") as log:
            log.write(f"{start} {time.time()}\n")
        if '"long 3"' in body and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")
        return body

    client = replace(base_client, transport=transport)
    terms = ["a", "b", "long", "c", "d", "a"]
    pages_df = fetch_run(
        spark, client, terms, at("2026-08-07"), str(tmp_path / "pages")
    )
    expected = [
        "a 1",
        "b 1",
        "c 1",
        "d 1",
        *[f"long {page_num}" for page_num in range(1, 6)],
    ]
    assert [
        f"{term} {n}" for term, n in to_sorted_tuples(pages_df, "term", "page")
    ] == expected
    requests = (tmp_path / "requests.log").read_text().splitlines()
    assert sorted(requests) == sorted([*expected, "long 1", "long 2", "long 3"])
    spans = [
        [*map(float, line.split())]
        for line in Path(timing_log).read_text().splitlines()
    ]
    assert max(sum(start <= now < end for start, end in spans) for now, _ in spans) <= 2


def test_run_without_terms_returns_no_pages(spark, tmp_path):
    client = fake_client(tmp_path / "requests.log")
    assert fetch_run(
        spark, client, [], at("2026-08-07"), str(tmp_path / "pages")
    ).isEmpty()


def test_client_pauses_once_after_each_term(tmp_path):
    client = fake_client(tmp_path / "requests.log")
    terms = ("growing", "fails later", "slow")
    pauses = [
        [request.pause_seconds for request in client.page_through(term)]
        for term in terms
    ]
    assert pauses == [[0, 0, 1], [0, 1], [1]] and client.clock.now() == 3


def test_redacts_echoed_credentials_without_false_positives(tmp_path):
    def fetch_body(body: dict) -> dict:
        client = replace(fake_client(tmp_path), transport=lambda *_: json.dumps(body))
        return json.loads(next(client.page_through("any")).body)

    safe_body = {
        "id": "5123499",
        "salary": 112345,
        "zip": "1234",
        "url": "?app_id=12345&x=1234",
    }
    assert fetch_body(safe_body) == safe_body
    sensitive_body = {
        "app_key": "not a/real key",
        "url": "?app_id=1234&app_key=not+a%2Freal+key",
    }
    assert fetch_body(sensitive_body) == {
        "app_key": "REDACTED",
        "url": "?app_id=REDACTED&app_key=REDACTED",
    }


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (URLError(TimeoutError()), "timeout"),
        (HTTPError("secret", 401, "no", None, None), "http_error"),
    ],
)
def test_network_error_message_contains_only_status(error, status):
    with mock.patch.object(
        service, "urlopen", side_effect=[error, io.BytesIO(b"\xff")]
    ):
        with pytest.raises(RequestFailedError, match=f"^{status}$"):
            service.http_get("secret", 15)
        assert service.http_get("secret", 15) == "�"


def test_missing_credentials_error_names_the_setting(spark, messy_dir):
    with pytest.raises(MissingSettingsError, match="missing settings: app_key$"):
        queries.search_request_log(spark, messy_dir, {**CREDENTIALS, "app_key": ""})


def test_replaying_recorded_pages_returns_same_results(spark, messy_dir):
    pages_df = queries.live_search_fetch(spark, messy_dir)
    assert pages_df.schema == schemas.PAGE_SCHEMA
    assert_matches_sql(
        extract_search_results(pages_df), "paged_search_results", messy_dir
    )


def test_request_log_contains_only_requested_pages(spark, tmp_path):
    run = "2026-08-01"
    safe_body = '{"pagecount": 2, "url": "?app_id=4000"}'
    pages = [
        *[page(run, "twice", 1, [], body=safe_body)] * 2,
        *[
            page(run, "twice", page_num, [], body='{"pagecount": "9"}')
            for page_num in (2, 3)
        ],
        *[
            page(run, "gap", page_num, [], body='{"pagecount": 3}')
            for page_num in (0, 1, 3)
        ],
        page(run, "late", 2, []),
        page(run, "nan", 1, [], body='{"pagecount": NaN}'),
        page(run, "null", 1, [], body=None),
        page(run, "slow", 1, [], pagecount=2, status="timeout"),
        page(run, "slow", 2, []),
    ]
    log_df = queries.search_request_log(spark, write_dataset(tmp_path, api_pages=pages))
    assert set(
        to_sorted_tuples(log_df, "term", "page", "outcome", "body", "pause_seconds")
    ) == {
        ("twice", 1, "accepted", safe_body, 0),
        ("twice", 2, "accepted", '{"pagecount": "9"}', 1),
        ("gap", 1, "accepted", '{"pagecount": 3}', 0),
        ("gap", 2, "missing", None, 1),
        ("late", 1, "missing", None, 1),
        ("nan", 1, "bad_body", '{"pagecount": NaN}', 1),
        ("null", 1, "bad_body", None, 1),
        ("slow", 1, "timeout", None, 1),
    }
    assert (
        log_df.count() == 8
        and log_df.filter("isnull(message) <> (outcome = 'accepted')").isEmpty()
    )
