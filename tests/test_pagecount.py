"""Test that the client and the loader accept the same pages for any `pagecount` value."""

import json

from hypothesis import example, given, settings
from hypothesis import strategies as st

from jobledger import schemas
from jobledger.sources.pages import ACCEPTED, classify_pages
from jobledger.sources.recording import RECORDED_URL, ReplayTransport, SimulatedClock
from jobledger.sources.service import SearchClient
from tests.support import make_df, page, to_sorted_tuples

# Dummy credentials for this test.
CREDENTIALS = {"app_id": "1", "app_key": "2"}

PAGES = (1, 2, 3)

# Boundary values for each numeric type, plus malformed numbers, other types and duplicate keys.
EDGE_CASES = [
    *[
        str(sign * 2**bits + offset)
        for bits in (31, 63, 64)
        for sign in (1, -1)
        for offset in (-1, 0)
    ],
    *[
        "9" * digits + suffix
        for digits in (20, 38, 39, 310, 1001, 5000)
        for suffix in ("", ".0", "e0")
    ],
    *[
        "0",
        "-0",
        "2",
        "2.0",
        "2e0",
        "20e-1",
        "1E+30",
        "1e999",
        "1e-999",
        "02",
        "+2",
        "2.",
        "0x2",
    ],
    *[
        '"2"',
        '"99999999999999999999"',
        "true",
        "null",
        "NaN",
        "Infinity",
        "[2]",
        '{"a":1,"a":2}',
    ],
    *[
        '1,"pagecount":3',
        '3,"pagecount":null',
        f'"3","pagecount":{2**70}',
        '1,"PageCount":3',
    ],
]

scalars = (
    st.none() | st.booleans() | st.integers(-3, 4) | st.floats() | st.text(max_size=3)
)
values = st.one_of(
    st.recursive(scalars, lambda children: st.lists(children, max_size=2)).map(
        json.dumps
    ),
    st.integers(-(10**45), 10**45).map(str),
    st.from_regex(
        r"[-+]?[0-9]{1,42}(\.[0-9]{0,3})?([eE][-+]?[0-9]{1,3})?", fullmatch=True
    ),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(values, min_size=40, max_size=40))
@example(EDGE_CASES)
def test_client_and_loader_accept_same_pages_for_any_pagecount(spark, pagecounts):
    raw_pages, client_accepted = [], set()
    for value in set(pagecounts):
        body = f'{{"results": [], "pagecount": {value} }}'
        term_pages = [
            page("2026-08-01", value, number, [], body=body) for number in PAGES
        ]
        client_kwargs = {
            "transport": ReplayTransport(iter(term_pages)),
            "clock": SimulatedClock(),
        }
        requests = SearchClient(
            RECORDED_URL, CREDENTIALS, **client_kwargs
        ).page_through(value)
        client_accepted |= {
            (value, request.page) for request in requests if request.outcome == ACCEPTED
        }
        raw_pages += term_pages
    accepted_df = classify_pages(make_df(spark, schemas.PAGE_SCHEMA, raw_pages)).filter(
        f"outcome = '{ACCEPTED}'"
    )
    assert set(to_sorted_tuples(accepted_df, "term", "page")) == client_accepted
