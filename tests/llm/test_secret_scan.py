"""Test secret detection and redaction. All credentials are synthetic or published test vectors."""

import hashlib
import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from jobledger.llm import queries
from jobledger.llm.secret_scan import (
    BASE58,
    BASE62,
    RULES,
    SecretScanner,
    bech32_holds,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    sample,
)
from tests.support import get_sample_dir

SCANNER = SecretScanner(RULES)
ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *"token Secret PASSWD api_key apikey paſſword AKIA akia".split(),
    *(
        "=",
        ": ",
        '"',
        " ",
        "é🙂",
        "abc",
        "ABCDEFGH",
        "0123456789ab",
        "DEADBEEF0000",
        "\n",
    ),
]


def brute_force(text, whole_matches=False):
    matches = [
        (match.start(0 if whole_matches else group), rule_idx, kind, match.end(group))
        for rule_idx, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_base_n(value, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[value // base**power % base] for power in reversed(range(width))
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_anchored_search_matches_brute_force(text):
    assert SCANNER.spans(text) == brute_force(text)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_whole_match_spans_match_brute_force(text):
    assert SCANNER.spans(text, whole_matches=True) == brute_force(
        text, whole_matches=True
    )


def test_match_below_min_length_still_consumes_input():
    assert SCANNER.spans("token=token = abcdefgh") == []
    assert SCANNER.spans("é token='" + "f" * 24) == [("assign", 9, 33), ("hex", 9, 33)]


def test_checksummed_tokens_require_valid_checksum():
    body = "MadeUpForThisTestOnly000000xyz"
    checksum = encode_base_n(zlib.crc32(body.encode()), BASE62, 6)
    key = bytes.fromhex("0488ade4") + bytes(9) + bytes(range(65))
    key += hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    tokens = {
        "github": f"ghp_{body}{checksum}",
        "npm": f"npm_{body}{checksum}",
        "wallet": encode_base_n(int.from_bytes(key), BASE58, 111),
        "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }
    for kind, token in tokens.items():
        assert SCANNER.spans(f"use {token} here") == [(kind, 4, 4 + len(token))]
        assert SCANNER.spans(f"use {token[:-9]}Z{token[-8:]} here") == []
    assert bech32_holds("A12UEL5L") and not bech32_holds("A12UEL5X")


def test_scans_edge_case_rows_and_redacts_secrets(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    secret_row = (20, f"{'x ' * 700_000}token={'ab' * 15}x, {pem_block}.")
    rows = [*make_edge_case_rows(), secret_row]
    actual = collect_sorted_rows(find_secrets(documents(spark, rows)))
    kinds = sort_rows(
        (id_, [span["kind"] for span in spans]) for id_, spans in actual if spans
    )
    assert len(actual) == len(rows)
    assert kinds == [(8, ["hex", "hex"]), (20, ["assign", "hex", "private_key"])]
    [(_, redacted)] = collect_sorted_rows(
        redact_secrets(documents(spark, [secret_row]))
    )
    assert redacted.endswith("x token=[assign], [private_key].")
    assert collect_sorted_rows(find_secrets(documents(spark, []))) == []


def test_query_returns_spans_and_digests_for_sample_data(spark):
    expected = []
    for id_, text in sample("documents", "doc_id", "text", scale="sf0.01"):
        spans = brute_force(text, whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES]
        expected.append(
            (
                id_,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(
        queries.secret_spans(spark, get_sample_dir("sf0.01"))
    ) == sort_rows(expected)


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    # These credentials are synthetic test data.
    cases = [
        ("🙂 Password = 'made-up'", (1, 0, 0), "assign:2:21"),
        ("token=" + "f" * 24, (1, 0, 1), "assign:0:30,hex:6:30"),
        ("AKIA" + "X" * 16 + "SECRET: abcdef", (1, 1, 0), "access:0:26,assign:20:34"),
        ("f" * 23 + "api_key=abcdef", (1, 0, 1), "hex:0:24,assign:23:37"),
        ("password = abcde", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    docs_df = documents(spark, enumerate(text for text, _, _ in cases))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(queries.secret_spans(spark, str(tmp_path))) == [
        (
            id_,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for id_, (_, counts, serialized_spans) in enumerate(cases)
    ]
