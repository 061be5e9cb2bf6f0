"""Generate small synthetic input tables with nulls, malformed values, duplicates and key collisions."""

import json
import random
from datetime import datetime, timedelta

from jobledger.sources import dataset

IDS = [
    None,
    "",
    "1",
    "01",
    "a",
    "A",
    "a ",
    "é",
    "😀",
    "￿",
    *[f"p{n}" for n in range(30)],
]
TITLES = [None, "", "Analyst", "analyst", "Senior Analyst", "分析师", "Engineer\n"]
COMPANIES = [
    None,
    "",
    " ",
    "Café Ltd",
    "Café Ltd",
    "CAFÉ  LTD",
    "Acme",
    "acme\t",
    "Acme, Inc.",
    "Zed",
]
CATEGORIES = [None, "", "Data", "data", "Care"]
SALARIES = [
    None,
    0.0,
    -1.0,
    45.5,
    90000.5,
    119999.0,
    120000.0,
    149999.5,
    150000.0,
    1500000.0,
]
DESCRIPTIONS = [None, "", "short", "Short", "😀" * 101, "long " * 40]
CREATED_VALUES = [
    None,
    "",
    "soon",
    "2026-02-30T10:00:00Z",
    "1970-01-01T00:00:00Z",
    "2026-03-08T02:30:00Z",
    "2026-07-31T23:59:59.999999-05:00",
    "2026-08-01",
    "2026-08-28T09:30:00+02:00",
    "2026-08-29T00:00:00Z",
    "2030-01-01T00:00:00Z",
]

# Two runs are on the same day, two are exactly 14 days apart, and one falls in a daylight-saving gap.
RUN_TIMES = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 8, 1),
    datetime(2026, 8, 15),
    datetime(2026, 8, 29, 0, 0, 0, 1),
    datetime(2026, 9, 17),
    datetime(2026, 10, 2, 6),
    datetime(2026, 10, 2, 18),
    datetime(2026, 10, 17),
]
SNAPSHOT_TIMES = [
    *RUN_TIMES[:3],
    datetime(2019, 12, 30),
    datetime(2026, 8, 15, 0, 20),
    datetime(2026, 9, 15),
]


def _generate_posting(rng: random.Random) -> dict:
    """Generate a posting, skewed towards repeated IDs and values so that unchanged captures are common."""
    posting_id = "p0" if rng.random() < 0.25 else rng.choice(IDS)
    content_rng = random.Random(f"{posting_id}") if rng.random() < 0.6 else rng
    return {
        "posting_id": posting_id,
        "title": rng.choice(TITLES),
        "company": rng.choice(COMPANIES),
        "location": rng.choice([None, "", "Remote"]),
        "salary_min": content_rng.choice(SALARIES),
        "salary_max": content_rng.choice(SALARIES),
        "description": content_rng.choice(DESCRIPTIONS),
        "created": rng.choice(CREATED_VALUES),
        "category": rng.choice(CATEGORIES),
        "redirect_url": rng.choice([None, "https://jobs.example.test/1"]),
    }


def captures(rng: random.Random, count: int, run_times: list) -> list[dict]:
    rows = [
        {**_generate_posting(rng), "loaded_at": rng.choice(run_times)}
        for _ in range(count)
    ]
    return rows + rng.sample(rows, count // 5)


def _generate_versions(rng: random.Random) -> list[dict]:
    created_times = [None, datetime(1970, 1, 1), datetime(2030, 1, 1), *RUN_TIMES]
    versions = {}
    for i in range(160):
        valid_from = rng.choice(SNAPSHOT_TIMES)
        version = _generate_posting(rng) | {
            "dbt_scd_id": f"v{i}",
            "created": rng.choice(created_times),
            "loaded_at": rng.choice([None, valid_from]),
            "dbt_updated_at": valid_from,
            "dbt_valid_from": valid_from,
            "dbt_valid_to": rng.choice([None] * 6 + SNAPSHOT_TIMES),
        }
        versions[version["posting_id"], valid_from] = version
    return list(versions.values())


def _generate_document(rng: random.Random) -> dict:
    row = _generate_posting(rng)
    document = {
        name: row[name]
        for name in row
        if name not in ("posting_id", "company", "location", "category")
    }
    document["id"] = rng.choice([row["posting_id"], f"new{rng.randrange(15)}"])
    for name, field in [
        ("company", "display_name"),
        ("location", "display_name"),
        ("category", "label"),
    ]:
        document[name] = rng.choice([None, {}, {field: row[name]}, {field: row[name]}])
    return document


def _generate_body(rng: random.Random) -> str | None:
    def generate_result():
        document = _generate_document(rng)
        field_overrides = [
            {},
            {},
            {"id": 7},
            {"salary_min": "55000"},
            {"salary_max": True},
            {"company": "Acme"},
            {"ID": [1]},
        ]
        sampled_fields = {
            name: value
            for name, value in (document | rng.choice(field_overrides)).items()
            if rng.random() < 0.95
        }
        return (
            sampled_fields if rng.random() < 0.95 else rng.choice([None, 5, "text", []])
        )

    results = [generate_result() for _ in range(rng.randrange(5))]
    page = {
        "results": rng.choice([results] * 8 + [None, {"id": "x"}]),
        "pagecount": rng.choice([4] * 8 + [2, 3, None, "3", 2.5]),
    }
    body = json.dumps(page, ensure_ascii=rng.random() < 0.5)
    malformed_bodies = [
        None,
        "",
        "<html>",
        "[]",
        "null",
        body[:-1],
        f"{body} x",
        body + body,
        f"[{body}]",
        "{'a': 1}",
    ]
    return (
        rng.choice(malformed_bodies)
        if rng.random() < 0.12
        else rng.choice([body, f" {body}\n"])
    )


def _pages(rng: random.Random) -> list[dict]:
    pages = [
        {
            "loaded_at": run_time,
            "term": term,
            "page": page,
            "status": rng.choice(["ok"] * 15 + ["timeout", "http_error"]),
            "body": _generate_body(rng),
        }
        for run_time in (
            datetime(2026, 10, 23),
            datetime(2026, 10, 25),
            datetime(2026, 10, 25, 0, 5),
        )
        for term in ("", "data", "Data", "care", "sql", "ops", "web")
        for page in range(6)
        if rng.random() < 0.92
    ]
    failed_page = {
        "loaded_at": datetime(2026, 10, 22),
        "term": "lost",
        "page": 1,
        "status": "timeout",
    }
    return [*pages, *rng.sample(pages, 10), failed_page]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    as_of_times = [
        None,
        *SNAPSHOT_TIMES,
        *[ts - timedelta(microseconds=1) for ts in SNAPSHOT_TIMES],
        RUN_TIMES[-1],
    ]
    staging_rows = captures(
        rng, 60, [RUN_TIMES[-1], datetime(2026, 10, 18), RUN_TIMES[1]]
    )
    staging_rows += [
        row | {"posting_id": f"new{i % 4}"} for i, row in enumerate(staging_rows[:10])
    ]
    return {
        dataset.RAW_POSTINGS: captures(rng, 200, [None, *RUN_TIMES]),
        dataset.STAGING_POSTINGS: staging_rows,
        dataset.SNAPSHOT_POSTINGS: _generate_versions(rng),
        dataset.PAGES: _pages(rng),
        dataset.DOCUMENTS: [_generate_document(rng) for _ in range(30)],
        dataset.LOOKUPS: [
            {
                "lookup_id": lookup_id,
                "posting_id": rng.choice([*IDS, "unknown"]),
                "as_of": rng.choice(as_of_times),
            }
            for lookup_id in range(200)
        ],
    }
