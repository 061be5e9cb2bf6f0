import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from jobledger.llm import line_dedup, queries
from jobledger.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample,
)
from tests.support import get_sample_dir


def brute_force(docs, min_run_length=1):
    seen = set()

    def check_and_mark_seen(indexed_line):
        return indexed_line[1] in seen or bool(seen.add(indexed_line[1]))

    for id_, text in sort_rows(docs):
        lines, removed_indices = text.split("\n") if text is not None else [], set()
        nonblank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\r"))
        ]
        for is_duplicate, run in groupby(nonblank_lines, check_and_mark_seen):
            if is_duplicate and len(run := list(run)) >= min_run_length:
                removed_indices.update(range(run[0][0], run[-1][0] + 1))
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield id_, text and deduped_text, len(lines), sorted(removed_indices)


@pytest.mark.parametrize(("least_run", "window"), [(1, 4), (2, 1), (4, 3)])
def test_removes_duplicate_runs_after_first_occurrence(spark, least_run, window):
    rng = random.Random(least_run)
    lines = [*"abcdefg", " a\r", "", " "] * 30 + [f"line {i}" for i in range(900)]
    texts = [rng.choices(lines, k=rng.randrange(14)) for _ in range(150)]
    texts += [
        [rng.choice(lines), *rng.choice(texts)[1:], "end", *text] for text in texts[:40]
    ]
    docs = [(id_, "\n".join(text)) for id_, text in enumerate(texts)]
    result_df = dedup_lines(documents(spark, docs), least_run, window)
    assert collect_sorted_rows(result_df) == list(brute_force(docs, least_run))


def test_extends_sparse_fingerprint_matches_to_full_run(spark):
    run = random.Random(1).sample(range(100, 999), 40)
    rows = [(1, [1000, *run, 1001], []), (2, [1002, 1003, *run, 1004], [])]
    lines_df = spark.createDataFrame(
        rows, "row_key long, hashes array<long>, repeats array<int>"
    )
    assert lines_df.select(F.inline(line_dedup._fingerprints(8))).count() < len(run)
    actual = collect_sorted_rows(
        line_dedup._with_repeats(lines_df, 8), "row_key", "repeats"
    )
    assert actual == [(1, []), (2, list(range(2, 42)))]


def test_handles_edge_case_rows_and_document_with_many_lines(spark):
    long_text = "\n".join(f"line {i % 30_000}" for i in range(60_000))
    docs = [row for row in make_edge_case_rows() if row[0] != 3]
    docs += [(20, long_text), (None, "line 7\nline 8\nnew"), (3, "x"), (3, "y")]
    duplicate_row = docs[3]
    expected = [
        row
        for row in brute_force(set(docs))
        for _ in range(1 + (row[0] == duplicate_row[0]))
    ]
    assert collect_sorted_rows(dedup_lines(documents(spark, docs))) == sort_rows(
        expected
    )
    assert collect_sorted_rows(dedup_lines(documents(spark, []))) == []


def test_filter_drops_only_rows_emptied_by_dedup_and_preserves_schema(spark):
    long_line = generate_text(1, 51)
    unspaced_line = "日本語のテキスト" * 200
    first_text = f"a\nb\n{long_line}\n{unspaced_line}"
    texts = [
        first_text,
        "a\n\nb\n",
        f"{unspaced_line}\nown\n{long_line}\nmore\nb",
        "",
        None,
    ]
    docs_df = documents(spark, enumerate(texts)).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(0, texts[0], -1), (2, "own\nmore", 8), (3, "", -1), (4, None, -1)]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_chars") == expected


def test_query_matches_brute_force_without_python_udfs(spark):
    result_df = queries.deduplicated_lines(spark, get_sample_dir("sf0.01"))
    docs = sample("documents", "doc_id", "text", scale="sf0.01")
    assert collect_sorted_rows(result_df) == list(brute_force(docs))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
