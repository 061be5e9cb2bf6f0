import hashlib
import random
import re
from collections import defaultdict
from unittest import mock

import pytest

from jobledger.llm import decontamination, queries
from jobledger.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample,
)
from tests.support import get_sample_dir

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def tokenize_words(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force(docs, items):
    ngram_index = defaultdict(set)
    for id_, words in ((id_, tokenize_words(text)) for id_, text in items):
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[words[start : start + 13]].add(id_)
    for id_, words in ((id_, tokenize_words(text)) for id_, text in docs):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield id_, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("filter_cells", [1, decontamination.MAX_FILTER_CELLS])
def test_finds_all_shared_ngrams_even_with_saturated_filter(spark, filter_cells):
    rng = random.Random(3)
    items = [(size, generate_text(size, size, 40)) for size in range(2, 40)]
    items += [
        (50, None),
        (51, "?!"),
        (None, generate_text(52, 20)),
        (53, "la " * 15),
        items[20],
        (54, "x"),
    ]
    docs = [(100, "la " * 30), (101, "la " * 12), *make_edge_case_rows(3000)]
    for id_ in range(200, 500):
        words = tokenize_words(rng.choice(items)[1])
        excerpt = words[rng.randrange(3) : len(words) - rng.randrange(3)]
        parts = [
            generate_text(id_, rng.randrange(300), 40),
            ", ".join(excerpt).upper(),
            generate_text(-id_, id_ % 3),
        ]
        docs.append((id_, " ".join(parts)))
    with mock.patch.object(decontamination, "MAX_FILTER_CELLS", filter_cells):
        report_df = find_contamination(
            documents(spark, docs), make_benchmark_df(spark, items)
        )
    assert collect_sorted_rows(report_df, *COLUMNS) == sort_rows(
        brute_force(docs, items)
    )


def test_shared_prompt_hits_scale_with_documents_not_items(spark):
    prompt = " ".join(f"p{i}" for i in range(15))
    items = [
        (n, f"{generate_text(n, n % 3)} {prompt} question {n} {generate_text(n, 9)}")
        for n in range(300)
    ]
    items += [(400 + n, f"p1 p2 p3 p4 p5 p6 p7 p8 {n}") for n in range(20)]
    docs = [
        (n, f"{generate_text(-n, 20)} {prompt} {generate_text(1000 + n, 20)}")
        for n in range(50)
    ]
    docs += [
        (60, items[7][1]),
        (61, items[8][1].partition("p9")[2]),
        (62, f"x {items[-1][1]} y"),
    ]
    with mock.patch.object(
        decontamination, "hits", wraps=decontamination.hits
    ) as hits_spy:
        report_df = find_contamination(
            documents(spark, docs), make_benchmark_df(spark, items)
        )
    assert collect_sorted_rows(report_df, *COLUMNS) == sort_rows(
        brute_force(docs, items)
    )
    assert decontamination.hits(*hits_spy.call_args.args).count() < 20 * len(docs)


def test_reports_spans_and_drops_documents_meeting_threshold(spark):
    item = " ".join(f"w{i}" for i in range(13))
    docs = [
        (1, "x " * 247 + item),
        (2, "x " * 248 + item),
        (None, f"{item} y {item} {item}"),
    ]
    docs = [*docs, (None, "clean"), (3, None), (3, None), (4, "x " * 600_000 + item)]
    docs_df = documents(spark, docs)
    benchmark_df = make_benchmark_df(spark, [(7, item)])
    spans = collect_sorted_rows(
        find_contamination(docs_df, benchmark_df).filter("contaminated"),
        "doc_id",
        "spans",
    )
    assert spans == [
        (1, [{"start": 247, "end": 260}]),
        (None, [{"start": 0, "end": 13}, {"start": 14, "end": 40}]),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        [docs[1], *docs[3:]]
    )


def test_empty_tables(spark):
    rows, empty_rows = [(1, "a b")], []
    report_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, empty_rows)
    )
    assert collect_sorted_rows(report_df, *COLUMNS) == [(1, 2, 0, [], False)]
    assert (
        collect_sorted_rows(
            find_contamination(
                documents(spark, empty_rows), make_benchmark_df(spark, rows)
            )
        )
        == []
    )


def test_query_matches_brute_force_on_sample_data(spark):
    docs = sample("documents", "doc_id", "text", scale="sf0.01")
    expected = [
        (
            *row[:3],
            len(row[3]),
            hashlib.sha256(item_ids_csv.encode()).hexdigest(),
            row[4],
        )
        for row in brute_force(
            docs, sample("benchmark", "item_id", "text", scale="sf0.01")
        )
        for item_ids_csv in [",".join(sorted(map(str, row[3])))]
    ]
    assert any(row[-1] for row in expected)
    result_df = queries.benchmark_contamination(spark, get_sample_dir("sf0.01"))
    assert collect_sorted_rows(result_df) == sort_rows(expected)
