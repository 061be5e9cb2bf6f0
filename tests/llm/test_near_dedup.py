import random
from collections import defaultdict
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa

from jobledger.llm import near_dedup, queries
from jobledger.llm.minmax_hash import Similarity
from jobledger.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample,
)
from tests.support import get_sample_dir

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force(docs, shingle_size):
    shingles = {id_: get_shingles(text, shingle_size) for id_, text in docs}
    component_ids = {id_: id_ for id_ in shingles}
    members = defaultdict(set)
    for left_id, right_id in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[left_id]), len(shingles[right_id])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and component_ids[left_id] != component_ids[right_id]
        ):
            overlap = len(shingles[left_id] & shingles[right_id])
            if 100 * overlap >= 80 * (min_size + max_size - overlap):
                root_id, merged_id = sorted(
                    (component_ids[left_id], component_ids[right_id])
                )
                for id_ in members[merged_id] | {merged_id}:
                    component_ids[id_] = root_id
                    members[root_id].add(id_)
    return sort_rows(
        (id_, len(shingles[id_]), component_ids[id_], component_ids[id_] == id_)
        for id_ in shingles
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    words = [f"w{i}" for i in range(1200)]
    similarity = Similarity(shingle_words=1, miss_rate=1e-60)
    texts = pa.array([" ".join(words[:900]), " ".join(words[300:])])
    signatures = similarity.signatures(*similarity.shingles(texts))
    for matches in np.split(signatures[:, 0] == signatures[:, 1], 2):
        assert abs(matches.mean() - 0.5) < 0.05
    assert (1 - 0.8 ** Similarity().band_rows) ** Similarity().bands < 1e-6


def test_clusters_chains_and_shared_passages_match_brute_force_with_small_blocks(spark):
    rng = random.Random(5)
    template = generate_text(1, 200)
    passage = generate_text(2, 150)
    texts = [apply_random_edits(template, rng.randrange(9), rng) for _ in range(120)]
    texts += [
        f"{passage} {generate_text(100 + n, rng.randrange(8, 70))}" for n in range(80)
    ]
    texts.append(generate_text(3, 200))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    texts += [texts[0]] * 30 + [generate_text(300 + n, 30) for n in range(30)]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, docs), block_shingles=4000, crowded_bucket=8
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == brute_force(docs, 5)


def test_shared_passage_alone_produces_no_cross_block_candidates(spark):
    docs = [
        (n, f"{generate_text(2, 150)} {generate_text(100 + n, 50)}") for n in range(300)
    ]
    spy = mock.Mock(wraps=near_dedup._link_across_blocks)
    with mock.patch.object(near_dedup, "_link_across_blocks", spy):
        result_df = find_near_duplicates(
            documents(spark, docs), block_shingles=4000, crowded_bucket=2
        )
    assert spy.call_args.args[0].isEmpty() and result_df.filter("kept").count() == 300


def test_deduplicates_edge_case_rows_and_pairs_at_exact_threshold(spark):
    eight_words = "a b c d e f g h"
    rows = [
        *make_edge_case_rows(),
        (20, eight_words),
        (21, f"{eight_words.upper()}\ti"),
        (22, "p q r s t u v"),
    ]
    rows += [(23, "p q r s t u v w"), (24, "X"), (None, "x "), (25, None)]
    docs_df = documents(spark, rows)
    actual = collect_sorted_rows(find_near_duplicates(docs_df), *COLUMNS)
    assert [row[:2] for row in actual] == [
        row[:2]
        for row in sort_rows((id_, len(get_shingles(text, 5))) for id_, text in rows)
    ]
    assert [row for row in actual if not row[3]] == [
        (21, 5, 20, False),
        (24, 1, 3, False),
        (None, 1, 3, False),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    dropped_rows = {rows[-3], rows[-2], rows[-6]}
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        set(rows) - dropped_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force_on_sample_data(spark):
    expected = brute_force(sample("documents", "doc_id", "text", scale="sf0.01"), 4)
    assert not all(row[3] for row in expected)
    assert (
        collect_sorted_rows(queries.near_duplicates(spark, get_sample_dir("sf0.01")))
        == expected
    )
