import math
from itertools import product
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobledger.llm import neighbours, queries
from jobledger.llm.hilbert import hilbert_keys
from jobledger.llm.neighbours import nearest_neighbours
from tests.llm.support import collect_sorted_rows, sample
from tests.support import get_sample_dir


def make_embeddings_df(spark, rows):
    table = pa.table(
        {
            "vec_id": pa.array([row[0] for row in rows], pa.int64()),
            "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float32())),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in ("vector", "score")
            },
        }
    )
    return spark.createDataFrame(table).repartition(3)


def brute_force(rows, every, k=10):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    for query_idx in np.flatnonzero(ids % every == 0):
        distances = np.sqrt(np.square(vectors - vectors[query_idx]).sum(axis=1))
        top_k = [
            idx for idx in np.lexsort((ids, distances))[: k + 1] if idx != query_idx
        ][:k]
        for rank, idx in enumerate(top_k, 1):
            yield int(ids[query_idx]), rank, int(ids[idx]), float(distances[idx])


def recall(actual, expected):
    ground_truth = {(query, id_): score for query, _, id_, score in expected}
    hits = [
        (score, ground_truth[query, id_])
        for query, _, id_, score in actual
        if (query, id_) in ground_truth
    ]
    assert len(actual) == len(ground_truth) and all(
        math.isclose(*pair) for pair in hits
    )
    return len(hits) / len(ground_truth)


def search_and_count_comparisons(spark, rows, every):
    """Return the neighbours and mean comparisons per query, asserting that no pair is compared twice."""
    with mock.patch.object(
        neighbours, "_rerank", wraps=neighbours._rerank
    ) as rerank_spy:
        result_df = nearest_neighbours(
            make_embeddings_df(spark, rows), F.col("vec_id") % every == 0
        )
    candidates = collect_sorted_rows(rerank_spy.call_args.args[3])
    pairs = [
        (point, query_block, offset)
        for point, query_block, offsets in candidates
        for offset in offsets
    ]
    assert len(pairs) == len(set(pairs))
    return collect_sorted_rows(result_df), len(pairs) * every / len(rows)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes))).T
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0) == 1).all()


def test_search_windows_stay_small_for_low_intrinsic_dimension(spark):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate((rng.normal(size=(20_000, 4)) @ rng.normal(size=(4, 32))).tolist())
    )
    actual, mean_comparisons = search_and_count_comparisons(spark, rows, 20)
    # 80% of these queries were not used to calibrate the window size.
    assert (
        recall(actual, brute_force(rows, 20)) >= 0.95
        and mean_comparisons < len(rows) / 50
    )


def test_isotropic_vectors_need_fewer_comparisons_than_full_scan(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(4000, 32)).tolist()))
    actual, mean_comparisons = search_and_count_comparisons(spark, rows, 10)
    assert (
        recall(actual, brute_force(rows, 10)) >= 0.9
        and mean_comparisons < len(rows) / 2
    )


def test_heavily_duplicated_vector_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [
        (n, [1, 1, 1] if n % 3 == 0 else rng.normal(size=3).tolist())
        for n in range(3000)
    ]
    actual = collect_sorted_rows(
        nearest_neighbours(make_embeddings_df(spark, rows), F.expr("vec_id % 300 = 0"))
    )
    assert sorted(actual) == list(brute_force(rows, 300))


def test_skips_invalid_rows_groups_by_dimension_and_breaks_ties_by_id(spark):
    valid_rows = [(0, [1, 0]), (1, [1, 1]), (2, [1, -1]), (3, [1, 0]), (10, [4, 4])]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [math.nan, 1], [math.inf, 1]]
    rows_3d = [(100, [1, 0, 0]), (101, [1, 0, 2])]
    rows = [
        *valid_rows,
        *zip(range(20, 90, 10), invalid_vectors),
        (None, [1, 0]),
        valid_rows[1],
        (2, [9, 9]),
    ]
    result_df = nearest_neighbours(
        make_embeddings_df(spark, rows + rows_3d), F.expr("vec_id % 10 = 0")
    )
    assert result_df.dtypes[1] == ("rank", "int")
    assert collect_sorted_rows(result_df) == [
        *brute_force(valid_rows, 10),
        (100, 1, 101, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert (
        collect_sorted_rows(
            nearest_neighbours(make_embeddings_df(spark, rows), F.expr("vec_id = 0"))
        )
        == []
    )


def test_query_meets_recall_target_on_sample_data(spark):
    rows = sample("embeddings", "vec_id", "embedding", scale="sf0.1")
    actual = collect_sorted_rows(
        queries.embedding_neighbours(spark, get_sample_dir("sf0.1"))
    )
    assert recall(actual, brute_force(rows, 100)) >= 0.9
