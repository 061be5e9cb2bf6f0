"""Test exact search against brute-force scoring of all pairs with Python integers."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobledger.llm.exact_search import find_pairs_reaching_threshold, top_inner_products
from tests.llm.support import sort_rows, collect_sorted_rows, sample

QUERY_FILTER = "vec_id % 5 = 0"


def make_embeddings_df(spark, rows, element_type=pa.float64()):
    """Build an embeddings DataFrame with extra columns named like those the search creates."""
    ids, vectors = zip(*rows, strict=True) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
    }
    conflicting_names = ("asks", "tile", "cell", "score", "rank", "query_id")
    extra_columns = {
        name: pa.array([name] * len(ids), pa.string()) for name in conflicting_names
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def brute_force(rows, k=10, every=5):
    quantized_rows = [
        (id_, [math.floor(1024 * value) for value in vector])
        for id_, vector in rows
        if id_ is not None and vector is not None and None not in vector
        if all(map(math.isfinite, vector))
    ]

    def score(left, right):
        return max(
            -(2**63),
            min(2**63 - 1, sum(x * y for x, y in zip(left, right, strict=False))),
        )

    neighbors = []
    for query_id, query in (row for row in quantized_rows if row[0] % every == 0):
        ranked = sorted(
            (-score(query, vector), id_)
            for id_, vector in quantized_rows
            if id_ != query_id
        )
        neighbors += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(neighbors)


def test_matches_brute_force_on_sample_data(spark):
    rows = sample("embeddings", "vec_id", "embedding", scale="sf0.1")
    result_df = top_inner_products(
        make_embeddings_df(spark, rows, pa.float32()), F.col("vec_id") % 100 == 0
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_sorted_rows(result_df) == brute_force(rows, every=100)


def test_handles_ties_and_duplicate_vectors_across_many_cells(spark):
    vectors = np.random.default_rng(1).integers(-2, 3, (900, 6)) / 4
    vectors[::3] = 0.5
    rows = list(enumerate(vectors.tolist(), -50))
    embeddings_df = make_embeddings_df(spark, rows).repartition(9)
    result_df = top_inner_products(
        embeddings_df, F.expr(QUERY_FILTER), 7, group_values=400, shard_values=1500
    )
    assert collect_sorted_rows(result_df) == brute_force(rows, k=7)


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, -0.0004]),
        (0, [1.0, -0.0004]),
        (5, [0.0, 0.0]),
        (10, []),
        (15, [0.25, 0.5, 3.0]),
        (15, [-1.0]),
        (20, [1e30, 1e30]),
        (21, [-1e30, 1.0]),
        (22, [2.0**40 + 2.0**-10, 1.0]),
        (25, None),
        (30, [1.0, None]),
        (35, [math.nan, 1.0]),
        (40, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    for k in (3, 20):
        result_df = top_inner_products(
            make_embeddings_df(spark, rows), F.expr(QUERY_FILTER), k
        )
        assert collect_sorted_rows(result_df) == brute_force(rows, k)


def test_returns_empty_without_rows_queries_or_candidates(spark):
    for rows in ([], [(1, [1.0]), (2, [1.0])], [(5, [1.0])]):
        assert (
            collect_sorted_rows(
                top_inner_products(
                    make_embeddings_df(spark, rows), F.expr(QUERY_FILTER)
                )
            )
            == []
        )


@pytest.mark.parametrize("decay", [1.0, 0.7])
@pytest.mark.parametrize("share", [0.002, 0.3, 1.0])
def test_prunes_exactly_the_pairs_below_threshold(decay, share):
    rng = np.random.default_rng(2)
    scales = 300 * decay ** np.arange(21)[:, None]
    queries, candidates = (
        np.floor(scales * rng.normal(size=(21, size))) for size in (9, 500)
    )
    scores = (queries.T @ candidates).astype(np.int64)
    thresholds = np.quantile(scores, 1 - share, axis=1, method="lower")
    actual = sorted(
        zip(
            *find_pairs_reaching_threshold(queries, candidates, thresholds), strict=True
        )
    )
    assert actual == [
        (*index, scores[tuple(index)])
        for index in np.argwhere(scores >= thresholds[:, None])
    ]
