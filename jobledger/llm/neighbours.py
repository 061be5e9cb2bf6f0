"""Approximate nearest neighbour search using multiple shifted Hilbert curves.

Every vector gets a key on each curve, and range partitioning turns the keys into exact positions. A
query scans the positions within a search radius of its own on every curve. These windows are merged
before any vector is read, so no distance is computed twice, and the candidates are then reranked by
exact distance. Windows are sized in rows, so dense regions cause no task skew.

The gap between neighbours on a curve depends on the data's intrinsic dimension, so the radius is
estimated from the data: it is the smallest that achieves `recall` on a sample of the queries.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.llm.corpus import map_batches, split_batches_by_key
from jobledger.llm.hilbert import HilbertCurve
from jobledger.llm.words import sizes_to_offsets, concat_ranges
from jobledger.operators.unions import union_by_name
from jobledger.scratch import materialize

CURVES = 64
RECALL = 0.97

# Sample sizes for fitting the curve grids and for calibrating the radius against an exact search.
FIT_VECTORS = 10_000
TRIAL_QUERIES = 200

# Maximum numbers of indexed rows and queries that a task compares at a time.
HOME_ROWS = 8192
QUERY_ROWS = 256

_MATCH_SCHEMA = "asker long, point long, score double"
_ROW_BITS = 33


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = RECALL,
    curves: int = CURVES,
    fit_vectors: int = FIT_VECTORS,
    trial_queries: int = TRIAL_QUERIES,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's `k` approximate neighbours.

    `embeddings` has `vec_id` and `embedding` columns, and `is_query` selects the query rows. A query
    never matches itself. The score is the Euclidean distance in double precision, with ties broken
    by the smaller id. A query with `k` or fewer candidates returns all of them.

    A row is ignored if its id or vector is null, or if the vector is empty, all zeros, or has a null
    or non-finite component. Distances are only defined between vectors of the same dimension, so
    each dimension is searched separately. Rows with the same id are deduplicated to the smallest
    vector. The result is empty if there are no queries.
    """
    vectors = materialize(_prepare_embeddings(embeddings, is_query), "vectors")
    dimension = F.array_size("vector")
    # Deduplicate identical vectors into one point. Only its k + 1 smallest ids can be in any top k.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = (
        vectors.withColumn("nth", duplicate_rank)
        .filter(F.col("nth") <= k + 1)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("point"), F.collect_list("vec_id").alias("ids"))
    )
    points = materialize(points, "points")
    queries = vectors.filter("is_query").join(points, "vector")
    queries = materialize(
        queries.selectExpr("vec_id AS query_id", "point AS asker"), "queries"
    )
    query_points = points.join(
        queries, F.col("point") == F.col("asker"), "left_semi"
    ).drop("ids")

    matches = embeddings.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    for (query_dim,) in (
        vectors.filter("is_query").select(dimension).distinct().toLocalIterator()
    ):
        index_df = points.filter(dimension == query_dim)
        query_df = query_points.filter(dimension == query_dim)
        fit_sample, query_sample = _to_matrix(
            _sample(index_df, fit_vectors)["vector"]
        ), _sample(query_df, trial_queries)
        positions, num_points = _compute_curve_positions(
            index_df, [HilbertCurve.fit(fit_sample, seed) for seed in range(curves)]
        )
        radius = _estimate_search_radius(
            index_df, positions, query_sample, k + 1, recall
        )
        candidates = _merge_candidate_windows(
            query_df, positions, num_points, radius, k + 1
        )
        matches = matches.union(
            _rerank(index_df, query_df, positions, candidates, k + 1)
        )

    neighbours = matches.join(points, "point").select(
        "asker", "score", F.explode("ids").alias("vec_id")
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        queries.join(neighbours, "asker")
        .filter("query_id != vec_id")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _prepare_embeddings(embeddings: DataFrame, is_query: Column) -> DataFrame:
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    valid_rows = embeddings.select(
        F.col("vec_id").cast("long"), vector.alias("vector"), is_query.alias("is_query")
    ).filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda value: F.abs(value) < float("inf"))
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_rows.groupBy("vec_id").agg(
        F.min("vector").alias("vector"), F.bool_or("is_query").alias("is_query")
    )


def _sample(points: DataFrame, rows: int) -> pa.Table:
    return (
        points.select("point", "vector")
        .orderBy(F.xxhash64("point"))
        .limit(rows)
        .toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _compute_curve_positions(
    points: DataFrame, curves: list[HilbertCurve]
) -> tuple[DataFrame, int]:
    """Return the zero-based `position` of each `point` on each `curve`, and the point count."""
    spark = points.sparkSession

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            vectors = _to_matrix(batch["vector"])
            for curve_id, curve in enumerate(curves):
                yield [
                    batch["point"],
                    np.full(len(batch), curve_id),
                    curve.keys(vectors),
                ]

    sort_columns = ["curve", "key", "point"]
    keyed = map_batches(
        points.drop("ids"), compute_keys, "point long, curve long, key long"
    )
    # A generated id has the partition id in its upper bits and the row index in its lower bits.
    numbered = (
        keyed.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("point", "curve", F.monotonically_increasing_id().alias("number"))
    )
    partition_id = F.shiftright("number", _ROW_BITS)
    numbered = materialize(numbered, "curve-order").withColumn("part", partition_id)
    partition_sizes = numbered.groupBy("part").count().toArrow().sort_by("part")
    offsets = sizes_to_offsets(partition_sizes["count"].to_numpy())
    num_points = int(offsets[-1]) // len(curves)
    offsets_df = spark.createDataFrame(
        pa.table({"part": partition_sizes["part"], "before": offsets[:-1]})
    )
    global_index = F.col("before") + F.col("number").bitwiseAND((1 << _ROW_BITS) - 1)
    position = (global_index - F.col("curve") * num_points).alias("position")
    return (
        numbered.join(F.broadcast(offsets_df), "part").select(
            "point", "curve", position
        ),
        num_points,
    )


def _estimate_search_radius(
    points: DataFrame,
    positions: DataFrame,
    query_sample: pa.Table,
    k: int,
    recall: float,
) -> int:
    """Return the radius covering `recall` of the sample's true neighbours on their best curves."""
    broadcast_queries = points.sparkSession.sparkContext.broadcast(
        (query_sample["point"].to_numpy(), _to_matrix(query_sample["vector"]))
    )

    def find_exact_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            batch_points = batch["point"].to_numpy(), _to_matrix(batch["vector"])
            yield from _find_k_nearest(*broadcast_queries.value, *batch_points, k)

    ground_truth = _keep_top_k(
        map_batches(points.drop("ids"), find_exact_neighbours, _MATCH_SCHEMA), k
    ).filter("asker != point")
    query_positions = positions.selectExpr("point AS asker", "curve", "position AS own")
    pairs = positions.join(F.broadcast(ground_truth), "point")
    gaps = query_positions.join(F.broadcast(pairs), ["asker", "curve"]).groupBy(
        "asker", "point"
    )
    gaps = gaps.agg(
        F.min(F.abs(F.col("position") - F.col("own"))).alias("gap")
    ).toArrow()["gap"]
    return (
        int(np.quantile(gaps.to_numpy(), recall, method="higher")) if len(gaps) else 0
    )


def _merge_candidate_windows(
    askers: DataFrame, positions: DataFrame, size: int, search_radius: int, k: int
) -> DataFrame:
    """Return the distinct candidates within the radius on any curve, per query `point` and `home`.

    A candidate is addressed by its position on the first curve: `home` is a block of `HOME_ROWS`
    consecutive positions, and `seats` lists offsets within that block. The first curve's window is
    always wide enough to yield `k` points by itself.
    """
    radius = F.when(F.col("curve") == 0, max(search_radius, k)).otherwise(search_radius)
    block_size = min(max(8 * search_radius, 256), HOME_ROWS)

    def get_block_id(position: Column) -> Column:
        clamped = F.least(F.greatest(position, F.lit(0)), F.lit(size - 1))
        return F.col("curve") * (size // block_size + 1) + F.floor(clamped / block_size)

    def collect_candidates(index_block: pa.Table, query_batch: pa.RecordBatch) -> list:
        order = np.argsort(block_positions := index_block["position"].to_numpy())
        offsets = query_batch["position"].to_numpy() - block_positions.min()
        radii = query_batch["reach"].to_numpy()
        starts, stops = (
            np.clip(offsets + delta, 0, len(index_block))
            for delta in (-radii, radii + 1)
        )
        candidate_positions = index_block["number"].to_numpy()[order][
            concat_ranges(starts, stops - starts)
        ]
        query_indices = np.repeat(np.arange(len(query_batch)), stops - starts)
        candidate_positions = candidate_positions[
            np.lexsort((candidate_positions, query_indices))
        ]
        block_ids = candidate_positions // HOME_ROWS
        group_starts = np.flatnonzero(
            np.diff(query_indices, prepend=-1) | np.diff(block_ids, prepend=-1)
        )
        offset_lists = pa.LargeListArray.from_arrays(
            np.append(group_starts, len(candidate_positions)),
            candidate_positions % HOME_ROWS,
        )
        return [
            query_batch["number"].take(query_indices[group_starts]),
            block_ids[group_starts],
            offset_lists,
        ]

    pos = F.col("position")
    window_blocks = F.explode(
        F.sequence(get_block_id(pos - radius), get_block_id(pos + radius))
    ).alias("block")
    joined = positions.join(_first_curve_positions(positions), "point")
    index_df = joined.select(
        get_block_id(pos).alias("block"), pos, F.col("seat").alias("number")
    )
    query_df = positions.join(askers, "point", "left_semi")
    query_df = query_df.select(
        window_blocks, pos, F.col("point").alias("number"), radius.alias("reach")
    )
    windows = _cogroup_by_block(
        index_df,
        query_df,
        collect_candidates,
        "point long, home long, seats array<short>",
    )
    merged = F.array_distinct(F.flatten(F.collect_list("seats")))
    return windows.groupBy("point", "home").agg(merged.alias("seats"))


def _rerank(
    points: DataFrame,
    askers: DataFrame,
    positions: DataFrame,
    candidates: DataFrame,
    k: int,
) -> DataFrame:
    """Return each query's `k` nearest candidates by exact distance.

    Each indexed vector is shuffled to a single block, and each distance is computed once.
    """

    def score_candidates(index_block: pa.Table, query_batch: pa.RecordBatch) -> list:
        order = np.argsort(index_block["seat"].to_numpy())
        ids = index_block["point"].to_numpy()[order]
        vectors = _to_matrix(index_block["vector"])[order]
        neighbour_ids, scores = [], []
        for query, offsets in zip(
            _to_matrix(query_batch["vector"]), query_batch["seats"], strict=True
        ):
            candidate_indices = offsets.values.to_numpy()
            distances = np.sqrt(
                np.square(vectors[candidate_indices] - query).sum(axis=1)
            )
            top_k = np.lexsort((ids[candidate_indices], distances))[:k]
            neighbour_ids.append(ids[candidate_indices[top_k]])
            scores.append(distances[top_k])
        query_ids = np.repeat(
            query_batch["point"].to_numpy(), list(map(len, neighbour_ids))
        )
        return [query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)]

    index_df = points.drop("ids").join(_first_curve_positions(positions), "point")
    index_df = index_df.withColumn("block", F.floor(F.col("seat") / HOME_ROWS))
    query_df = candidates.join(askers, "point").withColumnRenamed("home", "block")
    return _keep_top_k(
        _cogroup_by_block(index_df, query_df, score_candidates, _MATCH_SCHEMA), k
    )


def _first_curve_positions(positions: DataFrame) -> DataFrame:
    return positions.filter("curve = 0").selectExpr("point", "position AS seat")


def _cogroup_by_block(
    index_df: DataFrame, query_df: DataFrame, block_fn: Callable, fields: str
) -> DataFrame:
    """For each `block`, apply `block_fn` to its bounded set of index rows and each query batch."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for sort_key, keyed_batches in groupby(
            split_batches_by_key(batches, "turn"), itemgetter(0)
        ):
            if sort_key % 2 == 0:
                index_block = pa.Table.from_batches(batch for _, batch in keyed_batches)
                continue
            for _, batch in keyed_batches:
                starts = range(0, len(batch), QUERY_ROWS)
                yield from (
                    block_fn(index_block, batch[start : start + QUERY_ROWS])
                    for start in starts
                )

    sort_key = 2 * F.col("block")
    combined = union_by_name(
        [
            index_df.withColumn("turn", sort_key),
            query_df.withColumn("turn", sort_key + 1),
        ]
    )
    return map_batches(
        combined.repartition("block").sortWithinPartitions("turn"),
        process_partition,
        fields,
    )


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("asker").orderBy("score", "point"))
    return matches.withColumn("nth", rank).filter(F.col("nth") <= k).drop("nth")


def _find_k_nearest(
    askers: np.ndarray,
    query_vectors: np.ndarray,
    points: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[list]:
    """Yield each query's `k` nearest points.

    A matrix product ranks the points up to rounding error. Distances are then computed directly for
    all points within that tolerance of the k-th, so that scores and ties do not depend on the block.
    """
    centroid = vectors.mean(axis=0)
    centred = vectors - centroid
    kth = min(k, len(points)) - 1
    squared_norms = np.einsum("ij,ij->i", centred, centred)
    for start in range(0, len(askers), QUERY_ROWS):
        queries = query_vectors[start : start + QUERY_ROWS]
        centred_queries = queries - centroid
        approx_scores = squared_norms - 2 * centred_queries @ centred.T
        tolerance = 1e-12 * (
            squared_norms.max()
            + np.einsum("ij,ij->i", centred_queries, centred_queries)
        )
        exceeds_cutoff = (
            approx_scores
            > (np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance)[:, None]
        )
        neighbour_ids, scores = [], []
        for query, candidate_indices in zip(
            queries, map(np.flatnonzero, ~exceeds_cutoff), strict=True
        ):
            distances = np.sqrt(
                np.square(vectors[candidate_indices] - query).sum(axis=1)
            )
            top_k = np.lexsort((points[candidate_indices], distances))[:k]
            neighbour_ids.append(points[candidate_indices[top_k]])
            scores.append(distances[top_k])
        query_ids = np.repeat(askers[start : start + QUERY_ROWS], kth + 1)
        yield [query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)]
