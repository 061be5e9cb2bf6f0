"""Exact top-k inner product search using branch and bound over a columnar vector layout.

Based on de Vries et al., "Efficient k-NN search on vertically decomposed data" (2002). Vectors are
packed into dimension-major *tiles*, and scores are accumulated one block of dimensions at a time.
A pair's remaining score is bounded by the product of its norms over the remaining dimensions, so
pairs that cannot reach the query's k-th best score are pruned and the rest are compacted.

Queries are partitioned into groups and candidates into shards, both of bounded size. A task scores
one group against one shard. Vectors are never broadcast or collected, and duplicates cause no skew.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.llm.corpus import map_batches
from jobledger.scratch import materialize

SCALE = 1024

# Approximate vector components per task: buffered for queries, streamed for candidates.
GROUP_VALUES = 4 << 20
SHARD_VALUES = 16 << 20

# Vectors per query tile and candidate tile, sized so the score matrix fits in a core's cache.
QUERY_ROWS = 64
CANDIDATE_ROWS = 1024

# Dimensions are accumulated in this many blocks. Once at most the given fraction of a tile's pairs
# remains, sparse pairwise scoring is cheaper than dense matrix multiplication.
BLOCKS = 4
SPARSE_SCORING_FRACTION = 1 / 16

_LONG = np.iinfo(np.int64)


def top_inner_products(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: float = SCALE,
    group_values: int = GROUP_VALUES,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` inner products.

    `embeddings` has `vec_id` and `embedding`, and `is_query` selects the query rows. Each component
    `x` is quantized to the integer `floor(scale * x)`, so scores are exact. All rows with another
    id are candidates, ties go to the smaller id, and a query with fewer than `k` candidates returns
    them all. `group_values` and `shard_values` affect partitioning only, never the result.

    Rows with a null id or vector, or a null or non-finite scaled component, are skipped. Shorter
    vectors are treated as zero-padded, and scores are clamped to the 64-bit range. Rows are not
    deduplicated: each duplicate is a separate candidate and a separate query. Other columns are
    ignored, and the result is empty if there are no queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = embeddings.filter(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
    ).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )

    def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for is_query_tile, tile in _build_tiles(batch, scale):
                yield [
                    [is_query_tile],
                    [tile.columns.size + len(tile.ids)],
                    [tile.packed()],
                ]

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Buffer each cell's query tiles, which sort first, then stream and score its candidates."""
        tile_rows = (row for batch in batches for row in batch.to_pylist())
        for _, cell_rows in groupby(tile_rows, itemgetter("cell")):
            top_k_by_tile = {}
            for row in cell_rows:
                tile = Tile.unpacked(row["tile"])
                if row["asks"]:
                    top_k_by_tile[row["number"]] = TopKCandidates(tile, k)
                else:
                    for top_k in top_k_by_tile.values():
                        top_k.challenge(tile)
            for tile_id, top_k in top_k_by_tile.items():
                results = top_k.results()
                yield [np.full(len(results[0]), tile_id), *results]

    tiles = map_batches(rows, pack_tiles, "asks boolean, size long, tile binary")
    tiles = materialize(
        tiles.withColumn("number", F.monotonically_increasing_id()), "tiles"
    )
    cells = _replicate_tiles_to_cells(tiles, group_values, shard_values)
    partial_top_k = map_batches(
        cells,
        search_cells,
        "number long, asker long, query_id long, vec_id long, score long",
    )
    by_score = Window.partitionBy("number", "asker").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(by_score).alias("rank")
    return partial_top_k.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _replicate_tiles_to_cells(
    tiles: DataFrame, group_values: int, shard_values: int
) -> DataFrame:
    """Replicate each tile to every (group, shard) cell that needs it, and partition by cell."""
    sizes = dict(tiles.groupBy("asks").sum("size").collect())
    n_groups = sizes.get(True, 0) // group_values + 1
    parallelism = tiles.sparkSession.sparkContext.defaultParallelism
    n_shards = max(sizes.get(False, 0) // shard_values + 1, parallelism // n_groups)
    group, shard = (
        F.pmod(F.xxhash64("number"), F.lit(count)) for count in (n_groups, n_shards)
    )
    group_cells = F.sequence(group * n_shards, group * n_shards + n_shards - 1)
    shard_cells = F.sequence(shard, F.lit(n_groups * n_shards - 1), F.lit(n_shards))
    cells = tiles.withColumn(
        "cell", F.explode(F.when(F.col("asks"), group_cells).otherwise(shard_cells))
    )
    # AQE would coalesce partitions by byte size, which underestimates their compute cost.
    n_partitions = min(
        n_groups * n_shards,
        int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partitioned = cells.repartitionById(
        n_partitions, F.pmod("cell", F.lit(n_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions("cell", F.desc("asks"))


@dataclass(frozen=True)
class Tile:
    """A batch of vectors of equal dimension. `columns` has shape (dimensions, len(ids))."""

    ids: np.ndarray
    columns: np.ndarray

    def packed(self) -> bytes:
        """Serialize the tile, storing components as int16 when they all fit."""
        fits_int16 = np.abs(self.columns).max(initial=0) <= np.iinfo(np.int16).max
        buffer = io.BytesIO()
        np.save(buffer, self.ids)
        np.save(
            buffer,
            np.ascontiguousarray(self.columns, np.int16 if fits_int16 else float),
        )
        return buffer.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> Self:
        buffer = io.BytesIO(data)
        return cls(np.load(buffer), np.load(buffer).astype(float))


def _build_tiles(batch: pa.RecordBatch, scale: float) -> Iterator[tuple[bool, Tile]]:
    """Yield `(is_query, tile)` for a batch's valid rows. Queries also appear in candidate tiles."""
    lengths = pc.list_value_length(batch["embedding"]).to_numpy()
    for length in np.unique(lengths).tolist():
        rows = batch.filter(lengths == length)
        flat = rows["embedding"].flatten().cast(pa.float64(), safe=False)
        with np.errstate(over="ignore"):
            vectors = np.floor(scale * flat.to_numpy(False)).reshape(len(rows), length)
        ids = rows["vec_id"].to_numpy()
        is_valid = np.isfinite(vectors).all(axis=1)
        is_valid_query = is_valid & rows["asks"].to_numpy(False)
        for is_query, mask, size in [
            (True, is_valid_query, QUERY_ROWS),
            (False, is_valid, CANDIDATE_ROWS),
        ]:
            indices = np.flatnonzero(mask)
            for start in range(0, len(indices), size):
                row_idx = indices[start : start + size]
                yield is_query, Tile(ids[row_idx], vectors[row_idx].T)


class TopKCandidates:
    """The running top `k` candidates for each query in a tile."""

    def __init__(self, queries: Tile, k: int):
        self._queries, self._k = queries, k
        self._askers = self._ids = self._scores = np.empty(0, np.int64)
        # Threshold for entering the top k: the score and id of each query's k-th best candidate.
        self._bar = np.full(len(queries.ids), _LONG.min)
        self._bar_id = np.full(len(queries.ids), _LONG.max)

    def challenge(self, candidates: Tile) -> None:
        """Score a candidate tile and merge it into the running top k."""
        query_idx, cand_idx, scores = find_pairs_reaching_threshold(
            self._queries.columns, candidates.columns, self._bar
        )
        ids = candidates.ids[cand_idx]
        thresholds = self._bar[query_idx]
        qualifies = (scores > thresholds) | (
            (scores == thresholds) & (ids <= self._bar_id[query_idx])
        )
        qualifies &= ids != self._queries.ids[query_idx]
        query_idx = np.append(self._askers, query_idx[qualifies])
        ids = np.append(self._ids, ids[qualifies])
        scores = np.append(self._scores, scores[qualifies])

        order = np.lexsort((ids, ~scores, query_idx))
        rank = np.arange(1, len(order) + 1) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[rank <= self._k]
        kth = order[rank == self._k]
        self._bar[query_idx[kth]], self._bar_id[query_idx[kth]] = scores[kth], ids[kth]
        self._askers, self._ids, self._scores = (
            query_idx[top_k],
            ids[top_k],
            scores[top_k],
        )

    def results(self) -> list[np.ndarray]:
        """Return parallel arrays of query index within the tile, query id, candidate id and score."""
        return [self._askers, self._queries.ids[self._askers], self._ids, self._scores]


def find_pairs_reaching_threshold(
    queries: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return query index, candidate index and exact score for pairs reaching the query's threshold.

    Both matrices have one row per dimension. Dimensions that can contribute most are summed first.
    """
    n_dims = min(len(queries), len(candidates))
    queries = queries[:n_dims]
    candidates = candidates[:n_dims]
    with np.errstate(over="ignore"):
        weights = np.abs(queries).max(axis=1) * np.abs(candidates).max(axis=1)
        if weights.sum() >= 2**53:
            return _score_all_pairs_bigint(queries, candidates)
    order = np.argsort(-weights)[: np.count_nonzero(weights)]
    queries = queries[order]
    candidates = candidates[order]
    query_norms = _suffix_norms(queries)
    cand_norms = _suffix_norms(candidates)
    edges = np.linspace(0, len(order), BLOCKS + 1).astype(int).tolist()
    blocks = map(slice, edges, edges[1:])

    # Use a dense score matrix while many pairs remain, dropping fully pruned rows and columns.
    query_idx = np.arange(queries.shape[1])
    cand_idx = np.arange(candidates.shape[1])
    scores = np.zeros((len(query_idx), len(cand_idx)))
    for block in blocks:
        scores += queries[block].take(query_idx, axis=1).T @ candidates[block].take(
            cand_idx, axis=1
        )
        bound = np.outer(
            query_norms[block.stop, query_idx], cand_norms[block.stop, cand_idx]
        )
        active = np.add(bound, scores, out=bound) >= thresholds[query_idx, None].astype(
            float
        )
        if np.count_nonzero(active) <= SPARSE_SCORING_FRACTION * active.size:
            break
        rows, columns = active.any(axis=1), active.any(axis=0)
        if not (rows.all() and columns.all()):
            query_idx = query_idx[rows]
            cand_idx = cand_idx[columns]
            scores, active = (
                matrix[rows].compress(columns, axis=1) for matrix in (scores, active)
            )

    rows, columns = np.nonzero(active)
    query_idx, cand_idx, scores = (
        query_idx[rows],
        cand_idx[columns],
        scores[rows, columns],
    )
    for block in blocks:
        scores += (
            queries[block].take(query_idx, axis=1)
            * candidates[block].take(cand_idx, axis=1)
        ).sum(axis=0)
        bound = query_norms[block.stop, query_idx] * cand_norms[block.stop, cand_idx]
        active = scores + bound >= thresholds[query_idx]
        query_idx, cand_idx, scores = (
            query_idx[active],
            cand_idx[active],
            scores[active],
        )
    return query_idx, cand_idx, scores.astype(np.int64)


def _suffix_norms(columns: np.ndarray) -> np.ndarray:
    """Return in row `d` each vector's L2 norm over dimensions `d:`, rounded up for a safe bound."""
    squared_norms = np.zeros((len(columns) + 1, columns.shape[1]))
    np.cumsum(np.square(columns[::-1]), axis=0, out=squared_norms[1:])
    return np.ceil(np.sqrt(squared_norms[::-1]) * (1 + 1e-12))


def _score_all_pairs_bigint(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Score all pairs with arbitrary-precision integers to avoid float64 rounding."""
    to_bigint = np.frompyfunc(int, 1, 1)
    scores = np.clip(
        to_bigint(queries).T @ to_bigint(candidates), int(_LONG.min), int(_LONG.max)
    )
    return *np.indices(scores.shape).reshape(2, -1), scores.ravel().astype(np.int64)
