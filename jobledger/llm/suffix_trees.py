"""Constant-time longest common extension (LCE) queries using suffix trees and Euler tours.

The longest common prefix of two suffixes is the path label of their leaves' lowest common ancestor
(LCA). The LCA is the shallowest node on the Euler tour between the two leaves, so each query
reduces to a range minimum query (Bender and Farach-Colton, "The LCA problem revisited", 2000).

One tree is built per text in a batch, following Ukkonen's "On-line construction of suffix trees"
(1995). Euler tours and queries are then vectorised across all trees in the batch.
"""

from itertools import pairwise

import numpy as np

# Sentinel that terminates every text. It occurs nowhere else and sorts before all other symbols.
END = 0

_BLOCK_BITS = 4


class SuffixForest:
    """Suffix trees for the texts `symbols[bounds[i]:bounds[i + 1]]`, each terminated by `END`.

    `order` holds each suffix's Euler tour entry time. Within a text, this order is lexicographic.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        parents, depths, starts = _build_forest_arrays(symbols, bounds)
        entry_times, exit_times = _euler_tour(
            parents, symbols[starts + depths[parents]]
        )
        tour = np.zeros(2 * len(parents), np.int32)
        tour[entry_times], tour[exit_times] = depths, depths[parents]
        self.order = entry_times[: len(symbols)]
        self._tour = RangeMinimumQuery(tour)

    def common_extensions(
        self, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions within the same text."""
        times = self.order[positions]
        other_times = self.order[other_positions]
        return self._tour.least(
            np.minimum(times, other_times), np.maximum(times, other_times)
        )


def build_suffix_tree(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Build a suffix tree with Ukkonen's algorithm.

    Returns the parents of all nodes, and the string depths and start positions of internal nodes.
    Leaf `i` is the suffix at position `i`. Internal nodes are numbered after the leaves, starting
    with the root, which is its own parent. A node's start is one occurrence of its path label.
    """
    root = len(text)
    parent = [root] * (root + 1)
    start = [*range(root), 0]
    depth = [root] * root + [0]
    root_edges: dict[int, int] = {}
    children = {root: root_edges}
    suffix_link = {root: root}
    # `suffix` is the longest suffix without a leaf yet, and `node` is the active node on its path.
    node, suffix = root, 0
    for position, symbol in enumerate(text):
        unlinked_node = None
        while suffix < position:
            length, edges = position - suffix, children[node]
            if depth[node] == length:
                if symbol in edges:
                    break
                edges[symbol], branch_node = suffix, node
            else:
                edge_symbol = text[suffix + depth[node]]
                child = edges[edge_symbol]
                if depth[child] <= length:
                    node = child
                    continue
                next_symbol = text[start[child] + length]
                if next_symbol == symbol:
                    break
                edges[edge_symbol] = parent[child] = branch_node = len(parent)
                children[branch_node] = {next_symbol: child, symbol: suffix}
                parent.append(node)
                depth.append(length)
                start.append(suffix)
            if unlinked_node:
                suffix_link[unlinked_node] = branch_node
            parent[suffix] = branch_node
            unlinked_node = branch_node if branch_node != node else None
            node, suffix = suffix_link[node], suffix + 1
        else:
            # Only the single-symbol suffix remains. Add a leaf at the root if the symbol is unseen.
            if root_edges.setdefault(symbol, position) == position:
                suffix += 1
        if unlinked_node:
            suffix_link[unlinked_node] = node
    return parent, depth[root:], start[root:]


def _build_forest_arrays(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's parent, string depth and start. Leaves are indexed by suffix position."""
    columns: tuple[list[int], ...] = [], [], [], []
    internal_counts, sizes = [], np.diff(bounds)
    for begin, end in pairwise(bounds.tolist()):
        parent, depth, start = build_suffix_tree(symbols[begin:end].tolist())
        parts = parent[: end - begin], parent[end - begin :], depth, start
        for column, values in zip(columns, parts, strict=True):
            column += values
        internal_counts.append(len(depth))
    leaf_parents, internal_parents, depths, starts = (
        np.array(column, np.int64) for column in columns
    )

    shifts = len(symbols) + np.cumsum(internal_counts) - internal_counts - sizes
    parents = [
        leaf_parents + np.repeat(shifts, sizes),
        internal_parents + np.repeat(shifts, internal_counts),
    ]
    positions = np.arange(len(symbols))
    return (
        np.concatenate(parents),
        np.concatenate([np.repeat(bounds[1:], sizes) - positions, depths]),
        np.concatenate([positions, starts + np.repeat(bounds[:-1], internal_counts)]),
    )


def _euler_tour(
    parents: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's Euler tour entry and exit times, visiting siblings in label order.

    A node is entered after its ancestors and the subtrees to their left. Subtree sizes and entry
    times are summed by pointer jumping, so even a degenerate tree takes O(log n) iterations.
    """
    n_nodes = len(parents)
    parent_ids = np.where(parents == np.arange(n_nodes), -1, parents)
    ancestors = parent_ids.copy()
    nodes = np.flatnonzero(parent_ids >= 0)
    jumps = []
    while len(nodes):
        jumps.append((nodes, ancestors[nodes]))
        ancestors[nodes] = next_ancestors = ancestors[jumps[-1][1]]
        nodes = nodes[next_ancestors >= 0]

    tour_lengths = np.full(n_nodes, 2)
    for nodes, targets in jumps:
        np.add.at(tour_lengths, targets, tour_lengths[nodes])

    sibling_order = np.argsort(parent_ids << 32 | labels)
    prefix_sums = np.cumsum(tour_lengths[sibling_order]) - tour_lengths[sibling_order]
    is_first_child = np.diff(parent_ids[sibling_order], prepend=-2) != 0
    entry_times = np.empty(n_nodes, np.int64)
    entry_times[sibling_order] = prefix_sums - np.maximum.accumulate(
        prefix_sums * is_first_child
    )
    entry_times += parent_ids >= 0
    for nodes, targets in jumps:
        entry_times[nodes] += entry_times[targets]
    return entry_times, entry_times + tour_lengths - 1


class RangeMinimumQuery:
    """Answers range minimum queries over `values` with four lookups and near-linear space."""

    def __init__(self, values: np.ndarray):
        self._short = _build_sparse_table(values, _BLOCK_BITS + 1)
        block_minima = self._short[_BLOCK_BITS, :: 1 << _BLOCK_BITS]
        self._long = _build_sparse_table(block_minima, len(block_minima).bit_length())

    def least(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each `values[start:stop]`. Ranges must be non-empty."""
        minima = _query_sparse_table(self._short, starts, stops)
        block_starts = (starts >> _BLOCK_BITS) + 1
        block_stops = stops >> _BLOCK_BITS
        wide_idx = np.flatnonzero(block_starts < block_stops)
        block_minima = _query_sparse_table(
            self._long, block_starts[wide_idx], block_stops[wide_idx]
        )
        minima[wide_idx] = np.minimum(minima[wide_idx], block_minima)
        return minima


def _build_sparse_table(values: np.ndarray, levels: int) -> np.ndarray:
    """Build a sparse table where row `k` holds minima of `2^k`-wide windows, clipped at the end."""
    table = np.tile(values, (levels, 1))
    for level in range(1, levels):
        prev_row = table[level - 1]
        half = 1 << (level - 1)
        table[level, -half:] = prev_row[-half:]
        np.minimum(prev_row[:-half], prev_row[half:], out=table[level, :-half])
    return table


def _query_sparse_table(
    table: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum over each range's widest prefix and suffix windows stored in `table`."""
    levels = np.minimum(np.frexp(stops - starts)[1].astype(np.int64), len(table)) - 1
    row_offsets = levels * table.shape[1]
    flat = table.ravel()
    return np.minimum(
        flat[row_offsets + starts], flat[row_offsets + stops - (1 << levels)]
    )
