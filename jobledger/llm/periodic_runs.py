"""Detect and collapse consecutively repeated word sequences (tandem repeats).

A *run* is a maximal repetition: a span of words whose minimal period cannot be extended in either
direction. Under one of two opposite lexicographic orders, each repeat contains a position whose
longest Lyndon word is exactly one period long (Bannai et al., "The 'runs' theorem", 2017), so two
candidates per word are enough to find all runs. Each candidate is extended forward using the
text's suffix tree, and backward using the suffix tree of the reversed text.

Texts are processed independently, so the corpus is scanned once with no shuffle. Each task holds
one batch of texts in memory at a time, using a few hundred bytes per word.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from jobledger.llm.corpus import select_texts, with_fields
from jobledger.llm.suffix_trees import END, SuffixForest
from jobledger.llm.words import (
    WHITE_SPACE_TABLE,
    EncodedWords,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)

MIN_WORDS = 6
MIN_REPEATS = 4

_OUTPUT_FIELDS = (
    "n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "n_dropped long, collapsed string"
)


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, least_rounds: int = MIN_REPEATS
) -> DataFrame:
    """Find the runs in each text that span at least `min_words` words and `least_rounds` periods.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Returns one row per
    input row, with `doc_id`, `n_words` and

    - `runs`: each run's `start`, `length` and `period` in words, sorted by start, then period;
    - `n_dropped`: the number of words covered by any run beyond its first period;
    - `collapsed`: the remaining words, joined by single spaces.

    Runs may overlap or be nested. A null or blank text has no words or runs, and collapses to an
    empty string. Texts are searched in full, with no limit on text or period length. Rows are
    processed independently, including those with null or duplicate ids; other columns are ignored.
    """
    if least_rounds < 2:
        raise ValueError("a run holds its period at least twice")

    def find_and_collapse_runs(texts: pa.Array) -> list:
        words = EncodedWords.split(texts, WHITE_SPACE_TABLE)
        starts, lengths, periods = find_word_runs(words, min_words, least_rounds)
        local_starts = starts - words.bounds[words.owners[starts]]
        runs = pa.StructArray.from_arrays(
            [local_starts, lengths, periods], ["start", "length", "period"]
        )
        keep_mask = ~_coverage_mask(
            starts + periods, starts + lengths, len(words.codes)
        )
        retained_counts = segment_sums(keep_mask, words.bounds)
        retained_words = pa.LargeListArray.from_arrays(
            sizes_to_offsets(retained_counts),
            words.distinct.take(words.codes[keep_mask]),
        )
        return [
            words.counts,
            pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), runs),
            words.counts - retained_counts,
            pc.binary_join(retained_words, pa.scalar(" ", words.distinct.type)),
        ]

    return with_fields(select_texts(docs), find_and_collapse_runs, _OUTPUT_FIELDS).drop(
        "row_key", "text"
    )


def find_word_runs(
    words: EncodedWords, min_words: int, least_rounds: int
) -> tuple[np.ndarray, ...]:
    """Return run starts (as offsets into `words`), lengths and periods, in sorted order."""
    symbols = np.insert(words.codes.astype(np.int64) + END + 1, words.bounds[1:], END)
    bounds = words.bounds + np.arange(len(words.bounds))
    forest = SuffixForest(symbols, bounds)
    roots, root_ends = _find_lyndon_words(forest.order, symbols == END)
    periods, right_ext = root_ends - roots, forest.common_extensions(roots, root_ends)
    min_lengths = np.maximum(min_words, least_rounds * periods)

    # Prune short candidates: a run extends less than one period to the left of its first root.
    candidates = np.flatnonzero(2 * periods + right_ext > min_lengths)
    roots, periods, right_ext, min_lengths = (
        arr[candidates] for arr in (roots, periods, right_ext, min_lengths)
    )
    left_ext = _common_suffix_lengths(symbols, bounds, roots, roots + periods)
    starts = roots - left_ext - (np.searchsorted(bounds, roots, "right") - 1)
    runs = np.stack([starts, periods, left_ext + periods + right_ext])
    starts, periods, lengths = np.unique(
        runs[:, (left_ext < periods) & (runs[2] >= min_lengths)], axis=1
    )
    return starts, lengths, periods


def _find_lyndon_words(
    suffix_ranks: np.ndarray, is_end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the longest Lyndon word at each position, under both orders.

    The word ends where the next smaller suffix begins. Under the reversed order the end-of-text
    sentinel is the largest symbol, so a position may have no smaller suffix after it. Such
    positions are not roots and are excluded.
    """
    positions = np.flatnonzero(~is_end)
    smaller, greater = (
        next_smaller(np.where(is_end, -1, ranks), positions)
        for ranks in (suffix_ranks, suffix_ranks.max() - suffix_ranks)
    )
    has_greater = ~is_end[greater]
    return np.append(positions, positions[has_greater]), np.append(
        smaller, greater[has_greater]
    )


def next_smaller(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each of `positions`, return the index of the next smaller value, which must exist."""

    def find_first_below(
        values: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        pending = np.flatnonzero(values[starts] >= limits)
        if len(pending):
            pair_minima = np.minimum(
                values[::2], np.append(values[1:], values[-1])[::2]
            )
            left = 2 * find_first_below(
                pair_minima, (starts[pending] + 1) // 2, limits[pending]
            )
            starts[pending] = left + (values[left] >= limits[pending])
        return starts

    return find_first_below(values, positions + 1, values[positions])


def _common_suffix_lengths(
    symbols: np.ndarray,
    bounds: np.ndarray,
    positions: np.ndarray,
    other_positions: np.ndarray,
) -> np.ndarray:
    """Count matching symbols before each pair of positions. Only the queried texts are reversed."""
    if not len(positions):
        return positions
    text_indices, inverse = np.unique(
        np.searchsorted(bounds, positions, "right") - 1, return_inverse=True
    )
    sizes = np.diff(bounds)[text_indices]
    reversed_symbols = symbols[concat_ranges(bounds[text_indices], sizes)]
    local_bounds = sizes_to_offsets(sizes)
    for start, stop in pairwise(local_bounds.tolist()):
        reversed_symbols[start : stop - 1] = reversed_symbols[start : stop - 1][::-1]
    pivots = (local_bounds[:-1] + bounds[text_indices + 1] - 1)[inverse]
    return SuffixForest(reversed_symbols, local_bounds).common_extensions(
        pivots - positions, pivots - other_positions
    )


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any `[start, stop)` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
