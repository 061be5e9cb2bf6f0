"""Test periodic run detection against a brute-force search. All texts are synthetic."""

import re
from itertools import groupby, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobledger.llm.periodic_runs import find_periodic_runs, next_smaller, find_word_runs
from jobledger.llm.suffix_trees import END, RangeMinimumQuery, SuffixForest
from jobledger.llm.words import WHITE_SPACE_TABLE, EncodedWords, sizes_to_offsets
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample,
)

small_alphabet_sequences = st.lists(st.integers(1, 3), max_size=40)


def brute_force_runs(
    words: list[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Find runs by trying every period, reporting each span with its smallest period."""
    period_by_span = {}
    codes = np.unique(words, return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby((codes[:-period] == codes[period:]).tolist()):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_force_runs(words)
    dropped_indices = {
        i for start, size, period in runs for i in range(start + period, start + size)
    }
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    run_structs = [
        dict(zip(("start", "length", "period"), run, strict=True)) for run in runs
    ]
    return doc_id, len(words), run_structs, len(dropped_indices), collapsed_text


def detect_runs(texts: list[str], *limits: int) -> list[list[tuple]]:
    words = EncodedWords.split(pa.array(texts), WHITE_SPACE_TABLE)
    runs_by_doc = [[] for _ in texts]
    for start, length, period in zip(*find_word_runs(words, *limits), strict=True):
        doc_idx = words.owners[start]
        runs_by_doc[doc_idx].append((start - words.bounds[doc_idx], length, period))
    return runs_by_doc


@settings(deadline=None)
@given(st.lists(small_alphabet_sequences, min_size=1, max_size=3))
def test_suffix_order_and_common_prefix_lengths_match_brute_force(texts):
    symbols = np.array([symbol for text in texts for symbol in [*text, END]])
    offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    forest = SuffixForest(symbols, offsets)
    for start, stop in zip(offsets, offsets[1:], strict=False):
        suffixes = {pos: symbols[pos:stop].tolist() for pos in range(start, stop)}
        assert sorted(suffixes, key=forest.order.__getitem__) == sorted(
            suffixes, key=suffixes.get
        )
        left_positions, right_positions = start + np.array(
            np.triu_indices(stop - start, 1)
        )
        pairs = zip(left_positions, right_positions, strict=True)
        expected = [
            len(commonprefix([suffixes[left], suffixes[right]]))
            for left, right in pairs
        ]
        assert (
            forest.common_extensions(right_positions, left_positions).tolist()
            == expected
        )


@pytest.mark.parametrize("size", [1, 15, 16, 17, 33, 300])
def test_range_minimum_and_next_smaller_match_brute_force(size):
    values = np.append(np.random.default_rng(size).integers(0, 99, size), -1)
    starts, stops = np.triu_indices(size + 1, 1)
    expected = [
        values[start:stop].min() for start, stop in zip(starts, stops, strict=True)
    ]
    assert RangeMinimumQuery(values[:-1]).least(starts, stops).tolist() == expected
    expected = [i + np.argmax(values[i:] < values[i]) for i in range(size)]
    assert next_smaller(values, np.arange(size)).tolist() == expected


@pytest.mark.parametrize("limits", [(1, 2), (5, 3), (6, 4)])
def test_all_short_texts_over_small_vocabularies_match_brute_force(limits):
    sequence_groups = [
        *(product("ab", repeat=size) for size in range(12)),
        product("abc", repeat=7),
    ]
    texts = [list(words) for sequences in sequence_groups for words in sequences]
    expected = [brute_force_runs(words, *limits) for words in texts]
    assert detect_runs([" ".join(words) for words in texts], *limits) == expected


def test_detects_nested_runs_in_fibonacci_text():
    previous, words = ["b"], ["a"]
    while len(words) < 900:
        previous, words = words, words + previous
    (runs,) = detect_runs([" ".join(words)], 1, 2)
    assert runs == brute_force_runs(words, 1, 2) and len(runs) > 700


def test_runs_and_collapsed_texts_match_brute_force(spark):
    phrase = " ".join(["over"] * 7 + ["and", "again"])
    rows = [
        *make_edge_case_rows(long_words=4000),
        (
            20,
            f"it goes {phrase}\n{phrase}\t{phrase}  {phrase} over over until it stops",
        ),
        (21, "a b a b a b a b b b b b b A a"),
        (22, "no no no no no"),
        *[
            (100 + id_, text)
            for id_, text in sample("documents", "doc_id", "text")[:60]
        ],
    ]
    actual = collect_sorted_rows(find_periodic_runs(documents(spark, rows)))
    assert actual == sort_rows(compute_expected_row(*row) for row in rows)
    collapsed = {row[0]: row[-1] for row in actual}
    assert (
        collapsed[20] == "it goes over and again until it stops"
        and collapsed[21] == "a b A a"
    )


def test_handles_deep_suffix_trees_and_long_periods(spark):
    passage = " ".join(f"w{i}" for i in range(50_000))
    rows = [
        (1, "x " + "a " * 100_000 + "c " * 100_000),
        (2, f"{generate_text(3, 2)} {f'{passage} ' * 4}"),
    ]
    result_df = find_periodic_runs(documents(spark, rows))
    assert collect_sorted_rows(result_df.selectExpr("doc_id", "inline(runs)")) == [
        (1, 1, 100_000, 1),
        (1, 100_001, 100_000, 1),
        (2, 2, 200_000, 50_000),
    ]


def test_accepts_empty_input_and_rejects_invalid_repeat_threshold(spark):
    assert collect_sorted_rows(find_periodic_runs(documents(spark, []))) == []
    with pytest.raises(ValueError, match="twice"):
        find_periodic_runs(documents(spark, []), least_rounds=1)
