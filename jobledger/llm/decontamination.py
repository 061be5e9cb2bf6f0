"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer et al., "Winnowing: local algorithms for document fingerprinting" (2003). In each
window of `span` consecutive words, the k-gram with the minimum hash is selected as a fingerprint.
Two texts that share `span` words therefore share a fingerprint at the same offset in that window.
Documents are joined to items on fingerprint, and each match is extended in both directions.

The corpus is scanned once and never shuffled. A size-bounded Bloom filter drops fingerprints that
are not in the benchmark during the scan; it allows false positives but no false negatives.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.llm.corpus import (
    common_prefix_length,
    packed,
    select_texts,
    sanitized_text,
    with_fields,
    left_join_with_prefilter,
    written,
)
from jobledger.llm.words import ALPHANUMERIC_TABLE, EncodedWords, ngram_hashes
from jobledger.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# The Bloom filter uses four 64-bit cells per fingerprint, capped at this many cells (32 MB).
MAX_FILTER_CELLS = 1 << 22

# Fingerprints with up to this many passages are joined on fingerprint alone. Performance only.
HOT_FINGERPRINT_THRESHOLD = 8

# Padding sentinels for positions outside a text. They differ so that padding never matches.
_DOCUMENT_EDGE, _ITEM_EDGE = 0, 1

_FINGERPRINTS_SCHEMA = (
    "n_words long, marks array<struct<"
    "fingerprint: long, position: long, before: array<long>, onward: array<long>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Report where each document shares `window` consecutive words with a benchmark item.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased.
    `benchmark` has `item_id` and `text`; items shorter than the window must match in full, and
    items with no words never match. Returns one row per input row, with `doc_id`, `row_key` and

    - `n_words` and `n_hit`: the total and matched word counts;
    - `spans`: the matched word positions as merged, end-exclusive ranges;
    - `item_ids`: the sorted, distinct matching items. Null ids match but are not listed;
    - `contaminated`: true if at least one word, and at least `threshold_percent` of words, match.

    Null and empty texts have no words and are clean. If the benchmark is empty, all rows are clean.
    """
    report, items = _find_passages(docs, benchmark, window, threshold_percent)
    report = written(
        report.withColumn("found", F.xxhash64("passages")), "contamination"
    )
    # Look up items once per distinct passage set, since documents may share one (a common prompt).
    passage_sets = report.filter("n_hit > 0").select(
        "found", F.explode("passages").alias("passage")
    )
    item_ids = (
        written(passage_sets.distinct(), "passage-sets")
        .join(items, "passage")
        .groupBy("found")
    )
    item_ids = written(
        item_ids.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")),
        "item-ids",
    )
    matched = report.filter("n_hit > 0").join(item_ids, "found")
    return matched.unionByName(
        report.filter("n_hit = 0").withColumn("item_ids", F.array())
    ).select(
        "doc_id", "row_key", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag, keeping all columns."""
    report, _ = _find_passages(docs, benchmark, window, threshold_percent)
    contaminated_keys = (
        report.filter("contaminated").select("row_key", "contaminated").distinct()
    )
    joined = left_join_with_prefilter(
        packed(docs), written(contaminated_keys, "tainted")
    )
    return joined.filter(F.isnull("contaminated")).select("row.*")


def _find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int, threshold_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the report with each row's matched `passages`, and the passage-to-item mapping."""
    items = _assign_passages(
        materialize(_item_fingerprints(benchmark, window), "item-fingerprints")
    )
    span_counts = dict(items.groupBy("span").count().collect())
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, sum(span_counts.values()))
    )

    def fingerprint_batch(texts: pa.Array) -> list:
        words = EncodedWords.split(texts, ALPHANUMERIC_TABLE)
        selected = [
            _apply_bloom_filter(*winnow(words, span), bloom_filter.value)
            for span in span_counts
        ]
        return [
            words.counts,
            _pack_fingerprints(words, selected, window, _DOCUMENT_EDGE),
        ]

    scanned = with_fields(
        select_texts(docs), fingerprint_batch, _FINGERPRINTS_SCHEMA
    ).drop("text")
    scanned = materialize(
        scanned.withColumn("row", F.monotonically_increasing_id()), "marks"
    )

    start = F.col("position") - common_prefix_length("before", "item_before")
    end = F.col("position") + common_prefix_length("onward", "item_onward")
    matches = (
        hits(scanned.select("row", F.inline("marks")), items)
        .select("row", "passage", "needed", start.alias("start"), end.alias("end"))
        .filter(F.col("end") - F.col("start") >= F.col("needed"))
        .groupBy("row")
        .agg(
            F.collect_set(F.struct("start", "end")).alias("ranges"),
            F.sort_array(F.collect_set("passage")).alias("passages"),
        )
        .withColumn("hit", _covered_positions(F.col("ranges")))
    )
    n_hit = F.coalesce(F.array_size("hit"), F.lit(0)).cast("long")
    report = scanned.join(matches, "row", "left").select(
        "doc_id",
        "row_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(_as_spans(F.col("hit")), F.array()).alias("spans"),
        "passages",
        ((n_hit > 0) & (100 * n_hit >= threshold_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )
    return report, items


def hits(marks: DataFrame, items: DataFrame) -> DataFrame:
    """Join each document fingerprint to a bounded number of candidate passages."""
    passages = items.drop("item_id", "span").distinct()
    cuts = passages.groupBy("fingerprint").agg(F.collect_set("cut").alias("cuts"))
    probes = marks.join(written(cuts, "cuts"), "fingerprint").withColumn(
        "cut", F.explode("cuts")
    )
    keyed = probes.select(
        "row", "position", "before", "onward", _passage_key("before", "onward")
    )
    return keyed.join(written(passages.drop("fingerprint", "cut"), "passages"), "key")


def _assign_passages(items: DataFrame) -> DataFrame:
    """Hash each fingerprint's context into a `passage` id, shared by identical items.

    Hot fingerprints have many distinct contexts (e.g. after a common prompt), so each context is
    split into single windows, identified by `cut`. Their join key includes every word in the
    window, so a document fingerprint matches at most one passage per cut.
    """
    context_hash = F.xxhash64("needed", "item_before", "item_onward")
    context_counts = items.groupBy("fingerprint").agg(
        F.count_distinct(context_hash).alias("ways")
    )
    min_words = F.col("needed").cast("int")
    is_hot = F.col("ways") > HOT_FINGERPRINT_THRESHOLD

    def make_cut(back: Column, onward: Column) -> Column:
        return F.struct(back.alias("back"), onward.alias("onward"))

    windows = F.transform(
        F.sequence(F.lit(0), min_words - 1),
        lambda back: make_cut(back, min_words - back),
    )
    cuts = F.when(is_hot, windows).otherwise(F.array(make_cut(F.lit(0), F.lit(0))))
    context_columns = {
        name: F.when(is_hot, F.slice(name, 1, F.col(size))).otherwise(F.col(name))
        for name, size in [("item_before", "cut.back"), ("item_onward", "cut.onward")]
    }
    has_padding = F.array_contains(F.concat("item_before", "item_onward"), _ITEM_EDGE)
    passages = (
        items.join(materialize(context_counts, "fingerprint-ways"), "fingerprint")
        .withColumn("cut", F.explode(cuts))
        .withColumns(context_columns)
        .filter(~is_hot | ~has_padding)
        .select(
            *items.columns,
            "cut",
            _passage_key("item_before", "item_onward"),
            context_hash.alias("passage"),
        )
    )
    return materialize(passages, "item-passages")


def _passage_key(before: str, onward: str) -> Column:
    context_slices = F.slice(before, 1, F.col("cut.back")), F.slice(
        onward, 1, F.col("cut.onward")
    )
    return F.xxhash64("fingerprint", "cut", *context_slices).alias("key")


def winnow(words: EncodedWords, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the minimum-hash k-gram in each `span`-word window of a text.

    All ties are kept, so the selection does not depend on words outside the window.
    """
    ngram_size = (span + 1) // 2
    width = span - ngram_size + 1
    if len(words.codes) < span:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = ngram_hashes(words.hashes, ngram_size) | np.uint64(1)
    minima = _sliding_reduce(np.minimum, hashes, width)
    minima[words.owners[: len(minima)] != words.owners[span - 1 :]] = 0
    # A hash is >= the minimum of every window containing it, so only check the largest minimum.
    positions = np.flatnonzero(
        hashes == _sliding_reduce(np.maximum, np.pad(minima, width - 1), width)
    )
    return positions, hashes[positions] + np.uint64(span << 1)


def _sliding_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """Fingerprint items. Those shorter than `window` use the largest power-of-two span that fits."""
    spans = np.array(
        sorted({window, *(2**power for power in range(window.bit_length()))})
    )

    def fingerprint_batch(texts: pa.Array) -> list:
        words = EncodedWords.split(texts, ALPHANUMERIC_TABLE)
        item_spans = spans[np.searchsorted(spans, words.counts, "right") - 1]
        selected = []
        for span in np.unique(item_spans).tolist():
            positions, hashes = winnow(words, span)
            uses_span = item_spans[words.owners[positions]] == span
            selected.append((positions[uses_span], hashes[uses_span]))
        return [
            words.counts,
            _pack_fingerprints(words, selected, window, _ITEM_EDGE),
            item_spans,
        ]

    items = benchmark.select("item_id", sanitized_text().alias("text"))
    min_words = F.least("n_words", F.lit(window)).alias("needed")
    return (
        with_fields(items, fingerprint_batch, f"{_FINGERPRINTS_SCHEMA}, span long")
        .select("item_id", "span", min_words, F.inline("marks"))
        .drop("position")
        .withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
        .distinct()
    )


def _pack_fingerprints(
    words: EncodedWords, selected: Sequence[tuple], window: int, edge: int
) -> pa.Array:
    """Group fingerprints by text, with the hashes of the words before and starting at each one."""
    positions = np.concatenate([np.empty(0, np.int64), *(pair[0] for pair in selected)])
    hashes = np.concatenate([np.empty(0, np.uint64), *(pair[1] for pair in selected)])
    order = np.argsort(positions)
    positions, text_idx = positions[order], words.owners[positions[order]]
    start = words.bounds[text_idx]
    stop = words.bounds[text_idx + 1]

    def gather_context(offsets: np.ndarray) -> pa.Array:
        word_idx = positions[:, None] + offsets
        in_bounds = (start[:, None] <= word_idx) & (word_idx < stop[:, None])
        values = np.where(
            in_bounds, words.hashes[word_idx * in_bounds].view(np.int64), edge
        )
        return pa.ListArray.from_arrays(
            np.arange(len(positions) + 1) * window, values.ravel()
        )

    offsets = np.arange(window)
    fingerprints = pa.StructArray.from_arrays(
        [
            hashes[order].view(np.int64),
            positions - start,
            gather_context(-1 - offsets),
            gather_context(offsets),
        ],
        ["fingerprint", "position", "before", "onward"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, words.bounds), fingerprints
    )


def _build_bloom_filter(items: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each fingerprint sets two bits of one 64-bit cell."""
    cells = np.zeros(
        min(1 << (4 * n_fingerprints).bit_length(), MAX_FILTER_CELLS), np.int64
    )
    cell = F.shiftright("fingerprint", 13).bitwiseAND(len(cells) - 1).alias("cell")
    bits = F.expr(
        "shiftleft(1L, int(shiftright(fingerprint, 1) & 63))"
        " | shiftleft(1L, int(shiftright(fingerprint, 7) & 63))"
    )
    cell_bits = items.groupBy(cell).agg(F.bit_or(bits).alias("bits")).toArrow()
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return cells


def _apply_bloom_filter(
    places: np.ndarray, hashes: np.ndarray, cells: np.ndarray
) -> tuple:
    signed = hashes.view(np.int64)
    bits = 1 << (signed >> 1 & 63) | 1 << (signed >> 7 & 63)
    might_contain = cells[signed >> 13 & (len(cells) - 1)] & bits == bits
    return places[might_contain], hashes[might_contain]


def _covered_positions(ranges: Column) -> Column:
    positions = F.transform(
        ranges, lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    return F.sort_array(F.array_distinct(F.flatten(positions)))


def _as_spans(positions: Column) -> Column:
    successors = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, successors)
    ends = F.array_except(successors, positions)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
