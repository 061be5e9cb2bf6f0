"""Unigram language model baseline using smoothed word frequencies from the training documents.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded set of the most frequent
words is broadcast and looked up during the scan, which covers most of the text and all of the hot
join keys. The remaining words are resolved with a join.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.llm.corpus import (
    map_batches,
    split_batches_by_size,
    select_texts,
    with_fields,
    written,
)
from jobledger.llm.words import (
    WHITE_SPACE_LOWER_TABLE,
    EncodedWords,
    sizes_to_offsets,
    hash_strings,
)
from jobledger.scratch import materialize

COMMON_WORDS = 400_000
COMMON_WORD_BYTES = 40

# Each task pre-aggregates word counts over this many slices before emitting them to Spark.
_SLICES_PER_MERGE = 24


def baseline_scores(
    docs: DataFrame, is_training: Column, max_common_words: int = COMMON_WORDS
) -> DataFrame:
    """Return `doc_id`, `row_key`, `n_tokens`, `n_known`, `train_tokens` and `base_score` per row.

    Text is ASCII-lowercased and split on ASCII whitespace, and an end token is appended. Null or
    empty text has only the end token. A token seen `c` times in the training rows is known if
    `c > 0` and has probability `(c + 0.5) / (N + 0.5 * (V + 1))`, where `N` is the training token
    count and `V` is the vocabulary size. The score is the sum of the log10 probabilities.
    Rows are not deduplicated. `max_common_words` does not affect the result.
    """
    baseline = WordFrequencyBaseline(docs.filter(is_training), max_common_words)
    look_up = baseline.look_up()

    def scan_texts(texts: pa.Array) -> list:
        return look_up(EncodedWords.split(texts, WHITE_SPACE_LOWER_TABLE))

    scanned_df = with_row_ids(
        with_fields(select_texts(docs), scan_texts, WordFrequencyBaseline.FIELDS).drop(
            "text"
        )
    )
    return baseline.scores(scanned_df)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Materialise `df` with a unique `row` id, the join key for its rare-word scores."""
    return materialize(
        df.withColumn("row", F.monotonically_increasing_id()), "scanned-words"
    )


class WordFrequencyBaseline:
    """Scores documents in two stages using word counts from the training documents.

    `look_up` scores common words in any scan over split text, and `scores` joins in the rare ones.
    """

    # A token's gain is its log probability minus that of an unknown token.
    FIELDS = "n_tokens long, n_common long, common_gain double, rare array<string>"

    def __init__(self, train_df: DataFrame, max_common_words: int = COMMON_WORDS):
        texts_df = select_texts(train_df).select("text")
        partial_counts_df = map_batches(
            texts_df, _count_words, "word string, count long"
        )
        counts_df = written(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )

        # Bucket words by floor(log2(count)). The empty string represents the end token.
        is_end = F.col("word") == ""
        buckets_df = counts_df.groupBy(F.floor(F.log2("count")).alias("level")).agg(
            F.count("*").alias("words"),
            F.sum("count").alias("tokens"),
            F.sum(F.when(is_end, F.col("count")).otherwise(0)).alias("ends"),
        )
        n_words = 0
        n_tokens = 0
        n_ends = 0
        min_count = math.inf
        for bucket in sorted(buckets_df.collect(), reverse=True):
            n_words = n_words + bucket.words
            n_tokens = n_tokens + bucket.tokens
            n_ends = n_ends + bucket.ends
            if n_words <= max_common_words:
                min_count = 2**bucket.level
        is_common = (F.col("count") >= min_count) & (
            F.octet_length("word") <= COMMON_WORD_BYTES
        )
        common_counts = _WordCounts(counts_df.filter(is_common).toArrow())
        self._common = train_df.sparkSession.sparkContext.broadcast(common_counts)
        self._counts = counts_df
        self._words = n_words
        self._tokens = n_tokens
        self._ends = n_ends

    def look_up(self) -> Callable[[EncodedWords], list]:
        """Return an executor-side function that computes `FIELDS` from lowercased words."""
        counts_broadcast = self._common

        def compute_fields(words: EncodedWords) -> list:
            train_counts = counts_broadcast.value.of(words.distinct)
            is_rare = train_counts == 0
            n_rare = words.sums(is_rare)
            rare_words = words.distinct.take(words.codes[is_rare[words.codes]])
            gains = words.sums(np.log10(2 * train_counts + 1), float)
            rare_lists = pa.LargeListArray.from_arrays(
                sizes_to_offsets(n_rare), rare_words
            )
            return [words.counts + 1, words.counts - n_rare, gains, rare_lists]

        return compute_fields

    def scores(self, scanned_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the `baseline_scores` columns plus `extra_cols`.

        `scanned_df` must come from `with_row_ids` and contain `FIELDS`.
        """
        word_gain = F.log10(2 * F.col("count") + 1)
        rare_gains_df = (
            scanned_df.select("row", F.explode("rare").alias("word"))
            .join(self._counts, "word")
            .groupBy("row")
            .agg(F.count("*").alias("n_rare"), F.sum(word_gain).alias("gain"))
        )
        unknown_log_prob = math.log10(0.5 / (self._tokens + 0.5 * (self._words + 1)))
        end_gain = math.log10(2 * self._ends + 1)
        total_gain = F.col("common_gain") + F.coalesce("gain", F.lit(0.0)) + end_gain
        n_known = (
            F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(self._ends > 0)
        )
        return scanned_df.join(rare_gains_df.hint("merge"), "row", "left").select(
            "doc_id",
            "row_key",
            "n_tokens",
            n_known.alias("n_known"),
            F.lit(self._tokens).cast("long").alias("train_tokens"),
            (F.col("n_tokens") * unknown_log_prob + total_gain).alias("base_score"),
            *extra_cols,
        )


class _WordCounts:
    """A word count lookup table, sorted by hash for binary search without a separate index."""

    def __init__(self, table: pa.Table):
        words = table["word"].combine_chunks().cast(pa.large_string())
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._words = words.take(order)
        self._counts = table["count"].to_numpy()[order]

    def of(self, words: pa.Array) -> np.ndarray:
        """Return each word's count, or 0 if it is not found."""
        if not len(self._hashes):
            return np.zeros(len(words), np.int64)
        # Search in ascending hash order for CPU cache locality.
        hashes = hash_strings(words)
        indices = np.empty(len(words), np.int64)
        order = np.argsort(hashes)
        indices[order] = np.searchsorted(self._hashes[:-1], hashes[order])
        is_match = pc.equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        return self._counts[indices] * is_match


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    words, counts = [], []
    for batch in split_batches_by_size(batches):
        encoded = EncodedWords.split(batch["text"], WHITE_SPACE_LOWER_TABLE)
        words += [encoded.distinct, pa.array([""], pa.large_string())]
        counts += [np.bincount(encoded.codes), [len(batch)]]
        if len(words) >= 2 * _SLICES_PER_MERGE:
            yield _merge_word_counts(words, counts)
            words, counts = [], []
    if words:
        yield _merge_word_counts(words, counts)


def _merge_word_counts(words: list[pa.Array], counts: list) -> list:
    merged = pc.dictionary_encode(pa.concat_arrays(words))
    totals = np.bincount(merged.indices.to_numpy(), np.concatenate(counts))
    return [merged.dictionary, totals.astype(np.int64)]
