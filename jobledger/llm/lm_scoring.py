"""Train the attention model on a full corpus and score documents with it.

Texts are tokenized once. Training makes a single pass over the training documents, which are split
by hash into phases of increasing size. Within a phase, every task starts from the same parameters
and trains on its own partition, and Spark averages the results weighted by token count. Only counts
and parameters bounded by the vocabulary size are collected to the driver, and a failed task simply
retrains on its partition. Rare bigram counts grow with the corpus, so they stay in a DataFrame and
are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.llm import attention
from jobledger.llm.corpus import (
    map_batches,
    split_batches_by_size,
    select_texts,
    with_fields,
    written,
)
from jobledger.llm.vocabularies import MULTILINGUAL_RANKS, RankTokenizer, read_tokenizer
from jobledger.llm.word_baseline import WordFrequencyBaseline, with_row_ids
from jobledger.llm.words import WHITE_SPACE_LOWER_TABLE, EncodedWords, buffers
from jobledger.llm.workers import loaded
from jobledger.scratch import materialize

# Each phase's share of the training documents, in 64ths, and its learning rate. The first phases
# are small, so that the tasks converge on a rough shared model before most of the data is read.
PHASES = ((1, 0.01), (3, 0.006), (12, 0.003), (48, 0.001))

# Target number of tokens per task. Parameter averaging gains little from many short runs.
TASK_TOKENS = 4_000_000

_SCORE_COLUMNS = ("doc_id", "row_key", "n_subwords", "score")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model and the contents of the tokenizer file it was trained with."""

    tokenizer: bytes
    lexicon: attention.Vocabulary
    choices: attention.Choices
    rare_pairs: DataFrame
    parameters: np.ndarray


def train_and_score(
    docs: DataFrame, is_training: Column, tokenizer: str = MULTILINGUAL_RANKS
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows for which `is_training` is true, and score all rows as `score` does.

    `tokenizer` is a `.tiktoken` file. Texts are split on ASCII whitespace and A-Z is lowercased
    before tokenization. Duplicate rows are trained on once per occurrence. With no training rows
    the model is close to uniform over the vocabulary.
    """
    content = read_tokenizer(tokenizer)
    encoded = materialize(
        _encoded(docs, content, is_training.alias("learn")), "subword-ids"
    )
    model = _train(encoded.filter("learn"), content)
    return model, _score_encoded(encoded, model).select(*_SCORE_COLUMNS)


def score_against_baseline(
    docs: DataFrame, is_training: Column, tokenizer: str = MULTILINGUAL_RANKS
) -> DataFrame:
    """Return each row's `baseline_scores` columns plus a new model's `score` and `n_subwords`.

    Both models train on the same rows, as in `train_and_score`, and share one word-splitting scan.
    """
    content = read_tokenizer(tokenizer)
    baseline = WordFrequencyBaseline(docs.filter(is_training))
    encoded = with_row_ids(
        _encoded(docs, content, is_training.alias("learn"), baseline=baseline)
    )
    model = _train(encoded.filter("learn"), content)
    return baseline.scores(_score_encoded(encoded, model), "score", "n_subwords")


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `row_key`, `n_subwords` and `score`, the full text's log10 probability.

    The end-of-text token counts as a subword and is the only token of a null or empty text. A score
    depends only on the model and the text.
    """
    return _score_encoded(_encoded(docs, model.tokenizer), model).select(
        *_SCORE_COLUMNS
    )


def _encoded(
    docs: DataFrame,
    content: bytes,
    *extra_columns: Column,
    baseline: WordFrequencyBaseline | None = None,
) -> DataFrame:
    broadcast_content = docs.sparkSession.sparkContext.broadcast(content)
    baseline_lookup = baseline.look_up() if baseline else lambda words: []

    def encode(texts: pa.Array) -> list:
        tokenizer = loaded(RankTokenizer, broadcast_content.value)
        words = EncodedWords.split(texts, WHITE_SPACE_LOWER_TABLE)
        ids = tokenizer.encode_split(words)
        return [
            ids,
            np.diff(_unpack_token_ids(ids, tokenizer.id_type)[1]) + 1,
            *baseline_lookup(words),
        ]

    fields = "ids binary, n_subwords long" + (
        f", {baseline.FIELDS}" if baseline else ""
    )
    return with_fields(select_texts(docs, *extra_columns), encode, fields).drop("text")


def _unpack_token_ids(
    packed_ids: pa.Array, id_type: str
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = buffers(packed_ids)
    return data.view(id_type), offsets // np.dtype(id_type).itemsize


def _train(training_df: DataFrame, content: bytes) -> LanguageModel:
    tokenizer = RankTokenizer(content)
    vocab_size = tokenizer.size
    id_type = tokenizer.id_type

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in split_batches_by_size(batches, "ids"):
            counts[:-1] += np.bincount(
                _unpack_token_ids(batch["ids"], id_type)[0], minlength=vocab_size
            )
            counts[-1] += len(batch)
        yield _to_sparse_counts(counts)

    counts = _summed(training_df.select("ids"), count_tokens, vocab_size + 1)
    vocab = attention.Vocabulary.from_counts(counts, attention.COMMON_TOKENS)
    choices, rare_pairs = _count_pairs(training_df.select("ids"), vocab, id_type)
    parameters = attention.initial_parameters(vocab.size)
    first_bucket = 0
    num_buckets = sum(share for share, _ in PHASES)
    bucket = F.pmod(F.xxhash64("row_key"), F.lit(num_buckets))
    for share, learning_rate in PHASES:
        num_tasks = int(counts.sum() * share / num_buckets // TASK_TOKENS) + 1
        phase_df = training_df.filter(
            bucket.between(first_bucket, first_bucket + share - 1)
        ).select("ids")
        phase_df = phase_df.coalesce(num_tasks)
        parameters = _run_training_phase(
            phase_df, vocab, choices.priors, parameters, learning_rate, id_type
        )
        first_bucket += share
    return LanguageModel(content, vocab, choices, rare_pairs, parameters)


def _count_pairs(
    rows: DataFrame, vocab: attention.Vocabulary, id_type: str
) -> tuple[attention.Choices, DataFrame]:
    """Count bigrams and return their statistics and each rare bigram's `lift`, keyed by `place`."""
    vocab_size, num_common = vocab.size, vocab.common

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(num_common**2 + 1, np.int32)
        for batch in split_batches_by_size(batches, "ids"):
            pairs = vocab.pairs(*_unpack_token_ids(batch["ids"], id_type))
            np.add.at(counts, pairs.cells, np.int32(1))
            yield np.unique(pairs.numbers, return_counts=True)
        cells, cell_counts = _to_sparse_counts(counts[:-1])
        yield [vocab_size * (cells // num_common) + cells % num_common, cell_counts]

    def key_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            first, second = np.divmod(batch["place"].to_numpy(), vocab_size)
            yield [
                attention.CLASSES * first + vocab.classes[vocab.ids[second]],
                batch["value"],
            ]

    def compute_lifts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                batch["place"],
                vocab.lifts(*(column.to_numpy() for column in batch.columns)),
            ]

    counts = materialize(_sum_by_index(rows, count_bigrams), "pair-counts")
    is_common = (F.col("place") < vocab_size * num_common) & (
        F.col("place") % vocab_size < num_common
    )
    common_counts = [
        column.to_numpy() for column in counts.filter(is_common).toArrow().columns
    ]
    choices = vocab.choices(
        _summed(counts, key_by_class, vocab_size * attention.CLASSES), *common_counts
    )
    rare_pairs = map_batches(
        counts.filter(~is_common), compute_lifts, "place long, lift double"
    )
    return choices, written(rare_pairs, "rare-pairs")


def _run_training_phase(
    rows: DataFrame,
    vocab: attention.Vocabulary,
    priors: np.ndarray,
    start: np.ndarray,
    learning_rate: float,
    id_type: str,
) -> np.ndarray:
    """Train each partition from `start` and return the token-weighted mean of the parameters."""
    broadcast_state = rows.sparkSession.sparkContext.broadcast((vocab, priors, start))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        vocab, priors, start = broadcast_state.value
        trainer = attention.Trainer(start, priors, learning_rate)
        num_tokens = 0
        for batch in split_batches_by_size(batches, "ids"):
            ids, offsets = _unpack_token_ids(batch["ids"], id_type)
            trainer.learn(vocab.rows(ids, offsets)[0])
            num_tokens += len(ids) + len(batch)
        yield _to_sparse_counts(num_tokens * np.append(trainer.parameters - start, 1.0))

    totals = _summed(rows, train_partition, len(start) + 1)
    return (
        (start + totals[:-1] / totals[-1]).astype(np.float32) if totals[-1] else start
    )


def _to_sparse_counts(counts: np.ndarray) -> list:
    indices = np.flatnonzero(counts)
    return [indices, counts[indices].astype(float)]


def _summed(rows: DataFrame, map_fn, size: int) -> np.ndarray:
    """Sum the sparse vectors from `map_fn` in Spark and collect a dense vector of length `size`."""
    sums = _sum_by_index(rows, map_fn).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), size)


def _sum_by_index(rows: DataFrame, map_fn) -> DataFrame:
    partial_sums = map_batches(rows, map_fn, "place long, value double")
    return partial_sums.groupBy("place").agg(F.sum("value").alias("value"))


def _score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    id_type = RankTokenizer(model.tokenizer).id_type
    model_state = model.parameters, model.lexicon, model.choices
    broadcast_state = encoded.sparkSession.sparkContext.broadcast(model_state)

    def score_batch(packed_ids: pa.Array) -> list:
        scores, rare_pairs, offsets = attention.log_scores(
            *broadcast_state.value, *_unpack_token_ids(packed_ids, id_type)
        )
        return [scores, pa.LargeListArray.from_arrays(offsets, rare_pairs)]

    scored = with_fields(
        encoded, score_batch, "partial double, pairs array<long>", "ids"
    ).drop("ids")
    scored = written(
        scored.withColumn("rated", F.monotonically_increasing_id()), "partial-scores"
    )
    rare_pairs = scored.select("rated", F.explode("pairs").alias("place")).join(
        model.rare_pairs, "place"
    )
    lifts = rare_pairs.groupBy("rated").agg(F.sum("lift").alias("lift"))
    total_score = (F.col("partial") + F.coalesce("lift", F.lit(0.0))) / math.log(10)
    return (
        scored.drop("pairs")
        .join(lifts, "rated", "left")
        .withColumn("score", total_score)
    )
