import math
import random
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobledger.llm import attention, lm_scoring, queries
from jobledger.llm.attention import (
    STRIDE,
    Vocabulary,
    ForwardPass,
    log_scores,
    unpack_parameters,
)
from jobledger.llm.lm_scoring import score, score_against_baseline, train_and_score
from jobledger.llm.word_baseline import baseline_scores
from jobledger.llm.words import segment_sums
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample,
)
from tests.support import get_sample_dir

RNG = np.random.default_rng(0)
LEXICON = Vocabulary.from_counts(RNG.integers(1, 50, 100), common=60)
PARAMETERS = RNG.normal(0, 0.3, len(attention.initial_parameters(LEXICON.size)))
END_TOKEN_ID = 99
PAIR_COUNTS = RNG.integers(0, 9, (100, 100))


def compute_next_token_probs(prefix_ids):
    """Compute the next-token distribution directly from the model definition, without batching."""
    weights = unpack_parameters(PARAMETERS)
    window_start = max(len(prefix_ids) // STRIDE - 1, 0) * STRIDE
    window = weights["embedding"][
        LEXICON.symbols[[END_TOKEN_ID, *prefix_ids][window_start:]]
    ]
    bias = weights["distance"][: len(window)][::-1]
    attention_weights = np.exp(window @ (window[-1] @ weights["query"]) + bias)
    context = attention_weights @ window / attention_weights.sum()
    hidden = np.maximum(
        window[-1] @ weights["from_token"] + context @ weights["from_context"], 0
    )
    classes = LEXICON.classes
    unigram_probs = LEXICON.shares
    counts = PAIR_COUNTS[[END_TOKEN_ID, *prefix_ids][-1]]
    class_weights = np.exp(np.append(hidden[:-1], 1) @ weights["output"])
    class_weights *= np.bincount(
        classes, counts + attention.PRIOR_PAIRS * unigram_probs
    )
    prior = (
        attention.PRIOR_PAIRS
        * unigram_probs
        / np.bincount(classes, unigram_probs)[classes]
    )
    smoothed_counts = counts + prior
    return (
        (class_weights / class_weights.sum())[classes]
        * smoothed_counts
        / np.bincount(classes, smoothed_counts)[classes]
    )


def compute_unigram_baseline(docs, is_training):
    tokenized_docs = [
        (id_, [*(text or "").encode().lower().split(), None]) for id_, text in docs
    ]
    counts = Counter(
        token for id_, tokens in tokenized_docs if is_training(id_) for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return sort_rows(
        (
            id_,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        )
        for id_, tokens in tokenized_docs
    )


def assert_close(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


def test_batched_window_scores_match_unbatched_reference():
    sizes = [
        0,
        1,
        STRIDE - 1,
        STRIDE,
        2 * STRIDE + 1,
        STRIDE * attention.BATCH_ROWS + 40,
        3,
    ]
    sequences = [RNG.integers(0, END_TOKEN_ID, size).tolist() for size in sizes]
    expected = [
        sum(
            np.log10(compute_next_token_probs(ids[:i])[id_])
            for i, id_ in enumerate([*ids, END_TOKEN_ID])
        )
        for ids in sequences
    ]
    ids = np.array(sum(sequences, []))
    offsets = np.cumsum([0, *sizes])
    symbols = LEXICON.symbols
    counts = PAIR_COUNTS.ravel()
    class_counts = np.zeros((LEXICON.size, attention.CLASSES))
    np.add.at(class_counts, np.ix_(symbols, LEXICON.classes), PAIR_COUNTS)
    pair_ids = np.add.outer(LEXICON.size * symbols, symbols).ravel()
    is_common = np.maximum.outer(symbols, symbols).ravel() < LEXICON.common
    choices = LEXICON.choices(class_counts, pair_ids[is_common], counts[is_common])
    scores, rare_pairs, rare_offsets = log_scores(
        PARAMETERS, LEXICON, choices, ids, offsets
    )
    corrections = LEXICON.lifts(rare_pairs, np.bincount(pair_ids, counts)[rare_pairs])
    assert (scores + segment_sums(corrections, rare_offsets, float)) / np.log(
        10
    ) == pytest.approx(expected)
    assert compute_next_token_probs(sequences[4]).sum() == pytest.approx(1)


def test_seen_tokens_have_distinct_embeddings_updated_only_when_in_batch():
    counts = RNG.integers(0, 50, 5000)
    vocabulary = Vocabulary.from_counts(counts)
    assert (
        len(set(vocabulary.symbols[counts > 0]))
        == np.count_nonzero(counts)
        == vocabulary.size - 1
    )
    initial_params = attention.initial_parameters(vocabulary.size)
    ids = np.flatnonzero(counts == 1)[:40]
    trainer = attention.Trainer(
        initial_params, np.ones((vocabulary.size, attention.CLASSES), "f"), 0.01
    )
    trainer.learn(vocabulary.rows(ids, np.array([0, len(ids)]))[0])
    updated_symbols = np.flatnonzero(
        unpack_parameters(trainer.parameters - initial_params)["embedding"].any(axis=1)
    )
    assert set(updated_symbols) == {*vocabulary.symbols[ids], vocabulary.symbols[-1]}


def test_scores_are_independent_of_common_token_cutoff(spark):
    docs_df = documents(spark, [(id_, generate_text(id_, 60)) for id_ in range(30)])

    def compute_scores(common_tokens: int) -> list[float]:
        with mock.patch.object(attention, "COMMON_TOKENS", common_tokens):
            with mock.patch.object(lm_scoring, "PHASES", [(1, 0.0)]):
                scored_df = train_and_score(docs_df, F.expr("doc_id > 5"))[1]
        return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]

    assert compute_scores(common_tokens=9) == pytest.approx(
        compute_scores(common_tokens=2048), rel=1e-5
    )


def test_gradient_matches_finite_differences():
    rows, _ = LEXICON.rows(RNG.integers(0, END_TOKEN_ID, 70), np.array([0, 45, 70]))
    priors = RNG.dirichlet(np.ones(attention.CLASSES), LEXICON.size)
    gradient = ForwardPass(unpack_parameters(PARAMETERS), priors, rows).gradient()
    for name, weights in unpack_parameters(PARAMETERS).items():
        step = np.zeros_like(PARAMETERS)
        unpack_parameters(step)[name][:] = RNG.normal(0, 1e-7, weights.shape)
        passes = (
            ForwardPass(unpack_parameters(PARAMETERS + delta), priors, rows)
            for delta in (step, -step)
        )
        log_prob_plus, log_prob_minus = (
            forward_pass.log_probabilities().sum() for forward_pass in passes
        )
        assert (log_prob_minus - log_prob_plus) / 2 == pytest.approx(
            gradient @ step, rel=1e-4
        ), name


def test_model_learns_dependency_that_requires_attention(spark):
    def generate_copy_task_text(seed, repeat_first=True):
        """Generate phrases whose last word repeats the one two positions back, if `repeat_first`."""
        rng = random.Random(seed)
        pairs = [rng.choices("cat dog sun red".split(), k=2) for _ in range(200)]
        return " ".join(
            f"{first} and {first if repeat_first else other} ."
            for first, other in pairs
        )

    docs_df = documents(
        spark, [(id_, generate_copy_task_text(id_)) for id_ in range(3000)]
    )
    model, _ = train_and_score(docs_df, F.lit(True))
    held_out_df = documents(
        spark,
        [
            (0, generate_copy_task_text(-1)),
            (1, generate_copy_task_text(-1, repeat_first=False)),
        ],
    )
    (_, copy_score), (_, random_score) = collect_sorted_rows(
        score(held_out_df, model), "doc_id", "score"
    )
    assert random_score < 1.5 * copy_score and copy_score > 1.3 * 200 * math.log10(
        1 / 4
    )


@pytest.mark.parametrize("common_words", [0, 20, 10_000])
def test_baseline_matches_reference_for_any_broadcast_size(spark, common_words):
    docs = [
        *make_edge_case_rows(),
        *((id_, generate_text(id_, 80).title()) for id_ in range(20, 60)),
    ]
    result_df = baseline_scores(
        documents(spark, docs), F.expr("doc_id % 2 = 0"), common_words
    )
    expected = compute_unigram_baseline(
        docs, lambda id_: id_ is not None and id_ % 2 == 0
    )
    assert_close(collect_sorted_rows(result_df.drop("row_key")), expected)


@pytest.mark.parametrize("is_training", [True, False])
def test_edge_case_rows_get_finite_scores_with_or_without_training(spark, is_training):
    docs_df = documents(spark, make_edge_case_rows(20_000))
    model, scored_df = train_and_score(docs_df, F.lit(is_training))
    rows = collect_sorted_rows(scored_df.drop("row_key"))
    assert len(rows) == docs_df.count() and all(-math.inf < row[2] < 0 for row in rows)
    assert [row[1] for row in rows[:3]] == [1, 1, 1]
    rescored_rows = collect_sorted_rows(
        score(docs_df.coalesce(1), model), "doc_id", "n_subwords", "score"
    )
    assert [row[2] for row in rescored_rows] == pytest.approx(
        [row[2] for row in rows], rel=1e-5
    )
    assert baseline_scores(docs_df, F.lit(is_training)).count() == len(rows)


def test_single_scan_matches_separate_model_and_baseline_scoring(spark):
    rows = [
        *make_edge_case_rows(),
        *((id_, generate_text(id_, 80).title()) for id_ in range(20, 60)),
    ]
    docs_df = documents(spark, rows)
    is_training = F.expr("doc_id % 2 = 0")
    combined_df = score_against_baseline(docs_df, is_training)
    expected = compute_unigram_baseline(
        rows, lambda id_: id_ is not None and id_ % 2 == 0
    )
    assert_close(
        collect_sorted_rows(combined_df.drop("row_key", "score", "n_subwords")),
        expected,
    )
    columns = "doc_id", "n_subwords", "score"
    combined_rows = collect_sorted_rows(combined_df, *columns)
    model_only_rows = collect_sorted_rows(
        train_and_score(docs_df, is_training)[1], *columns
    )
    assert [row[:2] for row in combined_rows] == [row[:2] for row in model_only_rows]
    assert [row[2] for row in combined_rows] == pytest.approx(
        [row[2] for row in model_only_rows], rel=0.01
    )


def test_empty_table(spark):
    assert (
        collect_sorted_rows(score_against_baseline(documents(spark, []), F.lit(True)))
        == []
    )
    assert (
        collect_sorted_rows(train_and_score(documents(spark, []), F.lit(True))[1]) == []
    )
    assert collect_sorted_rows(baseline_scores(documents(spark, []), F.lit(True))) == []


def test_query_generalizes_to_20_percent_holdout(spark):
    def is_training(id_):
        return zlib.crc32(str(id_).encode()) % 5 != 1

    result_df = queries.language_model_scores(spark, get_sample_dir("sf0.01"))
    expected = compute_unigram_baseline(
        sample("documents", "doc_id", "text", scale="sf0.01"), is_training
    )
    rows = collect_sorted_rows(result_df)
    assert_close([(row[0], *row[2:6]) for row in rows], expected)
    assert all(row[1] != is_training(row[0]) for row in rows)
    median_subword_scores = {
        held_out: np.median([row[6] / row[7] for row in rows if row[1] == held_out])
        for held_out in (False, True)
    }
    assert median_subword_scores[True] == pytest.approx(
        median_subword_scores[False], rel=0.05
    )
    assert median_subword_scores[True] > -2.6


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out_df = queries.language_model_scores(spark, get_sample_dir("sf0.1")).filter(
        "held_out"
    )
    model_score, baseline_score = held_out_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert model_score > baseline_score


def test_text_duplicated_in_training_set_scores_higher(spark):
    # The probes are synthetic: random sequences of words from the sample corpus.
    corpus = sample("documents", "doc_id", "text", scale="sf0.01")
    rng = random.Random(0)
    words = [word for _, text in corpus for word in (text or "").split()]
    probes = [(-1 - i, " ".join(rng.choices(words, k=300))) for i in range(80)]
    training_copies = [(10**9 - id_, text) for id_, text in probes[:40]]
    docs_df = documents(spark, corpus + probes + training_copies)
    scored_df = train_and_score(docs_df, F.col("doc_id") >= 0)[1].filter("doc_id < 0")

    mean_scores = dict(scored_df.selectExpr("doc_id", "score / n_subwords").collect())
    seen_scores, unseen_scores = np.array(
        [mean_scores[id_] for id_, _ in probes]
    ).reshape(2, -1)
    assert (seen_scores[:, None] > unseen_scores).mean() > 0.9
