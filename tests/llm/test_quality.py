"""Test quality scoring and filtering. All low-quality and toxic texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from jobledger.llm import queries
from jobledger.llm.corpus import read_table
from jobledger.llm.labellers import AbuseLabeller, Lexicon, stem_hashes
from jobledger.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    extract_signals,
)
from jobledger.llm.weak_labels import ABSTAIN, FLAG, PASS, LabelModel
from jobledger.llm.words import hash_strings
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample,
)
from tests.support import get_sample_dir

CORRUPTIONS = [
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:9] for _ in range(12)),
    lambda text: f"You idiot. {text} Stupid loser.",
    lambda text: f"zorg blarn {text} quux",
]


def make_corpus(ids):
    """Generate documents and corrupt every fourth one, cycling through CORRUPTIONS."""
    texts = {id_: generate_text(id_, 30 + id_ % 300) for id_ in ids}
    return [
        (id_, CORRUPTIONS[id_ // 4 % 6](text) if id_ % 4 == 0 else text)
        for id_, text in texts.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(id_, int(id_ % 24 in (16, 20))) for id_ in range(400)] + [
        (None, 1),
        (1, None),
    ]
    labels = spark.createDataFrame(labels * 2, "doc_id long, toxic int")
    return fit_quality_model(
        documents(spark, make_corpus(range(1200))), labels, sample_docs=600
    )


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    recall = np.array([0.9, 0.6, 0.75, 0.4])
    false_positive_rates = np.array([0.02, 0.1, 0.01, 0.3])
    is_faulty = rng.random(200_000) < 0.2
    flag_probs = np.where(is_faulty[:, None], recall, false_positive_rates)
    votes = np.where(rng.random(flag_probs.shape) < flag_probs, FLAG, PASS)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.fault_rate == pytest.approx(0.2, abs=0.01)
    assert label_model.recall == pytest.approx(recall, abs=0.02)
    assert label_model.false_alarms == pytest.approx(false_positive_rates, abs=0.01)


def test_classifies_unseen_documents_correctly(spark, model):
    unseen_ids = range(5000, 5480)
    predictions = collect_sorted_rows(
        score_quality(documents(spark, make_corpus(unseen_ids)), model),
        "doc_id",
        "keep",
    )
    assert predictions == [(id_, id_ % 4 != 0) for id_ in unseen_ids]


def test_rejects_symbol_only_text_at_any_word_count(spark, model):
    noisy_texts = [
        "#" * 5000,
        "#$%&" * 2000 + " " + "@^*~" * 2500,
        "!!! ??? ### $$$ %%% ^^^ &&&",
    ]
    clean_texts = ["Hello!", "C++ it is.", "日本語のテキストです。" * 500]
    scores = collect_sorted_rows(
        score_quality(documents(spark, enumerate(noisy_texts + clean_texts)), model)
    )
    assert [keep for *_, keep in scores] == [False] * len(noisy_texts) + [True] * len(
        clean_texts
    )


def test_each_abuse_rule_flags_a_distinct_signal():
    toxic_hashes, suspect_hashes = (
        hash_strings(pa.array([word])) for word in ("zorg", "blarn")
    )
    lexicon = Lexicon(toxic_hashes, suspect_hashes, stem_hashes(pa.array(["quuxed"])))
    texts = [
        "idiot",
        "zorg",
        "blarn",
        "quuxes",
        "blarn and zorg",
        "you utter idiot",
        "you",
        "zorg",
    ]
    votes = AbuseLabeller(pa.array(texts), lexicon).votes()
    triggered_rules = [np.flatnonzero(row == FLAG).tolist() for row in votes]
    assert triggered_rules == [[0], [1], [2], [3], [1, 2, 4], [0, 5], [], [1]]


def test_fit_and_scores_match_per_document_reference(spark):
    rows = make_corpus(range(240))
    corrupted_ids = {*range(0, 240, 4)}
    model = fit_quality_model(documents(spark, rows))
    signals = [extract_signals(pa.array([text]), Lexicon()) for _, text in rows]
    probs = {}
    for fault, scorer in model.scorers.items():
        votes = np.concatenate([doc_signals[fault].votes() for doc_signals in signals])
        expected_posterior = LabelModel.fit(votes, np.ones(len(rows))).posterior(votes)
        assert model.label_models[fault].posterior(votes) == pytest.approx(
            expected_posterior
        )
        features = [doc_signals[fault].features() for doc_signals in signals]
        logits = np.array(
            [
                scorer.bias + scorer.weights[vector.places] @ vector.values
                for vector in features
            ]
        )
        probs[fault] = 1 / (1 + np.exp(-logits.astype(float)))
        assert (
            {*np.flatnonzero(expected_posterior > 0.5)}
            <= {*np.flatnonzero(probs[fault] > 0.5)}
            <= corrupted_ids
        )
    _, quality, abuse, _ = zip(
        *collect_sorted_rows(score_quality(documents(spark, rows), model)), strict=True
    )
    assert quality == pytest.approx(
        1 - np.maximum(probs["junk"], probs["noise"]), abs=1e-5
    )
    assert abuse == pytest.approx(probs["abuse"], abs=1e-5)


def test_toxicity_filter_generalises_to_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.1")
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    model = fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = score_quality(docs_df.filter("doc_id % 2 = 1"), model).select(
        "doc_id", "keep"
    )
    high_quality_df = held_out_df.join(labels_df.filter("quality = 1"), "doc_id")
    keep_rates = dict(
        high_quality_df.selectExpr("toxic", "int(keep) keep")
        .groupBy("toxic")
        .avg("keep")
        .collect()
    )
    assert keep_rates[0] > 0.99 and keep_rates[1] < 0.1, keep_rates


def test_scoring_and_filtering_agree_on_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (20, generate_text(7, 200_000, 1_000_000))]
    docs_df = documents(spark, rows)
    scores = collect_sorted_rows(score_quality(docs_df, model))
    assert (
        len(scores) == len(rows)
        and [row[1::2] for row in scores[:3]] == [(0, False)] * 3
    )
    assert {3, 4, 20, None} <= {row[0] for row in scores if row[3]}
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        row[:1] for row in scores if row[3]
    ]


@pytest.mark.parametrize("size", [0, 1, 300])
def test_model_trained_on_clean_corpus_keeps_clean_documents(spark, size):
    clean_rows = [(id_, generate_text(id_, 5 + id_)) for id_ in range(300)]
    model = fit_quality_model(documents(spark, clean_rows[:size]))
    assert drop_low_quality(documents(spark, clean_rows), model).count() == 300
    assert collect_sorted_rows(score_quality(documents(spark, []), model)) == []


def test_query_agrees_with_unseen_quality_labels(spark):
    result_df = queries.quality_scores(spark, get_sample_dir("sf0.1"))
    scores = {row[0]: row[1:] for row in collect_sorted_rows(result_df)}
    labels = sample("labels", "doc_id", "quality", "toxic", scale="sf0.1")
    assert (
        np.mean([(scores[id_][0] > 0.5) == quality for id_, quality, _ in labels])
        > 0.99
    )
    assert (
        np.mean([scores[id_][2] for id_, quality, toxic in labels if quality > toxic])
        > 0.99
    )
    assert np.mean([scores[id_][2] for id_, _, toxic in labels if toxic]) < 0.1
