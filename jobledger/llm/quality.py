"""Weakly supervised quality filter that requires no quality labels.

Heuristic labellers vote on every document. Expectation-maximisation over the corpus-wide vote
patterns estimates each labeller's accuracy and converts the votes into probabilistic labels. These
train a linear scorer on hashed features, and only the scorer is used at inference time. Junk, noise
and abuse are modelled separately, since well-formed prose can be abusive and noise need not form
words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.corpus import (
    map_batches,
    map_text_column,
    split_batches_by_size,
    select_texts,
    sanitized_text,
    with_fields,
)
from jobledger.llm.labellers import (
    AbuseLabeller,
    JunkLabeller,
    Lexicon,
    NoiseLabeller,
    stem_hashes,
)
from jobledger.llm.weak_labels import (
    REGULARISATION_STRENGTH,
    SparseFeatures,
    LabelModel,
    LinearScorer,
)
from jobledger.llm.words import ALPHANUMERIC_TABLE, EncodedWords, hash_strings
from jobledger.scratch import materialize, temporary_results

DEFECT_TYPES = ("junk", "noise", "abuse")

# Approximate size limits for the scorers' training sample. The tighter limit applies.
SAMPLE_DOCS = 30_000
SAMPLE_WORDS = 15_000_000

# Assumed bytes per word, for estimating word counts before tokenization.
_WORD_BYTES = 8

# A word must occur in at least this many texts labelled toxic to enter the abuse lexicon. It is
# classed as sure or suspect by its precision: the fraction of texts containing it that are toxic.
LEXICON_MIN_SUPPORT = 5
SURE_PRECISION, SUSPECT_PRECISION = 0.95, 0.75


@dataclass(frozen=True)
class QualityModel:
    """The label model (estimated labeller accuracies) and trained scorer for each defect type."""

    label_models: dict[str, LabelModel]
    scorers: dict[str, LinearScorer]

    def verdict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct: `quality` (probability of neither junk nor noise), `abuse`, `keep`."""
        scorers_broadcast = spark.sparkContext.broadcast(self.scorers)

        def score_batch(texts: pa.Array) -> list:
            signals = extract_signals(texts, Lexicon())
            junk, noise, abuse = (
                scorers_broadcast.value[d].probability(signals[d].features())
                for d in DEFECT_TYPES
            )
            quality = (1 - np.maximum(junk, noise)) * (signals["junk"].words.counts > 0)
            return [quality, abuse, (quality > 0.5) & (abuse < 0.5)]

        return map_text_column(
            spark, score_batch, "quality double, abuse double, keep boolean", text
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    sample_docs: int = SAMPLE_DOCS,
    sample_words: int = SAMPLE_WORDS,
) -> QualityModel:
    """Estimate the labellers' accuracies on all of `docs`, and fit the scorers on a sample.

    `labels` optionally marks documents as `toxic` (1) or not (0). A sample of these, with the same
    size limits, extends the abuse lexicon. Null labels are ignored and conflicting labels resolve
    to toxic. If the corpus is empty or has no defects, the model keeps every text containing a word.
    """
    texts = select_texts(docs)
    lexicon = (
        Lexicon()
        if labels is None
        else _lexicon(texts, labels, sample_docs, sample_words)
    )

    def compute_votes(texts: pa.Array) -> list:
        signals = extract_signals(texts, lexicon)
        return [
            signals["junk"].words.counts,
            *(_votes_to_arrow(signals[d].votes()) for d in DEFECT_TYPES),
        ]

    vote_schema = ", ".join(f"{defect} array<byte>" for defect in DEFECT_TYPES)
    votes = with_fields(texts, compute_votes, f"n_words long, {vote_schema}")
    aggregations = [F.count("*").alias("docs"), F.sum("n_words").alias("words")]
    # Safe to collect: the row count is bounded by the number of distinct vote patterns.
    patterns = votes.groupBy(*DEFECT_TYPES).agg(*aggregations).toArrow()
    counts = patterns["docs"].to_numpy().astype(float)
    label_models = {
        defect: LabelModel.fit(_vote_matrix(patterns, defect), counts)
        for defect in DEFECT_TYPES
    }

    def build_training_columns(texts: pa.Array) -> list:
        arrays = []
        for defect, signals in extract_signals(texts, lexicon).items():
            features = signals.features()
            arrays.append(label_models[defect].posterior(signals.votes()))
            for values in (features.places, features.values):
                arrays.append(pa.ListArray.from_arrays(features.bounds, values))
        return arrays

    total_words = patterns["words"].to_numpy().sum()
    fraction = min(
        1.0, sample_docs / max(counts.sum(), 1), sample_words / max(total_words, 1)
    )
    sampled_texts = _sample_by_hash(texts, "row_key", fraction)
    fields = [
        f"{d} double, {d}_places array<int>, {d}_values array<float>"
        for d in DEFECT_TYPES
    ]
    examples = with_fields(
        sampled_texts.dropDuplicates(["row_key"]),
        build_training_columns,
        ", ".join(fields),
    )
    indexed_examples = examples.drop(*texts.columns).withColumn(
        "row", F.monotonically_increasing_id()
    )
    with temporary_results():
        sample = materialize(indexed_examples, "quality-sample")
        scorers = {defect: _fit_scorer(sample, defect) for defect in DEFECT_TYPES}
    return QualityModel(label_models, scorers)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each row independently, returning `doc_id`, `quality`, `abuse` and `keep`.

    `keep` requires `quality > 0.5` and `abuse < 0.5`. Null or blank texts have a quality of 0 and
    are rejected.
    """
    verdict = model.verdict(docs.sparkSession, F.col("text")).alias("verdict")
    return select_texts(docs).select("doc_id", verdict).select("doc_id", "verdict.*")


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` marks as `keep`, preserving all columns."""
    return docs.filter(model.verdict(docs.sparkSession, sanitized_text())["keep"])


def extract_signals(texts: pa.Array, lexicon: Lexicon) -> dict:
    """Return a labeller per defect type, providing the votes and features for `texts`."""
    junk = JunkLabeller(texts)
    return {
        "junk": junk,
        "noise": NoiseLabeller(junk.words),
        "abuse": AbuseLabeller(texts, lexicon),
    }


def _lexicon(
    texts: DataFrame, labels: DataFrame, sample_docs: int, sample_words: int
) -> Lexicon:
    """Learn the words and stems that predict toxicity from a bounded sample of labelled texts.

    Each entry needs several occurrences in the sample, so the lexicon size is also bounded.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(sample_docs)
    )

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_size(batches):
            words = EncodedWords.split(batch["text"], ALPHANUMERIC_TABLE)
            for is_stem, hash_fn in [(False, hash_strings), (True, stem_hashes)]:
                word_hashes = hash_fn(words.distinct).view(np.int64)
                hashes, codes = np.unique(word_hashes, return_inverse=True)
                doc_terms = np.unique(
                    words.owners << 32 | codes[words.codes], return_counts=True
                )[0]
                codes = doc_terms & 0xFFFFFFFF
                is_toxic = batch["toxic"].to_numpy()[doc_terms >> 32] > 0
                toxic_counts = np.bincount(codes[is_toxic], minlength=len(hashes))
                yield [
                    np.full(len(hashes), is_stem),
                    hashes,
                    np.bincount(codes),
                    toxic_counts,
                ]

    examples = (
        texts.join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    precision = F.col("toxic") / F.col("docs")
    with temporary_results():
        examples = materialize(
            examples.withColumn("size", F.octet_length("text")), "labelled"
        )
        fraction = (
            sample_words * _WORD_BYTES / (examples.agg(F.sum("size")).first()[0] or 1)
        )
        schema = "is_stem boolean, word long, docs long, toxic long"
        toxic_terms = (
            map_batches(
                _sample_by_hash(examples, "text", fraction),
                count_doc_frequencies,
                schema,
            )
            .groupBy("is_stem", "word")
            .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
            .filter(
                (F.col("toxic") >= LEXICON_MIN_SUPPORT)
                & (precision >= SUSPECT_PRECISION)
            )
            .select("word", "is_stem", (precision >= SURE_PRECISION).alias("is_sure"))
            .toArrow()
        )
    words, is_stem, is_sure = (column.to_numpy() for column in toxic_terms.columns)
    category_masks = ~is_stem & is_sure, ~is_stem & ~is_sure, is_stem & is_sure
    return Lexicon(*(words[mask].view(np.uint64) for mask in category_masks))


def _sample_by_hash(df: DataFrame, key: str, fraction: float) -> DataFrame:
    return df.filter(F.pmod(F.xxhash64(key), 1 << 40) < fraction * (1 << 40))


def _votes_to_arrow(votes: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        votes.astype(np.int8).ravel(), votes.shape[1]
    )


def _vote_matrix(patterns: pa.Table, defect: str) -> np.ndarray:
    n_rules = extract_signals(pa.array([""]), Lexicon())[defect].votes().shape[1]
    return np.array(patterns[defect].to_pylist()).reshape(-1, n_rules)


def _fit_scorer(sample: DataFrame, defect: str) -> LinearScorer:
    """Fit on features that occur mostly in defective rows, collecting only those to the driver."""
    pairs = F.arrays_zip(
        *(F.col(f"{defect}_{name}s").alias(name) for name in ("place", "value"))
    )
    entries = sample.select("row", defect, F.inline(pairs))
    association = F.sum(F.col("value") * (F.col(defect) - 0.5)).alias("leaning")
    # Safe to broadcast: the row count is bounded by the size of the hashed feature space.
    selected_features = (
        entries.groupBy("place")
        .agg(association)
        .filter(F.col("leaning") > REGULARISATION_STRENGTH / 2)
    )
    selected_entries = entries.join(
        F.broadcast(selected_features), "place", "left_semi"
    ).drop(defect)
    selected_entries, labels = (
        df.toArrow().sort_by("row")
        for df in (selected_entries, sample.select("row", defect))
    )
    starts = np.searchsorted(
        selected_entries["row"].to_numpy(), labels["row"].to_numpy()
    )
    columns = selected_entries["place"].to_numpy(), selected_entries["value"].to_numpy()
    features = SparseFeatures(*columns, np.append(starts, len(selected_entries)))
    return LinearScorer.fit(features, labels[defect].to_numpy())
