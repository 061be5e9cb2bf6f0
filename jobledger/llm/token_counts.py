"""Count unigram tokens without materialising them.

An Aho-Corasick automaton finds the vocabulary pieces that end at each position. The Viterbi pass
tracks only the best score and its token count, so it needs no lattice, back-pointers or token ids.
"""

import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from jobledger.llm.corpus import select_texts, with_fields
from jobledger.llm.vocabularies import SENTENCEPIECE_BPE, WordCache, read_tokenizer
from jobledger.llm.words import EncodedWords, buffers
from jobledger.llm.workers import loaded

# SentencePiece's whitespace marker, and its unknown-character penalty below the lowest piece score.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

# Rank offset in the Zipf-Mandelbrot law, as typically fitted to word frequencies.
ZIPF_SHIFT = 2.7


def count_tokens(docs: DataFrame, model: str = SENTENCEPIECE_BPE) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `path_score` for the best segmentation of each text.

    `model` is a SentencePiece file that supplies the normaliser, pieces and scores. Segmentation
    follows its unigram encoder: maximise the total score and break ties by the longest last piece.
    An unknown character counts as one token per UTF-8 byte or, without byte fallback, as one token
    per run of unknown characters. Scores are summed in double precision.
    BPE models also use unigram segmentation, with `piece_scores` estimated from their merge ranks,
    so their counts only approximate the true BPE counts.

    Null or empty text has no tokens and a score of 0. Each row is counted independently.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(read_tokenizer(model))
    counts_df = with_fields(
        select_texts(docs),
        lambda texts: loaded(UnigramCounter, model_broadcast.value).count(texts),
        "n_tokens long, path_score double",
    )
    return counts_df.select("doc_id", "n_tokens", "path_score")


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the log probability of each non-reserved piece.

    BPE models store negated merge ranks as integer scores. Summing those would favour many early
    pieces over one late piece, so they are converted to log probabilities using Zipf's law.
    """
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in reserved_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    zipf_weights = 1 / (np.arange(1, len(scores) + 1) + ZIPF_SHIFT)
    log_probs = np.log(zipf_weights / zipf_weights.sum()).astype(np.float32).tolist()
    return dict(
        zip(sorted(scores, key=scores.get, reverse=True), log_probs, strict=True)
    )


class Viterbi:
    """Computes the token count and score of the best segmentation of normalised text."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

    def best(self, text: str) -> tuple[int, float]:
        """Return the token count and score of the best path."""
        scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        matches = self._automaton.iter(text)
        unknown_end = None
        if not self._characters.issuperset(text):
            matches = self._with_unknowns(text, matches)
        # Matches are ordered by end position, then longest first. Ties keep the earlier match.
        for end, (length, score, n_tokens) in matches:
            start = end - length
            if scores[start] + score > scores[end]:
                scores[end] = scores[start] + score
                if not n_tokens:
                    n_tokens = int(unknown_end != start)
                    unknown_end = end
                counts[end] = counts[start] + n_tokens
        return counts[len(text) - 1], scores[len(text) - 1]

    def _with_unknowns(self, text: str, matches) -> list:
        """Add a match per unknown character. A token count of 0 means one token per run."""
        unknown_matches = [
            (
                end,
                (1, self._unknown_score, len(character.encode()) * self._byte_fallback),
            )
            for end, character in enumerate(text)
            if character not in self._characters
        ]
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])


class UnigramCounter:
    """Counts tokens in batches of texts, segmenting each distinct word once."""

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        ids = range(model.get_piece_size())
        scores = piece_scores(model)
        # If no piece spans a word boundary, words can be segmented independently.
        self._words_are_apart = SPACE in scores and not any(
            SPACE in piece.lstrip(SPACE) for piece in scores
        )
        viterbi = Viterbi(scores, any(map(model.is_byte, ids)))
        self._cache = WordCache(
            lambda words: [viterbi.best(word) for word in words], 300_000
        )

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token count and path score of each text."""
        normalised = [self._model.normalize(text) for text in texts.to_pylist()]
        data, offsets = buffers(pa.array(normalised, pa.large_string()))
        words = EncodedWords.cut(
            data, offsets, _word_start_mask(data) & self._words_are_apart
        )
        results = np.array(self._cache.results(words.distinct), float).reshape(-1, 2)
        return [
            words.sums(results[:, 0].astype(np.int64)),
            words.sums(results[:, 1], float),
        ]


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first byte of each run of whitespace markers."""
    first, second, third = SPACE.encode()
    mask = np.zeros(len(data), bool)
    mask[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    mask[3:] &= ~mask[:-3]
    return mask
