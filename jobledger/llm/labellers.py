"""Labelling functions for weak supervision, and text features for the scorers.

They cover three quality issues: junk words, character noise and abuse. Each has several overlapping
rules, because the label model estimates a rule's accuracy only from its agreement with the others.
"""

from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobledger.llm.weak_labels import ABSTAIN, FLAG, PASS, SparseFeatures
from jobledger.llm.words import (
    ALPHANUMERIC_TABLE,
    WHITE_SPACE_TABLE,
    EncodedWords,
    buffers,
    ngram_hashes,
    hash_strings,
    mix64,
    segment_sums,
)

# Common English insults. They seed the abuse rules; labelled documents add other vocabularies.
INSULTS = (
    "asshole bastard bitch cretin dumbass halfwit idiot idiots imbecile loser losers moron morons "
    "scum scumbag stupid"
).split()

# Second-person words, and the maximum distance at which a following insult counts as targeted.
READER = ["you", "your", "yourself"]
_ADDRESS_WORDS = 4

# Abuse clusters within about this many words. Low-confidence words count only above this fraction.
_BURST_WORDS, _TELLING_SHARE = 400, 0.002

# Word ratios are unreliable in texts shorter than this, so the word-level rules abstain and the
# character-level rules decide.
FEW_WORDS = 8

# Smooth character ratios with this many extra letters, so a single symbol does not count as noise.
_ASSUMED_LETTERS = 16
_NOISE_LEVELS = np.array([0.04, 0.1, 0.3])

_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)


def _classify_byte(byte: int) -> int:
    """Return a byte's character class. Non-ASCII counts as lowercase so no script looks like junk."""
    character = chr(byte)
    if byte >= 128 or character.islower():
        return _LOWER
    if character.isalnum():
        return _DIGIT if character.isdigit() else _UPPER
    return _PUNCTUATION if character in ".,;:?'\"()-" else _SYMBOL


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


class JunkLabeller:
    """Detects symbol noise, excessive capitals or exclamations, non-prose lists and repetition."""

    def __init__(self, texts: pa.Array):
        self.words = words = EncodedWords.split(texts, WHITE_SPACE_TABLE)
        data, offsets = buffers(words.distinct)
        classes = _BYTE_CLASSES[data]
        self._lengths = np.diff(offsets)
        self._last = data[offsets[1:] - 1]
        self._lower, self._upper, self._digits, self._symbols = (
            segment_sums(classes == byte_class, offsets)
            for byte_class in (_LOWER, _UPPER, _DIGIT, _SYMBOL)
        )

    def votes(self) -> np.ndarray:
        """Return the label matrix, with one row per text and one column per rule."""
        words = self.words
        n_words = np.maximum(self.words.counts, 1)

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return words.sums(mask) / n_words

        text_word_keys = np.unique(
            words.owners << 32 | words.codes, return_counts=True
        )[0]
        n_distinct = np.bincount(text_word_keys >> 32, minlength=len(n_words))
        is_plain = (self._lower > 0) & (self._symbols == 0)
        flags = [
            words.sums(self._symbols) > 0.1 * words.sums(self._lengths),
            word_fraction(self._symbols > 0) > 0.3,
            word_fraction(self._lower + self._upper == 0) > 0.3,
            word_fraction(is_plain) < 0.6,
            word_fraction((self._upper > 1) & (self._upper > self._lower)) > 0.5,
            word_fraction(self._last == ord("!")) > 0.3,
            segment_sums(self._stutters, words.bounds) > 0.3 * n_words,
            segment_sums(self._echoes, words.bounds) > 0.5 * n_words,
            n_distinct < n_words**0.72,
            n_distinct < 0.2 * np.minimum(n_words, 1000),
        ]
        votes = np.where(np.stack(flags, axis=1), FLAG, PASS)
        return np.where((words.counts < FEW_WORDS)[:, None], ABSTAIN, votes)

    def features(self) -> SparseFeatures:
        """Return the frequencies of word shapes, consecutive duplicates and repeated trigrams."""
        words = self.words
        shapes = np.where(_BYTE_CLASSES[self._last] > _DIGIT, self._last, 0).astype(
            np.int64
        )
        class_counts = (self._lower, self._upper, self._digits, self._symbols)
        for count, cap in zip(class_counts, (1, 2, 1, 3), strict=True):
            shapes = 4 * shapes + np.minimum(count, cap)
        feature_ids = [shapes[words.codes], -1 - self._stutters - 2 * self._echoes]
        hashes = mix64(np.concatenate(feature_ids).view(np.uint64))
        counts = SparseFeatures.count(
            np.tile(words.owners, 2), hashes, len(words.counts)
        )
        normalized = counts.values * counts.per_entry(10 / (words.counts + FEW_WORDS))
        return replace(counts, values=normalized.astype(np.float32))

    @cached_property
    def _stutters(self) -> np.ndarray:
        """Mask of words that equal the previous word."""
        codes = self.words.codes
        text_idx = self.words.owners
        return (np.diff(codes, prepend=-1) == 0) & (np.diff(text_idx, prepend=-1) == 0)

    @cached_property
    def _echoes(self) -> np.ndarray:
        """Mask of words that start a trigram occurring more than once in the same text."""
        text_idx = self.words.owners
        trigrams = ngram_hashes(self.words.hashes, 3) + text_idx[:-2].view(np.uint64)
        order = np.argsort(trigrams)
        equals_next = np.diff(trigrams[order]) == 0
        is_repeated = np.zeros(len(text_idx), bool)
        is_repeated[order[1:][equals_next]] = is_repeated[order[:-1][equals_next]] = (
            True
        )
        is_repeated[:-2] &= text_idx[:-2] == text_idx[2:]
        return is_repeated


class NoiseLabeller:
    """Detects noise from character-level signals, which apply regardless of word count."""

    def __init__(self, words: EncodedWords):
        data, offsets = buffers(words.distinct)
        classes = _BYTE_CLASSES[data]
        is_repeat = np.zeros(len(data), bool)
        is_repeat[2:] = (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
        is_repeat[offsets[:-1]] = is_repeat[offsets[:-1] + (np.diff(offsets) > 1)] = (
            False
        )
        self._size = words.sums(np.diff(offsets))
        self._symbols, self._others, self._repeats = (
            words.sums(segment_sums(mask, offsets))
            for mask in (classes == _SYMBOL, classes > _UPPER, is_repeat)
        )

    def votes(self) -> np.ndarray:
        """Return the label matrix, with one row per text and one column per rule."""
        symbols, non_letters, repeats = self._shares()
        flags = [
            symbols > 0.08,
            symbols > 0.2,
            non_letters > 0.25,
            non_letters > 0.5,
            repeats > 0.05,
        ]
        return np.where(np.stack(flags, axis=1), FLAG, PASS)

    def features(self) -> SparseFeatures:
        """Return each ratio's excess over several thresholds, so more noise never scores lower."""
        excess = np.maximum(self._shares().T[:, :, None] - _NOISE_LEVELS, 0)
        text_idx, feature_idx = np.nonzero(
            excess := excess.reshape(len(self._size), -1)
        )
        bounds = np.searchsorted(text_idx, np.arange(len(excess) + 1))
        values = (100 * excess[text_idx, feature_idx]).astype(np.float32)
        return SparseFeatures(feature_idx.astype(np.int32), values, bounds)

    def _shares(self) -> np.ndarray:
        """Return the ratios of symbols, non-letters and characters equal to the previous two."""
        counts = np.stack([self._symbols, self._others, self._repeats])
        return counts / (self._size + _ASSUMED_LETTERS)


@dataclass(frozen=True)
class Lexicon:
    """Hashed vocabulary learned from labelled texts: `sure` and `suspect` words, and word `stems`."""

    sure: np.ndarray = field(default_factory=partial(np.empty, 0, np.uint64))
    suspect: np.ndarray = field(default_factory=partial(np.empty, 0, np.uint64))
    stems: np.ndarray = field(default_factory=partial(np.empty, 0, np.uint64))


def stem_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word without its last two characters, so inflected forms often share a hash."""
    return hash_strings(pc.utf8_slice_codeunits(words, 0, -2))


class AbuseLabeller:
    """Detects abuse with four rules over disjoint vocabularies and two word-proximity rules."""

    def __init__(self, texts: pa.Array, lexicon: Lexicon):
        self.words = EncodedWords.split(texts, ALPHANUMERIC_TABLE)
        self._lexicon = lexicon
        self._hashes = hash_strings(self.words.distinct)
        self._is_insult = np.isin(self._hashes, hash_strings(pa.array(INSULTS)))

    def votes(self) -> np.ndarray:
        """Return the label matrix, with one row per text and one column per rule."""
        words, lexicon = self.words, self._lexicon
        is_abusive = self._is_insult | np.isin(self._hashes, lexicon.sure)
        is_suspect = np.isin(self._hashes, lexicon.suspect) & ~is_abusive
        is_stem_match = (
            np.isin(stem_hashes(words.distinct), lexicon.stems)
            & ~is_abusive
            & ~is_suspect
        )
        is_second_person = np.isin(self._hashes, hash_strings(pa.array(READER)))
        flags = [
            words.sums(self._is_insult) > 0,
            words.sums(is_abusive & ~self._is_insult) > 0,
            words.sums(is_suspect) > _TELLING_SHARE * words.counts,
            words.sums(is_stem_match) > _TELLING_SHARE * words.counts,
            self._follows(
                is_abusive, is_abusive | is_suspect | is_stem_match, _BURST_WORDS
            ),
            self._follows(is_abusive, is_second_person, _ADDRESS_WORDS),
        ]
        return np.where(np.stack(flags, axis=1), FLAG, PASS)

    def _follows(
        self, is_later: np.ndarray, is_earlier: np.ndarray, max_distance: int
    ) -> np.ndarray:
        """Flag texts where an `is_later` word follows an `is_earlier` word within `max_distance`."""
        words = self.words
        later, earlier = (
            np.flatnonzero(mask[words.codes]) for mask in (is_later, is_earlier)
        )
        nearest = np.append(-1, earlier)[np.searchsorted(earlier, later)]
        text_idx = words.owners[later]
        is_close = nearest >= np.maximum(later - max_distance, words.bounds[text_idx])
        return np.bincount(text_idx[is_close], minlength=len(words.counts)) > 0

    def features(self) -> SparseFeatures:
        """Return hashed bag-of-words counts and a count of known insults, each capped at four."""
        words = self.words
        insult_text_idx = words.owners[self._is_insult[words.codes]]
        hashes = np.append(words.hashes, np.zeros(len(insult_text_idx), np.uint64))
        counts = SparseFeatures.count(
            np.append(words.owners, insult_text_idx), hashes, len(words.counts)
        )
        return replace(counts, values=np.minimum(counts.values, 4))
