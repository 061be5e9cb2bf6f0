"""Shingle sets, their min-max signatures, and exact comparison within a bounded block of texts.

Min-max hashing (Ji et al., "Min-max hash for Jaccard similarity", 2013) keeps the minimum and the
maximum of a set under each permutation. Each matches between two sets with a probability equal to
their Jaccard similarity, so a signature needs half as many permutations as MinHash.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from jobledger.llm.words import (
    WHITE_SPACE_LOWER_TABLE,
    EncodedWords,
    sizes_to_offsets,
    ngram_hashes,
    mix64,
    concat_ranges,
    segment_sums,
)


@dataclass(frozen=True)
class Similarity:
    """Match texts whose `shingle_words`-word shingles have at least `percent` Jaccard similarity.

    The LSH bands are sized so that a pair exactly at the threshold shares no bucket with
    probability `miss_rate`. This false negative rate falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent < 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must lie between 0 and 100, and a shingle needs a word"
            )

    @property
    def band_rows(self) -> int:
        """Rows per band, sized for a per-band collision probability near 25% at the threshold."""
        return max(1, int(math.log(0.25) / math.log(self.percent / 100)))

    @property
    def bands(self) -> int:
        """Number of bands. Always even: half hold minima and half hold maxima."""
        collision_prob = (self.percent / 100) ** self.band_rows
        return 2 * math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob) / 2)

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and the offsets that delimit them.

        A non-blank text with fewer than `shingle_words` words yields one shingle of all its words.
        """
        words = EncodedWords.split(texts, WHITE_SPACE_LOWER_TABLE)
        padding = self.shingle_words - 1
        padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
        sizes = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        starts = words.bounds[:-1] + padding * np.arange(len(sizes))
        offsets = sizes_to_offsets(sizes)
        hashes = ngram_hashes(padded, self.shingle_words)[concat_ranges(starts, sizes)]
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return hashes[is_first[:-1]], sizes_to_offsets(segment_sums(is_first, offsets))

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a signature column per set: its minima under all permutations, then its maxima."""
        num_perms = self.bands // 2 * self.band_rows
        is_nonempty = np.diff(offsets) > 0
        multipliers = (
            mix64(np.arange(1, num_perms + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][is_nonempty]
        extrema = np.zeros((2, num_perms, len(is_nonempty)), np.uint32)
        permuted = np.empty_like(values)
        for i, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            extrema[0, i, is_nonempty] = np.minimum.reduceat(permuted, starts)
            extrema[1, i, is_nonempty] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(2 * num_perms, len(is_nonempty))

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's shingle count, 128-bit shingle set digest and bucket in each band."""
        shingles, offsets = self.shingles(texts)
        banded = self.signatures(shingles, offsets).reshape(
            self.bands, self.band_rows, len(texts)
        )
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None]
        for row in range(self.band_rows):
            buckets = mix64(buckets + banded[:, row])
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets)
        ]
        flat_buckets = buckets.T.ravel().view(np.int64)
        return [
            np.diff(offsets),
            digests,
            pa.FixedSizeListArray.from_arrays(flat_buckets, self.bands),
        ]

    def connect(
        self,
        texts: pa.Array,
        buckets: np.ndarray,
        labels: np.ndarray,
        sides: np.ndarray | None,
    ) -> np.ndarray:
        """Merge the labels of texts that share a bucket and match by exact Jaccard similarity.

        A merge keeps the smallest label. Texts that already share a label are not compared. If
        `sides` is given, only texts from different sides are compared.
        """
        shingles, offsets = self.shingles(texts)
        _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        is_shared = counts[codes] > 1
        sizes = np.diff(offsets)
        shared_counts = segment_sums(is_shared, offsets)
        codes = codes[is_shared]
        starts = sizes_to_offsets(shared_counts)
        in_current = np.zeros(len(counts), bool)
        labels = labels.copy()
        # Skip texts with too many unshared shingles to reach the threshold with any other text.
        eligible = np.flatnonzero(100 * shared_counts >= self.percent * sizes)
        for i, current in enumerate(eligible[:-1].tolist()):
            candidates = eligible[i + 1 :]
            candidates = candidates[labels[candidates] != labels[current]]
            if sides is not None:
                candidates = candidates[sides[candidates] != sides[current]]
            candidates = candidates[
                (buckets[candidates] == buckets[current]).any(axis=1)
            ]
            if not len(candidates):
                continue
            current_codes = codes[starts[current] : starts[current + 1]]
            in_current[current_codes] = True
            in_both = in_current[
                codes[concat_ranges(starts[candidates], shared_counts[candidates])]
            ]
            in_current[current_codes] = False
            overlap = segment_sums(in_both, sizes_to_offsets(shared_counts[candidates]))
            is_match = 100 * overlap >= self.percent * (
                sizes[candidates] + sizes[current] - overlap
            )
            merged_labels = np.append(labels[candidates[is_match]], labels[current])
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return labels
