"""Minimal perfect hash function (MPHF): maps `n` distinct 64-bit keys one-to-one to `[0, n)`.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Keys are hashed into a bit array with two bits per key. Collision-free keys set their bit, and
colliding keys fall through to the next, smaller level. A key's slot is the rank of its bit (the
number of set bits before it). A lookup takes 1.6 probes on average, regardless of `n`.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from jobledger.llm.words import mix64

# Each level places about 60% of the remaining keys, so this limit is not reached in practice.
MAX_LEVELS = 64

# A 64-bit word of the bit array, and the cumulative popcount of all preceding words.
WORD = np.dtype([("bits", "<u8"), ("rank", "<i8")])


@dataclass(frozen=True)
class PerfectHash:
    """A multi-level MPHF. `level_words` holds level sizes; `words` only needs array indexing."""

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function from distinct unsigned keys."""
        level_words = np.zeros(MAX_LEVELS, "<i8")
        levels = [np.empty(0, "<u8")]
        for level in range(MAX_LEVELS):
            if not len(keys):
                break
            level_words[level] = len(keys) // 32 + 1
            positions = _bit_positions(keys, level, level_words[level])
            collision_free = (
                np.bincount(positions, minlength=64 * level_words[level]) == 1
            )
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            keys = keys[~collision_free[positions]]
        if len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        words = np.zeros(level_words.sum(), WORD)
        words["bits"] = np.concatenate(levels)
        words["rank"][1:] = np.cumsum(np.bitwise_count(words["bits"]), dtype=np.int64)[
            :-1
        ]
        return cls(level_words, words)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. Unknown keys return an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_words):
            if not size or not len(pending):
                break
            positions = _bit_positions(keys[pending], level, size)
            words = self.words[level_offset + positions // 64]
            bit = np.uint64(1) << (positions % 64).astype(np.uint64)
            is_set = words["bits"] & bit != 0
            ranks = words["rank"] + np.bitwise_count(
                words["bits"] & (bit - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level)) % np.uint64(64 * n_words)).astype(
        np.int64
    )
