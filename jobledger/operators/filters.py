"""Prefilter a large table by the keys of a batch at scan time, without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter has at most 2^21 64-bit words, regardless of batch size. The false positive rate is
# low for batches of up to about ten million keys and increases beyond that.
_WORD_BITS = 21
MAX_FILTER_KEYS = 10_000_000
_BITS_PER_KEY = 3


class KeyBloomFilter:
    """A blocked Bloom filter of a batch's keys, including null, stored as a broadcast table of words.

    `narrow` keeps every row with a matching key, plus some false positives. Matching depends only
    on the key, so one filter retains the same keys in every table. Follow it with an exact join,
    or with processing that is safe to apply to the extra keys.
    """

    def __init__(self, batch: DataFrame, keys: Sequence[str]):
        self._key_types = {key: dict(batch.dtypes)[key] for key in keys}
        # The high bits of a key's hash select a word, and groups of six low bits select bits in it.
        key_hash = f"xxhash64({', '.join(keys)})"
        word_index = f"({key_hash} >>> {64 - _WORD_BITS})"
        bit_positions = [
            f"CAST(({key_hash} >> {6 * group}) & 63 AS INT)"
            for group in range(_BITS_PER_KEY)
        ]
        mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        self._holds_key = F.expr(
            f"{word_index} = _word AND (_bits & ({mask})) = ({mask})"
        )
        self._words = F.broadcast(
            batch.groupBy(F.expr(f"{word_index} AS _word")).agg(
                F.expr(f"bit_or({mask}) AS _bits")
            )
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the rows that `narrow` filters out."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if not self._key_types.items() <= dict(df.dtypes).items():
            raise TypeError(
                f"keys must be {self._key_types}, as other types hash differently"
            )
        return df.join(self._words, self._holds_key, how)
