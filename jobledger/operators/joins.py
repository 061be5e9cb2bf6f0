"""Skew-resistant joins that avoid sending all rows of a hot key to one task.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
Here one side is nearly always an aggregate, so hot keys bypass the shuffle instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.operators.filters import KeyBloomFilter
from jobledger.operators.sizing import input_bytes
from jobledger.scratch import materialize

# A key is hot if its row count exceeds this session setting.
HOT_KEY_SETTING = "spark.jobledger.hotKeyRows"
HOT_KEY_ROWS = 100_000

# Caps the size of every broadcast. Any other key has at most 1/10,000 of the rows and uses the
# regular shuffle join, so the cap affects only the join strategy, never the result.
MAX_HOT_KEYS = 10_000

# Inputs smaller than this many bytes times the hot key threshold are too small for skew to matter.
_BYTES_PER_ROW = 64

_SAMPLES_PER_HOT_KEY = 100

_HOT_KEY = "_hot_key"


class HotKeys:
    """The keys, including null, with more than `threshold` rows. Evaluated lazily at query time."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], threshold: int):
        key_struct = F.struct(*keys)
        self._is_listed = key_struct == F.col(_HOT_KEY)
        self._listed = F.broadcast(
            rows.groupBy(*keys)
            .agg(F.count("*").alias("_rows"))
            .filter(F.col("_rows") > threshold)
            .orderBy(F.desc("_rows"), *keys)
            .limit(MAX_HOT_KEYS)
            .select(key_struct.alias(_HOT_KEY))
        )

    def hot(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return rows.join(self._listed, self._is_listed, "left_semi")

    def cold(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return rows.join(self._listed, self._is_listed, "left_anti")


def get_hot_key_threshold(rows: DataFrame) -> int:
    """Return the session's row count threshold for hot keys."""
    return int(rows.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is too small (a few MB) to justify skew handling or prefiltering."""
    return input_bytes(rows) <= get_hot_key_threshold(rows) * _BYTES_PER_ROW


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the hot keys of `rows`, or None if its input is too small to be worth checking."""
    return None if is_small(rows) else HotKeys(rows, keys, get_hot_key_threshold(rows))


def has_hot_keys(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Eagerly check a small sample of `rows` for a key that is hot or close to the threshold."""
    if is_small(rows):
        return False
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / get_hot_key_threshold(rows))
    counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return not counts.filter(
        F.col("count") > fraction * get_hot_key_threshold(rows) / 2
    ).isEmpty()


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on `keys`, keeping one copy of the key columns. Null-safe if `nulls_match` is set."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup table with at most one row per key.

    Hot keys use a broadcast join, with one lookup row per hot key, so their rows are not shuffled.
    Other keys use a regular join. `how` is inner, left, left_semi or left_anti; for the last two,
    `lookup` may contain duplicate keys. `keys_from` is an optional DataFrame for hot key detection
    that is cheaper to compute than `rows` and has the same hot keys.
    """
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*keys).distinct()
    hot_keys = find_hot_keys(rows if keys_from is None else keys_from, keys)
    if hot_keys is None:
        return join_on(rows, lookup, keys, how, nulls_match)
    cold_joined = join_on(hot_keys.cold(rows), lookup, keys, how, nulls_match)
    hot_lookup = F.broadcast(hot_keys.hot(lookup))
    return cold_joined.unionByName(
        join_on(hot_keys.hot(rows), hot_lookup, keys, how, nulls_match)
    )


class HotColdSplit:
    """Materialized rows, split once into hot and cold keys for repeated `lookup_join`-style joins."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._cold = rows
        self._hot = None
        if hot_keys := find_hot_keys(rows, keys):
            self._cold = materialize(hot_keys.cold(rows), "cold-rows")
            self._hot = materialize(hot_keys.hot(rows), "hot-rows")
            self._hot_keys = materialize(self._hot.select(*keys).distinct(), "hot-keys")

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join to `lookup`, which must have at most one row per key and may be read twice."""
        cold_joined = self._cold.join(lookup, self._keys)
        if self._hot is None:
            return cold_joined
        hot_lookup = lookup.join(F.broadcast(self._hot_keys), self._keys, "left_semi")
        return cold_joined.unionByName(
            self._hot.join(F.broadcast(hot_lookup), self._keys)
        )


def make_key_prefilter(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `prefilter_by_keys` function that retains the same keys in any DataFrame."""
    return (
        (lambda rows: rows) if is_small(table) else KeyBloomFilter(batch, keys).narrow
    )


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `table` to the keys in `batch` without shuffling it. Non-matching rows may remain."""
    return make_key_prefilter(table, batch, keys)(table)


def semi_join(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows of `table` with a key in `batch`, prefiltering to reduce the shuffle."""
    # Materialize the keys so both sides come directly from a shuffle and AQE can split a hot key.
    batch_keys = materialize(
        batch.select(*keys).distinct(), "batch-keys", table.sparkSession
    )
    return prefilter_by_keys(table, batch_keys, keys).join(
        batch_keys, list(keys), "left_semi"
    )


def anti_join(batch: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `batch` whose key is not in the much larger `table`. Null keys never match.

    An anti join cannot broadcast its left side and would shuffle all keys of `table`, so `table`
    is prefiltered to the batch's keys during the scan.
    """
    existing = prefilter_by_keys(table, batch, keys)
    return lookup_join(batch, existing, keys, "left_anti").select(*batch.columns)
