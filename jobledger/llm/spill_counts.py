"""Count id pairs across a corpus in bounded memory, and join the counts back to each text.

1. Each task buffers (pair, text) records. When the buffer is full, it radix-partitions them by the
   low digit of the pair's major id and *spills* each partition as a sorted, zstd-compressed *run*.
2. Each digit's runs are combined by a k-way heap merge, in as many passes as needed to bound k.
   A run stores one pre-aggregated count per pair, separately from its records. Only these counts
   are shuffled, so a pair that occurs in every text does not cause skew.
3. Pairs are sorted by major id, so the final merge sees each id's pairs consecutively and knows
   their maximum count as soon as the next id starts.
4. The runs are re-read without being shuffled, and their records map the counts back to the texts.
"""

import heapq
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.corpus import map_batches

# Pair occurrences buffered per task, average runs per merge, and number of radix partitions.
BUFFER_PAIRS = 1 << 21
FAN_IN = 256
RADIX = 16

RUN_FIELDS = "digit long, first_row long, pairs binary, records binary"

# A record is packed into one sortable integer: major id, minor id, and text index within the spill.
ID_BITS, _TEXT_BITS = 21, 21

_ENTRY = struct.Struct("<qq")
_ENTRIES_PER_READ = 4096


class PairSpillBuffer:
    """Buffers the pairs of consecutively numbered texts and spills them as sorted runs."""

    def __init__(self, capacity: int = BUFFER_PAIRS):
        self._capacity, self._records = capacity, []
        self._first_row = self._texts = self._size = 0

    def add(
        self, rows: np.ndarray, sizes: np.ndarray, major: np.ndarray, minor: np.ndarray
    ) -> None:
        """Buffer the pairs of the next batch of texts, where text `rows[i]` has `sizes[i]` pairs."""
        if not self._texts:
            self._first_row = int(rows[0])
        pairs = major.astype(np.int64) << ID_BITS | minor
        self._records.append(
            pairs << _TEXT_BITS | np.repeat(rows - self._first_row, sizes)
        )
        self._texts, self._size = self._texts + len(rows), self._size + len(pairs)

    @property
    def is_full(self) -> bool:
        return self._size >= self._capacity or self._texts >= 1 << (_TEXT_BITS - 1)

    def spill(self) -> Iterator[tuple[int, int, bytes, bytes]]:
        """Flush the buffer, yielding one run per non-empty partition as a `RUN_FIELDS` tuple."""
        buffered = np.concatenate([np.empty(0, np.int64), *self._records])
        self._records, self._texts, self._size = [], 0, 0
        records, counts = np.unique(buffered, return_counts=True)
        digits = ((records >> (ID_BITS + _TEXT_BITS)) % RADIX).astype(np.uint8)
        digit_order = np.argsort(digits, kind="stable")
        ends = np.cumsum(np.bincount(digits, minlength=RADIX)).tolist()
        for digit, (start, stop) in enumerate(pairwise([0, *ends])):
            if start < stop:
                indices = digit_order[start:stop]
                yield digit, self._first_row, *_pack_run(
                    records[indices], counts[indices]
                )


def _pack_run(records: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Encode a run's pair totals and its record data (records per pair, text indices, counts)."""
    pairs = records >> _TEXT_BITS
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    entries = np.stack([pairs[starts], np.add.reduceat(counts, starts)], axis=1).astype(
        "<i8"
    )
    text_deltas = np.diff(records & ((1 << _TEXT_BITS) - 1), prepend=0)
    values = np.concatenate(
        [np.diff(starts, append=len(pairs)), text_deltas, counts]
    ).astype("<i4")
    # Byte-shuffle: the values are small, so grouping their high bytes compresses much better.
    byte_planes = values.view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(entries.tobytes(), 1), zstandard.compress(
        byte_planes.tobytes(), 1
    )


def _unpack_run(pairs: bytes, records: bytes) -> tuple[np.ndarray, ...]:
    """Decode a run into its pair keys, records per pair, and each record's text index and count."""
    keys = np.frombuffer(zstandard.decompress(pairs), "<i8")[::2]
    byte_planes = np.frombuffer(zstandard.decompress(records), np.uint8).reshape(4, -1)
    values = np.ascontiguousarray(byte_planes.T).view("<i4").ravel()
    text_deltas, counts = values[len(keys) :].reshape(2, -1)
    return keys, values[: len(keys)], np.cumsum(text_deltas), counts.astype(np.int64)


def merge_runs(runs: Iterable[bytes]) -> Iterator[tuple[int, int]]:
    """Yield each distinct pair and its total count in sorted order, decompressing runs lazily."""

    def iter_entries(run: bytes) -> Iterator[tuple[int, int]]:
        reader = zstandard.ZstdDecompressor().stream_reader(run)
        while block := reader.read(_ENTRIES_PER_READ * _ENTRY.size):
            yield from _ENTRY.iter_unpack(block)

    for pair, group in groupby(heapq.merge(*map(iter_entries, runs)), itemgetter(0)):
        yield pair, sum(count for _, count in group)


def count_pairs(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return each pair's `major`, `minor`, `count` and `is_best` (top count for its major id)."""
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")

    def emit_merged_run(
        digit: int, batch: int, pair_counts: Iterator[tuple[int, int]]
    ) -> Iterator[list]:
        entries = np.fromiter(chain.from_iterable(pair_counts), "<i8")
        yield [[digit], [batch], [zstandard.compress(entries.tobytes(), 1)]]

    def emit_final_counts(
        digit: int, batch: int, pair_counts: Iterator[tuple[int, int]]
    ) -> Iterator[list]:
        for rows in batched(_flag_best_pairs(pair_counts), _ENTRIES_PER_READ):
            yield list(zip(*rows, strict=True))

    runs = runs.select("digit", F.col("first_row").alias("batch"), "pairs")
    runs_per_digit = runs.groupBy("digit").count().agg(F.max("count")).first()[0] or 0
    while runs_per_digit > fan_in:
        runs_per_digit = -(-runs_per_digit // fan_in)
        runs = _merge_pass(
            runs,
            runs_per_digit,
            emit_merged_run,
            "digit long, batch long, pairs binary",
        )
    return _merge_pass(
        runs,
        1,
        emit_final_counts,
        "major long, minor long, count long, is_best boolean",
    )


def _merge_pass(
    runs: DataFrame, n_batches: int, emit: Callable, schema: str
) -> DataFrame:
    """Hash-partition each digit's runs into `n_batches`, merge each batch and pass it to `emit`."""

    def merge_partition(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        run_rows = (
            run for record_batch in record_batches for run in record_batch.to_pylist()
        )
        for key, group in groupby(run_rows, itemgetter("digit", "batch")):
            yield from emit(*key, merge_runs([run["pairs"] for run in group]))

    batched_runs = runs.withColumn(
        "batch", F.pmod(F.xxhash64("batch"), F.lit(n_batches))
    )
    partitioned_runs = batched_runs.repartition("digit", "batch").sortWithinPartitions(
        "digit", "batch"
    )
    return map_batches(partitioned_runs, merge_partition, schema)


def _flag_best_pairs(
    pair_counts: Iterator[tuple[int, int]],
) -> Iterator[tuple[int, int, int, bool]]:
    for major, group in groupby(pair_counts, lambda entry: entry[0] >> ID_BITS):
        counts = dict(group)
        max_count = max(counts.values())
        for pair, count in counts.items():
            yield major, pair & ((1 << ID_BITS) - 1), count, count == max_count


def pair_stats_per_row(runs: DataFrame, counts: pa.Table) -> DataFrame:
    """Sum `is_best` as `n_best` and `count` as `count_sum` over each `row`'s pair occurrences.

    Only rows with pairs are guaranteed to appear. `counts` is the output of `count_pairs`. It is
    broadcast, so the caller must ensure that its size is bounded.
    """
    keys = counts["major"].to_numpy() << ID_BITS | counts["minor"].to_numpy()
    order = np.argsort(keys)
    stats = np.stack(
        [counts[name].to_numpy().astype(np.int64) for name in ("is_best", "count")]
    )
    stats_broadcast = runs.sparkSession.sparkContext.broadcast(
        (keys[order], stats[:, order])
    )

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        keys, stats = stats_broadcast.value
        for run in (run for batch in batches for run in batch.to_pylist()):
            pairs, sizes, text_indices, occurrences = _unpack_run(
                run["pairs"], run["records"]
            )
            sums = np.zeros((2, text_indices.max() + 1), np.int64)
            for total, pair_values in zip(
                sums, stats[:, np.searchsorted(keys, pairs)], strict=True
            ):
                np.add.at(
                    total, text_indices, occurrences * np.repeat(pair_values, sizes)
                )
            yield [run["first_row"] + np.arange(sums.shape[1]), *sums]

    schema = "row long, n_best long, count_sum long"
    partial_sums = map_batches(
        runs.select("first_row", "pairs", "records"), compute_partial_sums, schema
    )
    return partial_sums.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
    )
