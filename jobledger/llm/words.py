"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_translation_table(separators: bytes, lower: bool = True) -> bytes:
    """Build a byte table that maps `separators` to spaces and optionally lowercases ASCII."""
    table = bytes(32 if byte in separators else byte for byte in range(256))
    return table.lower() if lower else table


WHITE_SPACE_TABLE = make_translation_table(WHITE_SPACE, lower=False)
WHITE_SPACE_LOWER_TABLE = make_translation_table(WHITE_SPACE)
ALPHANUMERIC_TABLE = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data, offsets: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build an Arrow array without copying the data. This is the inverse of `buffers`."""
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, arrow_buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to zero."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][non_empty], dtype=dtype
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash for each n-gram of `size` consecutive hashes."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        ngrams *= _ODD_MULTIPLIER
        ngrams += hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch: text `i` is `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Self:
        """Apply `translation_table` to the texts and split them on whitespace."""
        data, offsets = buffers(texts)
        translated = from_buffers(
            data.tobytes().translate(translation_table), offsets, pa.large_string()
        )
        trimmed = pc.ascii_trim_whitespace(translated)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        word_counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls._encoded(word_lists.flatten(), sizes_to_offsets(word_counts))

    @classmethod
    def cut(cls, data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray) -> Self:
        """Split the texts losslessly, starting a new chunk at each byte flagged in `start_mask`."""
        is_boundary = np.append(start_mask, True)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = from_buffers(data, chunk_offsets, pa.large_string())
        return cls._encoded(chunks, np.searchsorted(chunk_offsets, offsets))

    @classmethod
    def _encoded(cls, words: pa.Array, bounds: np.ndarray) -> Self:
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_strings(self.distinct).take(self.codes)

    def sums(self, values_by_code: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Look up each word's value and sum the values per text."""
        return segment_sums(values_by_code.take(self.codes), self.bounds, dtype)

    def joined(self, values_by_code: list[bytes]) -> pa.Array:
        """Look up each word's value and concatenate the values per text."""
        data, offsets = buffers(
            pa.array(values_by_code, pa.large_binary()).take(self.codes)
        )
        return from_buffers(data, offsets[self.bounds])
