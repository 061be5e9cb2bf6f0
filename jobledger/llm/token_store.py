"""Store token ids in raw binary shards, with constant-time lookup by document id.

A store is a directory with three kinds of file:

- `shard-*.bin`: raw little-endian token ids, concatenated in ascending `doc_id` order.
- `index-*.mph`: one hash partition of the index. It holds the level sizes and words of a minimal
  perfect hash, followed by one entry per slot: `doc_id` fingerprint, shard, offset and length.
- `manifest.json`: the token id dtype and the names of the files above.

Each task attempt writes to a unique file name. The manifest is written last and lists only the
attempts that Spark accepted, so a lost executor can leave an orphan file but never a corrupt store.
Tasks access the directory through `pyarrow.fs`, which must support its URI scheme.
"""

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger import files
from jobledger.llm.corpus import (
    map_batches,
    split_batches_by_size,
    slice_by_size,
    sanitized_text,
)
from jobledger.llm.perfect_hash import MAX_LEVELS, WORD, PerfectHash
from jobledger.llm.vocabularies import WORD_BPE, WordTokenizer, read_tokenizer
from jobledger.llm.words import sizes_to_offsets, buffers, from_buffers, mix64
from jobledger.llm.workers import loaded
from jobledger.scratch import materialize, temporary_results

MANIFEST = "manifest.json"

# Upper bound on the average amount of input text per shard.
SHARD_TEXT_BYTES = 1 << 30

# An index partition must fit in one task's memory, so partitions are added beyond this size.
KEYS_PER_PART = 1_000_000

# The fingerprint is a bijective hash of `doc_id`, so lookups have no false positives.
ENTRY = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")]
)

_LOCATION_FIELDS = "doc_id long, shard long, offset long, n_tokens long"
_SPARK_HASH_SEED = 42


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str = WORD_BPE,
    end_token_id: int = 1,
    shards: int | None = None,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> "TokenStore":
    """Tokenize each text, append `end_token_id`, and write the shards and index to `folder`.

    If `shards` is not given, an extra scan measures the total text size. The store then gets one
    shard per `shard_text_bytes`, and at least one per core.

    Null or empty text is stored as just the end token. Rows are deduplicated by `doc_id`, keeping
    the text that sorts first. Rows with a null `doc_id` cannot be looked up and are dropped.
    Empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder, content = files.qualify_path(spark, folder), read_tokenizer(tokenizer)
    if files.glob_paths(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} holds a store already")
    id_type = WordTokenizer(content).id_type
    tokenizer_broadcast = spark.sparkContext.broadcast(content)
    texts_df = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    texts_df = texts_df.filter(F.col("doc_id").isNotNull())
    shards = shards or _estimate_shard_count(texts_df, shard_text_bytes)
    sorted_df = texts_df.repartitionByRange(shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    written_df = map_batches(
        sorted_df,
        lambda batches: _write_shard(
            batches,
            folder,
            loaded(WordTokenizer, tokenizer_broadcast.value),
            end_token_id,
        ),
        f"{_LOCATION_FIELDS}, file string",
    )
    with temporary_results():
        locations_df = materialize(written_df, "token-places")
        shard_stats = (
            locations_df.groupBy("shard", "file")
            .agg(F.sum("n_tokens"), F.count("*"))
            .collect()
        )
        n_partitions = max(
            len(shard_stats),
            math.ceil(sum(row[3] for row in shard_stats) / KEYS_PER_PART),
            1,
        )
        partitioned_df = locations_df.drop("file").repartitionById(
            n_partitions, _hash_partition_id("doc_id", n_partitions)
        )
        index_rows = map_batches(
            partitioned_df,
            lambda batches: _write_index(batches, folder),
            "part long, file string",
        ).collect()

    n_shards = max((row["shard"] for row in shard_stats), default=0) + 1
    shard_files = [None] * n_shards
    shard_sizes = [0] * n_shards
    index_files = [None] * n_partitions
    for shard_id, file, n_tokens, _ in shard_stats:
        shard_files[shard_id], shard_sizes[shard_id] = file, n_tokens
    for partition_id, file in index_rows:
        index_files[partition_id] = file
    store = TokenStore(
        folder, id_type, shard_files, [0, *accumulate(shard_sizes)], index_files
    )
    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    files.create_file_atomically(spark, f"{folder}/{MANIFEST}", json.dumps(manifest))
    return store


@dataclass(frozen=True)
class TokenStore:
    """Reads a store. `shard_starts` holds each shard's global token offset, then the total."""

    folder: str
    id_type: str
    shard_files: list[str | None]
    shard_starts: list[int]
    index_files: list[str | None]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the store in `folder` from its manifest."""
        manifest = files.read_text(spark, f"{folder}/{MANIFEST}")
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no finished store")
        return cls(files.qualify_path(spark, folder), **json.loads(manifest))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes a few small reads at any store size."""
        key = np.array([doc_id], "<i8")
        key_hash = xxhash.xxh64_intdigest(key.tobytes(), _SPARK_HASH_SEED)
        name = self.index_files[
            (key_hash - (key_hash >> 63 << 64)) % len(self.index_files)
        ]
        if name is None:
            return None
        with _open_input(self.folder, name) as index:
            _, entries = _lookup_entries(
                lambda *args: _FileBackedArray(index, *args), key
            )
        for entry in entries:
            with _open_input(self.folder, self.shard_files[entry["shard"]]) as shard:
                return np.frombuffer(self._payload(shard, entry), self.id_type)
        return None

    def read(self, keys: DataFrame) -> DataFrame:
        """Look up the distinct `doc_id`s of `keys` in the index and read the matching documents.

        Returns `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`, packed
        as little-endian unsigned 32-bit integers.
        """
        n_partitions = len(self.index_files)
        doc_ids_df = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        partitioned_df = doc_ids_df.repartitionById(
            n_partitions, _hash_partition_id("doc_id", n_partitions)
        )
        locations_df = (
            map_batches(partitioned_df, self._locate, _LOCATION_FIELDS)
            .repartitionById(len(self.shard_files), F.col("shard").cast("int"))
            .sortWithinPartitions("offset")
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(locations_df, self._fetch, schema)

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        name = self.index_files[TaskContext.get().partitionId()]
        if name is None:
            return
        with _open_input(self.folder, name) as index:
            content = index.read()
        for batch in batches:
            keys = batch["doc_id"].to_numpy()
            matched_idx, entries = _lookup_entries(
                lambda *args: np.frombuffer(content, *args), keys
            )
            yield [
                keys[matched_idx],
                entries["shard"],
                entries["offset"],
                entries["n_tokens"],
            ]

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            shard_id = batch["shard"][0].as_py()
            sizes = batch["n_tokens"].to_numpy()
            with _open_input(self.folder, self.shard_files[shard_id]) as shard:
                for row_slice in slice_by_size(sizes):
                    rows = batch[row_slice]
                    raw = b"".join(
                        self._payload(shard, entry) for entry in rows.to_pylist()
                    )
                    ids = np.frombuffer(raw, self.id_type).astype("<u4")
                    starts = self.shard_starts[shard_id] + rows["offset"].to_numpy()
                    packed = from_buffers(ids, 4 * sizes_to_offsets(sizes[row_slice]))
                    yield [rows["doc_id"], starts, sizes[row_slice], packed]

    def _payload(self, shard: pa.NativeFile, entry) -> bytes:
        itemsize = np.dtype(self.id_type).itemsize
        return shard.read_at(
            int(entry["n_tokens"]) * itemsize, int(entry["offset"]) * itemsize
        )


class _FileBackedArray:
    """An on-disk array that reads only the requested elements."""

    def __init__(self, file: pa.NativeFile, dtype: np.dtype, count: int, offset: int):
        self._file = file
        self._dtype = dtype
        self._offset = offset

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        itemsize = self._dtype.itemsize
        chunks = [
            self._file.read_at(itemsize, self._offset + itemsize * int(i))
            for i in places
        ]
        return np.frombuffer(b"".join(chunks), self._dtype)


def _lookup_entries(read_array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and index entries of the keys that are found.

    `read_array(dtype, count, offset)` reads an array from the index file.
    """
    header = np.dtype([("level_words", "<i8", MAX_LEVELS)])
    level_words = read_array(header, 1, 0)[np.array([0])]["level_words"][0]
    n_words = int(level_words.sum())
    perfect_hash = PerfectHash(level_words, read_array(WORD, n_words, header.itemsize))
    slots = perfect_hash.slots(keys.view(np.uint64))
    candidates = np.flatnonzero(slots >= 0)
    entries = read_array(ENTRY, -1, header.itemsize + n_words * WORD.itemsize)[
        slots[candidates]
    ]
    is_match = entries["fingerprint"] == mix64(keys[candidates].view(np.uint64))
    return candidates[is_match], entries[is_match]


def _estimate_shard_count(texts_df: DataFrame, shard_text_bytes: int) -> int:
    """Estimate the shard count from text size, adding a byte per end token so empty texts count."""
    (total_bytes,) = texts_df.agg(
        F.sum(F.octet_length("text").cast("long") + 1)
    ).first()
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil((total_bytes or 0) / shard_text_bytes), parallelism)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: WordTokenizer,
    end_token_id: int,
) -> Iterator[list]:
    chunks = split_batches_by_size(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    itemsize = np.dtype(tokenizer.id_type).itemsize
    name = f"shard-{shard_id:06}-{uuid.uuid4().hex}.bin"
    tokens_written = 0
    prev_key = None
    with _open_output(folder, name) as file:
        for rows in chain([first_chunk], chunks):
            keys = rows["doc_id"].to_numpy()
            rows = rows.filter(np.append(keys[0] != prev_key, keys[1:] != keys[:-1]))
            prev_key = keys[-1]
            data, offsets = buffers(tokenizer.encode(rows["text"]))
            file.write(
                np.insert(
                    data.view(tokenizer.id_type), offsets[1:] // itemsize, end_token_id
                )
            )
            sizes = np.diff(offsets) // itemsize + 1
            bounds = tokens_written + sizes_to_offsets(sizes)
            tokens_written = bounds[-1]
            yield [
                rows["doc_id"],
                [shard_id] * len(rows),
                bounds[:-1],
                sizes,
                [name] * len(rows),
            ]


def _write_index(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[list]:
    if not (batches := list(batches)):
        return
    locations = pa.Table.from_batches(batches)
    partition_id = TaskContext.get().partitionId()
    keys = locations["doc_id"].to_numpy().view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    entries = np.zeros(len(keys), ENTRY)
    slots = perfect_hash.slots(keys)
    entries["fingerprint"][slots] = mix64(keys)
    for field in ("shard", "offset", "n_tokens"):
        entries[field][slots] = locations[field].to_numpy()
    name = f"index-{partition_id:06}-{uuid.uuid4().hex}.mph"
    with _open_output(folder, name) as file:
        for section in (perfect_hash.level_words, perfect_hash.words, entries):
            file.write(section.tobytes())
    yield [[partition_id], [name]]


def _hash_partition_id(key: str, n_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_partitions)).cast("int")


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def _open_input(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(folder)
    return file_system.open_input_file(f"{path}/{name}")


def _open_output(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    return file_system.open_output_stream(f"{path}/{name}", compression=None)
