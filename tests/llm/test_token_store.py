import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobledger.llm import queries
from jobledger.llm.perfect_hash import PerfectHash
from jobledger.llm.token_store import TokenStore, write_token_store
from jobledger.llm.vocabularies import BYTE_BPE, WORD_BPE, WordCache, read_tokenizer
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    collect_sorted_rows,
    sample,
)
from tests.support import get_sample_dir

REFERENCE_TOKENIZER = Tokenizer.from_buffer(read_tokenizer(WORD_BPE))


def build_token_rows(texts: dict) -> list[tuple]:
    rows, offset = [], 0
    for id_, text in sorted(texts.items()):
        token_ids = [
            *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        rows.append((id_, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()))
        offset += len(token_ids)
    return rows


@pytest.mark.parametrize("count", [1, 2, 65, 100_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.arange(count, dtype=np.uint64) * np.uint64(1 << 40)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(count))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([7, 7], np.uint64))


def test_edge_case_rows_round_trip_and_shards_store_raw_tokens_in_id_order(
    spark, tmp_path
):
    rows = [*make_edge_case_rows(), (-(2**63), "least"), (2**63 - 1, "greatest")]
    # ID 3 has two texts; the lexicographically smallest one is kept.
    expected = build_token_rows(
        {id_: text for id_, text in rows if id_ is not None} | {3: "another text"}
    )
    docs_df = documents(spark, rows)
    store_dir = str(tmp_path / "a store")
    write_token_store(docs_df, store_dir, shards=4)
    store = TokenStore.open(spark, store_dir)

    unknown_ids_df = spark.range(100, 2000).select(F.col("id").alias("doc_id"))
    assert (
        collect_sorted_rows(store.read(docs_df.select("doc_id").union(unknown_ids_df)))
        == expected
    )
    for id_, _, _, token_bytes in expected:
        assert store.get(id_).astype("<u4").tobytes() == token_bytes
    assert all(store.get(id_) is None for id_ in range(100, 300))
    shard_bytes = b"".join(
        Path(store_dir, name).read_bytes() for name in store.shard_files if name
    )
    assert np.frombuffer(shard_bytes, "<u2").astype("<u4").tobytes() == b"".join(
        row[3] for row in expected
    )


def test_shard_count_scales_with_text_bytes(spark, tmp_path):
    base_shards = spark.sparkContext.defaultParallelism + 1
    for num_words, expected_shards in [(25, base_shards), (50, 2 * base_shards)]:
        texts = dict.fromkeys(range(10 * base_shards), " ".join(["one"] * num_words))
        docs_df = documents(spark, list(texts.items()))
        store = write_token_store(
            docs_df, str(tmp_path / str(num_words)), shard_text_bytes=1000
        )
        assert len(store.shard_files) == expected_shards and all(store.shard_files)
        assert collect_sorted_rows(store.read(docs_df)) == build_token_rows(texts)


def test_ignores_orphaned_shards_and_rejects_overwrite(spark, tmp_path):
    (tmp_path / "shard-000000-lost.bin").write_bytes(b"torn")
    docs_df = documents(spark, [(1, "one two")])
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, str(tmp_path))
    assert collect_sorted_rows(
        write_token_store(docs_df, str(tmp_path)).read(docs_df)
    ) == build_token_rows({1: "one two"})
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path))


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_token_store(documents(spark, []), str(tmp_path / "store"))
    assert (
        store.get(1) is None
        and collect_sorted_rows(store.read(documents(spark, [(1, "x")]))) == []
    )


def test_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_store(documents(spark, []), str(tmp_path), BYTE_BPE)


def test_word_cache_returns_correct_results_over_capacity():
    cache = WordCache(lambda words: [word.upper() for word in words], capacity=4)
    for words in ("abc", "cdefg", "ag"):
        assert cache.results(pa.array(list(words))) == list(words.upper())


def test_query_round_trips_sample_data(spark):
    rows = build_token_rows(dict(sample("documents", "doc_id", "text")))
    expected = [(*row[:3], zlib.crc32(row[3])) for row in rows]
    assert (
        collect_sorted_rows(queries.token_shards(spark, get_sample_dir("sf0.001")))
        == expected
    )
