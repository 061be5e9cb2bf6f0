import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from jobledger.llm import bpe, queries
from jobledger.llm.vocabularies import BYTE_BPE, WORD_BPE, read_tokenizer
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    sample,
)
from tests.support import get_sample_dir

REFERENCE_TOKENIZER = Tokenizer.from_buffer(read_tokenizer(BYTE_BPE))
CODEC = bpe.Codec(read_tokenizer(BYTE_BPE))
EDGE_CASE_FRAGMENTS = [
    *"ab eé'st1\n\t\u00a0\u2003\u0085\x1c日🙂=",
    "<|endoftext|>",
    "  ",
    "the",
]


def packed_ids(text):
    return np.array(
        REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_tokenizer(texts):
    ids = CODEC.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(packed_ids, texts))
    assert CODEC.decode(ids) == texts


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(ids):
    packed = pa.array([np.array(ids, "<u4").tobytes()])
    assert CODEC.decode(packed) == [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
    ]


@settings(max_examples=200, deadline=None)
@given(st.randoms(use_true_random=False), st.text("ab", min_size=1, max_size=40))
def test_ties_and_unreachable_merges_in_small_vocabularies(rng, text):
    vocabulary, merges = {"a": 0, "b": 1}, []
    for _ in range(12):
        left = rng.choice(list(vocabulary))
        right = rng.choice(list(vocabulary))
        if left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            merges.append((left, right))
    expected = [token.id for token in BPE(vocabulary, merges).tokenize(text)]
    assert bpe.Merges(vocabulary, merges).encode(text) == expected


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_rows()
    encoded_df = bpe.encode(documents(spark, rows))
    expected = [
        (id_, len(packed_ids(text)) // 4, packed_ids(text)) for id_, text in rows
    ]
    assert collect_sorted_rows(encoded_df) == sort_rows(expected)
    assert collect_sorted_rows(bpe.decode(encoded_df)) == sort_rows(
        (id_, text or "") for id_, text in rows
    )


def test_null_ids_and_empty_tables(spark):
    assert collect_sorted_rows(
        bpe.decode(spark.sql("SELECT 1L doc_id, binary(NULL) ids"))
    ) == [(1, "")]
    assert collect_sorted_rows(bpe.round_trip(documents(spark, []))) == []


def test_rejects_non_byte_level_tokenizer():
    assert json.loads(read_tokenizer(WORD_BPE))["normalizer"]
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(read_tokenizer(WORD_BPE))


def test_query_returns_hashes_of_ids_and_text(spark):
    expected = [
        (
            id_,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text_bytes).hexdigest(),
        )
        for id_, text in sample("documents", "doc_id", "text")
        for ids, text_bytes in [(packed_ids(text), text.encode())]
    ]
    assert collect_sorted_rows(
        queries.bpe_round_trip(spark, get_sample_dir("sf0.001"))
    ) == sort_rows(expected)
