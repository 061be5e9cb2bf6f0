"""Test the batch word tokenization fast paths against the reference libraries."""

import base64
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tiktoken import Encoding
from tokenizers import Tokenizer

from jobledger.llm.vocabularies import (
    MULTILINGUAL_RANKS,
    WORD_BPE,
    PRETOKENIZE_PATTERN,
    RankTokenizer,
    WordTokenizer,
    read_tokenizer,
)
from tests.llm.support import EDGE_CASE_TEXTS

FRAGMENTS = [
    *"aZséÉßÿµ×Σİ7.,'!^ \n\u00a0\u0301\u030c",
    *("'s", "the", "The", "...", "<|endoftext|>", "<|ENDOFTEXT|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
)
BOUNDARY_TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + [
    "ends in a letter",
    ". begins with a stop",
    ",",
    "a.",
]


def encode_to_ids(tokenizer, texts):
    packed = tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    return [np.frombuffer(ids, tokenizer.id_type).tolist() for ids in packed]


def assert_matches_reference(tokenizer, reference, texts):
    expected = reference.encode_batch(texts, add_special_tokens=False)
    assert encode_to_ids(tokenizer, texts) == [encoding.ids for encoding in expected]


@pytest.fixture(scope="module")
def word_tokenizers():
    content = read_tokenizer(WORD_BPE)
    return WordTokenizer(content), Tokenizer.from_buffer(content)


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(word_tokenizers, texts):
    assert_matches_reference(*word_tokenizers, texts)


def test_punctuation_does_not_cross_text_boundaries(word_tokenizers):
    assert_matches_reference(*word_tokenizers, BOUNDARY_TEXTS)


@pytest.mark.parametrize("change", ["keeps_case", "keeps_stops", "adds_a_word"])
def test_fast_paths_preserve_ids_for_modified_tokenizer_configs(change):
    spec = json.loads(read_tokenizer(WORD_BPE))
    if change == "keeps_case":
        spec["normalizer"] = None
    elif change == "keeps_stops":
        spec["pre_tokenizer"]["pretokenizers"][0] = {"type": "WhitespaceSplit"}
    else:
        spec["added_tokens"].append(
            spec["added_tokens"][0] | {"id": 49408, "content": "zq"}
        )
    content = json.dumps(spec).encode()
    texts = ["The Café, the end. azqb", "One, two."]
    assert_matches_reference(
        WordTokenizer(content), Tokenizer.from_buffer(content), texts
    )


def test_rank_tokenizer_batch_encoding_matches_per_word_encoding():
    content = read_tokenizer(MULTILINGUAL_RANKS)
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = Encoding(
        "alone", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokenizer = RankTokenizer(content)
    for text, ids in zip(
        BOUNDARY_TEXTS, encode_to_ids(tokenizer, BOUNDARY_TEXTS), strict=True
    ):
        words = [f" {word.decode()}" for word in text.encode().lower().split()]
        assert reference.decode(ids) == "".join(words)
        assert ids == [id_ for word in words for id_ in reference.encode_ordinary(word)]
