import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from jobledger.llm import queries
from jobledger.llm.token_counts import (
    UnigramCounter,
    Viterbi,
    count_tokens,
    piece_scores,
)
from jobledger.llm.vocabularies import SENTENCEPIECE_BPE, read_tokenizer
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    sample,
)
from tests.support import get_sample_dir

MODEL_PROTO = read_tokenizer(SENTENCEPIECE_BPE)
COUNTER = UnigramCounter(MODEL_PROTO)
BPE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL_PROTO)


def build_unigram_model_proto() -> bytes:
    """Convert the BPE model proto to a unigram model, replacing ranks with log probabilities."""
    proto = bytearray(MODEL_PROTO)
    scores = piece_scores(BPE_PROCESSOR)
    offset = 0
    for piece in BPE_PROCESSOR.id_to_piece(list(range(BPE_PROCESSOR.get_piece_size()))):
        # In the protobuf encoding, each piece field is immediately followed by its score field.
        field = bytes([len(piece.encode())]) + piece.encode() + b"\x15"
        offset = MODEL_PROTO.index(field, offset) + len(field)
        struct.pack_into("<f", proto, offset, scores.get(piece, 0))
    # Append trainer_spec { model_type: UNIGRAM } to override the original model type.
    return bytes(proto) + b"\x12\x02\x18\x01"


UNIGRAM_PROCESSOR = SentencePieceProcessor(model_proto=build_unigram_model_proto())


@pytest.fixture(scope="module")
def library_count():
    """Return a reference counter that runs double-precision Viterbi on the full text using `tokenizers`."""
    pieces = [
        (UNIGRAM_PROCESSOR.id_to_piece(id_), UNIGRAM_PROCESSOR.get_score(id_))
        for id_ in range(32_000)
    ]
    model = Unigram(pieces, unk_id=0, byte_fallback=True)
    return lambda text: (
        len(model.tokenize(UNIGRAM_PROCESSOR.normalize(text))) if text else 0
    )


@settings(max_examples=300, deadline=None)
@given(
    st.from_regex(r"[a-zA-Zéß0-9.,]{1,12}( [a-zA-Zéß0-9.,]{1,12}){0,8}", fullmatch=True)
)
def test_short_text_counts_match_sentencepiece_unigram_encoder(text):
    assert COUNTER.count(pa.array([text]))[0].tolist() == [
        len(UNIGRAM_PROCESSOR.encode(text))
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.text("abcx", min_size=1, max_size=20),
)
def test_viterbi_matches_reference_on_ties_and_unknown_characters(scores, text):
    pieces = [("<unk>", min(scores.values())), *scores.items()]
    assert Viterbi(scores, False).best(text)[0] == len(
        Unigram(pieces, unk_id=0).tokenize(text)
    )


def test_rank_derived_scores_approximate_bpe_token_counts():
    assert piece_scores(UNIGRAM_PROCESSOR) == piece_scores(BPE_PROCESSOR)
    assert COUNTER.count(pa.array(["the information about the government"]))[
        0
    ].tolist() == [5]
    texts = [text for (text,) in sample("documents", "text")]
    bpe_token_count = sum(map(len, BPE_PROCESSOR.encode(texts)))
    assert COUNTER.count(pa.array(texts))[0].sum() == pytest.approx(
        bpe_token_count, rel=0.02
    )


def test_viterbi_breaks_ties_by_longest_final_piece():
    assert Viterbi({"a": -1, "b": -1, "ab": -2}, False).best("ab") == (1, -2)
    assert Viterbi({"a": -1}, True).best("aé€")[0] == 6


def test_edge_case_counts_match_full_text_reference(spark, library_count):
    rows = make_edge_case_rows()
    counts_df = count_tokens(documents(spark, rows))
    expected = sort_rows((id_, library_count(text)) for id_, text in rows)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == expected
    assert collect_sorted_rows(count_tokens(documents(spark, []))) == []


def test_query_matches_reference_counts_on_sample_data(spark, library_count):
    expected = [
        (id_, library_count(text))
        for id_, text in sample("documents", "doc_id", "text")
    ]
    counts_df = queries.token_counts(spark, get_sample_dir("sf0.001"))
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == sort_rows(expected)
