"""Test alignment against both tokenizer libraries run on full texts. All texts are synthetic."""

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobledger.llm.alignment import AlignedGroups, TokenizerPair, align_tokenizers
from jobledger.llm.spill_counts import ID_BITS, RADIX, PairSpillBuffer, merge_runs
from jobledger.llm.vocabularies import (
    BYTE_BPE,
    SENTENCEPIECE_BPE,
    WORD_BPE,
    read_tokenizer,
)
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    sample,
)

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u3000▁'sa.1\xe9\U0001f642",
    "  ",
    "the",
    "<s>",
]
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}))
}


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor, TokenizerPair]:
    files = read_tokenizer(BYTE_BPE), read_tokenizer(SENTENCEPIECE_BPE)
    byte_tokenizer = Tokenizer.from_buffer(files[0])
    byte_tokenizer.encode_special_tokens = True
    return (
        byte_tokenizer,
        SentencePieceProcessor(model_proto=files[1]),
        TokenizerPair(files),
    )


@cache
def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    a_tokenizer, b_tokenizer, _ = libraries()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in a_encoding.tokens]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in b_tokenizer.id_to_piece(b_ids)
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    end_offsets = [
        list(accumulate(map(len, token_bytes))) for token_bytes in (a_bytes, b_bytes)
    ]
    shared_boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
    groups = [([], []) for _ in shared_boundaries]
    for side, ids in enumerate((a_encoding.ids, b_ids)):
        for id_, group_index in zip(
            ids, np.searchsorted(shared_boundaries, end_offsets[side]), strict=True
        ):
            groups[group_index][side].append(id_)
    return groups


def serialize_groups(groups: list[tuple]) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def compute_expected_alignment(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    links = [[(a[-1], b[-1]) for a, b in plain_groups(text)] for _, text in rows]
    counts = Counter(link for doc_links in links for link in doc_links)
    max_counts = defaultdict(int)
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    doc_rows = []
    for (doc_id, text), doc_links in zip(rows, links, strict=True):
        groups = plain_groups(text)
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        num_best_links = sum(counts[link] == max_counts[link[1]] for link in doc_links)
        total_count = sum(counts[link] for link in doc_links)
        doc_rows.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(doc_links),
                num_best_links,
                total_count,
                serialize_groups(groups),
            )
        )
    pair_rows = [
        (a, b, count, count == max_counts[b]) for (a, b), count in counts.items()
    ]
    return sort_rows(doc_rows), sort_rows(pair_rows)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_alignment_matches_full_text_alignment(texts):
    tokenizer_pair = libraries()[2]
    serialized = tokenizer_pair.written(
        AlignedGroups(*tokenizer_pair.encode(pa.array(texts)))
    ).cast(pa.string())
    assert serialized.to_pylist() == [
        serialize_groups(plain_groups(text)) for text in texts
    ]


def test_documents_and_pairs_match_reference_counts(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "a space sign ▁ is not spelt back"),
        (21, "<s> <unk> <0x41> trailing "),
        *[(100 + id_, text) for id_, text in sample("documents", "doc_id", "text")],
    ]
    aligned = align_tokenizers(documents(spark, rows))
    expected_docs, expected_pairs = compute_expected_alignment(rows)
    assert (
        collect_sorted_rows(aligned.documents) == expected_docs
        and collect_sorted_rows(aligned.pairs) == expected_pairs
    )
    assert (20, 0, 0, 0, 0, 0, 0, "") in expected_docs and not all(
        row[-1] for row in expected_pairs
    )


def test_aligns_skewed_input_with_multiple_spills_and_merge_passes(spark):
    sample_rows = sample("documents", "doc_id", "text")[:90]
    rows = [
        (id_, text if id_ % 3 else "the same line, the same line")
        for id_, text in sample_rows
    ]
    aligned = align_tokenizers(
        documents(spark, rows), keep_groups_as=F.length, buffer_pairs=1, fan_in=2
    )
    expected_docs, expected_pairs = compute_expected_alignment(rows)
    assert collect_sorted_rows(aligned.documents) == [
        (*row[:-1], len(row[-1])) for row in expected_docs
    ]
    assert collect_sorted_rows(aligned.pairs) == expected_pairs


def test_merge_runs_counts_all_pairs_sorted_by_major_id():
    rng, spill_buffer, runs, expected_counts = (
        np.random.default_rng(3),
        PairSpillBuffer(100_000),
        [],
        Counter(),
    )
    for start_row in range(0, 12, 2):
        major, minor = rng.integers(0, 400, (2, 90_000))
        expected_counts.update((major << ID_BITS | minor).tolist())
        spill_buffer.add(
            np.arange(start_row, start_row + 2), np.array([90_000, 0]), major, minor
        )
        runs += spill_buffer.spill() if spill_buffer.is_full else []
    assert sorted({first_row for _, first_row, *_ in runs}) == [0, 4, 8]
    for digit in range(RADIX):
        expected = sorted(
            item
            for item in expected_counts.items()
            if (item[0] >> ID_BITS) % RADIX == digit
        )
        assert list(merge_runs(run[2] for run in runs if run[0] == digit)) == expected


def test_handles_empty_input_and_texts_without_tokens(spark):
    empty_result = align_tokenizers(documents(spark, []))
    assert (
        collect_sorted_rows(empty_result.documents)
        == collect_sorted_rows(empty_result.pairs)
        == []
    )
    blank_df = align_tokenizers(documents(spark, [(1, None), (2, "")])).documents
    assert collect_sorted_rows(blank_df) == [
        (1, 0, 0, 0, 0, 0, 0, ""),
        (2, 0, 0, 0, 0, 0, 0, ""),
    ]


def test_rejects_tokenizer_without_guaranteed_word_boundaries():
    with pytest.raises(ValueError, match="space before each word"):
        TokenizerPair((read_tokenizer(WORD_BPE), read_tokenizer(SENTENCEPIECE_BPE)))
