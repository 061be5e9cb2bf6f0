"""Token alignment between two tokenizers applied to the same texts.

Distilling or comparing models across vocabularies requires a mapping between their tokens. The
token end offsets shared by both tokenizers split a text into *groups*, and the two tokens that end
a group form a *link*. Corpus-wide link counts per id pair identify the best A token for each B
token and measure how typical a text's links are.

Texts are tokenized once and never shuffled. Links are counted by `spill_counts`.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from jobledger.llm import spill_counts
from jobledger.llm.corpus import (
    map_batches,
    split_batches_by_size,
    select_texts,
    written,
)
from jobledger.llm.vocabularies import (
    BYTE_BPE,
    SENTENCEPIECE_BPE,
    WordCache,
    read_tokenizer,
)
from jobledger.llm.words import (
    EncodedWords,
    sizes_to_offsets,
    buffers,
    from_buffers,
    concat_ranges,
    segment_sums,
)
from jobledger.llm.workers import loaded
from jobledger.scratch import materialize

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"

# The penultimate UTF-8 byte of every non-ASCII whitespace character and of the space marker.
_MULTIBYTE_SPACE_HINT_BYTES = [0xC2, 0x80, 0x81, 0x96, 0x9A]

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")


@dataclass(frozen=True)
class Alignment:
    """The result of `align_tokenizers`.

    `documents` has one row per input row: `doc_id`; the token counts `n_a` and `n_b`; `n_groups`
    and `n_links`; `n_best`, the number of links whose pair has `is_best` set; `count_sum`, the sum
    of its links' corpus counts; and `groups`, its ids formatted as `a1,a2|b1;a3|b2,b3`.

    `pairs` has one row per linked `a_id` and `b_id`: the `count` of its links in the corpus, and
    `is_best`, which is true if no other pair with that B id has a higher count.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    a_tokenizer: str = BYTE_BPE,
    b_tokenizer: str = SENTENCEPIECE_BPE,
    keep_groups_as: Callable[[Column], Column] = lambda groups: groups,
    buffer_pairs: int = spill_counts.BUFFER_PAIRS,
    fan_in: int = spill_counts.FAN_IN,
) -> Alignment:
    """Align a byte-level `tokenizer.json` (A) with a SentencePiece model (B) over all of `docs`.

    B adds a prefix space to each text, so one is added for A too. Special tokens in the input are
    treated as plain text. The groups are several times larger than the texts and are materialized
    until the counts are known, so `keep_groups_as` can shrink them first, for example to a digest.
    `buffer_pairs` and `fan_in` are tuning parameters and never change the result.

    A text gets no tokens, zero counts and empty groups if it is null or empty, or if either
    tokenization does not round-trip. Texts are never truncated. Every row is counted, including
    duplicate rows and rows with duplicate or null ids. Other columns are ignored, and empty input
    produces empty results.
    """
    spark = docs.sparkSession
    texts_df = select_texts(docs).drop("row_key")
    files_bc = spark.sparkContext.broadcast(
        (read_tokenizer(a_tokenizer), read_tokenizer(b_tokenizer))
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield both document rows and spilled runs of links in a single pass over the texts."""
        tokenizers = loaded(TokenizerPair, files_bc.value)
        spill_buffer = spill_counts.PairSpillBuffer(buffer_pairs)

        def spill_runs() -> Iterator[list]:
            return (
                [[value] for value in (*[None] * 7, *run)]
                for run in spill_buffer.spill()
            )

        for batch in split_batches_by_size(batches):
            a, b = tokenizers.encode(batch["text"])
            groups = AlignedGroups(a, b)
            spill_buffer.add(
                batch["row"].to_numpy(), groups.counts, groups.b_links, groups.a_links
            )
            doc_counts = a.counts, b.counts, groups.counts, groups.counts
            null_run_columns = [pa.nulls(len(batch))] * 4
            yield [
                batch["doc_id"],
                batch["row"],
                *doc_counts,
                tokenizers.written(groups),
                *null_run_columns,
            ]
            if spill_buffer.is_full:
                yield from spill_runs()
        yield from spill_runs()

    doc_fields = [
        f"doc_id {dict(texts_df.dtypes)['doc_id']}",
        *(f"{name} long" for name in ("row", *_COUNT_COLUMNS)),
    ]
    schema_ddl = ", ".join([*doc_fields, "groups string", spill_counts.RUN_FIELDS])
    combined_df = map_batches(
        texts_df.withColumn("row", F.monotonically_increasing_id()),
        align_partition,
        schema_ddl,
    )
    combined_df = written(
        combined_df.withColumn("groups", keep_groups_as(F.col("groups"))), "alignment"
    )
    runs_df = combined_df.filter(F.col("digit").isNotNull())
    counts_df = materialize(spill_counts.count_pairs(runs_df, fan_in), "link-counts")

    # Safe to collect: when two tokens end at the same offset, one is a suffix of the other, so
    # there are at most two pairs per byte of the vocabularies, regardless of corpus size.
    row_stats_df = spill_counts.pair_stats_per_row(runs_df, counts_df.toArrow())
    stat_columns = [
        F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")
    ]
    documents_df = combined_df.filter(F.col("row").isNotNull()).join(
        row_stats_df, "row", "left"
    )
    return Alignment(
        documents_df.select("doc_id", *_COUNT_COLUMNS, *stat_columns, "groups"),
        counts_df.selectExpr("minor AS a_id", "major AS b_id", "count", "is_best"),
    )


@dataclass(frozen=True)
class Tokens:
    """One tokenizer's output for a batch: token `ids`, `counts` per text, and `lengths` in bytes."""

    ids: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class AlignedGroups:
    """The token boundaries shared by two tokenizations. Both must decode to the same texts."""

    def __init__(self, a: Tokens, b: Tokens):
        a_ends = np.cumsum(a.lengths)
        b_ends = np.cumsum(b.lengths)
        end_markers = np.zeros(a_ends[-1:].sum() + 1, np.uint8)
        end_markers[a_ends] = 1
        self.b_last = np.flatnonzero(end_markers[b_ends])
        end_markers[b_ends] = 2
        self.a_last = np.flatnonzero(end_markers[a_ends] == 2)
        self.a, self.b, self.a_links, self.b_links = (
            a,
            b,
            a.ids[self.a_last],
            b.ids[self.b_last],
        )
        self.counts = np.diff(np.searchsorted(self.a_last, sizes_to_offsets(a.counts)))


class TokenizerPair:
    """Both tokenizers, applied once to each distinct word instead of to every occurrence."""

    def __init__(self, files: tuple[bytes, bytes]):
        self._a = Tokenizer.from_buffer(files[0])
        self._a.no_padding()
        self._a.no_truncation()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=files[1])
        a_bytes = _byte_level_token_bytes(self._a)
        b_bytes = _sentencepiece_token_bytes(self._b)
        _validate_word_boundaries(json.loads(files[0]), b_bytes)
        if max(len(a_bytes), len(b_bytes)) > 1 << spill_counts.ID_BITS:
            raise ValueError(f"ids must fit {spill_counts.ID_BITS} bits")
        self._spellings = [
            pa.array(token_bytes, pa.large_binary())
            for token_bytes in (a_bytes, b_bytes)
        ]
        ids = range(max(len(a_bytes), len(b_bytes)))
        self._decimals = pa.array(
            [f"{id_}{sep}" for id_ in ids for sep in ",|;"], "large_string"
        )
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Tokenize each text with a prefix space. A text gets no tokens unless A and B both round-trip."""
        data, offsets = buffers(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + sizes_to_offsets(is_nonempty)
        words = EncodedWords.cut(data, offsets, _word_starts(data, offsets))
        packed, packed_offsets = buffers(
            words.joined(self._cache.results(words.distinct))
        )
        all_ids, is_lossless, encodings = packed.view("<i4"), is_nonempty, []
        for mask, token_bytes in zip(
            (all_ids >= 0, all_ids < 0), self._spellings, strict=True
        ):
            ids = all_ids[mask]
            counts = segment_sums(mask, packed_offsets // 4)
            ids = np.maximum(ids, ~ids)
            decoded_bytes, token_offsets = buffers(token_bytes.take(ids))
            decoded_texts = from_buffers(
                decoded_bytes, token_offsets[sizes_to_offsets(counts)]
            )
            is_lossless = is_lossless & pc.equal(
                decoded_texts, from_buffers(data, offsets)
            ).to_numpy(False)
            encodings.append(Tokens(ids, counts, np.diff(token_offsets)))
        return tuple(
            enc if is_lossless.all() else _filter_tokens_by_text(enc, is_lossless)
            for enc in encodings
        )

    def written(self, groups: AlignedGroups) -> pa.Array:
        """Serialize each text's groups as `a1,a2|b1;a3|b2,b3`."""
        a, b = 3 * groups.a.ids, 3 * groups.b.ids
        a[groups.a_last] += 1
        b[groups.b_last] += 2
        sizes = np.diff(
            np.stack([groups.a_last, groups.b_last], axis=1), axis=0, prepend=-1
        )
        is_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        interleaved = np.empty(len(is_a), np.int32)
        interleaved[is_a], interleaved[~is_a] = a, b
        data, token_offsets = buffers(self._decimals.take(interleaved))
        serialized = from_buffers(
            data, token_offsets[sizes_to_offsets(groups.a.counts + groups.b.counts)]
        )
        return pc.binary_slice(serialized, 0, -1)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each space-prefixed word as its A ids followed by its bitwise-inverted B ids."""
        a = [
            enc.ids
            for enc in self._a.encode_batch_fast(words, add_special_tokens=False)
        ]
        b = self._b.encode([word[1:] for word in words], num_threads=1) if words else []
        interleaved = list(chain.from_iterable(zip(a, b, strict=True)))
        sizes = np.fromiter(map(len, interleaved), np.int64, len(interleaved))
        ids = np.fromiter(chain.from_iterable(interleaved), "<i4")
        offsets = sizes_to_offsets(sizes)
        ids[concat_ranges(offsets[1:-1:2], sizes[1::2])] ^= -1
        packed = ids.tobytes()
        return [
            packed[start:stop] for start, stop in pairwise((4 * offsets[::2]).tolist())
        ]


def _filter_tokens_by_text(tokens: Tokens, text_mask: np.ndarray) -> Tokens:
    token_mask = np.repeat(text_mask, tokens.counts)
    return Tokens(
        tokens.ids[token_mask], tokens.counts * text_mask, tokens.lengths[token_mask]
    )


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces known not to follow whitespace. No A or B token crosses these boundaries.

    A space at the end of a text is excluded, because B emits no tokens for a lone space.
    """
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_bytes = data[spaces - 1]
    maybe_multibyte_space = (prev_bytes >= 0x80) & np.isin(
        data[spaces - 2], _MULTIBYTE_SPACE_HINT_BYTES
    )
    mask = np.zeros(len(data), bool)
    mask[spaces[(prev_bytes > ord(" ")) & ~maybe_multibyte_space]] = True
    mask[offsets[offsets > 0] - 1] = False
    return mask


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return each id's raw bytes. Printable bytes are stored as is, the rest as U+0100 onwards."""
    printable = {ord(char) for char in ByteLevel.alphabet()}
    codepoint_to_byte = dict(enumerate(sorted(set(range(256)) - printable), 0x100))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        (token or "").translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    def id_to_bytes(id_: int) -> bytes:
        piece = model.id_to_piece(id_)
        if model.is_byte(id_):
            return bytes.fromhex(piece[3:5])
        return piece.replace(_SPACE_MARKER, " ").encode()

    return [id_to_bytes(id_) for id_ in range(model.get_piece_size())]


def _validate_word_boundaries(a_spec: dict, b_bytes: list[bytes]) -> None:
    pre_tokenizer = a_spec["pre_tokenizer"] or {}
    a_splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not a_splits_words or any(b" " in piece.lstrip(b" ") for piece in b_bytes):
        raise ValueError(
            "both tokenizers must begin a new token at the space before each word"
        )
