"""Byte-level BPE encoding and decoding. The encoder uses dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that BPE encodes their concatenation as those same two tokens. Each prefix of a text
therefore has exactly one possible last token. An Aho-Corasick automaton finds the tokens that end
at each position, the one compatible with the preceding token is stored, and backtracking recovers
the ids. No merges are ever applied, and run time is linear even for very long words.

Ids are packed into one binary value per document, as little-endian unsigned 32-bit integers.
"""

import json
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from jobledger.llm.corpus import select_texts, with_fields
from jobledger.llm.vocabularies import BYTE_BPE, WordCache, read_tokenizer
from jobledger.llm.words import WHITE_SPACE, EncodedWords, buffers, from_buffers
from jobledger.llm.workers import loaded

# Byte-level vocabularies map these bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_TO_LATIN_1 = {0x100 + index: byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)}

# The penultimate UTF-8 byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = [0xC2, 0x80, 0x81, 0x9A]


def encode(docs: DataFrame, tokenizer: str = BYTE_BPE) -> DataFrame:
    """Tokenize each document and return `doc_id`, `n_tokens` and `ids`.

    The ids match the `tokenizers` library with no special tokens added. As in that library, a
    special token that appears in the text gets its own id. A null or empty text has no ids. Every
    row is encoded independently, regardless of its `doc_id`.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer)
    encoded_df = with_fields(
        select_texts(docs),
        lambda texts: [loaded(Codec, tokenizer_bc.value).encode(texts)],
        "ids binary",
    )
    return encoded_df.select("doc_id", _token_count(), "ids")


def decode(encoded_df: DataFrame, tokenizer: str = BYTE_BPE) -> DataFrame:
    """Decode the `ids` column, including special tokens, and return `doc_id` and `text`.

    Null ids decode to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    tokenizer_bc = _broadcast_tokenizer(encoded_df, tokenizer)
    ids_df = encoded_df.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    decoded_df = with_fields(
        ids_df,
        lambda ids: [loaded(Codec, tokenizer_bc.value).decode(ids)],
        "text string",
        "ids",
    )
    return decoded_df.select("doc_id", "text")


def round_trip(docs: DataFrame, tokenizer: str = BYTE_BPE) -> DataFrame:
    """Encode and decode in one pass. Return `doc_id`, `n_tokens`, `ids`, `decoded` and `lossless`."""
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        codec = loaded(Codec, tokenizer_bc.value)
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    result_df = with_fields(
        select_texts(docs), encode_and_decode, "ids binary, decoded string"
    )
    lossless = (F.col("decoded") == F.col("text")).alias("lossless")
    return result_df.select("doc_id", _token_count(), "ids", "decoded", lossless)


def _broadcast_tokenizer(df: DataFrame, tokenizer: str):
    return df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))


def _token_count():
    return (F.length("ids") / 4).cast("long").alias("n_tokens")


class Merges:
    """A BPE vocabulary, indexed to find the last token of every prefix."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        size = max(vocabulary.values()) + 1
        self._rank = [-1] * size
        self._parts: list[tuple[int, int] | None] = [None] * size
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._length = [1] * size
        self._automaton = ahocorasick.Automaton()
        for text in (text for text in vocabulary if len(text) == 1):
            self._automaton.add_word(text, (vocabulary[text], 1))
        for rank, (left, right) in enumerate(merges):
            pair = (vocabulary[left], vocabulary[right])
            token = vocabulary[left + right]
            # Skip unreachable merges, whose parts BPE never produces as adjacent tokens.
            if (
                left in self._automaton
                and right in self._automaton
                and self._stay_apart(*pair)
            ):
                self._rank[token], self._parts[token], self._merge_rank[pair] = (
                    rank,
                    pair,
                    rank,
                )
                self._length[token] = len(left + right)
                self._automaton.add_word(left + right, (token, self._length[token]))
        self._automaton.make_automaton()
        self._compatible = lru_cache(maxsize=1 << 17)(self._stay_apart)

    def encode(self, piece: str) -> list[int]:
        """Return the ids of one pre-tokenized piece, which must use the vocabulary's alphabet."""
        last_token = [-1] * len(piece)
        is_compatible = self._compatible
        for end, (token, length) in self._automaton.iter(piece):
            if last_token[end] < 0 and (
                length > end or is_compatible(last_token[end - length], token)
            ):
                last_token[end] = token
        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= self._length[last_token[end]]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, meaning no merge applies across their boundary.

        Checks by undoing both tokens' merges, latest first. Rank ties go to the leftmost merge.
        """
        rank_limit = len(self._rank)
        while self._merge_rank.get((left, right), rank_limit) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] >= 0:
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class Codec:
    """Encodes and decodes batches of texts with a byte-level BPE `tokenizer.json`."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        _validate_byte_level_bpe(spec)
        vocabulary = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._merges = Merges(vocabulary, merges)
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._cache = WordCache(
            lambda chunks: [self._encode_chunk(chunk) for chunk in chunks]
        )

        id_to_latin1 = {
            id_: text.translate(_TO_LATIN_1) for text, id_ in vocabulary.items()
        }
        id_to_latin1 |= {
            id_: text.encode().decode("latin-1") for text, id_ in self._special.items()
        }
        token_bytes = [
            id_to_latin1.get(id_, "").encode("latin-1")
            for id_ in range(max(id_to_latin1) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data, offsets = buffers(texts)
        chunks = EncodedWords.cut(data, offsets, _find_whitespace_starts(data))
        return chunks.joined(self._cache.results(chunks.distinct))

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each sequence of packed token ids to text."""
        data, offsets = buffers(packed_ids)
        if (offsets % 4).any():
            raise ValueError("ids must be packed as 32-bit integers")
        ids = np.minimum(data.view("<u4"), len(self._spellings) - 1)
        decoded_bytes, token_offsets = buffers(self._spellings.take(ids))
        raw_texts = from_buffers(decoded_bytes, token_offsets[offsets // 4]).to_numpy(
            zero_copy_only=False
        )
        return [text.decode(errors="replace") for text in raw_texts]

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = array("I")
        for part in self._around_special.split(chunk):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for piece, _ in self._pieces(part):
                    ids.extend(self._merges.encode(piece))
        return ids.tobytes()


def _find_whitespace_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace known to follow non-whitespace. No piece crosses these boundaries."""
    spaces = np.flatnonzero(data <= 0x20)
    spaces = spaces[(spaces >= 2) & np.isin(data[spaces], list(WHITE_SPACE))]
    prev_bytes = data[spaces - 1]
    maybe_multibyte_space = (prev_bytes >= 0x80) & np.isin(
        data[spaces - 2], _MULTIBYTE_SPACE_PENULTIMATE_BYTES
    )
    mask = np.zeros(len(data), bool)
    mask[spaces[(prev_bytes > 0x20) & ~maybe_multibyte_space]] = True
    return mask


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        pre_tokenizer.get("add_prefix_space"),
        not set(ByteLevel.alphabet()) <= set(model["vocab"]),
        *(model.get(option) for option in options),
        *(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in spec["added_tokens"]
        ),
    ]
    if model["type"] != "BPE" or any(unsupported):
        raise ValueError(
            "the tokenizer must be plain byte-level BPE, without a normaliser"
        )
