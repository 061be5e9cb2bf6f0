"""Load tokenizer files and tokenize text, caching results so repeated words are encoded once."""

import base64
import json
import os
import re
import struct
from collections.abc import Callable
from itertools import batched, compress, islice, pairwise
from operator import not_
from pathlib import Path

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from jobledger.llm.words import (
    WHITE_SPACE_TABLE,
    WHITE_SPACE_LOWER_TABLE,
    EncodedWords,
    buffers,
    from_buffers,
)
from jobledger.settings import require_settings

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
SENTENCEPIECE_BPE = "piece_bpe_32k.model"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex for byte-level rank files, applied before BPE merges. A space can only
# start a piece, so no piece spans a word boundary.
PRETOKENIZE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"""

# Broadcast size limit, well above the size of any published vocabulary.
MAX_FILE_BYTES = 64 << 20

_WORD_MARK, _WORDS_PER_CALL = "^", 100

# Latin-1 letters, which do not compose under normalisation and have a single lowercase form.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PLAIN_LETTERS = "".join(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))


def read_tokenizer(file: str) -> bytes:
    """Read a tokenizer file. A bare file name is resolved against `$TOKENIZER_DIR`."""
    path = Path(file)
    if path.name == str(file):
        require_settings(
            **{TOKENIZER_DIR_ENV_VAR: os.environ.get(TOKENIZER_DIR_ENV_VAR)}
        )
        path = Path(os.environ[TOKENIZER_DIR_ENV_VAR], file)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return path.read_bytes()


class WordCache:
    """A bounded cache of per-word results. Only short words are cached.

    When full, it evicts the newer half, because the words seen first tend to be the most frequent.
    """

    def __init__(self, compute: Callable[[list[str]], list], capacity: int = 400_000):
        self._compute, self._capacity = compute, capacity
        self._known: dict = {}

    def results(self, distinct_words: pa.Array, max_word_length: int = 48) -> list:
        """Return the result for each word, computing any cache misses."""
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, words))
        missing_idx = [i for i, result in enumerate(results) if result is None]
        missing = [words[i] for i in missing_idx]
        if len(self._known) + len(missing) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        for i, word, result in zip(
            missing_idx, missing, self._compute(missing), strict=True
        ):
            results[i] = result
            if len(word) <= max_word_length:
                self._known[word] = result
        return results


class WordTokenizer:
    """Wraps a `tokenizers` model that drops whitespace, so words can be encoded independently.

    Normalisation and pre-tokenization cost more than the BPE merges. Plain words therefore take a
    fast path straight to the model, provided probe inputs confirm that the tokenizer only
    lowercases them and splits off a trailing comma or period.
    """

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.size = self._tokenizer.get_vocab_size()
        self.id_type = "<u2" if self.size <= 1 << 16 else "<u4"
        self._cache = WordCache(self._encode_words)
        text_ids, first_ids, second_ids, separator_ids = self._ids(
            [" ab \n\tcd ", "ab", "cd", _WORD_MARK]
        )
        added_tokens = [
            token["content"] for token in json.loads(content)["added_tokens"]
        ]
        if text_ids != first_ids + second_ids or any(
            len(token.split()) != 1 for token in added_tokens
        ):
            raise ValueError("the tokenizer must split at white space and drop it")
        self._mark = separator_ids[0] if len(separator_ids) == 1 else None
        self._merge = self._tokenizer.model.tokenize
        self._pack = struct.Struct(f"<{np.dtype(self.id_type).char}").pack
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._spelling = {
            ord(char): pre_tokenize(char.lower())[0][0] for char in _PLAIN_LETTERS
        }
        probes = [*_PLAIN_LETTERS, _PLAIN_LETTERS, "Word", "camelCase"]
        *probe_ids, unspaced_ids, spaced_ids = self._encode_any(
            [*probes, "ab, cd.e f.,", "ab , cd .e f .,"]
        )
        self._has_plain_words = (
            unspaced_ids == spaced_ids
            and probe_ids == list(map(self._encode_plain, probes))
            and not any(
                _PLAIN_WORD.fullmatch(token) or {*token} & {*".,"}
                for token in added_tokens
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids of `id_type`, without adding special tokens."""
        words = EncodedWords.split(
            _separate_punctuation(texts) if self._has_plain_words else texts,
            WHITE_SPACE_TABLE,
        )
        return words.joined(self._cache.results(words.distinct))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if not self._has_plain_words:
            return self._encode_any(words)
        matches = list(map(_PLAIN_WORD.fullmatch, words))
        fallback_ids = iter(self._encode_any(list(compress(words, map(not_, matches)))))
        return [
            self._encode_plain(match.string) if match else next(fallback_ids)
            for match in matches
        ]

    def _encode_plain(self, word: str) -> bytes:
        normalised = word.lower() if word.isascii() else word.translate(self._spelling)
        return b"".join([self._pack(token.id) for token in self._merge(normalised)])

    def _encode_any(self, words: list[str]) -> list[bytes]:
        """Encode words in separator-delimited batches, because per-call overhead dominates."""
        packed = []
        itemsize = np.dtype(self.id_type).itemsize
        for batch in batched(words, _WORDS_PER_CALL):
            ids = np.array(
                self._ids([f" {_WORD_MARK} ".join([*batch, ""])])[0], self.id_type
            )
            ends, raw = (
                itemsize * np.flatnonzero(ids == self._mark)
            ).tolist(), ids.tobytes()
            if len(ends) == len(batch):
                packed += [
                    raw[start + itemsize : end]
                    for start, end in pairwise([-itemsize, *ends])
                ]
            else:
                # A word contains the separator, so fall back to encoding each word separately.
                packed += [
                    np.array(word_ids, self.id_type).tobytes()
                    for word_ids in self._ids(list(batch))
                ]
        return packed


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each comma or period that follows an ASCII letter."""
    data, offsets = buffers(texts)
    punct_idx = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    prev_chars = data[punct_idx - 1] | 0x20
    punct_idx = punct_idx[(ord("a") <= prev_chars) & (prev_chars <= ord("z"))]
    return from_buffers(
        np.insert(data, punct_idx, ord(" ")),
        offsets + np.searchsorted(punct_idx, offsets),
    )


class RankTokenizer:
    """Tokenizes ASCII-lowercased words with a byte-level `.tiktoken` vocabulary.

    Each word is prefixed with a single space, and the original whitespace is discarded.
    """

    def __init__(self, content: bytes):
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = Encoding(
            "ranks",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._encode = encoding.encode_to_numpy
        self.size = encoding.n_vocab
        self.id_type = "<u2" if self.size <= 1 << 16 else "<u4"
        self._opens_word = np.zeros(self.size, bool)
        self._opens_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids of `id_type`."""
        return self.encode_split(EncodedWords.split(texts, WHITE_SPACE_LOWER_TABLE))

    def encode_split(self, words: EncodedWords) -> pa.Array:
        """Encode texts that have already been split with `WHITE_SPACE_LOWER_TABLE`."""
        return words.joined(self._cache.results(words.distinct))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode all words in one call to avoid per-call overhead, then split the ids by word."""
        ids = self._encode(" ".join(["", *words])).astype(self.id_type)
        starts = ids.itemsize * np.flatnonzero(self._opens_word.take(ids))
        raw = ids.tobytes()
        return [raw[start:end] for start, end in pairwise([*starts.tolist(), len(raw)])]
