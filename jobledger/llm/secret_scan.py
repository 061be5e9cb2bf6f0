"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex then runs only
anchored at its keyword hits. Tokens with a checksum are reported only if the checksum is valid.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from jobledger.llm.corpus import select_texts, with_fields

# Token encoding alphabets, and the generator coefficients of the Bech32 checksum.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Lowercase the automaton's input and map every hex digit to "0", so that long hex strings, which
# have no keyword of their own, can also be matched as a keyword.
_NORMALISATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def crc32_holds(token: str) -> bool:
    """Check that the last 6 base-62 digits encode the CRC-32 of the preceding 30."""
    return _decode_base_n(token[-6:], BASE62) == zlib.crc32(token[-36:-6].encode())


def base58check_holds(token: str) -> bool:
    """Check that the last 4 decoded bytes match the first 4 of the payload's double SHA-256."""
    value = _decode_base_n(token, BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def bech32_holds(token: str) -> bool:
    """Check that the Bech32 checksum over the prefix and data is valid."""
    prefix, _, data = token.lower().rpartition("1")
    values = [*(ord(c) >> 5 for c in prefix), 0, *(ord(c) & 31 for c in prefix)]
    remainder = 1
    for value in [*values, *map(BECH32.index, data)]:
        top = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            remainder ^= term * (top >> bit & 1)
    return remainder == 1


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of `pattern` must start with one of `keywords` (case-insensitive). The secret is
    the pattern's last capture group, or the whole match if it has none. It must have at least
    `min_length` characters and pass `checksum`.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 0
    checksum: Callable[[str], bool] | None = None


RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[0-9A-Za-z]{36}",
        checksum=crc32_holds,
    ),
    SecretRule("npm", ("npm_",), r"npm_[0-9A-Za-z]{36}", checksum=crc32_holds),
    SecretRule(
        "wallet", ("xprv",), rf"xprv[{BASE58}]{{107}}", checksum=base58check_holds
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        checksum=bech32_holds,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s\\]+-----END [A-Z ]+-----",
    ),
)

SPANS_FIELD = "spans array<struct<kind: string, start: long, end: long>>"


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, *, whole_matches: bool = False
) -> DataFrame:
    """Return `doc_id` and `spans`: each secret's kind, start and end, sorted by start, then rule.

    Offsets are in code points and the end is exclusive. Matches of a single rule are leftmost and
    non-overlapping; a match that is too short or fails its checksum is dropped but still consumes
    its input. Matches of different rules may overlap. Null or empty texts have no spans, and each
    row is scanned independently.

    With `whole_matches`, a span covers the full regex match (e.g. `token=` and the value) rather
    than just the secret. This does not affect which secrets are detected.
    """
    rules = tuple(rules)

    def scan_batch(texts: pa.Array) -> list[list]:
        scanner = _get_scanner(rules)
        return [
            [
                scanner.spans(text, whole_matches=whole_matches)
                for text in texts.to_pylist()
            ]
        ]

    return with_fields(select_texts(docs), scan_batch, SPANS_FIELD).select(
        "doc_id", "spans"
    )


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return `doc_id` and `text`, replacing each secret or overlapping group with a `[kind]` tag."""
    rules = tuple(rules)

    def redact_batch(texts: pa.Array) -> list[list]:
        return [list(map(_get_scanner(rules).redacted, texts.to_pylist()))]

    redacted = with_fields(select_texts(docs), redact_batch, "redacted string")
    return redacted.select("doc_id", redacted["redacted"].alias("text"))


class SecretScanner:
    """Scans individual texts for secrets using a compiled rule set."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automaton = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            for keyword in map(_normalise_text, rule.keywords):
                existing = self._automaton.get(keyword, ())
                self._automaton.add_word(keyword, (*existing, (rule_idx, len(keyword))))
        self._automaton.make_automaton()

    def spans(
        self, text: str, *, whole_matches: bool = False
    ) -> list[tuple[str, int, int]]:
        """Return `(kind, start, end)` for each secret, or for its full match if `whole_matches`."""
        findings = []
        last_match_end = [0] * len(self._rules)
        for end_idx, keyword_hits in self._automaton.iter(_normalise_text(text)):
            for rule_idx, length in keyword_hits:
                rule = self._rules[rule_idx]
                pattern = self._patterns[rule_idx]
                start = end_idx + 1 - length
                if start < last_match_end[rule_idx] or not (
                    match := pattern.match(text, start)
                ):
                    continue
                last_match_end[rule_idx], secret = match.end(), match[pattern.groups]
                if len(secret) >= rule.min_length and (
                    not rule.checksum or rule.checksum(secret)
                ):
                    group = 0 if whole_matches else pattern.groups
                    findings.append((match.start(group), rule_idx, match.end(group)))
        return [
            (self._rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(findings)
        ]

    def redacted(self, text: str) -> str:
        """Return `text` with its secrets replaced by `[kind]` tags."""
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


@lru_cache(maxsize=4)
def _get_scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def _normalise_text(text: str) -> str:
    """Normalise `text` for keyword matching, preserving character offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode("ascii")
    )
