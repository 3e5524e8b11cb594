"""Detect and redact credentials so that a model cannot memorize them.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex runs only at its
keyword hits, anchored at the hit. Formats with a built-in checksum must also pass validation.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from spokehouse.llm.checksums import (
    BASE58,
    BECH32,
    has_crc32_suffix,
    is_base58check,
    is_bech32,
)
from spokehouse.llm.columns import map_texts


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Matches must begin with one of the ``keywords``.

    Keywords are case-insensitive, and a hex digit in a keyword matches any hex digit. The secret
    is the pattern's ``value`` group, which must end the match, or the whole match if there is no
    such group. It must have at least ``min_length`` characters and pass ``checksum``, if set.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None


# Heuristics for likely secrets: credential assignments, cloud access key ids and long hex strings.
SHAPE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=8,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", ("0" * 32,), r"[0-9a-f]+", min_length=32),
)

# Published key formats with a built-in checksum.
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        checksum=has_crc32_suffix,
    ),
    SecretRule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", checksum=has_crc32_suffix),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        checksum=is_bech32,
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{BASE58}]{{107}}",
        checksum=is_base58check,
    ),
)

# Formats without a checksum, identified by their delimiters: PEM and OpenPGP private keys, signed
# JSON web tokens, and passwords in URLs. Failed matches never rescan the same span repeatedly, so
# a text with many opening delimiters still takes linear time.
FRAMED_RULES = (
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN (?P<label>(?:[A-Z0-9]+ )?PRIVATE KEY(?: BLOCK)?)-----"
        r"(?P<value>(?:[^-]++|-(?!----))*+)(?=-----END (?P=label)-----)",
        min_length=64,
    ),
    SecretRule("web_token", ("eyJ",), r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]{43,}"),
    SecretRule(
        "url_password",
        ("://",),
        r"://[^\s:/?#@]*+:(?P<value>[^\s/?#@]++)(?=@)",
        min_length=8,
    ),
)

RULES = SHAPE_RULES + CHECKSUM_RULES + FRAMED_RULES

_BATCH_BYTES = 2**22
_FINDINGS_SCHEMA = "array<struct<kind string, start long, end long, value_start long, verified boolean>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "verified": pa.bool_(),
    }
)
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"0123456789abcdef", b"0" * 16))
)


def find_secrets(
    docs: DataFrame, text_column: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add ``secrets``: each match's ``kind``, ``start``, ``end``, ``value_start``, ``verified``.

    Offsets are zero-based, in code points, with exclusive ends. ``verified`` is true if a checksum
    was validated. Findings are ordered by start, then by rule. Matches of one kind are leftmost and
    non-overlapping, including those dropped as too short; different kinds may overlap. Texts are
    scanned in full. Null and empty texts get an empty array, duplicate rows are scanned
    independently, other columns are preserved, and empty input returns no rows.
    """
    findings = map_texts(
        text_column, lambda: _Scanner(rules).find, _FINDINGS_SCHEMA, _BATCH_BYTES
    )
    return docs.withColumn("secrets", findings)


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret with ``placeholder``, merging overlapping spans. Nulls are preserved."""
    redacted = map_texts(
        text_column, lambda: _Scanner(rules, placeholder).redact, "string", _BATCH_BYTES
    )
    return docs.withColumn(text_column, when(isnotnull(text_column), redacted))


def _normalize_text(text: str) -> str:
    """Map the text to the automaton's reduced alphabet, one character per code point."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )


class _Finding(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    verified: bool


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule], placeholder: str = ""):
        self._rules = rules
        self._placeholder = placeholder
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            for keyword in map(_normalize_text, rule.keywords):
                _, rule_indices = self._keywords.get(keyword, (0, set()))
                self._keywords.add_word(
                    keyword, (len(keyword), rule_indices | {rule_index})
                )
        self._keywords.make_automaton()

    def find(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._scan(text) for text in texts.to_pylist()],
            pa.list_(_FINDING_ARROW_TYPE),
        )

    def redact(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            ["".join(self._redacted(text)) for text in texts.to_pylist()], pa.string()
        )

    def _scan(self, text: str) -> list[_Finding]:
        findings = []
        last_match_ends = [0] * len(self._rules)
        for start, rule_index in self._hits(text):
            rule = self._rules[rule_index]
            pattern = self._patterns[rule_index]
            if start < last_match_ends[rule_index] or not (
                match := pattern.match(text, start)
            ):
                continue
            last_match_ends[rule_index] = match.end()
            value_group = pattern.groupindex.get("value", 0)
            verified = rule.checksum is not None and rule.checksum(match[value_group])
            if len(match[value_group]) >= rule.min_length and (
                verified or rule.checksum is None
            ):
                finding = _Finding(
                    rule.kind, start, match.end(), match.start(value_group), verified
                )
                findings.append((start, rule_index, finding))
        return [finding for _, _, finding in sorted(findings)]

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each keyword hit."""
        for last_index, (length, rule_indices) in self._keywords.iter(
            _normalize_text(text)
        ):
            for rule_index in rule_indices:
                yield last_index - length + 1, rule_index

    def _redacted(self, text: str) -> Iterator[str]:
        cursor = 0
        for start, end in sorted(
            (finding.value_start, finding.end) for finding in self._scan(text)
        ):
            if start >= cursor:
                yield text[cursor:start] + self._placeholder
            cursor = max(cursor, end)
        yield text[cursor:]
