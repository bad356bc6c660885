"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex then runs only at its
keyword hits, anchored at the hit, and secrets that carry a checksum are validated against it.

A bare hex key has no keyword, so every hex digit is normalised to ``0`` in both the automaton's
input and its keywords. A keyword of 24 zeros then matches any such key.
"""

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from varve.llm.checksums import (
    BASE58,
    BECH32,
    has_base58_check,
    has_bech32_check,
    has_crc32,
)
from varve.llm.tasks import map_texts, to_valid_utf8

PLACEHOLDER = "[REDACTED]"

_NORMALISATION_TABLE = bytes(
    48 if chr(byte) in string.hexdigits else byte for byte in range(256)
).lower()
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {"kind": pa.string()}
        | dict.fromkeys(("start", "end", "value_start"), pa.int64())
    )
)


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret.

    Attributes:
        keywords: Case-insensitive prefixes; every match starts with one of them.
        pattern: Regex to match. Its last group, if any, is the secret value and ends the match.
        shortest: Minimum length of the secret value.
        checksum: Optional function that validates the value's embedded checksum.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    shortest: int = 0
    checksum: Callable[[str], bool] | None = None


# Based on the published format of each kind of secret.
RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        "(?i)"
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=6,
    ),
    Rule("access", ("AKIA",), "AKIA[A-Z0-9]+", shortest=20),
    Rule("hex", ("0" * 24,), "[0-9a-f]+", shortest=24),
    Rule(
        "repository_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}",
        checksum=has_crc32,
    ),
    Rule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        checksum=has_bech32_check,
    ),
    Rule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        f"[xyzt]prv[{BASE58}]{{107}}",
        checksum=has_base58_check,
    ),
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
)


class Finding(NamedTuple):
    """A match's span (``end`` exclusive) and the start of its secret value, in code points."""

    kind: str
    start: int
    end: int
    value_start: int


class Scanner:
    """Scans text for secrets using a keyword automaton and each rule's compiled regex."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for index, rule in enumerate(rules):
            for word in {_normalise_text(keyword) for keyword in rule.keywords}:
                self._keywords.add_word(
                    word, [*self._keywords.get(word, []), (len(word), index)]
                )
        self._keywords.make_automaton()

    def findings(self, text: str) -> list[Finding]:
        """Return the secrets in ``text``, ordered by start offset and then by rule.

        Each rule's matches are leftmost and non-overlapping. A match that fails length or checksum
        validation is dropped, but still suppresses matches of the same rule that start inside it.
        """
        hits = self._keywords.iter(_normalise_text(text))
        starts = sorted(
            (end + 1 - size, rule) for end, entries in hits for size, rule in entries
        )
        results, next_start = [], [0] * len(self._rules)
        for start, index in starts:
            rule, pattern = self._rules[index]
            if start < next_start[index] or not (match := pattern.match(text, start)):
                continue
            next_start[index], value = match.end(), match[pattern.groups]
            if len(value) >= rule.shortest and (
                rule.checksum is None or rule.checksum(value)
            ):
                results.append(
                    Finding(rule.kind, start, match.end(), match.start(pattern.groups))
                )
        return results

    def redacted(self, text: str, placeholder: str = PLACEHOLDER) -> str | None:
        """Return ``text`` with secret values replaced, or None if it has no secrets.

        Overlapping values are replaced by a single placeholder.
        """
        segments, cursor = [], 0
        for start, end in sorted(
            (hit.value_start, hit.end) for hit in self.findings(text)
        ):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return placeholder.join([*segments, text[cursor:]]) if segments else None


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each full ``text`` and add a ``secrets`` array of ``Finding`` structs.

    Findings are in ``Scanner`` order; a null or empty text gets an empty array. All rows (including
    duplicates) and columns are preserved, except that an existing ``secrets`` column is
    overwritten. No shuffle is needed.
    """

    def scan(texts: list[str]) -> pa.Array:
        scanner = _get_scanner(tuple(rules))
        return pa.array([scanner.findings(text) for text in texts], _FINDINGS_TYPE)

    findings = map_texts(
        documents.sparkSession, scan, from_arrow_type(_FINDINGS_TYPE), to_valid_utf8()
    )
    return documents.withColumn("secrets", findings)


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace secret values in ``text`` with ``placeholder``, preserving all rows and columns.

    Null texts and texts without secrets are unchanged. If there is an ``n_chars`` column, it is
    recomputed for redacted rows.
    """

    def redact(texts: list[str]) -> pa.Array:
        scanner = _get_scanner(tuple(rules))
        return pa.array(
            [scanner.redacted(text, placeholder) for text in texts], pa.string()
        )

    temp_col = "_" * max(map(len, documents.columns)) + "redacted"
    redacted = map_texts(documents.sparkSession, redact, "string", to_valid_utf8())
    updates = {"text": F.coalesce(temp_col, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.coalesce(F.char_length(temp_col), "n_chars")
    return documents.withColumn(temp_col, redacted).withColumns(updates).drop(temp_col)


def _normalise_text(text: str) -> str:
    """Lower-case text and map hex digits to ``0``, emitting one ASCII character per code point."""
    return (
        text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode("ascii")
    )


@lru_cache(maxsize=4)
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)
