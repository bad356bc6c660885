"""Tests for secret scanning, checked against full-text regex matching. All credentials are fake."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import to_row_multiset
from tests.llm.texts import DOCUMENT_SCHEMA
from varve.llm.checksums import BASE58, BASE62
from varve.llm.secret_scan import RULES, Scanner, find_secrets, redact_secrets

SCANNER = Scanner()
FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "secre",
        "token",
        "to\u212aen",
        "api_key",
        "APIKEY",
        "AKIA",
        "akia",
    ],
    *["=", ":", " ", '"', "'", "\n", "😀", "İ", "x", "A", "abcdef012345", "ABCDEFGH"],
]


def digits(number: int, alphabet: str, length: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base]
        for exponent in reversed(range(length))
    )


def repository_token() -> str:
    body = "MadeUpForATest".ljust(30, "x")
    return f"ghp_{body}{digits(zlib.crc32(body.encode()), BASE62, 6)}"


def wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + b"\0made up".ljust(74, b"!")
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return digits(int.from_bytes(payload + checksum), BASE58, 111)


# A dummy age key whose 32 bytes are all the letter B.
AGE_KEY = "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"


@settings(database=None, deadline=None, max_examples=1_500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_prefilter_has_no_false_negatives(text):
    expected = [
        (rule.kind, *match.span())
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[match.re.groups]) >= rule.shortest
    ]
    actual = [finding[:3] for finding in SCANNER.findings(text)]
    assert actual == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("repository_token", repository_token()),
        ("wallet_key", wallet_key()),
        ("age_key", AGE_KEY),
    ],
)
def test_detects_secret_only_with_valid_checksum(kind, secret):
    assert SCANNER.findings(f"😀 {secret}.") == [(kind, 2, 2 + len(secret), 2)]
    assert not SCANNER.findings(f"{secret[:20]}7{secret[21:]}")


def test_redacts_entire_private_key_block():
    block = "\n".join(
        f"-----{marker} RSA PRIVATE KEY-----\nbWFkZSB1cA=="
        for marker in ("BEGIN", "END")
    )
    assert SCANNER.redacted(f"key: {block}") == "key: [REDACTED]\nbWFkZSB1cA=="


def test_scans_and_redacts_edge_case_rows(frame):
    secret_text = f'Token = "{"c0ffee" * 4}"'
    filler = "é " * 1_000_000
    rows = [
        (1, None),
        (2, ""),
        (None, "token: short"),
        (3, filler + secret_text),
        (4, secret_text),
        (4, secret_text),
    ]
    documents = frame(DOCUMENT_SCHEMA, *rows).selectExpr(
        "*", "-1L AS n_chars", "'old' AS secrets"
    )
    spans = (
        find_secrets(documents)
        .selectExpr("doc_id", "inline(secrets)")
        .drop("value_start")
    )
    assert to_row_multiset(spans) == {
        (3, "assign", 2_000_000, 2_000_033): 1,
        (3, "hex", 2_000_009, 2_000_033): 1,
        (4, "assign", 0, 33): 2,
        (4, "hex", 9, 33): 2,
    }
    redacted_text = 'Token = "[REDACTED]"'
    assert to_row_multiset(redact_secrets(documents)) == {
        **{(*row, -1, "old"): 1 for row in rows[:3]},
        (3, filler + redacted_text, 2_000_020, "old"): 1,
        (4, redacted_text, 20, "old"): 2,
    }
    assert (
        find_secrets(frame(DOCUMENT_SCHEMA)).isEmpty()
        and redact_secrets(frame(DOCUMENT_SCHEMA)).isEmpty()
    )
