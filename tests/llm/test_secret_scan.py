"""Tests for the prefiltered secret scan against reference regexes, and for checksum validation.

All keys and passwords in this file are fake test data.
"""

import hashlib
import random
import re
import zlib

from spokehouse.llm import queries
from spokehouse.llm.checksums import BASE58, BASE62, is_bech32
from spokehouse.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpora import to_multiset, create_documents_df, read, values

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    *["token", "TOKEN=", "passwd:", "password", "Api_Key", "apikey = ", "secret"],
    *["\N{LATIN SMALL LETTER LONG S}ecret", "to\N{KELVIN SIGN}en"],
    *[
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "\U0001f600",
        "x1",
        "AKIA",
        "akia",
        "ABCDEF0123",
        "Z9",
    ],
    *["0123456789abcdef", "0123456789abcde", "f"],
]


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base] for exponent in reversed(range(width))
    )


def test_prefiltered_scan_matches_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(3000)]
    secrets = values(find_secrets(create_documents_df(spark, texts)), "secrets")
    actual = [[span[:3] for span in row] for row in secrets]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for row in actual for span in row} == {"assign", "access", "hex"}


def test_query_serializes_and_hashes_spans(spark, corpus_dir):
    expected = []
    for doc_id, text in read(corpus_dir, "documents", "doc_id", "text"):
        spans = plain_spans(text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert to_multiset(queries.secret_spans(spark, corpus_dir)) == to_multiset(expected)


def test_detects_only_keys_with_valid_checksums(spark):
    body = "MadeUp" * 5
    body_with_checksum = body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)
    payload = (
        bytes.fromhex("0488ade4") + bytes(42) + b"made up for this test only......"
    )
    payload += hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    keys = [
        f"ghp_{body_with_checksum}",
        f"npm_{body_with_checksum}",
        encode_base_n(int.from_bytes(payload), BASE58, 111),
    ]
    texts = [f"é {key}." for key in keys] + [
        f"é {key[:20]}z{key[21:]}." for key in keys
    ]
    assert values(find_secrets(create_documents_df(spark, texts)), "secrets") == [
        [("github", 2, 42, 2, True)],
        [("npm", 2, 42, 2, True)],
        [("wallet", 2, 113, 2, True)],
        *[[]] * 3,
    ]


def test_bech32_accepts_spec_test_vectors():
    assert is_bech32("A12UEL5L") and is_bech32(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert not is_bech32("A12UEL5M")


def make_pem_block(label, body):
    return f"-----BEGIN {label}-----{body}-----END {label}-----"


def test_redacts_delimited_secrets_without_false_positives(spark):
    body = "\nProc-Type: 4\n\n" + "MUUP" * 16 + "\n"
    labels = ["PRIVATE KEY", "OPENSSH PRIVATE KEY", "PGP PRIVATE KEY BLOCK"]
    expected_redactions = {
        make_pem_block(label, body): make_pem_block(label, "[SECRET]")
        for label in labels
    } | {
        f"Bearer eyJmade.eyJup.{'x' * 43}.": "Bearer [SECRET].",
        "é db://user:made-up-word@example.com/x": "é db://user:[SECRET]@example.com/x",
    }
    non_secrets = [
        make_pem_block("PUBLIC KEY", body),
        make_pem_block("PRIVATE KEY", "\n...\n"),
        f"eyJmade.eyJup. keyJmade.eyJup.{'x' * 43}",
        "https://example.com:8080/somebody@example.com db://user:pw@example.com",
    ]
    actual = values(
        redact_secrets(
            create_documents_df(spark, [*expected_redactions, *non_secrets])
        ),
        "text",
    )
    assert actual == [*expected_redactions.values(), *non_secrets]


def test_finds_no_secrets_in_long_runs_of_unterminated_prefixes(spark):
    prefixes = ["-----BEGIN PRIVATE KEY-----x", "eyJ", "eyJx.", "://x:y"]
    texts = [prefix * 100_000 for prefix in prefixes]
    assert values(find_secrets(create_documents_df(spark, texts)), "secrets") == [
        []
    ] * len(texts)


def test_redacts_values_and_preserves_surrounding_text(spark):
    texts = [f'é token = "{"ab" * 20}", AKIA{"X" * 16}!', "token = short", "", None]
    expected = ['é token = "[SECRET]", [SECRET]!', *texts[1:]]
    assert values(redact_secrets(create_documents_df(spark, texts)), "text") == expected
