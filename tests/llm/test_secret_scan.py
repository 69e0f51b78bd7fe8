"""Tests that keys and tokens are confirmed by structural validation. All credentials here are synthetic."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    run_duckdb_query,
    create_edge_case_documents,
)
from tests.support import sample_folder, tuples
from tillbook.llm import queries
from tillbook.llm.secret_scan import find_secrets, scan_secrets


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def integers(*numbers: int) -> bytes:
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data: bytes, width: int = 10**6) -> str:
    return "\n".join(textwrap.wrap(base64.b64encode(data).decode(), width))


def armored(data: bytes, label: str = "PRIVATE KEY") -> str:
    return f"-----BEGIN {label}-----\n{b64(data, 64)}\n-----END {label}-----"


def encode_jwt(header: dict, *parts: bytes) -> str:
    return ".".join(
        base64.urlsafe_b64encode(p).decode().rstrip("=")
        for p in (json.dumps(header).encode(), *parts)
    )


P = 2**521 - 1
Q = 2**607 - 1
NOISE = hashlib.sha512(b"made up").digest()
RSA = encode_der(0x30, integers(0, P * Q, 65537, P + 2, P, Q, 3, 5, 7))
PKCS8 = encode_der(
    0x30,
    integers(0),
    encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
    encode_der(4, encode_der(4, NOISE[:32])),
)
OPENSSH = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(NOISE[:51], NOISE * 2)
)
PGP = b"\x94\x46\x04\0\0\0\1\x16" + NOISE + b"\xb4\x04name"

SECRETS = [
    ("rsa_private_key", armored(RSA, "RSA PRIVATE KEY")),
    ("rsa_private_key", armored(RSA).replace("\n", "\\n")),
    ("rsa_private_key", armored(RSA).replace("\n", " ")),
    ("rsa_private_key", b64(RSA, 64)),
    ("rsa_private_key", RSA.hex().upper()),
    ("rsa_private_key", b64(armored(RSA).encode())),
    ("pkcs8_private_key", b64(PKCS8)),
    (
        "ec_private_key",
        armored(
            encode_der(
                0x30,
                integers(1),
                encode_der(4, NOISE[:32]),
                encode_der(0xA0, encode_der(6, b"\x2a\x03")),
            )
        ),
    ),
    (
        "encrypted_private_key",
        b64(
            encode_der(
                0x30,
                encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
                encode_der(4, NOISE),
            )
        ),
    ),
    ("openssh_private_key", armored(OPENSSH, "OPENSSH PRIVATE KEY")),
    (
        "pgp_private_key",
        f"-----BEGIN PGP KEY-----\nVersion: 1\n\n{b64(PGP, 64)}\n=abcd\n-----END PGP KEY-----",
    ),
    (
        "signed_token",
        encode_jwt({"alg": "HS256", "typ": "JWT"}, b'{"sub": "nobody"}', NOISE[:32]),
    ),
    (
        "encrypted_token",
        encode_jwt(
            {"alg": "dir", "enc": "A128GCM"}, b"", NOISE[:12], NOISE, NOISE[:16]
        ),
    ),
]

NON_SECRETS = [
    armored(RSA[:-1]),
    armored(encode_der(0x30, integers(0, P * Q + 2, 65537, P + 2, P, Q, 3, 5, 7))),
    armored(encode_der(0x30, integers(P * Q, 65537)), "RSA PUBLIC KEY"),
    armored(PKCS8.replace(b"\x06\x03", b"\x06\x04")),
    armored(OPENSSH[:-3]),
    "-----BEGIN PRIVATE KEY-----\npaste your key here é\n-----END PRIVATE KEY-----",
    encode_jwt({"alg": "HS256"}, b"{}", NOISE[:20]),
    encode_jwt({"alg": "none"}, b"{}", b""),
    encode_jwt({"name": "no header"}, b"{}", NOISE[:32]),
    b64(NOISE * 9, 76),
    b64(b"{" + b'"a":[' * 50_000),
    "Basic understanding of Basic geometry",
]


def confirmed(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in find_secrets(text)
        if span.confirmed
    ]


@pytest.mark.parametrize(("kind", "secret"), SECRETS, ids=lambda value: value[:22])
def test_secret_is_confirmed_with_exact_span(kind, secret):
    assert confirmed(f"😀 see\n{secret}\nand so on") == [(kind, secret)]


@pytest.mark.parametrize("text", NON_SECRETS, ids=range(len(NON_SECRETS)))
def test_non_secret_is_not_confirmed(text):
    assert confirmed(text) == []


def test_scan_handles_corrupted_keys():
    rng = random.Random(0)
    for _ in range(3000):
        data = bytearray(rng.choice([RSA, PKCS8, OPENSSH, PGP]))
        data[rng.randrange(20)] = rng.randrange(256)
        text = rng.choice([armored, b64, bytes.hex])(
            bytes(data[: rng.choice([len(data), rng.randrange(60)])])
        )
        assert all(
            0 <= span.start < span.end <= len(text) for span in find_secrets(text)
        )


def test_regex_matches_respect_min_length_and_are_ordered_by_offset():
    text = f"Token: '{'a' * 32}' passwd=1234567 ſecret=12345678 AKIA{'B' * 12} AKIA{'B' * 11} Basic {b64(b'me:pass')}"
    assert [span[:3] for span in find_secrets(text)] == [
        ("assign", 0, 40),
        ("hex", 8, 40),
        ("access", 73, 89),
        ("basic_login", 112, 124),
    ]


def test_scan_handles_edge_cases_and_long_text(spark):
    assert tuples(scan_secrets(create_edge_case_documents(spark))) == [
        (doc_id, []) for doc_id, *_ in EDGE_CASE_ROWS
    ]
    assert confirmed(f"{LONG_TEXT} {b64(PKCS8)}") == [("pkcs8_private_key", b64(PKCS8))]
    assert scan_secrets(create_documents_df(spark, [])).isEmpty()


def test_secret_findings_counts_and_hashes_regex_matches(spark):
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        "access": (r"(AKIA[A-Z0-9]+)", 16),
        "hex": (r"([0-9a-f]+)", 32),
    }
    data_dir, expected = sample_folder("sf0.01"), {}
    for row in run_duckdb_query(data_dir, "FROM documents").to_pylist():
        matches = {
            k: [m.span() for m in re.finditer(p, row["text"]) if len(m[1]) >= n]
            for k, (p, n) in patterns.items()
        }
        spans = sorted(
            ((kind, *span) for kind in patterns for span in matches[kind]),
            key=lambda span: span[1],
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected[row["doc_id"]] = (
            *map(len, matches.values()),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
    assert {
        row.doc_id: row[1:5]
        for row in queries.secret_findings(spark, data_dir).collect()
    } == expected
