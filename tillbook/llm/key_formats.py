"""Detect secret key material in decoded bytes by its structure. Public keys and certificates are not flagged."""

import json
import re

# DER tags (X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING_DEPTH = 16

# Encoded OID prefixes of the PKCS #5, #7 and #12 schemes.
_PKCS5, _PKCS7, _PKCS12 = (
    bytes.fromhex(f"2a864886f70d01{number:02x}") for number in (5, 7, 12)
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP secret-key packet tag and public-key algorithm IDs (RFC 9580).
_PGP_SECRET_KEY = 5
_PGP_ALGORITHMS = {1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28}

# JOSE signature lengths in bytes: minimums by algorithm family, and fixed lengths by algorithm (RFC 7518).
_MIN_SIGNATURE_BYTES = {"RS": 128, "PS": 128, "Ed": 64}
_SIGNATURE_BYTES = {
    "HS256": 32,
    "HS384": 48,
    "HS512": 64,
    "ES256": 64,
    "ES256K": 64,
    "ES384": 96,
    "ES512": 132,
}

_USER_AND_PASSWORD = re.compile(rb"[!-9;-~]+:[ -~]+")

Elements = list[tuple[int, "bytes | Elements"]]


def detect_key_type(data: bytes) -> str | None:
    """Return the private key type if the whole of `data` encodes one, otherwise None."""
    return (
        _detect_der_key(data)
        or _detect_openssh_key(data)
        or _detect_pgp_key(data)
        or _detect_json_web_key(data)
    )


def detect_token_type(parts: list[bytes]) -> str | None:
    """Return the JOSE token type if the decoded parts are consistent with their header, otherwise None."""
    header = _parse_json_object(parts[0])
    algorithm = header.get("alg")
    if not isinstance(algorithm, str):
        return None
    if len(parts) == 5:
        return "encrypted_token" if "enc" in header and all(parts[2:]) else None
    length = len(parts[2])
    is_valid_length = length == _SIGNATURE_BYTES.get(
        algorithm
    ) or length >= _MIN_SIGNATURE_BYTES.get(algorithm[:2], length + 1)
    return "signed_token" if is_valid_length else None


def is_basic_auth_credentials(data: bytes) -> bool:
    """Return whether `data` has the HTTP Basic auth `user:password` format."""
    return bool(_USER_AND_PASSWORD.fullmatch(data))


def _detect_der_key(data: bytes) -> str | None:
    outer = _parse_der_elements(data) if data[:1] == bytes([_SEQUENCE]) else None
    if not outer or len(outer) != 1 or len(outer[0][1]) < 2:
        return None
    tags, values = zip(*outer[0][1])
    if set(tags) == {_INTEGER}:
        return _detect_rsa_or_dsa_key(
            [int.from_bytes(value, "big") for value in values]
        )
    version = int.from_bytes(values[0], "big") if tags[0] == _INTEGER else None
    if (
        version in (0, 1)
        and tags[1:3] == (_SEQUENCE, _OCTETS)
        and _get_oid(values[1])
        and len(values[2]) >= 16
    ):
        return "pkcs8_private_key"
    if (
        version == 1
        and tags[1] == _OCTETS
        and 20 <= len(values[1]) <= 66
        and set(tags[2:]) <= {0xA0, 0xA1}
    ):
        return "ec_private_key"
    if version == 3 and tags[1] == _SEQUENCE and _get_oid(values[1]).startswith(_PKCS7):
        return "pkcs12_key_store"
    if tags == (_SEQUENCE, _OCTETS) and _get_oid(values[0]).startswith(
        (_PKCS5, _PKCS12)
    ):
        return "encrypted_private_key"
    return None


def _detect_rsa_or_dsa_key(integers: list[int]) -> str | None:
    """Detect RSA if the modulus is the product of the primes, or DSA if the subgroup order divides the group order."""
    if (
        len(integers) == 9
        and integers[0] == 0
        and 1 < integers[1] == integers[4] * integers[5]
    ):
        return "rsa_private_key"
    if (
        len(integers) == 6
        and integers[0] == 0
        and integers[2] > 1
        and integers[1] % integers[2] == 1
    ):
        return "dsa_private_key"
    return None


def _get_oid(sequence: Elements) -> bytes:
    return sequence[0][1] if sequence and sequence[0][0] == _OID else b""


def _parse_der_elements(data: bytes, depth: int = 0) -> Elements | None:
    """Recursively parse `data` into (tag, value) pairs. Return None unless the lengths fit exactly at every level."""
    elements, offset = [], 0
    while offset + 2 <= len(data) and depth <= _MAX_NESTING_DEPTH:
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            offset, length = offset + length - 0x80, int.from_bytes(
                data[offset : offset + length - 0x80], "big"
            )
        if offset + length > len(data):
            return None
        value = data[offset : offset + length]
        offset = offset + length
        if (
            tag & _CONSTRUCTED
            and (value := _parse_der_elements(value, depth + 1)) is None
        ):
            return None
        elements.append((tag, value))
    return elements if offset == len(data) else None


def _detect_openssh_key(data: bytes) -> str | None:
    """Match the OpenSSH layout: cipher, KDF, KDF options, key count of 1, public key, private key, optional auth tag."""
    if not data.startswith(_OPENSSH_MAGIC):
        return None
    offset = _skip_ssh_strings(data, len(_OPENSSH_MAGIC), 3)
    is_complete = data[offset : offset + 4] == b"\0\0\0\1" and len(
        data
    ) - _skip_ssh_strings(data, offset + 4, 2) in (0, 16)
    return "openssh_private_key" if is_complete else None


def _skip_ssh_strings(data: bytes, offset: int, count: int) -> int:
    for _ in range(count):
        offset += 4 + int.from_bytes(data[offset : offset + 4], "big")
    return offset


def _detect_pgp_key(data: bytes) -> str | None:
    """Match a secret-key packet with a known version and algorithm. Any remaining bytes must be complete packets."""
    if len(data) < 40:
        return None
    tag, body_start, offset = _parse_pgp_packet(data, 0)
    if (
        tag != _PGP_SECRET_KEY
        or data[body_start] not in (4, 5, 6)
        or data[body_start + 5] not in _PGP_ALGORITHMS
    ):
        return None
    while tag and offset + 2 < len(data):
        tag, _, offset = _parse_pgp_packet(data, offset)
    return "pgp_private_key" if tag and offset == len(data) else None


def _parse_pgp_packet(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return (tag, body start, body end) for the packet at `offset`. The tag is 0 if there is no packet."""
    first, second = data[offset : offset + 2]
    if first < 0x80:
        return 0, offset, offset
    if first < 0xC0:
        body_start = offset + 1 + (1 << (first & 3))
        return (
            first >> 2 & 15,
            body_start,
            body_start + int.from_bytes(data[offset + 1 : body_start], "big"),
        )
    if second < 192:
        return first & 63, offset + 2, offset + 2 + second
    if second < 224:
        return (
            first & 63,
            offset + 3,
            offset + 3 + ((second - 192) << 8) + data[offset + 2] + 192,
        )
    return (
        first & 63,
        offset + 6,
        offset + 6 + int.from_bytes(data[offset + 2 : offset + 6], "big"),
    )


def _detect_json_web_key(data: bytes) -> str | None:
    key = _parse_json_object(data)
    return "json_web_key" if "kty" in key and ("d" in key or "k" in key) else None


def _parse_json_object(data: bytes) -> dict:
    try:
        return json.loads(data.decode()) if data.lstrip().startswith(b"{") else {}
    except (ValueError, RecursionError):
        return {}
