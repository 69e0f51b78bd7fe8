"""Detect secrets using three simple regexes and structural validation of encoded keys and tokens.

Any long run of base64 or hex is a candidate. It is reported as a key or token only if it decodes and
parses as one, which excludes images, checksums, certificates and placeholders between key markers.
"""

import binascii
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.llm.key_formats import (
    is_basic_auth_credentials,
    detect_key_type,
    detect_token_type,
)
from tillbook.llm.tasks import map_texts

PATTERN_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_LENGTH = 8

# Decoded text is scanned recursively, e.g. when a config file embeds an entire key file as base64.
MAX_ENCODING_DEPTH = 3

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    re.ASCII | re.I,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Match base64, URL-safe base64 or hex, continuing across literal or escaped line breaks after long lines.
_LINE_BREAK = r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_ENCODED = re.compile(
    rf"[\w+/-]{{32,}}(?:{_LINE_BREAK}[\w+/-]{{32,}})*(?:{_LINE_BREAK}[\w+/]+)?={{0,2}}",
    re.ASCII,
)
_LINE = re.compile(r"(?<!\\)[\w+/-]+=*", re.ASCII)
_ARMOR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----([^-]*(?:-(?!----)[^-]*)*)-----END \1-----"
)
_ARMOR_EXTRAS = re.compile(
    r"^[ \t]*[\w-]+: .*|\s=[\w+/]{4}\s*\Z", re.ASCII | re.MULTILINE
)
_JOSE_TOKEN = re.compile(
    r"(?<![\w-])e[wy][\w-]{8,}(?:\.[\w-]*){2}(?:(?:\.[\w-]+){2})?", re.ASCII
)
_BASIC_AUTH = re.compile(r"Basic +([A-Za-z0-9+/]{8,}={0,2})")


class Span(NamedTuple):
    """A range of code points from `start` to `end` (exclusive). `confirmed` is false for `PATTERN_KINDS`."""

    kind: str
    start: int
    end: int
    confirmed: bool = True


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Run `find_secrets` on the full text of each row and return its `doc_id` and `spans`.

    Secret values are not included in the output. Null text is treated as empty and has no spans. Duplicate
    rows get identical results, other columns are ignored, and empty input returns an empty result.
    """
    spans_ddl = (
        "spans array<struct<kind: string, start: long, end: long, confirmed: boolean>>"
    )
    texts = docs.select("doc_id", "text")
    return map_texts(
        texts,
        "text",
        lambda text: (find_secrets(text.decode(errors="replace")),),
        spans_ddl,
    )


def find_secrets(text: str) -> list[Span]:
    """Return all secret spans sorted by start offset. On ties, `PATTERN_KINDS` come first, in declaration order.

    Spans of different kinds may overlap. An assignment's span is the whole match, from the name to the
    end of the value.
    """
    assignments = (
        match
        for match in _ASSIGN.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_LENGTH
    )
    matches_by_kind = zip(
        PATTERN_KINDS, (assignments, _ACCESS.finditer(text), _HEX.finditer(text))
    )
    unconfirmed = [
        Span(kind, *match.span(), confirmed=False)
        for kind, matches in matches_by_kind
        for match in matches
    ]
    return sorted(
        [*unconfirmed, *_find_confirmed_secrets(text, MAX_ENCODING_DEPTH)],
        key=lambda span: span.start,
    )


def _find_confirmed_secrets(text: str, max_depth: int) -> Iterator[Span]:
    scan_start = 0
    for armor in _ARMOR.finditer(text):
        if kind := _classify_armored_key(
            armor[2].replace("\\r", "").replace("\\n", "\n")
        ):
            yield from _find_unarmored_keys(text, scan_start, armor.start(), max_depth)
            yield Span(kind, *armor.span())
            scan_start = armor.end()
    yield from _find_unarmored_keys(text, scan_start, len(text), max_depth)
    for match in _JOSE_TOKEN.finditer(text):
        parts = match[0].split(".")
        for candidate in (parts, parts[:3]):
            if kind := detect_token_type([_from_base64(part) for part in candidate]):
                yield Span(
                    kind, match.start(), match.start() + len(".".join(candidate))
                )
                break
    for match in _BASIC_AUTH.finditer(text):
        if len(match[1]) % 4 == 0 and is_basic_auth_credentials(_from_base64(match[1])):
            yield Span("basic_login", *match.span(1))


def _classify_armored_key(body: str) -> str | None:
    """Return the key type of an armored body. Encrypted keys are identifiable only by header and block alignment."""
    data = _from_base64("".join(_ARMOR_EXTRAS.sub("", body).split()))
    if "DEK-Info: " in body and len(data) >= 48 and len(data) % 8 == 0:
        return "encrypted_private_key"
    return detect_key_type(data)


def _find_unarmored_keys(
    text: str, start: int, end: int, max_depth: int
) -> Iterator[Span]:
    """Find keys without BEGIN/END markers.

    Each encoded run is tried in full, then without its last line (which may be prose), then line by line.
    """
    for match in _ENCODED.finditer(text, start, end):
        lines = list(_LINE.finditer(text, *match.span()))
        key_span = _find_key_in_lines(lines, max_depth) or _find_key_in_lines(
            lines[:-1], max_depth
        )
        yield from (
            [key_span]
            if key_span
            else filter(None, (_find_key_in_lines([line], max_depth) for line in lines))
        )


def _find_key_in_lines(lines: list[re.Match], max_depth: int) -> Span | None:
    encoded = "".join(line[0] for line in lines)
    for data in filter(
        None, (_from_hex(encoded.removeprefix("0x")), _from_base64(encoded))
    ):
        kind = detect_key_type(data)
        if not kind and max_depth and data.isascii():
            kind = next(
                (
                    span.kind
                    for span in _find_confirmed_secrets(data.decode(), max_depth - 1)
                ),
                None,
            )
        if kind:
            return Span(kind, lines[0].start(), lines[-1].end())
    return None


def _from_hex(encoded: str) -> bytes:
    try:
        return bytes.fromhex(encoded)
    except ValueError:
        return b""


def _from_base64(encoded: str) -> bytes:
    try:
        return binascii.a2b_base64(encoded.replace("-", "+").replace("_", "/") + "==")
    except ValueError:
        return b""
