"""Detect license statements using ordered signature rules.

The rules are regular expressions in `data/license_rules.txt`. A keyword prefilter (one set intersection
per text) selects which rules to run. Overlapping matches are resolved by priority and containment,
so "GNU Lesser General Public License, version 3" counts as LGPL 3.0, and not also as LGPL and GPL.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.llm.tasks import map_texts

# Confidence score for each signature type, also used as its priority.
CONFIDENCE = {"tag": 1.0, "text": 0.95, "version": 0.9, "name": 0.75, "hint": 0.4}

DETECTION_TYPE = "struct<label: string, rule: string, confidence: double, start: long, end: long, suppressed: boolean>"

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


class Rule(NamedTuple):
    """A regex `pattern` over words joined by single spaces. It can only match if one of the `keywords` is present."""

    label: str
    confidence: float
    keywords: tuple[str, ...]
    pattern: str


def read_rules(rules_text: str | None = None) -> list[Rule]:
    """Parse rules from text in the format of `data/license_rules.txt`, defaulting to that file."""
    rules_text = rules_text or resources.files("tillbook.llm").joinpath(
        "data/license_rules.txt"
    ).read_text("utf-8")
    rows = (
        line.split(maxsplit=3)
        for line in rules_text.splitlines()
        if line.strip() and not line.startswith("#")
    )
    return [
        Rule(label, CONFIDENCE[kind], tuple(keywords.split("|")), pattern)
        for label, kind, keywords, pattern in rows
    ]


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Scan for licenses, returning `doc_id`, `n_words`, `detections`, sorted `labels` and `score` per input row.

    A detection spans the zero-based word offsets [`start`, `end`) in the text. It is `suppressed` if it is
    contained in a detection of equal or higher confidence; exact ties go to the earlier rule. `labels` come
    from the unsuppressed detections, and `score` is their highest confidence, or 0. Null text is treated as
    empty, duplicate rows get identical results, other columns are ignored, and empty input gives empty output.
    """
    scanner = LicenseScanner(read_rules() if rules is None else rules)
    texts = docs.select("doc_id", "text")
    scanned = map_texts(
        texts, "text", scanner.scan, f"n_words long, detections array<{DETECTION_TYPE}>"
    )
    return scanned.selectExpr(
        "*",
        "array_sort(array_distinct(filter(detections, found -> not found.suppressed).label)) as labels",
        "coalesce(array_max(detections.confidence), 0d) as score",
    )


class LicenseScanner:
    """Matches text against compiled license rules indexed by keyword."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = list(rules)
        self.patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self.gated = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self.gated[keyword.encode()].append(rule_id)
        self.keywords = frozenset(self.gated)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the detections ordered by position."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        rule_ids = {
            rule_id
            for keyword in self.keywords.intersection(words)
            for rule_id in self.gated[keyword]
        }
        if not rule_ids:
            return len(words), []
        normalized_text = b" ".join([b"", *words, b""])
        matches = [
            (start, end, rule_id)
            for rule_id in rule_ids
            for start, end in self._places(rule_id, normalized_text)
        ]
        return len(words), list(self._resolved(matches))

    def _places(
        self, rule_id: int, normalized_text: bytes
    ) -> Iterator[tuple[int, int]]:
        word_offset = byte_offset = 0
        for match in self.patterns[rule_id].finditer(normalized_text):
            word_offset += normalized_text.count(b" ", byte_offset, match.start())
            byte_offset = match.start()
            yield word_offset, word_offset + match[0].count(b" ")

    def _resolved(self, matches: list[tuple[int, int, int]]) -> Iterator[tuple]:
        """Flag suppressed matches by visiting enclosing spans first and tracking the maximum end offset per confidence."""
        max_end_by_confidence: dict[float, int] = {}
        for start, end, rule_id in sorted(
            matches, key=lambda m: (m[0], -m[1], -self.rules[m[2]].confidence, m[2])
        ):
            label, confidence, _, pattern = self.rules[rule_id]
            suppressed = any(
                other_confidence >= confidence and max_end >= end
                for other_confidence, max_end in max_end_by_confidence.items()
            )
            max_end_by_confidence[confidence] = max(
                end, max_end_by_confidence.get(confidence, 0)
            )
            yield label, pattern, confidence, start, end, suppressed
