"""Tests that license statements get the most specific label and that the prefilter and sweep match brute force."""

import random
import re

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
from tillbook.llm.licenses import LicenseScanner, read_rules, scan_licenses

RULES = read_rules()
SCANNER = LicenseScanner(RULES)

STATEMENTS = {
    "under the GNU General Public License": {"gpl"},
    "the GNU General\nPublic License as published by the Free Software Foundation; either version 2": {
        "gpl-2.0"
    },
    "GNU Lesser General Public License, version 3": {"lgpl-3.0"},
    "the GNU Affero General Public License": {"agpl"},
    "// SPDX-License-Identifier: GPL-3.0-or-later": {"gpl-3.0"},
    "Licensed under the Apache License, Version 2.0": {"apache-2.0"},
    "https://www.apache.org/licenses/LICENSE-2.0": {"apache-2.0"},
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": {
        "mit"
    },
    "dual: MIT License or the 3-clause BSD license": {"mit", "bsd-3-clause"},
    "CC BY-NC-SA 4.0": {"cc-by-nc-sa"},
    "Creative Commons Attribution-ShareAlike": {"cc-by-sa"},
    "Mozilla Public License, v. 2.0": {"mpl-2.0"},
    "Tous droits réservés.": {"proprietary"},
    "Wir fahren mit dem Apache-Hubschrauber; submit license plates by cc.": set(),
}


def labels(text: str) -> set[str]:
    return {
        label
        for label, *_, suppressed in SCANNER.scan(text.encode())[1]
        if not suppressed
    }


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


@pytest.mark.parametrize(("text", "wanted"), STATEMENTS.items())
def test_assigns_most_specific_label(text, wanted):
    assert labels(text) == wanted


def test_suppresses_match_only_when_contained_in_another():
    assert labels("CC BY-NC for the text, CC BY for the maps") == {"cc-by-nc", "cc-by"}


def generate_matching_text(parsed_pattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex."""
    generators = {
        "LITERAL": chr,
        "RANGE": lambda bounds: chr(rng.randint(*bounds)),
        "CATEGORY": lambda _: "7",
        "IN": lambda members: generate_matching_text([rng.choice(members)], rng),
        "BRANCH": lambda branch: generate_matching_text(rng.choice(branch[1]), rng),
        "SUBPATTERN": lambda group: generate_matching_text(group[-1], rng),
        "MAX_REPEAT": lambda repeat: generate_matching_text(repeat[2], rng)
        * rng.randint(repeat[0], repeat[0] + 1),
    }
    return "".join(
        generators[str(opcode)](argument) for opcode, argument in parsed_pattern
    )


def test_prefilter_and_sweep_match_brute_force():
    rng = random.Random(0)
    patterns = [re.compile(rf"(?<!\S)(?:{rule.pattern})(?!\S)") for rule in RULES]
    assert len(RULES) > 250
    for rule in RULES:
        for text in {
            generate_matching_text(re._parser.parse(rule.pattern), rng)
            for _ in range(12)
        }:
            spans = [
                (
                    text.count(" ", 0, match.start()),
                    text.count(" ", 0, match.end()) + 1,
                    RULES[n].confidence,
                    n,
                )
                for n, pattern in enumerate(patterns)
                for match in pattern.finditer(text)
            ]
            expected = set()
            for start, end, confidence, n in spans:
                enclosing = [
                    span
                    for span in spans
                    if span[0] <= start and span[1] >= end and span[2] >= confidence
                ]
                suppressed = any(
                    other[:3] != (start, end, confidence) or other[3] < n
                    for other in enclosing
                )
                expected.add(
                    (
                        RULES[n].label,
                        RULES[n].pattern,
                        confidence,
                        start,
                        end,
                        suppressed,
                    )
                )
            assert set(SCANNER.scan(text.encode())[1]) == expected and expected, text


def test_handles_edge_case_rows_and_license_at_end_of_long_text(spark):
    result_df = scan_licenses(create_edge_case_documents(spark)).select(
        "doc_id", "n_words", "labels", "score"
    )
    assert tuples(result_df) == [
        (doc_id, len(tokenize_words(text)), [], 0)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert labels(f"{LONG_TEXT} MIT license") == {"mit"}
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_query_reports_all_base_phrase_occurrences(spark):
    sf_dir, expected = sample_folder("sf0.01"), {}
    phrase_labels = dict(zip(queries.BASE_PHRASES, ["gpl", "apache", "cc-by", "mit"]))
    for row in run_duckdb_query(sf_dir, "FROM documents").to_pylist():
        words = tokenize_words(row["text"])
        ngrams = (
            " ".join(words[start : start + 4]) + " " for start in range(len(words))
        )
        matches = {
            start: phrase_labels[p]
            for start, text in enumerate(ngrams)
            for p in phrase_labels
            if text.startswith(f"{p} ")
        }
        offset_range = min(matches, default=None), max(matches, default=None)
        expected[row["doc_id"]] = (
            len(words),
            len(matches),
            *offset_range,
            ",".join(sorted(set(matches.values()))),
        )
    findings = queries.license_findings(spark, sf_dir).collect()
    assert {row.doc_id: row[1:6] for row in findings} == expected
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in findings
    )
