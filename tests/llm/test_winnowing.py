"""Tests that winnowing matches a brute-force reference and meets its match detection guarantee."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import create_df
from tillbook.llm import winnowing
from tillbook.llm.hashing import rolling_hashes
from tillbook.llm.winnowing import (
    WINDOW,
    K,
    fingerprint,
    compute_fingerprints,
    jaccard_similarity,
    matching_positions,
    winnow,
)


def brute_force_winnow(text: str, k: int, window: int) -> list[tuple[int, int]]:
    positions = [pos for pos, char in enumerate(text) if char not in " \t\n"]
    code_points = np.array([ord(text[pos].lower()) for pos in positions], np.uint32)
    k = min(k, len(code_points))
    starts = range(len(code_points) - k + 1) if k else []
    hashes = [
        int(rolling_hashes(code_points[start : start + k], [0], [k])[0])
        for start in starts
    ]
    windows = [
        starts[offset : offset + window]
        for offset in range(max(len(starts) - window + 1, bool(starts)))
    ]
    selected = {
        min(reversed(indices), key=lambda i: hashes[i] >> 32) for indices in windows
    }
    return [(hashes[i], positions[i]) for i in sorted(selected)]


@pytest.mark.parametrize("at_once", [5, 1000])
def test_selects_rightmost_minimum_of_each_window(monkeypatch, at_once):
    monkeypatch.setattr(winnowing, "_WINDOWS_AT_ONCE", at_once)
    rng = random.Random(0)
    for _ in range(150):
        text = "".join(
            rng.choices(rng.choice(["a", "aAb \n", "abcdefg😀 "]), k=rng.randrange(60))
        )
        k, window = rng.randint(1, 5), rng.randint(1, 9)
        hashes, positions = winnow(text, k, window)
        assert list(
            zip(hashes.view(np.uint64).tolist(), positions.tolist())
        ) == brute_force_winnow(text, k, window)


def test_locates_shared_passage_at_guarantee_threshold(spark):
    passages = [
        generate_text(n, 40).replace(" ", "")[: K + WINDOW - 1] for n in range(50)
    ]
    rows = [
        (f"{'1 ' * n}{passage}222", f"33{passage.upper()} {'4' * n}")
        for n, passage in enumerate(passages)
    ]
    fingerprints_df = create_df(spark, "a string, b string", rows).select(
        "*", *(fingerprint(c).alias(f"{c}_print") for c in "ab")
    )
    for a, b, matches in fingerprints_df.select(
        "a", "b", matching_positions(col("a_print"), col("b_print"))
    ).collect():
        assert matches and all(
            a[left : left + K] == b[right : right + K].lower()
            for left, right in matches
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text_a, text_b, text_c = (generate_text(seed, 2000) for seed in (1, 2, 3))
    rows = [
        (text_a, text_a.upper()),
        (text_a + text_b, text_a + text_c),
        (text_a, text_b),
        (None, " "),
        ("", "word"),
    ]
    similarity_df = create_df(spark, "a string, b string", rows).select(
        jaccard_similarity(fingerprint("a"), fingerprint("b"))
    )
    assert [row[0] for row in similarity_df.collect()] == [
        1,
        pytest.approx(1 / 3, abs=0.05),
        pytest.approx(0, abs=0.01),
        1,
        0,
    ]


def test_compute_fingerprints_handles_edge_cases(spark):
    fingerprints = [
        row.fingerprint
        for row in compute_fingerprints(create_edge_case_documents(spark)).collect()
    ]
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[0].hashes == fingerprints[2].hashes
    )
    assert [len(fingerprints[i].hashes) for i in (3, 4, 5, 9)] == [0, 0, 0, 1]
    assert fingerprints[6].positions[-1] > 600_000
    assert compute_fingerprints(create_documents_df(spark, [])).isEmpty()
