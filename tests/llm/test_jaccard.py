"""Tests that the Jaccard similarity join finds the same pairs as a brute-force comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    create_documents_df,
    run_duckdb_query,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_tables_equal, sample_folder, tuples
from tillbook.llm import queries, statements
from tillbook.llm.jaccard import find_near_duplicates, find_similar_pairs


def generate_near_duplicate_texts() -> list[str]:
    """Generate groups of successive edits (one with a third of all texts) and short, small-vocabulary texts for ties."""
    rng, texts = random.Random(0), []
    for group_id, group_size in enumerate([130, 20, 20, 5, 2, 1]):
        versions = [generate_text(group_id, 30 + 15 * group_id).split()]
        while len(versions) < group_size:
            words = list(rng.choice(versions))
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 2)] = [
                    f"edit{rng.randrange(50)}"
                ]
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        " ".join(rng.choices("a B b c d e f g".split(), k=rng.randint(0, 9)))
        for _ in range(170)
    ]
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(
    texts: list[str], width: int, threshold: float
) -> tuple[list[set], list[tuple[int, int]]]:
    tokenized = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[n : n + width]) for n in range(max(len(w) - width + 1, bool(w)))}
        for w in tokenized
    ]
    pairs = combinations((n for n, shingles in enumerate(shingle_sets) if shingles), 2)
    min_similarity = Fraction(str(threshold))
    return shingle_sets, [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= min_similarity * len(shingle_sets[a] | shingle_sets[b])
    ]


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.8), (1, 0.9)])
def test_connected_components_match_brute_force(cluster, width, threshold):
    texts = generate_near_duplicate_texts()
    shingle_sets, edges = brute_force_similar_pairs(texts, width, threshold)
    labels = list(range(len(texts)))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    result_df = find_near_duplicates(
        create_documents_df(cluster, list(enumerate(texts))), width, threshold, tile=16
    )
    assert sorted(tuples(result_df.drop("identity"))) == [
        (n, len(shingle_sets[n]), c, n == c) for n, c in enumerate(labels)
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicate_texts()
    shingle_sets, edges = brute_force_similar_pairs(texts, 2, 0.5)
    pairs_df, membership_df = find_similar_pairs(
        create_documents_df(spark, list(enumerate(texts))), 2, 0.5, tile=16
    )
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    assert sorted(tuples(membership_df)) == list(enumerate(canonical_ids))
    expected = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in edges
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert sorted(tuples(pairs_df.drop("similarity"))) == expected
    assert pairs_df.selectExpr("min(similarity)").first()[0] == 0.5


def test_handles_edge_case_rows(spark):
    result_df = find_near_duplicates(create_edge_case_documents(spark))
    singletons = [(doc_id, doc_id, True) for doc_id in (3, 4, 5, 8, 9, None)]
    duplicates = [
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
        (6, 6, True),
        (7, 6, False),
        (9, 9, True),
        (None, 9, False),
    ]
    assert Counter(
        tuples(result_df.select("doc_id", "component_id", "kept"))
    ) == Counter(singletons + duplicates)
    assert dict(
        tuples(result_df.filter("doc_id in (3, 5, 8)").select("doc_id", "n_shingles"))
    ) == {3: 0, 5: 0, 8: 1}


def test_query_matches_reference_sql(spark):
    sf_dir = sample_folder("sf0.01")
    result_df = queries.near_copy_components(spark, sf_dir)
    assert_tables_equal(
        result_df.toArrow(), run_duckdb_query(sf_dir, statements.NEAR_COPY_COMPONENTS)
    )
