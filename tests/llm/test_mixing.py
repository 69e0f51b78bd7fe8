"""Tests that token budgets follow the weights, capped by available tokens, and that sampling meets them exactly."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import create_df, tuples
from tillbook.llm.mixing import (
    MixtureConfig,
    Weights,
    compute_leaf_budgets,
    mix_documents,
    plan_mixture,
)
from tillbook.llm.tokens import Tokenizer

LEAF_SCHEMA = "domain string, lang string, source string, tokens long"


def test_shortfall_is_redistributed_to_siblings_before_parent(spark):
    leaves = [
        ("web", "en", "a", 50),
        ("web", "en", "b", 5000),
        ("web", "de", "c", 4800),
        ("books", "en", "d", 30),
        ("books", None, None, 20),
        ("spam", "en", "e", 100),
    ]
    config = MixtureConfig(
        domain=Weights({"spam": 0}), lang=Weights({"en": 3}), size=0.1, max_epochs=2
    )
    budgets = dict(
        tuples(
            compute_leaf_budgets(create_df(spark, LEAF_SCHEMA, leaves), config).select(
                "source", "budget"
            )
        )
    )
    # Books is capped at 100 of its 500 tokens, so web gets 900. Of that, English gets 675, with "a" capped at 100.
    assert budgets == {"a": 100, "b": 575, "c": 225, "d": 60, None: 40}


def test_sibling_budgets_match_water_filling_in_whole_tokens(spark):
    rng = random.Random(0)
    token_counts = {
        f"s{n}": rng.choice([1, 10, 1000]) * rng.randint(1, 9) for n in range(60)
    }
    weights = {source: rng.choice([0.1, 0.3, 7]) for source in token_counts}
    leaves_df = create_df(
        spark, LEAF_SCHEMA, [("web", "en", *leaf) for leaf in token_counts.items()]
    )
    result_df = compute_leaf_budgets(
        leaves_df, MixtureConfig(source=Weights(weights), size=0.7, max_epochs=1)
    )
    total = round(0.7 * sum(token_counts.values()))
    low = 0.0
    high = 1e9
    for _ in range(100):
        level = (low + high) / 2
        expected = {
            source: min(token_counts[source], level * weights[source])
            for source in token_counts
        }
        low, high = (level, high) if sum(expected.values()) < total else (low, level)
    budgets = dict(tuples(result_df.select("source", "budget")))
    assert budgets == pytest.approx(expected, abs=1) and sum(budgets.values()) == total


def test_downsamples_large_source_and_upsamples_small_source(spark, cluster):
    rows = [
        (n, generate_text(n, 20), "en", "small" if n % 5 == 0 else "hot")
        for n in range(400)
    ]
    config = MixtureConfig(max_epochs=3)
    plan = plan_mixture(
        create_documents_df(cluster, rows).repartition(5), config, Tokenizer()
    ).collect()
    encode = Tokenizer().encode
    source_budget = sum(len(encode(text.encode())) for _, text, *_ in rows) / 2
    for source, expected_counts in {"hot": {1}, "small": {2, 3}}.items():
        sampled = [row for row in plan if row.source == source]
        assert sum(row.tokens_taken for row in sampled) == pytest.approx(
            source_budget, abs=0.5
        )
        assert sum(row.tokens_taken < row.n_tokens for row in sampled) <= 1
        assert set(Counter(row.doc_id for row in sampled).values()) == expected_counts
    assert Counter(
        plan_mixture(
            create_documents_df(spark, rows[::-1]), config, Tokenizer()
        ).collect()
    ) == Counter(plan)
    assert set(
        plan_mixture(
            create_documents_df(spark, rows), replace(config, seed=1), Tokenizer()
        ).collect()
    ) != set(plan)


def test_oversized_budget_includes_every_edge_case_row_in_every_epoch(spark):
    docs = create_edge_case_documents(spark)
    mixed_df = mix_documents(docs, MixtureConfig(size=10), Tokenizer())
    assert mixed_df.columns == docs.columns
    assert Counter(row[:4] for row in mixed_df.collect()) == dict.fromkeys(
        EDGE_CASE_ROWS, 2
    )
