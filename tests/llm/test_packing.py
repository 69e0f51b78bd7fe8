"""Tests that packing assigns each token to exactly one sequence and each chunk to the best-fitting eligible one."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import sample_folder, tuples
from tillbook.llm import queries
from tillbook.llm.packing import (
    CAPACITY,
    pack_best_fit,
    pack_documents,
    build_token_sequences,
)
from tillbook.llm.tokens import Tokenizer


def brute_force_best_fit(
    chunks: list[tuple], capacity: int, max_per_source: int
) -> list[tuple[int, int]]:
    bins, last_used, placements = [], {}, []
    for step, (size, source, cluster) in enumerate(chunks):
        candidates = [
            (-sum(sizes), last_used[bin_id], bin_id)
            for bin_id, (sizes, sources, clusters) in enumerate(
                zip(*bin_chunks) for bin_chunks in bins
            )
            if sum(sizes) + size <= capacity
            and (source is None or sources.count(source) < max_per_source)
            and (cluster is None or cluster not in clusters)
        ]
        negated_offset, _, bin_id = min(candidates, default=(0, 0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        last_used[bin_id] = step
        placements.append((bin_id, -negated_offset))
    return placements


@pytest.mark.parametrize("seed", range(12))
def test_best_fit_successor_search_matches_brute_force(seed):
    rng = random.Random(seed)
    sources = [*"aaabc", None]
    clusters = [0, 0, 1, 2, 3, None]
    chunks = [
        (rng.randint(1, 50), rng.choice(sources), rng.choice(clusters))
        for _ in range(200)
    ]
    assert list(pack_best_fit(chunks, 50, 1 + seed % 3)) == brute_force_best_fit(
        chunks, 50, 1 + seed % 3
    )


def test_plan_spreads_skewed_source_and_cluster_and_is_independent_of_partitioning(
    spark, cluster
):
    rows = [
        (
            n,
            generate_text(n % 3 and n, 5 + n % 3 * 20),
            "en",
            "hot" if n % 2 else f"s{n % 7}",
        )
        for n in range(300)
    ]
    options = {"capacity": 128, "pieces_per_shard": 60}
    plan = pack_documents(
        create_documents_df(cluster, rows).repartition(5), Tokenizer(), **options
    ).collect()
    sequences = defaultdict(list)
    for chunk in sorted(plan, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset
            == sum(earlier.n_tokens for earlier in sequences[chunk.sequence_id])
            <= 128 - chunk.n_tokens
        )
        sequences[chunk.sequence_id].append(chunk)
    assert (
        max(Counter((chunk.sequence_id, chunk.cluster) for chunk in plan).values()) == 1
    )
    assert (
        max(Counter((chunk.sequence_id, chunk.source) for chunk in plan).values()) == 2
    )
    assert max(Counter(chunk.sequence_id >> 32 for chunk in plan).values()) < 90
    assert Counter(
        pack_documents(
            create_documents_df(spark, rows[::-1]), Tokenizer(), **options
        ).collect()
    ) == Counter(plan)


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    plan_df = pack_documents(docs, Tokenizer(), cluster=col("lang")).checkpoint()
    tokens = {
        row.sequence_id: row.tokens
        for row in build_token_sequences(plan_df, docs, Tokenizer()).collect()
    }
    restored = defaultdict(list)
    for chunk in plan_df.orderBy("token_start").collect():
        restored[chunk.identity, chunk.repeat] += tokens[chunk.sequence_id][
            chunk.offset :
        ][: chunk.n_tokens]
    encode = Tokenizer().encode
    assert sorted(restored.values()) == sorted(
        encode((text or "").encode()) for _, text, *_ in EDGE_CASE_ROWS
    )
    assert max(map(len, tokens.values())) == CAPACITY
    assert pack_documents(create_documents_df(spark, []), Tokenizer()).isEmpty()


def test_chunked_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer()
    text = generate_text(1, 9000).replace(". ", ".\n\n  ")
    assert tokenizer.encode(text.encode())[:-1] == tokenizer._built().encode_ordinary(
        text
    )


def test_query_has_low_padding_overhead(spark):
    plan_df = queries.packed_sequences(spark, sample_folder("sf0.01"))
    assert (
        tuples(
            plan_df.selectExpr(
                f"sum(n_tokens) / count(distinct sequence_id) / {CAPACITY}"
            )
        )[0][0]
        > 0.98
    )
