"""Compare the operators with brute-force results on skewed data, where one key holds a third of the rows."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.support import create_df, get_physical_plan, tuples
from tillbook.operators.components import connected_components
from tillbook.operators.dedup import first_per_key
from tillbook.operators.joins import as_of_join, lookup, prune_dimension
from tillbook.operators.ordered import (
    RANGE,
    window_across_ranges,
    range_partition_groups,
    tile,
    with_position,
    with_running_total,
)
from tillbook.operators.pairs import frequent_pairs
from tillbook.operators.sampling import mark_stratified_sample, weighted_assign
from tillbook.operators.sessions import merge_spans


def create_skewed_df(session, num_rows: int, hot_key: str = "0"):
    return session.range(num_rows, numPartitions=4).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 1000) as key"
    )


def max_partition_share(df) -> float:
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_first_per_key_groups_null_keys_and_deduplicates_before_shuffle(cluster):
    df = create_df(
        cluster,
        "key string, seq int",
        [("a", 2), ("a", 1), ("A", 3), (None, 5), (None, 4), ("", 6)],
    )
    deduped_df = first_per_key(df, ["key"], "seq")
    assert set(tuples(deduped_df)) == {("a", 1), ("A", 3), (None, 4), ("", 6)}
    assert "row_number(), 1, Partial" in get_physical_plan(deduped_df)


def test_lookup_broadcasts_only_within_size_threshold(spark):
    small_df, large_df = (
        spark.range(size).selectExpr("id as key", "id as label")
        for size in (100, 100_000_000)
    )
    fact_df = spark.range(1_000_000_000).selectExpr("id", "id as key")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(fact_df, small_df, "key", "id")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup(fact_df, large_df, "key", "id", keys_like=small_df)
    )


@pytest.mark.parametrize("hot", ["0", "null"])
def test_lookup_mitigates_key_skew_and_matches_left_join(cluster, hot):
    fact_df = create_skewed_df(cluster, 60_000, hot)
    dim_df = cluster.range(900).selectExpr("int(id) as key", "id + 1 as label")
    joined_df = lookup(fact_df, dim_df, "key", "id")
    baseline_df = fact_df.join(dim_df, "key", "left")
    assert sorted(tuples(joined_df)) == sorted(
        tuples(baseline_df.select(joined_df.columns))
    )
    assert (
        max_partition_share(joined_df) < 0.25 < 1 / 3 < max_partition_share(baseline_df)
    )


def test_prune_dimension_applies_only_to_large_dimension_with_small_fact_table(spark):
    small_df = spark.range(3)
    large_df = spark.range(10_000_000)
    assert sorted(tuples(prune_dimension(large_df, small_df, "id"))) == tuples(small_df)
    assert (
        prune_dimension(large_df, large_df, "id") is large_df
        and prune_dimension(small_df, large_df, "id") is small_df
    )


def test_as_of_join_matches_latest_effective_record(cluster):
    df = create_skewed_df(cluster, 9000).selectExpr(
        "id", "nullif(key, 7) as key", "nullif(id % 50, 13) as day"
    )
    key_starts = product((0, 1, 2, None), (5, 20, 40))
    entries = [
        (key, start, f"{key}@{start}" if start != 20 else None)
        for key, start in key_starts
    ]
    entries.append((1, None, "always"))
    history_df = create_df(cluster, "key long, since long, label string", entries)
    joined_df = as_of_join(df, history_df, "key", "day", "since", "id")

    def get_effective_label(key, day):
        if key is None or day is None:
            return None
        candidates = {
            start or -1: label
            for entry_key, start, label in entries
            if entry_key == key and (start or -1) <= day
        }
        return candidates[max(candidates)] if candidates else None

    assert sorted(tuples(joined_df)) == [
        (row_id, key, day, get_effective_label(key, day))
        for row_id, key, day in tuples(df)
    ]


def test_position_and_running_total_match_global_sort(cluster):
    df = create_skewed_df(cluster, 3000, "null")
    order_by = [desc("key"), "id"]
    ids = [row.id for row in df.orderBy(*order_by).collect()]
    numbered_df, count = with_position(df, order_by, "position")
    assert count == 3000
    assert sorted(tuples(numbered_df.select("position", "id"))) == list(
        enumerate(ids, start=1)
    )
    cumulative_df, totals = with_running_total(df, order_by, so_far="id")
    assert totals == {"so_far": sum(ids)}
    assert dict(tuples(cumulative_df.select("id", "so_far"))) == dict(
        zip(ids, accumulate(ids))
    )
    assert max_partition_share(numbered_df) < 0.25


@pytest.mark.parametrize("count", [1, 4, 5, 7, 23])
def test_tile_equals_ntile(spark, count):
    tiles_df = spark.range(1, count + 1).select(
        tile("id", count, 5), expr("ntile(5) over (order by id)")
    )
    assert all(actual == expected for actual, expected in tuples(tiles_df))


def test_window_across_ranges_matches_native_window_functions(cluster):
    df = create_skewed_df(cluster, 3000, "null")
    partitioned_df = range_partition_groups(df, ["key"], ["id"])
    assert partitioned_df.filter("key is null").select(RANGE).distinct().count() > 1
    gap_filter = "id not between 600 and 2700"
    result_df = window_across_ranges(
        partitioned_df.filter(gap_filter),
        ["key"],
        ["id"],
        {"before": "id"},
        {"after": "id"},
        {"so_far": "id"},
    )
    window = "over (partition by key order by id)"
    expected_df = df.filter(gap_filter).selectExpr(
        "*", f"lag(id) {window}", f"lead(id) {window}", f"sum(id) {window}"
    )
    assert sorted(
        tuples(result_df.select("id", "key", "before", "after", "so_far"))
    ) == sorted(tuples(expected_df))


def test_merge_spans_matches_sequential_interval_merge(cluster):
    rng = random.Random(2)
    base_time = datetime(2024, 3, 9)
    gap = timedelta(minutes=30)
    starts = [
        base_time + timedelta(minutes=10 * rng.randrange(400), seconds=rng.randrange(2))
        for _ in range(150)
    ]
    spans = [
        (rng.choice("aab"), start, start + rng.choice([0, 0, 0, 3]) * gap, 1)
        for start in starts
    ]
    expected = []
    for key, start, end, _ in sorted(spans):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, prev_start, prev_end, count = expected.pop()
            expected.append((key, prev_start, max(prev_end, end), count + 1))
        else:
            expected.append((key, start, end, 1))
    df = create_df(
        cluster, "key string, opens timestamp_ntz, closes timestamp_ntz, n long", spans
    )
    assert (
        sorted(tuples(merge_spans(df, ["key"], "opens", "closes", 30, ["n"])))
        == expected
    )


def test_connected_components_handles_long_chain_star_graph_and_isolated_pairs(cluster):
    nodes = [f"n{number}" for number in range(900)] + ["🌿", "～", ""]
    random.Random(3).shuffle(nodes)
    chain_nodes = nodes[:400]
    star_nodes = nodes[400:703]
    pair_nodes = nodes[703:]
    components = [chain_nodes, star_nodes, *zip(pair_nodes[::2], pair_nodes[1::2])]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((star_nodes[0], node) for node in star_nodes),
        *components[2:],
        *components[2:],
    ]
    result_df = connected_components(
        create_df(cluster, "a string, b string", edges), edges_per_chunk=60
    )
    assert sorted(tuples(result_df)) == sorted(
        (node, min(component)) for component in components for node in component
    )


@pytest.mark.parametrize(("min_groups", "list_size"), [(3, 64), (3, 4), (1, 4), (2, 1)])
def test_frequent_pairs_matches_brute_force_counts(cluster, min_groups, list_size):
    rng = random.Random(4)
    sizes = [40, 40, 25, 12, 12, 9] + [rng.randint(1, 5) for _ in range(90)]
    groups = [rng.sample(range(40), size) for size in sizes]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    members_df = create_df(
        cluster,
        "group int, item int",
        2 * [(n, item) for n, group in enumerate(groups) for item in group],
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b], len(groups))
        for (a, b), count in pair_counts.items()
        if count >= min_groups
    ]
    assert sorted(tuples(frequent_pairs(members_df, min_groups, list_size))) == sorted(
        expected
    )


def test_frequent_pairs_counts_large_groups_without_enumerating_all_pairs(cluster):
    # Enumerating every pair in these two groups would produce ten billion rows.
    large_groups_df = cluster.range(200_000).selectExpr(
        "int(id % 2) as group", "int(id div 2) as item"
    )
    members_df = large_groups_df.union(
        create_df(cluster, "group int, item int", [(2, 5), (2, 99_999), (3, 6)])
    )
    assert tuples(frequent_pairs(members_df, 3)) == [(5, 99_999, 3, 3, 3, 4)]


def run_weighted_assign(
    session, num_rows: int, weights: list, seed: int = 42, partitions: int = 3
) -> dict:
    choices_df = create_df(session, "choice int, weight long", list(enumerate(weights)))
    ids_df = session.range(num_rows, numPartitions=partitions)
    return dict(
        tuples(weighted_assign(ids_df, "id", choices_df, "choice", "weight", seed))
    )


@pytest.mark.parametrize(
    "weights",
    [[1, 2, 0, None, -5], [10**12, 3 * 10**11, 1, 7 * 10**10], list(range(200))],
)
def test_weighted_assign_distribution_matches_weights(cluster, weights):
    counts = Counter(run_weighted_assign(cluster, 30_000, weights).values())
    positive_weights = {
        choice: weight for choice, weight in enumerate(weights) if (weight or 0) > 0
    }
    assert counts.total() == 30_000 and counts.keys() <= positive_weights.keys()
    for choice, weight in positive_weights.items():
        expected = 30_000 * weight / sum(positive_weights.values())
        assert abs(counts[choice] - expected) <= 4 * math.sqrt(expected) + 4


def test_weighted_assign_depends_on_seed_but_not_on_other_rows_or_partitioning(
    spark, cluster
):
    weights = list(range(50))
    baseline = run_weighted_assign(spark, 500, weights)
    assert (
        baseline.items()
        <= run_weighted_assign(cluster, 900, weights, partitions=7).items()
    )
    assert baseline != run_weighted_assign(spark, 500, weights, seed=43)


def test_weighted_assign_returns_null_without_positive_weights(spark):
    assert run_weighted_assign(spark, 3, [0, None]) == {0: None, 1: None, 2: None}


def test_stratified_sample_applies_stratum_rates_independently_of_other_rows(spark):
    def collect_sample(num_rows: int, partitions: int) -> set:
        df = spark.range(num_rows, numPartitions=partitions).selectExpr(
            "id", "nullif(id % 4, 3) as month"
        )
        return set(
            tuples(
                mark_stratified_sample(df, "id", "month", {0: 70, 1: 0})
                .filter("kept")
                .select("id", "month")
            )
        )

    sample = collect_sample(40_000, 2)
    counts = Counter(month for _, month in sample)
    assert abs(counts[0] - 7000) < 200 and (counts[1], counts[2], counts[None]) == (
        0,
        10_000,
        10_000,
    )
    assert collect_sample(10_000, 5) == {row for row in sample if row[0] < 10_000}
