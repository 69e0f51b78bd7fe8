"""Tests that full-row shuffles of sales are minimized and that large tables are stored and read in small chunks."""

import hashlib
import random
from collections import Counter
from datetime import datetime
from itertools import combinations
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_tables_equal,
    delivery,
    get_expected_result,
    create_df,
    get_physical_plan,
    recorded_stages,
    tuples,
    write_inputs,
)
from tillbook import schemas, session
from tillbook.analytics.rfm import score_by_quintiles
from tillbook.analytics.trading import monthly_summary
from tillbook.operators import dedup, joins, pairs
from tillbook.sources.csv import read_csv, write_csv
from tillbook.sources.extracts import Extracts
from tillbook.sources.parquet import write_table
from tillbook.streaming.feed import start_feed
from tillbook.streaming.tables import untimed_sales

NUM_SALES = 2000

# Synthetic padding: transaction_time holds this many random hex digits so that full-row shuffles stand out in metrics.
PADDING_BYTES = 640


def count_full_row_shuffles(stages: list) -> int:
    return sum(
        stage.shuffleWriteBytes() > NUM_SALES * PADDING_BYTES / 2 for stage in stages
    )


def run_and_verify_job(spark, job, data_dir: str, *args) -> list:
    """Run a job, assert that its result matches the reference SQL, and return its stage metrics."""
    with recorded_stages(spark) as stages:
        actual = job(spark, data_dir, *args).toArrow()
    assert_tables_equal(actual, get_expected_result(data_dir, job.__name__))
    return stages


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    def make_sale(ingest_seq: int) -> dict:
        ids = {
            "transaction_id": f"t{ingest_seq % NUM_SALES}",
            "customer_id": f"c{ingest_seq % 50}",
            "store_id": "STORE007",
        }
        return delivery(
            ingest_seq,
            **ids,
            transaction_time=hashlib.shake_128(bytes(ingest_seq)).hexdigest(
                PADDING_BYTES // 2
            ),
        )

    # Synthetic feeds: c1 changes city, c2 has all attributes set to null, and c49 is a late-arriving customer.
    feeds = {
        "customers": [
            ",".join(schemas.CUSTOMERS.names),
            "c1,,,,,Bath,,,,Gold",
            "c2,,,,,,,,,",
            "c49,,,,,Hull,,,,",
        ],
        "transactions": [
            ",".join(schemas.TRANSACTIONS.names),
            "new,2024-04-01,,c3,p1,s1,1,,,,,5.00,,5.40,",
        ],
    }
    records = [
        (feed, feed, line_no, text)
        for feed, lines in feeds.items()
        for line_no, text in enumerate(lines, 1)
    ]
    delete_event = {
        "update_id": 1,
        "changed_at": datetime(2024, 5, 1),
        "is_deleted": True,
        "customer_id": "c1",
    }
    return write_inputs(
        tmp_path_factory.mktemp("tables"),
        raw_transactions=[make_sale(i) for i in range(NUM_SALES + 20)],
        raw_customers=[{"customer_id": f"c{i}", "city": "Ayr"} for i in range(49)],
        raw_products=[{"product_id": "p1", "category": "Books", "cost_price": "6.00"}],
        csv_records=[
            dict(zip(schemas.CSV_RECORDS.names, (n, *record)))
            for n, record in enumerate(records)
        ],
        customer_updates=[delete_event],
    )


def test_saturated_filter_keeps_rows_with_same_key_together(spark):
    df = spark.range(400).selectExpr("id", "nullif(id % 300, 0) as key")
    with mock.patch.object(dedup, "FILTER_WORDS", 4):
        candidate_rows, unique_rows = map(
            tuples, dedup.split_by_key_condition(df, ["key"], having="count(*) > 1")
        )
    assert sorted(row_id for row_id, _ in candidate_rows + unique_rows) == list(
        range(400)
    )
    assert 0 < len(unique_rows) < 200 and all(
        100 <= key < 300 for _, key in unique_rows
    )


def test_parsed_extracts_are_staged_with_zstd_compression(spark, tables, tmp_path):
    assert (
        Extracts.from_parquet(spark, tables)
        .copied_to(str(tmp_path))
        .transactions.count()
        == NUM_SALES + 20
    )
    staged_metadata = [
        pq.read_metadata(path) for path in tmp_path.glob("transactions/*.parquet")
    ]
    assert {
        meta.row_group(0).column(0).compression
        for meta in staged_metadata
        if meta.num_rows
    } == {"ZSTD"}


def test_gzip_csv_round_trip(spark, tmp_path):
    df = create_df(
        spark, "id int, text string", [(1, 'two\nlines, "quoted"'), (2, ""), (3, None)]
    )
    write_csv(df, f"{tmp_path}/rows.csv", keep_empty_text=True, compression="gzip")
    assert {path.suffix for path in tmp_path.glob("rows.csv/part-*")} == {".gz"}
    assert sorted(tuples(read_csv(spark, f"{tmp_path}/rows.csv", df.schema))) == tuples(
        df
    )


def test_infrequent_pairs_of_rare_items_are_not_shuffled(spark):
    # Each grid cell is grouped by its row and by its column, so any two cells co-occur at most once.
    cells_df = spark.range(60 * 60).selectExpr(
        "explode(array(id div 60, 60 + id % 60)) as group", "id as item"
    )
    with recorded_stages(spark) as stages:
        assert tuples(pairs.frequent_pairs(cells_df, min_groups=2)) == []
    assert max(stage.shuffleWriteRecords() for stage in stages) <= cells_df.count()


@pytest.mark.parametrize("list_size", [5, 256])
def test_frequent_pairs_with_min_pct_returns_exact_counts(spark, list_size):
    rng = random.Random(1)
    groups = [
        set(rng.choices(range(30), range(30, 0, -1), k=rng.choice([1, 3, 5, 5, 20])))
        for _ in range(90)
    ]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, n)
        for (a, b), n in pair_counts.items()
        if n >= 2 and 100 * n >= 40 * min(item_counts[a], item_counts[b])
    ]
    members_df = create_df(
        spark,
        "group int, item int",
        [(n, item) for n, group in enumerate(groups) for item in group],
    )
    with mock.patch.object(pairs, "RARE_GROUPS", 20):
        actual_df = pairs.frequent_pairs(members_df, 2, list_size, min_pct=40)
    assert sorted(tuples(actual_df.select("item_a", "item_b", "shared"))) == sorted(
        expected
    )


def test_feed_deduplicates_sales_without_full_row_shuffle(spark, tables, tmp_path):
    sink = untimed_sales(spark, str(tmp_path))
    with recorded_stages(spark) as stages:
        start_feed(
            spark, f"{tables}/{{raw_transactions.parquet}}", f"{tmp_path}/state", [sink]
        ).awaitTermination()
    assert stages and count_full_row_shuffles(stages) == 0
    assert sorted(tuples(sink.table.read().select("ingest_seq"))) == [
        (i,) for i in range(NUM_SALES)
    ]


def test_hot_cold_lookup_matches_left_join_with_duplicate_null_and_unmatched_keys(
    spark,
):
    fact_df = create_df(
        spark, "id int, key string", list(enumerate(["a", "a", "b", "c", "d", None]))
    )
    dim_df = create_df(
        spark,
        "key string, value int",
        [("a", 1), ("a", 2), ("b", None), ("c", 3), ("c", 4), (None, 5)],
    )
    hot_dim_df = dim_df.filter("key in ('a', 'b')")
    actual_df = joins.fill_hot_keys(
        joins.lookup_cold_keys(fact_df, dim_df, hot_dim_df, "key", "id", fact_df),
        hot_dim_df,
        "key",
    )
    assert Counter(tuples(actual_df.select("key", "id", "value"))) == Counter(
        tuples(fact_df.join(dim_df, "key", "left"))
    )


def encodings(table_path: Path, column: str) -> set[str]:
    row_groups = [
        meta.row_group(0)
        for meta in map(pq.read_metadata, table_path.rglob("*.parquet"))
        if meta.num_rows
    ]
    chunks = [
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ]
    return {
        encoding
        for chunk in chunks
        if chunk.path_in_schema == column
        for encoding in chunk.encodings
    }


@pytest.mark.parametrize("count", [3, 103])
def test_quintile_scores_match_ntile_without_extra_shuffle(cluster, count):
    customers_df = cluster.range(count).selectExpr(
        "nullif('c' || id, 'c0') as customer_id",
        "int(nullif(id % 4, 1)) as recency_days",
        "id % 2 as frequency",
        "cast(nullif(id % 3, 0) - 1.5 as decimal(18,2)) as monetary_value",
    )
    sort_exprs = ["recency_days desc nulls last", "frequency", "monetary_value"]
    expected_df = customers_df.selectExpr(
        "*", *(f"ntile(5) over (order by {expr}, customer_id)" for expr in sort_exprs)
    )
    scores_df = score_by_quintiles(customers_df)
    assert Counter(tuples(scores_df.drop("segment"))) == Counter(tuples(expected_df))
    assert "Exchange" not in get_physical_plan(scores_df)


@pytest.mark.parametrize("legacy", ["false", "true"])
def test_filtered_read_can_skip_rows_within_delta_encoded_page(spark, tmp_path, legacy):
    amount_expr = "cast(nullif(id % 1000, 7) / 4 as decimal(18,2)) as amount"
    df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "lpad(id, 200, '0') as key", amount_expr
    )
    with session.settings(spark, {"spark.sql.parquet.writeLegacyFormat": legacy}):
        stored_df = write_table(df, f"{tmp_path}/rows", dense=True, deltas=["amount"])
    assert tuples(
        stored_df.filter("key = lpad('33333', 200, '0')").select("amount")
    ) == [(83.25,)]
