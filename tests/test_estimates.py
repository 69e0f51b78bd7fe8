"""Tests that sketches stay within their stated error bounds and that the price index matches the exact fit."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    delivery,
    run_duckdb_query,
    sample_folder,
    tuples,
    write_inputs,
)
from tillbook.analytics import queries, sketches
from tillbook.analytics.prices import monthly_price_index
from tillbook.plans.queries import giveaway_draw


@pytest.fixture(params=["sample", "odd"])
def tables(request, spark, cluster, odd_folder):
    return (
        (spark, sample_folder("sf0.01"))
        if request.param == "sample"
        else (cluster, odd_folder)
    )


@pytest.mark.parametrize(("share", "error"), [(0.0002, 0.00005), (0.004, 0.001)])
def test_finds_frequent_products_when_cardinality_exceeds_sketch_size(
    cluster, share, error
):
    product_expr = "case when id % 3 = 0 then 0 when id % 3 = 1 then floor(sqrt(id % 20000)) else id end"
    ids_df = cluster.range(600_000, numPartitions=5)
    df = ids_df.selectExpr(
        f"if(id % 1000 = 2, null, string({product_expr})) as product_id"
    )
    exact_counts = Counter(df.dropna().toArrow()["product_id"].to_pylist())
    total = exact_counts.total()
    estimates = {
        row.product_id: row
        for row in sketches.approx_frequent_products(df, share, error).collect()
    }
    assert estimates.keys() >= {
        product_id
        for product_id, count in exact_counts.items()
        if count >= share * total
    }
    for product_id, row in estimates.items():
        assert row.total_rows == total
        assert exact_counts[product_id] >= (share - error) * total
        assert abs(row.approx_rows - exact_counts[product_id]) <= error * total


def test_giveaway_assigns_one_in_stock_product_per_customer(tables):
    customer_ids = (
        run_duckdb_query(tables[1], "SELECT customer_id FROM raw_customers")
        .column(0)
        .to_pylist()
    )
    in_stock_ids = (
        run_duckdb_query(
            tables[1], "SELECT product_id FROM raw_products WHERE stock_quantity > 0"
        )
        .column(0)
        .to_pylist()
    )
    assignments = tuples(giveaway_draw(*tables))
    assert sorted(customer_id for customer_id, _ in assignments) == sorted(customer_ids)
    assert {product_id for _, product_id in assignments} <= set(in_stock_ids)


def test_price_index_chains_linked_months_and_is_null_for_disconnected_months(
    spark, tmp_path
):
    prices = [(1, "a", "10"), (3, "a", "11"), (3, "b", "200"), (2, "b", "100")]
    prices += [(4, "c", "5"), (5, "c", "9"), (6, "a", "0")]
    sales = [
        delivery(
            n,
            transaction_date=f"2024-0{month}-01",
            product_id=product_id,
            unit_price=price,
        )
        for n, (month, product_id, price) in enumerate(prices)
    ]
    actual_df = queries.monthly_price_index(
        spark, write_inputs(tmp_path, raw_transactions=sales)
    )
    assert [row.price_index for row in actual_df.collect()] == pytest.approx(
        [100, 55, 110, None, None]
    )


def test_price_index_handles_mistyped_year_for_every_product(spark):
    sales_df = spark.range(40_000).selectExpr(
        "string(id div 2) as product_id",
        "int(if(id % 2 = 0, 2024, 3000 + id div 24)) as year",
        "int(if(id % 2 = 0, 1, id div 2 % 12 + 1)) as month",
        "if(id % 2 = 0, 10, 10 + id div 2 % 7) as unit_price",
    )
    actual = [row.price_index for row in monthly_price_index(sales_df).collect()]
    assert actual == pytest.approx(
        [100, *(100 + 10 * (product_id % 7) for product_id in range(20_000))], rel=1e-9
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_unique_customers",
        "approx_value_quantiles",
        "approx_rfm_scores",
        "approx_frequent_products",
        "monthly_price_index",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, name):
    assert getattr(queries, name)(spark, empty_folder).collect() == []
