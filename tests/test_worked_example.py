"""Hand-calculated results for eight raw transactions, as an independent check on the Spark and DuckDB queries."""

from datetime import date
from decimal import Decimal as D

import pytest

from tests.support import delivery, tuples, write_inputs
from tillbook.analytics import measures, prices, rfm, trading
from tillbook.model.pricing import add_amounts
from tillbook.model.star import Star

FIELDS = "transaction_id transaction_date customer_id product_id store_id quantity discount_percentage".split()
FIELDS += ["unit_price", "net_amount", "total_amount"]
RAW_TRANSACTIONS = [
    ("t1", "2022-01-01", "c1", "p1", "s1", 2, 0, "10.00", "20.00", "21.60"),
    ("t2", "2023-01-15", "c1", "p2", "s1", 1, 5, "19.90", "18.90", "20.41"),
    ("t2", "2023-01-16", "c2", "p1", "s2", 9, 0, "10.00", "90.00", "97.20"),
    ("t3", "2023-01-20", "c2", "p1", "s2", 3, 10, "10.00", "27.00", "29.16"),
    ("t4", "2024-12-30", "c1", "p2", "s2", 1, 15, "19.90", "16.91", "18.26"),
    ("t5", "2023-06-10", "c9", "p9", "s1", 1, 0, "8.00", "8.00", "8.64"),
    ("t6", "2023-06-11", "c2", "p1", "s9", -1, 0, "10.00", "-10.00", "-10.80"),
    ("t7", "2023-06-12", "c2", "p1", "s2", 1, 100, "10.00", "0.00", "0.00"),
]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    folder = write_inputs(
        tmp_path_factory.mktemp("example"),
        raw_transactions=[
            delivery(seq, **dict(zip(FIELDS, row)))
            for seq, row in enumerate(RAW_TRANSACTIONS, start=1)
        ],
        raw_customers=[{"customer_id": key} for key in ("c1", "c2", "c3")],
        raw_products=[
            {"product_id": "p1", "category": "Books", "cost_price": "6.00"},
            {"product_id": "p2", "category": "Toys", "cost_price": "11.94"},
        ],
        raw_stores=[
            {"store_id": "s1", "region": "North"},
            {"store_id": "s2", "region": "South"},
        ],
    )
    return Star.from_parquet(spark, folder)


def test_pricing_rounds_at_each_step(star):
    priced = add_amounts(star.sales, prefix="due_")
    assert priced.filter(
        "due_net_amount != net_amount or due_total_amount != total_amount"
    ).isEmpty()
    assert priced.filter("transaction_id = 't4'").first().due_discount_amount == D(
        "2.99"
    )
    assert (
        add_amounts(star.sales, D("0.2"))
        .filter("transaction_id = 't1'")
        .first()
        .total_amount
        == 24
    )


def test_derives_calendar_profit_and_margin_columns(star):
    sales = star.transactions.orderBy("transaction_id")
    assert tuples(
        sales.select("year", "week_of_year", "day_of_week", "profit", "profit_margin")
    ) == [
        (2022, 52, "Saturday", D("8.00"), D("40.00")),
        (2023, 2, "Sunday", D("6.96"), D("36.83")),
        (2023, 3, "Friday", D("9.00"), D("33.33")),
        (2024, 1, "Monday", D("4.97"), D("29.39")),
        (2023, 23, "Saturday", None, None),
        (2023, 23, "Sunday", D("-4.00"), D("40.00")),
        (2023, 24, "Monday", D("-6.00"), None),
    ]


def test_kpi_summary_and_overall_margin(star):
    values = [row.kpi_value for row in trading.kpi_summary(star.transactions).collect()]
    assert values == [D("87.27"), D("18.93"), 7, 3, D("12.47"), D("35.91")]
    overall = (
        measures.sales_measures(star.transactions, ["year"])
        .filter("grouped_by = 'all'")
        .first()
    )
    assert overall.profit_margin_pct == D("23.43")
    assert measures.sales_measures(
        star.transactions, []
    ).first().profit_margin_pct == D("23.43")


def test_lifetime_metrics(star):
    actual = star.customers.orderBy("customer_id").select(
        "total_purchases", "lifetime_value", "customer_tenure_days"
    )
    assert tuples(actual) == [(3, D("60.27"), 1094), (3, D("18.36"), 143), (0, 0, None)]


def test_month_of_year_grain_aggregates_across_years(star):
    assert trading.overall_performance(star.transactions).first().total_customers == 5
    assert (
        trading.overall_performance(star.transactions, "year_month")
        .first()
        .total_customers
        == 6
    )
    trend = trading.revenue_trend(star.transactions, "month_of_year")
    assert tuples(trend.drop("profit")) == [
        (1, D("71.17")),
        (6, D("-2.16")),
        (12, D("18.26")),
    ]


def test_monthly_comparisons_align_on_calendar_month(star):
    assert tuples(trading.seasonality(star.sales))[0] == (1, "January", D("35.59"), 1)
    assert tuples(trading.yoy_revenue(star.sales)) == [
        ("2023-01", D("49.57"), D("21.60"), D("129.49"), D("27.97"))
    ]
    heatmap = trading.revenue_heatmap(star.sales)
    assert heatmap.columns == ["month", "revenue_2022", "revenue_2023", "revenue_2024"]
    assert tuples(heatmap)[0] == (1, D("21.60"), D("49.57"), None)


def test_revenue_bridge_values_current_units_at_prior_year_price(star):
    assert tuples(
        prices.revenue_bridge(star.sales, star.products).orderBy("year", "category")
    ) == [
        (None, 2023, 0, 0, 0, 8, 8),
        ("Books", 2023, 20, 10, -13, 0, 17),
        ("Toys", 2023, 0, 0, 0, D("18.90"), D("18.90")),
        (None, 2024, 8, 0, 0, -8, 0),
        ("Books", 2024, 17, 0, 0, -17, 0),
        ("Toys", 2024, D("18.90"), 0, D("-1.99"), 0, D("16.91")),
    ]


def test_revenue_bridge_effects_sum_to_total_change(star):
    bridge = prices.revenue_bridge(star.sales, star.products)
    changes = bridge.selectExpr(
        "year", "volume_effect + price_effect + assortment_effect as change"
    )
    assert dict(tuples(changes.groupBy("year").sum("change"))) == {
        2023: D("23.90"),
        2024: D("-26.99"),
    }


@pytest.mark.parametrize(("recency_from", "days"), [("first", 1095), ("last", 1)])
def test_recency(star, recency_from, days):
    scores = rfm.rfm_scores(star.sales, date(2024, 12, 31), recency_from)
    assert scores.filter("customer_id = 'c1'").first().recency_days == days


def test_rfm_quintiles_break_ties_by_customer_id(cluster, tmp_path):
    folder = write_inputs(
        tmp_path, raw_transactions=[delivery(n, customer_id=f"c{n}") for n in range(7)]
    )
    scores = rfm.rfm_scores(Star.from_parquet(cluster, folder).sales).orderBy(
        "customer_id"
    )
    assert [row.f_score for row in scores.collect()] == [1, 1, 2, 2, 3, 4, 5]


def test_null_rfm_metric_sorts_as_smallest_in_both_directions(cluster, tmp_path):
    sales = [
        delivery(
            n, customer_id=f"c{n}", transaction_date=f"2024-0{n}-01", total_amount=n
        )
        for n in range(1, 5)
    ]
    sales.append(
        delivery(5, customer_id="c0", transaction_date="n/a", total_amount=None)
    )
    scores = rfm.rfm_scores(
        Star.from_parquet(cluster, write_inputs(tmp_path, raw_transactions=sales)).sales
    )
    actual = scores.orderBy("customer_id").select("r_score", "m_score")
    assert tuples(actual) == [(5, 1), (1, 2), (2, 3), (3, 4), (4, 5)]


def test_unknown_options_raise_value_error(star):
    with pytest.raises(ValueError, match="colour"):
        star.sales_with("colour")
    with pytest.raises(ValueError, match="week"):
        trading.revenue_trend(star.transactions, "week")
    with pytest.raises(ValueError, match="middle"):
        rfm.rfm_scores(star.sales, recency_from="middle")
