"""Overall business performance: KPIs, trends and seasonality."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    first,
    inline,
    lit,
    month,
    struct,
)

from tillbook.analytics import measures
from tillbook.functions import dates, money
from tillbook.model.rollups import over
from tillbook.operators.frames import alias_columns

# Default years for the revenue heatmap.
REPORT_YEARS = (2022, 2023, 2024)

# Maps a `day_of_week` name to its ISO weekday number (Monday = 1).
WEEKDAY_NUMBER_EXPR = f"array_position(array{dates.DAY_NAMES}, day_of_week)"

# 'month_of_year' aggregates across years into twelve periods; 'year_month' groups by year and month.
Period = Literal["month_of_year", "year_month"]


def overall_performance(
    sales: DataFrame, period: Period = "month_of_year"
) -> DataFrame:
    """Roll up per-period metrics into the report's summary row; undated sales form their own period.

    `total_customers` sums each period's distinct customers, so a repeat customer counts once per
    period; `kpi_summary` has the overall distinct count. Both averages weight all periods equally.
    """
    period_metrics = sales.groupBy(_period_key(period)).agg(
        *alias_columns(
            transactions=over(sales, "count(transaction_id)"),
            customers="count(distinct customer_id)",
            revenue=measures.revenue(),
            profit=measures.profit(),
            mean_value=measures.mean_value(sales),
            margin=measures.margin_on_revenue(),
        )
    )
    return period_metrics.agg(
        *alias_columns(
            total_txn="sum(transactions)",
            total_customers="sum(customers)",
            total_revenue=money.total("revenue"),
            total_profit=money.total("profit"),
            avg_txn_value=money.mean("mean_value"),
            avg_margin=money.mean("margin"),
        )
    )


def revenue_trend(sales: DataFrame, period: Period = "year_month") -> DataFrame:
    """Return revenue and profit by ascending `month`: a yyyy-MM label, or a month number for 'month_of_year'."""
    totals = sales.groupBy(_period_key(period)).agg(
        *alias_columns(revenue=measures.revenue(), profit=measures.profit())
    )
    label = dates.year_month("period") if period == "year_month" else col("period")
    return totals.select(label.alias("month"), "revenue", "profit").orderBy("month")


def _period_key(period: Period) -> Column:
    if period not in ("month_of_year", "year_month"):
        raise ValueError(f"unknown period {period!r}")
    key_func = dates.month_start if period == "year_month" else month
    return key_func("transaction_date").alias("period")


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue per `year` and `month` in ascending order, excluding undated sales."""
    dated_sales = sales.filter("year is not null")
    return (
        dated_sales.groupBy("year", "month")
        .agg(*alias_columns(revenue=measures.revenue()))
        .orderBy("year", "month")
    )


def yoy_revenue(sales: DataFrame, months: int = 12) -> DataFrame:
    """Return year-over-year revenue growth for the latest months with prior-year data, newest first."""
    with_prior_year = monthly_revenue(sales).withColumn(
        "previous", prior_year_value("revenue", "month")
    )
    return (
        with_prior_year.filter("previous is not null")
        .select(
            *alias_columns(
                year_month=dates.year_month("make_date(year, month, 1)"),
                current_revenue="revenue",
                prev_year_revenue="previous",
                yoy_growth_pct=money.percent("revenue - previous", "previous"),
                revenue_change=money.round_to_cents("revenue - previous"),
            )
        )
        .orderBy(desc("year_month"))
        .limit(months)
    )


def prior_year_value(value_col: str, *partition_cols: str) -> Column:
    """Return the previous `year`'s value within the window partition. Unlike `lag`, a missing year gives null."""
    return first(value_col).over(
        Window.partitionBy(*partition_cols).orderBy("year").rangeBetween(-1, -1)
    )


def revenue_heatmap(sales: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Pivot revenue into one row per month and one `revenue_<year>` column per year; empty cells are null.

    If `years` is omitted, an extra pass finds the distinct years.
    """
    pivoted = (
        monthly_revenue(sales)
        .groupBy("month")
        .pivot("year", years and list(years))
        .agg(first("revenue"))
    )
    return pivoted.toDF(
        "month", *(f"revenue_{year}" for year in pivoted.columns[1:])
    ).orderBy("month")


def monthly_summary(sales: DataFrame) -> DataFrame:
    """Summarise transactions, customers, revenue, profit and margin by ascending month, undated sales first."""
    totals = sales.groupBy(_period_key("year_month")).agg(
        *alias_columns(
            total_transactions=over(sales, "count(*)"),
            unique_customers="count(distinct customer_id)",
            total_revenue=measures.revenue(),
            total_profit=measures.profit(),
            avg_transaction_value=measures.mean_value(sales),
            profit_margin_pct=measures.margin_on_revenue(),
        )
    )
    calendar_cols = alias_columns(
        year_month=dates.year_month("period"),
        year="year(period)",
        month="month(period)",
        quarter="quarter(period)",
    )
    return totals.select(*calendar_cols, "*").drop("period").orderBy("year_month")


def seasonality(sales: DataFrame) -> DataFrame:
    """Average each calendar month's revenue and transaction count over the years in which it has sales.

    The mean transaction count is truncated to an integer. Undated sales appear as a row with revenue only.
    """
    aggregations = alias_columns(
        revenue=measures.revenue(), transactions=over(sales, "count(*)")
    )
    monthly_totals = sales.groupBy("year", "month").agg(*aggregations)
    averages = alias_columns(
        month_name=dates.month_name("month"),
        avg_monthly_revenue=money.mean("revenue"),
        avg_monthly_transactions="sum(transactions) div nullif(count(year), 0)",
    )
    return monthly_totals.groupBy("month").agg(*averages).orderBy("month")


def day_of_week_sales(sales: DataFrame) -> DataFrame:
    """Return the transaction count and mean value per weekday, Monday to Sunday, with undated sales last."""
    weekday_metrics = sales.groupBy("day_of_week").agg(
        *alias_columns(
            transaction_count=over(sales, "count(*)"),
            avg_transaction_value=measures.mean_value(sales),
        )
    )
    return weekday_metrics.orderBy(expr(WEEKDAY_NUMBER_EXPR).asc_nulls_last())


def payment_mix(sales: DataFrame) -> DataFrame:
    """Return transaction count and revenue per payment method. The share is based on count, not revenue."""
    aggregations = alias_columns(
        transaction_count=over(sales, "count(*)"), revenue=measures.revenue()
    )
    method_totals = sales.groupBy("payment_method").agg(*aggregations)
    shares = method_totals.withColumn(
        "transaction_share_pct",
        measures.percent_of_total("transaction_count", places=1),
    )
    return shares.orderBy(*measures.order_by_amount_desc("revenue", "payment_method"))


def kpi_summary(sales: DataFrame) -> DataFrame:
    """Compute the six headline KPIs in a single pass, as rows of `kpi_name`, `kpi_value` and `kpi_type`."""
    # KPI names and the display formats that the BI model expects for them.
    kpis = [
        ("Total Revenue", "Currency", measures.revenue()),
        ("Total Profit", "Currency", measures.profit()),
        ("Total Transactions", "Count", money.round_to_cents(over(sales, "count(*)"))),
        (
            "Unique Customers",
            "Count",
            money.round_to_cents("count(distinct customer_id)"),
        ),
        ("Average Transaction Value", "Currency", measures.mean_value(sales)),
        ("Average Profit Margin", "Percentage", measures.mean_margin(sales)),
    ]
    kpi_structs = [
        struct(
            *alias_columns(kpi_name=lit(name), kpi_value=value, kpi_type=lit(kpi_type))
        )
        for name, kpi_type, value in kpis
    ]
    return sales.agg(array(*kpi_structs).alias("rows")).select(inline("rows"))


def kpi_yoy(sales: DataFrame) -> DataFrame:
    """Compute the six dashboard KPIs for each year, with their year-over-year change."""
    kpis = {
        "Total Revenue": measures.revenue(),
        "Total Profit": measures.profit(),
        "Transactions": money.round_to_cents(over(sales, "count(*)")),
        "Avg Order Value": measures.mean_value(sales),
        "Customers": money.round_to_cents("count(distinct customer_id)"),
        "Profit Margin": measures.margin_on_revenue(),
    }
    yearly_kpis = (
        sales.filter("year is not null").groupBy("year").agg(*alias_columns(**kpis))
    )
    return (
        yearly_kpis.unpivot("year", list(kpis), "kpi_name", "kpi_value")
        .withColumn("prev_value", prior_year_value("kpi_value", "kpi_name"))
        .withColumn("change_pct", money.percent("kpi_value - prev_value", "prev_value"))
    )
