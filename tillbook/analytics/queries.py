"""Reports computed directly from a folder of raw Parquet tables.

Each report scans only the columns and joins only the dimensions that it needs. To run many reports,
load a warehouse first (`plans.load`), so that the sales are deduplicated once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import (
    customers,
    measures,
    prices,
    refunds,
    rfm,
    sketches,
    trading,
)
from tillbook.model import history
from tillbook.model.star import Star
from tillbook.sources.parquet import read_input


def overall_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall performance metrics, rolled up from the twelve calendar months."""
    return trading.overall_performance(
        Star.from_parquet(spark, folder).sales_with("profit")
    )


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six headline KPIs as a name-value table."""
    return trading.kpi_summary(Star.from_parquet(spark, folder).sales_with("profit"))


def kpi_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six dashboard KPIs per year, with year-over-year comparisons."""
    return trading.kpi_yoy(Star.from_parquet(spark, folder).sales_with("profit"))


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue and profit."""
    return trading.revenue_trend(Star.from_parquet(spark, folder).sales_with("profit"))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per year and month."""
    return trading.monthly_revenue(Star.from_parquet(spark, folder).sales)


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction and customer counts, revenue, profit and margin per month."""
    return trading.monthly_summary(
        Star.from_parquet(spark, folder).sales_with("profit")
    )


def yoy_revenue(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Compare revenue year over year for the most recent months."""
    return trading.yoy_revenue(Star.from_parquet(spark, folder).sales, months)


def revenue_heatmap(
    spark: SparkSession, folder: str, years: Sequence[int] = trading.REPORT_YEARS
) -> DataFrame:
    """Pivot monthly revenue into a month-by-year matrix."""
    return trading.revenue_heatmap(Star.from_parquet(spark, folder).sales, years)


def seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean revenue and transaction count for each calendar month."""
    return trading.seasonality(Star.from_parquet(spark, folder).sales)


def day_of_week_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction count and average transaction value per day of week."""
    return trading.day_of_week_sales(Star.from_parquet(spark, folder).sales)


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction count, revenue and share of transactions per payment method."""
    return trading.payment_mix(Star.from_parquet(spark, folder).sales)


def sales_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five BI measures by year, region and category, with all subtotals."""
    star = Star.from_parquet(spark, folder)
    return measures.sales_measures(
        star.sales_with("profit", "category", "region"), ["year", "region", "category"]
    )


def sales_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five BI measures by store region, state and city."""
    star = Star.from_parquet(spark, folder)
    return measures.sales_by_geography(
        star.sales_with("profit", "region", "store_state", "store_city")
    )


def top_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Return the top `n` customers by lifetime value."""
    star = Star.from_parquet(spark, folder)
    return customers.top_customers(star.sales, star.raw.customers, n)


def loyalty_tier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare loyalty tiers by customer count, buyer count and lifetime value."""
    star = Star.from_parquet(spark, folder)
    return customers.loyalty_tier_performance(star.sales, star.raw.customers)


def sales_by_historic_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by year and the customer's loyalty tier at the time of sale."""
    star = Star.from_parquet(spark, folder)
    tier_history = history.customer_tier_history(
        star.raw.customers, read_input(spark, folder, "customer_updates")
    )
    dated_sales = star.sales.filter("transaction_date is not null")
    return customers.sales_by_historic_tier(
        history.add_historic_tier(
            dated_sales, tier_history, keys_like=star.raw.transactions
        )
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and revenue by first-purchase cohort."""
    return customers.cohort_retention(Star.from_parquet(spark, folder).sales)


def linked_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Link accounts by shared email or phone and compute their combined lifetime value."""
    star = Star.from_parquet(spark, folder)
    return customers.linked_customer_accounts(star.sales, star.raw.customers)


def rfm_scores(
    spark: SparkSession, folder: str, as_of: date = rfm.REPORT_DATE
) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores and segment."""
    return rfm.rfm_scores(Star.from_parquet(spark, folder).sales, as_of)


def rfm_segments(
    spark: SparkSession, folder: str, as_of: date = rfm.REPORT_DATE
) -> DataFrame:
    """Return the size and value of each RFM segment."""
    return rfm.rfm_segments(rfm_scores(spark, folder, as_of))


def rfm_segment_counts(
    spark: SparkSession, folder: str, as_of: date = rfm.REPORT_DATE
) -> DataFrame:
    """Count the customers in each RFM segment."""
    return rfm.rfm_segment_counts(rfm_scores(spark, folder, as_of))


def rfm_migration(
    spark: SparkSession,
    folder: str,
    start: date = rfm.PREVIOUS_REPORT_DATE,
    end: date = rfm.REPORT_DATE,
) -> DataFrame:
    """Return customer transitions between RFM segments from `start` to `end`."""
    return rfm.rfm_migration(Star.from_parquet(spark, folder).sales, start, end)


def approx_rfm_scores(
    spark: SparkSession, folder: str, as_of: date = rfm.REPORT_DATE
) -> DataFrame:
    """Compute RFM scores from approximate quintiles, for customer bases too large to sort."""
    return rfm.approx_rfm_scores(Star.from_parquet(spark, folder).sales, as_of)


def monthly_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a like-for-like monthly price index."""
    return prices.monthly_price_index(Star.from_parquet(spark, folder).sales)


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each category's year-over-year net revenue change into volume, price and assortment effects."""
    star = Star.from_parquet(spark, folder)
    return prices.revenue_bridge(star.sales, star.products)


def refund_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate refunded units to their original purchases and report any unmatched units."""
    return refunds.refund_allocation(Star.from_parquet(spark, folder).sales)


def discount_response(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the change in units per sale for each percentage point of discount, by category."""
    return prices.discount_response(
        Star.from_parquet(spark, folder).sales_with("category")
    )


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per month and region, with totals."""
    return sketches.approx_unique_customers(
        Star.from_parquet(spark, folder).sales_with("region")
    )


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of transaction value per category."""
    return sketches.approx_value_quantiles(
        Star.from_parquet(spark, folder).sales_with("category")
    )


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent products (heavy hitters) in the raw transactions."""
    return sketches.approx_frequent_products(
        read_input(spark, folder, "raw_transactions")
    )
