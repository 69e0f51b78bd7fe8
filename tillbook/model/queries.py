"""Queries that build each star schema table from a folder of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import enrich, history, pricing
from tillbook.model.star import Star
from tillbook.sources.parquet import read_input, write_table
from tillbook.sources.scratch import scratch_folder


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Price order lines from the catalogue, with discount and tax rounded to cents."""
    return pricing.price_lines(
        read_input(spark, folder, "unpriced_lines"),
        read_input(spark, folder, "raw_products"),
    )


def dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ingested row of each transaction."""
    return enrich.dedup_transactions(
        read_input(spark, folder, "raw_transactions"), whole_rows=True
    )


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sales with calendar fields, cost, profit and margin."""
    return Star.from_parquet(spark, folder).transactions


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime metrics for every customer with a purchase, including those missing from the customer table."""
    return enrich.customer_lifetime_value(Star.from_parquet(spark, folder).sales)


def enrich_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer table with purchase count, lifetime value and tenure."""
    return Star.from_parquet(spark, folder).customers


def fact_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the denormalized sales fact table to `<output>/fact_sales` and read it back."""
    output = output or scratch_folder(spark, "fact")
    return write_table(
        Star.from_parquet(spark, folder).fact_sales, f"{output}/fact_sales"
    )


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from all dates with sales."""
    return enrich.date_dimension(Star.from_parquet(spark, folder).sales)


def profit_at_historic_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Restate each sale's profit using the cost as of the sale date."""
    star = Star.from_parquet(spark, folder)
    price_history = read_input(spark, folder, "product_prices")
    return history.profit_at_historic_cost(
        star.sales_with("profit"), price_history, keys_like=star.raw.transactions
    )


def customer_tier_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each customer's loyalty tier history to `<output>/customer_tier_history` and read it back."""
    output = output or scratch_folder(spark, "tiers")
    tier_history = history.customer_tier_history(
        read_input(spark, folder, "raw_customers"),
        read_input(spark, folder, "customer_updates"),
    )
    return write_table(tier_history, f"{output}/customer_tier_history")
