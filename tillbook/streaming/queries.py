"""Streaming jobs that update the live tables from the transaction files in a Parquet input directory.

When rerun with the same `output`, a job reads only the files that have arrived since the last run. Without
an `output`, it processes all files into a new directory in the cluster's shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import limit_task_size
from tillbook.sources.extracts import Extracts
from tillbook.sources.scratch import scratch_folder
from tillbook.streaming import tables
from tillbook.streaming.feed import LiveTable, start_feed


def stream_fact_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the sales fact table and return each sale's customer segment, category, region, total and profit."""
    output = output or scratch_folder(spark, "feed")
    fact_df = _run_available_now(
        spark,
        folder,
        tables.fact_sales(spark, output, Extracts.from_parquet(spark, folder)),
    )
    return fact_df.select(
        "ingest_seq",
        "transaction_id",
        "transaction_date",
        "customer_segment",
        "category",
        "region",
        "total_amount",
        "profit",
    )


def stream_hourly_store_revenue(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update and return hourly revenue per store. Sales without a valid timestamp go to a quarantine table."""
    output = output or scratch_folder(spark, "feed")
    hourly_revenue = tables.hourly_store_revenue(spark, output)
    untimed_sales = tables.untimed_sales(spark, output)
    return _run_available_now(spark, folder, hourly_revenue, untimed_sales)


def stream_customer_lifetime_value(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update and return lifetime metrics for each customer with a purchase."""
    output = output or scratch_folder(spark, "feed")
    return _run_available_now(
        spark, folder, tables.customer_lifetime_value(spark, output)
    )


def stream_customer_visits(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize sales into store visits and return them with basket size and value."""
    output = output or scratch_folder(spark, "feed")
    return _run_available_now(spark, folder, tables.customer_visits(spark, output))


def stream_quality_monitor(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update and return the data quality check results per arrival date."""
    output = output or scratch_folder(spark, "feed")
    return _run_available_now(
        spark,
        folder,
        tables.quality_monitor(spark, output, Extracts.from_parquet(spark, folder)),
    )


def _run_available_now(
    spark: SparkSession, folder: str, wanted: LiveTable, *others: LiveTable
) -> DataFrame:
    # The file stream source requires a directory or a glob. The braces form a glob that also matches a single file.
    landing_path = f"{folder}/{{raw_transactions.parquet}}"
    with limit_task_size(spark):
        start_feed(
            spark, landing_path, f"{wanted.table.path}/checkpoint", [wanted, *others]
        ).awaitTermination()
    return wanted.table.read()
