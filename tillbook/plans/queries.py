"""End-to-end write jobs, each run on a directory of input Parquet tables.

Each job writes under `output` and returns a result read back from there. If `output` is omitted, it
writes to a new directory in the cluster's shared scratch space, kept for the lifetime of the application.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month

from tillbook.analytics import measures
from tillbook.analytics.rfm import REPORT_DATE
from tillbook.functions.dates import parse_date_strict
from tillbook.model.enrich import dedup_transactions, parse_date_column
from tillbook.model.star import Star
from tillbook.operators.frames import alias_columns, union_all
from tillbook.operators.sampling import mark_stratified_sample, weighted_assign
from tillbook.plans import incremental, report, summary
from tillbook.plans.customer_updates import CustomerDimension
from tillbook.plans.deliveries import merge_delivery
from tillbook.plans.ingest import ingest_feed
from tillbook.schemas import DELIVERIES
from tillbook.sources import files
from tillbook.sources.clustered import write_clustered
from tillbook.sources.extracts import EXTRACT_NAMES, Extracts
from tillbook.sources.parquet import read_input, write_table
from tillbook.sources.scratch import scratch_folder, staged

# Sampling percentage by month for the seasonal sample; unlisted months are kept in full.
SEASONAL_KEEP_PCT = {11: 70, 12: 70}

# An ad hoc warehouse query. Sales are pre-aggregated by product before the join to the products table.
SUPPLIER_OVERVIEW = """
    WITH sold AS (
        SELECT product_id, region, sum(total_amount) AS revenue,
               sum(total_amount) FILTER (WHERE customer_segment = 'Gold') AS gold_revenue
        FROM fact_sales
        GROUP BY product_id, region
    )
    SELECT products.supplier,
           count(DISTINCT products.product_id) AS listed_products,
           count(DISTINCT sold.product_id) AS sold_products,
           count(DISTINCT sold.region) AS regions,
           CAST(coalesce(sum(sold.revenue), 0) AS DECIMAL(18, 2)) AS revenue,
           CAST(coalesce(sum(sold.gold_revenue), 0) AS DECIMAL(18, 2)) AS gold_revenue
    FROM products LEFT JOIN sold ON sold.product_id = products.product_id
    GROUP BY products.supplier
"""


def clustered_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the sales clustered for filters on date, region or category, and return a summary of each cluster."""
    output = output or scratch_folder(spark, "clustered")
    cluster_columns = ["year", "region", "category"]
    sales_df = Star.from_parquet(spark, folder).whole_sales_with("region", "category")
    # Partition by year. Each month spans consecutive files, within which rows are clustered by region and category.
    stored_df = write_clustered(
        sales_df.selectExpr(*DELIVERIES.names, "month", *cluster_columns),
        f"{output}/clustered_sales",
        partition_by=["year"],
        sort_by=["month", "region", "category", "transaction_date"],
    )
    return stored_df.groupBy(*cluster_columns).agg(
        *alias_columns(
            record_count="count(*)",
            first_date="min(transaction_date)",
            last_date="max(transaction_date)",
            revenue=measures.revenue(),
        )
    )


def seasonal_sample(
    spark: SparkSession, folder: str, output: str | None = None, seed: int = 42
) -> DataFrame:
    """Downsample the peak months and return every sale with its `kept` flag.

    Sales are written in their input schema: the sample to `<output>/sample/kept=true`, the rest to `kept=false`.
    """

    def add_sample_flag(sales_df: DataFrame) -> DataFrame:
        with_month_df = sales_df.withColumn(
            "month", month(parse_date_strict("transaction_date"))
        )
        return mark_stratified_sample(
            with_month_df, "transaction_id", "month", SEASONAL_KEEP_PCT, seed
        )

    output = output or scratch_folder(spark, "sample")
    flagged_df = add_sample_flag(
        dedup_transactions(
            read_input(spark, folder, "raw_transactions"), whole_rows=True
        )
    )
    stored_df = write_table(
        flagged_df.select(*DELIVERIES.names, "kept"),
        f"{output}/sample",
        partition_by=["kept"],
    )
    return add_sample_flag(stored_df).select(
        "ingest_seq", "transaction_id", "month", "keep_pct", "kept"
    )


def giveaway_draw(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Assign each customer a random giveaway product, weighted by stock quantity."""
    customers_df = read_input(spark, folder, "raw_customers").select("customer_id")
    products_df = read_input(spark, folder, "raw_products")
    return weighted_assign(
        customers_df, "customer_id", products_df, "product_id", "stock_quantity", seed
    )


def ingest_transaction_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load and return the valid transaction CSV records, and quarantine the rest."""
    records_df = read_input(spark, folder, "csv_records")
    return ingest_feed(
        records_df, "transactions", output or scratch_folder(spark, "ingest")
    ).loaded


def ingest_customer_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load and return the valid customer CSV records, and quarantine the rest."""
    records_df = read_input(spark, folder, "csv_records")
    return ingest_feed(
        records_df, "customers", output or scratch_folder(spark, "ingest")
    ).loaded


def incremental_transaction_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge each quarter's deliveries into `<output>/sales` and return the load log."""
    output = output or scratch_folder(spark, "incremental")
    sales = incremental.sales_table(spark, f"{output}/sales")
    return incremental.load_by_quarter(
        sales, read_input(spark, folder, "raw_transactions")
    )


def monthly_summary_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    closed_on: date = date(2024, 12, 1),
) -> DataFrame:
    """Summarise rows received before `closed_on`, refresh with the remaining rows and compare the two versions."""
    output = output or scratch_folder(spark, "summary")
    sales = incremental.sales_table(spark, f"{output}/sales")
    monthly_summary = summary.summary_table(spark, f"{output}/monthly_summary")
    deliveries_df = read_input(spark, folder, "raw_transactions")
    before_cutoff = f"received_at < timestamp_ntz '{closed_on}'"
    cutoff_receipt = incremental.merge_deliveries(
        sales, f"before {closed_on}", deliveries_df.filter(before_cutoff)
    )
    summary.refresh_monthly_summary(sales, monthly_summary)
    incremental.merge_deliveries(
        sales, f"from {closed_on}", deliveries_df.filter(f"not {before_cutoff}")
    )
    summary.refresh_monthly_summary(sales, monthly_summary)
    return summary.compare_summary(
        monthly_summary, sales_version=cutoff_receipt["version"]
    )


def customer_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge all inserts, updates and deletes into the customer dimension and return its current state."""
    dimension = CustomerDimension(spark, output or scratch_folder(spark, "customers"))
    dimension.start_from(read_input(spark, folder, "raw_customers"))
    dimension.apply(
        read_input(spark, folder, "customer_updates"), batch="customer_updates"
    )
    return dimension.current()
