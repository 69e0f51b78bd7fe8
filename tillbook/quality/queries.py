"""Data quality checks, each run on a directory of input Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model.enrich import filter_first_deliveries, parse_date_column
from tillbook.model.star import Star
from tillbook.quality import deliveries
from tillbook.sources.extracts import Extracts
from tillbook.sources.parquet import read_input, write_table
from tillbook.sources.scratch import checkpoint_rows, scratch_folder

# The key column of each table, as other tables would reference it.
KEY_COLUMNS = {
    "raw_transactions": "transaction_id",
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_stores": "store_id",
    "customer_updates": "customer_id",
    "product_prices": "product_id",
}


def csv_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each input CSV file has a valid header and how many of its records can be loaded."""
    return deliveries.csv_delivery_audit(read_input(spark, folder, "csv_records"))
