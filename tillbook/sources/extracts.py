"""The four raw extracts that the warehouse is built from."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.csv import read_csv, read_header
from tillbook.sources.parquet import read_input, write_table

EXTRACT_NAMES = ("transactions", "customers", "products", "stores")


class Extracts:
    """Raw transactions, customers, products and stores, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read

    @classmethod
    def from_frames(
        cls,
        transactions: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        stores: DataFrame,
    ) -> "Extracts":
        """Wrap DataFrames from any source. They must have the columns defined in `schemas`."""
        frames = dict(zip(EXTRACT_NAMES, [transactions, customers, products, stores]))
        return cls(transactions.sparkSession, lambda name: frames[name])

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Extracts":
        """The tables `raw_transactions.parquet`, `raw_customers.parquet` and so on."""
        return cls(spark, lambda name: read_input(spark, folder, f"raw_{name}"))

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> "Extracts":
        """The files or folders `transactions.csv`, `customers.csv` and so on."""
        missing = [
            f"{name}.csv"
            for name in EXTRACT_NAMES
            if not files.exists(spark, f"{folder}/{name}.csv")
        ]
        if missing:
            raise FileNotFoundError(f"{folder} lacks {', '.join(missing)}")
        return cls(spark, partial(read_raw_csv, spark, folder))

    @cached_property
    def transactions(self) -> DataFrame:
        return self._read("transactions")

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def stores(self) -> DataFrame:
        return self._read("stores")

    def copied_to(self, folder: str) -> "Extracts":
        """Materialize all four extracts as Parquet tables under `folder` and return the copies."""

        def copy_extract(name: str) -> DataFrame:
            return write_table(getattr(self, name), f"{folder}/{name}", dense=True)

        return self.from_frames(
            *run_concurrently(
                self.spark, [partial(copy_extract, name) for name in EXTRACT_NAMES]
            )
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all four extracts, keyed by the table names used in the data quality reports."""
        return {f"raw_{name}": getattr(self, name) for name in EXTRACT_NAMES}

    def masters(self) -> dict[str, DataFrame]:
        """Map each transaction foreign key to the master table it references."""
        return {
            "customer_id": self.customers,
            "product_id": self.products,
            "store_id": self.stores,
        }


def read_raw_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the extract `<folder>/<name>.csv` with its fixed schema.

    Transactions exported directly from the point of sale may lack `ingest_seq` and `received_at`. They are
    then numbered in file name and line order, so that deduplication keeps the first occurrence.
    """
    path = f"{folder}/{name}.csv"
    if name == "transactions" and "ingest_seq" not in read_header(spark, path).lower():
        sequenced_df = read_csv(spark, path, schemas.TRANSACTIONS, "ingest_seq")
        return sequenced_df.selectExpr(
            "*", "cast(null as timestamp_ntz) as received_at"
        )
    return read_csv(spark, path, schemas.INPUT_TABLES[f"raw_{name}"])
