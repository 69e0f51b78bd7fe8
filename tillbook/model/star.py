"""The star schema as lazy views over the raw extracts."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.model import enrich
from tillbook.operators.joins import (
    HotKeys,
    fill_hot_keys,
    fits_broadcast,
    select_hot_subset,
    hint_hash_join_if_small,
    lookup,
    lookup_cold_keys,
)
from tillbook.sources.extracts import Extracts

# Maps each table's name in SQL and on disk to its display title in summaries.
TABLE_TITLES = {
    "customers": "Customers",
    "products": "Products",
    "stores": "Stores",
    "transactions": "Transactions",
    "fact_sales": "Fact Sales",
}

# Maps each dimension to its join key and its attributes, as {attribute name: source column}.
DIMENSIONS = {
    "products": (
        "product_id",
        {
            "category": "category",
            "subcategory": "subcategory",
            "brand": "brand",
            "cost_price": "cost_price",
        },
    ),
    "customers": (
        "customer_id",
        {
            "customer_segment": "customer_segment",
            "customer_city": "city",
            "customer_state": "state",
        },
    ),
    "stores": (
        "store_id",
        {"region": "region", "store_state": "state", "store_city": "city"},
    ),
}

CUSTOMER_ATTRIBUTES = DIMENSIONS["customers"][1]

CALENDAR_COLUMNS = ("year", "month", "quarter", "day_of_week")

TRANSACTION_COLUMNS = (
    *schemas.TRANSACTIONS.names,
    "transaction_datetime",
    *CALENDAR_COLUMNS,
    "week_of_year",
    "cost_price",
    "cost_total",
    "profit",
    "profit_margin",
)

# Columns of the denormalized sales fact table, in storage order.
FACT_COLUMNS = (
    "transaction_date",
    *CALENDAR_COLUMNS,
    "customer_id",
    "customer_segment",
    "customer_city",
    "customer_state",
    "product_id",
    "category",
    "subcategory",
    "brand",
    "store_id",
    "region",
    "store_city",
    "quantity",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "tax_amount",
    "total_amount",
    "profit",
    "profit_margin",
    "payment_method",
)


class Star:
    """Sales and their dimensions, computed on demand. Nothing is persisted; see `plans.load` for that."""

    def __init__(self, raw: Extracts):
        self.raw = raw

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Star":
        """Create the star schema from a folder of raw Parquet tables."""
        return cls(Extracts.from_parquet(spark, folder))

    @cached_property
    def sales(self) -> DataFrame:
        """Deduplicated transactions with a parsed date and calendar columns."""
        # Parse first, since dates are much cheaper to shuffle and compare than strings.
        parsed = enrich.parse_date_column(self.raw.transactions, "transaction_date")
        return enrich.add_calendar(enrich.dedup_transactions(parsed))

    def sales_with(self, *attributes: str) -> DataFrame:
        """Return sales with the given dimension attributes or `profit`, joining only the required dimensions."""
        return add_attributes(
            self.sales, self.raw, *attributes, keys_like=self.raw.transactions
        )

    @cached_property
    def first_deliveries(self) -> DataFrame:
        """The `sales` without calendar columns, with deduplication optimized for jobs that read many columns."""
        return enrich.dedup_transactions(
            enrich.parse_date_column(self.raw.transactions, "transaction_date"),
            whole_rows=True,
        )

    def whole_sales_with(self, *attributes: str) -> DataFrame:
        """Return the same rows as `sales_with`, built from `first_deliveries`."""
        joined = add_attributes(
            self.first_deliveries,
            self.raw,
            *attributes,
            keys_like=self.raw.transactions,
        )
        return enrich.add_calendar(joined)

    @cached_property
    def transactions(self) -> DataFrame:
        """All sales with timestamp, calendar columns, cost, profit and margin."""
        return enrich.add_datetime(self.whole_sales_with("profit")).selectExpr(
            *TRANSACTION_COLUMNS
        )

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension with lifetime metrics."""
        return enrich.enrich_customers(self.raw.customers, self.sales)

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension, unchanged from the raw extract."""
        return self.raw.products

    @cached_property
    def stores(self) -> DataFrame:
        """The store dimension with a parsed opening date."""
        return enrich.parse_date_column(self.raw.stores, "opening_date")

    @cached_property
    def fact_sales(self) -> DataFrame:
        """One row per sale with customer, product and store attributes, excluding the transaction id."""
        return self.wide_sales.selectExpr(*FACT_COLUMNS)

    @cached_property
    def wide_sales(self) -> DataFrame:
        """Denormalized sales with the columns of both `transactions` and `fact_sales`."""
        return denormalize_sales(
            self.first_deliveries, self.raw, keys_like=self.raw.transactions
        ).drop("ingest_seq", "received_at")


def add_attributes(
    sales: DataFrame,
    raw: Extracts,
    *attributes: str,
    keys_like: DataFrame | None = None,
    balanced: bool = False,
) -> DataFrame:
    """Add attributes named in `DIMENSIONS`, or `profit` with its cost and margin, to sales.

    Sales with a null or unmatched key are kept with null attributes. See `lookup` for `keys_like`. If `balanced`,
    the output is evenly partitioned, by the last large dimension's join or else by rebalancing on customer.
    Joins to any other large dimension then shuffle only the sales outside its hot subset (see `select_hot_subset`).
    """
    unresolved = {
        "cost_price" if attribute == "profit" else attribute for attribute in attributes
    }
    tables = {}
    for dimension, (key, column_map) in DIMENSIONS.items():
        if exprs := [
            f"{column} as {attribute}"
            for attribute, column in column_map.items()
            if attribute in unresolved
        ]:
            tables[key] = getattr(raw, dimension).selectExpr(key, *exprs)
        unresolved -= column_map.keys()
    if unresolved:
        raise ValueError(f"no dimension has {', '.join(sorted(unresolved))}")
    output_columns = sales.columns + [
        column for table in tables.values() for column in table.columns[1:]
    ]
    hot_keys = HotKeys(sales if keys_like is None else keys_like, *tables)
    small_dims = {key: table for key, table in tables.items() if fits_broadcast(table)}
    large_dims = {
        key: hint_hash_join_if_small(table)
        for key, table in tables.items()
        if key not in small_dims
    }
    if balanced and not large_dims:
        sales = sales.hint("rebalance", "customer_id")
    subsets = (
        {
            key: select_hot_subset(tables[key], hot_keys.rows, key)
            for key in list(large_dims)[:-1]
        }
        if balanced
        else {}
    )
    hot_subsets = {key: subset for key, subset in subsets.items() if subset is not None}
    # Join the large dimensions first so that their shuffles exclude the small dimensions' attributes.
    for key, table in (large_dims | small_dims).items():
        if key in hot_subsets:
            sales = lookup_cold_keys(
                sales,
                table,
                hot_subsets[key],
                key,
                row_id="transaction_id",
                keys_like=hot_keys,
            )
        else:
            sales = lookup(
                sales, table, key, row_id="transaction_id", keys_like=hot_keys
            )
    for key, subset in hot_subsets.items():
        sales = fill_hot_keys(sales, subset, key)
    sales = sales.selectExpr(*output_columns)
    return enrich.add_profit(sales) if "profit" in attributes else sales


def denormalize_sales(
    sales: DataFrame,
    raw: Extracts,
    keys_like: DataFrame | None = None,
    balanced: bool = False,
) -> DataFrame:
    """Add the missing `TRANSACTION_COLUMNS` and `FACT_COLUMNS` to sales with a parsed date; see `add_attributes`.

    Attributes already present in `sales` are kept. Columns derived from the sale itself are computed after the joins.
    """
    missing_attributes = [
        column
        for column in FACT_COLUMNS
        if column not in (*TRANSACTION_COLUMNS, *sales.columns)
    ]
    joined = add_attributes(
        sales,
        raw,
        "profit",
        *missing_attributes,
        keys_like=keys_like,
        balanced=balanced,
    )
    return enrich.add_datetime(enrich.add_calendar(joined))
