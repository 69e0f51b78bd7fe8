"""Incremental warehouse updates from delivered CSV files, without the source extracts.

The merged tables are published as the next load together with a ledger of processed records. This
makes merges atomic and idempotent: an interrupted merge has no effect, and a rerun finds no new
records. The load's findings then include:

    merged_records    every header and data record seen, with its file, line and `outcome`
    quarantine        records that could not be applied, with the reason
    merged_files      record counts per file
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from tillbook import schemas
from tillbook.model.star import CUSTOMER_ATTRIBUTES, add_attributes
from tillbook.operators.dedup import first_per_key
from tillbook.operators.frames import (
    alias_columns,
    null_safe_key_match,
    small_frame,
    union_all,
)
from tillbook.operators.joins import lookup
from tillbook.plans.load import contents, revise
from tillbook.plans.warehouse import Warehouse
from tillbook.quality.deliveries import FEEDS, validate_feed, is_header
from tillbook.sources.extracts import Extracts
from tillbook.sources.parquet import write_table, write_tables
from tillbook.sources.scratch import working_folder

MASTER_KEYS = {"customers": "customer_id", "products": "product_id"}

# Only headers keep their `record_text`, because the rest of the file may arrive in a later batch.
_LEDGER = schemas.columns(
    schemas.CSV_RECORDS, outcome=schemas.TEXT, reason=schemas.TEXT
)
_RECORD_LOCATION_COLUMNS = ("record_id", "feed", "file_name", "line_no")


def merge_delivery(warehouse: Warehouse, records: DataFrame) -> Warehouse:
    """Apply the valid, unprocessed records in `record_id` order and return the new load.

    Sales are inserted unless their id already exists. Customers and products are upserted by id, replacing
    the whole row. Profits, attributes and lifetime values are updated to match, including for existing sales.
    """
    spark = warehouse.spark
    existing = contents(warehouse, *CUSTOMER_ATTRIBUTES)
    has_ledger = "merged_records" in warehouse.findings
    ledger = (
        warehouse.audit("merged_records")
        if has_ledger
        else small_frame(spark, [], _LEDGER)
    )
    with working_folder(spark, "delivery") as staging_path:
        new_records = write_table(
            records.join(ledger, "record_id", "left_anti"), f"{staging_path}/unseen"
        )
        with_headers = new_records.unionByName(
            ledger.filter("outcome = 'header'").select(*new_records.columns)
        )
        validation_results = write_tables(
            {feed: _validate_records(with_headers, feed) for feed in FEEDS},
            staging_path,
        )
        headers = [
            new_records.filter((col("feed") == feed) & is_header(feed))
            for feed in FEEDS
        ]
        outcome = "if(reason is null, 'applied', 'quarantined') as outcome"
        new_entries = union_all(
            [
                union_all(headers).withColumn("outcome", lit("header")),
                *(
                    df.selectExpr(*_RECORD_LOCATION_COLUMNS, outcome, "reason")
                    for df in validation_results.values()
                ),
            ]
        )
        if new_entries.isEmpty():
            return warehouse
        valid_records = {
            feed: df.filter("reason is null") for feed, df in validation_results.items()
        }
        return revise(
            warehouse,
            _apply_valid_records(existing, valid_records, staging_path),
            _build_ledger_tables(ledger, new_entries),
        )


def _apply_valid_records(
    existing: Extracts, valid_records: dict[str, DataFrame], staging_path: str
) -> Extracts:
    """Return the updated tables. Existing sales are joined only to delivered customers, new sales to all customers."""
    latest = {
        feed: first_per_key(valid_records[feed], [key], "record_id desc")
        for feed, key in MASTER_KEYS.items()
    }
    customers, products = (
        _upsert_master(getattr(existing, feed), latest[feed], key)
        for feed, key in MASTER_KEYS.items()
    )
    attributes = latest["customers"].select(
        "customer_id", struct(*alias_columns(**CUSTOMER_ATTRIBUTES)).alias("delivered")
    )
    existing_sales = _update_customer_attributes(
        existing.transactions,
        write_table(attributes, f"{staging_path}/attributes", dense=True),
    )
    increment = Extracts.from_frames(
        _select_new_sales(existing.transactions, valid_records["transactions"]),
        customers,
        products,
        existing.stores,
    )
    new_sales = add_attributes(
        increment.transactions,
        increment,
        *CUSTOMER_ATTRIBUTES,
        keys_like=valid_records["transactions"],
    )
    return Extracts.from_frames(
        existing_sales.unionByName(new_sales), customers, products, existing.stores
    )


def _validate_records(records: DataFrame, feed: str) -> DataFrame:
    df = validate_feed(records, feed).drop("record_text")
    if key := MASTER_KEYS.get(feed):
        df = df.withColumn(
            "reason", expr(f"coalesce(reason, if({key} is null, 'missing id', null))")
        )
    return df


def _update_customer_attributes(sales: DataFrame, attributes: DataFrame) -> DataFrame:
    updated_cols = {
        name: expr(f"if(delivered is null, {name}, delivered.{name})")
        for name in CUSTOMER_ATTRIBUTES
    }
    return (
        lookup(sales, attributes, "customer_id", row_id="transaction_id")
        .withColumns(updated_cols)
        .drop("delivered")
    )


def _select_new_sales(
    existing_sales: DataFrame, incoming_sales: DataFrame
) -> DataFrame:
    deduplicated = first_per_key(incoming_sales, ["transaction_id"], "record_id").alias(
        "new"
    )
    new_sales = deduplicated.join(
        existing_sales.alias("old"),
        null_safe_key_match("new", "old", ["transaction_id"]),
        "left_anti",
    )
    return new_sales.select(*schemas.TRANSACTIONS.names)


def _upsert_master(master: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    return master.join(updates, key, "left_anti").unionByName(
        updates.select(*master.columns)
    )


def _build_ledger_tables(
    ledger: DataFrame, new_entries: DataFrame
) -> dict[str, DataFrame]:
    records = ledger.unionByName(new_entries)
    counts = alias_columns(
        applied_records="count_if(outcome = 'applied')",
        quarantined_records="count(reason)",
    )
    return {
        "merged_records": records,
        "quarantine": records.filter("outcome = 'quarantined'").select(
            *_RECORD_LOCATION_COLUMNS, "reason"
        ),
        "merged_files": records.groupBy("feed", "file_name").agg(*counts),
    }
