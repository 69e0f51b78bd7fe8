"""Incremental refresh of the monthly summary, recomputing only the months whose sales changed."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillbook import schemas
from tillbook.analytics import measures
from tillbook.operators.frames import alias_columns, null_safe_key_match, union_all
from tillbook.sources.merge_table import MergeTable, with_action

_SUMMARY_SCHEMA = schemas.columns(
    year_month=schemas.TEXT,
    total_transactions=schemas.LONG,
    unique_customers=schemas.LONG,
    total_revenue=schemas.MONEY,
)


def summary_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the summary table of transaction count, distinct customers and revenue per month."""
    return MergeTable(spark, path, _SUMMARY_SCHEMA, key=["year_month"])


def refresh_monthly_summary(sales: MergeTable, summary: MergeTable) -> set[str | None]:
    """Recompute the months whose sales changed since the last refresh, and return them.

    A month with no remaining sales is deleted. Distinct customer counts are not additive, so each changed
    month is fully re-aggregated from its sales; other months are neither read nor written.
    """
    last_version = next(
        (
            receipt["sales_version"]
            for receipt in summary.receipts()
            if "sales_version" in receipt
        ),
        0,
    )
    months = _months_changed_after(sales, last_version)
    if months:
        is_changed = _month_filter(months)
        metrics = alias_columns(
            total_transactions="count(*)",
            unique_customers="count(distinct customer_id)",
            total_revenue=measures.revenue(),
        )
        agg_df = sales.read().filter(is_changed).groupBy("year_month").agg(*metrics)
        changes_df = union_all(
            [
                with_action(summary.read().filter(is_changed), "delete"),
                with_action(agg_df, "insert"),
            ]
        )
        summary.merge(
            f"sales-{sales.version}",
            changes_df,
            sales_version=sales.version,
            changed_months=list(months),
        )
    return months


def compare_summary(summary: MergeTable, sales_version: int) -> DataFrame:
    """Join the current summary to its snapshot as of `sales_version`, and flag the months that `changed`."""
    refreshes = (
        receipt for receipt in summary.receipts() if "sales_version" in receipt
    )
    base_version = next(
        (
            refresh["version"]
            for refresh in refreshes
            if refresh["sales_version"] <= sales_version
        ),
        0,
    )
    return (
        summary.read()
        .alias("now")
        .join(
            summary.read(base_version).alias("before"),
            null_safe_key_match("now", "before", summary.key),
            "left",
        )
        .selectExpr(
            "now.*",
            "before.total_transactions as previous_transactions",
            "before.total_revenue as previous_revenue",
        )
        .withColumn(
            "changed",
            _month_filter(_months_changed_after(summary, base_version)).eqNullSafe(
                True
            ),
        )
    )


def _months_changed_after(table: MergeTable, version: int) -> set[str | None]:
    return {
        month
        for receipt in table.receipts(after=version)
        for month in receipt.get("changed_months", [])
    }


def _month_filter(months: Collection[str | None]) -> Column:
    """Build a `year_month` filter that supports predicate pushdown. None matches sales without a date."""
    in_months = col("year_month").isin([month for month in months if month])
    return in_months | isnull("year_month") if None in months else in_months
