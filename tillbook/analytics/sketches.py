"""Approximate aggregations using fixed-size, mergeable sketches to avoid expensive shuffles."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillbook.analytics.measures import grouping_label
from tillbook.functions import dates
from tillbook.operators.frames import alias_columns

# Per-partition sketches are first merged in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 512

# A frequent-items sketch tracking m items has a count error of at most this factor * total rows / m.
_FREQUENT_ITEMS_ERROR = 3.5 * 0.75


def approx_unique_customers(sales: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Count transactions and estimate distinct customers per month and region, per month, per region and overall.

    One HyperLogLog sketch is built per month and region. Totals are unions of those sketches, so a repeat
    customer counts once. The standard error is 1.04 / sqrt(registers), 0.8% by default.
    """
    # Hash the id because the sketch would skip an empty string.
    customer_hash = "if(customer_id is null, null, xxhash64(customer_id))"
    sketches = sales.groupBy(
        *alias_columns(period=dates.month_start("transaction_date")), "region"
    ).agg(
        *alias_columns(
            sales="count(*)",
            buyers=f"hll_sketch_agg({customer_hash}, {log2_registers:d})",
        )
    )
    totals = sketches.cube("period", "region").agg(
        grouping_label({"period": "month", "region": "region"}),
        *alias_columns(
            transactions="sum(sales)",
            approx_customers="hll_sketch_estimate(hll_union_agg(buyers))",
        ),
    )
    month = dates.year_month("period").alias("year_month")
    return totals.select(
        "grouped_by", month, "region", "transactions", "approx_customers"
    )


def approx_value_quantiles(sales: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of sale value per category, with a relative rank error of at most 1/`accuracy`."""
    sales_with_amount = sales.filter("total_amount is not null")
    quantiles = sales_with_amount.groupBy("category").agg(
        *alias_columns(
            transactions="count(*)",
            found=f"percentile_approx(total_amount, array(0.5, 0.9, 0.99), {accuracy:d})",
        )
    )
    return quantiles.selectExpr(
        "category",
        "transactions",
        "found[0] as p50",
        "found[1] as p90",
        "found[2] as p99",
    )


def approx_frequent_products(
    raw_transactions: DataFrame, share: float = 0.0002, error: float = 0.00005
) -> DataFrame:
    """Find the products that account for at least `share` of the raw rows, including duplicates.

    Counts are off by at most `error` of all rows, so every such product is reported and none below
    `share` - `error`. Memory and shuffle size depend only on `error`, not on product cardinality.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and below share")
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    top_k = math.ceil(1 / (share - error))
    sketches = (
        raw_transactions.filter("product_id is not null")
        .selectExpr(
            "product_id", f"spark_partition_id() % {MERGE_GROUPS} as merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *alias_columns(
                rows="count(*)",
                sketch=f"approx_top_k_accumulate(product_id, {max_items_tracked})",
            )
        )
    )
    # Group by a constant so that empty input produces no rows instead of an unusable sketch.
    merged = sketches.groupBy(lit("all")).agg(
        *alias_columns(
            total_rows="sum(rows)",
            sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
        )
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
    )
    return estimates.filter(f"count >= total_rows * {share}BD").selectExpr(
        "item as product_id", "count as approx_rows", "total_rows"
    )
