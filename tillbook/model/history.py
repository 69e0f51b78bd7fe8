"""Slowly changing dimensions: the product cost and loyalty tier in effect at the time of a sale."""

from pyspark.sql import DataFrame

from tillbook.functions.money import round_to_cents
from tillbook.operators.dedup import first_per_key
from tillbook.operators.frames import alias_columns, union_all
from tillbook.operators.joins import as_of_join
from tillbook.operators.ordered import window_across_ranges, range_partition_groups


def profit_at_historic_cost(
    sales: DataFrame, price_history: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Restate each sale's profit using the cost as of the sale date, alongside its `profit` at current cost.

    A later entry for the same product and date supersedes the earlier one, even if its cost is null.
    """
    dated_costs = price_history.filter("valid_from is not null").selectExpr(
        "product_id", "valid_from", "price_id", "cost_price as historic_cost"
    )
    sales_with_cost = as_of_join(
        sales,
        first_per_key(dated_costs, ["product_id", "valid_from"], "price_id desc"),
        on="product_id",
        at="transaction_date",
        valid_from="valid_from",
        row_id="ingest_seq",
        keys_like=keys_like,
    )
    restated = sales_with_cost.withColumn(
        "historic_profit", round_to_cents("net_amount - quantity * historic_cost")
    )
    return restated.select(
        "ingest_seq",
        "transaction_id",
        "price_id",
        "historic_cost",
        "historic_profit",
        *alias_columns(
            current_profit="profit",
            profit_change=round_to_cents("historic_profit - profit"),
        ),
    )


def customer_tier_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each customer's loyalty tier history as a type 2 slowly changing dimension.

    For ids in `customers`, the first period has a null `valid_from`. An open period has a null `valid_to`.
    A delete closes the open period, a tier change starts a new one, and an update to the same tier is
    a no-op. Among updates with the same timestamp, the highest `update_id` takes precedence.
    """
    valid_updates = updates.filter("customer_id is not null").select(
        "customer_id", "changed_at", "update_id", "is_deleted", "customer_segment"
    )
    events = union_all(
        [
            first_per_key(
                valid_updates, ["customer_id", "changed_at"], "update_id desc"
            ),
            customers.selectExpr(
                "customer_id", "false as is_deleted", "customer_segment"
            ),
        ]
    ).selectExpr(
        "customer_id",
        "changed_at",
        "struct(not is_deleted as is_open, if(is_deleted, null, customer_segment) as tier) as state",
    )

    key, order_by = ["customer_id"], ["changed_at"]
    lagged = window_across_ranges(
        range_partition_groups(events, key, order_by),
        key,
        order_by,
        previous={"earlier": "state"},
    )
    changes = lagged.filter("not state <=> earlier").drop("earlier")
    periods = window_across_ranges(
        changes,
        key,
        order_by,
        following={"valid_to": "changed_at"},
        running={"opened": "int(state.is_open)"},
    )
    return periods.filter("state.is_open").selectExpr(
        "customer_id",
        "int(opened) as version",
        "state.tier as customer_segment",
        "changed_at as valid_from",
        "valid_to",
    )


def add_historic_tier(
    sales: DataFrame, tier_history: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add the customer's tier as of the start of the sale date; changes take effect the next day.

    `had_account` is false and `historic_segment` is null if none of the customer's periods covers that date.
    """
    periods = tier_history.selectExpr(
        "customer_id",
        "date(valid_from) + 1 as first_day",
        "date(valid_to) as last_day",
        "version",
        "customer_segment",
    ).filter("coalesce(first_day <= last_day, true)")
    joined = as_of_join(
        sales,
        periods.withColumnRenamed("customer_segment", "tier"),
        on="customer_id",
        at="transaction_date",
        valid_from="first_day",
        row_id="transaction_id",
        keys_like=keys_like,
    )
    in_period = (
        "version is not null and (last_day is null or transaction_date <= last_day)"
    )
    return joined.select(
        *sales.columns,
        *alias_columns(
            had_account=in_period, historic_segment=f"if({in_period}, tier, null)"
        ),
    )
