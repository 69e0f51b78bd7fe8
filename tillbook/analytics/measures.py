"""Shared measures, defined once for all reports.

There are three margin definitions, and they are not interchangeable:
`margin_on_revenue`, `margin_on_net` and `mean_margin`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, desc_nulls_last, expr, when

from tillbook.functions import money
from tillbook.model.rollups import over
from tillbook.operators.frames import alias_columns

# Measures exposed by the BI model.
_MEASURE_NAMES = (
    "total_revenue",
    "total_profit",
    "profit_margin_pct",
    "avg_transaction_value",
    "transaction_count",
)


def revenue() -> Column:
    """Return total revenue, including tax."""
    return money.total("total_amount")


def profit() -> Column:
    """Return total profit (net amount minus cost) for sales with a known cost."""
    return money.total("profit")


def mean_value(sales: DataFrame) -> Column:
    """Return the average transaction value."""
    return money.ratio("sum(total_amount)", over(sales, "count(total_amount)"))


def margin_on_revenue() -> Column:
    """Return profit as a percentage of revenue. The denominator includes tax and sales with unknown cost."""
    return money.percent("sum(profit)", "sum(total_amount)")


def margin_on_net() -> Column:
    """Return profit as a percentage of net amount, or 0 if the total net amount is zero or null."""
    has_net_amount = expr("sum(net_amount) != 0")
    return when(
        has_net_amount, money.percent("sum(profit)", "sum(net_amount)")
    ).otherwise(money.round_to_cents("0"))


def mean_margin(sales: DataFrame) -> Column:
    """Return the unweighted mean of per-transaction profit margins."""
    return money.ratio("sum(profit_margin)", over(sales, "count(profit_margin)"))


def percent_of_total(column: str, places: int = 2) -> Column:
    """Return each row's percentage of the column total. The window is unpartitioned, so use on small aggregates."""
    return money.percent(column, f"sum({column}) over ()", places)


def order_by_amount_desc(amount_column: str, *label_columns: str) -> list[Column]:
    """Return sort expressions: amount descending with nulls last, then labels ascending with nulls first."""
    return [desc_nulls_last(amount_column), *map(asc_nulls_first, label_columns)]


def sales_measures(sales: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the five BI measures for every subset of `dimensions`.

    `grouped_by` identifies the grouping set, such as 'year+category' or 'all'. It distinguishes
    subtotals from groups whose dimension value is null.
    """
    subtotals = (
        _pre_aggregate_sales(sales, dimensions)
        .cube(*dimensions)
        .agg(grouping_label({name: name for name in dimensions}), *_measure_columns())
    )
    return subtotals.select("grouped_by", *dimensions, *_MEASURE_NAMES)


def sales_by_geography(sales: DataFrame) -> DataFrame:
    """Compute the five BI measures at each level of the store region, state and city hierarchy."""
    geo_columns = ["region", "state", "city"]
    geo_sales = sales.withColumnsRenamed({"store_state": "state", "store_city": "city"})
    level_expr = "case when grouping(state) = 1 then 'region' when grouping(city) = 1 then 'state' else 'city' end"
    grouped = _pre_aggregate_sales(geo_sales, geo_columns).groupingSets(
        [geo_columns[:1], geo_columns[:2], geo_columns], *geo_columns
    )
    return grouped.agg(
        *alias_columns(geo_level=level_expr), *_measure_columns()
    ).select("geo_level", *geo_columns, *_MEASURE_NAMES)


def grouping_label(labels: dict[str, str]) -> Column:
    """Build a cube's `grouped_by` column from the labels of each row's grouping set, or 'all' for the grand total."""
    label_exprs = "".join(
        f", if(grouping({column}) = 0, '{label}', null)"
        for column, label in labels.items()
    )
    return expr(
        f"coalesce(nullif(concat_ws('+'{label_exprs}), ''), 'all') as grouped_by"
    )


def _pre_aggregate_sales(sales: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Pre-aggregate additive sums and counts at the finest grain, so that grouping sets expand fewer rows."""
    return sales.groupBy(*dimensions).agg(
        *alias_columns(
            total_amount="sum(total_amount)",
            net_amount="sum(net_amount)",
            profit="sum(profit)",
            amounts="count(total_amount)",
            ids="count(transaction_id)",
        )
    )


def _measure_columns() -> list[Column]:
    return alias_columns(
        total_revenue=revenue(),
        total_profit=profit(),
        profit_margin_pct=margin_on_net(),
        avg_transaction_value=money.ratio("sum(total_amount)", "sum(amounts)"),
        transaction_count="sum(ids)",
    )
