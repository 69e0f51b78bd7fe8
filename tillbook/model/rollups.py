"""Sales pre-aggregated at the few grains from which every report, chart and export can be derived."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.operators.frames import alias_columns, union_all

GRAINS = {
    "days": ("transaction_date", "year", "month", "day_of_week"),
    "tills": ("region", "store_id", "payment_method"),
    "products": ("product_id", "category", "subcategory"),
    "customers": ("customer_id",),
    "customer_months": ("customer_id", "year", "month"),
}

# These columns keep their names, so the same sum expression works on row-level sales and on a rollup.
_SUM_COLUMNS = ("total_amount", "profit", "profit_margin", "quantity")

# Maps each remaining aggregate to its rollup column and the expression that merges its partial results.
_PARTIAL_AGGREGATES = {
    "count(*)": ("n_sales", "coalesce(sum({}), 0)"),
    "count(transaction_id)": ("n_ids", "coalesce(sum({}), 0)"),
    "count(total_amount)": ("n_amounts", "coalesce(sum({}), 0)"),
    "count(profit_margin)": ("n_margins", "coalesce(sum({}), 0)"),
    "count_if(total_amount < 0)": ("n_negative", "coalesce(sum({}), 0)"),
    "min(transaction_date)": ("first_day", "min({})"),
    "max(transaction_date)": ("last_day", "max({})"),
}


def over(sales: DataFrame, aggregate: str) -> str:
    """Return the SQL for `aggregate`, rewritten to merge partial aggregates if `sales` is a rollup."""
    column, merge_template = _PARTIAL_AGGREGATES[aggregate]
    return merge_template.format(column) if column in sales.columns else aggregate


def roll_up(wide_sales: DataFrame) -> DataFrame:
    """Aggregate sales at each of the `GRAINS` and union the results, tagged with a `grain` column.

    Each grain is aggregated in separate tasks, which hold and shuffle only its keys. `customer_months`,
    by far the largest grain, omits the aggregates, since monthly totals can be derived from `days`.
    """
    aggregates = alias_columns(
        **{column: f"sum({column})" for column in _SUM_COLUMNS},
        **{column: aggregate for aggregate, (column, _) in _PARTIAL_AGGREGATES.items()},
    )
    return union_all(
        wide_sales.groupBy(*keys).agg(
            *alias_columns(grain=f"'{name}'"),
            *([] if name == "customer_months" else aggregates),
        )
        for name, keys in GRAINS.items()
    )


@dataclass(frozen=True)
class Rollups:
    """One DataFrame per grain. Each can replace row-level sales in a report that needs only its grouping keys."""

    days: DataFrame
    tills: DataFrame
    products: DataFrame
    customers: DataFrame
    customer_months: DataFrame

    @classmethod
    def of(cls, rollup_df: DataFrame) -> "Rollups":
        """Split the stored output of `roll_up` by grain.

        `customer_months` supports monthly reports: it holds the daily aggregates plus one row per customer and month.
        """
        grains = {name: rollup_df.filter(f"grain = '{name}'") for name in GRAINS}
        month_start = "make_date(year, month, 1) as transaction_date"
        monthly_customers = grains["customer_months"].selectExpr(
            *GRAINS["customer_months"], month_start
        )
        grains["customer_months"] = union_all([grains["days"], monthly_customers])
        return cls(**grains)

    def by_foreign_key(self) -> dict[str, DataFrame]:
        """Map each sales foreign key to the rollup grouped by it."""
        return {
            "customer_id": self.customers,
            "product_id": self.products,
            "store_id": self.tills,
        }
