"""The executive report and the chart datasets, computed from the stored warehouse's rollups."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from tillbook.analytics import products, rfm, stores, trading
from tillbook.operators.frames import union_all
from tillbook.plans.warehouse import Warehouse
from tillbook.sources.parquet import write_tables

HEATMAP_YEARS = 3


@dataclass(frozen=True)
class Dataset:
    """A small result set for one report section or chart, with its label and measure columns.

    `order` is a SQL ORDER BY expression for the display order; the default is `amount` descending.
    """

    rows: DataFrame
    label: str | None
    amount: str
    order: str | None = None

    def numbered(self) -> DataFrame:
        """Return the rows in display order, with a 1-based `position` column."""
        order_by = (
            self.order or f"{self.amount} desc nulls last, {self.label or self.amount}"
        )
        return self.rows.selectExpr(
            f"row_number() over (order by {order_by}) as position", "*"
        )


def report_sections(
    warehouse: Warehouse, as_of: date = rfm.REPORT_DATE
) -> dict[str, Dataset]:
    """Build the seven report sections. `as_of` is the reference date for RFM scoring."""
    rollups = warehouse.sums
    ranking_df = products.product_ranking(rollups.products, warehouse.products)
    return {
        "overall_performance": Dataset(
            trading.overall_performance(rollups.customer_months), None, "total_revenue"
        ),
        "yoy_revenue": Dataset(
            trading.yoy_revenue(rollups.days),
            "year_month",
            "current_revenue",
            "year_month desc",
        ),
        "product_ranking": Dataset(ranking_df, "product_id", "total_revenue"),
        "category_performance": Dataset(
            products.category_performance(rollups.products), "category", "revenue"
        ),
        "rfm_segments": Dataset(
            rfm.rfm_segments(warehouse.rfm_scores(as_of)),
            "segment",
            "total_segment_value",
        ),
        "regional_performance": Dataset(
            stores.regional_performance(rollups.tills), "region", "total_revenue"
        ),
        "seasonality": Dataset(
            trading.seasonality(rollups.days),
            "month_name",
            "avg_monthly_revenue",
            "month",
        ),
    }


def charts(warehouse: Warehouse, as_of: date = rfm.REPORT_DATE) -> dict[str, Dataset]:
    """Build the eight chart datasets. The heatmap ends with the `as_of` year and uses its revenue as `amount`."""
    rollups = warehouse.sums
    products_df = warehouse.products
    heatmap_df = trading.revenue_heatmap(
        rollups.days, range(as_of.year - HEATMAP_YEARS + 1, as_of.year + 1)
    )
    weekday_df = trading.day_of_week_sales(rollups.days)
    top_products_df = products.top_products(rollups.products, products_df)
    return {
        "revenue_trend": Dataset(
            trading.revenue_trend(rollups.days), "month", "revenue", "month"
        ),
        "top_categories": Dataset(
            products.top_categories(rollups.products, products_df),
            "category",
            "revenue",
        ),
        "regional_distribution": Dataset(
            stores.regional_distribution(rollups.tills), "region", "revenue"
        ),
        "rfm_segment_counts": Dataset(
            rfm.rfm_segment_counts(warehouse.rfm_scores(as_of)),
            "segment",
            "customer_count",
        ),
        "revenue_heatmap": Dataset(
            heatmap_df, "month", f"revenue_{as_of.year}", "month"
        ),
        "top_products": Dataset(
            top_products_df, "product_short", "revenue", "revenue_rank"
        ),
        "day_of_week_sales": Dataset(
            weekday_df,
            "day_of_week",
            "transaction_count",
            f"{trading.WEEKDAY_NUMBER_EXPR} nulls last",
        ),
        "payment_mix": Dataset(
            trading.payment_mix(rollups.tills), "payment_method", "revenue"
        ),
    }


def publish(datasets: Mapping[str, Dataset], folder: str) -> dict[str, Dataset]:
    """Overwrite `<folder>/<name>` with each dataset (all columns, in display order) and return the stored datasets."""
    stored_dfs = write_tables(
        {name: dataset.numbered() for name, dataset in datasets.items()}, folder
    )
    return {
        name: replace(dataset, rows=stored_dfs[name])
        for name, dataset in datasets.items()
    }


def outline(published: Mapping[str, Dataset], name_column: str) -> DataFrame:
    """Union the published datasets into `name_column` (the dataset name), `position`, `label` and `amount`."""
    return union_all(
        dataset.rows.selectExpr(
            f"'{name}' as {name_column}",
            "position",
            f"string({dataset.label or 'null'}) as label",
            f"cast({dataset.amount} as decimal(18,2)) as amount",
        )
        for name, dataset in published.items()
    )
