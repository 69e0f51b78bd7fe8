"""Pricing analytics: revenue bridge, discount response and a like-for-like price index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DoubleType

from tillbook import schemas
from tillbook.functions import money
from tillbook.operators.frames import alias_columns, small_frame

_PRICE_INDEX_SCHEMA = schemas.columns(
    year_month=schemas.TEXT, observations=schemas.LONG, price_index=DoubleType()
)

# Approximate size limit for the matrices a task multiplies, even when mistyped years add many distinct months.
MAX_CELLS_PER_BATCH = 1 << 20


def revenue_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year net revenue change into volume, price and assortment effects.

    For products sold in both years, current units are valued at the prior year's mean net price.
    `volume_effect` is that value minus prior revenue, and `price_effect` is current revenue minus that value.
    All other products, such as new and discontinued ones, make up `assortment_effect`. The effects sum exactly.
    New or discontinued categories use 0 for the missing year, so each year's rows reconcile with the
    company-wide change. Only the first year of sales is excluded, because it has no baseline.
    """
    by_product_year = sales.filter("year is not null").groupBy("product_id", "year")
    yearly_totals = by_product_year.agg(
        *alias_columns(units="sum(quantity)", net=money.sum_or_zero("net_amount"))
    )
    # Emit each year's totals twice: once for that year and once as the next year's baseline.
    year_pairs = (
        yearly_totals.selectExpr("*", "explode(array(0, 1)) as ahead")
        .groupBy("product_id", *alias_columns(year="year + ahead"))
        .agg(
            *alias_columns(
                units="max(if(ahead = 0, units, null))",
                net="max(if(ahead = 0, net, null))",
                prev_units="max(if(ahead = 1, units, null))",
                prev_net="max(if(ahead = 1, net, null))",
            )
        )
    )
    is_comparable = expr("product_id is not null and units > 0 and prev_units > 0")
    repriced = year_pairs.withColumn(
        "at_prev_price",
        when(is_comparable, money.ratio("units * prev_net", "prev_units")),
    )
    agg_exprs = alias_columns(
        prev_net_revenue=money.sum_or_zero("prev_net"),
        volume_effect=money.sum_or_zero("at_prev_price - prev_net"),
        price_effect=money.sum_or_zero("net - at_prev_price"),
        assortment_effect=money.total(
            "if(at_prev_price is null, coalesce(net, 0) - coalesce(prev_net, 0), 0)"
        ),
        net_revenue=money.sum_or_zero("net"),
    )
    with_category = repriced.join(
        products.select("product_id", "category"), "product_id", "left"
    )
    # The maximum year here is the year after the last sale.
    is_bridged = expr("year > min(year) over () and year < max(year) over ()")
    bridge = (
        with_category.groupBy("category", "year")
        .agg(*agg_exprs)
        .withColumn("is_bridged", is_bridged)
    )
    return bridge.filter("is_bridged").drop("is_bridged")


def discount_response(sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount percentage for each category.

    Refunds and fully discounted sales are excluded. The fit is null if the discount is constant, and
    `r_squared` is null if the quantity is constant. The underlying sums use exact decimal arithmetic.
    """
    valid_sales = sales.filter("quantity > 0 and discount_percentage between 0 and 99")
    frequencies = valid_sales.groupBy(
        "category", *alias_columns(x="discount_percentage", y="quantity")
    ).agg(*alias_columns(weight="cast(count(*) as decimal(18))"))
    moments = frequencies.groupBy("category").agg(
        *alias_columns(
            n="sum(weight)",
            sum_x="sum(weight * x)",
            sum_y="sum(weight * y)",
            sum_xx="sum(weight * x * x)",
            sum_xy="sum(weight * x * y)",
            sum_yy="sum(weight * y * y)",
        )
    )
    centred_moments = moments.selectExpr(
        "*",
        "nullif(double(n * sum_xx - sum_x * sum_x), 0) as xx",
        "nullif(double(n * sum_yy - sum_y * sum_y), 0) as yy",
        "double(n * sum_xy - sum_x * sum_y) as xy",
    )
    return centred_moments.selectExpr(
        "category",
        "bigint(n) as observations",
        "(sum_y - xy / xx * sum_x) / n as base_quantity",
        "xy / xx as units_per_point",
        "xy * xy / (xx * yy) as r_squared",
    )


def monthly_price_index(sales: DataFrame) -> DataFrame:
    """Compute a monthly price index that controls for product mix, with the earliest month set to 100.

    Uses the time-product dummy method: a least-squares fit of log price on product and month fixed
    effects. Product effects are eliminated on the cluster, leaving one equation per month to solve
    exactly on the driver. The index is null for months that are not connected to the earliest month,
    directly or transitively, by shared products.
    """
    terms = _build_normal_equations(sales).toArrow()
    months, row_idx = np.unique(terms["month"].to_numpy(), return_inverse=True)
    col_idx = np.searchsorted(months, terms["other_month"].to_numpy())
    observations = np.bincount(row_idx, terms["observations"].to_numpy(), len(months))
    deviation = np.bincount(row_idx, terms["deviation"].to_numpy(), len(months))

    effects = _solve_month_effects(
        row_idx, col_idx, terms["overlap"].to_numpy() * (row_idx != col_idx), deviation
    )
    rows = [
        {
            "year_month": f"{month // 100:04d}-{month % 100:02d}",
            "observations": int(count),
            "price_index": None if np.isnan(effect) else 100 * float(np.exp(effect)),
        }
        for month, count, effect in zip(months, observations, effects)
    ]
    return small_frame(sales.sparkSession, rows, _PRICE_INDEX_SCHEMA)


def _build_normal_equations(sales: DataFrame) -> DataFrame:
    """Build the normal equation terms per month pair. Output size depends on the month count, not sales volume.

    `overlap` is the sum over products of the two months' sale counts multiplied together and divided by
    the product's total count. Diagonal rows, where both months match, also hold that month's `observations`
    and the summed `deviation` of its log prices from their product means.
    """
    valid_sales = sales.filter(
        "year is not null and product_id is not null and unit_price > 0"
    )
    product_months = valid_sales.groupBy(
        "product_id", *alias_columns(month="year * 100 + month")
    ).agg(*alias_columns(sold="count(*)", log_prices="sum(ln(unit_price))"))
    # Each collected list has at most one entry per month, regardless of the product's sales volume.
    product_histories = product_months.groupBy("product_id").agg(
        *alias_columns(cells="collect_list(struct(month, sold, log_prices))")
    )

    def compute_terms(products: pa.Array) -> Iterator[pa.RecordBatch]:
        entries = products.flatten()
        months, month_idx = np.unique(
            entries.field("month").to_numpy(), return_inverse=True
        )
        if (
            len(products) > 1
            and len(months) * max(len(products), len(months)) > MAX_CELLS_PER_BATCH
        ):
            yield from compute_terms(products[: len(products) // 2])
            yield from compute_terms(products[len(products) // 2 :])
            return
        product_idx = np.repeat(
            np.arange(len(products)), products.value_lengths().to_numpy()
        )
        sale_counts, log_prices = np.zeros((2, len(products), len(months)))
        sale_counts[product_idx, month_idx] = entries.field("sold").to_numpy()
        log_prices[product_idx, month_idx] = entries.field("log_prices").to_numpy()
        shares = sale_counts / sale_counts.sum(axis=1, keepdims=True)
        overlap = shares.T @ sale_counts
        deviation = log_prices.sum(axis=0) - log_prices.sum(axis=1) @ shares
        row_idx, col_idx = overlap.nonzero()
        yield pa.record_batch(
            {
                "month": months[row_idx],
                "other_month": months[col_idx],
                "overlap": overlap[row_idx, col_idx],
                "observations": np.where(
                    row_idx == col_idx, sale_counts.sum(axis=0)[row_idx], 0.0
                ),
                "deviation": np.where(row_idx == col_idx, deviation[row_idx], 0.0),
            }
        )

    partial_terms = product_histories.select("cells").mapInArrow(
        lambda batches: (
            terms for batch in batches for terms in compute_terms(batch["cells"])
        ),
        "month int, other_month int, overlap double, observations double, deviation double",
    )
    agg_exprs = {
        name: f"sum({name})" for name in ("overlap", "observations", "deviation")
    }
    return partial_terms.groupBy("month", "other_month").agg(
        *alias_columns(**agg_exprs)
    )


def _solve_month_effects(
    row_idx: np.ndarray, col_idx: np.ndarray, overlap: np.ndarray, deviation: np.ndarray
) -> np.ndarray:
    """Solve for month effects with the first month fixed at 0, returning NaN for months not connected to it.

    The conjugate gradient solver needs only month pairs that share a product and iterates to machine precision.
    """
    num_months = len(deviation)
    is_connected = np.arange(num_months) == 0
    while not is_connected[neighbours := col_idx[is_connected[row_idx]]].all():
        is_connected[neighbours] = True
    is_free = is_connected & (np.arange(num_months) > 0)
    preconditioner = is_free / np.where(
        is_free, np.bincount(row_idx, overlap, num_months), 1
    )
    effects = np.zeros(num_months)
    residual = deviation
    direction = preconditioner * deviation
    error = initial_error = residual @ direction
    while error > 1e-30 * initial_error:
        matvec = np.bincount(
            row_idx, overlap * (direction[row_idx] - direction[col_idx]), num_months
        )
        step_size = error / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        prev_error = error
        error = residual @ (preconditioner * residual)
        direction = preconditioner * residual + error / prev_error * direction
    return np.where(is_connected, effects, np.nan)
