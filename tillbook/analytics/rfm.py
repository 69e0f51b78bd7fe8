"""Customer segmentation by recency, frequency and monetary value (RFM).

These segments are computed from purchase behaviour. They are unrelated to the stored loyalty tier
`customer_segment`, although both have a value 'Regular'.
"""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, struct

from tillbook.analytics import measures
from tillbook.functions import money
from tillbook.model.rollups import over
from tillbook.operators.frames import alias_columns
from tillbook.operators.ordered import tile, with_position
from tillbook.session import run_concurrently
from tillbook.sources.scratch import checkpoint_rows

# Default reference dates for measuring recency.
REPORT_DATE = date(2024, 12, 31)
PREVIOUS_REPORT_DATE = date(2023, 12, 31)

NUM_SCORE_BUCKETS = 5

# The segments and their conditions on the three scores; the first match wins.
SEGMENTS = {
    "Champions": "r_score >= 4 and f_score >= 4 and m_score >= 4",
    "Loyal Customers": "r_score >= 3 and f_score >= 3",
    "Promising": "r_score >= 4",
    "At Risk": "f_score >= 3",
    "Lost": "r_score <= 2",
    "Regular": "true",
}

# Sort expression for each score, signed so that higher is better. A null metric is treated as the
# smallest value, so a null recency ranks best.
_SCORE_SORT_EXPRS = {
    "r_score": f"coalesce(-recency_days, {2**31 - 1})",
    "f_score": "frequency",
    "m_score": "monetary_value",
}

RecencyFrom = Literal["first", "last"]


def rfm_scores(
    sales: DataFrame, as_of: date = REPORT_DATE, recency_from: RecencyFrom = "first"
) -> DataFrame:
    """Return RFM scores from 1 to 5 and a segment for each customer id, including the null id.

    The executive report measures recency from the *first* purchase, so a high `r_score` indicates a
    newly acquired customer. Pass `recency_from="last"` for the conventional definition. A customer
    without a dated sale has null recency and ranks as the most recent.
    """
    if recency_from not in ("first", "last"):
        raise ValueError(
            f"recency_from must be 'first' or 'last', not {recency_from!r}"
        )
    purchase_date = over(
        sales,
        "min(transaction_date)" if recency_from == "first" else "max(transaction_date)",
    )
    customer_metrics = sales.groupBy("customer_id").agg(
        *alias_columns(
            recency_days=f"datediff(date '{as_of}', {purchase_date})",
            frequency=over(sales, "count(transaction_id)"),
            monetary_value=measures.revenue(),
        )
    )
    return score_by_quintiles(customer_metrics)


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Return the customer count and value of each segment in `rfm_scores`, by descending total value."""
    aggregations = alias_columns(
        customer_count="count(*)",
        avg_lifetime_value=money.mean("monetary_value"),
        total_segment_value=money.total("monetary_value"),
    )
    return (
        scores.groupBy("segment")
        .agg(*aggregations)
        .orderBy(*measures.order_by_amount_desc("total_segment_value", "segment"))
    )


def rfm_segment_counts(scores: DataFrame) -> DataFrame:
    """Count the customers in each segment of `rfm_scores`, largest first."""
    counts = scores.groupBy("segment").agg(*alias_columns(customer_count="count(*)"))
    return counts.orderBy(*measures.order_by_amount_desc("customer_count", "segment"))


def rfm_migration(
    sales: DataFrame, start: date = PREVIOUS_REPORT_DATE, end: date = REPORT_DATE
) -> DataFrame:
    """Count customers per segment transition from `start` to `end`; new customers have `from_segment` 'New'."""
    if start > end:
        raise ValueError("start must not be after end")
    snapshots = {
        "at_start": struct(*_rfm_metric_columns(start, start)),
        "at_end": struct(*_rfm_metric_columns(end, end)),
    }
    customers = checkpoint_rows(
        _drop_missing_customer_or_date(sales)
        .groupBy("customer_id")
        .agg(*alias_columns(**snapshots))
    )

    def compute_segments(snapshot_col: str, output_col: str) -> DataFrame:
        existing_customers = customers.select(
            "customer_id", f"{snapshot_col}.*"
        ).filter("recency_days is not null")
        return score_by_quintiles(existing_customers).selectExpr(
            "customer_id", f"segment as {output_col}"
        )

    start_segments, end_segments = run_concurrently(
        sales.sparkSession,
        [
            lambda: compute_segments("at_start", "from_segment"),
            lambda: compute_segments("at_end", "to_segment"),
        ],
    )
    transitions = end_segments.join(start_segments, "customer_id", "left").fillna(
        {"from_segment": "New"}
    )
    return transitions.groupBy("from_segment", "to_segment").agg(
        *alias_columns(customer_count="count(*)")
    )


def compute_rfm_metrics(sales: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """Compute days from the latest sale to `as_of`, transaction count and spend per customer with dated sales."""
    return (
        _drop_missing_customer_or_date(sales)
        .groupBy("customer_id")
        .agg(*_rfm_metric_columns(as_of, date.max))
    )


def _drop_missing_customer_or_date(sales: DataFrame) -> DataFrame:
    return sales.dropna(subset=["customer_id", "transaction_date"])


def _rfm_metric_columns(as_of: date, cutoff: date) -> list[Column]:
    """Build the RFM aggregates over sales on or before `cutoff`, with recency relative to `as_of`."""
    date_filter = f"filter (where transaction_date <= date '{cutoff}')"
    return alias_columns(
        recency_days=f"datediff(date '{as_of}', max(transaction_date) {date_filter})",
        frequency=f"count(transaction_id) {date_filter}",
        monetary_value=money.round_to_cents(
            f"coalesce(sum(total_amount) {date_filter}, 0)"
        ),
    )


def score_by_quintiles(customers: DataFrame) -> DataFrame:
    """Add exact quintile scores and the segment to a DataFrame with one row of metrics per customer.

    Each score is `ntile(5)` ordered by metric and then customer id, so ties may fall into different
    quintiles. A single distributed sort of the ids and metrics finds the quintile boundaries of all
    three rankings. Customers are then compared with these twelve boundaries, without another shuffle.
    """
    customers = checkpoint_rows(customers)
    sort_cols = [money.round_to_cents(expr) for expr in _SCORE_SORT_EXPRS.values()]
    unpivoted = customers.select(
        "customer_id", posexplode(array(*sort_cols)).alias("ranking", "merit")
    )
    ranked, row_count = with_position(
        unpivoted, ["ranking", "merit", "customer_id"], "position"
    )
    count = row_count // len(_SCORE_SORT_EXPRS)
    rank = f"position - ranking * {count}L"
    boundaries = ranked.filter(
        tile(rank, count, NUM_SCORE_BUCKETS)
        < tile(f"{rank} + 1", count, NUM_SCORE_BUCKETS)
    ).collect()
    key_type = unpivoted.select("merit", "customer_id").schema.simpleString()

    def build_score(metric_index: int) -> Column:
        sort_key = struct(sort_cols[metric_index], col("customer_id")).cast(key_type)
        boundary_keys = (
            struct(lit(row.merit), lit(row.customer_id))
            for row in boundaries
            if row.ranking == metric_index
        )
        return sum(
            (
                (sort_key > boundary_key.cast(key_type)).cast("int")
                for boundary_key in boundary_keys
            ),
            lit(1),
        )

    return _add_segment(
        customers.withColumns(
            {name: build_score(index) for index, name in enumerate(_SCORE_SORT_EXPRS)}
        )
    )


def approx_rfm_scores(
    sales: DataFrame, as_of: date = REPORT_DATE, accuracy: int = 10_000
) -> DataFrame:
    """Score customers by approximate quintiles of `compute_rfm_metrics`, without a sort; ties get equal scores.

    The boundaries come from a quantile sketch with a relative rank error of at most 1/`accuracy`.
    """
    customers = checkpoint_rows(compute_rfm_metrics(sales, as_of))
    probabilities = ", ".join(
        str(bucket / NUM_SCORE_BUCKETS) for bucket in range(1, NUM_SCORE_BUCKETS)
    )
    sketches = {
        name: f"percentile_approx({expr}, array({probabilities}), {accuracy:d})"
        for name, expr in _SCORE_SORT_EXPRS.items()
    }
    boundaries = customers.agg(*alias_columns(**sketches)).first()
    score_exprs = {
        name: " + ".join(
            ["1", *(f"int({expr} > {boundary})" for boundary in boundaries[name] or [])]
        )
        for name, expr in _SCORE_SORT_EXPRS.items()
    }
    return _add_segment(customers.select("*", *alias_columns(**score_exprs)))


def _add_segment(scores: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"when {condition} then '{segment}'" for segment, condition in SEGMENTS.items()
    )
    return scores.withColumn("segment", F.expr(f"case {when_clauses} end"))
