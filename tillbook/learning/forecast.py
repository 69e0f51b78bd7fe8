"""Daily revenue forecasts per region.

A single model handles histories of any length. It uses all days, with exponentially decaying weights, and
regularisation shrinks trend and seasonality towards zero until there is enough data to estimate them.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, exp, explode, lit, sequence

from tillbook.functions import money
from tillbook.learning.glm import linear_predictor
from tillbook.learning.robust import fit_robust_log_linear
from tillbook.operators.frames import alias_columns
from tillbook.sources.scratch import checkpoint_rows

CUTOFF = date(2024, 9, 30)
HORIZON_END = date(2024, 12, 31)

# Half-lives of the sample weights, in days: for chain-wide trend and seasonality, and for regional shares.
PATTERN_HALF_LIFE = 730
SHARE_HALF_LIFE = 120

# Maps each feature expression to the prior scale of its coefficient on log revenue.
FEATURES = {
    **{f"weekday(date) = {weekday}": 0.3 for weekday in range(7)},
    **{f"month(date) = {month}": 0.15 for month in range(1, 13)},
    "days_ago / 365": 0.2,
}


def revenue_forecast(
    sales: DataFrame,
    cutoff: date = CUTOFF,
    horizon_end: date = HORIZON_END,
    pattern_half_life: int = PATTERN_HALF_LIFE,
    share_half_life: int = SHARE_HALF_LIFE,
) -> DataFrame:
    """Return forecast, baseline and actual revenue per region for each day after `cutoff` through `horizon_end`.

    Trend, month and weekday effects are fitted on chain-wide daily revenue, which is far less noisy
    than a region's, and the forecast is allocated by each region's weighted mean daily share. The baseline
    is the region's daily mean over an equally long period ending at the cutoff. Sales after the cutoff
    are used only for `actual_revenue`.
    """
    horizon_days = (horizon_end - cutoff).days
    if horizon_days <= 0:
        raise ValueError("horizon_end must be after cutoff")
    days_ago = datediff(lit(cutoff), "date")
    daily_revenue = checkpoint_rows(
        sales.dropna(subset=["region", "transaction_date"])
        .groupBy("region", *alias_columns(date="transaction_date"))
        .agg(*alias_columns(takings=money.sum_or_zero("total_amount")))
    )
    history = daily_revenue.withColumn("days_ago", days_ago).filter("days_ago >= 0")
    daily_share = "try_divide(double(greatest(takings, 0)), sum(greatest(takings, 0)) over (partition by date))"
    # Cast to decimal so that the sum does not depend on row order.
    weighted_share = f"cast({daily_share} * pow(0.5d, (days_ago - min(days_ago) over ()) / {share_half_life}) as decimal(20,18))"
    region_stats = (
        history.withColumn("faded", F.expr(weighted_share))
        .groupBy("region")
        .agg(
            *alias_columns(
                baseline_revenue=f"double(coalesce(sum(takings) filter (where days_ago < {horizon_days}), 0)) / {horizon_days}",
                standing="sum(faded)",
            )
        )
    )
    forecast_grid = (
        region_stats.withColumn(
            "share",
            F.expr("coalesce(try_divide(double(standing), sum(standing) over ()), 0)"),
        )
        .withColumn(
            "date", explode(sequence(date_add(lit(cutoff), 1), lit(horizon_end)))
        )
        .withColumn("days_ago", days_ago)
    )
    return forecast_grid.join(daily_revenue, ["region", "date"], "left").select(
        "region",
        "date",
        money.round_to_cents("coalesce(takings, 0)").alias("actual_revenue"),
        "baseline_revenue",
        (col("share") * _predict_chain_revenue(history, pattern_half_life)).alias(
            "forecast_revenue"
        ),
    )


def _predict_chain_revenue(history: DataFrame, half_life: int) -> Column:
    """Predict chain-wide revenue from `date` and `days_ago`. Fitting collects one row per day to the driver."""
    daily_totals = history.groupBy("date", "days_ago").agg(
        *alias_columns(takings="sum(takings)")
    )
    training_df = daily_totals.selectExpr(
        *(f"double({expr})" for expr in ("days_ago", "takings", *FEATURES))
    )
    matrix = np.array(sorted(training_df.collect())).reshape(-1, 2 + len(FEATURES))
    weights = 0.5 ** ((matrix[:, 0] - matrix[:1, 0]) / half_life)
    level, coefficients = fit_robust_log_linear(
        matrix[:, 2:], matrix[:, 1], weights, np.array(list(FEATURES.values()))
    )
    return level * exp(linear_predictor(0, coefficients, list(FEATURES)))
