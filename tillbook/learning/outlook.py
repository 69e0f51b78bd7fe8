"""Customer churn prediction and spend forecasting.

Each model is trained on an earlier customer snapshot whose labels are already known at the cutoff,
and then scores the snapshot at the cutoff. Sales after the cutoff affect only the actual-outcome
columns, which are included for evaluation.

The same models handle histories of any length. With a short history, the training snapshot has a shorter
lookback and a shorter label window (`period`), so the features are rates scaled to that window.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr, lit, percentile

from tillbook.functions import money
from tillbook.learning.glm import fit_linear_regression, fit_logistic_regression
from tillbook.operators.frames import alias_columns
from tillbook.sources.scratch import checkpoint_rows

CUTOFF = date(2024, 6, 30)
HORIZON_END = date(2024, 12, 31)

# Smoothing term added to customer tenure, so that one purchase yesterday does not imply one purchase a day.
SETTLING_DAYS = 30

# Expected purchases in the period, based on the last-quarter, last-year and all-time purchase rates.
PURCHASE_RATE_EXPRS = (
    "purchases_last_quarter * period / least(days_on_record, 91)",
    "purchases_last_year * period / least(days_on_record, 365)",
    "purchases * period / days_on_record",
)

CHURN_FEATURES = (
    "log((days_silent + 1) / period)",
    "log((days_known + 1) / period)",
    *(f"log1p({rate_expr})" for rate_expr in PURCHASE_RATE_EXPRS),
    "log1p(greatest(past_value, 0) / purchases)",
    # Expected purchases since the last purchase, based on the customer's own historical rate.
    f"log1p(days_silent * purchases / (days_known - days_silent + {SETTLING_DAYS}))",
    f"days_silent / (days_known + {SETTLING_DAYS})",
)

# Spend variance grows with purchase count. Inverse-variance weights limit any one account's influence on the fit.
SPEND_WEIGHT = "1 / (1 + purchases_last_year + pow(purchases / 10, 2))"

# History length is the span covering this fraction of trading days, so a mistyped year cannot inflate it.
DATE_COVERAGE_FRACTION = 0.98


def churn_prediction(
    sales: DataFrame, cutoff: date = CUTOFF, horizon_end: date = HORIZON_END
) -> DataFrame:
    """Return the probability of no sale through `horizon_end` and the actual outcome for each buyer as of `cutoff`."""
    scoring_df, training_df = _build_scoring_and_training_sets(
        sales, cutoff, horizon_end
    )
    probability = fit_logistic_regression(training_df, CHURN_FEATURES, "churned")
    return scoring_df.select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def customer_value_forecast(
    sales: DataFrame, cutoff: date = CUTOFF, horizon_end: date = HORIZON_END
) -> DataFrame:
    """Return past spend, plus predicted and actual spend through `horizon_end`, for each buyer as of `cutoff`.

    Untransformed purchase rates keep the prediction proportional to customer activity, even for a house account.
    """
    scoring_df, training_df = _build_scoring_and_training_sets(
        sales, cutoff, horizon_end
    )
    spend = fit_linear_regression(
        training_df, PURCHASE_RATE_EXPRS, "actual_value", SPEND_WEIGHT
    )
    return scoring_df.select(
        "customer_id", "past_value", "actual_value", spend.alias("predicted_value")
    )


def _build_scoring_and_training_sets(
    sales: DataFrame, cutoff: date, horizon_end: date
) -> tuple[DataFrame, DataFrame]:
    """Return the customer snapshot at the cutoff for scoring, and an earlier snapshot for training.

    The training snapshot is offset by whole years so that its label window falls in the same season,
    but it is never earlier than the midpoint of the history.
    """
    horizon_days = (horizon_end - cutoff).days
    if horizon_days <= 0:
        raise ValueError("horizon_end must be after cutoff")
    days_before = datediff(lit(cutoff), "transaction_date").alias("days_before")
    valid_sales = sales.dropna(subset=["customer_id", "transaction_date"])
    history = checkpoint_rows(
        valid_sales.select("customer_id", "total_amount", days_before)
    )
    trading_days = history.select("days_before").filter("days_before >= 0").distinct()
    history_days = max(
        math.ceil(
            trading_days.agg(percentile("days_before", DATE_COVERAGE_FRACTION)).first()[
                0
            ]
            or 0
        )
        + 1,
        2,
    )
    offset_days = min(365 * math.ceil(horizon_days / 365), history_days // 2)
    stack_expr = f"stack(2, 0, {horizon_days}, {history_days}, {offset_days}, {min(offset_days, horizon_days)}, {history_days - offset_days})"
    snapshots = checkpoint_rows(
        _build_customer_snapshots(
            history.selectExpr("*", f"{stack_expr} as (back, period, days_on_record)")
        )
    )
    return snapshots.filter("back = 0"), snapshots.filter("back > 0")


def _build_customer_snapshots(sales: DataFrame) -> DataFrame:
    """Aggregate features for each buyer as of `back` days before the cutoff, with labels over the next `period`."""
    snapshot_sales = sales.withColumn("days_ago", expr("days_before - back")).filter(
        "days_ago >= -period"
    )
    customers = snapshot_sales.groupBy(
        "back", "period", "days_on_record", "customer_id"
    ).agg(
        *alias_columns(
            days_silent="min(days_ago) filter (where days_ago >= 0)",
            days_known="max(days_ago)",
            purchases="count_if(days_ago >= 0)",
            purchases_last_quarter="count_if(days_ago between 0 and 90)",
            purchases_last_year="count_if(days_ago between 0 and 364)",
            past_value=money.sum_or_zero("if(days_ago >= 0, total_amount, null)"),
            actual_value=money.sum_or_zero("if(days_ago < 0, total_amount, null)"),
            churned="min(days_ago) >= 0",
        )
    )
    return customers.filter("purchases > 0")
