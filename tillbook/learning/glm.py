"""Linear and logistic models, fitted by MLlib and applied as column expressions."""

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, greatest, lit

from tillbook.operators.frames import alias_columns

# L2 penalty that keeps coefficients finite when features are constant, collinear or perfectly separate the classes.
RIDGE = 1e-3

# Floating-point summation order across tasks affects a coefficient's last bits. Rounding makes scores reproducible.
COEFFICIENT_DIGITS = 6


def fit_linear_regression(
    df: DataFrame, features: Sequence[str], label: str, weight: str = "1"
) -> Column:
    """Fit a weighted least squares regression and return the prediction column, floored at 0."""
    return greatest(_fit(df, features, label, weight, "gaussian"), lit(0.0))


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression on a binary label and return the predicted probability column."""
    return 1 / (1 + exp(-_fit(df, features, label, "1", "binomial")))


def linear_predictor(
    intercept: float, coefficients: Iterable[float], features: Sequence[str]
) -> Column:
    """Return the intercept plus the dot product of the coefficients and the SQL feature expressions."""
    terms = zip([intercept, *coefficients], ["1", *features])
    return expr(
        " + ".join(
            f"{coef:.{COEFFICIENT_DIGITS}g}D * double({feature})"
            for coef, feature in terms
        )
    )


def _fit(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str,
    family: Literal["gaussian", "binomial"],
) -> Column:
    """Fit a GLM and return its linear predictor. Features, label and weight must be non-null SQL expressions.

    With an empty training set, only the regularisation term remains, so all coefficients are 0.
    """
    feature_exprs = [f"double({feature})" for feature in features]
    training_df = df.select(
        *alias_columns(
            features=array_to_vector(expr(f"array({', '.join(feature_exprs)})")),
            label=f"double({label})",
            weight=f"double({weight})",
        )
    ).persist()
    try:
        if training_df.isEmpty():
            return lit(0.0)
        model = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=RIDGE, tol=1e-3
        ).fit(training_df)
    finally:
        training_df.unpersist()
    return linear_predictor(model.intercept, model.coefficients, features)
