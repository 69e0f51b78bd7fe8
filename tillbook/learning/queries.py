"""Entry points that train and apply each model on a folder of input Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics.rfm import REPORT_DATE
from tillbook.learning import clusters, forecast, outlook, recommend
from tillbook.model.star import Star


def customer_clusters(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE, groups: int = 6
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    return clusters.customer_clusters(
        Star.from_parquet(spark, folder).sales, as_of, groups
    )


def churn_prediction(
    spark: SparkSession,
    folder: str,
    cutoff: date = outlook.CUTOFF,
    horizon_end: date = outlook.HORIZON_END,
) -> DataFrame:
    """Predict which buyers will churn over the forecast horizon (six months by default)."""
    return outlook.churn_prediction(
        Star.from_parquet(spark, folder).sales, cutoff, horizon_end
    )


def customer_value_forecast(
    spark: SparkSession,
    folder: str,
    cutoff: date = outlook.CUTOFF,
    horizon_end: date = outlook.HORIZON_END,
) -> DataFrame:
    """Predict each buyer's spend over the forecast horizon (six months by default)."""
    return outlook.customer_value_forecast(
        Star.from_parquet(spark, folder).sales, cutoff, horizon_end
    )


def revenue_forecast(
    spark: SparkSession,
    folder: str,
    cutoff: date = forecast.CUTOFF,
    horizon_end: date = forecast.HORIZON_END,
) -> DataFrame:
    """Forecast daily revenue per region (for the last quarter by default)."""
    return forecast.revenue_forecast(
        Star.from_parquet(spark, folder).sales_with("region"), cutoff, horizon_end
    )


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = outlook.CUTOFF, n: int = 5
) -> DataFrame:
    """Recommend up to `n` products that each buyer has not purchased yet."""
    star = Star.from_parquet(spark, folder)
    return recommend.product_recommendations(
        star.first_deliveries, star.products, cutoff, n
    )
