"""K-means customer clustering, as an alternative to rule-based RFM segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillbook.analytics.rfm import REPORT_DATE, compute_rfm_metrics
from tillbook.sources.scratch import checkpoint_rows

METRICS = ("recency_days", "frequency", "monetary_value")

# K-means has converged when no centroid moves more than this many standard deviations.
TOLERANCE = 0.02


def customer_clusters(
    sales: DataFrame, as_of: date = REPORT_DATE, num_clusters: int = 6, seed: int = 42
) -> DataFrame:
    """Return each customer's RFM metrics and a zero-based k-means `cluster` id.

    The metrics are heavy-tailed and in different units, so they are log-transformed and standardised
    before clustering. The number of clusters is capped at the number of distinct feature vectors.
    """
    customers = checkpoint_rows(compute_rfm_metrics(sales, as_of))
    log_metrics = expr(
        f"array({', '.join(f'log1p(greatest({metric}, 0))' for metric in METRICS)})"
    )
    num_clusters = customers.select(log_metrics).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return customers.withColumn("cluster", lit(0))
    assembled = customers.withColumn("logarithms", array_to_vector(log_metrics))
    scaled = (
        StandardScaler(withMean=True, inputCol="logarithms", outputCol="features")
        .fit(assembled)
        .transform(assembled)
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=TOLERANCE, predictionCol="cluster"
    ).fit(scaled)
    return model.transform(scaled).select(*customers.columns, "cluster")
