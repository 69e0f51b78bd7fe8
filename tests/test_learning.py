"""Evaluate the models on held-out months and check for data leakage from those months."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tests.support import delivery, create_df, sample_folder, tuples, write_inputs
from tillbook.learning import queries
from tillbook.learning.clusters import METRICS
from tillbook.learning.forecast import revenue_forecast
from tillbook.learning.outlook import churn_prediction, customer_value_forecast
from tillbook.learning.recommend import product_recommendations
from tillbook.model.star import Star

CUTOFF = date(2024, 6, 30)


@pytest.fixture(scope="module")
def star(spark):
    return Star.from_parquet(spark, sample_folder("sf0.01"))


def perturb_sales_after_cutoff(sales_df, cutoff: date):
    after_cutoff = col("transaction_date") > cutoff
    sampled_df = sales_df.where(~after_cutoff | (col("ingest_seq") % 2 == 0))
    return sampled_df.withColumn(
        "total_amount",
        when(after_cutoff, -col("total_amount")).otherwise(col("total_amount")),
    )


def compute_roc_auc(churn_pdf) -> float:
    n_churned = churn_pdf.churned.sum()
    n_retained = (~churn_pdf.churned).sum()
    rank_sum = churn_pdf.churn_probability.rank()[churn_pdf.churned].sum()
    return (rank_sum - n_churned * (n_churned + 1) / 2) / (n_churned * n_retained)


def compute_relative_forecast_error(sales_df) -> float:
    sse_exprs = [
        f"sum(pow({column} - actual_revenue, 2))"
        for column in ("forecast_revenue", "baseline_revenue")
    ]
    forecast_error, baseline_error = (
        revenue_forecast(sales_df).selectExpr(*sse_exprs).first()
    )
    return forecast_error / baseline_error


def test_churn_prediction_meets_auc_and_calibration_thresholds_without_leakage(star):
    churn_pdf = churn_prediction(star.sales).toPandas()
    assert compute_roc_auc(churn_pdf) >= 0.85
    assert abs(churn_pdf.churn_probability.mean() - churn_pdf.churned.mean()) <= 0.05
    perturbed_df = churn_prediction(
        perturb_sales_after_cutoff(star.sales, CUTOFF)
    ).drop("churned")
    assert dict(tuples(perturbed_df)) == dict(
        zip(churn_pdf.customer_id, churn_pdf.churn_probability)
    )


def test_customer_value_forecast_identifies_top_spenders_without_leakage(star):
    forecast_pdf = (
        customer_value_forecast(star.sales)
        .toPandas()
        .sort_values("predicted_value", ascending=False)
    )
    actual = forecast_pdf.actual_value.astype(float)
    assert actual.head(len(forecast_pdf) // 5).sum() >= 0.65 * actual.sum()
    assert forecast_pdf.predicted_value.sum() == pytest.approx(actual.sum(), rel=0.2)
    perturbed_df = customer_value_forecast(
        perturb_sales_after_cutoff(star.sales, CUTOFF)
    ).select("customer_id", "predicted_value")
    assert dict(tuples(perturbed_df)) == dict(
        zip(forecast_pdf.customer_id, forecast_pdf.predicted_value)
    )


def test_revenue_forecast_beats_baseline_without_leakage(star):
    sales_df = star.sales_with("region")
    forecast_pdf = revenue_forecast(sales_df).toPandas()
    assert len(forecast_pdf) == 92 * forecast_pdf.region.nunique()
    actual = forecast_pdf.actual_revenue.astype(float)
    assert ((forecast_pdf.forecast_revenue - actual) ** 2).sum() <= 0.85 * (
        (forecast_pdf.baseline_revenue - actual) ** 2
    ).sum()
    perturbed_df = revenue_forecast(
        perturb_sales_after_cutoff(sales_df, date(2024, 9, 30))
    ).select("region", "date", "forecast_revenue")
    assert set(tuples(perturbed_df)) == set(
        zip(forecast_pdf.region, forecast_pdf.date, forecast_pdf.forecast_revenue)
    )


def test_forecasts_are_robust_to_backlog_posted_to_single_customer_and_date(star):
    in_backlog = col("ingest_seq") % 3 == 0
    sales_df = star.sales_with("region").withColumns(
        {
            "transaction_date": when(in_backlog, date(2023, 5, 5)).otherwise(
                col("transaction_date")
            ),
            "customer_id": when(in_backlog, "house").otherwise(col("customer_id")),
        }
    )
    assert compute_relative_forecast_error(sales_df) <= 0.9
    predicted, actual = (
        customer_value_forecast(sales_df)
        .selectExpr("sum(predicted_value)", "sum(actual_value)")
        .first()
    )
    assert predicted == pytest.approx(float(actual), rel=0.2)


def test_churn_and_value_models_fit_on_six_months_of_history(star):
    recent_df = star.sales.where("transaction_date >= date '2024-01-01'")
    churn_pdf = churn_prediction(recent_df).toPandas()
    # All of these customers purchased recently, so the classes are harder to separate than with a long history.
    assert compute_roc_auc(churn_pdf) >= 0.7
    assert abs(churn_pdf.churn_probability.mean() - churn_pdf.churned.mean()) <= 0.15
    predicted, actual = (
        customer_value_forecast(recent_df)
        .selectExpr("sum(predicted_value)", "sum(actual_value)")
        .first()
    )
    assert predicted == pytest.approx(float(actual), rel=0.4)


def test_forecast_error_is_stable_with_one_extra_day_of_history(star):
    sales_df = star.sales_with("region").where("region is not null")
    dates_df = (
        sales_df.select("transaction_date")
        .where("transaction_date <= date '2024-09-30'")
        .distinct()
    )
    start_dates = sorted(day for (day,) in dates_df.collect())[-400:-398]
    longer_error, shorter_error = (
        compute_relative_forecast_error(
            sales_df.where(col("transaction_date") >= start)
        )
        for start in start_dates
    )
    assert shorter_error == pytest.approx(longer_error, rel=0.01)


def test_revenue_forecast_gives_inactive_region_nonzero_share_and_tolerates_outlier_date(
    spark,
):
    dates_df = spark.range(600).selectExpr(
        "id", "date_sub(date '2024-09-30', int(id)) as transaction_date"
    )
    regions_expr = "if(id < 200, array('busy'), array('busy', 'quiet'))"
    sales_df = dates_df.selectExpr(
        "transaction_date", f"explode({regions_expr}) as region"
    )
    sales_df = sales_df.union(spark.sql("select date '0224-05-01', 'busy'")).withColumn(
        "total_amount", expr("100BD")
    )
    means = dict(
        tuples(revenue_forecast(sales_df).groupBy("region").avg("forecast_revenue"))
    )
    assert 0 < means["quiet"] < 30 < means["busy"] < 130


def test_recommendations_use_co_purchases_regardless_of_distance_in_history(spark):
    baskets = {
        name: ["a", *(f"m{name}{n}" for n in range(6)), "z"] for name in "xy"
    } | {"newcomer": ["a"]}
    baskets |= {name: ["popular"] for name in "uvw"}
    purchases = [
        (name, product, 1, CUTOFF)
        for name, basket in baskets.items()
        for product in basket
    ]
    sales_df = create_df(
        spark,
        "customer_id string, product_id string, quantity int, transaction_date date",
        purchases,
    )
    recommendations_df = product_recommendations(
        sales_df, sales_df.select("product_id").distinct(), n=1
    )
    assert (
        recommendations_df.where("customer_id = 'newcomer'").first().product_id == "z"
    )


def test_clustering_has_low_inertia_and_assigns_customers_to_nearest_centroid(spark):
    clusters_pdf = queries.customer_clusters(spark, sample_folder("sf0.01")).toPandas()
    features = np.log1p(clusters_pdf[list(METRICS)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clusters_pdf.cluster).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster).mean() >= 0.97
    assert (
        squared_distances[clusters_pdf.index, clusters_pdf.cluster].sum()
        <= 0.27 * (features.to_numpy() ** 2).sum()
    )


def validate_recommendations(recommendations_df, history: dict) -> dict:
    recommended = defaultdict(list)
    for customer, rank, product in sorted(tuples(recommendations_df)):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    assert recommended.keys() <= history.keys()
    all_products = set().union(*history.values())
    for customer, purchased in history.items():
        assert set(recommended[customer]) <= all_products - purchased
        assert (
            len(set(recommended[customer]))
            == len(recommended[customer])
            == min(5, len(all_products - purchased))
        )
    return recommended


SPARSE_HISTORIES = {
    "nothing": [],
    "one sale": [delivery(1)],
    "nobody returns": [
        delivery(n, customer_id=f"c{n}", transaction_date="2022-05-01")
        for n in range(3)
    ],
    "only refunds": [
        delivery(n, transaction_date=f"{2022 + n}-08-01", total_amount="-5")
        for n in range(3)
    ],
    "no amounts": [
        delivery(n, transaction_date=f"{2022 + n}-08-01", total_amount=None)
        for n in range(3)
    ],
}


@pytest.mark.parametrize("case", [*SPARSE_HISTORIES, "odd"])
def test_predictions_stay_in_valid_range_on_sparse_and_edge_case_data(
    spark, odd_folder, tmp_path, case
):
    stores = [{"store_id": "s1", "region": "North"}]
    folder = odd_folder
    if case in SPARSE_HISTORIES:
        folder = write_inputs(
            tmp_path, raw_transactions=SPARSE_HISTORIES[case], raw_stores=stores
        )
    for query, column, upper_bound in [
        (queries.churn_prediction, "churn_probability", 1),
        (queries.customer_value_forecast, "predicted_value", 1e7),
        (queries.revenue_forecast, "forecast_revenue", 1e7),
        (queries.customer_clusters, "cluster", 5),
    ]:
        values = [row[column] for row in query(spark, folder).collect()]
        assert bool(values) == (case != "nothing")
        assert all(0 <= value <= upper_bound for value in values), column
