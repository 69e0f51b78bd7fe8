"""Deterministic weighted and stratified sampling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillbook.functions.draws import uniform_int
from tillbook.operators.ordered import with_running_total

# Minimum number of join buckets, to keep full parallelism even with only a few choices.
MIN_BUCKETS = 4096

# A wide interval is first split into runs of this many buckets, so that no single task explodes all of it.
BUCKETS_PER_RUN = 100_000


def weighted_assign(
    df: DataFrame,
    row_id: str,
    choices: DataFrame,
    choice_id: str,
    weight_col: str,
    seed: int = 42,
) -> DataFrame:
    """Assign each row a `choice_id`, sampled with replacement in proportion to an integer weight.

    Only choices with a positive weight are sampled; if there are none, the assigned id is null.
    A row's assignment depends only on the seed, its id and the choices.

    Cumulative weights give each choice an interval, and each row hashes to a point in one of them.
    Points are matched to intervals by an equi-join on equal-width buckets. Points are uniformly
    distributed, so the join is not skewed even when one choice has most of the weight.
    """
    weights = choices.filter(col(weight_col) > 0).selectExpr(
        choice_id, f"bigint({weight_col}) as stretch"
    )
    cumulative_weights, totals = with_running_total(
        weights, [choice_id], stretch_end="stretch", stretch_no="1"
    )
    total_weight = max(totals["stretch_end"], 1)
    num_buckets = max(totals["stretch_no"], MIN_BUCKETS)
    # Scale the weights up if their total is below the bucket count. This preserves their proportions.
    scale = -(-num_buckets // total_weight)
    bucket_width = total_weight * scale // num_buckets
    intervals = cumulative_weights.selectExpr(
        choice_id,
        f"(stretch_end - stretch) * {scale} as first_point",
        f"stretch_end * {scale} - 1 as last_point",
    )
    bucket_runs = intervals.selectExpr(
        "*",
        f"explode(sequence(first_point div {bucket_width}, last_point div {bucket_width}, {BUCKETS_PER_RUN})) as run",
    )
    bucketed_intervals = bucket_runs.repartition("run").selectExpr(
        "*",
        f"explode(sequence(run, least(run + {BUCKETS_PER_RUN - 1}, last_point div {bucket_width}))) as bucket",
    )
    points = df.withColumn("point", uniform_int(total_weight * scale, row_id, seed))
    join_condition = expr(
        f"point div {bucket_width} = bucket and point between first_point and last_point"
    )
    return points.join(bucketed_intervals, join_condition, "left").select(
        *df.columns, choice_id
    )


def mark_stratified_sample(
    df: DataFrame,
    row_id: str,
    stratum_col: str,
    keep_pct: Mapping[object, int],
    seed: int = 42,
) -> DataFrame:
    """Flag a stratified sample by adding `keep_pct` (sampling rate in percent) and `kept` (whether selected).

    Strata missing from `keep_pct` are kept in full. A row's selection depends only on the seed,
    its id and its stratum, and a smaller sample is always a subset of a larger one.
    """
    rates = [
        when(col(stratum_col).eqNullSafe(value), pct) for value, pct in keep_pct.items()
    ]
    with_rates = df.withColumn("keep_pct", coalesce(*rates, lit(100)))
    return with_rates.withColumn(
        "kept", uniform_int(100, row_id, seed) < col("keep_pct")
    )
