"""Product recommendations from association rules: "customers who bought X also bought Y"."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, row_number

from tillbook.learning.outlook import CUTOFF
from tillbook.operators.frames import alias_columns, union_all
from tillbook.operators.joins import SALT, repartition_with_salt, lookup
from tillbook.operators.ordered import (
    window_across_ranges,
    range_partition_groups,
    with_position,
)
from tillbook.operators.pairs import frequent_pairs
from tillbook.session import run_concurrently, limit_task_size
from tillbook.sources.parquet import stored_bytes
from tillbook.sources.scratch import checkpoint_rows, staged

# Rule thresholds: support as a customer count, and confidence as a percentage of the antecedent's buyers.
MIN_SUPPORT = 2
MIN_CONFIDENCE_PCT = 10

# Estimated size ratio of the shuffled votes to the stored purchase histories. Used only for task sizing.
VOTES_TO_HISTORY_RATIO = 32


def product_recommendations(
    sales: DataFrame, products: DataFrame, cutoff: date = CUTOFF, n: int = 5
) -> DataFrame:
    """For each buyer as of `cutoff`, recommend `n` products that only other customers have purchased.

    Each purchased product votes for the consequents of its association rules. Candidates are ranked by
    total votes, then by overall popularity. A customer gets fewer than `n` rows only if there are fewer
    than `n` eligible products.
    """
    with limit_task_size(sales.sparkSession, stored_bytes(sales) // 2):
        history = _build_purchase_histories(sales, products, cutoff)
    with limit_task_size(
        sales.sparkSession, VOTES_TO_HISTORY_RATIO * stored_bytes(history)
    ):
        return staged(_select_top_candidates(history, n))


def _select_top_candidates(history: DataFrame, n: int) -> DataFrame:
    buyer_counts = history.groupBy("product_id").agg(*alias_columns(buyers="count(*)"))
    votes, best_sellers = run_concurrently(
        history.sparkSession,
        [
            lambda: _compute_rule_votes(history),
            lambda: _get_popular_candidates(history, buyer_counts, n),
        ],
    )
    purchased = history.selectExpr("customer_id", "product_id", "true as owned")
    # Each customer's votes are summed in one or a few tasks, so only each task's top `n` reach the final ranking.
    candidates = (
        repartition_with_salt(
            union_all([votes, best_sellers, purchased]),
            "customer_id",
            row_id="product_id",
            keys_like=history,
        )
        .groupBy("customer_id", SALT, "product_id")
        .agg(
            *alias_columns(
                votes="sum(vote)",
                popularity="min(popularity)",
                owned="count(owned) > 0",
            )
        )
        .filter("not owned")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc_nulls_last("votes"), asc_nulls_last("popularity"), "product_id"
    )
    ranked = candidates.withColumn("rec_rank", row_number().over(rank_window))
    return ranked.filter(col("rec_rank") <= n).select(
        "customer_id", "rec_rank", "product_id"
    )


def _build_purchase_histories(
    sales: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return each customer's distinct catalog products, with `place` as the 1-based rank by first purchase date."""
    purchases = sales.filter("quantity > 0 and customer_id is not null").filter(
        col("transaction_date") <= cutoff
    )
    first_purchases = checkpoint_rows(
        purchases.groupBy("customer_id", "product_id").agg(
            *alias_columns(since="min(transaction_date)")
        )
    )
    catalog_purchases = lookup(
        first_purchases,
        products.select("product_id"),
        "product_id",
        row_id="customer_id",
        how="inner",
    )
    partition_cols = ["customer_id"]
    order_cols = ["since", "product_id"]
    ranked = window_across_ranges(
        range_partition_groups(catalog_purchases, partition_cols, order_cols),
        partition_cols,
        order_cols,
        running={"place": "1"},
    )
    return staged(ranked.select("customer_id", "product_id", "place"))


def _compute_rule_votes(history: DataFrame) -> DataFrame:
    """Return a `vote` for the consequent of each rule whose antecedent the customer has purchased.

    Pair counts are exact and use full histories. A vote is the rule's confidence minus the consequent's
    baseline purchase rate, in parts per million. Votes are integers, so their sum is order-independent.
    """
    basket_items = history.selectExpr("customer_id as group", "product_id as item")
    pairs = frequent_pairs(basket_items, MIN_SUPPORT, min_pct=MIN_CONFIDENCE_PCT)
    directed_pairs_expr = "stack(2, item_a, groups_a, item_b, groups_b, item_b, groups_b, item_a, groups_a)"
    vote_expr = "shared * 1000000 div buyers - other_buyers * 1000000 div all_groups"
    rules = (
        pairs.selectExpr(
            f"{directed_pairs_expr} as (product_id, buyers, other, other_buyers)",
            "shared",
            "all_groups",
        )
        .filter(f"100 * shared >= {MIN_CONFIDENCE_PCT} * buyers")
        .selectExpr("product_id", "other", f"{vote_expr} as vote")
        .filter("vote > 0")
    )
    matched_rules = lookup(
        history, staged(rules), "product_id", row_id="customer_id", how="inner"
    )
    return matched_rules.selectExpr("customer_id", "other as product_id", "vote")


def _get_popular_candidates(
    history: DataFrame, buyer_counts: DataFrame, n: int
) -> DataFrame:
    """Return the k + n most popular products for each customer with k products, so at least `n` are unpurchased."""
    ranked_products, _ = with_position(
        buyer_counts, [desc("buyers"), "product_id"], "popularity"
    )
    # A customer's first history row generates ranks 1 to n + 1, and each later row adds the next rank.
    candidate_ranks = history.selectExpr(
        "customer_id",
        f"explode(sequence(if(place = 1, 1, place + {n}), place + {n})) as popularity",
    )
    return lookup(
        candidate_ranks,
        ranked_products.drop("buyers"),
        "popularity",
        row_id="customer_id",
        how="inner",
    )
