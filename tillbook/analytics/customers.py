"""Customer analytics: top customers, loyalty tiers, cohort retention and linked accounts."""

import string

from pyspark.sql import DataFrame

from tillbook.analytics import measures
from tillbook.functions import dates, money
from tillbook.model.enrich import customer_lifetime_value
from tillbook.operators.components import connected_components
from tillbook.operators.frames import alias_columns, top_n
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import with_position
from tillbook.session import run_concurrently
from tillbook.sources.scratch import checkpoint_rows, staged


def top_customers(sales: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` customers in `customers` by lifetime value."""
    spend = _with_spend(customers.select("customer_id", "customer_name"), sales).drop(
        "is_buyer"
    )
    return top_n(
        spend,
        measures.order_by_amount_desc("lifetime_value", "customer_id"),
        n,
        "value_rank",
    )


def loyalty_tier_performance(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customer and buyer counts and the total, mean and exact median lifetime value per loyalty tier.

    Spark's `median` would hold a whole tier in one task's memory. Instead, customers get a global row
    number ordered by tier and value, and each tier is joined to its middle rows on that number.
    """
    spend = _with_spend(customers.select("customer_id", "customer_segment"), sales)
    ranked, _ = with_position(
        spend, ["customer_segment", "lifetime_value", "customer_id"], "position"
    )
    tier_stats = ranked.groupBy("customer_segment").agg(
        *alias_columns(
            customers="count(*)",
            buyers="count_if(is_buyer)",
            total_value=money.total("lifetime_value"),
            avg_lifetime_value=money.mean("lifetime_value"),
            ends="min(position) + max(position)",
        )
    )
    median_rows = tier_stats.selectExpr(
        "*", "explode(array(ends div 2, (ends + 1) div 2)) as position"
    ).join(ranked.select("position", "lifetime_value"), "position")
    group_columns = tier_stats.drop("ends").columns
    return median_rows.groupBy(*group_columns).agg(
        *alias_columns(median_lifetime_value=money.mean("lifetime_value"))
    )


def _with_spend(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `is_buyer`, `total_purchases` and `lifetime_value` to customers; both metrics are 0 for non-buyers."""
    return customers.join(customer_lifetime_value(sales), "customer_id", "left").select(
        *customers.columns,
        *alias_columns(
            is_buyer="total_purchases is not null",
            total_purchases="coalesce(total_purchases, 0)",
            lifetime_value=money.round_to_cents("coalesce(lifetime_value, 0)"),
        ),
    )


def sales_by_historic_tier(sales: DataFrame) -> DataFrame:
    """Aggregate sales by year and point-in-time loyalty tier, as added by `history.add_historic_tier`.

    Grouping by the current tier would attribute to Gold everything its members spent in earlier tiers.
    """
    return sales.groupBy("year", "had_account", "historic_segment").agg(
        *alias_columns(
            transactions="count(*)",
            customers="count(distinct customer_id)",
            revenue=measures.revenue(),
            avg_transaction_value=measures.mean_value(sales),
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly retention and revenue by first-purchase cohort, omitting months with no activity."""
    activity = (
        sales.dropna(subset=["customer_id", "transaction_date"])
        .groupBy(
            "customer_id", *alias_columns(month=dates.month_start("transaction_date"))
        )
        .agg(*alias_columns(spend="sum(total_amount)"))
        .selectExpr("*", "min(month) over (partition by customer_id) as cohort")
    )
    cohort_months = activity.groupBy("cohort", "month").agg(
        *alias_columns(active_customers="count(*)", revenue=money.total("spend"))
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    with_cohort_size = cohort_months.selectExpr(
        "*", "max(active_customers) over (partition by cohort) as cohort_size"
    )
    return with_cohort_size.select(
        *alias_columns(
            cohort_month=dates.year_month("cohort"),
            months_since="(year(month) - year(cohort)) * 12 + month(month) - month(cohort)",
        ),
        "cohort_size",
        "active_customers",
        money.percent("active_customers", "cohort_size").alias("retention_pct"),
        "revenue",
    )


def linked_customer_accounts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Link accounts by shared email or phone and return each with its group's id, size and lifetime value.

    Links are transitive, so each group is a connected component. `group_id` is its lowest customer id.
    """
    components, spend = run_concurrently(
        sales.sparkSession,
        [
            lambda: connected_components(
                checkpoint_rows(_build_shared_contact_edges(customers))
            ).toDF("customer_id", "linked_to"),
            lambda: checkpoint_rows(
                _with_spend(customers.select("customer_id"), sales)
            ),
        ],
    )
    accounts = staged(spend.join(components, "customer_id", "left"))
    linked_groups = accounts.filter("linked_to is not null").groupBy("linked_to")
    group_totals = linked_groups.agg(
        *alias_columns(accounts="count(*)", value=money.total("lifetime_value"))
    )
    return lookup(accounts, group_totals, "linked_to", row_id="customer_id").selectExpr(
        "customer_id",
        "coalesce(linked_to, customer_id) as group_id",
        "coalesce(accounts, 1) as group_size",
        "coalesce(value, lifetime_value) as group_lifetime_value",
    )


def _build_shared_contact_edges(customers: DataFrame) -> DataFrame:
    """Build an edge from each account to the lowest customer id with the same email or phone.

    This yields at most one edge per account and contact, even if thousands share a placeholder number.
    """
    email = f"translate(trim(email), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    phone = "regexp_replace(phone, '[^0-9]', '')"
    contacts = customers.selectExpr(
        "customer_id",
        f"explode(array('email:' || {email}, 'phone:' || {phone})) as contact",
    ).filter("contact not in ('email:', 'phone:')")
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(*alias_columns(lowest="min(customer_id)", holders="count(*)"))
        .filter("holders > 1")
    )
    edges = lookup(
        contacts,
        shared_contacts.drop("holders"),
        "contact",
        row_id="customer_id",
        how="inner",
    )
    return edges.filter("customer_id != lowest").selectExpr(
        "customer_id as a", "lowest as b"
    )
