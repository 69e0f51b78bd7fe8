"""Table definitions for the streaming feed. Each table is stored under `<output>/<function name>`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook import schemas
from tillbook.analytics import measures
from tillbook.functions import dates, money
from tillbook.model import enrich, star
from tillbook.operators.frames import alias_columns, small_frame, union_all
from tillbook.operators.joins import lookup, prune_dimension
from tillbook.operators.sessions import merge_spans
from tillbook.schemas import DATE, INT, LONG, MONEY, TEXT, TIMESTAMP
from tillbook.sources.extracts import Extracts
from tillbook.sources.merge_table import ACTION, MergeTable, with_action
from tillbook.streaming.feed import LiveTable

# Number of zones (hash buckets on customer_id), so a small batch only needs to read a few of them.
CUSTOMER_ZONES = 2**14

# Sentinel zone for visits that span midnight. It cannot collide with a real epoch day.
_OVERNIGHT = 2**31 - 1

_DATETIME_COLUMNS = ("transaction_date", "transaction_time")


def all_live_tables(
    spark: SparkSession, output: str, masters: Extracts
) -> list[LiveTable]:
    """Return all live tables, to be updated by a single feed with shared transaction ID deduplication state."""
    return [
        fact_sales(spark, output, masters),
        hourly_store_revenue(spark, output),
        untimed_sales(spark, output),
        customer_lifetime_value(spark, output),
        customer_visits(spark, output),
        quality_monitor(spark, output, masters),
    ]


def fact_sales(spark: SparkSession, output: str, masters: Extracts) -> LiveTable:
    """Define the append-only, denormalized sales fact table, with `ingest_seq` and `transaction_id` first."""

    def build_facts(sales_df: DataFrame) -> DataFrame:
        parsed_df = enrich.parse_date_column(sales_df, "transaction_date")
        wide_df = star.denormalize_sales(
            parsed_df,
            _prune_masters(sales_df, masters),
            keys_like=sales_df,
            balanced=True,
        )
        return wide_df.select("ingest_seq", "transaction_id", *star.FACT_COLUMNS)

    schema = build_facts(small_frame(spark, [], schemas.DELIVERIES)).schema
    table = MergeTable(
        spark,
        f"{output}/fact_sales",
        schema,
        ["ingest_seq"],
        sort_by=["transaction_date"],
        dense=True,
    )
    return LiveTable(
        table,
        schemas.TRANSACTIONS.names,
        lambda batch_df: with_action(build_facts(batch_df.filter("is_sale")), "insert"),
    )


def hourly_store_revenue(
    spark: SparkSession, output: str, late_after_hours: int = 24
) -> LiveTable:
    """Define the table of transaction counts and revenue per store and clock hour.

    A late-arriving sale updates its event-time hour and is also counted in `late_transactions`.
    """
    schema = schemas.columns(
        store_id=TEXT,
        hour_start=TIMESTAMP,
        transactions=LONG,
        revenue=MONEY,
        late_transactions=LONG,
    )
    key = ["store_id", "hour_start"]
    table = MergeTable(
        spark,
        f"{output}/hourly_store_revenue",
        schema,
        key,
        zone="unix_date(date(hour_start))",
    )
    is_late = (
        f"received_at > transaction_datetime + interval {late_after_hours:d} hours"
    )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        sales_df = _timed_sales(batch_df)
        batch_totals_df = sales_df.groupBy(
            "store_id",
            *alias_columns(hour_start=dates.truncate_to_hour("transaction_datetime")),
        ).agg(
            *alias_columns(
                transactions="count(*)",
                revenue=measures.revenue(),
                late_transactions=f"count_if({is_late})",
            )
        )
        return _merge_totals(
            key,
            table.rows_for(batch_totals_df),
            batch_totals_df,
            transactions="sum(transactions)",
            revenue=money.total("revenue"),
            late_transactions="sum(late_transactions)",
        )

    return LiveTable(
        table,
        [*_DATETIME_COLUMNS, "store_id", "total_amount", "received_at"],
        compute_changes,
    )


def untimed_sales(spark: SparkSession, output: str) -> LiveTable:
    """Define the table of raw sales that cannot be assigned to an hour due to a missing or malformed date or time."""
    schema = schemas.columns(
        ingest_seq=LONG,
        transaction_id=TEXT,
        transaction_date=TEXT,
        transaction_time=TEXT,
        store_id=TEXT,
        total_amount=MONEY,
    )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        parsed_df = batch_df.filter("is_sale").withColumn(
            "day", dates.parse_date_strict("transaction_date")
        )
        return with_action(
            parsed_df.filter(
                dates.combine_date_time("day", "transaction_time").isNull()
            ),
            "insert",
        )

    return LiveTable(
        MergeTable(spark, f"{output}/untimed_sales", schema, key=["ingest_seq"]),
        schema.names,
        compute_changes,
    )


def customer_lifetime_value(spark: SparkSession, output: str) -> LiveTable:
    """Define the table of lifetime metrics per purchasing customer, matching `enrich.customer_lifetime_value`."""
    schema = schemas.columns(
        customer_id=TEXT,
        total_purchases=LONG,
        lifetime_value=MONEY,
        first_purchase=DATE,
        last_purchase=DATE,
        customer_tenure_days=INT,
    )
    zone_expr = f"pmod(hash(customer_id), {CUSTOMER_ZONES})"
    table = MergeTable(
        spark,
        f"{output}/customer_lifetime_value",
        schema,
        key=["customer_id"],
        zone=zone_expr,
    )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        batch_totals_df = enrich.customer_lifetime_value(_sales(batch_df))
        return _merge_totals(
            table.key,
            table.rows_for(batch_totals_df),
            batch_totals_df,
            total_purchases="sum(total_purchases)",
            lifetime_value=money.total("lifetime_value"),
            first_purchase="min(first_purchase)",
            last_purchase="max(last_purchase)",
            customer_tenure_days="datediff(max(last_purchase), min(first_purchase))",
        )

    return LiveTable(
        table, ["transaction_date", "customer_id", "total_amount"], compute_changes
    )


def customer_visits(
    spark: SparkSession, output: str, gap_minutes: int = 30
) -> LiveTable:
    """Define the visits table: sales sessionized by customer and store, with gaps of at most `gap_minutes`.

    A late-arriving sale may extend a visit or merge two. Existing visits within the session gap of a batch's
    sales are deleted and re-sessionized with those sales, so the table never contains a superseded visit.
    """
    session_key = ["customer_id", "store_id"]
    schema = schemas.columns(
        customer_id=TEXT,
        store_id=TEXT,
        visit_start=TIMESTAMP,
        visit_end=TIMESTAMP,
        transactions=LONG,
        revenue=MONEY,
    )
    zone_expr = f"if(date(visit_start) = date(visit_end), unix_date(date(visit_end)), {_OVERNIGHT})"
    table = MergeTable(
        spark,
        f"{output}/customer_visits",
        schema,
        key=[*session_key, "visit_start"],
        zone=zone_expr,
    )
    gap = f"interval {gap_minutes:d} minutes"

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        sales_df = _timed_sales(batch_df).dropna(subset=session_key)
        spans_df = sales_df.selectExpr(
            *session_key,
            "transaction_datetime as visit_start",
            "transaction_datetime as visit_end",
            "1L as transactions",
            "total_amount as revenue",
        )
        time_bounds_df = spans_df.groupBy(*session_key).agg(
            *alias_columns(
                since=f"min(visit_start) - {gap}", until=f"max(visit_end) + {gap}"
            )
        )
        days_expr = f"sequence(unix_date(date(visit_start - {gap})), unix_date(date(visit_end + {gap})))"
        existing_df = table.read(
            zones=spans_df.selectExpr(
                f"explode(array_append({days_expr}, {_OVERNIGHT}))"
            )
        )
        affected_df = existing_df.join(time_bounds_df, session_key).filter(
            "visit_end >= since and visit_start <= until"
        )
        visits_df = merge_spans(
            union_all([spans_df, affected_df]),
            session_key,
            "visit_start",
            "visit_end",
            gap_minutes,
            ["transactions", "revenue"],
        ).withColumn("revenue", money.round_to_cents("revenue"))
        return union_all(
            [with_action(affected_df, "delete"), with_action(visits_df, "insert")]
        )

    return LiveTable(
        table, [*_DATETIME_COLUMNS, *session_key, "total_amount"], compute_changes
    )


def quality_monitor(spark: SparkSession, output: str, masters: Extracts) -> LiveTable:
    """Define the table of data quality counts per received date. Redelivered rows fail only the duplicate check."""
    checks = {
        "received_rows": "true",
        "duplicate_rows": "not is_sale",
        "negative_amounts": "is_sale and total_amount < 0",
        "malformed_dates": "is_sale and has_malformed_date",
        "invalid_customers": "is_sale and listed_customer_id is null",
        "invalid_products": "is_sale and listed_product_id is null",
        "invalid_stores": "is_sale and listed_store_id is null",
    }
    schema = schemas.columns(received_date=DATE, **dict.fromkeys(checks, LONG))
    table = MergeTable(
        spark, f"{output}/quality_monitor", schema, key=["received_date"]
    )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        flagged_df = batch_df.withColumn(
            "has_malformed_date", dates.is_malformed_date("transaction_date")
        )
        for key, master_df in _prune_masters(batch_df, masters).masters().items():
            master_keys_df = master_df.selectExpr(key, f"true as listed_{key}")
            flagged_df = lookup(
                flagged_df, master_keys_df, key, row_id="ingest_seq", keys_like=batch_df
            )
        grouped_by_date = flagged_df.groupBy(
            *alias_columns(received_date="date(received_at)")
        )
        batch_totals_df = grouped_by_date.agg(
            *alias_columns(
                **{name: f"count_if({condition})" for name, condition in checks.items()}
            )
        )
        return _merge_totals(
            table.key,
            table.rows_for(batch_totals_df),
            batch_totals_df,
            **{name: f"sum({name})" for name in checks},
        )

    input_columns = [
        "transaction_date",
        "total_amount",
        "received_at",
        *masters.masters(),
    ]
    return LiveTable(table, input_columns, compute_changes)


def _prune_masters(batch_df: DataFrame, masters: Extracts) -> Extracts:
    """Prune the master tables for one batch to avoid shuffling all customers for every small batch."""
    customers_df, products_df, stores_df = (
        prune_dimension(master_df, batch_df, key)
        for key, master_df in masters.masters().items()
    )
    return Extracts.from_frames(batch_df, customers_df, products_df, stores_df)


def _sales(batch_df: DataFrame) -> DataFrame:
    return enrich.parse_date_column(batch_df.filter("is_sale"), "transaction_date")


def _timed_sales(batch_df: DataFrame) -> DataFrame:
    return enrich.add_datetime(_sales(batch_df)).filter(
        "transaction_datetime is not null"
    )


def _merge_totals(
    key: Sequence[str],
    existing_df: DataFrame,
    batch_totals_df: DataFrame,
    **aggregations: Column | str,
) -> DataFrame:
    """Return upserts that merge a batch's totals with the existing totals for the same keys."""
    action_agg = {ACTION: f"if(count({ACTION}) > 0, 'update', 'insert')"}
    return (
        union_all([batch_totals_df, with_action(existing_df, "update")])
        .groupBy(*key)
        .agg(*alias_columns(**aggregations, **action_agg))
    )
