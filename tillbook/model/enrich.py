"""Deduplicate raw transactions and enrich them with calendar, profit and customer metrics.

Only duplicates are removed. Refunds, undated sales and sales with unknown ids are retained so that
totals reconcile with the point-of-sale data; the quality checks report them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, month, quarter, weekofyear, year
from pyspark.sql.types import DateType

from tillbook.functions import dates, money
from tillbook.model.rollups import over
from tillbook.operators.dedup import first_per_key, split_by_key_condition
from tillbook.operators.frames import alias_columns
from tillbook.sources.scratch import staged


def dedup_transactions(
    raw_transactions: DataFrame, whole_rows: bool = False
) -> DataFrame:
    """Return the first ingested row of each transaction, unchanged. Null ids are treated as a single id.

    Set `whole_rows` when reading most columns. Duplicates are then detected in an id-only pass, so
    the remaining rows are neither sorted nor shuffled.
    """
    if not whole_rows:
        return first_per_key(raw_transactions, ["transaction_id"], "ingest_seq")
    possible_duplicates, unique_rows = split_by_key_condition(
        raw_transactions, ["transaction_id"], having="count(*) > 1"
    )
    return unique_rows.unionByName(dedup_transactions(possible_duplicates))


def filter_first_deliveries(
    subset: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Filter a subset of the raw transactions to the rows that `dedup_transactions` would keep.

    For a small subset, filtering before deduplicating shuffles only two columns of the full table.
    The subset is staged because Spark cannot estimate the filter's selectivity.
    """
    first_ingested = raw_transactions.groupBy("transaction_id").agg(
        *alias_columns(ingest_seq="min(ingest_seq)")
    )
    return staged(subset).join(first_ingested.select("ingest_seq"), "ingest_seq")


def parse_date_column(df: DataFrame, column: str) -> DataFrame:
    """Parse a string column as yyyy-MM-dd dates; invalid values become null. Date columns are left unchanged."""
    if isinstance(df.schema[column].dataType, DateType):
        return df
    return df.withColumn(column, dates.parse_date_strict(column))


def add_datetime(sales: DataFrame) -> DataFrame:
    """Add `transaction_datetime`, the wall-clock timestamp of the sale."""
    return sales.withColumn(
        "transaction_datetime",
        dates.combine_date_time("transaction_date", "transaction_time"),
    )


def add_calendar(sales: DataFrame, date_column: str = "transaction_date") -> DataFrame:
    """Add year, month, quarter, weekday name and ISO week.

    The year is the calendar year, not the ISO week-numbering year: 2022-01-01 has
    year 2022 and week 52.
    """
    return sales.withColumns(
        {
            "year": year(date_column),
            "month": month(date_column),
            "quarter": quarter(date_column),
            "day_of_week": dates.day_name(date_column),
            "week_of_year": weekofyear(date_column),
        }
    )


def add_profit(sales: DataFrame) -> DataFrame:
    """Add `cost_total`, `profit` and `profit_margin` (percent of the net amount) from `cost_price`."""
    # Row-level decimals are narrow enough for plain division to keep 16 decimal places, at half the cost of `percent`.
    return (
        sales.withColumn("cost_total", money.round_to_cents("cost_price * quantity"))
        .withColumn("profit", money.round_to_cents("net_amount - cost_total"))
        .withColumn(
            "profit_margin",
            money.round_to_cents("try_divide(profit * 100, net_amount)"),
        )
    )


def customer_lifetime_value(sales: DataFrame) -> DataFrame:
    """Compute purchase count, total spend, first and last purchase date and tenure per customer.

    Metrics are historical, not predictive. Ids missing from the customer table are included; null ids are not.
    """
    first_date = over(sales, "min(transaction_date)")
    last_date = over(sales, "max(transaction_date)")
    metrics = alias_columns(
        total_purchases=over(sales, "count(transaction_id)"),
        lifetime_value=money.sum_or_zero("total_amount"),
        first_purchase=first_date,
        last_purchase=last_date,
        customer_tenure_days=f"datediff({last_date}, {first_date})",
    )
    return sales.filter("customer_id is not null").groupBy("customer_id").agg(*metrics)


def enrich_customers(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Parse each customer's registration date and add lifetime metrics. Purchase count and value default to 0."""
    joined = parse_date_column(customers, "registration_date").join(
        customer_lifetime_value(sales), "customer_id", "left"
    )
    return joined.withColumns(
        {
            "total_purchases": expr("coalesce(total_purchases, 0)"),
            "lifetime_value": money.round_to_cents("coalesce(lifetime_value, 0)"),
        }
    )


def date_dimension(sales: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct sale dates, ascending. Nulls are excluded as `date` is the key."""
    sale_dates = (
        sales.selectExpr("transaction_date as date")
        .filter("date is not null")
        .distinct()
    )
    return (
        add_calendar(sale_dates, "date")
        .select(
            "date",
            "year",
            "quarter",
            "month",
            dates.month_name("month").alias("month_name"),
            "day_of_week",
            "week_of_year",
            *alias_columns(
                quarter_name="'Q' || quarter",
                day_type="if(weekday(date) >= 5, 'Weekend', 'Weekday')",
            ),
        )
        .orderBy("date")
    )
