"""LIFO allocation of refunded units to their original purchases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillbook.operators.frames import union_all
from tillbook.operators.joins import lookup
from tillbook.operators.stacks import match_lifo
from tillbook.sources.scratch import staged

_KEY = ("customer_id", "product_id")


def refund_allocation(sales: DataFrame) -> DataFrame:
    """Return one row per matched refund and purchase, with the allocated `units` and `days_held`.

    Refunds are processed in date and `ingest_seq` order. Each is matched last in, first out (LIFO) to the
    remaining units of purchases with the same customer and product, dated on or before the refund date.
    A refund's unmatched units, for example due to a missing id or date, form one row with a null `purchase_seq`.
    """
    transactions = staged(
        sales.filter("quantity != 0").select(
            *_KEY, "transaction_date", "ingest_seq", "quantity"
        )
    )
    is_matchable = " and ".join(
        f"{column} is not null" for column in (*_KEY, "transaction_date")
    )
    matchable = transactions.filter(is_matchable).withColumns(
        {"pair": struct(*_KEY), "is_refund": col("quantity") < 0}
    )
    refund_keys = staged(matchable.filter("is_refund").select("pair").distinct())
    candidates = lookup(
        matchable, refund_keys, "pair", row_id="ingest_seq", how="inner"
    )
    allocations = match_lifo(
        candidates, _KEY, ["transaction_date", "is_refund", "ingest_seq"], "quantity"
    ).selectExpr(
        "withdrawal.ingest_seq as refund_seq",
        "deposit.ingest_seq as purchase_seq",
        *_KEY,
        "units",
        "datediff(withdrawal.transaction_date, deposit.transaction_date) as days_held",
    )
    unmatchable = transactions.filter(f"quantity < 0 and not ({is_matchable})")
    return union_all(
        [
            allocations,
            unmatchable.selectExpr(
                "ingest_seq as refund_seq", *_KEY, "-bigint(quantity) as units"
            ),
        ]
    )
