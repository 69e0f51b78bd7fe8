"""Exact decimal arithmetic for monetary amounts.

Amounts are decimals throughout, so totals do not depend on partitioning.
Quotients are rounded once, half away from zero, and division by zero returns null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def round_to_cents(amount: str) -> Column:
    """Round an amount to cents."""
    return expr(f"cast({amount} as decimal(18,2))")


def total(amount: str) -> Column:
    """Sum the non-null amounts; return null if there are none."""
    return round_to_cents(f"sum({amount})")


def sum_or_zero(amount: str) -> Column:
    """Sum the non-null amounts; return 0 if there are none."""
    return round_to_cents(f"coalesce(sum({amount}), 0)")


def mean(amount: str) -> Column:
    """Average the non-null amounts. Spark's `avg` would round to six decimal places first."""
    return ratio(f"sum({amount})", f"count({amount})")


def ratio(numerator: str, denominator: str, places: int = 2) -> Column:
    """Divide decimals or integers, rounding correctly regardless of their precision.

    Decimal division rounds to as few as six places, which can cause double rounding errors.
    Truncating the quotient to `places` + 1 decimal places before rounding avoids them.
    """
    scale_factor = 10 ** (places + 1)
    scaled_quotient = f"(({numerator}) * {scale_factor}L) div nullif({denominator}, 0)"
    return expr(
        f"cast(({scaled_quotient}) * 1e-{places + 1}BD as decimal(18,{places}))"
    )


def percent(part: str, whole: str, places: int = 2) -> Column:
    """Return `part` as a percentage of `whole`."""
    return ratio(f"({part}) * 100L", whole, places)
