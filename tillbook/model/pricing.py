"""Pricing rules that derive the five receipt amounts from price, quantity and discount."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tillbook.functions.money import round_to_cents
from tillbook.operators.joins import lookup

# Sales tax rate, applied to the amount after discount.
TAX_RATE = Decimal("0.08")

# Receipt amount columns, in calculation order.
AMOUNTS = (
    "gross_amount",
    "discount_amount",
    "net_amount",
    "tax_amount",
    "total_amount",
)


def add_amounts(
    order_lines: DataFrame, tax_rate: Decimal = TAX_RATE, prefix: str = ""
) -> DataFrame:
    """Add the five amounts, named with `prefix`, from `unit_price`, `quantity` and `discount_percentage`.

    As at the till, each is rounded to cents before the next uses it. An amount is null if anything
    that it needs is null.
    """
    gross, discount, net, tax, total = (prefix + amount for amount in AMOUNTS)
    return (
        order_lines.withColumn(gross, round_to_cents("unit_price * quantity"))
        .withColumn(discount, round_to_cents(f"{gross} * discount_percentage * 0.01"))
        .withColumn(net, round_to_cents(f"{gross} - {discount}"))
        .withColumn(tax, round_to_cents(f"{net} * {tax_rate}BD"))
        .withColumn(total, round_to_cents(f"{net} + {tax}"))
    )


def price_lines(
    order_lines: DataFrame, products: DataFrame, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Price order lines at the catalogue's list price. Lines with an unknown product are kept with null amounts."""
    lines_with_price = lookup(
        order_lines,
        products.select("product_id", "unit_price"),
        "product_id",
        row_id="line_id",
    )
    return add_amounts(lines_with_price, tax_rate).select(
        "line_id",
        "product_id",
        "quantity",
        "unit_price",
        "gross_amount",
        "discount_percentage",
        *AMOUNTS[1:],
    )
