"""Refund allocation matches a sequential LIFO reference, even when one customer spans many partitions."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from tests.support import create_df, tuples
from tillbook.analytics.refunds import refund_allocation

COLUMNS = "transaction_date date, ingest_seq long, customer_id string, product_id string, quantity int"


def compute_expected_allocations(sales: list[tuple]) -> list[tuple]:
    refundable = {seq: quantity for _, seq, _, _, quantity in sales if quantity > 0}
    allocations = []
    for day, seq, customer, product, quantity in sorted(sales):
        unallocated = max(-quantity, 0)
        for purchase_date, purchase_seq, *ids, _ in (
            sorted(sales, reverse=True) if unallocated and customer else ()
        ):
            if (
                ids == [customer, product]
                and purchase_date <= day
                and (units := min(unallocated, refundable.get(purchase_seq, 0)))
            ):
                allocations.append(
                    (
                        seq,
                        purchase_seq,
                        customer,
                        product,
                        units,
                        (day - purchase_date).days,
                    )
                )
                refundable[purchase_seq] -= units
                unallocated -= units
        if unallocated:
            allocations.append((seq, None, customer, product, unallocated, None))
    return allocations


@pytest.mark.parametrize("seed", [1, 2])
def test_refunds_are_allocated_to_purchases_in_lifo_order(cluster, seed):
    rng = random.Random(seed)
    customers = ["house"] * 6 + ["c1", "c2", None]
    quantities = [1, 2, 3, 5, 0, -1, -2, -4] * 10 + [90, -120]
    sales = [
        (
            date(2024, 1, 1) + timedelta(rng.randrange(40)),
            seq,
            rng.choice(customers),
            "p1",
            rng.choice(quantities),
        )
        for seq in range(600)
    ]
    assert Counter(
        tuples(refund_allocation(create_df(cluster, COLUMNS, sales)))
    ) == Counter(compute_expected_allocations(sales))
