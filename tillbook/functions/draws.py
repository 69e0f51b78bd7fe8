"""Deterministic pseudorandom values.

Each value is a hash of a seed and the row id. Unlike `rand`, it does not depend on partitioning,
row order or other rows, and a retried task produces the same values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def uniform_int(upper_bound: int, row_id: str, seed: int) -> Column:
    """Return a uniformly distributed integer from 0 to `upper_bound` - 1."""
    return expr(f"pmod(xxhash64({seed:d}L, {row_id}), {upper_bound:d}L)")
