"""Deduplication by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillbook.operators.frames import alias_columns
from tillbook.sources.scratch import staged

# Maximum Bloom filter size in 64-bit words. With five million keys the false positive rate is about 1 in 70.
FILTER_WORDS = 2**20


def first_per_key(rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key by the SQL `order_by`, such as 'changed_at desc'. Null keys form one group.

    Spark also applies the `row_number` filter before the shuffle, so each task emits one row per key
    regardless of skew. Columns unused downstream are pruned from both the scan and the shuffle.
    """
    row_number_expr = f"row_number() over (partition by {', '.join(key)} order by {order_by}) as copy_no"
    return rows.selectExpr("*", row_number_expr).filter("copy_no = 1").drop("copy_no")


def split_by_key_condition(
    rows: DataFrame,
    key: Sequence[str],
    having: str,
    store: Callable[[DataFrame], DataFrame] = staged,
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into two DataFrames without shuffling them. Rows with the same key stay together.

    The first contains every key that satisfies the SQL aggregate condition `having`, plus false positives.
    Only the keys are shuffled. Matching keys are added to a Bloom filter, which `store` materializes and
    which is always small enough to broadcast: a saturated filter only produces more false positives.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    matching_keys = (
        rows.groupBy(*key).agg(*alias_columns(is_wanted=having)).filter("is_wanted")
    )
    bloom = store(
        matching_keys.groupBy(*alias_columns(filter_word=word_index)).agg(
            *alias_columns(filter_bits=f"bit_or({mask})")
        )
    )
    might_contain = expr(
        f"{word_index} = filter_word and (filter_bits | {mask}) = filter_bits"
    )
    return rows.join(broadcast(bloom), might_contain, "left_semi"), rows.join(
        broadcast(bloom), might_contain, "left_anti"
    )
