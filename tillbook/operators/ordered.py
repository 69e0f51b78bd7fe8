"""Exact window functions over groups that are too large for one task.

Spark evaluates a window partition in a single task. Here the rows are first range-partitioned into
ranges of roughly equal size. Each range is processed independently, and only one summary row per
range is needed to combine the results. The range boundaries never affect a result.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillbook.operators.frames import alias_columns, null_safe_key_match
from tillbook.sources.scratch import checkpoint_rows

RANGE = "range_no"
AT_BOUNDARY = "at_cut"

# The lower 33 bits of the generated id are the row's zero-based index within its partition.
MAX_PARTITION_ROWS = 2**33
ROW_IN_PARTITION = f"(monotonically_increasing_id() % {MAX_PARTITION_ROWS})"

Order = Sequence[Column | str]


def range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition the rows and add a `range_no` that increases with `order_by`.

    The boundaries come from a sample and could differ between evaluations, so the result is checkpointed.
    """
    return checkpoint_rows(
        df.repartitionByRange(*order_by).withColumn(RANGE, spark_partition_id())
    )


def with_position(
    df: DataFrame, order_by: Order, output_col: str
) -> tuple[DataFrame, int]:
    """Add `row_number() over (order by ...)` as a long column, and return the result and its row count.

    `order_by` must have no ties.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ranges = checkpoint_rows(
        sorted_df.selectExpr(
            "*",
            f"spark_partition_id() as {RANGE}",
            f"{ROW_IN_PARTITION} as {output_col}",
        )
    )
    sizes = _sums_per_range(ranges, {"size": "1"})["size"]
    return ranges.withColumn(
        output_col, _range_offset(sizes) + F.expr(f"{output_col} + 1")
    ).drop(RANGE), sum(sizes)


def with_running_total(
    df: DataFrame, order_by: Order, **amounts: str
) -> tuple[DataFrame, dict[str, int | Decimal]]:
    """Add a `sum(amount) over (order by ...)` column per keyword, and return the result and the grand totals.

    `order_by` must have no ties, and the amounts must be non-null integers or decimals.
    """
    ranges = range_partition(df, order_by)
    sums = _sums_per_range(ranges, amounts)
    window = (
        Window.partitionBy(RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = {
        name: F.sum(F.expr(amount)).over(window) + _range_offset(sums[name])
        for name, amount in amounts.items()
    }
    return ranges.withColumns(running).drop(RANGE), {
        name: sum(values) for name, values in sums.items()
    }


def tile(position: str, row_count: int, num_tiles: int) -> Column:
    """Compute SQL's `ntile` from a one-based position: tiles are near-equal in size, with larger ones first."""
    tile_size, remainder = divmod(row_count, num_tiles)
    upper_bounds = (
        tile_no * tile_size + min(tile_no, remainder) for tile_no in range(1, num_tiles)
    )
    return F.expr(
        " + ".join(["1", *(f"int({position} > {bound})" for bound in upper_bounds)])
    )


def range_partition_groups(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply `range_partition` by `key` and `order_by`, flagging keys that may span ranges in `at_cut`.

    Only a range's last key can continue into the next range, so each range contributes at most one such key.
    """
    ranges = range_partition(df, [*key, *order_by])
    key_struct = struct(*key)
    last_keys = (
        ranges.groupBy(RANGE)
        .agg(xxhash64(F.max(key_struct)).alias("last_key"))
        .drop(RANGE)
        .distinct()
    )
    joined = ranges.join(
        broadcast(last_keys), xxhash64(key_struct) == col("last_key"), "left"
    )
    return joined.withColumn(AT_BOUNDARY, isnotnull("last_key")).drop("last_key")


def window_across_ranges(
    ranges: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute `lag`, `lead` and running `sum` per `key`, ordered by `order_by`, for groups of any size.

    `ranges` comes from `range_partition_groups` and may have been filtered since. Each mapping goes from
    an output column name to a non-null expression.
    """
    local_window = Window.partitionBy(*key, RANGE, AT_BOUNDARY).orderBy(*order_by)
    cross_range_window = Window.partitionBy(*key).orderBy(RANGE)
    sort_key = struct(*order_by)
    local_cols, carry_cols, combined_cols = {}, {}, {}
    for name, expr in (previous or {}).items():
        local_cols[name] = lag(F.expr(expr)).over(local_window)
        carry_cols[name] = lag(max_by(F.expr(expr), sort_key)).over(cross_range_window)
        combined_cols[name] = f"coalesce(local.{name}, carried.{name})"
    for name, expr in (following or {}).items():
        local_cols[name] = lead(F.expr(expr)).over(local_window)
        carry_cols[name] = lead(min_by(F.expr(expr), sort_key)).over(cross_range_window)
        combined_cols[name] = f"coalesce(local.{name}, carried.{name})"
    for name, expr in (running or {}).items():
        local_cols[name] = F.sum(F.expr(expr)).over(
            local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        carry_cols[name] = F.sum(F.sum(F.expr(expr))).over(
            cross_range_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        combined_cols[name] = f"local.{name} + coalesce(carried.{name}, 0)"
    # At most two rows per range: one for its first key and one for its last.
    boundaries = (
        ranges.filter(AT_BOUNDARY)
        .groupBy(RANGE, *key)
        .agg(*alias_columns(**carry_cols))
    )
    return (
        ranges.withColumns(local_cols)
        .alias("local")
        .join(
            broadcast(boundaries).alias("carried"),
            null_safe_key_match("local", "carried", [RANGE, *key]),
            "left",
        )
        .select(
            *(f"local.{column}" for column in ranges.columns),
            *alias_columns(**combined_cols),
        )
    )


def _sums_per_range(ranges: DataFrame, amounts: Mapping[str, str]) -> dict[str, list]:
    """Collect each amount's sums, indexed by range number. There is at most one range per shuffle partition."""
    sums = alias_columns(**{name: f"sum({amount})" for name, amount in amounts.items()})
    sums_by_range = {
        row[RANGE]: row for row in ranges.groupBy(RANGE).agg(*sums).collect()
    }
    range_numbers = range(max(sums_by_range, default=0) + 1)
    return {
        name: [
            sums_by_range[i][name] if i in sums_by_range else 0 for i in range_numbers
        ]
        for name in amounts
    }


def _range_offset(sums: list) -> Column:
    """Return the total of all ranges preceding the current row's range."""
    return F.expr(f"array({', '.join(map(str, accumulate(sums, initial=0)))})[{RANGE}]")
