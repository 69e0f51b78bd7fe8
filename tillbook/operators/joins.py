"""Many-to-one joins that handle skewed join keys."""

import math
from collections import defaultdict
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    last,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.frames import union_all
from tillbook.sources.scratch import staged

SALT = "join_salt"
SAMPLE_FRACTION = 0.01

# A hot key's salt buckets are sized so that this many fill an average task.
SALTS_PER_TASK = 4

# Any key beyond this limit has under 0.01% of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

# Number of rows to sample for each key that fits in a dimension's hot subset.
SAMPLED_PER_KEY = 10


class HotKeys:
    """Detects skewed keys that need salting. All `columns` are sampled in one pass, on first use."""

    def __init__(self, rows: DataFrame, *columns: str):
        self.rows, self.columns = rows, columns

    @cached_property
    def hashes(self) -> dict[str, dict[int, list[int]]]:
        """Hashes of the hot keys, including null keys, by column and salt count (a power of two)."""
        total_salts = SALTS_PER_TASK * int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sample = self.rows.select(*self.columns).sample(SAMPLE_FRACTION, seed=0)
        keys = sample.select(
            posexplode(array(*map(xxhash64, self.columns))).alias("column", "key")
        )
        # Each column's subtotal row has a null hash, holds the sample size and sorts first.
        counts = keys.groupingSets(
            [["column"], ["column", "key"]], "column", "key"
        ).count()
        top_counts = counts.orderBy(desc("count"), "key").take(
            len(self.columns) * (1 + min(total_salts, MAX_HOT_KEYS))
        )
        hot_hashes = {column: defaultdict(list) for column in self.columns}
        for column_index, key_hash, count in top_counts:
            num_salts = math.ceil(total_salts * count / top_counts[0]["count"])
            if key_hash is not None and num_salts > 1:
                hot_hashes[self.columns[column_index]][
                    1 << (num_salts - 1).bit_length()
                ].append(key_hash)
        return hot_hashes


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: str,
    row_id: str,
    how: str = "left",
    keys_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Enrich `rows` with a dimension's columns using a left or inner join.

    A dimension within the session's broadcast threshold is broadcast. Otherwise both sides are shuffled,
    and hot keys are salted by `row_id`, a high-cardinality expression. Hot keys are detected in a
    sample of `keys_like`; pass the stored table behind `rows` if `rows` is expensive to compute,
    or its `HotKeys` to reuse one sample across several joins.
    """
    columns = rows.columns + [column for column in dimension.columns if column != on]
    if fits_broadcast(dimension):
        return rows.join(broadcast(dimension), on, how).selectExpr(*columns)
    salted_rows, replicated_dimension = _salt_hot_keys(
        rows, dimension, on, row_id, keys_like
    )
    return salted_rows.join(replicated_dimension, [on, SALT], how).selectExpr(*columns)


def select_hot_subset(
    dimension: DataFrame, rows: DataFrame, on: str
) -> DataFrame | None:
    """Return a broadcastable subset of a large dimension, using the most frequent keys in a sample of `rows`.

    Each selected key keeps all its dimension rows. Returns None if nothing can be broadcast.
    """
    threshold = _broadcast_limit(dimension)
    max_keys = (
        dimension.count() * threshold // _estimated_bytes(dimension)
        if threshold > 0
        else 0
    )
    if not max_keys:
        return None
    sample = rows.select(on).sample(
        min(SAMPLED_PER_KEY * max_keys / max(rows.count(), 1), 1.0), seed=0
    )
    hot_keys = sample.groupBy(on).count().orderBy(desc("count"), on).limit(max_keys)
    return staged(dimension.join(broadcast(hot_keys), on, "left_semi"))


def lookup_cold_keys(
    rows: DataFrame,
    dimension: DataFrame,
    hot_subset: DataFrame,
    on: str,
    row_id: str,
    keys_like: DataFrame | HotKeys,
) -> DataFrame:
    """Run a `lookup` that shuffles only the rows whose key is not in `hot_subset` (see `select_hot_subset`).

    Hot-key rows get nulls, which add very little to later shuffles, until `fill_hot_keys` populates them.
    """
    hot_keys = broadcast(hot_subset.select(on))
    cold_rows = lookup(
        rows.join(hot_keys, on, "left_anti"), dimension, on, row_id, keys_like=keys_like
    )
    return union_all([cold_rows, rows.join(hot_keys, on, "left_semi")])


def fill_hot_keys(rows: DataFrame, hot_subset: DataFrame, on: str) -> DataFrame:
    """Populate the rows that `lookup_cold_keys` skipped with values from `hot_subset`, without a shuffle."""
    aliases = {
        column: f"frequent_{column}" for column in hot_subset.columns if column != on
    }
    joined = rows.join(broadcast(hot_subset.withColumnsRenamed(aliases)), on, "left")
    return joined.withColumns(
        {column: coalesce(column, aliases[column]) for column in aliases}
    ).select(*rows.columns)


def prune_dimension(dimension: DataFrame, rows: DataFrame, on: str) -> DataFrame:
    """Filter a large dimension to the keys in `rows`, if they fit a broadcast, so that a `lookup` shuffles less."""
    keys = rows.select(on)
    if fits_broadcast(dimension) or not fits_broadcast(keys):
        return dimension
    return dimension.join(broadcast(keys), on, "left_semi")


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    on: str,
    at: str,
    valid_from: str,
    row_id: str,
    keys_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join each row to the history entry that was effective for its key on the date `at`.

    `history` has at most one entry per key and `valid_from` date; null means "from the beginning".
    Rows with a null key or date, or dated before the first entry, get nulls.

    Rows and entries are sorted into one timeline per key and the entries are forward-filled, so no
    row is ever compared with more than one entry. Hot keys are salted as in `lookup`, and their
    entries are replicated for each salt. The limit of one entry per day bounds the size of each copy.
    """
    value_cols = [
        column for column in history.columns if column not in (on, valid_from)
    ]
    entries = history.filter(isnotnull(on)).select(
        on, col(valid_from).alias(at), struct(*value_cols).alias("entry")
    )
    timeline = union_all(_salt_hot_keys(rows, entries, on, row_id, keys_like))
    running_window = (
        Window.partitionBy(on, SALT)
        .orderBy(at, isnull("entry"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_entry = when(
        isnotnull(at), last("entry", ignorenulls=True).over(running_window)
    )
    return (
        timeline.withColumn("in_force", effective_entry)
        .filter("entry is null")
        .select(*rows.columns, "in_force.*")
    )


def fits_broadcast(df: DataFrame, num_partitions: int = 1) -> bool:
    """Whether Spark's size estimate, divided into `pieces`, is within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimated_bytes(df) <= _broadcast_limit(df) * num_partitions


def hint_hash_join_if_small(dimension: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid a sort if the dimension's partitions are small. Expects one row per key."""
    num_partitions = int(
        dimension.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        dimension.hint("shuffle_hash")
        if fits_broadcast(dimension, num_partitions)
        else dimension
    )


def repartition_with_salt(
    rows: DataFrame, on: str, row_id: str, keys_like: DataFrame | HotKeys | None = None
) -> DataFrame:
    """Repartition by the key and a new `SALT` column, which splits hot keys as in `lookup`."""
    return _salt_hot_keys(rows, rows, on, row_id, keys_like)[0].repartition(on, SALT)


def _broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _salt_hot_keys(
    rows: DataFrame,
    other: DataFrame,
    on: str,
    row_id: str,
    keys_like: DataFrame | HotKeys | None,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in `rows` and replicate the matching rows of `other` for each salt.

    The sample affects only how the work is distributed, never the join result.
    """
    if not isinstance(keys_like, HotKeys):
        keys_like = HotKeys(rows if keys_like is None else keys_like, on)
    # Hash the key as the same type on both sides, or an int and an equal bigint would get different salts.
    hash_expr = f"xxhash64(try_cast({on} as {rows.schema[on].dataType.simpleString()}))"
    # Spark turns a long `in` list into a hash set, so a row costs one probe for each of the few salt counts.
    num_salts_expr = "1"
    for num_salts, hashes in sorted(keys_like.hashes[on].items()):
        num_salts_expr = f"if({hash_expr} in ({', '.join(f'{key_hash}L' for key_hash in hashes)}), {num_salts}, {num_salts_expr})"
    salt = expr(f"int(pmod(xxhash64({row_id}), {num_salts_expr}))")
    all_salts = expr(f"explode(sequence(0, {num_salts_expr} - 1))")
    return rows.withColumn(SALT, salt), other.withColumn(SALT, all_salts)
