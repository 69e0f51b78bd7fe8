"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias columns or SQL expressions with their keyword names, for use in `select`, `groupBy` and `agg`."""
    return [
        (
            F.expr(f"{column} as `{name}`")
            if isinstance(column, str)
            else column.alias(name)
        )
        for name, column in columns.items()
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from re-evaluating an expensive expression.

    Spark pushes filters through a projection by inlining it, but not through an `explode`.
    """
    return df.withColumn(name, explode(array(expr)))


def pad_with_labels(df: DataFrame, column: str, labels: Iterable[str]) -> DataFrame:
    """Append an otherwise null row per label, so that grouping by `column` includes labels with no data."""
    single_row = df.sparkSession.range(0, 1, numPartitions=1)
    return union_all([df, single_row.select(explode(lit(list(labels))).alias(column))])


def null_safe_key_match(
    left_alias: str, right_alias: str, key: Sequence[str]
) -> Column:
    """Build a null-safe equality join condition between two DataFrame aliases."""
    return F.expr(
        " and ".join(
            f"{left_alias}.{column} <=> {right_alias}.{column}" for column in key
        )
    )


def small_frame(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is read without starting Python workers."""
    if not rows:
        null_exprs = (
            f"cast(null as {field.dataType.simpleString()}) as {field.name}"
            for field in schema
        )
        return spark.range(1).selectExpr(*null_exprs).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_column: str
) -> DataFrame:
    """Return the top `n` rows with a 1-based rank. Each task emits only its local top `n`."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        rank_column, row_number().over(Window.orderBy(*order_by))
    ).orderBy(rank_column)
