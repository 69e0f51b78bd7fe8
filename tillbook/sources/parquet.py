"""Readers and writers for Parquet inputs and tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.schemas import INPUT_TABLES
from tillbook.session import run_concurrently
from tillbook.sources.outputs import replacing_writer

# Codec for the largest tables. Uses slightly more CPU than Spark's default and about a third less storage.
DENSE_CODEC = "zstd"


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the input table `<folder>/<table_name>.parquet`, which may be a file or a directory."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its columns in schema order, even if it is partitioned or empty."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*(f"`{name}`" for name in schema.names))
    )


def stored_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest source table in the query plan, or 0 if no size is known."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return max(
        {table.relation().sizeInBytes() for table in tables} - {unknown_size}, default=0
    )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    bloom_filters: Sequence[str] = (),
    dense: bool = False,
    deltas: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads it back.

    Point lookups on a column in `bloom_filters` skip row groups that do not contain the value. A `dense`
    table is compressed with `DENSE_CODEC`. `deltas` lists high-cardinality numeric columns, which use
    Parquet's delta encoding instead of dictionary encoding. Use it only for tables without decimals of
    precision above 18, as Spark's reader would then be unable to skip those values.
    """
    # Without adaptive sizing, a bloom filter takes a megabyte per row group.
    writer = replacing_writer(rows, path, partition_by).option(
        "parquet.bloom.filter.adaptive.enabled", True
    )
    for column in bloom_filters:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
    # The legacy format stores all decimals the same way as those with precision above 18.
    if (
        deltas
        and rows.sparkSession.conf.get("spark.sql.parquet.writeLegacyFormat").lower()
        != "true"
    ):
        writer = writer.option("parquet.writer.version", "v2")
        writer = writer.options(
            **{f"parquet.enable.dictionary#{column}": False for column in deltas}
        )
    writer.parquet(path, compression=DENSE_CODEC if dense else None)
    return read_table(rows.sparkSession, path, rows.schema)


def write_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    partition_by: Mapping[str, Sequence[str]] | None = None,
    dense: bool = False,
    deltas: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Concurrently overwrite `<folder>/<name>` with each table and return DataFrames that read them back."""
    write, partition_by, deltas = (
        partial(write_table, dense=dense),
        partition_by or {},
        deltas or {},
    )
    write_jobs = [
        partial(
            write,
            df,
            f"{folder}/{name}",
            partition_by.get(name, ()),
            deltas=deltas.get(name, ()),
        )
        for name, df in tables.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, write_jobs)))
