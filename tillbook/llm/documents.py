"""Helpers for reading documents and joining operator results back to the source rows.

Operators work on narrow projections. Their results are joined back on the row's `identity`, a join key
that works even when `doc_id` is null or not unique.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, to_json, xxhash64

from tillbook.session import settings
from tillbook.sources.parquet import write_table
from tillbook.sources.scratch import working_folder

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
}

IDENTITY_TYPE = "struct<unnumbered: boolean, doc_id: long, row_hash: long>"

# Shuffle files are no longer needed once a step's result is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Store = Callable[[DataFrame], DataFrame]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `<folder>/<table>.parquet`, which can be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def identity(docs: DataFrame) -> Column:
    """Return a row key that only duplicate rows share. It sorts by `doc_id` (nulls last), then by row hash."""
    metadata_cols = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    row_key = struct(
        isnull("doc_id").alias("unnumbered"),
        "doc_id",
        xxhash64("text", to_json(struct(*metadata_cols))).alias("row_hash"),
    )
    # Match the stored identity type exactly, so that joins need no cast and can reuse the partitioning.
    return row_key.cast(IDENTITY_TYPE).alias("identity")


def join_document_rows(selected: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each selected `identity` to its document as the struct `row`. Duplicates are pruned before the shuffle."""
    keyed_docs = docs.select(identity(docs), struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy("identity.row_hash")
    )
    return (
        keyed_docs.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .drop("repeat")
        .join(selected, "identity")
    )


def select_documents(selected: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the full document row once for each occurrence of its `identity` in `selected`."""
    return join_document_rows(selected.select("identity"), docs).select("row.*")


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame on shared storage until the context exits."""
    step_ids = count()
    with working_folder(spark, purpose) as folder, settings(
        spark, SHUFFLE_CLEANUP_CONF
    ):
        yield lambda df: write_table(df, f"{folder}/{next(step_ids)}")
