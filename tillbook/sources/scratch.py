"""Intermediate results, materialized on the cluster's shared storage so that they survive executor loss."""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files
from tillbook.sources.parquet import write_table

SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to its own disk."""
    checkpoint_dir = (
        spark.conf.get(SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillbook-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary directory that is deleted when the application exits."""
    return files.new_temporary_folder(
        spark, shared_folder(spark), f"tillbook-{purpose}"
    )


def working_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager that creates an empty temporary directory and deletes it on exit."""
    return files.temporary_folder(spark, shared_folder(spark), f"tillbook-{purpose}")


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so that downstream steps do not recompute it."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize like `checkpoint_rows`, but as a Parquet table, whose size statistics improve join planning."""
    return write_table(rows, f"{scratch_folder(rows.sparkSession, 'staged')}/rows")
