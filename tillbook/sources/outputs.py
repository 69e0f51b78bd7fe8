"""The single entry point for safely overwriting a job's previous output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillbook.sources import files

ROWS_PER_FILE = 5_000_000

# Files that Spark creates alongside partition directories, whether or not the write completed.
_SPARK_FILES = (
    "_SUCCESS,_temporary,part-[0-9]*c[0-9][0-9][0-9]*,.part-*.crc,._SUCCESS.crc"
)


def replacing_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if the path holds anything but Spark output with this layout.

    Overwrite mode deletes everything at its target, so this guards against mistyped paths.
    """
    spark = df.sparkSession
    if files.exists(spark, path) and not (
        files.is_folder(spark, path) and _is_output(spark, path, partition_by)
    ):
        raise FileExistsError(
            f"{path} is not an earlier output and will not be replaced"
        )
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", maxRecordsPerFile=ROWS_PER_FILE
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def _is_output(spark: SparkSession, path: str, partition_by: Sequence[str]) -> bool:
    """Return whether each directory level contains only Spark's files and the expected partition directories."""
    level_glob = files.escape_glob(path)
    for column in [*partition_by, None]:
        allowed = f"{_SPARK_FILES},{column}=*" if column else _SPARK_FILES
        if files.count_matches(spark, f"{level_glob}/*") != files.count_matches(
            spark, f"{level_glob}/{{{allowed}}}"
        ):
            return False
        level_glob = f"{level_glob}/{column}=*"
    return True
