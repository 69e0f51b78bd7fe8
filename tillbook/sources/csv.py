"""Read and write RFC 4180 CSV files in UTF-8 with a header row.

By default, Spark escapes with a backslash and trims whitespace on write. The options here preserve commas,
quotes, backslashes, line breaks, leading and trailing whitespace, and literals such as `NA`.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    format_string,
    from_csv,
    lit,
    lower,
    raise_error,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from tillbook.functions.csv_text import is_wellformed, split_record
from tillbook.operators.frames import with_column_no_inline
from tillbook.sources.csv_lines import read_records
from tillbook.sources.outputs import replacing_writer

DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The reader converts unquoted empty fields and fields equal to `nullValue` to null. A non-text
# sentinel keeps a quoted empty string distinct from a missing value.
READ_OPTIONS = DIALECT | {"nullValue": "￿\x00￿", "mode": "FAILFAST"}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, seq_column: str | None = None
) -> DataFrame:
    """Read a CSV file or directory in parallel, using the same parsing rules regardless of file size.

    Lines end in LF or CRLF, and line breaks inside quotes are preserved. An empty field is null and `""`
    is an empty string. The header must list the schema's columns in order (case-insensitive). An invalid
    header, a quote inside an unquoted field, a wrong field count or a type mismatch fails the job.
    If `seq_column` is set, a column of that name is prepended, increasing (with gaps) by file name and line.
    """
    header_ok = transform(split_record("text"), lambda name: lower(name)) == lit(
        [*map(str.lower, schema.names)]
    )
    is_data = (
        when(
            ~is_wellformed("text"),
            raise_error(format_string("%s has broken quoting", "file")),
        )
        .when(~col("is_header"), True)
        .when(header_ok, False)
        .otherwise(raise_error(format_string("%s has a wrong header", "file")))
    )
    data_df = read_records(spark, path, numbered=bool(seq_column)).filter(is_data)
    parsed_df = with_column_no_inline(
        data_df, "record", from_csv("text", schema.toDDL(), READ_OPTIONS)
    )
    return parsed_df.select(
        *([col("record_no").alias(seq_column)] if seq_column else []), "record.*"
    )


def read_header(spark: SparkSession, path: str) -> str:
    """Return the first line of a file (or of one file in a directory), or an empty string if there is none."""
    first_row = spark.read.text(path).filter("_metadata.file_block_start = 0").first()
    return first_row.value if first_row else ""


def write_csv(
    rows: DataFrame,
    path: str,
    keep_empty_text: bool = False,
    compression: str | None = None,
) -> None:
    """Overwrite the directory of CSV files at `path`.

    Dates are written as yyyy-MM-dd. Nulls and empty strings are written as empty fields; set
    `keep_empty_text` to write empty strings as `""`. Sort order is preserved across files in file name order.
    `compression` is one of Spark's codecs, such as 'gzip'.
    """
    replacing_writer(rows, path).options(
        **DIALECT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(
        path,
        header=True,
        lineSep="\n",
        emptyValue='""' if keep_empty_text else "",
        compression=compression,
    )


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows with `write_csv` and return them as read back from `path`.

    The write counts rows with embedded line breaks. If there are none, the read skips multiline parsing.
    """
    string_cols = (
        col(f"`{field.name}`")
        for field in rows.schema
        if isinstance(field.dataType, StringType)
    )
    stats = Observation()
    write_csv(
        rows.observe(
            stats,
            count_if(concat_ws("", *string_cols).contains("\n")).alias("line_breaks"),
        ),
        path,
    )
    if stats.get["line_breaks"]:
        return read_csv(rows.sparkSession, path, rows.schema)
    reader = rows.sparkSession.read.schema(rows.schema).options(**READ_OPTIONS)
    return reader.csv(path, header=True, lineSep="\n", enforceSchema=False)
