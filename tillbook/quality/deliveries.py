"""Record-level validation of input CSV files.

The input has one row per unparsed record, with its feed, file name and line number, so files of any
size are validated in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions import csv_text
from tillbook.operators.frames import alias_columns, union_all, with_column_no_inline
from tillbook.operators.joins import lookup


def _with_typed_dates(schema: StructType) -> StructType:
    return schemas.columns(
        **{
            field.name: schemas.DATE if field.name.endswith("_date") else field.dataType
            for field in schema
        }
    )


FEEDS = {
    "transactions": _with_typed_dates(schemas.TRANSACTIONS),
    "customers": _with_typed_dates(schemas.CUSTOMERS),
    "products": _with_typed_dates(schemas.PRODUCTS),
}

_IS_DATA = "line_no != 1 and record_text != ''"
_IS_BLANK = "line_no != 1 and coalesce(record_text, '') = ''"


def parse_records(records_df: DataFrame, feed: str) -> DataFrame:
    """Add the feed's typed columns and a rejection `reason`, which is null for valid records."""
    schema = FEEDS[feed]
    raw_exprs = {
        name: f"get(fields, {index})" for index, name in enumerate(schema.names)
    }
    cast_exprs = {
        field.name: csv_text.strict_cast(raw_exprs[field.name], field.dataType)
        for field in schema
    }
    split_df = with_column_no_inline(
        records_df, "fields", csv_text.split_record("record_text")
    )
    parsed_df = with_column_no_inline(
        split_df, "typed", struct(*alias_columns(**cast_exprs))
    )
    cast_error_clauses = " ".join(
        f"when typed.{field.name} is null and {raw_exprs[field.name]} != '' then 'bad {field.name}'"
        for field in schema
        if field.dataType != schemas.TEXT
    )
    reason = f"""case when fields is null then 'broken quoting'
                      when size(fields) != {len(schema)} then 'wrong field count'
                      {cast_error_clauses}
                 end"""
    return parsed_df.selectExpr(*records_df.columns, "typed.*", f"{reason} as reason")


def validate_feed(records_df: DataFrame, feed: str) -> DataFrame:
    """Apply `parse_records` to the feed's data records, rejecting all records of a file without a valid header."""
    feed_df = records_df.filter(col("feed") == feed)
    valid_headers_df = (
        feed_df.filter(is_header(feed))
        .selectExpr("file_name", "true as header_ok")
        .distinct()
    )
    data_df = lookup(
        feed_df.filter(_IS_DATA), valid_headers_df, "file_name", row_id="record_id"
    )
    reason = expr("if(header_ok, reason, 'wrong or missing header')")
    return parse_records(data_df, feed).withColumn("reason", reason).drop("header_ok")


def csv_delivery_audit(records_df: DataFrame) -> DataFrame:
    """Report each file's header validity and its counts of blank, valid and rejected records."""
    known_feed_dfs = [
        parse_records(records_df.filter(col("feed") == feed), feed).select(
            *records_df.columns,
            *alias_columns(is_header=is_header(feed), fits="reason is null"),
        )
        for feed in FEEDS
    ]
    unknown_feed_df = records_df.filter(~col("feed").isin(*FEEDS))
    file_stats_df = (
        union_all([*known_feed_dfs, unknown_feed_df])
        .groupBy("feed", "file_name")
        .agg(
            *alias_columns(
                header_ok="count_if(is_header) > 0",
                blank_records=f"count_if({_IS_BLANK})",
                data_records=f"count_if({_IS_DATA})",
                good_records=f"if(count_if(is_header) > 0, count_if({_IS_DATA} and fits), 0)",
            )
        )
    )
    return file_stats_df.withColumn(
        "rejected_records", expr("data_records - good_records")
    )


def is_header(feed: str) -> Column:
    """Return a predicate that matches the feed's expected header on line 1."""
    return expr(f"line_no = 1 and record_text = '{','.join(FEEDS[feed].names)}'")
