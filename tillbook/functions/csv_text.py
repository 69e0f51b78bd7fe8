"""Strict parsing of individual RFC 4180 CSV records.

`from_csv` is permissive: it repairs stray quotes, pads short records and accepts `1e3` as a price.
Input validation must reject those, so records are matched against the RFC grammar.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from tillbook import schemas
from tillbook.functions.dates import parse_date_strict

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_UNQUOTE_EXPR = """if(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""

_NUMBER_PATTERNS = {schemas.INT: r"\A-?\d+\z", schemas.MONEY: r"\A-?\d+(\.\d\d?)?\z"}


def is_wellformed(record: str) -> Column:
    """Check that every quote and line break in the record is inside a properly quoted field."""
    is_plain = rf"""not (contains({record}, '"') or contains({record}, '\r') or contains({record}, '\n'))"""
    return expr(f"{is_plain} or {record} rlike r'{_RECORD}'")


def split_record(record: str) -> Column:
    """Split a record into an array of unquoted field values; return null if it is malformed."""
    fields = rf"regexp_extract_all({record} || ',', r'\G({_FIELD}),', 1)"
    return expr(rf"""case when not {record} rlike r'["\r\n]' then split({record}, ',')
                  when {record} rlike r'{_RECORD}' then transform({fields}, field -> {_UNQUOTE_EXPR})
             end""")


def strict_cast(text: str, data_type: DataType) -> Column:
    """Cast a string to `data_type`; return null if it is empty or not strictly valid for that type."""
    if data_type == schemas.TEXT:
        return expr(f"nullif({text}, '')")
    if data_type == schemas.DATE:
        return parse_date_strict(text)
    pattern = _NUMBER_PATTERNS[data_type]
    return expr(
        f"case when {text} rlike r'{pattern}' then try_cast({text} as {data_type.simpleString()}) end"
    )
