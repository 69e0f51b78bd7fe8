"""Strict date and time parsing, and calendar labels. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, isnull, trunc

# English day and month names used in reports and exports.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIME_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_date_strict(text: str) -> Column:
    """Parse a valid date in exact yyyy-MM-dd format; return null otherwise.

    A plain cast would also accept surrounding whitespace, unpadded numbers and trailing text.
    """
    return expr(
        f"case when {text} rlike r'{_DATE_PATTERN}' then try_cast({text} as date) end"
    )


def is_malformed_date(text: str) -> Column:
    """Check whether a string fails strict date parsing. Null is not considered malformed."""
    return isnotnull(text) & isnull(parse_date_strict(text))


def combine_date_time(date: str, time_text: str) -> Column:
    """Combine a date and a time into a `timestamp_ntz`; return null unless the time is a valid, exact HH:mm:ss."""
    timestamp_expr = f"try_cast(string({date}) || ' ' || {time_text} as timestamp_ntz)"
    return expr(
        f"case when {time_text} rlike r'{_TIME_PATTERN}' then {timestamp_expr} end"
    )


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would convert through the session time zone."""
    return expr(
        f"cast(date({timestamp}) as timestamp_ntz) + hour({timestamp}) * interval 1 hour"
    )


def month_start(date: str) -> Column:
    """Truncate a date to the first of its month, a cheaper grouping key than the formatted label."""
    return trunc(date, "month")


def year_month(date: str) -> Column:
    """Format a date as yyyy-MM."""
    return expr(f"left(string({date}), 7)")


def day_name(date: str) -> Column:
    """Return the full English weekday name for a date."""
    return _lookup_name(f"weekday({date}) + 1", DAY_NAMES)


def month_name(month: str) -> Column:
    """Return the full English name for a month number."""
    return _lookup_name(month, MONTH_NAMES)


def _lookup_name(index_expr: str, names: tuple[str, ...]) -> Column:
    return expr(f"elt({index_expr}, {', '.join(map(repr, names))})")
