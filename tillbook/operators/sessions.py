"""Gap-based sessionization in which late-arriving events can extend or merge existing sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tillbook.operators.frames import alias_columns


def merge_spans(
    spans: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    gap_minutes: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's time spans that are at most `gap_minutes` apart, summing `sum_cols`.

    An event is a zero-length span and the output rows are also spans, so stored sessions
    and new events can be merged together.

    Spans that start in the same `gap_minutes`-wide time slot always share a session and are pre-aggregated
    before the shuffle. The window therefore sees at most one row per slot, even for hot keys.
    """
    aggregates = alias_columns(
        **{start: f"min({start})", end: f"max({end})"},
        **{name: f"sum({name})" for name in sum_cols},
    )
    # Computed from the date and time fields, because `timestampdiff` would convert through the session time zone.
    slot_expr = f"floor((unix_date(date({start})) * 1440L + hour({start}) * 60 + minute({start})) / {gap_minutes:d})"
    slots = spans.groupBy(*key, *alias_columns(slot=slot_expr)).agg(*aggregates)
    window = Window.partitionBy(*key).orderBy("slot")
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = expr(f"{start} > reached + interval {gap_minutes:d} minutes")
    session_id = count_if(is_new_session).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sessionized = slots.withColumn("reached", previous_max_end).withColumn(
        "session", session_id
    )
    return sessionized.groupBy(*key, "session").agg(*aggregates).drop("session")
