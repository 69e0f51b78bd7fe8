"""Last-in, first-out (LIFO) matching of withdrawals to deposits, for any number of rows per key.

Each event spans an interval of its key's running balance, or level. Every level that a withdrawal
spans is matched to the latest deposit that covered it. Each range partition is first matched
independently. For keys that span ranges, the unmatched remainders are matched using per-range
summaries, and each resulting pair of ranges is then resolved in its own task.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook import schemas
from tillbook.operators.frames import alias_columns, union_all
from tillbook.operators.ordered import (
    AT_BOUNDARY,
    RANGE,
    window_across_ranges,
    range_partition_groups,
)
from tillbook.sources.scratch import staged

_BATCH_ROWS = 10_000


def match_lifo(
    events: DataFrame, key: Sequence[str], order_by: Sequence[str], units_col: str
) -> DataFrame:
    """Return the `units` each `withdrawal` takes from each `deposit`, with a null deposit for unmatched units.

    Events are deposits if `units_col` is positive and withdrawals if it is negative. Both are returned
    alongside the key columns as structs of their `order_by` columns, which must have no ties within a key.
    """
    movements = events.where(col(units_col) != 0).select(
        *alias_columns(
            owner=struct(*key),
            event=struct(*order_by),
            units=col(units_col).cast("long"),
        )
    )
    ranges = window_across_ranges(
        range_partition_groups(movements, ["owner"], ["event"]),
        ["owner"],
        ["event"],
        running={"level": "units"},
    )
    span_cols = alias_columns(
        raises="units > 0",
        low="least(level, level - units)",
        high="greatest(level, level - units)",
    )
    spans = ranges.select(
        *alias_columns(scope=struct("owner", RANGE, AT_BOUNDARY)), "event", *span_cols
    )
    local_matches = staged(
        _match_level_spans(spans).where(
            f"withdrawal is not null or scope.{AT_BOUNDARY}"
        )
    )
    is_pending = f"scope.{AT_BOUNDARY} and (withdrawal is null or deposit is null)"
    unmatched = local_matches.where(is_pending).selectExpr(
        "scope.*",
        "coalesce(withdrawal, deposit) as event",
        "withdrawal is null as raises",
        "low",
        "high",
    )
    columns = ["scope.owner.*", "withdrawal", "deposit", "high - low as units"]
    return union_all(
        df.selectExpr(*columns)
        for df in (
            local_matches.where(f"not ({is_pending})"),
            _match_across_ranges(unmatched),
        )
    )


def _match_across_ranges(unmatched: DataFrame) -> DataFrame:
    """Match remainders across ranges. In each range they form one withdrawal span followed by one deposit span."""
    summaries = unmatched.groupBy(
        *alias_columns(scope="owner", event=struct(RANGE, "raises")), "raises"
    )
    range_pairs = _match_level_spans(
        summaries.agg(*alias_columns(low="min(low)", high="max(high)"))
    )
    # Only a range's first and last keys can cross a boundary, so there are only a few of these rows per range.
    pair_bounds = range_pairs.where("withdrawal is not null").selectExpr(
        "scope as owner",
        f"struct(scope as owner, withdrawal.{RANGE} as taker, deposit.{RANGE} as giver) as scope",
        "inline(array_compact(array(withdrawal, deposit)))",
        "low as floor",
        "high as ceiling",
    )
    overlaps = unmatched.join(broadcast(pair_bounds), ["owner", RANGE, "raises"]).where(
        "low < ceiling and high > floor"
    )
    clipped_bounds = alias_columns(
        low="greatest(low, floor)", high="least(high, ceiling)"
    )
    return _match_level_spans(
        overlaps.select("scope", "event", "raises", *clipped_bounds)
    )


def _match_level_spans(spans: DataFrame) -> DataFrame:
    """LIFO-match the level spans of each `scope` in `event` order. Unmatched spans get a null counterpart."""
    event_type = spans.schema["event"].dataType
    schema = schemas.columns(
        scope=spans.schema["scope"].dataType,
        withdrawal=event_type,
        deposit=event_type,
        low=schemas.LONG,
        high=schemas.LONG,
    )
    arrow_schema = to_arrow_schema(schema)

    def match_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for scope, scope_spans in groupby(rows, itemgetter("scope")):
            stack = []
            for span in scope_spans:
                if span["raises"]:
                    stack.append({**span, "deposit": span["event"]})
                    continue
                level = span["high"]
                while level > span["low"]:
                    top = stack.pop() if stack else {"low": span["low"]}
                    next_level = max(top["low"], span["low"])
                    yield {
                        **top,
                        "scope": scope,
                        "withdrawal": span["event"],
                        "low": next_level,
                        "high": level,
                    }
                    level = next_level
                    if top["low"] < next_level:
                        stack.append({**top, "high": next_level})
            yield from stack

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = match_rows(row for batch in batches for row in batch.to_pylist())
        while rows := list(islice(matches, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        spans.repartition("scope")
        .sortWithinPartitions("scope", "event")
        .mapInArrow(match_batches, schema)
    )
