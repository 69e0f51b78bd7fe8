"""Parallel reading of CSV records, including multiline records.

Spark splits files only at line boundaries, so in multiline mode it reads each file in a single task.
Multiline records can be detected by quote parity: only their first and last lines have an odd number
of quotes. A first pass counts these odd-quote lines per file split. Each task then knows whether its
split starts inside a record, and only the few records that cross a boundary are shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators.frames import alias_columns, union_all
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import ROW_IN_PARTITION, with_running_total
from tillbook.sources.scratch import staged

# A longer record is treated as an unclosed quote and fails the job before its fragments are concatenated.
MAX_LINES_PER_RECORD = 1_000_000

# `trim` scans the whole line even if there is nothing to strip, and Spark inlines it into every downstream filter.
_WITHOUT_LINE_END = r"if(endswith(text, '\r'), trim(trailing '\r' from text), text)"
_FRAGMENT_SCHEMA = "file string, place long, text string, line_no long, lines long, odd long, span_no long, is_whole boolean"

Batches = Iterator[pa.RecordBatch]


def read_records(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Return each record's `file`, `text` (without the line ending) and `is_header` flag, skipping blank lines.

    If `numbered`, add a `record_no` that increases, with gaps, in file name and line order.
    """
    # `place` increases monotonically within a file however it is split: each task numbers rows from its
    # split's byte offset, and no split has more rows than bytes.
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path as file",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) as piece",
        f"_metadata.file_block_start + {ROW_IN_PARTITION} as place",
        "value as text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 as odd""",
    )
    agg_exprs = alias_columns(
        first_place=f"min(place) filter (where {_WITHOUT_LINE_END} != '')",
        places="max(place) + 1",
        lines="count(*)",
        odd="sum(odd)",
    )
    split_stats = staged(lines.groupBy("file", "piece").agg(*agg_exprs))
    file_stats = split_stats.groupBy("file").agg(
        *alias_columns(first_place="min(first_place)", places="max(places)")
    )
    records = (
        lines
        if split_stats.filter("odd > 0").isEmpty()
        else _reassemble_records(lines, split_stats)
    )
    columns = [
        "file",
        f"{_WITHOUT_LINE_END} as text",
        "place = first_place as is_header",
    ]
    if numbered:
        file_stats = staged(
            with_running_total(file_stats, ["file"], file_end="places")[0]
        )
        columns.append("file_end - places + place as record_no")
    return (
        lookup(records, file_stats, "file", row_id="place")
        .selectExpr(*columns)
        .filter("text != ''")
    )


def _reassemble_records(lines: DataFrame, pieces: DataFrame) -> DataFrame:
    """Combine the lines from one odd-quote line through the next into a record with the first line's `place`."""
    offset_exprs = (
        f"sum({column}) over (partition by file order by places) - {column}"
        for column in ("lines", "odd")
    )
    offsets = {
        split_id: tuple(counts)
        for split_id, *counts in pieces.selectExpr("piece", *offset_exprs).collect()
    }
    fragments = staged(lines.mapInArrow(_line_joiner(offsets), _FRAGMENT_SCHEMA))
    unresolved = fragments.filter(
        ~col("is_whole") | (col("lines") > MAX_LINES_PER_RECORD)
    )
    if unresolved.isEmpty():
        return fragments
    spans = unresolved.groupBy("file", "span_no")
    span_stats = spans.agg(
        *alias_columns(line_no="min(line_no)", lines="sum(lines)", odd="sum(odd)")
    )
    if unclosed := span_stats.filter(
        f"odd < 2 or lines > {MAX_LINES_PER_RECORD}"
    ).first():
        raise ValueError(
            f"{unclosed.file} has an unclosed quote in line {unclosed.line_no}"
        )
    text_expr = r"array_join(sort_array(collect_list(struct(place, text))).text, '\n')"
    return union_all(
        [
            fragments.filter("is_whole"),
            staged(spans.agg(*alias_columns(place="min(place)", text=text_expr))),
        ]
    )


def _line_joiner(offsets: dict[int, tuple[int, int]]) -> Callable[[Batches], Batches]:
    """Build a self-contained `mapInArrow` function that concatenates lines into record fragments.

    `offsets` maps each split to the number of lines and odd-quote lines that precede it in its file.
    """

    def build_fragments(
        lines: pa.RecordBatch, lines_before: int, odd_before: int
    ) -> pa.RecordBatch:
        odd_cumsum = np.cumsum(np.append(odd_before, lines["odd"].to_numpy()))
        bounds = np.union1d(np.flatnonzero(odd_cumsum % 2 == 0), [0, lines.num_rows])
        starts, ends = bounds[:-1], bounds[1:]
        line_groups = pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()), lines["text"]
        )
        return pa.record_batch(
            {
                "file": lines["file"].take(starts),
                "place": lines["place"].take(starts),
                "text": pc.binary_join(
                    line_groups, pa.scalar("\n", lines["text"].type)
                ),
                "line_no": lines_before + starts + 1,
                "lines": ends - starts,
                "odd": odd_cumsum[ends] - odd_cumsum[starts],
                "span_no": odd_cumsum[starts] // 2,
                "is_whole": (odd_cumsum[starts] % 2 == 0) & (odd_cumsum[ends] % 2 == 0),
            }
        )

    def process_batches(batches: Batches) -> Batches:
        current_offsets = {}
        for batch in batches:
            for split_id in pc.unique(batch["piece"]).to_pylist():
                lines = batch.filter(pc.equal(batch["piece"], split_id))
                lines_before, odd_before = current_offsets.get(
                    split_id, offsets[split_id]
                )
                current_offsets[split_id] = (
                    lines_before + lines.num_rows,
                    odd_before + pc.sum(lines["odd"]).as_py(),
                )
                yield build_fragments(lines, lines_before, odd_before)

    return process_batches
