"""Running Python over Arrow batches in bounded memory, and reaching shared files from a task."""

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# An output batch ends at whichever of these comes first.
BATCH_ROWS = 4096
BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def map_texts(
    rows: DataFrame, column: str, describe: Callable[[bytes], tuple], added: str
) -> DataFrame:
    """Replace a text column by the columns `added`, whose values `describe` gives for each text.

    `describe` gets the whole text in UTF-8, and an empty one for null. The other columns pass through.
    """
    carried = [field for field in rows.schema if field.name != column]
    fields = StructType.fromDDL(added)
    schema = to_arrow_schema(fields)

    def describe_all(batches: Batches) -> Batches:
        for batch in batches:
            others, done = batch.drop_columns([column]), 0
            for texts in chunks(utf8_texts(batch[column]), len):
                described = to_batch([describe(text) for text in texts], schema)
                columns = others.slice(done, len(texts)).columns + described.columns
                yield pa.record_batch(columns, names=others.schema.names + schema.names)
                done += len(texts)

    return rows.mapInArrow(describe_all, StructType(carried + fields.fields))


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[tuple]],
    columns: str,
    size: Callable[[tuple], int] = len,
) -> DataFrame:
    """The tuples that `work` makes of each task's batches. `size` tells the bytes of tuples that can be large."""
    fields = StructType.fromDDL(columns)
    schema = to_arrow_schema(fields)
    return rows.mapInArrow(
        lambda batches: (
            to_batch(chunk, schema) for chunk in chunks(work(batches), size)
        ),
        fields,
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of the batches, of which only a few megabytes at a time become Python objects."""
    for batch in batches:
        step = max(
            1, min(BATCH_ROWS, batch.num_rows * BATCH_BYTES // max(batch.nbytes, 1))
        )
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """Each text of a column as bytes; null is empty."""
    return (text.as_py() or b"" for text in column.cast(pa.large_binary()))


def chunks(items: Iterable, size: Callable[..., int]) -> Iterator[list]:
    """Consecutive lists of the items, each worth one output batch."""
    chunk, held = [], 0
    for item in items:
        chunk.append(item)
        held += size(item)
        if held >= BATCH_BYTES or len(chunk) >= BATCH_ROWS:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """One or more tuples as an Arrow batch."""
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema,
    )


def resolve_shared_file(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path under which a task reaches a full `uri`, as `files.qualified` gives it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
