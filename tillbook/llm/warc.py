"""Write pages to WARC files, deduplicating payloads with revisit records, and read WARC files by byte range."""

import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tillbook.llm.tasks import Batches, map_batches, resolve_shared_file, iter_rows
from tillbook.llm.warc_records import Archive, encode_record, payload_digest
from tillbook.operators.frames import alias_columns
from tillbook.operators.joins import lookup
from tillbook.sources import files
from tillbook.sources.scratch import staged

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_COLUMNS = (
    "file string, offset long, length long, record_type string, record_id string, refers_to_record string, "
    "url string, headers map<string, string>, payload_bytes long, payload_digest string, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row (`page_id`, `url`, `html`) to a new or empty shared folder and return the count.

    The payload is the full HTML in UTF-8, with null treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest `page_id` gets a response record and
    the rest get revisit records. Ties are broken by URL, null ids sort lowest, and duplicate rows each
    get a record. Non-null ids are written to the `Page-ID` header, and a null URL is written as
    about:blank. Other columns are ignored, and empty input writes no files. A file gets its final name
    only once it is complete.
    """
    if files.has_match(pages.sparkSession, f"{files.escape_glob(folder)}/*"):
        raise FileExistsError(f"{folder} is not empty")
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    # Compare payloads by SHA-256, since SHA-1 collisions exist in real data.
    rows = (
        pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) as payload")
        .withColumn("content", expr("unhex(sha2(payload, 256))"))
        .withColumn("page", struct("page_id", "url", "content"))
    )
    eligible = staged(
        rows.filter(F.length("payload") >= min_revisit_bytes).select("content", "page")
    )
    groups = eligible.groupBy("content").agg(
        *alias_columns(original="max(page)", records="count(*)")
    )
    duplicates = staged(groups.filter("records > 1").drop("records"))
    originals = (
        lookup(eligible, duplicates, "content", row_id="page", how="inner")
        .select("page", "original")
        .distinct()
    )
    distinct_pages = rows.groupBy("page").agg(
        *alias_columns(payload="first(payload)", repeats="count(*)")
    )
    resolved_pages = distinct_pages.join(originals, "page", "left").select(
        "page", "original", "repeats", "payload"
    )
    uri = files.qualify_path(pages.sparkSession, folder)
    record_counts = map_batches(
        resolved_pages, lambda batches: _write_file(batches, uri, date), "records long"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int | None = None,
    with_payload: bool = True,
) -> DataFrame:
    """Read all records from a `.warc.gz` file or a folder of them, using the `RECORD_COLUMNS` schema.

    Files are split into ranges of `split_bytes`, by default the session's `maxPartitionBytes`, and no
    index is needed. Each task scans its range for the gzip magic bytes, validates candidates by decoding
    them, and reads the records that start within the range. Size and digest are computed from the stored
    payload, which is empty for revisit records. A corrupt file raises an error with its name and the
    byte offset. Empty files and folders produce no rows.
    """
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    starts = expr(f"explode(sequence(0L, length - 1, {split_bytes}L)) as start")
    ranges = (
        files.list_files(spark, path)
        .filter("length > 0")
        .select("file", "length", starts)
    )
    ranges = ranges.selectExpr(
        "file", "start", f"least(start + {split_bytes}, length) as end"
    )

    def read_ranges(batches: Batches) -> Iterator[tuple]:
        for uri, start, end in iter_rows(batches):
            for *values, payload in _read_range(uri, start, end):
                yield *values, payload if with_payload else None

    # Repartition explicitly, or Spark would underestimate the work behind these few small rows.
    partitioned_ranges = ranges.repartition(max(ranges.count(), 1))
    records = map_batches(
        partitioned_ranges,
        read_ranges,
        RECORD_COLUMNS,
        size=lambda row: len(row[-1] or b""),
    )
    return records if with_payload else records.drop("payload")


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns of the record that each revisit refers to.

    The struct is null for non-revisit records and when the original is missing from `records`. The input
    is scanned several times, so materialize it first.
    """
    referenced_ids = records.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    originals = records.join(referenced_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    lookup_df = originals.select(
        col("record_id").alias("refers_to_record"), struct(*columns).alias("original")
    )
    revisits = lookup(
        records.filter("refers_to_record is not null"),
        lookup_df,
        "refers_to_record",
        row_id="record_id",
    )
    return revisits.unionByName(
        records.filter("refers_to_record is null"), allowMissingColumns=True
    )


def _read_range(uri: str, start: int, end: int) -> Iterator[tuple]:
    filesystem, path = resolve_shared_file(uri)
    with filesystem.open_input_file(path) as file:
        for record in Archive(file, uri).records_starting_in(start, end):
            fields = map(
                record.headers.get,
                ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri"),
            )
            payload, length = record.payload, record.end - record.start
            yield uri, record.start, length, *fields, record.headers, len(
                payload
            ), payload_digest(payload), payload


def _write_file(batches: Batches, folder: str, date: str) -> Iterator[tuple[int]]:
    """Write a task's pages to a hidden temporary file, then rename it, overwriting any earlier attempt's output."""
    members = (
        member
        for row in iter_rows(batches)
        for member in _encode_page_records(*row, date)
    )
    first_member = next(members, None)
    if first_member is None:
        return
    filesystem, path = resolve_shared_file(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    record_count = 0
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for member in chain([first_member], members):
            file.write(member)
            record_count += 1
    filesystem.move(
        temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    )
    yield (record_count,)


def _encode_page_records(
    page: dict, original: dict | None, repeats: int, payload: bytes, date: str
) -> Iterator[bytes]:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    for repeat in range(repeats):
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(page, repeat),
            **common_headers,
        }
        if original is None or (original == page and repeat == 0):
            yield encode_record(headers, http_header.encode() + payload)
        else:
            revisit_headers = {
                "WARC-Type": "revisit",
                "WARC-Profile": IDENTICAL_PAYLOAD,
                "WARC-Refers-To": _record_id(original, 0),
                "WARC-Refers-To-Target-URI": _target_uri(original),
                "WARC-Refers-To-Date": date,
            }
            yield encode_record(headers | revisit_headers, http_header.encode())


def _record_id(page: dict, repeat: int) -> str:
    """Derive a deterministic id from the row, so a revisit can reference a response written by another task."""
    name = ascii((page["page_id"], page["url"], page["content"].hex(), repeat))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters in the page URL for use in a header."""
    return quote(page["url"] or "about:blank", safe=string.punctuation)
