"""Tests that WARC archives round-trip byte for byte, regardless of split boundaries."""

import gzip
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    run_duckdb_query,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_tables_equal, create_df, sample_folder, tuples
from tillbook.llm import queries, statements
from tillbook.llm.documents import TABLE_SCHEMAS
from tillbook.llm.warc import read_warc, with_originals, write_warc
from tillbook.llm.warc_records import (
    GZIP_MAGIC,
    Archive,
    CorruptArchiveError,
    encode_record,
)


def read_payloads_by_range(data: bytes, step: int) -> list[bytes]:
    splits = (
        (start, min(start + step, len(data))) for start in range(0, len(data), step)
    )
    return [
        r.payload
        for split in splits
        for r in Archive(pa.BufferReader(data), "test").records_starting_in(*split)
    ]


def stored_verbatim(block: bytes) -> bytes:
    return gzip.compress(
        gzip.decompress(encode_record({"WARC-Type": "resource"}, block)),
        compresslevel=0,
    )


@pytest.mark.parametrize("step", [1, 2, 7, 100, 10_000])
def test_each_record_is_read_by_exactly_one_split(step):
    false_boundaries = [
        GZIP_MAGIC * 5,
        gzip.compress(b"no archive"),
        encode_record({}, b"an archived record") * 2,
    ]
    payloads = [b"", *false_boundaries, b"last"]
    assert (
        read_payloads_by_range(b"".join(map(stored_verbatim, payloads)), step)
        == payloads
    )


@pytest.mark.parametrize("step", [20_000, 70_000])
def test_large_nested_archive_is_read_as_single_payload(step):
    nested_archive = b"".join(
        encode_record({}, random.Random(n).randbytes(3000)) for n in range(70)
    )
    payloads = [b"first", nested_archive, b"last"]
    assert (
        read_payloads_by_range(b"".join(map(stored_verbatim, payloads)), step)
        == payloads
    )


@pytest.mark.parametrize("step", [500, 3000, 10**6])
@pytest.mark.parametrize("place", [0, 3300, 9000, -1])
def test_corrupt_archive_raises_instead_of_dropping_records(step, place):
    # Deliberately corrupted for the test.
    data = bytearray(
        b"".join(encode_record({}, random.Random(n).randbytes(1000)) for n in range(10))
    )
    data[place] ^= 0xFF
    with pytest.raises(CorruptArchiveError):
        read_payloads_by_range(bytes(data), step)


def test_round_trip_with_edge_case_pages_and_skewed_payloads(cluster, tmp_path):
    rows = [
        (n, f"http://example.org/{n}", "same" if n % 3 == 0 else generate_text(n, 50))
        for n in range(90)
    ]
    rows += [
        (100, None, None),
        (101, "http://a/é \r\nX: y", ""),
        (None, "http://b", "same"),
        (102, "c", LONG_TEXT),
    ]
    rows += [(103, "http://twice", "é\r\n\r\n😀")] * 2
    pages_df = with_colliding_columns(create_df(cluster, TABLE_SCHEMAS["pages"], rows))
    assert write_warc(pages_df, f"{tmp_path}/a b") == len(rows)
    records_df = read_warc(cluster, f"{tmp_path}/a b", split_bytes=50_000).checkpoint()
    resolved = with_originals(records_df, "payload", "url").collect()
    restored = [
        (r.headers.get("page-id"), bytes((r.original or r).payload).decode())
        for r in resolved
    ]
    assert Counter(restored) == Counter(
        (None if n is None else str(n), html or "") for n, _, html in rows
    )
    assert Counter(r.original.url for r in resolved if r.record_type == "revisit") == {
        "http://example.org/87": 30,
        "http://a/%C3%A9%20%0D%0AX:%20y": 1,
        "http://twice": 1,
    }
    assert len({r.record_id for r in resolved}) == len(rows)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in (tmp_path / "a b").iterdir()
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/a b")


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(
        spark,
        TABLE_SCHEMAS["pages"],
        [(n, "u", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])],
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    record_types_df = read_warc(spark, str(tmp_path)).selectExpr(
        "headers['page-id']", "record_type"
    )
    assert dict(tuples(record_types_df)) == {
        "0": "response",
        "1": "response",
        "2": "revisit",
        "3": "response",
    }


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(create_df(spark, TABLE_SCHEMAS["pages"], []), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_archived_pages_matches_reference_sql(spark):
    data_dir = sample_folder("sf0.001")
    assert_tables_equal(
        queries.archived_pages(spark, data_dir).toArrow(),
        run_duckdb_query(data_dir, statements.ARCHIVED_PAGES),
    )


def test_tasks_and_spark_resolve_file_uri_to_same_path(spark, tmp_path):
    archive_uri = f"file:{tmp_path}/an archive"
    write_warc(create_df(spark, TABLE_SCHEMAS["pages"], [(1, "u", "<p>")]), archive_uri)
    assert tuples(read_warc(spark, archive_uri).select("payload")) == [(b"<p>",)]
