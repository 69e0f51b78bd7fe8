"""Tests that exact deduplication groups texts by their bytes, regardless of index splits or hash collisions."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    run_duckdb_query,
    create_edge_case_documents,
)
from tests.support import Stop, assert_tables_equal, sample_folder, stopping_at, tuples
from tillbook.llm import exact_dedup, queries, statements
from tillbook.llm.exact_dedup import (
    PartitionLayout,
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillbook.llm.hash_pages import KeyRange, PageWriter
from tillbook.session import settings
from tillbook.sources import files


def test_hash_directory_doubles_and_pages_persist_all_texts(tmp_path):
    rng = random.Random(0)
    root = None
    seen = Counter()
    for batch_id in range(3):
        writer = PageWriter(f"{tmp_path}/{batch_id}.pages")
        index = KeyRange(root, bits=10, bucket_bytes=100, pages=writer)
        for key, variant in sorted(
            (rng.randrange(1024), rng.randrange(2)) for _ in range(900)
        ):
            text = f"text {key} {variant}".encode()
            entry, is_new = index.insert(key, text, batch_id, 1)
            seen[text] += 1
            assert (entry.text, entry.copies, is_new) == (
                text,
                seen[text],
                seen[text] == 1,
            )
            assert len(index.loaded) <= 1 + index.depth
        root = index.save()
        writer.close()
    assert len(index.directory) == 2**index.depth >= 128


def test_handles_hash_collisions_and_skew(cluster):
    texts = ["hot" if n % 3 == 0 else f"text {n % 200}" for n in range(900)]
    with settings(cluster, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result_df = find_exact_duplicates(
            create_documents_df(cluster, list(enumerate(texts))).repartition(4),
            bucket_bytes=10,
            key_bits=2,
        )
    expected = [
        (n, texts.index(text), texts.count(text), n == texts.index(text))
        for n, text in enumerate(texts)
    ]
    assert (
        sorted(tuples(result_df.select("doc_id", "keep_id", "group_size", "kept")))
        == expected
    )


def test_map_side_combine_emits_frequent_text_once_with_small_buffer(monkeypatch):
    monkeypatch.setattr(exact_dedup, "FOLD_BYTES", 5000)
    texts = ["hot" if n % 3 == 0 else f"text {n % 200}" for n in range(900)]
    table = pa.table(
        {"identity": [{"doc_id": n, "row_hash": n} for n in range(900)], "text": texts}
    )
    emitted = list(
        PartitionLayout(range_bits=3, key_bits=8, bucket_bytes=10).fold(
            table.to_batches(max_chunksize=50)
        )
    )
    rows_with_text = [row for row in emitted if row.text]
    assert [
        (row.identity["doc_id"], row.copies)
        for row in rows_with_text
        if row.text == b"hot"
    ] == [(0, 300)]
    assert (
        len(emitted) == sum(row.copies for row in rows_with_text) == 900
        and len(rows_with_text) == 601
    )
    assert (
        max(Counter(row.range_no for row in emitted if row.lead).values())
        <= 300 / 8 + 1
    )


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    result_df = find_exact_duplicates(docs)
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (5, 6, 7, 8, 9, None)]
    duplicates = [
        (1, 1, 3, True),
        (1, 1, 3, False),
        (2, 1, 3, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
    ]
    duplicates += [(9, 9, 2, True), (None, 9, 2, False)]
    assert Counter(
        tuples(result_df.select("doc_id", "keep_id", "group_size", "kept"))
    ) == Counter(singletons + duplicates)
    assert (
        result_df.filter("doc_id = 5").first().text_sha256
        == hashlib.sha256(b" ").hexdigest()
    )
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_persisted_index_deduplicates_across_batches_and_recovers_from_failed_commit(
    spark, tmp_path
):
    TextIndex(spark, str(tmp_path)).add(
        create_documents_df(spark, [(5, "old"), (6, "older")])
    )
    next_batch_df = create_documents_df(spark, [(1, "old"), (2, "new")])
    with stopping_at(files, "publish_json"), pytest.raises(Stop):
        TextIndex(spark, str(tmp_path)).add(next_batch_df)
    result_df = (
        TextIndex(spark, str(tmp_path))
        .add(next_batch_df)
        .select("doc_id", "keep_id", "group_size", "kept")
    )
    assert sorted(tuples(result_df)) == [(1, 5, 2, False), (2, 2, 1, True)]
    assert (
        TextIndex(spark, str(tmp_path))
        .add(create_documents_df(spark, [(7, "older")]))
        .first()
        .keep_id
        == 6
    )


def test_tasks_and_spark_resolve_index_uri_to_same_path(spark, tmp_path):
    index_uri = f"file:{tmp_path}/an index"
    TextIndex(spark, index_uri).add(create_documents_df(spark, [(5, "old")]))
    assert (
        TextIndex(spark, index_uri)
        .add(create_documents_df(spark, [(6, "old")]))
        .first()
        .keep_id
        == 5
    )
    assert list(tmp_path.glob("an index/pages/*.pages"))


def test_query_matches_reference_sql(spark):
    sf_dir = sample_folder("sf0.01")
    assert_tables_equal(
        queries.exact_copies(spark, sf_dir).toArrow(),
        run_duckdb_query(sf_dir, statements.EXACT_COPIES),
    )
