"""End-to-end tests of the pipeline stages on clean, edge-case and empty tables, and after shuffle output loss."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import create_df, get_physical_plan
from tillbook.llm.documents import TABLE_SCHEMAS, identity, select_documents
from tillbook.llm.tokens import Tokenizer
from tillbook.sources.scratch import staged


def test_pipeline_filters_deduplicates_and_packs_despite_shuffle_output_loss(
    spark, tmp_path
):
    clean = [
        (n, generate_text(n, 150), "en", "src1" if n % 5 == 0 else "src0")
        for n in range(200)
    ]
    # Synthetic texts, deliberately corrupted to fail the quality filter.
    low_quality = [
        (200 + n, generate_text(200 + n, 150).upper().replace(" ", "!! "), "en", "src0")
        for n in range(60)
    ]
    exact_dups = [
        (300 + n, text.replace(" ", "  "), *rest) for n, text, *rest in clean[:20]
    ]
    near_dups = [(400 + n, f"{text} the end", *rest) for n, text, *rest in clean[10:30]]
    create_documents_df(
        spark, clean + low_quality + exact_dups + near_dups
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(n < 200), 0) for n in range(0, 260, 2)]
    create_df(spark, TABLE_SCHEMAS["labels"], labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    with ThreadPoolExecutor(max_workers=1) as pool:
        job = pool.submit(corpus_pipeline.run, spark, str(tmp_path), f"{tmp_path}/out")
        while wait([job], timeout=3).not_done:
            map_output_tracker.removeOutputsOnExecutor(
                spark.sparkContext.getConf().get("spark.executor.id")
            )

    stage_outputs = [
        pq.read_table(tmp_path / "out" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    ]
    for rows, expected in zip(
        stage_outputs, [clean + exact_dups + near_dups, clean + near_dups, clean]
    ):
        assert sorted(tuple(row.values())[:4] for row in rows) == expected
    doc_counts = Counter(row["doc_id"] for row in stage_outputs[3])
    token_counts = Counter()
    encode = Tokenizer().encode
    assert {doc_counts[n] for n in range(200)} == {0, 1, 2}
    for chunk in job.result().collect():
        token_counts[chunk.doc_id] += chunk.n_tokens
    assert token_counts == {
        n: count * len(encode(clean[n][1].encode())) for n, count in doc_counts.items()
    }


def test_select_documents_shuffles_texts_once(cluster):
    docs = staged(create_documents_df(cluster, [(1, "text")]))
    plan = get_physical_plan(
        select_documents(staged(docs.select(identity(docs))), docs)
    )
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    ("condition", "counts"), [("true", [13, 9, 8]), ("false", [0, 0, 0])]
)
def test_stages_handle_edge_case_and_empty_tables_and_preserve_schema(
    spark, tmp_path, condition, counts
):
    create_df(spark, TABLE_SCHEMAS["labels"], []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    results = [create_edge_case_documents(spark).filter(condition)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1], str(tmp_path))))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    assert [df.count() for df in results[1:4]] == counts
    assert results[-1].filter("token_start = 0").count() == results[-2].count()
