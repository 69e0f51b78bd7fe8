"""Tests for the quality classifier, evaluated on held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
)
from tests.support import create_df, sample_folder, tuples
from tillbook.llm import queries
from tillbook.llm.documents import TABLE_SCHEMAS, read
from tillbook.llm.network import fit_temperature, fit_network
from tillbook.llm.quality import fit_quality_model, held_out
from tillbook.llm.word_vectors import DIMENSIONS, learn_word_vectors, pool_features


def test_predicts_held_out_labels_without_leakage(spark):
    sf_dir = sample_folder("sf0.01")
    scores_df = queries.quality_scores(spark, sf_dir)
    labels_df = read(spark, sf_dir, "labels")
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.95
    assert ((held_out_pdf.score - held_out_pdf.quality) ** 2).mean() <= 0.03

    flipped_df = labels_df.withColumn(
        "quality", when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    docs = (
        read(spark, sf_dir, "documents")
        .withColumns({"lang": lit("xx"), "source": lit("y")})
        .repartition(3)
    )
    rescored_df = docs.select("doc_id", fit_quality_model(docs, flipped_df).score())
    assert dict(tuples(rescored_df)) == dict(
        tuples(scores_df.select("doc_id", "score"))
    )


def test_words_in_same_context_have_similar_vectors(spark):
    texts = [
        f"the {pet} sleeps . we drink {drink} daily"
        for pet in ("cat", "dog")
        for drink in ("tea", "milk")
    ]
    vectors = learn_word_vectors(create_documents_df(spark, list(enumerate(texts))))
    cat, dog, tea = (
        pool_features(word, vectors)[:DIMENSIONS] for word in (b"cat", b"dog", b"tea")
    )
    assert cat @ dog > 0.99 and cat @ tea < 0.5


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (inputs[:, 0] * inputs[:, 1] > 0).astype(float)
    network = fit_network(inputs[:2000], labels[:2000])
    assert ((network.probability(inputs[2000:]) > 0.5) == labels[2000:]).mean() > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_scores_edge_case_rows_and_preserves_columns(spark):
    docs = create_edge_case_documents(spark)
    label_rows = [(n, n % 2, None) for n in range(20)] + [
        (1, 0, 0),
        (2, None, 0),
        (None, 1, 0),
    ]
    model = fit_quality_model(
        docs, create_df(spark, TABLE_SCHEMAS["labels"], label_rows)
    )
    scores = [score for (score,) in docs.select(model.score()).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] and scores[3] == scores[4]
    assert model.accepted(docs).collect() == [
        row for row, score in zip(docs.collect(), scores) if score >= 0.3
    ]


def test_empty_training_set_yields_neutral_score(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), create_df(spark, TABLE_SCHEMAS["labels"], [])
    )
    assert tuples(
        create_documents_df(spark, [(1, "any text")]).select(model.score())
    ) == [(0.5,)]
    assert model.accepted(create_documents_df(spark, [])).isEmpty()
