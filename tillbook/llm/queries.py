"""Queries that run the operators with production settings on a folder containing `documents`, `pages` and `labels`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillbook.llm import (
    exact_dedup,
    extraction,
    jaccard,
    licenses,
    mixing,
    packing,
    quality,
    secret_scan,
    warc,
)
from tillbook.llm.documents import read
from tillbook.llm.tokens import Tokenizer
from tillbook.operators.frames import alias_columns
from tillbook.sources.scratch import staged, working_folder

# Generic license names. Every mention is reported, even if a more specific signature also matches.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")

# Curated sources by domain. All other sources are treated as web.
CURATED_SOURCES = {
    "encyclopedias": ("src1", "src2", "src3"),
    "books": ("src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}

# Match the corpus token count, upsampling curated domains and lower-resource languages.
RECIPE = mixing.MixtureConfig(
    domain_of_source={
        source: domain
        for domain, sources in CURATED_SOURCES.items()
        for source in sources
    },
    domain=mixing.Weights(
        {"web": 0.45, "encyclopedias": 0.2, "books": 0.15, "news": 0.2}
    ),
    lang=mixing.Weights({"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, other=0.02),
)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC and return each record's type and resolved payload size and digest."""
    with working_folder(spark, "warc") as archive_dir:
        warc.write_warc(read(spark, folder, "pages"), archive_dir)
        records = warc.read_warc(spark, archive_dir, with_payload=False)
        records = staged(
            records.withColumn("page_id", expr("bigint(headers['page-id'])")).drop(
                "headers"
            )
        )
    return warc.with_originals(
        records, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) as payload_bytes",
        "coalesce(original.payload_digest, payload_digest) as payload_digest",
        "record_type",
        "original.page_id as refers_to",
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's `BASE_PHRASES` mentions and list the labels of all licenses it declares."""
    findings = licenses.scan_licenses(read(spark, folder, "documents"))
    return findings.withColumn(
        "base", F.filter("detections", lambda d: d["rule"].isin(*BASE_PHRASES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) as n_base",
        "array_min(base.start) as first_word",
        "array_max(base.start) as last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') as base_labels",
        "array_join(array_sort(array_union(base.label, labels)), ',') as labels",
        "score",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extraction.extract_text(read(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained without the holdout labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scores = docs.withColumn(
        "score", quality.fit_quality_model(docs, read(spark, folder, "labels")).score()
    )
    output_cols = alias_columns(
        held_out=quality.held_out(),
        score="score",
        predicted=f"int(score >= {quality.THRESHOLD}d)",
    )
    return scores.select("doc_id", *output_cols)


def packed_sequences(
    spark: SparkSession, folder: str, ranks: str | None = None
) -> DataFrame:
    """Assign each document piece to a position in a 2,048-token training sequence."""
    return packing.pack_documents(
        read(spark, folder, "documents"), Tokenizer(ranks)
    ).drop("identity")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(
        read(spark, folder, "documents").select("doc_id", "text")
    ).drop("identity")


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate component (3-word shingles, Jaccard >= 0.9)."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return jaccard.find_near_duplicates(docs, words=3, threshold=0.9).select(
        "doc_id", "n_shingles", "component_id"
    )


def source_mixture(
    spark: SparkSession, folder: str, ranks: str | None = None
) -> DataFrame:
    """Return every document occurrence in the training mixture defined by `RECIPE`."""
    return mixing.plan_mixture(
        read(spark, folder, "documents"), RECIPE, Tokenizer(ranks)
    ).drop("identity")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts and digest of each document's regex-only matches, and all its spans as kind:start:end."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = (
        f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) as n_{kind}"
        for kind in secret_scan.PATTERN_KINDS
    )
    return secret_scan.scan_secrets(read(spark, folder, "documents")).selectExpr(
        "doc_id",
        *counts,
        f"sha2({format_spans('filter(spans, s -> not s.confirmed)')}, 256) as base_sha256",
        f"{format_spans('spans')} as spans",
    )
