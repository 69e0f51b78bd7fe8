"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output, and the input table directory. The
first four return rows from their input with all columns unchanged; empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import exact_dedup, jaccard, mixing, packing, quality
from tillbook.llm.documents import SHUFFLE_CLEANUP_CONF, read
from tillbook.llm.queries import RECIPE
from tillbook.llm.tokens import Tokenizer
from tillbook.session import session_builder, settings
from tillbook.sources.parquet import write_table
from tillbook.sources.scratch import scratch_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table. Null text is scored as empty."""
    return quality.fit_quality_model(docs, read(spark, sf_dir, "labels")).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest ID. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (5-word shingles, Jaccard >= 0.8). Texts without words are all kept."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the token mixture. Null counts as a separate language or source."""
    return mixing.mix_documents(docs, RECIPE, Tokenizer())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences. Repeats of the same document never share a sequence."""
    return packing.pack_documents(docs, Tokenizer()).drop("identity")


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each writes Parquet to `<output>/<name>`, which the next stage reads."""
    output = output or scratch_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    with settings(spark, SHUFFLE_CLEANUP_CONF):
        for name, stage in STAGES:
            docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(
        session_builder("corpus-pipeline").getOrCreate(),
        arguments.tables,
        arguments.output,
    )
