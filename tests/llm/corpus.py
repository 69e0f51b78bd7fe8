"""Small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df
from tillbook.llm.documents import TABLE_SCHEMAS

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "identity row repeat score size key kept count digest cluster n_tokens tokens leaf domain epoch budget "
    "page payload content spans labels detections fingerprint offset"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with stop words."""
    rng = random.Random(seed)
    syllables = "ba ne ri so tu ka lem dor win pas".split()
    stop_words = "the of and to in a is".split()

    def generate_word() -> str:
        return (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )

    return " ".join(
        generate_word() + rng.choice([""] * 12 + [",", "."]) for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 120_000)

# Covers nulls in every column, empty and very long texts, a duplicate row, and an ID shared by two texts.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "en", "src1"),
    (1, generate_text(1, 60), "en", "src1"),
    (2, generate_text(1, 60).replace(" ", " \t\n"), "en", "src2"),
    (3, None, None, None),
    (4, "", "de", "src1"),
    (5, " \n ", "de", None),
    (6, LONG_TEXT, None, "src4"),
    (7, LONG_TEXT + " end", "en", "src4"),
    (8, "x" * 100_000, "fr", "other"),
    (9, "Ünï 😀 côde\x00", "fr", "other"),
    (9, generate_text(2, 40), "fr", "other"),
    (None, generate_text(2, 40), "en", "src1"),
    (None, generate_text(3, 40), "en", "src1"),
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    padded_rows = [(*row, "en", "src0")[:4] for row in rows]
    return create_df(
        spark,
        TABLE_SCHEMAS["documents"],
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            **dict.fromkeys(COLLIDING_COLUMNS, lit("mine")),
            "a.b": create_map(lit(1), lit(2)),
        }
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_colliding_columns(create_documents_df(spark, EDGE_CASE_ROWS))


def run_duckdb_query(table_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `table_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))
