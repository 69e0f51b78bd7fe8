"""A quality classifier: pooled random-indexing word vectors, scored by a small calibrated network."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    xxhash64,
)

from tillbook.llm.network import Network, fit_network
from tillbook.llm.tasks import map_texts, utf8_texts
from tillbook.llm.word_vectors import POOLED_SIZE, learn_word_vectors, pool_features
from tillbook.operators.frames import alias_columns

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
FOLDS = 5


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels are never trained on. Null ids are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(True))


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Scores depend only on the text, and null text is treated as empty."""

    vectors: Broadcast
    network: Network

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality."""

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            features = (
                pool_features(text_bytes, self.vectors.value)
                for text_bytes in utf8_texts(texts)
            )
            return pa.array(
                [float(self.network.probability(vector)) for vector in features],
                pa.float64(),
            )

        return predict_proba(text)

    def accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving duplicates and all columns."""
        return docs.filter(self.score() >= threshold)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> QualityModel:
    """Train word vectors on all documents, and the network on the `quality` labels outside the holdout set.

    The network trains on at most `max_examples` labelled documents, sampled by a seeded hash of their ids.
    Null labels and labels without a matching document are skipped. Examples are deduplicated by id, keeping
    the minimum label and one of the texts. With no examples, every score is 0.5. Other columns are ignored.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(learn_word_vectors(docs))
    train_labels = (
        labels.filter(~held_out() & isnotnull("quality"))
        .groupBy("doc_id")
        .agg(*alias_columns(good="min(quality) > 0"))
    )
    sort_keys = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    sampled = (
        train_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    featurized = map_texts(
        texts,
        "text",
        lambda text: (pool_features(text, vectors.value),),
        "inputs array<double>",
    )
    examples = (
        featurized.groupBy("doc_id", "good")
        .agg(*alias_columns(inputs="min(inputs)"))
        .withColumn("draw", sort_keys[0])
    )
    examples = examples.toArrow().sort_by("draw")
    features = (
        examples["inputs"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_SIZE)
    )
    return QualityModel(
        vectors, fit_network(features, examples["good"].to_numpy().astype(float), seed)
    )
