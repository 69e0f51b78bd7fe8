"""Word vectors learned by random indexing (Kanerva et al., 2000) and pooled into one feature vector per text.

Each token has a sparse random index vector derived from its hash. A word's vector is the sum of its
neighbours' index vectors across the corpus, rotated to distinguish left from right context. Words
are hashed into a fixed number of rows, so the table size is independent of the corpus.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillbook.llm.hashing import rolling_hashes
from tillbook.llm.tasks import Batches, map_batches, iter_rows, utf8_texts

ROW_BITS = 15
DIMENSIONS = 64

# Number of +1 or -1 entries per index vector, each derived from one byte of the token's hash.
INDEX_ENTRIES = 4

# Token distances at which cosine similarity is included in the pooled features.
LAGS = (1, 2, 3)
POOLED_SIZE = DIMENSIONS + len(LAGS) + 3

_SLICE_BYTES = 1 << 17
_BLOCKS = 128
_TASKS_PER_SUM = 512

# Character class per byte: 0 for whitespace, 1 for alphanumeric and non-ASCII, 2 for punctuation.
_BYTE_CLASSES = np.array(
    [
        0 if byte <= 32 else 1 if byte > 127 or chr(byte).isalnum() else 2
        for byte in range(256)
    ],
    np.int8,
)


def token_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Yield case-sensitive token hashes in bounded chunks. A token is a run of alphanumerics or of punctuation."""
    for start in range(0, len(text), _SLICE_BYTES):
        data = np.frombuffer(b" " + text[start : start + _SLICE_BYTES] + b" ", np.uint8)
        byte_classes = _BYTE_CLASSES.take(data)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_indices = np.flatnonzero(byte_classes.take(boundaries))
        yield rolling_hashes(
            data, boundaries.take(start_indices), boundaries.take(start_indices + 1)
        )


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a table of L2-normalized word vectors from all tokens in the `text` column. Unused rows are zero.

    Each task computes partial sums, which are merged per block in a two-stage aggregation. The sums
    are integers, so the result does not depend on partitioning.
    """
    schema = "block int, cohort int, sums binary"
    partial_sums = map_batches(
        docs.select("text"), _sum_contexts, schema, size=lambda row: len(row[2])
    )
    for key in (["block", "cohort"], ["block"]):
        partial_sums = map_batches(
            partial_sums.repartition(*key).sortWithinPartitions("block"),
            _add_blocks,
            schema,
        )
    sums = np.zeros((_BLOCKS, (DIMENSIONS << ROW_BITS) // _BLOCKS))
    for row in partial_sums.collect():
        sums[row.block] = np.frombuffer(row.sums, np.int64)
    sums = sums.reshape(-1, DIMENSIONS)
    # Square-root scaling and mean centring stop a few very frequent context words from dominating every vector.
    vectors = _l2_normalize(np.sign(sums) * np.sqrt(np.abs(sums)))
    used_mask = vectors.any(axis=1, keepdims=True)
    return _l2_normalize(
        used_mask * (vectors - vectors.sum(axis=0) / max(used_mask.sum(), 1))
    ).astype(np.float32)


def pool_features(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Pool a text into its mean word vector, lag similarities, mean-vector norm, lexical diversity and a length feature."""
    vector_sum = np.zeros(DIMENSIONS)
    similarity_sums = np.zeros(len(LAGS))
    num_tokens = 0
    seen = np.zeros(len(vectors), bool)
    for hashes in token_hashes(text):
        indices = _row_indices(hashes)
        token_vectors = vectors.take(indices, axis=0)
        vector_sum += token_vectors.sum(axis=0)
        similarity_sums += [
            np.einsum("ij,ij->", token_vectors[lag:], token_vectors[:-lag])
            for lag in LAGS
        ]
        seen[indices] = True
        num_tokens += len(indices)
    mean = vector_sum / max(num_tokens, 1)
    diversity = (np.count_nonzero(seen) + 1) / (num_tokens + 1)
    return np.concatenate(
        [
            mean,
            similarity_sums / max(num_tokens, 1),
            [np.sqrt(mean @ mean), diversity, 1 / np.sqrt(num_tokens + 1)],
        ]
    )


def _row_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - ROW_BITS)).view(np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _sum_contexts(batches: Batches) -> Iterator[tuple[int, int, bytes]]:
    sums = np.zeros(DIMENSIONS << ROW_BITS, np.int64)
    for hashes in (
        hashes
        for batch in batches
        for text in utf8_texts(batch["text"])
        for hashes in token_hashes(text)
    ):
        row_offsets = _row_indices(hashes) * DIMENSIONS
        hash_bytes = np.ascontiguousarray(
            hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :INDEX_ENTRIES].T
        )
        signs = np.where(hash_bytes < 128, 1, -1)
        np.add.at(
            sums,
            (row_offsets[1:] + hash_bytes[:, :-1] % DIMENSIONS).ravel(),
            signs[:, :-1].ravel(),
        )
        np.add.at(
            sums,
            (row_offsets[:-1] + (hash_bytes[:, 1:] + 1) % DIMENSIONS).ravel(),
            signs[:, 1:].ravel(),
        )
    task_group = TaskContext.get().partitionId() // _TASKS_PER_SUM
    for block, values in enumerate(sums.reshape(_BLOCKS, -1)):
        if values.any():
            yield block, task_group, values.tobytes()


def _add_blocks(batches: Batches) -> Iterator[tuple[int, int, bytes]]:
    for block, rows in groupby(iter_rows(batches), lambda row: row[0]):
        yield block, 0, sum(np.frombuffer(row[2], np.int64) for row in rows).tobytes()
