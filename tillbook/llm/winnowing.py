"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003).

Computes a rolling hash for every k-gram and selects the minimum of each `window` consecutive hashes
along with its position, taking the rightmost on ties. Texts with a common substring of `k + window - 1`
characters are guaranteed to share a selected hash, and texts with no common k-gram share none. ASCII
whitespace and ASCII case are ignored, so reflowed text still matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    lit,
    size,
    try_divide,
)

from tillbook.llm.hashing import rolling_hashes
from tillbook.llm.tasks import utf8_texts

K = 16
WINDOW = 35

FINGERPRINT = "struct<hashes: array<long>, positions: array<int>>"

_WINDOWS_AT_ONCE = 1 << 18
_LOWER_HALF = np.uint64(2**32 - 1)


def compute_fingerprints(
    docs: DataFrame, k: int = K, window: int = WINDOW
) -> DataFrame:
    """Return `doc_id` and the `fingerprint` of the full text for each row of `docs`.

    Duplicate rows produce identical results, other columns are ignored, and empty input gives empty output.
    """
    return docs.select("doc_id", fingerprint("text", k, window).alias("fingerprint"))


def fingerprint(text: Column | str, k: int = K, window: int = WINDOW) -> Column:
    """Return a struct of the selected `hashes` in order and their k-grams' start `positions` in code points.

    Empty, blank or null text produces empty arrays. Text shorter than a window produces one hash, and
    text shorter than `k` is treated as a single k-gram.
    """
    if min(k, window) < 1:
        raise ValueError("k and the window must be at least 1")

    @arrow_udf(FINGERPRINT)
    def winnow_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            winnow(encoded.decode(errors="replace"), k, window)
            for encoded in utf8_texts(texts)
        ]
        hashes = pa.array(
            [doc_hashes for doc_hashes, _ in fingerprints], pa.list_(pa.int64())
        )
        positions = pa.array(
            [doc_positions for _, doc_positions in fingerprints], pa.list_(pa.int32())
        )
        return pa.StructArray.from_arrays([hashes, positions], ["hashes", "positions"])

    return winnow_udf(text)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hash sets. Two empty fingerprints score 1."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(
            intersection_size, size(array_union(left["hashes"], right["hashes"]))
        ),
        lit(1.0),
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Pair each `left` position with the first `right` position that has the same hash, omitting non-matches."""

    def match_positions(left_fp: dict, right_fp: dict) -> list[tuple[int, int]]:
        first_right_pos = dict(
            zip(reversed(right_fp["hashes"]), reversed(right_fp["positions"]))
        )
        left_entries = zip(left_fp["positions"], left_fp["hashes"])
        return [
            (pos, first_right_pos[hash_value])
            for pos, hash_value in left_entries
            if hash_value in first_right_pos
        ]

    @arrow_udf("array<struct<left: int, right: int>>")
    def match_positions_udf(left_fps: pa.Array, right_fps: pa.Array) -> pa.Array:
        matches = [
            match_positions(left_fp.as_py(), right_fp.as_py())
            for left_fp, right_fp in zip(left_fps, right_fps)
        ]
        return pa.array(
            matches, pa.list_(pa.struct({"left": pa.int32(), "right": pa.int32()}))
        )

    return match_positions_udf(left, right)


def winnow(
    text: str, k: int = K, window: int = WINDOW
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes selected by winnowing and their positions in the text."""
    code_points, positions = normalize_text(text)
    k = min(k, len(code_points))
    if not k:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    hashes, indices = map(
        np.concatenate,
        zip(*_window_minima(code_points, k, min(window, len(code_points) - k + 1))),
    )
    return hashes.view(np.int64), positions[indices]


def normalize_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z and drop ASCII whitespace, returning the code points and their original positions."""
    code_points = np.frombuffer(
        text.encode().lower().decode().encode("utf-32-le"), "<u4"
    )
    positions = np.flatnonzero(
        (code_points != 32) & ((code_points < 9) | (code_points > 13))
    )
    return code_points.take(positions), positions.astype(np.int32)


def _window_minima(
    code_points: np.ndarray, k: int, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and k-gram indices of the sliding-window minima, one chunk of windows at a time.

    Hashes are compared by their upper 32 bits. The lower 32 bits are replaced with a descending index,
    so a plain minimum selects the rightmost hash on ties and also encodes its position.
    """
    span, last_index = k + window - 1, -1
    for start in range(0, len(code_points) - span + 1, _WINDOWS_AT_ONCE):
        hashes = rolling_hashes(
            code_points[start : start + _WINDOWS_AT_ONCE + span - 1],
            slice(-k),
            slice(k, None),
        )
        minima = (hashes | _LOWER_HALF) - np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < window:
            step = min(width, window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        distinct_minima = np.concatenate(
            [minima[:1], minima[1:][minima[1:] != minima[:-1]]]
        )
        indices = (~distinct_minima & _LOWER_HALF).view(np.int64) + start
        indices, last_index = indices[indices > last_index], indices[-1]
        yield hashes[indices - start], indices
