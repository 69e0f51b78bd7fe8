"""Represent a text as a set of hashed word n-grams (shingles) in a consistent global order."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillbook.llm.hashing import splitmix64_finalize

# The hash space is range-partitioned into this many equal-width fragments.
FRAGMENTS = 8
_FRAGMENT_BOUNDARIES = np.array(
    [i * (2**64 // FRAGMENTS) - 2**63 for i in range(1, FRAGMENTS)], np.int64
)

PARITY_WORDS = 16

# Prefix length is the number of shingles a matching set may lack, plus 1/PREFIX_MARGIN of the minimum overlap.
PREFIX_MARGIN = 8


@dataclass(frozen=True)
class Shingling:
    """Builds sets of `words`-word shingles. Two sets match if their Jaccard similarity is at least `threshold`."""

    words: int
    threshold: Fraction

    def hashes(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. A non-blank text shorter than a shingle has one hash."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.words, len(word_hashes))
        shingles = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
        for offset in range(width):
            shingles = splitmix64_finalize(
                shingles + word_hashes[offset : offset + len(shingles)]
            )
        sorted_hashes = np.sort(shingles.view(np.int64))
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    def outline(self, text: bytes) -> tuple[int, bytes, np.ndarray, int]:
        """Return the set's size, digest and prefix, and how many prefix shingles may appear in no other prefix.

        The prefixes of two matching sets both contain their first k common shingles, where k is the smaller margin.
        """
        shingles = self.hashes(text)
        min_overlap = self._needed(len(shingles))
        prefix = shingles[: len(shingles) - min_overlap + self._margin(len(shingles))]
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            prefix,
            len(prefix) - self._margin(min_overlap),
        )

    def cut(self, text: bytes) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the set's segment in each fragment, and a parity bitmap of its shingle counts per hash bucket.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        shingles = self.hashes(text)
        counts = np.bincount(
            shingles % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
        )
        return np.split(
            shingles, np.searchsorted(shingles, _FRAGMENT_BOUNDARIES)
        ), np.packbits(counts % 2).view(np.int64)

    def _needed(self, size: int) -> int:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def _margin(self, size: int) -> int:
        return -(-self._needed(size) // PREFIX_MARGIN)
