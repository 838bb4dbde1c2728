"""Word shingling and the Jaccard similarity bounds used to compare shingle sets."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from forewatch.llm.support.batches import (
    to_bytes,
    run_start_mask,
    splitmix64,
    split_tokens,
)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity of at least `threshold` on shingles of `shingle_words` adjacent words."""

    shingle_words: int
    threshold: float

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need shingles of at least one word, and a threshold in (0, 1]"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than a shingle has one shingle, and a text without words has none.
        """
        vocabulary, word_ids, text_ids = split_tokens(texts)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes(vocabulary)), np.uint64
        )
        width = self.shingle_words
        n_words = np.bincount(text_ids, minlength=len(texts))
        # Zero-pad each text so that a short one still fills a single shingle.
        n_positions = len(word_ids) + width * len(texts)
        padded = np.zeros(n_positions + width, np.uint64)
        padded[np.arange(len(word_ids)) + width * text_ids] = word_hashes[word_ids]
        shingles = padded[:n_positions]
        for offset in range(1, width):
            shingles = splitmix64(shingles) + padded[offset : offset + n_positions]

        starts = np.cumsum(n_words + width) - n_words - width
        stops = starts + np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        sorted_shingles = (
            np.sort(shingles[start:stop])
            for start, stop in zip(starts, stops, strict=True)
        )
        return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        numerator, denominator = self._ratio()
        return -(-numerator * (size + other_sizes) // (numerator + denominator))

    def largest_partner(self, sizes: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can meet the threshold with the given overlap."""
        numerator, denominator = self._ratio()
        return overlaps * (numerator + denominator) // numerator - sizes

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length guaranteed to overlap a similar set, under any global order."""
        numerator, denominator = self._ratio()
        return sizes * (denominator - numerator) // denominator + 1

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()
