"""Tokenisation and the mapping from tokens to clustering units."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.llm.support.batches import (
    MEGABYTE,
    Batches,
    Tokens,
    to_bytes,
    pieces,
    split_tokens,
)
from forewatch.operators.lookups import salted_join

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""
END_UNIT = 0
# The labels (units or classes) of two tokens, plus the words whose labels still need a join.
BIGRAM_SCHEMA = "first int, second int, first_word string, second_word string"

_SUFFIX_BYTES = 3
_CHUNK_BYTES = 12 * MEGABYTE


def tokenise_with_end_tokens(texts: pa.Array) -> Tokens:
    """Tokenise the texts and append `END` to each, which also acts as the next one's start."""
    vocabulary, word_ids, text_ids = split_tokens(texts)
    all_text_ids = np.arange(len(texts))
    end_offsets = np.searchsorted(text_ids, all_text_ids, "right")
    extended_vocabulary = pa.concat_arrays(
        [vocabulary.cast(pa.string()), pa.array([END])]
    )
    return Tokens(
        extended_vocabulary,
        np.insert(word_ids, end_offsets, len(vocabulary)),
        np.insert(text_ids, end_offsets, all_text_ids),
    )


def tokenise_batches(batches: Batches) -> Iterator[Tokens]:
    """Apply `tokenise_with_end_tokens` to the `text` column in chunks of bounded size."""
    for batch in batches:
        for chunk in pieces(batch["text"], _CHUNK_BYTES):
            yield tokenise_with_end_tokens(batch["text"][chunk])


@dataclass(frozen=True)
class Units:
    """Clustering units: one for each of `n_words` words (`END` first), then the suffix buckets.

    Rare words have too little context to be clustered individually, and unknown words have none.
    They are bucketed by suffix and the buckets are clustered like words, so every possible token
    has a class.

    Tasks resolve the buckets and `words`, a prefix of the `n_words`, locally. The rest need a join.
    """

    words: pa.Array
    n_words: int
    n_ending_groups: int

    def __len__(self) -> int:
        return self.n_words + self.n_ending_groups

    @property
    def n_joined(self) -> int:
        """The number of units that must be resolved by a join."""
        return self.n_words - len(self.words)

    def is_joined(self, unit: Column | np.ndarray) -> Column | np.ndarray:
        """Return whether the unit must be resolved by a join."""
        return (unit >= len(self.words)) & (unit < self.n_words)

    def of(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit and whether a join may still replace it with a word unit."""
        word_units = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        suffix_units = self.n_words + suffix_buckets(tokens, self.n_ending_groups)
        return np.where(word_units >= 0, word_units, suffix_units), (word_units < 0) & (
            self.n_joined > 0
        )


def suffix_buckets(tokens: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash each token's trailing bytes into one of `n_buckets` buckets."""
    reversed_bytes = pc.binary_reverse(tokens.cast(pa.binary()))
    suffixes = pc.binary_slice(reversed_bytes, 0, _SUFFIX_BYTES).dictionary_encode()
    hashes = np.fromiter(map(zlib.crc32, to_bytes(suffixes.dictionary)), int)
    return hashes[suffixes.indices.to_numpy()] % n_buckets


def bigram_fields(
    vocabulary: pa.Array,
    labels: np.ndarray,
    is_unresolved: np.ndarray,
    first_ids: np.ndarray,
    second_ids: np.ndarray,
) -> dict[str, np.ndarray | pa.Array]:
    """Build the `BIGRAM_SCHEMA` fields for the words at indices `first_ids` and `second_ids`."""
    unresolved_words = pc.if_else(pa.array(is_unresolved), vocabulary, None)
    return {
        "first": labels[first_ids].astype(np.int32),
        "second": labels[second_ids].astype(np.int32),
        "first_word": unresolved_words.take(first_ids),
        "second_word": unresolved_words.take(second_ids),
    }


def join_labels(bigrams: DataFrame, words: DataFrame, label_column: str) -> DataFrame:
    """Set each side of a bigram to its word's `label_column`, if the word is in `words`."""
    for side in ("first", "second"):
        join_key = f"{side}_word"
        lookup = words.select(
            F.col("word").alias(join_key), F.col(label_column).alias("listed")
        )
        joined = salted_join(bigrams, lookup, [join_key], "left")
        bigrams = joined.withColumn(side, F.coalesce("listed", side)).drop("listed")
    return bigrams.drop("first_word", "second_word")
