"""Model fitting: corpus counts and smoothed class transition and word emission probabilities."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.llm.class_lm.exchange import END_CLASS, cluster_units
from forewatch.llm.class_lm.neighbours import count_neighbours
from forewatch.llm.class_lm.units import END, Units, suffix_buckets, tokenise_batches
from forewatch.llm.support.batches import Batches, map_text_batches, make_text_udf
from forewatch.sources.scratch import materialize, make_scratch_path, scratch_scope

MAX_BROADCAST_WORDS = 1 << 19
DISCOUNT = 0.5
# Half the discounted mass of a word seen once.
UNKNOWN_MASS = 0.25


@dataclass(frozen=True)
class WordClasses:
    """Word class assignments, class bigram counts and distinct word counts per class.

    `words` holds every training `word` with its count `n` and its `class`. The `n_placed` most
    frequent words, including the end token, are clustered individually; all others take the class
    of their suffix bucket.

    P(word | previous) = transitions[class of previous, class] * mass of word / class_mass[class].
    A known word's mass is its count minus its class's discount. The discounted mass is spread over
    the class's out-of-vocabulary words, assumed to be twice as many as its known words.
    """

    words: DataFrame
    n_placed: int
    endings: np.ndarray
    pairs: np.ndarray
    n_distinct: np.ndarray

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Look up each token's class in the word table. Intended for small inputs."""
        matched_words = self.words.filter(
            F.col("word").isin(tokens.unique().to_pylist())
        ).toArrow()
        return look_up_words(tokens, matched_words, self.endings)[1]

    def discounts(self) -> np.ndarray:
        """Return `DISCOUNT` for classes that can contain out-of-vocabulary words, otherwise 0."""
        return DISCOUNT * (np.bincount(self.endings, minlength=len(self.pairs)) > 0)

    def class_mass(self) -> np.ndarray:
        """Return the total word mass per class. With no training data, the end token is unknown."""
        mass = self.pairs.sum(axis=0) + self.discounts()
        mass[END_CLASS] = max(mass[END_CLASS], UNKNOWN_MASS)
        return mass

    def transitions(self) -> np.ndarray:
        """Return class bigram probabilities with Witten-Bell smoothing towards the class prior."""
        prior = self.class_mass() / self.class_mass().sum()
        n_successors = np.maximum((self.pairs > 0).sum(axis=1, keepdims=True), 1)
        return (self.pairs + n_successors * prior) / (
            self.pairs.sum(axis=1, keepdims=True) + n_successors
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: the word classes and a table of every training `word` with its count `n`."""

    word_classes: WordClasses

    @property
    def counts(self) -> DataFrame:
        """Every training `word` with its count `n` and its `class`."""
        return self.word_classes.words

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(self.word_classes.pairs.sum())


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    sweeps: int = 8,
    min_unit_count: int = 20,
    ending_units: int = 4_096,
    text_column: str = "text",
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> ClassModel:
    """Count all words and bigrams in the texts and cluster the words into `n_classes` classes.

    Texts are split on ASCII whitespace, and A to Z are lowercased. Words that occur at least
    `min_unit_count` times are clustered individually; rarer words are clustered in `ending_units`
    suffix buckets. Every word retains its exact count. Texts are never truncated, null texts are
    treated as empty, duplicate rows are all counted, and other columns are ignored. With empty
    input, every token is out of vocabulary. Frequency ties are broken lexicographically.

    The `broadcast_words` most frequent words are broadcast to the tasks and the rest are resolved
    with a join. This affects only the query plan, never the result.
    """
    if n_classes < 2 or ending_units < 1:
        raise ValueError("need two classes and one ending unit")
    spark = docs.sparkSession
    texts = docs.select(F.col(text_column).alias("text"))
    path = make_scratch_path(spark, "words")
    with scratch_scope(spark):
        partial_counts = map_text_batches(texts, _count_words, "word string, n long")
        counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        is_common = (F.col("word") != END) & (F.col("n") >= min_unit_count)
        common_words, n_common = _rank_words(counts.filter(is_common))
        broadcast_vocab = (
            common_words.filter(F.col("unit") <= broadcast_words)
            .toArrow()
            .sort_by("unit")
        )
        words = broadcast_vocab["word"].combine_chunks().cast(pa.string())
        units = Units(
            pa.concat_arrays([pa.array([END]), words]), n_common + 1, ending_units
        )

        n_tokens = counts.agg(F.sum("n")).first()[0] or 0
        neighbours = count_neighbours(texts, units, common_words, n_tokens, n_classes)
        classes, pairs = cluster_units(neighbours, sweeps)
        suffix_units = (
            classes.filter(F.col("unit") >= units.n_words).toArrow().sort_by("unit")
        )
        suffix_classes = suffix_units["class"].to_numpy()
        classify_udf = make_text_udf(
            lambda tokens: pa.array(_classify_by_suffix(tokens, suffix_classes)), "int"
        )
        clustered_words = common_words.join(classes, "unit").drop("unit")
        remaining_words = counts.filter(~is_common).withColumn(
            "class", classify_udf("word")
        )
        clustered_words.unionByName(remaining_words).write.parquet(path)

    word_table = spark.read.schema(clustered_words.schema).parquet(path)
    class_sizes = dict(word_table.groupBy("class").count().collect())
    n_distinct = np.array(
        [class_sizes.get(class_id, 0) for class_id in range(n_classes)]
    )
    return ClassModel(
        WordClasses(word_table, units.n_words, suffix_classes, pairs, n_distinct)
    )


def get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` rows of a word count table: the end token, then by descending count."""
    return (
        counts.orderBy(F.col("word") != END, F.desc("n"), "word").limit(limit).toArrow()
    )


def look_up_words(
    tokens: pa.Array, word_table: pa.Table, suffix_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's count and class, or 0 and its suffix class if not in `word_table`."""
    indices = pc.index_in(tokens, word_table["word"].combine_chunks().cast(pa.string()))
    count, word_class = (
        word_table[name].take(indices).fill_null(0).to_numpy()
        for name in ("n", "class")
    )
    return count, np.where(
        count > 0, word_class, _classify_by_suffix(tokens, suffix_classes)
    )


def _classify_by_suffix(tokens: pa.Array, suffix_classes: np.ndarray) -> np.ndarray:
    is_end = pc.equal(tokens, END).to_numpy(zero_copy_only=False)
    return np.where(
        is_end, END_CLASS, suffix_classes[suffix_buckets(tokens, len(suffix_classes))]
    )


def _rank_words(counts: DataFrame) -> tuple[DataFrame, int]:
    """Add a 1-based frequency rank as `unit` with a distributed sort; also return the row count."""
    position_cols = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    ranked = materialize(counts.orderBy(F.desc("n"), "word").withColumns(position_cols))
    partitions = sorted(
        ranked.groupBy("part").agg(F.min("serial"), F.count("*")).collect()
    )
    offsets = np.zeros(partitions[-1].part + 1 if partitions else 1, np.int64)
    total = 0
    for partition_id, min_row_id, row_count in partitions:
        offsets[partition_id] = total + 1 - min_row_id
        total += row_count
    unit = F.col("serial") + F.lit(offsets)[F.col("part")]
    return ranked.select("word", "n", unit.cast("int").alias("unit")), total


def _count_words(batches: Batches) -> Batches:
    for tokens in tokenise_batches(batches):
        yield pa.record_batch(
            {"word": tokens.vocabulary, "n": np.bincount(tokens.word)}
        )
