"""Counts and ratios that describe a text, computed within its row by built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.llm.support.expressions import (
    WHITESPACE,
    array_sum,
    bind,
    index_range,
    matches,
    or_empty,
    share,
)

REPEAT_WINDOW = 5

_WORD_PATTERN = f"[^{WHITESPACE}]+"


def text_counts(texts: DataFrame) -> DataFrame:
    """Replace the column `text` by counts over the whole of it; a null text is an empty one.

    - `n_words`, `n_distinct_words`: runs of characters other than ASCII white space.
    - `word_chars`: the code points in words, of which `n_symbols` are among `#*$%&|<>`,
      `n_capitals` are upper case and `n_non_letters` are no letters.
    - `n_lines`: the lines that hold a word, of which `n_dup_lines` equal an earlier one.
    - `n_repeat_words`: the words inside any five-word window that occurs twice or more.
    """
    text = or_empty("text")
    others = [name for name in texts.columns if name != "text"]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    parts = texts.select(
        *others, matches(text, _WORD_PATTERN).alias("words"), lines.alias("lines")
    )
    parts = parts.withColumn("packed", F.concat_ws("", "words"))

    def characters(pattern: str) -> Column:
        return F.regexp_count("packed", F.lit(pattern))

    counts = {
        "n_words": F.size("words"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "word_chars": F.length("packed"),
        "n_symbols": characters("[#*$%&|<>]"),
        "n_capitals": characters(r"\p{Lu}"),
        "n_non_letters": characters(r"[^\p{L}\p{M}]"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    return parts.select(
        *others, *(n.cast("long").alias(name) for name, n in counts.items())
    )


def quality_ratios() -> dict[str, Column]:
    """What rules may test, from the columns of `text_counts`."""
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    n_lines = F.col("n_lines")
    return {
        "n_words": n_words,
        "word_length": share(word_chars, n_words),
        "line_length": share(n_words, n_lines),
        "distinct_word_share": share(F.col("n_distinct_words"), n_words),
        "symbol_share": share(F.col("n_symbols"), word_chars),
        "capital_share": share(F.col("n_capitals"), word_chars),
        "non_letter_share": share(F.col("n_non_letters"), word_chars),
        "dup_line_share": share(F.col("n_dup_lines"), n_lines),
        "repeat_word_share": share(F.col("n_repeat_words"), n_words),
    }


def _count_repeated_words(words: Column) -> Column:
    """Hashes clear the texts without a repeat; elsewhere, windows of one hash are compared."""
    starts = index_range(F.size(words) - (REPEAT_WINDOW - 1))

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def covered(hashes: Column) -> Column:
        placed = F.arrays_zip(hashes, starts).cast(
            "array<struct<hash:long, start:int>>"
        )
        repeated = bind(
            F.sort_array(placed),
            lambda ordered: _repeated_window_starts(words, ordered),
        )
        any_repeat = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(any_repeat, bind(repeated, _count_words_in_windows)).otherwise(0)

    return bind(F.transform(starts, lambda start: F.xxhash64(*window(start))), covered)


def _repeated_window_starts(words: Column, ordered: Column) -> Column:
    """The ascending starts of the windows whose words equal those of a neighbour in hash order."""

    def content(window: Column) -> Column:
        return F.slice(words, window.start + 1, REPEAT_WINDOW)

    def same(window: Column, other: Column) -> Column:
        return window.hash.eqNullSafe(other.hash) & (content(window) == content(other))

    def has_twin(window: Column, rank: Column) -> Column:
        return same(window, F.get(ordered, rank - 1)) | same(
            window, F.get(ordered, rank + 1)
        )

    return F.sort_array(F.filter(ordered, has_twin).start)


def _count_words_in_windows(starts: Column) -> Column:
    def until_next(start: Column, rank: Column) -> Column:
        return F.least(F.get(starts, rank + 1) - start, F.lit(REPEAT_WINDOW))

    return array_sum(F.transform(starts, until_next))
