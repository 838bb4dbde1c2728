"""Removing lines that many documents share, such as menus and footers, by built-in functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.llm.support.expressions import or_empty
from forewatch.operators.joins import null_safe_join
from forewatch.operators.lookups import lookup_join
from forewatch.sources.scratch import keeps_only_result, materialize

# What tells documents apart even if ids repeat, and the two halves of a line's 128-bit hash.
_DOCUMENT_KEY_COLUMNS = ("id", "digest")
_LINE_HASH_COLUMNS = ("high", "low")


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    output_column: str = "deduplicated",
    broadcast_lines: int = 1_000_000,
) -> DataFrame:
    """Add a struct of `n_lines`, `n_dropped` and the `text` that the remaining lines make.

    Texts are split at line feeds. A line's key is the line without ASCII white space at its ends
    and with A to Z in lower case. A key of at least `min_length` code points that `min_documents`
    hold loses all its lines, except in the document with the largest id. Other lines are unchanged.

    A null or empty text is one empty line, and a text that loses all its lines becomes empty. Texts
    of any length are read whole. Rows that repeat both id and text count as one document and share
    its result; other ties of ids go by a hash of the text, and a null id is the smallest. Every row
    is kept with all its columns, except that one named like `output_column` is replaced.

    Only hashes and places are shuffled. While at most `broadcast_lines` go, their places are
    broadcast; beyond that, the texts are shuffled once to meet them.
    """
    if min_documents < 2:
        raise ValueError("a common line needs at least two documents")
    text = or_empty(text_column)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("digest"),
    )
    own_text = or_empty(F.col("row")[text_column])
    dropped = _find_common_line_positions(
        _hash_lines(rows, own_text, min_length), min_documents
    )
    if (dropped.agg(F.sum(F.size("places"))).first()[0] or 0) <= broadcast_lines:
        dropped = F.broadcast(dropped)
    marked = null_safe_join(rows, dropped, _DOCUMENT_KEY_COLUMNS, "left")

    lines, places = F.col("lines"), F.col("places")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
    reassembled = F.array_join(F.transform(kept, lambda place: lines[place]), "\n")
    result = F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size(places)).cast("long").alias("n_dropped"),
        F.when(places.isNull(), own_text).otherwise(reassembled).alias("text"),
    )
    others = (
        F.col("row")[name].alias(name) for name in docs.columns if name != output_column
    )
    split = marked.withColumn("lines", F.split(own_text, "\n"))
    return split.withColumn("result", result).select(
        *others, F.col("result").alias(output_column)
    )


def _hash_lines(rows: DataFrame, text: Column, min_length: int) -> DataFrame:
    """The document, `place` and hashed key of every line that is long enough."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lines = rows.select(
        *_DOCUMENT_KEY_COLUMNS,
        F.posexplode(F.split(folded, "\n")).alias("place", "line"),
    )
    key = F.btrim("line", F.lit(string.whitespace))
    hashes = (F.xxhash64(F.lit(half), key).alias(half) for half in _LINE_HASH_COLUMNS)
    return lines.filter(F.length(key) >= min_length).select(
        *_DOCUMENT_KEY_COLUMNS, "place", *hashes
    )


@keeps_only_result
def _find_common_line_positions(lines: DataFrame, min_documents: int) -> DataFrame:
    """For each document that loses lines, their `places`.

    Holders are first told apart by line and document and then counted in each task, so even a line
    that all documents hold sends one row per task to its total.
    """
    lines = materialize(lines)
    document = F.struct(*_DOCUMENT_KEY_COLUMNS)
    holders = (
        lines.select(*_LINE_HASH_COLUMNS, *_DOCUMENT_KEY_COLUMNS)
        .distinct()
        .groupBy(*_LINE_HASH_COLUMNS)
    )
    counted = holders.agg(F.count("*").alias("n"), F.max(document).alias("keeper"))
    common = materialize(counted.filter(F.col("n") >= min_documents).drop("n"))
    lost = lookup_join(lines, common, _LINE_HASH_COLUMNS).filter(
        ~document.eqNullSafe(F.col("keeper"))
    )
    return lost.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set("place").alias("places")
    )
