"""Small synthetic text corpora and helpers for the tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.llm.packing.tokens import END_OF_TEXT, read_encoding
from forewatch.sources.literal import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "12 34 !?",
    "One",
    "ONE",
    "one  two",
    "İstanbul \u212aelvin Été no\u00a0break wide\u2003space e\u0301 \U0001f600 nul\x00",
    "\u0301\u0301",
    "x" * 30_000,
    "again " * 30_000,
]
# A single line of about 3 MB.
LONG_TEXT = " ".join(f"the word {n % 9_973} of it" for n in range(150_000))

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = """
id key row size copies before label score words n_tokens length count sources node block kept values
gaps path parts language lang_pred vector shard rank _salt _draw a.b digest high low lines place
places depth pos cluster distance draw tokens
""".split()

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids from 0 and conflicting columns."""
    return create_docs_with_ids(spark, list(enumerate(texts)))


def create_docs_with_ids(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, with conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def collect_by_doc_id(df: DataFrame) -> list:
    """Collect all rows, sorted by `doc_id` with nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def unpack_texts(sequences: pd.DataFrame) -> list[str]:
    """Decode packed sequences into one text per document copy."""
    tokens = np.concatenate(
        list(sequences.sort_values(["doc_id", "copy", "token_start"]).tokens)
    )
    return read_encoding().decode(tokens.tolist()).split(END_OF_TEXT)[:-1]


def split_words(text: str | None, lower: bool = True) -> list[str]:
    """Split on ASCII whitespace, lowercasing ASCII letters by default."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER if lower else {})
    )


def prose(
    rng: random.Random, n_words: int, syllables: str = "ta ke mi no su ra li po ve du"
) -> str:
    """Generate a text of `n_words` random words, each with one to three syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )
