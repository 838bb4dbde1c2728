"""Tests for line-level deduplication against a pure-Python reference implementation."""

import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from forewatch.llm.lines import drop_common_lines
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    TO_LOWER,
    documents,
    create_docs_with_ids,
)

FOOTER = "Subscribe to our newsletter"


def reference_line_dedup(rows):
    """Return each row's ID, line count, dropped line count and remaining text."""
    doc_ids_by_line, expected = defaultdict(set), []

    def normalize(line):
        return line.strip(string.whitespace).translate(TO_LOWER)

    def should_keep(line, doc_id):
        ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 20 or len(ids) < 3 or doc_id == max(ids)

    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        expected.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return expected


def results(deduped_df):
    return Counter(map(tuple, deduped_df.select("doc_id", "deduplicated.*").collect()))


@pytest.mark.parametrize("broadcast_lines", [0, 10**6], ids=["shuffled", "broadcast"])
def test_line_dedup_matches_reference(spark, broadcast_lines):
    rng = random.Random(0)
    lines = [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        f" {FOOTER}",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]
    lines += ["\U0001f600" * 19, "K" * 20, "k" * 20, " " * 30, f"\x0b{'x' * 19}\x0c"]
    lines += [f"a line that few documents hold: {n}" for n in range(150)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(100)]
    texts += ["\n".join(lines[:12])] * 2 + [
        f"{FOOTER}\nshort\n" * 50_000,
        f"{'z' * 20}\n" * 5,
    ]
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, *[LONG_TEXT] * 3, FOOTER], start=-20)
    )
    rows += [rows[103]] * 3
    deduped_df = drop_common_lines(
        create_docs_with_ids(spark, rows), broadcast_lines=broadcast_lines
    )
    assert results(deduped_df) == Counter(reference_line_dedup(rows))


def test_keeps_line_in_one_document_with_null_or_duplicate_ids(spark):
    other_line = "Another line that three hold"
    rows = [(None, f"{FOOTER}\n{n}") for n in range(3)]
    rows += [(None, other_line), (1, f"{other_line}\na"), (1, f"{other_line}\nb")]
    deduped = [
        (row[0], row[-1])
        for row in results(drop_common_lines(create_docs_with_ids(spark, rows)))
    ]
    assert [doc_id for doc_id, text in deduped if FOOTER in text] == [None]
    assert [doc_id for doc_id, text in deduped if other_line in text] == [1]


def test_preserves_columns_without_text_shuffle_or_python_udfs(spark):
    docs = documents(spark, [FOOTER] * 3)
    deduped_df = drop_common_lines(docs.withColumn("deduplicated", F.lit(1)))
    assert deduped_df.columns == [*docs.columns, "deduplicated"]
    plan = deduped_df._jdf.queryExecution().simpleString()
    assert not re.search(r"Python|Arrow|\bExchange", plan)
    assert results(deduped_df) == Counter(
        [(0, 1, 1, ""), (1, 1, 1, ""), (2, 1, 0, FOOTER)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0
