"""Tests for token counting, length bucket boundaries and batch packing."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forewatch.llm.packing import (
    count_tokens,
    encode_tokens,
    optimal_boundaries,
    pack_batches,
    pack_texts,
)
from forewatch.llm.packing.tokens import SPLIT_PATTERN, read_encoding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_docs_with_ids,
    collect_by_doc_id,
    unpack_texts,
)
from tests.support import collect_sorted_tuples


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 4),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= length)
            for length, n in histogram.items()
        )

    actual = optimal_boundaries(histogram, n_buckets)
    candidates = combinations(histogram, min(n_buckets, len(histogram)) - 1)
    assert len(actual) <= n_buckets
    assert count_padded_tokens(actual) == min(
        count_padded_tokens([*lower, max(histogram)]) for lower in candidates
    )


def test_tokens_and_counts_match_whole_text_encoding(spark):
    rng = random.Random(0)
    fragments = [*"ab1'!\n\t\x1c\x85\u00a0\u2003\u3000é", " ", " ", "'s", "the"]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
        + ["<|endoftext|>"]
    )
    texts += [
        f"a{whitespace * n}b"
        for whitespace in " \n\u3000"
        for n in (4_096, 4_097, 4_098, 9_000)
    ]
    token_cols = count_tokens("text").alias("n"), encode_tokens("text").alias("tokens")
    actual = collect_by_doc_id(documents(spark, texts).select("doc_id", *token_cols))
    encoding = read_encoding(pattern=SPLIT_PATTERN)
    expected = [encoding.encode_ordinary(text or "") for text in texts]
    assert [row.n for row in actual] == list(map(len, expected))
    assert [row.tokens for row in actual] == [
        [*tokens, encoding.eot_token] for tokens in expected
    ]


def test_packs_five_megabyte_whitespace_runs_without_truncation(spark):
    encoding = read_encoding(pattern=SPLIT_PATTERN)
    whitespace_runs = ["    ", "\n\n\n\n", " \t\r\n"]

    def extrapolate_token_count(run, repeats):
        """Extrapolate linearly, since each extra repeat adds the same number of tokens."""
        n_once, n_twice = (
            len(encoding.encode_ordinary(f"the start{run * n}the end")) for n in (1, 2)
        )
        return n_once + (repeats - 1) * (n_twice - n_once) + 1

    docs = documents(
        spark, [f"the start{run * 1_250_000}the end" for run in whitespace_runs]
    )
    totals_df = (
        pack_texts(docs)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens"), F.sum(F.size("tokens")))
    )
    expected = [extrapolate_token_count(run, 1_250_000) for run in whitespace_runs]
    assert collect_sorted_tuples(totals_df) == [
        (doc_id, n, n) for doc_id, n in enumerate(expected)
    ]


def test_packed_tokens_round_trip_including_duplicates(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "nameless"),
        (4, "same id"),
        *[(99, "a flood")] * 200,
    ]
    packed_pdf = pack_texts(
        create_docs_with_ids(spark, rows), max_length=500, token_budget=2_000
    ).toPandas()
    assert (packed_pdf.tokens.map(len) == packed_pdf.n_tokens).all()
    assert not packed_pdf.duplicated(["batch_id", "slot"]).any()
    assert Counter(unpack_texts(packed_pdf)) == Counter(text or "" for _, text in rows)
    assert pack_texts(documents(spark, [])).count() == 0


def pack(docs):
    return pack_batches(
        docs, F.length("text"), max_length=32, n_buckets=4, token_budget=100
    )


def test_packs_each_token_exactly_once_within_budget(spark):
    rng = random.Random(1)
    lengths = [rng.choice([7, rng.randint(0, 90)]) for _ in range(600)]
    docs = documents(spark, ["x" * length for length in lengths])
    packed_df = pack(docs)
    rows = packed_df.toPandas().sort_values(["doc_id", "token_start"])
    by_document = rows.groupby("doc_id")
    by_batch = rows.groupby("batch_id")

    assert (by_document.n_tokens.sum() - 1).tolist() == lengths
    assert (by_document.n_tokens.cumsum() - rows.n_tokens == rows.token_start).all()
    boundaries = optimal_boundaries(rows.n_tokens.value_counts().to_dict(), 4)
    assert rows.padded_length.tolist() == [
        min(b for b in boundaries if b >= n) for n in rows.n_tokens
    ]
    assert list(by_batch.groups) == list(range(by_batch.ngroups))
    assert by_batch.slot.apply(
        lambda slots: sorted(slots) == list(range(len(slots)))
    ).all()
    assert (
        by_batch.bucket.nunique() == 1
    ).all() and by_batch.padded_length.sum().max() <= 100
    assert (by_batch.size() < 100 // by_batch.padded_length.first()).sum() <= 4
    assert collect_sorted_tuples(pack(docs.repartition(5))) == collect_sorted_tuples(
        packed_df
    )


def test_packs_duplicate_and_null_rows(spark):
    rows = pack(
        create_docs_with_ids(spark, [(1, "ab"), (1, "ab"), (None, None), (None, "")])
    ).collect()
    sequences = {(row.doc_id, row.copy, row.n_tokens) for row in rows}
    assert sequences == {(1, 0, 3), (1, 1, 3), (None, 0, 1), (None, 1, 1)}
    assert len({(row.batch_id, row.slot) for row in rows}) == 4
    assert pack(documents(spark, [])).count() == 0


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError, match="max_length"):
        pack_batches(documents(spark, []), F.lit(1), max_length=64, token_budget=32)
