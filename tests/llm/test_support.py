"""Tests for the helpers shared by the corpus operators."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forewatch.llm.support.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONF,
    MEGABYTE,
    map_text_batches,
    pieces,
    split_tokens,
)
from forewatch.llm.support.expressions import exclusive_prefix_sums
from forewatch.llm.support.letters import segment_words
from forewatch.llm.support.recurrence import scan_recurrence
from forewatch.llm.support.seeded import (
    bounded_sample,
    number_duplicates,
    uniform_draw,
    with_exclusive_prefix_sum,
)
from tests.llm.corpus import split_words
from tests.support import setting


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZÉ \t\n\x0b\x1c\u00a0")))
def test_tokens_are_split_on_ascii_whitespace(texts):
    vocabulary, word_ids, text_indices = split_tokens(pa.array(texts, pa.string()))
    actual = list(zip(text_indices, vocabulary.take(word_ids).to_pylist()))
    assert actual == [
        (n, word) for n, text in enumerate(texts) for word in split_words(text)
    ]


@settings(deadline=None)
@given(st.lists(st.text()))
def test_word_segments_cover_every_letter_once(texts):
    words = segment_words(texts)
    joined_words = "".join(
        texts[n][a:b] for n, a, b in zip(words.text, words.start, words.end)
    )
    assert list(filter(str.isalpha, joined_words)) == list(
        filter(str.isalpha, "".join(texts))
    )


def test_segmentation_splits_on_script_change_and_ignores_case():
    words = segment_words(["Abc中文abc, ABC"])
    assert list(zip(words.start, words.end, words.form)) == [
        (0, 3, 0),
        (3, 5, 1),
        (5, 8, 0),
        (10, 13, 0),
    ]


def test_batch_slices_never_split_a_text():
    texts = pa.array(["ab", None, "cd", "a long text", "e"])
    assert list(pieces(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


@pytest.mark.parametrize("own_limit", [None, MEGABYTE])
def test_text_batches_respect_byte_limit(spark, own_limit):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_texts": [len(batch)]}) for batch in batches)

    texts_df = spark.range(200, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    with setting(spark, BATCH_BYTES_CONF, own_limit):
        batch_sizes = [
            row.n_texts
            for row in map_text_batches(
                texts_df, get_batch_sizes, "n_texts long"
            ).collect()
        ]
    assert sum(batch_sizes) == 200
    assert (max(batch_sizes) - 1) * 100_000 <= (own_limit or BATCH_BYTES)


def test_scan_is_exact_for_non_decaying_recurrence():
    values = np.arange(1_000)
    assert (
        scan_recurrence(np.add, np.zeros((), int), values) == np.cumsum(values)
    ).all()


def test_prefix_sums_carry_across_blocks(spark):
    totals = (
        spark.range(1)
        .select(exclusive_prefix_sums(F.sequence(F.lit(1), F.lit(600))))
        .first()[0]
    )
    assert totals == list(accumulate(range(600)))


def test_bounded_sample_is_uniform_and_deterministic(spark):
    def sample_ids(num_partitions):
        df = spark.range(20_000, numPartitions=num_partitions)
        return sorted(
            row.id for row in bounded_sample(df, 400, uniform_draw(1, "id")).collect()
        )

    sampled_ids = sample_ids(3)
    assert len(sampled_ids) == 400 and sampled_ids == sample_ids(7)
    assert np.histogram(sampled_ids, 4)[0].min() > 70


def test_numbers_large_duplicate_group_consecutively(spark):
    numbered_df = number_duplicates(
        spark.range(25_002).selectExpr("if(id < 2, 7, NULL) AS id")
    )
    assert sorted(numbered_df.toPandas()["copy"]) == sorted([0, 1, *range(25_000)])


def test_prefix_sum_of_skewed_group_avoids_single_partition(spark):
    df = spark.range(3_000).withColumn("group", F.least(F.col("id") % 10, F.lit(1)))
    prefix_sum_df = with_exclusive_prefix_sum(
        df, "group", ["id"], F.lit(2), uniform_draw(0, "id")
    )
    assert "SinglePartition" not in prefix_sum_df._jdf.queryExecution().simpleString()
    expected = [
        (group, 2 * n) for group, size in enumerate([300, 2_700]) for n in range(size)
    ]
    assert (
        sorted((row.group, row.before) for row in prefix_sum_df.collect()) == expected
    )
