"""Fit a decision list to labelled documents and apply it to a corpus."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.llm.quality.decision_list import DecisionList, learn_decision_list
from forewatch.llm.quality.measures import quality_ratios, text_counts
from forewatch.llm.support.seeded import sample_labelled_texts


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_labelled_rows: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DecisionList:
    """Learn rules that reject documents labelled 0 and keep those labelled 1.

    At most `max_labelled_rows` labels are sampled by id hash, and only those documents' features
    are collected to the driver. Null ids and labels are ignored. If either class is missing, no
    rules are learned and every document is kept.
    """
    sample_df = sample_labelled_texts(
        docs, labels, label_column, max_labelled_rows, id_column, text_column
    )
    features = quality_ratios()
    rows = sorted(text_counts(sample_df).select(*features.values(), "label").collect())
    *columns, label = np.array(rows, float).reshape(-1, len(features) + 1).T
    return learn_decision_list(dict(zip(features, columns, strict=True)), label == 0)


def judge_quality(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `text_counts`, `base_failed`, `rejected_by` and `kept` for each input row.

    A text fails the baseline checks if it has fewer than `min_words` words (as null and empty texts
    do) or if more than `max_repeat_percent` percent of its words are in repeated windows.
    `rejected_by` is the first matching learned rule, or null. A text is kept if it passes both the
    baseline checks and the rules. Rows are evaluated independently with no shuffle, even if their
    ids are null or duplicated. Texts are never truncated.
    """
    counts_df = text_counts(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    check_columns = {
        "base_failed": (n_words < min_words) | is_repetitive,
        "rejected_by": rules.first_match(quality_ratios()),
    }
    is_kept = ~F.col("base_failed") & F.col("rejected_by").isNull()
    return (
        counts_df.withColumns(check_columns)
        .withColumn("kept", is_kept)
        .withColumnRenamed("id", id_column)
    )
