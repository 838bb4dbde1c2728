"""Evaluate and select thresholds for the teams' alert policies from operating points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.functions.scores import DEFAULT_THRESHOLD
from forewatch.operators.groups import cross_join_options
from forewatch.operators.metrics import threshold_sweep, threshold_table

# Each threshold adds two sums to the aggregation, and Spark's codegen handles at most a hundred.
_MAX_INLINE_THRESHOLDS = 40


def is_valid_fraction(col_name: str) -> Column:
    """Check whether a policy setting is in (0, 1]. The result is never null."""
    return F.coalesce((F.col(col_name) > 0) & (F.col(col_name) <= 1), F.lit(False))


def quality_by_policy(
    points: DataFrame, keys: Sequence[str], policies: DataFrame
) -> DataFrame:
    """Compute alert quality metrics for each policy that has a valid threshold.

    The distinct thresholds are evaluated in one aggregation if there are few, and otherwise in one
    sorted sweep. Only the aggregated result is joined to the policies.
    """
    valid_policies = policies.filter(is_valid_fraction("threshold")).select(
        "policy_id", "threshold"
    )
    thresholds_df = valid_policies.select("threshold").distinct()
    thresholds = [
        threshold for (threshold,) in thresholds_df.take(_MAX_INLINE_THRESHOLDS + 1)
    ]
    if len(thresholds) <= _MAX_INLINE_THRESHOLDS:
        metrics_df = threshold_table(points, keys, thresholds or [DEFAULT_THRESHOLD])
    else:
        metrics_df = threshold_sweep(points, keys, thresholds_df)
    metric_cols = ["precision", "recall", "f1", "roc_auc", "n_alerts", "n_positive"]
    return metrics_df.join(valid_policies, "threshold").select(
        *keys, "policy_id", "threshold", *metric_cols
    )


def _is_candidate_threshold() -> Column:
    # Lowering the threshold to a score without positives would only add false positives.
    return (F.col("score") > 0) & (F.col("positives") > 0)


def highest_threshold_for_recall(
    points: DataFrame, keys: Sequence[str], policies: DataFrame
) -> DataFrame:
    """Select the highest threshold that meets each policy's `min_recall`."""
    tp = F.col("true_positives")
    n_alerts = tp + F.col("false_positives")
    candidates_df = points.filter(_is_candidate_threshold()).select(
        *keys,
        "score",
        n_alerts.alias("n_alerts"),
        F.try_divide(tp, "all_positives").alias("recall"),
        F.try_divide(tp, n_alerts).alias("precision"),
    )
    targets_df = policies.filter(is_valid_fraction("min_recall")).select(
        "policy_id", "min_recall"
    )
    return (
        cross_join_options(candidates_df, targets_df)
        .filter(F.col("recall") >= F.col("min_recall"))
        .groupBy(*keys, "policy_id")
        .agg(
            F.max("score").alias("chosen_threshold"),
            *(
                F.max_by(name, "score").alias(name)
                for name in ("n_alerts", "recall", "precision")
            ),
        )
    )


def min_cost_threshold(
    points: DataFrame, keys: Sequence[str], policies: DataFrame
) -> DataFrame:
    """Select the threshold (a score, or 1) that minimises each policy's misclassification cost."""

    def build_candidate(
        threshold: Column, false_negatives: Column, false_positives: Column
    ) -> Column:
        return F.struct(
            threshold.alias("chosen_threshold"),
            false_negatives.alias("false_negatives"),
            false_positives.alias("false_positives"),
        )

    score = F.col("score")
    all_positives = F.col("all_positives")
    tp = F.col("true_positives")
    fp = F.col("false_positives")
    is_max_score = tp + fp == F.col("positives") + F.col("negatives")
    at_score = build_candidate(score, all_positives - tp, fp)
    above_all_scores = build_candidate(F.lit(1.0), all_positives, F.lit(0).cast("long"))
    candidates = F.array(
        F.when(_is_candidate_threshold() | (score == 1), at_score),
        F.when(is_max_score & (score < 1), above_all_scores),
    )
    candidates_df = points.select(*keys, F.inline(candidates)).dropna(
        subset=["chosen_threshold"]
    )

    fn_cost = F.col("miss_cost")
    fp_cost = F.col("false_alarm_cost")
    costs_df = policies.filter((fn_cost >= 0) & (fp_cost >= 0)).select(
        "policy_id", fn_cost, fp_cost
    )
    total_cost = fn_cost * F.col("false_negatives") + fp_cost * F.col("false_positives")
    candidate_cols = ["chosen_threshold", "false_negatives", "false_positives"]
    rank_key = F.struct(
        total_cost.alias("total_cost"), -F.col("chosen_threshold"), *candidate_cols
    )
    grouped = cross_join_options(candidates_df, costs_df).groupBy(*keys, "policy_id")
    return grouped.agg(F.min(rank_key).alias("best")).select(
        *keys,
        "policy_id",
        *(f"best.{name}" for name in [*candidate_cols, "total_cost"]),
    )
