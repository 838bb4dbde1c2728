"""Ranking metrics for binary classification: ROC operating points, AUC and KS distance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.functions.numeric import BIG_COUNT_TYPE, ratio, rounded_ratio
from forewatch.operators.joins import null_safe_join
from forewatch.operators.ordered import OrderedRows, Frame, running_sum
from forewatch.sources.scratch import materialize


def count_by_score(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count `positives` and `negatives` per distinct `score`, from rows with a 0/1 `label`."""
    return scored.groupBy(*keys, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def to_operating_points(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Convert `count_by_score` output to operating points, using each score as a threshold.

    `true_positives` and `false_positives` count rows at or above the score. `all_positives`
    and `all_negatives` are the group totals.
    """
    counts_df = materialize(counts).withColumn("_descending", -F.col("score"))
    positives = F.col("positives")
    negatives = F.col("negatives")
    points = OrderedRows.of(counts_df, keys, ["_descending"]).running(
        true_positives=running_sum(positives, Frame.SO_FAR),
        false_positives=running_sum(negatives, Frame.SO_FAR),
        all_positives=running_sum(positives, Frame.ALL),
        all_negatives=running_sum(negatives, Frame.ALL),
    )
    return points.rows().drop("_descending")


def operating_points(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute one operating point per group and distinct score."""
    return to_operating_points(count_by_score(scored, keys), keys)


def compute_curves(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC and precision-recall curves without downsampling."""
    tp = F.col("true_positives")
    fp = F.col("false_positives")
    return points.select(
        *keys,
        F.col("score").alias("threshold"),
        tp,
        fp,
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, F.col("all_positives")).alias("recall"),
        ratio(fp, F.col("all_negatives")).alias("false_positive_rate"),
    )


def _concordant_and_total_pairs() -> tuple[Column, Column]:
    """Count concordant and total positive-negative pairs, doubled so that a tie counts as 1."""
    positives = F.nullif(F.col("positives"), F.lit(0)).cast("decimal(18,0)")
    discordant_weight = (2 * F.col("false_positives") - F.col("negatives")).cast(
        "decimal(18,0)"
    )
    total_pairs = F.sum("positives").cast(BIG_COUNT_TYPE) * F.sum("negatives") * 2
    return total_pairs - F.sum(positives * discordant_weight), total_pairs


def roc_auc() -> Column:
    """Aggregate operating points to the area under the ROC curve; null with only one class."""
    concordant_pairs, total_pairs = _concordant_and_total_pairs()
    return F.try_divide(concordant_pairs.cast("double"), total_pairs.cast("double"))


def rounded_roc_auc() -> Column:
    """Return `roc_auc` rounded to four decimals using exact arithmetic."""
    return rounded_ratio(*_concordant_and_total_pairs(), if_empty=None)


def ks_distance() -> Column:
    """Aggregate operating points to the Kolmogorov-Smirnov distance between the two classes."""
    tpr = F.try_divide("true_positives", "all_positives")
    fpr = F.try_divide("false_positives", "all_negatives")
    return F.max(F.abs(tpr - fpr))


def approx_roc_auc(
    scored: DataFrame,
    keys: Sequence[str],
    tolerance: float = 0.002,
    bins_per_logit: int = 64,
) -> DataFrame:
    """Compute each group's `n_positive`, `n_negative` and a `roc_auc` accurate to `tolerance`.

    Scores in [0, 1] are binned by log odds, so only small histograms are shuffled. Only pairs
    within one bin can be misranked. Groups with too many such pairs fall back to the exact AUC.
    """
    score = F.col("score")
    log_odds = F.ln(score + 1e-18) - F.ln(1 - score + 1e-18)
    histogram_df = scored.groupBy(
        *keys, F.floor(log_odds * bins_per_logit).alias("_bin")
    ).agg(
        F.min(score).alias("_lowest"),
        (F.min(score) < F.max(score)).alias("_mixed"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    metrics = [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        roc_auc().alias("roc_auc"),
    ]
    ambiguous_fraction = F.when(
        F.col("_mixed"),
        F.try_divide("positives", "all_positives")
        * F.try_divide("negatives", "all_negatives"),
    )
    is_within_tolerance = (
        F.zeroifnull(F.sum(ambiguous_fraction)) / 2 < tolerance
    ).alias("_precise")
    points = to_operating_points(
        histogram_df.withColumnRenamed("_lowest", "score"), keys
    )
    estimates_df = materialize(points.groupBy(*keys).agg(*metrics, is_within_tolerance))

    precise_df = estimates_df.filter("_precise").drop("_precise")
    imprecise_df = estimates_df.filter(~F.col("_precise"))
    if imprecise_df.isEmpty():
        return precise_df
    exact_points = operating_points(
        null_safe_join(scored, imprecise_df, keys, "left_semi"), keys
    )
    return precise_df.unionByName(exact_points.groupBy(*keys).agg(*metrics))
