"""Jackknife (leave-one-unit-out) confidence intervals for alert quality metrics.

The windows of one machine overlap and share its incidents, so the independent units are machines,
not windows. Each leave-one-out metric is derived by subtracting that unit's contribution from the
totals, so the scores are ranked only twice rather than once per unit.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.functions.numeric import BIG_COUNT_TYPE, ratio
from forewatch.functions.scores import DEFAULT_THRESHOLD, is_alert
from forewatch.operators.joins import null_safe_join
from forewatch.operators.lookups import lookup_join
from forewatch.operators.ranking import to_operating_points, count_by_score
from forewatch.sources.scratch import materialize

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

_COUNT_COLUMNS = ("positives", "negatives", "hits", "false_alarms")


def jackknife_intervals(
    scored_df: DataFrame,
    keys: Sequence[str],
    unit_col: str,
    threshold: float = DEFAULT_THRESHOLD,
    z: float = Z_95,
) -> DataFrame:
    """Return `n_units`, `estimate`, `std_error`, `ci_low` and `ci_high` per group and `metric`.

    `scored_df` needs at least one key, a valid `score` and a 0/1 `label`. Precision, recall and F1
    at the threshold are 0 on a zero denominator, and ROC-AUC is null with only one class. The
    standard error is null with a single unit, or if any leave-one-out metric is null. The interval
    is the estimate plus or minus `z` standard errors, clipped to [0, 1].
    """
    contributions = materialize(
        _compute_unit_contributions(scored_df, keys, unit_col, threshold)
    )
    sums = F.struct(
        *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "won"))
    ).alias("total")
    with_totals = lookup_join(
        contributions, materialize(contributions.groupBy(*keys).agg(sums)), keys
    )
    total = F.col("total")
    remaining = {name: total[name] - F.col(name) for name in _COUNT_COLUMNS}
    estimates = _metric_columns(total)
    leave_one_out = _metric_columns(remaining | {"won": total.won - F.col("involved")})
    metric_structs = (
        F.struct(
            F.lit(name).alias("metric"),
            value.alias("estimate"),
            leave_one_out[name].alias("rest"),
        )
        for name, value in estimates.items()
    )

    n_units = F.count("*")
    is_defined = (n_units > 1) & (F.count("rest") == n_units)
    by_metric = with_totals.select(*keys, F.inline(F.array(*metric_structs))).groupBy(
        *keys, "metric"
    )
    stats_df = by_metric.agg(
        n_units.alias("n_units"),
        F.max("estimate").alias("estimate"),
        F.when(is_defined, F.stddev_pop("rest") * F.sqrt(n_units - 1)).alias(
            "std_error"
        ),
    )
    estimate = F.col("estimate")
    margin = z * F.col("std_error")
    low = F.greatest(estimate - margin, F.lit(0.0))
    high = F.least(estimate + margin, F.lit(1.0))
    bounds = {"ci_low": low, "ci_high": high}
    return stats_df.withColumns(
        {name: F.when(margin.isNotNull(), bound) for name, bound in bounds.items()}
    )


def _metric_columns(counts: Column | Mapping[str, Column]) -> dict[str, Column]:
    positives, negatives, true_positives, false_positives = (
        counts[name] for name in _COUNT_COLUMNS
    )
    max_pair_score = 2 * positives.cast("double") * negatives
    return {
        "precision": ratio(true_positives, true_positives + false_positives),
        "recall": ratio(true_positives, positives),
        "f1": ratio(2 * true_positives, true_positives + false_positives + positives),
        "roc_auc": F.try_divide(counts["won"].cast("double"), max_pair_score),
    }


def _compute_unit_contributions(
    scored_df: DataFrame, keys: Sequence[str], unit_col: str, threshold: float
) -> DataFrame:
    """Return each unit's `_COUNT_COLUMNS` and its weighted concordant pair counts for ROC-AUC.

    A pair is a positive and a negative row of the group. It counts 2 if the positive scores
    higher, and 1 on a tie. `won` sums the pairs whose positive belongs to the unit, and `involved`
    those with either row in the unit.
    """
    counts = materialize(count_by_score(scored_df, [*keys, unit_col]))
    sums = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    pooled_points = to_operating_points(counts.groupBy(*keys, "score").agg(*sums), keys)
    pair_counts = materialize(
        pooled_points.select(*keys, "score", *_pair_counts_per_row())
    )

    positives = F.col("positives")
    negatives = F.col("negatives")
    alert_flag = is_alert(F.col("score"), threshold).cast("long")
    pairs_as_positive = F.sum(positives.cast(BIG_COUNT_TYPE) * F.col("per_positive"))
    pairs_as_negative = F.sum(negatives.cast(BIG_COUNT_TYPE) * F.col("per_negative"))
    count_exprs = positives, negatives, alert_flag * positives, alert_flag * negatives
    unit_totals = (
        lookup_join(counts, pair_counts, [*keys, "score"])
        .groupBy(*keys, unit_col)
        .agg(
            *(
                F.sum(expr).alias(name)
                for name, expr in zip(_COUNT_COLUMNS, count_exprs, strict=True)
            ),
            pairs_as_positive.alias("won"),
            pairs_as_negative.alias("lost"),
        )
    )
    unit_points = to_operating_points(counts, [*keys, unit_col]).select(
        *keys, unit_col, positives, *_pair_counts_per_row()
    )
    within_unit = unit_points.groupBy(*keys, unit_col).agg(
        pairs_as_positive.alias("within")
    )
    pairs_involved = F.col("won") + F.col("lost") - F.col("within")
    return null_safe_join(unit_totals, within_unit, [*keys, unit_col]).withColumn(
        "involved", pairs_involved
    )


def _pair_counts_per_row() -> tuple[Column, Column]:
    """Return the weighted pair counts per positive and per negative row at an operating point."""
    negatives_below = F.col("all_negatives") - F.col("false_positives")
    positives_above = F.col("true_positives") - F.col("positives")
    return (
        (2 * negatives_below + F.col("negatives")).alias("per_positive"),
        (2 * positives_above + F.col("positives")).alias("per_negative"),
    )
