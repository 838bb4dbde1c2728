"""Model monitoring: score drift, score statistics, segments and model disagreement."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forewatch.functions.scores import (
    DEFAULT_THRESHOLD,
    DRIFT_THRESHOLD,
    N_SCORE_BINS,
    alert,
    score_bin_counts,
    is_alert,
    is_probability,
    population_stability_index,
)
from forewatch.operators.lookups import lookup_join

# A rank error of 1/2000 for quantiles, and a standard error of 0.8% for distinct counts.
_QUANTILE_ACCURACY = 2_000
_SKETCH_LOG_SIZE = 14


def daily_drift(scores: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute each model's daily score drift (PSI) against its first `baseline_days` days."""
    bin_cols = [f"_band_{i}" for i in range(N_SCORE_BINS)]
    daily_df = scores.groupBy("model_name", F.to_date("ts").alias("score_date")).agg(
        F.count("*").alias("n_scores"),
        F.avg("score").alias("mean_score"),
        *(
            count.alias(bin_cols[i])
            for i, count in enumerate(score_bin_counts(F.col("score")))
        ),
    )
    # With one row per day, each window partition stays small regardless of scoring volume.
    by_model = Window.partitionBy("model_name")
    with_age_df = daily_df.withColumn(
        "_age", F.datediff("score_date", F.min("score_date").over(by_model))
    )
    is_baseline = F.col("_age") < baseline_days
    baselines = {
        f"_first{c}": F.sum(F.when(is_baseline, F.col(c))).over(by_model)
        for c in bin_cols
    }
    psi = population_stability_index(
        list(map(F.col, bin_cols)), list(map(F.col, baselines))
    )
    psi_df = with_age_df.withColumns(baselines).select(
        "model_name", "score_date", "n_scores", "mean_score", psi.alias("psi")
    )
    return psi_df.withColumn("drifted", F.col("psi") > DRIFT_THRESHOLD)


def with_daily_and_overall_periods(scores: DataFrame) -> DataFrame:
    """Emit each row twice, with `period` set to its date and to `all`."""
    periods = F.array(F.to_date("ts").cast("string"), F.lit("all"))
    return scores.withColumn("period", F.explode(periods))


def score_sketches(
    scores: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Estimate score quantiles and the distinct count of alerting assets with fixed-size sketches."""
    estimates = F.percentile_approx(
        "score", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    alerting_asset_id = F.when(is_alert(F.col("score"), threshold), F.col("asset_id"))
    n_alerting = F.hll_sketch_estimate(
        F.hll_sketch_agg(alerting_asset_id, _SKETCH_LOG_SIZE)
    )
    return scores.groupBy(*keys).agg(
        F.count("*").alias("n_scores"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        n_alerting.alias("n_alerting_assets"),
    )


def score_health_aggregates(threshold: float = DEFAULT_THRESHOLD) -> list[Column]:
    """Return aggregate expressions that summarise valid scores and count invalid ones."""
    valid_score = F.when(is_probability(F.col("score")), F.col("score"))
    return [
        F.count(valid_score).alias("n_valid"),
        F.count_if(valid_score.isNull()).alias("n_invalid"),
        F.avg(valid_score).alias("mean_score"),
        F.stddev_pop(valid_score).alias("std_score"),
        F.max(valid_score).alias("max_score"),
        F.count_if(is_alert(valid_score, threshold)).alias("n_alerts"),
    ]


def explode_segments(
    scored: DataFrame, assets: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Emit each row once per `dimension`, with the asset's normalised value as `segment`."""

    def build_segment(dimension: str) -> Column:
        value = F.nullif(F.col(dimension), F.lit(""))
        return F.struct(
            F.lit(dimension).alias("dimension"),
            F.ifnull(value, F.lit("unknown")).alias("segment"),
        )

    lookup_df = assets.select(
        "asset_id", *(F.lower(F.trim(d)).alias(d) for d in dimensions)
    )
    joined_df = lookup_join(scored, lookup_df, ["asset_id"], "left")
    return joined_df.select(
        *scored.columns, F.inline(F.array(*map(build_segment, dimensions)))
    )


def compute_model_disagreement(
    latest_scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare the alerts of each pair of models on the windows that both scored.

    `latest_scores` has one row per model and window, so the self-join matches at most one row
    per model.
    """
    prediction = alert(F.col("score"), threshold)
    flagged_df = latest_scores.withColumns(
        {"alerts": prediction == 1, "right": prediction == F.col("label")}
    )
    pairs_df = flagged_df.alias("a").join(flagged_df.alias("b"), ["asset_id", "ts"])
    model_a = F.col("a.model_name")
    model_b = F.col("b.model_name")

    def count_exclusive(side: str, other_side: str, flag_col: str) -> Column:
        is_exclusive = F.col(f"{side}.{flag_col}") & ~F.col(f"{other_side}.{flag_col}")
        return F.count_if(is_exclusive).alias(f"n_only_{side}_{flag_col}")

    return (
        pairs_df.filter(model_a < model_b)
        .groupBy(model_a.alias("model_a"), model_b.alias("model_b"))
        .agg(
            F.count("*").alias("n_shared"),
            F.count_if(F.col("a.alerts") & F.col("b.alerts")).alias("n_both_alert"),
            count_exclusive("a", "b", "alerts"),
            count_exclusive("b", "a", "alerts"),
            count_exclusive("a", "b", "right"),
            count_exclusive("b", "a", "right"),
            F.avg(F.abs(F.col("a.score") - F.col("b.score"))).alias("mean_abs_diff"),
        )
    )
