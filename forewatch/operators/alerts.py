"""Group alerts into bursts and episodes, and measure their lead time on reported incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.functions.clock import MICROSECOND, floor_time, seconds_between
from forewatch.functions.numeric import flag
from forewatch.functions.scores import DEFAULT_THRESHOLD, is_alert
from forewatch.operators.groups import cross_join_options, top_n_per_group
from forewatch.operators.ordered import (
    OrderedRows,
    Frame,
    as_of_join,
    running_max,
    running_min,
    running_sum,
)
from forewatch.sources.scratch import materialize

DEFAULT_NOTICE = timedelta(minutes=60)

_ALERT_KEYS = ["model_name", "asset_id"]


def count_bursts(
    latest_scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count runs of consecutive alerts per model and asset, and those with no positive label."""
    alerting = is_alert(F.col("score"), threshold)
    # Gaps and islands: alerts in the same burst have the same number of preceding non-alert rows.
    with_burst_id = OrderedRows.of(
        materialize(latest_scores), _ALERT_KEYS, ["ts"]
    ).running(burst=running_sum(flag(~alerting), Frame.EARLIER))
    bursts = with_burst_id.rows().filter(alerting).groupBy(*_ALERT_KEYS, "burst")
    burst_stats = bursts.agg(
        F.when(F.max("label") == 0, F.count("*")).alias("false_rows")
    )
    return burst_stats.groupBy(_ALERT_KEYS).agg(
        F.count("*").alias("n_bursts"),
        F.count("false_rows").alias("n_false_bursts"),
        F.zeroifnull(F.sum("false_rows")).alias("n_false_burst_rows"),
    )


def top_noisy_assets(bursts: DataFrame, n: int = 10) -> DataFrame:
    """Return each model's top `n` assets by false bursts, given the output of `count_bursts`."""
    order = [F.desc("n_false_bursts"), F.desc("n_false_burst_rows"), "asset_id"]
    ranked = top_n_per_group(
        bursts.filter(F.col("n_false_bursts") > 0), ["model_name"], order, n
    )
    return ranked.select(
        "model_name",
        "rank",
        "asset_id",
        "n_bursts",
        "n_false_bursts",
        "n_false_burst_rows",
    )


def merge_episodes(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge alert intervals at most `max_gap` apart into episodes, per model and asset.

    Both input and output have `first_ts`, `last_ts`, `n_alerts` and `peak_score`.
    """
    aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_alerts").alias("n_alerts"),
        F.max("peak_score").alias("peak_score"),
    ]
    start = F.col("first_ts")
    # Intervals starting in the same `max_gap` bucket always merge, so pre-aggregate before sorting.
    buckets = intervals.groupBy(
        *_ALERT_KEYS, floor_time(start, max_gap).alias("slot")
    ).agg(*aggs)
    within_gap = F.coalesce(start <= F.col("reached") + max_gap, F.lit(False))
    with_episode_id = (
        OrderedRows.of(materialize(buckets), _ALERT_KEYS, ["first_ts"])
        .running(reached=running_max(F.col("last_ts"), Frame.EARLIER))
        .running(episode=running_sum(flag(~within_gap), Frame.SO_FAR))
    )
    return (
        with_episode_id.rows()
        .groupBy(*_ALERT_KEYS, "episode")
        .agg(*aggs)
        .drop("episode")
    )


def match_tickets(
    alerts: DataFrame, tickets: DataFrame, notice: timedelta = DEFAULT_NOTICE
) -> DataFrame:
    """Add the `ticket_id` and `lead_seconds` of the next incident within `notice` of each alert."""
    incident_starts = (
        tickets.dropna(subset=["asset_id", "started_at"])
        .groupBy("asset_id", F.col("started_at").alias("ts"))
        .agg(F.min("ticket_id").alias("ticket_id"))
    )
    next_incident = running_min(F.struct("ts", "ticket_id"), Frame.LATER)
    joined = as_of_join(
        alerts, incident_starts, ["asset_id"], "ts", _next=next_incident
    )
    start = F.col("_next.ts")
    within_notice = start <= F.col("ts") + notice
    return joined.select(
        *alerts.columns,
        F.when(within_notice, F.col("_next.ticket_id")).alias("ticket_id"),
        F.when(within_notice, seconds_between(F.col("ts"), start)).alias(
            "lead_seconds"
        ),
    )


def compute_lead_times(
    scores: DataFrame,
    tickets: DataFrame,
    notice: timedelta = DEFAULT_NOTICE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return whether each model alerted within `notice` before each incident, and the lead time."""
    counts = materialize(
        scores.groupBy(*_ALERT_KEYS, "ts").agg(
            F.count("*").alias("_scores"),
            F.count_if(is_alert(F.col("score"), threshold)).alias("_alerts"),
        )
    )
    valid_tickets = tickets.select("ticket_id", "asset_id", "started_at").dropna()
    ticket_models = cross_join_options(
        valid_tickets, counts.select("model_name").distinct()
    )

    warned = F.col("n_alerts") > 0
    outcome = (
        F.when(warned, "warned")
        .when(F.col("n_scores") > 0, "missed")
        .otherwise("unscored")
    )
    result_cols = {"outcome": outcome, "lead_seconds": F.when(warned, F.col("_lead"))}
    return (
        _totals_before_start(ticket_models, counts, notice)
        .withColumns(result_cols)
        .drop("_lead")
    )


def _totals_before_start(
    tickets: DataFrame, counts: DataFrame, notice: timedelta
) -> DataFrame:
    """Count scores and alerts per notice period by differencing running totals at its bounds."""
    start = F.col("started_at")
    is_lower = F.col("_opens")
    lookup_ts = F.when(is_lower, start - notice).otherwise(start) - MICROSECOND
    bounds = tickets.withColumn("_opens", F.explode(F.lit([True, False]))).withColumn(
        "ts", lookup_ts
    )
    joined = as_of_join(
        bounds,
        counts,
        _ALERT_KEYS,
        "ts",
        n_scores=running_sum(F.col("_scores"), Frame.EARLIER),
        n_alerts=running_sum(F.col("_alerts"), Frame.EARLIER),
        next_alert=running_min(F.when(F.col("_alerts") > 0, F.col("ts")), Frame.LATER),
    )
    return joined.groupBy("ticket_id", *_ALERT_KEYS).agg(
        *(
            (F.max(total) - F.min(total)).alias(total)
            for total in ("n_scores", "n_alerts")
        ),
        F.max(F.when(is_lower, seconds_between(F.col("next_alert"), start))).alias(
            "_lead"
        ),
    )
