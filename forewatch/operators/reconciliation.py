"""Reconcile live alerts against the settled history, which includes late and corrected data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.functions.numeric import BIG_COUNT_TYPE
from forewatch.functions.scores import DEFAULT_THRESHOLD, is_alert
from forewatch.operators.features import scoring_features
from forewatch.operators.joins import null_safe_join
from forewatch.operators.ordered import OrderedRows, Frame, running_max, running_sum
from forewatch.operators.series import Series, clean_values, intake
from forewatch.spec import SeriesSpec


def replay_live_series(df: DataFrame, spec: SeriesSpec) -> Series:
    """Replay readings in version order as a live job would, keeping those that advance event time.

    This drops duplicates, corrections and out-of-order readings.
    """
    if spec.version is None:
        raise ValueError("the order of arrival needs a version column")
    time = F.col(spec.time)
    is_in_order = F.coalesce(time > F.col("_latest"), F.lit(True))
    arrivals = OrderedRows.of(clean_values(df, spec), spec.keys, [spec.version])
    with_watermark = arrivals.latest(spec.version).running(
        _latest=running_max(time, Frame.EARLIER)
    )
    accepted = with_watermark.transform(
        lambda part: part.filter(is_in_order).drop("_latest")
    )
    return Series(spec, accepted.stored().numbered())


def reconcile_alerts(
    df: DataFrame, spec: SeriesSpec, score: Column, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the `live_score`, `settled_score`, `cause` and `verdict` of each settled window.

    `score` is an expression over a window's features. The cause is `unscored` if no live window
    ended at that time, `late` if the live window had different timestamps, `corrected` if it had
    different versions, and otherwise `same`. The verdict is `confirmed` if both sides alert,
    `withdrawn` if only the live side does, `missed` if only the settled side does, and otherwise
    `quiet`.
    """
    join_keys = [*spec.keys, spec.time]
    joined_df = null_safe_join(
        _score_windows(intake(df, spec), score, "settled"),
        _score_windows(replay_live_series(df, spec), score, "live"),
        join_keys,
        "left",
    )
    live, settled = F.col("live"), F.col("settled")
    cause = (
        F.when(live.isNull(), "unscored")
        .when(live.start != settled.start, "late")
        .when(live.versions != settled.versions, "corrected")
        .otherwise("same")
    )
    live_alert = is_alert(live.score, threshold)
    settled_alert = is_alert(settled.score, threshold)
    verdict = (
        F.when(live_alert & settled_alert, "confirmed")
        .when(live_alert, "withdrawn")
        .when(settled_alert, "missed")
    )
    return joined_df.select(
        *join_keys,
        live.score.alias("live_score"),
        settled.score.alias("settled_score"),
        cause.alias("cause"),
        verdict.otherwise("quiet").alias("verdict"),
    )


def _score_windows(series: Series, score: Column, output_col: str) -> DataFrame:
    """Return each window's `score`, `start` time and sum of `versions` in a struct column.

    Every live timestamp is also in the settled series, at the same or a higher version. So two
    windows with the same end contain the same timestamps if their starts match, and the same
    versions if their version sums also match.
    """
    spec = series.spec
    version_cumsum = running_sum(F.col(spec.version).cast(BIG_COUNT_TYPE), Frame.SO_FAR)
    with_fingerprint = (
        series.ordered.stored()
        .running(_total=version_cumsum)
        .with_neighbours(
            spec.window,
            0,
            lambda window: {
                "_start": F.lag(spec.time, spec.window - 1).over(window),
                "_versions": F.col("_total")
                - F.zeroifnull(F.lag("_total", spec.window).over(window)),
            },
        )
    )
    windows = scoring_features(
        Series(spec, with_fingerprint), keep=["_start", "_versions"]
    )
    fingerprint = F.col("_start").alias("start"), F.col("_versions").alias("versions")
    return windows.select(
        *spec.keys,
        spec.time,
        F.struct(score.alias("score"), *fingerprint).alias(output_col),
    )
