"""Daily evaluation of the serving model, with a log of each retraining decision."""

import math
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.scores import (
    DRIFT_THRESHOLD,
    N_SCORE_BINS,
    score_bin,
    population_stability_index,
)
from forewatch.ml.linear import TERM_SCHEMA, LinearModel, Term
from forewatch.ml.logistic import fit_model
from forewatch.operators.features import make_feature_function, feature_names
from forewatch.operators.ranking import operating_points, roc_auc
from forewatch.operators.series import Series
from forewatch.operators.sliding import apply_sliding_window
from forewatch.operators.windows import has_history, horizon_label
from forewatch.sources.literal import create_local_df
from forewatch.sources.tables import READINGS
from forewatch.spec import SeriesSpec
from forewatch.streaming.scoring import MonotonicTimeJob

_LOG_SCHEMA = (
    "batch_date date, n_windows bigint, n_positive bigint, serving_model int, roc_auc double, "
    "psi double, reason string, n_train bigint, challenger_auc double, next_model int, "
    f"promoted_terms array<struct<{TERM_SCHEMA}>>"
)


class _DailyMetrics(NamedTuple):
    """A model's metrics on the windows whose label horizon was completed on one day."""

    n_positive: int
    roc_auc: float | None
    bands: Sequence[int]


class _ServingState(NamedTuple):
    """The serving model, its first-day score histogram, and the cumulative window count."""

    number: int
    terms: Sequence[Term]
    baseline: Sequence[int] | None = None
    n_earlier: int = 0


class DailyReview(MonotonicTimeJob):
    """Evaluates the model on each arrival day's newly labelled windows and retrains if needed.

    If a day's ROC-AUC is below `min_auc`, or its population stability index (PSI) against the
    model's first day exceeds `drift_limit`, a challenger is trained on all earlier days. It is
    promoted if its ROC-AUC on that day is higher. The feed must be ordered by date, then version.

    A micro-batch may contain several days or part of one. The latest day's decision is logged
    immediately and recomputed if more data arrives for that day, so the log does not depend on
    micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_model: LinearModel,
        min_auc: float = 0.85,
        drift_limit: float = DRIFT_THRESHOLD,
        spec: SeriesSpec = READINGS,
    ):
        super().__init__(spark, folder, spec)
        self.min_auc = min_auc
        self.drift_limit = drift_limit
        self._first = _ServingState(0, initial_model.terms)
        self._features = feature_names(spec.sensors)
        self._examples = self.table("examples")
        self._log = self.table("decisions", F.col("batch_date"))

    def period(self) -> Column:
        """Return the arrival date."""
        return F.to_date("received_at")

    def result(self) -> DataFrame:
        """Return each day's metrics, retraining reason and next serving model."""
        return self._logged().drop("promoted_terms")

    def models(self) -> DataFrame:
        """Return the terms of every promoted `model`, including imputation and scaling values."""
        return self._logged().select(
            F.col("next_model").alias("model"), F.inline("promoted_terms")
        )

    def emit(self, series: Series, batch_name: str) -> None:
        """Append the newly labelled windows and evaluate each day from the last logged one onward.

        Each decision is committed with the serving state that preceded it, so it can be recomputed
        at any time. This happens only if its day has gained windows since it was logged.
        """
        self._examples.append(self._closed_windows(series), batch_name)
        properties = self._log.properties()
        state = _ServingState(*properties.get("standing", self._first))
        last_day = F.lit(properties.get("day", str(date.min))).cast("date")
        is_pending = F.col("batch_date") >= last_day
        if "successor" in properties:
            next_state = _ServingState(*properties["successor"])
            n_windows = (
                self._examples.read().filter(F.col("batch_date") == last_day).count()
            )
            if state.n_earlier + n_windows == next_state.n_earlier:
                state = next_state
                is_pending = F.col("batch_date") > last_day
        metrics_by_day = self._measure(state.terms, is_pending)
        for day in sorted(metrics_by_day):
            decision, next_state, metrics_by_day = self._decide(
                day, state, metrics_by_day
            )
            decision_df = create_local_df(self.spark, [decision], _LOG_SCHEMA)
            state_properties = {"standing": list(state), "successor": list(next_state)}
            self._log.replace_partitions(
                decision_df, (), day=str(day), **state_properties
            )
            state = next_state

    def _logged(self) -> DataFrame:
        return self._log.read(or_like=create_local_df(self.spark, [], _LOG_SCHEMA))

    def _closed_windows(self, series: Series) -> DataFrame:
        spec = self.spec
        labelled_rows = series.ordered.neighbourhoods(
            spec.window - 1,
            spec.horizon,
            lambda window_spec: {
                "label": horizon_label(spec.label, spec.horizon, window_spec),
                "batch_date": F.lead("period", spec.horizon).over(window_spec),
            },
        )
        is_complete = has_history(spec.window) & F.col("batch_date").isNotNull()
        feature_fn = make_feature_function(spec.sensors)
        keep_cols = ["batch_date", "label"]
        return apply_sliding_window(
            labelled_rows,
            spec.sensors,
            spec.window,
            feature_fn,
            at=is_complete,
            keep=keep_cols,
        )

    def _measure(
        self, terms: Sequence[Term], day_filter: Column
    ) -> dict[date, _DailyMetrics]:
        """Compute a model's metrics for each day matching `day_filter`, in a single Spark job."""
        windows_df = self._examples.read().filter(day_filter)
        points_df = operating_points(
            LinearModel(terms).transform(windows_df), ["batch_date"]
        )
        n_windows = F.col("positives") + F.col("negatives")
        bin_index = score_bin(F.col("score"))
        histogram = F.array(
            *(
                F.sum(F.when(bin_index == i, n_windows).otherwise(0))
                for i in range(N_SCORE_BINS)
            )
        )
        daily_df = points_df.groupBy("batch_date").agg(
            F.sum("positives"), roc_auc(), histogram
        )
        return {day: _DailyMetrics(*metrics) for day, *metrics in daily_df.collect()}

    def _decide(
        self, day: date, state: _ServingState, metrics_by_day: dict[date, _DailyMetrics]
    ) -> tuple[tuple, _ServingState, dict[date, _DailyMetrics]]:
        """Return the day's log entry, the next serving state, and its metrics for later days."""
        metrics = metrics_by_day[day]
        baseline = state.baseline or metrics_by_day[day].bands
        psi = population_stability_index(metrics.bands, baseline, math.log)
        n_windows = sum(metrics.bands)
        is_low_auc = metrics.roc_auc is not None and metrics.roc_auc < self.min_auc
        reason = (
            "quality" if is_low_auc else "drift" if psi > self.drift_limit else "none"
        )
        next_state = state._replace(
            baseline=baseline, n_earlier=state.n_earlier + n_windows
        )

        challenger = n_train = challenger_auc = promoted_terms = None
        if reason != "none" and metrics.roc_auc is not None:
            train_df = self._examples.read().filter(F.col("batch_date") < day)
            challenger = fit_model(train_df, self._features)
        if challenger is not None:
            [challenger_metrics] = self._measure(
                challenger.terms, F.col("batch_date") == day
            ).values()
            n_train = state.n_earlier
            challenger_auc = challenger_metrics.roc_auc
            if challenger_auc > metrics.roc_auc:
                promoted_terms = challenger.terms
                next_version = state.number + 1
                next_state = _ServingState(
                    next_version,
                    promoted_terms,
                    challenger_metrics.bands,
                    next_state.n_earlier,
                )
                metrics_by_day = self._measure(
                    promoted_terms, F.col("batch_date") > day
                )
        log_fields = (
            day,
            n_windows,
            metrics.n_positive,
            state.number,
            metrics.roc_auc,
            psi,
            reason,
        )
        return (
            (*log_fields, n_train, challenger_auc, next_state.number, promoted_terms),
            next_state,
            metrics_by_day,
        )
