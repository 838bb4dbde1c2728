"""Streaming scoring with champion/challenger retraining on score drift or a drop in quality."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.scores import (
    DRIFT_THRESHOLD,
    alert,
    score_bin_counts,
    population_stability_index,
)
from forewatch.ml.linear import LinearModel, Term
from forewatch.ml.logistic import fit_model
from forewatch.operators.features import make_feature_function, feature_names
from forewatch.operators.ranking import operating_points, roc_auc
from forewatch.operators.series import Series
from forewatch.operators.sliding import apply_sliding_window
from forewatch.operators.splits import DEFAULT_TEST_FRACTION
from forewatch.operators.windows import has_history, horizon_label
from forewatch.sources.literal import create_local_df
from forewatch.sources.scratch import materialize
from forewatch.sources.tables import READINGS
from forewatch.spec import SeriesSpec
from forewatch.streaming.scoring import MonotonicTimeJob

_DECISION_SCHEMA = (
    "batch string, model_version int, n_scores bigint, psi double, roc_auc double, "
    "trigger string, champion_auc double, challenger_auc double, next_version int"
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Retraining triggers and training data selection for a challenger.

    Attributes:
        drift_limit: Population stability index (PSI) above which recent scores count as drifted.
        max_auc_drop: Maximum allowed drop in ROC-AUC from the champion's baseline.
        min_windows: Minimum number of scores per evaluation. Small batches accumulate until it is
            reached.
        training_batches: Number of recent batches a challenger is trained on. The batches being
            evaluated together count as one.
        test_fraction: Most recent fraction of the evaluated windows, held out to compare the models.
    """

    drift_limit: float = DRIFT_THRESHOLD
    max_auc_drop: float = 0.02
    min_windows: int = 200
    training_batches: int = 10
    test_fraction: float = DEFAULT_TEST_FRACTION


DEFAULT_POLICY = RetrainingPolicy()


@dataclass(frozen=True)
class _Champion:
    """The serving model, with the baseline score histogram and ROC-AUC from its last validation."""

    version: int
    terms: Sequence[Term]
    bands: Sequence[int] | None = None
    roc_auc: float | None = None


class AdaptiveScoring(MonotonicTimeJob):
    """Scores the feed with a champion model and promotes retrained challengers that outperform it.

    A challenger is trained when the scores drift, when newly arrived labels show a drop in ROC-AUC,
    and once at the start, because the initial model has no baseline on this feed. It is promoted
    only if it has a higher ROC-AUC on the latest labelled windows, which neither model was trained
    on. The champion is committed together with each decision, so it survives a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_model: LinearModel,
        policy: RetrainingPolicy = DEFAULT_POLICY,
        spec: SeriesSpec = READINGS,
    ):
        super().__init__(spark, folder, spec)
        self.policy = policy
        self._first = _Champion(0, initial_model.terms)
        self._features = feature_names(spec.sensors)
        self._examples = self.table("examples")
        self._decisions = self.table("decisions")

    def result(self) -> DataFrame:
        """Return all scores and alerts, with the `model_version` that produced them."""
        return self.table("scores").read()

    def decisions(self) -> DataFrame:
        """Return each batch's metrics, retraining trigger and next model version."""
        return self._decisions.read()

    def current_model(self) -> LinearModel:
        """Return the model that will score the next batch."""
        return LinearModel(self._champion().terms)

    def emit(self, series: Series, batch_name: str) -> None:
        """Score the new rows, append the newly labelled windows and retrain if triggered."""
        if batch_name in self._decisions.batches():
            return
        spec, champion = self.spec, self._champion()
        windows_df = materialize(
            LinearModel(champion.terms).transform(self._windows(series))
        )
        new_df = windows_df.filter("is_new")
        labelled_df = windows_df.dropna(subset=["closed_by"])

        scores_df = new_df.select(
            spec.version, *spec.keys, spec.time, "score"
        ).withColumns(
            {"alert": alert(F.col("score")), "model_version": F.lit(champion.version)}
        )
        self.table("scores").append(scores_df, batch_name)
        examples_df = labelled_df.select(
            spec.version, "closed_by", "label", *self._features
        )
        self._examples.append(examples_df, batch_name)

        eval_batches = [*self._decisions.properties().get("unjudged", []), batch_name]
        n_scores, psi = _compute_drift(
            self.table("scores").read(eval_batches), champion
        )
        eval_df = self._examples.read(eval_batches)
        current_auc = self._rank(eval_df, {"champion": champion.terms}).get("champion")
        has_enough_scores = n_scores >= self.policy.min_windows
        trigger = (
            self._trigger(champion, psi, current_auc) if has_enough_scores else None
        )
        next_champion, aucs = (
            self._contest(champion, eval_batches) if trigger else (champion, {})
        )

        log_fields = (batch_name, champion.version, n_scores, psi, current_auc, trigger)
        decision = (
            *log_fields,
            aucs.get("champion"),
            aucs.get("challenger"),
            next_champion.version,
        )
        decision_df = create_local_df(self.spark, [decision], _DECISION_SCHEMA)
        pending_batches = [] if has_enough_scores or not n_scores else eval_batches
        self._decisions.append(
            decision_df,
            batch_name,
            champion=asdict(next_champion),
            unjudged=pending_batches,
        )

    def _champion(self) -> _Champion:
        stored = self._decisions.properties().get("champion")
        return _Champion(**stored) if stored else self._first

    def _windows(self, series: Series) -> DataFrame:
        """Return windows that end on a new row or whose horizon a new row (`closed_by`) completes."""
        spec = self.spec
        new_id = F.when(F.col("is_new"), F.col(spec.version))
        labelled_rows = series.ordered.neighbourhoods(
            spec.window - 1,
            spec.horizon,
            lambda window_spec: {
                "label": horizon_label(spec.label, spec.horizon, window_spec),
                "closed_by": F.lead(new_id, spec.horizon).over(window_spec),
            },
        )
        return apply_sliding_window(
            labelled_rows,
            spec.sensors,
            spec.window,
            make_feature_function(spec.sensors),
            at=has_history(spec.window)
            & (F.col("is_new") | F.col("closed_by").isNotNull()),
            keep=[spec.version, *spec.keys, spec.time, "is_new", "closed_by", "label"],
        )

    def _trigger(
        self, champion: _Champion, psi: float | None, current_auc: float | None
    ) -> str | None:
        if champion.roc_auc is None:
            return "no_record"
        if psi > self.policy.drift_limit:
            return "score_drift"
        if (
            current_auc is not None
            and current_auc < champion.roc_auc - self.policy.max_auc_drop
        ):
            return "quality_drop"
        return None

    def _contest(
        self, champion: _Champion, eval_batches: Sequence[str]
    ) -> tuple[_Champion, dict[str, float | None]]:
        """Train a challenger; return the better model, rebaselined, and both holdout ROC-AUCs."""
        arrival_order = F.col(self.spec.version)
        eval_df = self._examples.read(eval_batches)
        [cutoff] = eval_df.agg(
            F.percentile_approx(arrival_order, 1 - self.policy.test_fraction)
        ).first()
        n_batches = len(eval_batches) - 1 + self.policy.training_batches
        recent_df = self._examples.read(self._examples.batches()[-n_batches:])
        # To avoid leakage, training labels must be complete before the first test window ends.
        challenger = fit_model(
            recent_df.filter(F.col("closed_by") < cutoff), self._features
        )
        if challenger is None:
            return champion, {}
        models = {"champion": champion.terms, "challenger": challenger.terms}
        aucs = self._rank(eval_df.filter(arrival_order >= cutoff), models)
        if aucs["champion"] is None:
            return champion, aucs
        if aucs["challenger"] > aucs["champion"]:
            champion = _Champion(champion.version + 1, challenger.terms)
        rescored_df = LinearModel(champion.terms).transform(eval_df)
        histogram = list(rescored_df.agg(*score_bin_counts(F.col("score"))).first())
        return replace(champion, bands=histogram, roc_auc=max(aucs.values())), aucs

    @staticmethod
    def _rank(
        labelled_df: DataFrame, models: Mapping[str, Sequence[Term]]
    ) -> dict[str, float | None]:
        score_cols = [
            LinearModel(terms).probability().alias(name)
            for name, terms in models.items()
        ]
        scored_df = labelled_df.select("label", *score_cols).unpivot(
            "label", list(models), "model", "score"
        )
        return dict(
            operating_points(scored_df, ["model"])
            .groupBy("model")
            .agg(roc_auc())
            .collect()
        )


def _compute_drift(
    scored_df: DataFrame, champion: _Champion
) -> tuple[int, float | None]:
    """Return the score count and the PSI against the champion's baseline (None if it has none)."""
    if champion.bands is None:
        return scored_df.count(), None
    baseline = [F.lit(count).cast("long") for count in champion.bands]
    psi = population_stability_index(score_bin_counts(F.col("score")), baseline)
    return tuple(scored_df.agg(F.count("*"), psi).first())
