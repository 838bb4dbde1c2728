"""Discrete-time hazard model that forecasts when an incident occurs within the horizon."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.functions.arrow import to_matrix, to_list_array
from forewatch.functions.numeric import flag
from forewatch.functions.sql_text import sql_name
from forewatch.ml.base import ParamsBackedModel
from forewatch.ml.linear import Term
from forewatch.ml.logistic import fit_terms
from forewatch.operators.blocks import CachedBlocks, Selection

_NO_INCIDENT = 0


class HazardModel(ParamsBackedModel):
    """Adds `risk`, the probability of an incident within 1, 2, ... rows, and `expected_steps`.

    Each entry is one step's hazard: the probability of an incident at that step given none before.
    It is stored as the terms of a logistic model or as a constant. Accumulating the hazards
    guarantees that the risk is non-decreasing. `expected_steps` is the expected step of an
    incident, given that one occurs within the horizon; it is null if the risk is zero.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        hazards = [
            e if isinstance(e, float) else [Term(*t) for t in e]
            for e in self._entries()
        ]
        feature_names = sorted(
            {t.feature for h in hazards if not isinstance(h, float) for t in h[:-1]}
        )

        # Use a UDF: a single column expression over all steps is too large for Spark's codegen.
        @F.arrow_udf("array<double>")
        def cumulative_risk(features: pa.Array) -> pa.Array:
            columns = (
                to_matrix(features, len(feature_names)).T.copy()
                if feature_names
                else ()
            )
            feature_values = dict(zip(feature_names, columns, strict=True))
            risk = np.zeros((len(features), len(hazards) + 1))
            for i, hazard in enumerate(hazards):
                risk[:, i + 1] = risk[:, i] + (1 - risk[:, i]) * _predict_hazard(
                    hazard, feature_values
                )
            return to_list_array(pa.array(risk[:, 1:].ravel()), len(hazards))

        features = F.array(*map(sql_name, feature_names)).cast("array<double>")
        forecast = dataset.withColumn("risk", cumulative_risk(features))
        risks = [F.lit(0.0), *(F.col("risk")[index] for index in range(len(hazards)))]
        weighted_sum = sum(
            step * (risks[step] - risks[step - 1]) for step in range(1, len(risks))
        )
        return forecast.withColumn(
            "expected_steps", F.try_divide(weighted_sum, risks[-1])
        )


def _predict_hazard(
    hazard: float | Sequence[Term], values: dict[str, np.ndarray]
) -> float | np.ndarray:
    if isinstance(hazard, float):
        return hazard
    *terms, intercept = hazard
    log_odds = intercept.weight + sum(
        weight
        * (np.where(np.isnan(values[name]), fill_value, values[name]) - centre)
        / (scale or 1)
        for name, fill_value, centre, scale, weight in terms
    )
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


class HazardEstimator(Estimator):
    """Fits one logistic model per step to `steps_to_incident`, in shared passes over the data.

    Class weights are not balanced, so that the risks are probabilities. If all or none of the
    at-risk training windows have their incident at a step, its hazard is the constant 1 or 0.
    """

    def __init__(self, features: Sequence[str], horizon: int):
        super().__init__()
        self.features = list(features)
        self.horizon = horizon

    def _fit(self, dataset: DataFrame) -> HazardModel:
        outcome = F.coalesce("steps_to_incident", F.lit(_NO_INCIDENT))
        steps = range(1, self.horizon + 1)
        labels = {f"_at_{step}": flag(outcome == step) for step in steps}
        risk_sets = [
            Selection([*self.features, label], [_NO_INCIDENT, *steps[i:]])
            for i, label in enumerate(labels)
        ]
        with CachedBlocks(
            dataset.withColumns(labels), [*self.features, *labels], outcome
        ) as blocks:
            fitted = fit_terms(blocks, risk_sets, balanced=False)
        observed_steps = {
            step for (step,) in dataset.select(outcome).distinct().collect()
        }
        return HazardModel(
            fitted[step - 1] or float(step in observed_steps) for step in steps
        )
