"""Impute missing feature values with training medians, then standardise the features.

MLlib's Imputer and StandardScaler would use an approximate median and the sample standard
deviation.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.sql_text import sql_double, sql_name, sql_sum
from forewatch.ml.base import ParamsBackedModel
from forewatch.operators.blocks import CachedBlocks, Selection
from forewatch.operators.quantiles import (
    ColumnSummary,
    exact_quantiles,
    summarise_columns,
)
from forewatch.sources.literal import create_local_df

SCALE_SCHEMA = "feature string, fill_value double, centre double, spread double"


class FeatureScale(NamedTuple):
    """Imputation and standardisation parameters for one feature."""

    feature: str
    fill_value: float
    centre: float
    spread: float

    def value_sql(self) -> str:
        """Return SQL for the feature value, with NaN converted to null."""
        return f"nanvl({sql_name(self.feature)}, NULL)"

    def filled_sql(self) -> str:
        """Return SQL for the feature value, with missing values replaced by `fill_value`."""
        return f"coalesce({self.value_sql()}, {sql_double(self.fill_value)})"

    def standardised_sql(self) -> str:
        """Return SQL for the z-score of the imputed feature. A `spread` of 0 is treated as 1."""
        return f"({self.filled_sql()} - {sql_double(self.centre)}) / {sql_double(self.spread or 1)}"


def compute_scales(
    features: Sequence[str], summary: ColumnSummary, medians: np.ndarray
) -> list[FeatureScale]:
    """Compute scaling parameters for the imputed features from pre-imputation statistics.

    The statistics cover the features followed by the label column, which is never missing.
    """
    n_rows = max(summary.count[-1], 1)
    fill_values = np.nan_to_num(medians.ravel())
    missing_rate = 1 - summary.count / n_rows
    shift = fill_values - summary.mean
    variance = summary.squared_deviations / n_rows + shift**2 * missing_rate * (
        1 - missing_rate
    )
    has_variance = (summary.lowest < summary.highest) & (variance > 0)
    means = np.where(has_variance, summary.mean + shift * missing_rate, fill_values)
    stds = np.where(has_variance, np.sqrt(variance), 1.0)
    return list(
        map(FeatureScale, features, fill_values.tolist(), means.tolist(), stds.tolist())
    )


class ImputeAndScaleModel(ParamsBackedModel):
    """Replaces each feature with its imputed and standardised value."""

    @property
    def scales(self) -> list[FeatureScale]:
        """The fitted parameters for each feature."""
        return [FeatureScale(*entry) for entry in self._entries()]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as a DataFrame with one row per feature."""
        return create_local_df(spark, self.scales, SCALE_SCHEMA)

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute without scaling, and add `n_filled`, the number of imputed features per row."""
        n_missing_sql = sql_sum(
            [f"int({scale.value_sql()} IS NULL)" for scale in self.scales]
        )
        imputed_cols = {
            scale.feature: F.expr(scale.filled_sql()) for scale in self.scales
        }
        return df.withColumns({"n_filled": F.expr(n_missing_sql), **imputed_cols})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {s.feature: F.expr(s.standardised_sql()) for s in self.scales}
        )


class ImputeAndScale(Estimator):
    """Fits exact medians, then the mean and population standard deviation after imputation."""

    def __init__(self, features: Sequence[str]):
        super().__init__()
        self.features = list(features)

    def _fit(self, dataset: DataFrame) -> ImputeAndScaleModel:
        selection = Selection([*self.features, "label"])
        with CachedBlocks(dataset, selection.columns) as blocks:
            [summary] = summarise_columns(blocks, [selection])
            [medians] = exact_quantiles(blocks, [selection], [summary], [0.5])
        return ImputeAndScaleModel(compute_scales(self.features, summary, medians))
