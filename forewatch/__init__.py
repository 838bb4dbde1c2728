"""Early warning of incidents from sensor time series, on Spark."""

import sys

from pyspark import cloudpickle

from forewatch.functions.statistics import DEFAULT_STATISTICS
from forewatch.ml.linear import LinearModel
from forewatch.ml.training import (
    RiskModel,
    TrainedModel,
    TrainingSet,
    build_pipeline,
    train,
)
from forewatch.operators.features import scoring_features, window_features
from forewatch.operators.metrics import alert_breakdown, threshold_table
from forewatch.operators.ranking import operating_points
from forewatch.operators.series import Series, intake
from forewatch.operators.window_dataset import WindowDataset
from forewatch.operators.windows import flattened_windows, raw_windows
from forewatch.pipeline import (
    EarlyWarning,
    run_early_warning,
    train_from_features,
    train_model,
)
from forewatch.sources.store import StoredTable
from forewatch.spec import SeriesSpec

__all__ = [
    "DEFAULT_STATISTICS",
    "EarlyWarning",
    "LinearModel",
    "RiskModel",
    "Series",
    "SeriesSpec",
    "StoredTable",
    "TrainedModel",
    "TrainingSet",
    "WindowDataset",
    "alert_breakdown",
    "build_pipeline",
    "flattened_windows",
    "intake",
    "operating_points",
    "raw_windows",
    "run_early_warning",
    "scoring_features",
    "threshold_table",
    "train",
    "train_from_features",
    "train_model",
    "window_features",
]

# Pickle task code by value, so executors need NumPy, pandas and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
