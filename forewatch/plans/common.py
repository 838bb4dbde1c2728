"""Shared job helpers for loading inputs, training models and writing tables and reports."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from forewatch.concurrency import run_concurrently
from forewatch.ml.forest import DEFAULT_FOREST, ForestSettings
from forewatch.ml.linear import LinearModel
from forewatch.ml.training import TrainedModel, TrainingSet, train
from forewatch.operators.features import feature_names
from forewatch.operators.series import Series, intake
from forewatch.sources.scratch import scratch_scope, make_unique_path
from forewatch.sources.store import StoredTable
from forewatch.sources.tables import READINGS, SENSORS, read_table

log = logging.getLogger(__name__)

FEATURES = tuple(feature_names(SENSORS))
# Search grid of window sizes and horizons.
CANDIDATE_WINDOWS = (20, 30, 60)
CANDIDATE_HORIZONS = (5, 10)
MAX_TRAINING_ROWS = DEFAULT_FOREST.max_training_rows

_MAX_LOGGED_ROWS = 30


def load_asset_series(
    spark: SparkSession,
    data_dir: str,
    window: int = READINGS.window,
    horizon: int = READINGS.horizon,
) -> Series:
    """Load the readings table as one cleaned time series per asset."""
    spec = replace(READINGS, window=window, horizon=horizon)
    return intake(read_table(spark, data_dir, "readings"), spec)


def make_forest_settings(max_training_rows: int) -> ForestSettings:
    """Return the default forest settings with a limit on training rows; 0 means no limit."""
    return ForestSettings(max_training_rows=max_training_rows or None)


def train_default_forest(
    spark: SparkSession, data_dir: str, max_training_rows: int
) -> TrainedModel:
    """Train the default random forest on the earlier windows of every asset."""
    training_set = TrainingSet.of_series(load_asset_series(spark, data_dir))
    return train(training_set, "rf", make_forest_settings(max_training_rows))


def load_stored_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the pretrained linear model from the `model_terms` table."""
    return LinearModel.from_table(read_table(spark, data_dir, "model_terms"), FEATURES)


def clears_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to drop its intermediate tables on exit.

    Use only for jobs whose result is small or already written to storage.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


class JobOutput:
    """A job's output directory. Rerunning the job overwrites its previous output."""

    def __init__(self, spark: SparkSession, out_dir: str | None):
        self.spark = spark
        self.folder = out_dir or make_unique_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the output path of the named table or model."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named output table."""
        return StoredTable(self.spark, self.path(name))

    def publish(
        self,
        name: str,
        df: DataFrame,
        reports: Mapping[str, DataFrame] | None = None,
        **properties: object,
    ) -> DataFrame:
        """Write a table and any reports concurrently, then read the table back."""
        table = self.table(name)
        report_tasks = [
            partial(self._report, *report) for report in (reports or {}).items()
        ]
        run_concurrently(
            self.spark, [partial(table.replace, df, **properties), *report_tasks]
        )
        log.info("stored %s in %s", name, table.path)
        return table.read()

    def report(self, **reports: DataFrame) -> None:
        """Write each report in full under `reports/` and log a preview."""
        run_concurrently(
            self.spark, [partial(self._report, *report) for report in reports.items()]
        )

    def _report(self, name: str, df: DataFrame) -> None:
        table = self.table(f"reports/{name}")
        table.replace(df)
        if log.isEnabledFor(logging.INFO):
            preview = table.read().limit(_MAX_LOGGED_ROWS).toPandas()
            log.info(
                "%s:\n%s",
                name,
                preview.to_string(index=False) if len(preview) else "none",
            )
