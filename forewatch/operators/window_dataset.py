"""Build model inputs from stored windows without reprocessing the readings."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forewatch.functions.arrow import to_matrix
from forewatch.functions.statistics import DEFAULT_STATISTICS, Statistic
from forewatch.operators.features import make_feature_function
from forewatch.sources.store import StoredTable
from forewatch.spec import SeriesSpec

_VALUES_COL = "window_values"


@dataclass(frozen=True)
class WindowDataset:
    """The output of `raw_windows` and the spec that defines its sensors and window size.

    Derived columns are computed row by row, so no shuffle is needed.
    """

    windows: DataFrame
    spec: SeriesSpec

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a stored dataset and the spec saved in its table properties."""
        table = StoredTable(spark, path)
        return cls(table.read(), SeriesSpec(**table.properties()["spec"]))

    def with_features(
        self, statistics: Mapping[str, Statistic] = DEFAULT_STATISTICS
    ) -> Self:
        """Add the same feature columns that `window_features` computes."""
        fields, compute = make_feature_function(self.spec.sensors, statistics)
        schema = StructType([*self.windows.schema, *fields])
        output_names = schema.names
        window_size = self.spec.window
        n_sensors = len(self.spec.sensors)

        def compute_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = to_matrix(batch[_VALUES_COL].flatten(), n_sensors).reshape(
                    -1, window_size, n_sensors
                )
                sensor_windows = [sensor.T for sensor in np.ascontiguousarray(values.T)]
                with np.errstate(all="ignore"):
                    columns = [*batch.columns, *compute(sensor_windows)]
                yield pa.RecordBatch.from_arrays(columns, output_names)

        return replace(self, windows=self.windows.mapInArrow(compute_features, schema))

    def with_flat_values(self) -> Self:
        """Add `flat_values`: each window flattened in row-major order, preserving nulls."""
        return replace(
            self, windows=self.windows.withColumn("flat_values", F.flatten(_VALUES_COL))
        )

    def model_input(self) -> DataFrame:
        """Return each window's identifier columns and derived columns, with `label` last."""
        return self.windows.select(
            *self.windows.drop(_VALUES_COL, "label").columns, "label"
        )
