"""Shared base class and helpers for fitted pipeline stages."""

from collections.abc import Iterable
from typing import Any

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.functions.scores import predicted_class


class ParamsBackedModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A model whose state is a short list of plain values, saved as a Param with its pipeline."""

    entries = Param(Params._dummy(), "entries", "the fitted values")

    def __init__(self, entries: Iterable[Any] = ()):
        super().__init__()
        self._set(entries=list(entries))

    def _entries(self) -> list[Any]:
        return self.getOrDefault(self.entries)


def with_score(df: DataFrame, probability: Column) -> DataFrame:
    """Add the standard classifier output columns, `score` and `prediction`."""
    scored = df.withColumn("score", probability)
    return scored.withColumn("prediction", predicted_class(F.col("score")))
