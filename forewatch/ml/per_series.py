"""Fit and apply a separate logistic regression model for each series."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forewatch.functions.numeric import sigmoid
from forewatch.ml.linear import TERM_SCHEMA
from forewatch.ml.logistic import fit_terms, fit_terms_in_memory
from forewatch.ml.training import TrainingSet
from forewatch.operators.blocks import fit_groups
from forewatch.operators.chunks import compute_chunk_sizing
from forewatch.operators.joins import null_safe_join
from forewatch.operators.lookups import lookup_join
from forewatch.operators.splits import is_training
from forewatch.sources.scratch import materialize

_LONG_SERIES_BATCH_SIZE = 32
_MAX_BROADCAST_MODELS = 20_000
_TERMS_SCHEMA = f"terms array<struct<{TERM_SCHEMA}>>"


def fit_per_series(data: TrainingSet) -> tuple[DataFrame, DataFrame]:
    """Return the models (keys, `n_train`, `terms`) and the series missing a class in training.

    Series small enough for a single task are fitted in memory. Longer series, whose number is
    bounded by `compute_chunk_sizing`, are fitted with distributed passes over their rows.
    """
    keys = list(data.keys)
    counts_df = materialize(
        data.windows.groupBy(keys).agg(
            F.count_if(is_training()).alias("n_train"),
            F.count_if(is_training() & (F.col("label") == 1)).alias("n_train_positive"),
        )
    )
    has_both_classes = F.col("n_train_positive").between(1, F.col("n_train") - 1)
    max_task_rows = compute_chunk_sizing(
        counts_df.sparkSession, data.sizes["n_train"]
    ).whole_rows
    long_series_df = counts_df.where(F.col("n_train") > max_task_rows)

    short_train_df = null_safe_join(
        data.train, F.broadcast(long_series_df), keys, "left_anti"
    )
    long_models_df = fit_groups(
        data.train,
        long_series_df.where(has_both_classes).select(keys),
        [*data.features, "label"],
        lambda blocks, selections: ([terms] for terms in fit_terms(blocks, selections)),
        _TERMS_SCHEMA,
        _LONG_SERIES_BATCH_SIZE,
    )
    models_df = _fit_in_tasks(short_train_df, keys, list(data.features)).unionByName(
        long_models_df
    )
    return null_safe_join(
        counts_df.select(*keys, "n_train"), models_df, keys
    ), counts_df.where(~has_both_classes)


def _fit_in_tasks(df: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    columns = [*features, "label"]
    schema = StructType.fromDDL(f"{df.select(keys).schema.toDDL()}, {_TERMS_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def fit_series(series: pa.Table) -> pa.Table:
        matrix = np.array([series[name].to_numpy() for name in columns], dtype=float).T
        terms = fit_terms_in_memory(features, matrix)
        model = {**{key: series[key][0].as_py() for key in keys}, "terms": terms}
        return pa.Table.from_pylist([model], arrow_schema)

    models_df = (
        df.select(*keys, *columns).groupBy(keys).applyInArrow(fit_series, schema)
    )
    return models_df.dropna(subset=["terms"])


def score_per_series(data: TrainingSet, models_df: DataFrame) -> DataFrame:
    """Return the test windows of every series that has a model, with `n_train` and `score`."""

    def contribution(value: Column, term: Column) -> Column:
        return (
            term.weight
            * (F.coalesce(value, term.fill_value) - term.centre)
            / term.spread
        )

    # The last term is the intercept, whose feature value is always 1.
    contributions = F.zip_with(
        F.array(*data.features, F.lit(1.0)), "terms", contribution
    )
    log_odds = F.aggregate(contributions, F.lit(0.0), lambda acc, x: acc + x)
    return lookup_join(
        data.test, models_df, data.keys, max_broadcast_rows=_MAX_BROADCAST_MODELS
    ).select(
        *data.keys, "window_idx", "label", "n_train", sigmoid(log_odds).alias("score")
    )
