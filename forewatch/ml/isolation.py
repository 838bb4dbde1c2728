"""Isolation forest (Liu, Ting and Zhou, 2008): rows isolated by few random splits are anomalies."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.operators.groups import top_n_per_group
from forewatch.operators.ordered import OrderedRows
from forewatch.sources.scratch import materialize

_MAX_DEPTH = 8
_N_LEAVES = 2**_MAX_DEPTH
_TREE_SCHEMA = "tree int, feature array<int>, cut array<double>, depth array<double>"


@dataclass(frozen=True)
class IsolationForest:
    """A forest of complete binary trees, stored as one matrix row per tree.

    The children of node n are 2n and 2n + 1. Path lengths are stored for the leaf level,
    normalised by the average path length.
    """

    columns: Sequence[str]
    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray

    def anomaly_score(self) -> Column:
        """Return a score in (0, 1]: about 0.5 for normal rows, higher for shorter paths."""

        def score_batch(pdf: pd.DataFrame) -> pd.Series:
            path_lengths = map(np.take, self.path_length, self._leaves(pdf.to_numpy()))
            return pd.Series(2.0 ** -(sum(path_lengths) / len(self.cut)))

        return F.pandas_udf(score_batch, "double")(F.struct(*self.columns))

    def leaf_counts(self, df: DataFrame) -> np.ndarray:
        """Count the rows that reach each leaf, indexed by tree and leaf."""

        def count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = np.zeros(self.path_length.shape, int)
            for batch in batches:
                for tree_id, leaves in enumerate(self._leaves(batch.to_numpy())):
                    counts[tree_id] += np.bincount(leaves, minlength=_N_LEAVES)
            yield pd.DataFrame(
                {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_df = df.select(*self.columns).mapInPandas(
            count_partition, "cell long, n long"
        )
        cell_counts = partial_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        totals = np.zeros(self.path_length.shape, int)
        totals.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
        return totals

    def _leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        values = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        for feature, threshold in zip(self.feature, self.cut, strict=True):
            node = np.ones(len(matrix), dtype=int)
            for _ in range(_MAX_DEPTH):
                node = 2 * node + (
                    values[row_offsets + feature[node]] > threshold[node]
                )
            yield node - _N_LEAVES


def fit_isolation_forest(
    df: DataFrame,
    columns: Sequence[str],
    id_col: str,
    n_trees: int = 100,
    seed: int = 42,
) -> IsolationForest:
    """Fit an isolation forest on a materialized DataFrame with no missing values.

    The top levels of each tree are grown on a sample of one row per leaf, selected by hashing
    `id_col`. All rows are then counted per leaf, and a leaf's path length is its depth plus the
    expected depth at which further random splits would isolate one of its rows.
    """
    n_rows = df.count()
    # Replicate each row to enough trees that each gets about twice its sample size in candidates.
    copies_per_row = 2 * _N_LEAVES * n_trees / max(n_rows, 1)
    copy_ids = F.sequence(F.lit(0), F.lit(min(math.ceil(copies_per_row), n_trees) - 1))

    def uniform_hash(*salt: Column | str) -> Column:
        return F.pmod(F.xxhash64(id_col, F.lit(seed), *salt), F.lit(2**53)) / 2.0**53

    candidates = df.where(uniform_hash() < copies_per_row).withColumn(
        "_offer", F.explode(copy_ids)
    )
    tree_col = (
        F.floor(uniform_hash(F.lit("tree")) * n_trees) + F.col("_offer")
    ) % n_trees
    candidates = candidates.withColumn("tree", tree_col.cast("int"))
    samples = top_n_per_group(
        candidates, ["tree"], [uniform_hash("tree"), id_col], _N_LEAVES
    )

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree_id = sample["tree"].iloc[0]
        rng = np.random.default_rng([seed, tree_id])
        return pd.DataFrame(
            [(tree_id, *_grow_tree(sample[list(columns)].to_numpy(), rng))]
        )

    tree_df = (
        samples.select("tree", *columns)
        .groupBy("tree")
        .applyInPandas(fit_tree, _TREE_SCHEMA)
    )
    trees = sorted(tree_df.collect())
    forest = IsolationForest(
        columns, *(np.array([tree[i] for tree in trees]) for i in (1, 2, 3))
    )
    path_lengths = forest.path_length + _average_path_length(forest.leaf_counts(df))
    return replace(
        forest, path_length=path_lengths / max(_average_path_length(n_rows), 1)
    )


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    # Unsplit nodes keep an infinite threshold, which routes every row to the left child.
    feature = np.zeros(_N_LEAVES, dtype=np.int32)
    threshold = np.full(_N_LEAVES, np.inf)
    leaf_depth = np.zeros(_N_LEAVES)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_columns = np.flatnonzero(low < high)
        if depth == _MAX_DEPTH or len(splittable_columns) == 0:
            leaf_depth[(node << (_MAX_DEPTH - depth)) - _N_LEAVES] = depth
            continue
        column = rng.choice(splittable_columns)
        fraction = rng.random()
        split_value = low[column] * (1 - fraction) + high[column] * fraction
        feature[node] = column
        threshold[node] = np.clip(
            split_value, low[column], np.nextafter(high[column], -np.inf)
        )
        is_right = rows[:, column] > threshold[node]
        stack += [
            (2 * node, depth + 1, rows[~is_right]),
            (2 * node + 1, depth + 1, rows[is_right]),
        ]
    return feature, threshold, leaf_depth


def _average_path_length(n_rows: np.ndarray | int) -> np.ndarray:
    """Return the expected depth of a row in a fully grown random tree over `n_rows` rows."""
    n = np.maximum(n_rows, 1.0)
    harmonic = np.log(n) + np.euler_gamma + 1 / (2 * n) - 1 / (12 * n**2)
    return np.where(n > 1, 2 * (harmonic - 1), 0.0)


def flag_anomalies(
    df: DataFrame, columns: Sequence[str], id_col: str, rows_per_anomaly: int = 100
) -> DataFrame:
    """Score rows with no missing values and flag the top 1 in `rows_per_anomaly`, rounded up."""
    complete_df = materialize(df.dropna(subset=list(columns)))
    forest = fit_isolation_forest(complete_df, columns, id_col)
    scored_df = complete_df.withColumn("anomaly_score", forest.anomaly_score())
    sortable_df = materialize(scored_df).withColumn(
        "_descending", -F.col("anomaly_score")
    )
    ranked_df = (
        OrderedRows.of(sortable_df, [], ["_descending", id_col]).numbered().rows()
    )
    is_flagged = F.col("pos") * rows_per_anomaly < F.col("n_rows")
    return ranked_df.select(*scored_df.columns, is_flagged.alias("flagged"))
