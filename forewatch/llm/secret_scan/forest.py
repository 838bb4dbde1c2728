"""Train a random forest with MLlib and compile its trees into a single SQL expression."""

import re
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.llm.secret_scan.features import (
    CHARACTERS_AFTER,
    CHARACTERS_BEFORE,
    candidate_features,
)
from forewatch.llm.support.expressions import or_empty
from forewatch.llm.support.seeded import bounded_sample, uniform_draw
from forewatch.sources.scratch import materialize, scratch_scope

_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<vote>\d)"
)


@dataclass(frozen=True)
class SecretForest:
    """A random forest whose trees are SQL expressions mapping a `features` array to 1 (secret) or 0."""

    trees: tuple[str, ...]

    def score_sql(self) -> str:
        """Return a SQL expression for the fraction of trees that predict a secret."""
        return f"({' + '.join(self.trees)}) / {len(self.trees)}D"


def fit_secret_forest(
    findings: DataFrame,
    n_trees: int = 25,
    max_depth: int = 9,
    max_labelled_rows: int = 200_000,
    seed: int = 0,
) -> SecretForest:
    """Train on labelled findings with columns `value`, `before`, `after`, `path` and `is_secret`.

    `before` and `after` hold the text around the value. At most `max_labelled_rows` rows are
    sampled by content hash. Null strings are treated as empty, rows with a null label are ignored,
    and duplicates are kept. If only one class is present, the model always predicts it; with no
    training rows, it classifies every candidate as a secret.
    """
    value, before, after, path = map(or_empty, ("value", "before", "after", "path"))
    labelled_df = findings.filter(F.col("is_secret").isNotNull())
    sampled_df = bounded_sample(
        labelled_df, max_labelled_rows, uniform_draw(seed, value, before, after, path)
    )
    context = F.right(before, F.lit(CHARACTERS_BEFORE)), F.left(
        after, F.lit(CHARACTERS_AFTER)
    )
    features = F.array(*candidate_features(value, *context, path).values()).alias(
        "features"
    )

    with scratch_scope(findings.sparkSession):
        train_df = materialize(
            sampled_df.select(
                features, F.col("is_secret").cast("double").alias("label")
            )
        )
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return SecretForest(("0" if max_label == 0 else "1",))
        # Bootstrap sampling depends on row order, so sort the bounded sample for reproducibility.
        sorted_df = train_df.coalesce(1).sortWithinPartitions("features", "label")
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=seed
        )
        model = classifier.fit(
            sorted_df.withColumn("features", array_to_vector("features"))
        )
    return SecretForest(tuple(tree_to_sql(tree.toDebugString) for tree in model.trees))


def tree_to_sql(debug_string: str) -> str:
    """Convert an MLlib tree's debug string, which lists nodes in pre-order, to nested SQL IFs."""
    nodes = _NODE_PATTERN.finditer(debug_string)

    def parse_subtree() -> str:
        node = next(nodes)
        if node["vote"]:
            return node["vote"]
        return f"IF(features[{node['feature']}] <= {node['threshold']}D, {parse_subtree()}, {parse_subtree()})"

    return parse_subtree()
