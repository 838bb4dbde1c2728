"""Alert quality metrics from rows with a `score` and a 0/1 `label`, or their operating points."""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.functions.numeric import flag, ratio, rounded_ratio, sum_or_zero
from forewatch.functions.scores import (
    DEFAULT_THRESHOLD,
    DEFAULT_THRESHOLDS,
    alert,
    validate_thresholds,
    is_probability,
    predicted_class,
    score_bin,
)
from forewatch.operators.groups import cross_join_options
from forewatch.operators.ordered import Frame, as_of_join, running_sum
from forewatch.operators.ranking import roc_auc, rounded_roc_auc
from forewatch.sources.scratch import materialize

DivideFunction = Callable[[Column, Column], Column]


class ConfusionMatrix(NamedTuple):
    """Binary confusion matrix counts as columns, with the metrics derived from them."""

    true_positives: Column
    false_positives: Column
    false_negatives: Column
    true_negatives: Column

    @classmethod
    def from_columns(cls) -> Self:
        """Build a matrix that references existing count columns."""
        return cls(*map(F.col, cls._fields))

    @classmethod
    def of_rows(cls, alert_flag: Column) -> Self:
        """Build count aggregates over labelled rows, given a 0/1 alert flag."""
        return cls._tally(
            alert_flag, flag(F.col("label") == 1), flag(F.col("label") == 0)
        )

    @classmethod
    def of_points(cls, alert_flag: Column) -> Self:
        """Build count aggregates over operating points, given a 0/1 alert flag."""
        return cls._tally(alert_flag, F.col("positives"), F.col("negatives"))

    @classmethod
    def _tally(cls, alert_flag: Column, positives: Column, negatives: Column) -> Self:
        tp = sum_or_zero(alert_flag * positives)
        fp = sum_or_zero(alert_flag * negatives)
        fn = sum_or_zero(positives) - tp
        tn = sum_or_zero(negatives) - fp
        return cls(tp, fp, fn, tn)

    def named(self) -> list[Column]:
        """Return the four counts aliased to their field names."""
        return [count.alias(name) for name, count in self._asdict().items()]

    def mirrored(self) -> Self:
        """Return the matrix with class 0 as the positive class."""
        return type(self)(*reversed(self))

    @property
    def n_alerts(self) -> Column:
        """The number of rows that raised an alert (predicted positives)."""
        return self.true_positives + self.false_positives

    @property
    def n_positive(self) -> Column:
        """The number of rows with a positive label."""
        return self.true_positives + self.false_negatives

    @property
    def n_rows(self) -> Column:
        """The total number of rows."""
        return self.n_alerts + self.false_negatives + self.true_negatives

    def precision(self, divide: DivideFunction = ratio) -> Column:
        """Return the fraction of alerts that are true positives."""
        return divide(self.true_positives, self.n_alerts)

    def recall(self, divide: DivideFunction = ratio) -> Column:
        """Return the fraction of positive rows that raised an alert."""
        return divide(self.true_positives, self.n_positive)

    def f1(self, divide: DivideFunction = ratio) -> Column:
        """Return the harmonic mean of precision and recall."""
        return divide(2 * self.true_positives, self.n_alerts + self.n_positive)


_CLASS_METRICS = {
    "precision": ConfusionMatrix.precision,
    "recall": ConfusionMatrix.recall,
    "f1": ConfusionMatrix.f1,
}

QUALITY_COLUMNS = (
    "n_positive",
    "n_alerts",
    *ConfusionMatrix._fields,
    *_CLASS_METRICS,
    "alert_rate",
    "miss_rate",
    "roc_auc",
)


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add totals and rates, rounded to four decimals, to a table of confusion matrix counts."""
    matrix = ConfusionMatrix.from_columns()
    return counts_df.withColumns(
        {
            "n_windows": matrix.n_rows,
            "n_positive": matrix.n_positive,
            "n_alerts": matrix.n_alerts,
            **{
                name: metric_fn(matrix, rounded_ratio)
                for name, metric_fn in _CLASS_METRICS.items()
            },
            "alert_rate": rounded_ratio(matrix.n_alerts, matrix.n_rows),
            "miss_rate": rounded_ratio(matrix.false_negatives, matrix.n_positive),
        }
    )


def alert_breakdown(
    scored_df: DataFrame, keys: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return confusion counts with alert and miss rates. An invalid score counts as no alert."""
    matrix = ConfusionMatrix.of_rows(alert(F.col("score"), threshold))
    rates_df = with_rates(scored_df.groupBy(*keys).agg(*matrix.named()))
    return rates_df.select(*keys, *ConfusionMatrix._fields, "alert_rate", "miss_rate")


def confusion_counts_by_threshold(
    build_matrix: Callable[[Column], ConfusionMatrix], thresholds: Sequence[float]
) -> Column:
    """Return one array aggregate of the confusion counts at each threshold, in ascending order."""
    validate_thresholds(*thresholds)
    return F.array(
        *(
            F.struct(
                F.lit(threshold).alias("threshold"),
                *build_matrix(alert(F.col("score"), threshold)).named(),
            )
            for threshold in sorted(map(float, thresholds))
        )
    )


def threshold_table(
    points: DataFrame,
    keys: Sequence[str] = (),
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute `n_windows` and `QUALITY_COLUMNS` per group and `threshold` in one aggregation."""
    aggregated_df = points.groupBy(*keys).agg(
        confusion_counts_by_threshold(ConfusionMatrix.of_points, thresholds).alias(
            "_outcomes"
        ),
        rounded_roc_auc().alias("roc_auc"),
    )
    rates_df = with_rates(aggregated_df.select(*keys, F.inline("_outcomes"), "roc_auc"))
    return rates_df.select(*keys, "threshold", "n_windows", *QUALITY_COLUMNS)


def threshold_sweep(
    points: DataFrame, keys: Sequence[str], thresholds: DataFrame
) -> DataFrame:
    """Compute `threshold_table` for a DataFrame of any size with one `threshold` in (0, 1] per row.

    An as-of join sorts thresholds and scores into one sequence, so the cost grows with the sum of
    their counts rather than the product, and the thresholds stay distributed.
    """
    points = materialize(points)
    score = F.col("score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    group_totals = points.groupBy(*keys).agg(
        sum_or_zero(positives).alias("all_positives"),
        sum_or_zero(negatives).alias("all_negatives"),
        rounded_roc_auc().alias("roc_auc"),
    )
    group_thresholds = cross_join_options(
        thresholds.select("threshold"), materialize(group_totals)
    )
    valid_points = points.filter(is_probability(score))
    alert_counts = as_of_join(
        group_thresholds.withColumn("_descending", -F.col("threshold")),
        valid_points.select(*keys, (-score).alias("_descending"), positives, negatives),
        keys,
        "_descending",
        true_positives=running_sum(positives, Frame.EARLIER),
        false_positives=running_sum(negatives, Frame.EARLIER),
    )
    no_alert_cols = {
        "false_negatives": F.col("all_positives") - F.col("true_positives"),
        "true_negatives": F.col("all_negatives") - F.col("false_positives"),
    }
    rates_df = with_rates(alert_counts.withColumns(no_alert_cols))
    return rates_df.select(*keys, "threshold", "n_windows", *QUALITY_COLUMNS)


def chosen_and_default_threshold_tables(
    points: DataFrame, keys: Sequence[str], threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return a `threshold_table` for `threshold` and one for the defaults, ranking only once."""
    table = materialize(
        threshold_table(points, keys, list({threshold, *DEFAULT_THRESHOLDS}))
    )
    threshold_col = F.col("threshold")
    return table.filter(threshold_col == threshold), table.filter(
        threshold_col.isin(*DEFAULT_THRESHOLDS)
    )


def holdout_metrics(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute unrounded ROC-AUC and class 1 metrics, which are null if that class never occurs."""
    matrix = ConfusionMatrix.of_points(predicted_class(F.col("score")))
    is_present = matrix.n_alerts + matrix.n_positive > 0
    return points.groupBy(*keys).agg(
        roc_auc().alias("roc_auc"),
        *(
            F.when(is_present, metric_fn(matrix)).alias(name)
            for name, metric_fn in _CLASS_METRICS.items()
        ),
        F.when(is_present, matrix.n_positive).alias("support"),
    )


def per_class_metrics(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per class present, plus accuracy and averages."""
    class_1 = ConfusionMatrix.from_columns()
    class_0 = class_1.mirrored()
    total = class_1.n_rows

    def is_present(matrix: ConfusionMatrix) -> Column:
        return matrix.n_alerts + matrix.n_positive > 0

    def build_entry(name: str, values: Sequence[Column], support: Column) -> Column:
        metric_cols = (
            values[i].alias(metric) for i, metric in enumerate(_CLASS_METRICS)
        )
        return F.struct(
            F.lit(name).alias("entry"), *metric_cols, support.alias("support")
        )

    metric_pairs = [
        (metric_fn(class_0), metric_fn(class_1))
        for metric_fn in _CLASS_METRICS.values()
    ]
    n_classes = flag(is_present(class_0)) + flag(is_present(class_1))
    null_metric = F.lit(None).cast("double")
    accuracy = ratio(class_1.true_positives + class_1.true_negatives, total)
    weighted_avgs = [
        ratio(a * class_0.n_positive + b * class_1.n_positive, total)
        for a, b in metric_pairs
    ]
    entries = F.array(
        F.when(
            is_present(class_0),
            build_entry("0", [a for a, _ in metric_pairs], class_0.n_positive),
        ),
        F.when(
            is_present(class_1),
            build_entry("1", [b for _, b in metric_pairs], class_1.n_positive),
        ),
        build_entry("accuracy", [null_metric, null_metric, accuracy], total),
        build_entry(
            "macro avg", [ratio(a + b, n_classes) for a, b in metric_pairs], total
        ),
        build_entry("weighted avg", weighted_avgs, total),
    )
    counts_df = scored_df.groupBy(*keys).agg(
        *ConfusionMatrix.of_rows(predicted_class(F.col("score"))).named()
    )
    return counts_df.select(*keys, F.inline(entries)).dropna(subset=["entry"])


def compute_reliability(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the calibration curve: predicted versus observed incident rate per score bin."""
    score, label = F.col("score"), F.col("label")
    return scored_df.groupBy(*keys, score_bin(score).alias("band")).agg(
        F.count("*").alias("n_windows"),
        F.sum(label).alias("n_positive"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("observed_rate"),
        F.avg((score - label) * (score - label)).alias("brier"),
    )
