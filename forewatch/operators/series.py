"""Build clean, ordered series from raw rows, and compute per-series summaries and audits."""

import operator
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.functions.clock import seconds_between
from forewatch.functions.numeric import finite_or_null, flag, ratio, sum_or_zero
from forewatch.operators.groups import MOST_TOP_ROWS, get_latest_rows, top_n_per_group
from forewatch.operators.joins import null_safe_join
from forewatch.operators.ordered import OrderedRows
from forewatch.spec import SeriesSpec

_NAMED_IN_ERRORS = 5


@dataclass(frozen=True)
class Series:
    """Cleaned rows annotated with their position `pos` and their series length `n_rows`."""

    spec: SeriesSpec
    ordered: OrderedRows

    def rows(self) -> DataFrame:
        """Return the rows of all series."""
        return self.ordered.rows()

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Persist the rows within the block, so they are read, shuffled and sorted only once."""
        self.ordered.transform(lambda rows: rows.persist())
        try:
            yield self
        finally:
            self.ordered.transform(lambda rows: rows.unpersist())

    def rewindowed(self, window: int) -> Self:
        """Return the same series with a different window size."""
        spec = replace(self.spec, window=window)
        spec.validate(self.rows())
        return replace(self, spec=spec)

    def with_gap_sensor(self, name: str) -> Self:
        """Add a sensor column holding the whole seconds elapsed since the previous row."""
        time = F.col(self.spec.time)
        ordered = self.ordered.with_neighbours(
            1,
            0,
            lambda rows: {
                name: seconds_between(F.lag(time).over(rows), time).cast("double")
            },
        )
        return Series(replace(self.spec, sensors=(*self.spec.sensors, name)), ordered)


def with_finite_sensors(rows: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Replace NaN and infinite sensor values with null."""
    return rows.withColumns(
        {name: finite_or_null(F.col(name)) for name in spec.sensors}
    )


def clean_values(rows: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Drop rows with a null timestamp, null out non-finite sensor values and binarize the label."""
    spec.validate(rows)
    timestamped = with_finite_sensors(rows.filter(F.col(spec.time).isNotNull()), spec)
    return timestamped.withColumn(
        spec.label, flag(F.col(spec.label).cast("double") > 0)
    )


def clean_rows(rows: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return the rows of `intake` without positions, for operations that need no ordering."""
    cleaned = clean_values(rows, spec)
    if spec.version is None:
        return cleaned
    return get_latest_rows(cleaned, [*spec.keys, *spec.order_by], spec.version)


def intake(rows: DataFrame, spec: SeriesSpec) -> Series:
    """Clean the rows, keep the latest version of each if versioned, and number each series from 0."""
    ordered = OrderedRows.of(clean_values(rows, spec), spec.keys, spec.order_by)
    if spec.version is not None:
        ordered = ordered.latest(spec.version)
    return Series(spec, ordered.numbered())


def latest_window_rows(rows: DataFrame, spec: SeriesSpec) -> Series:
    """Return the rows of `intake` that form the latest window of each series.

    Earlier rows are counted but not numbered, which avoids splitting long series into chunks.
    """
    keys, order_by = spec.keys, spec.order_by
    if spec.window > MOST_TOP_ROWS:
        in_latest_window = F.col("n_rows") - F.col("pos") <= spec.window
        return Series(
            spec,
            intake(rows, spec).ordered.transform(
                lambda df: df.filter(in_latest_window)
            ),
        )
    cleaned = rows_to_count = clean_values(rows, spec)
    if spec.version is not None:
        rows_to_count = cleaned.select(*keys, *order_by).distinct()
        cleaned = top_n_per_group(
            cleaned, [*keys, *order_by], [F.desc(spec.version)], 1, "_rank"
        ).drop("_rank")
    lengths = rows_to_count.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    tail_rows = top_n_per_group(
        cleaned, keys, list(map(F.desc, order_by)), spec.window, "_rank"
    ).drop("n_rows")
    if keys:
        tail_rows = null_safe_join(tail_rows, lengths, keys).repartition(*keys)
    else:
        tail_rows = tail_rows.crossJoin(lengths).repartition(1)
    numbered = tail_rows.withColumn("pos", F.col("n_rows") - F.col("_rank")).drop(
        "_rank"
    )
    return Series(spec, OrderedRows(keys, order_by, numbered))


def preview_series(rows: DataFrame, spec: SeriesSpec, count: int = 5) -> DataFrame:
    """Return the first `count` rows of each series."""
    head_rows = top_n_per_group(clean_rows(rows, spec), spec.keys, spec.order_by, count)
    pos = (F.col("rank") - 1).cast("long").alias("pos")
    return head_rows.select(*spec.keys, pos, spec.time, *spec.sensors, spec.label)


def summarise_series(series: Series) -> DataFrame:
    """Return each series' length, time range, incident count and fraction of flagged rows."""
    spec = series.spec
    is_flagged = F.col(spec.label) == 1
    with_onsets = series.ordered.with_neighbours(
        1,
        0,
        lambda rows: {"_onset": is_flagged & (F.lag(spec.label, 1, 0).over(rows) == 0)},
    )
    totals = (
        with_onsets.rows()
        .groupBy(*spec.keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(spec.time).alias("first_ts"),
            F.max(spec.time).alias("last_ts"),
            F.count_if(is_flagged).alias("n_flagged"),
            F.count_if("_onset").alias("n_incidents"),
        )
    )
    return totals.withColumn(
        "incident_rate", ratio(F.col("n_flagged"), F.col("n_rows"))
    )


def series_lengths(rows: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Count the total and flagged rows per series. Expects cleaned rows."""
    return rows.groupBy(*spec.keys).agg(
        F.count("*").alias("n_rows"), F.sum(spec.label).alias("n_flagged")
    )


def incident_rate(lengths: DataFrame) -> DataFrame:
    """Aggregate `series_lengths` into the total row count and the fraction of flagged rows."""
    n_rows = sum_or_zero(F.col("n_rows"))
    rate = ratio(F.sum("n_flagged"), n_rows)
    return lengths.agg(n_rows.alias("n_rows"), rate.alias("incident_rate"))


def short_series(series: Series, lengths: DataFrame | None = None) -> DataFrame:
    """Return the series too short for a labelled window. Pass `series_lengths` if precomputed."""
    spec = series.spec
    if lengths is None:
        lengths = series_lengths(series.rows(), spec)
    return lengths.filter(F.col("n_rows") < spec.span).select(*spec.keys, "n_rows")


def audit_series(
    rows: DataFrame, spec: SeriesSpec, registry: DataFrame | None = None
) -> DataFrame:
    """Count each series' raw rows by outcome: duplicate, null timestamp, superseded or retained.

    `registry` lists the expected series keys; keys without rows get zero counts. If the spec has
    no version column, rows with the same sort key are counted as duplicates.
    """
    spec.validate(rows)
    is_incomplete = reduce(
        operator.or_, (finite_or_null(F.col(name)).isNull() for name in spec.sensors)
    )
    valid_label_flag = flag(F.col(spec.label).cast("double").isin(0, 1))
    version = F.col(spec.version) if spec.version else F.lit(0)
    dedup_keys = [*spec.keys, *spec.order_by]
    versions = rows.groupBy(*dedup_keys, version.alias("_version")).agg(
        F.count("*").alias("copies"),
        F.max(is_incomplete).alias("incomplete"),
        F.max(valid_label_flag == 0).alias("bad_label"),
    )
    latest_versions = versions.groupBy(*dedup_keys).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.max_by("incomplete", "_version").alias("incomplete"),
        F.max_by("bad_label", "_version").alias("bad_label"),
    )
    has_timestamp = F.col(spec.time).isNotNull()
    counts = {
        "n_raw": sum_or_zero(F.col("copies")),
        "n_repeats": sum_or_zero(F.col("copies") - F.col("versions")),
        "n_no_ts": sum_or_zero(F.when(~has_timestamp, F.col("versions"))),
        "n_superseded": sum_or_zero(F.when(has_timestamp, F.col("versions") - 1)),
        "n_rows": F.count_if(has_timestamp),
        "n_incomplete": F.count_if(has_timestamp & F.col("incomplete")),
        "n_bad_label": F.count_if(has_timestamp & F.col("bad_label")),
    }
    report = latest_versions.groupBy(*spec.keys).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    if registry is not None:
        expected = registry.select(*spec.keys, F.lit(True).alias("registered"))
        report = expected.join(report, list(spec.keys), "full")
        report = report.fillna({"registered": False, **dict.fromkeys(counts, 0)})
    n_windows = F.greatest(F.col("n_rows") - (spec.span - 1), F.lit(0))
    return report.withColumns({"n_windows": n_windows, "too_short": n_windows == 0})


def validate_audit_report(report: DataFrame, spec: SeriesSpec) -> None:
    """Raise ValueError if `audit_series` found short series, invalid labels or sort key ties."""
    checks = {
        f"are shorter than {spec.span} rows": F.col("too_short"),
        "have labels other than 0 and 1": F.col("n_bad_label") > 0,
    }
    if spec.version is None:
        checks["have rows that tie in the order"] = F.col("n_repeats") > 0
    for problem, condition in checks.items():
        examples = (
            report.filter(condition).select(*spec.keys, "n_rows").take(_NAMED_IN_ERRORS)
        )
        if examples:
            raise ValueError(
                f"some series {problem}: {[row.asDict() for row in examples]}"
            )
