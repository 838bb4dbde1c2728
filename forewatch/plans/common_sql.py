"""DuckDB SQL fragments shared by the reference queries.

The queries define each job's expected output and favour clarity over scalability.
"""

from collections.abc import Sequence

from forewatch.plans.common import FEATURES
from forewatch.sources.tables import SENSORS


def expand_template(
    template: str, names: Sequence[str] = SENSORS, separator: str = ", "
) -> str:
    """Substitute each name for `$` in the template and join the results."""
    return separator.join(template.replace("$", name) for name in names)


def rounded_ratio(numerator: str, denominator: str, if_empty: str = "0") -> str:
    """Build a SQL expression for a ratio of counts, rounded half up to four decimals."""
    scaled_ratio = (
        f"(20000 * ({numerator})::HUGEINT + ({denominator})) // (2 * ({denominator}))"
    )
    return f"CASE WHEN ({denominator}) > 0 THEN ({scaled_ratio})::DOUBLE / 10000 ELSE {if_empty} END"


def share(numerator: str, denominator: str) -> str:
    """Build a SQL division that returns 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def series_cte(readings_table: str) -> str:
    """Build the `series` CTE of cleaned, deduplicated readings, numbered per asset."""
    return f"""series AS (
    SELECT asset_id, ts, reading_id, {FINITE_SENSORS},
           coalesce(incident > 0, false)::INT AS incident,
           row_number() OVER (PARTITION BY asset_id ORDER BY ts) - 1 AS pos,
           count(*) OVER (PARTITION BY asset_id) AS n_rows
    FROM (SELECT * FROM {readings_table} WHERE ts IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY asset_id, ts ORDER BY reading_id DESC) = 1))"""


def windows_cte(
    key: str = "asset_id",
    sensors: Sequence[str] = SENSORS,
    size: int = 30,
    horizon: int = 10,
) -> str:
    """Build the `all_windows` and `windows` (complete horizons only) CTEs from `series`."""
    when_complete = f"CASE WHEN count($) OVER past = {size} THEN"
    feature_template = f"""{when_complete} avg($) OVER past END AS $__mean,
           {when_complete} stddev_pop($) OVER past END AS $__std,
           {when_complete} min($) OVER past END AS $__min,
           {when_complete} max($) OVER past END AS $__max,
           $ AS $__last,
           {when_complete} regr_slope($, pos) OVER past END AS $__slope"""
    return f"""all_windows AS (
    SELECT *, pos - {size - 1} AS window_idx, n_rows - {size + horizon - 1} AS n_windows,
           {expand_template(feature_template, sensors)},
           max(incident) OVER future AS label, max(ts) OVER future AS horizon_end
    FROM series
    WINDOW past AS (PARTITION BY {key} ORDER BY pos ROWS {size - 1} PRECEDING),
           future AS (PARTITION BY {key} ORDER BY pos
                      ROWS BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING)
    QUALIFY pos >= {size - 1}),
windows AS (
    SELECT *, 4 * n_windows // 5 AS split_index,
           if(window_idx < 4 * n_windows // 5, 'train', 'test') AS split
    FROM all_windows WHERE window_idx < n_windows)"""


def feature_values_cte(windows_table: str) -> str:
    """Build the `feature_values` CTE, which unpivots each window into `feature`, `value` rows."""
    return f"""feature_values AS (
    SELECT * FROM {windows_table} UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURE_COLUMNS})))"""


def ranks_cte(scores_table: str, group_keys: str) -> str:
    """Build the `ranks` CTE with the numerator and denominator of each group's ROC-AUC.

    `won` is twice the Mann-Whitney U statistic of the positives, and `pairs` is twice the number
    of positive-negative pairs.
    """
    return f"""ranks AS (
    SELECT {group_keys}, sum(label * doubled_rank) - sum(label) * (sum(label) + 1) AS won,
           2 * sum(label) * sum(1 - label) AS pairs
    FROM (SELECT *, 2 * rank() OVER (PARTITION BY {group_keys} ORDER BY score) - 1
                    + count(*) OVER (PARTITION BY {group_keys}, score) AS doubled_rank
          FROM {scores_table})
    GROUP BY ALL)"""


SENSOR_COLUMNS = expand_template("$")
FEATURE_COLUMNS = expand_template("$", FEATURES)
FEATURE_NAMES_SUBQUERY = (
    f"""(SELECT unnest([{expand_template("'$'", FEATURES)}]) AS feature)"""
)
FINITE_SENSORS = expand_template("if(isfinite($), $, NULL) AS $")
SERIES = series_cte("readings")
WINDOWS = f"{SERIES}, {windows_cte()}"

# Drops late and duplicate readings: `ts` must exceed that of every earlier arrival for the asset.
LIVE_SERIES = series_cte("""(
    SELECT * FROM (SELECT DISTINCT * FROM readings)
    QUALIFY ts > coalesce(max(ts) OVER (PARTITION BY asset_id ORDER BY reading_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                          '-infinity'))""")

SENSOR_VALUES = f"""sensor_values AS (
    SELECT * FROM series UNPIVOT INCLUDE NULLS (value FOR sensor IN ({SENSOR_COLUMNS})))"""

# Per-feature contributions to the stored model's log odds, and their sum. Requires `all_windows`.
CONTRIBUTIONS = f"""{feature_values_cte("all_windows")},
contributions AS (
    SELECT *, sum(contribution) OVER (PARTITION BY asset_id, ts)
              + (SELECT weight FROM model_terms WHERE feature = 'intercept') AS log_odds
    FROM (SELECT asset_id, window_idx, ts, reading_id, feature, value,
                 weight * (coalesce(value, fill_value) - centre) / if(spread = 0, 1, spread)
                     AS contribution
          FROM feature_values JOIN model_terms USING (feature))),
model_scores AS (
    SELECT asset_id, window_idx, ts, reading_id, 1 / (1 + exp(-max(log_odds))) AS score
    FROM contributions GROUP BY ALL)"""

VALID_SCORES = "valid AS (SELECT DISTINCT * FROM score_log WHERE score BETWEEN 0 AND 1)"

SCORED = f"""{VALID_SCORES},
scored AS (SELECT *, true_label AS label FROM valid WHERE true_label IN (0, 1))"""

THRESHOLDS = "(SELECT range / 10 AS threshold FROM range(1, 10))"

# Confusion matrix aggregates. Requires a `label` column and a boolean `raised` column.
CONFUSION_COUNTS = """count(*) FILTER (raised AND label = 1) AS true_positives,
       count(*) FILTER (raised AND label = 0) AS false_positives,
       count(*) FILTER (NOT raised AND label = 1) AS false_negatives,
       count(*) FILTER (NOT raised AND label = 0) AS true_negatives"""
