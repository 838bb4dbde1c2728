"""DuckDB reference queries for the jobs in `features`."""

from forewatch.operators.features import feature_names
from forewatch.plans.common import FEATURES
from forewatch.plans.common_sql import (
    FEATURE_COLUMNS,
    FEATURE_NAMES_SUBQUERY,
    SERIES,
    WINDOWS,
    expand_template,
    feature_values_cte,
    ranks_cte,
    series_cte,
    windows_cte,
)

FEATURE_TABLE_BUILD = f"""
WITH {WINDOWS} SELECT asset_id, window_idx, ts, {FEATURE_COLUMNS}, label FROM windows"""

_WINDOW_MEMBERS = """
    SELECT asset_id, ts,
           list(reading_id) OVER (PARTITION BY asset_id ORDER BY pos
                                  ROWS BETWEEN 29 PRECEDING AND 10 FOLLOWING) AS members
    FROM series QUALIFY len(members) = 40"""

FEATURE_TABLE_REFRESH = f"""
WITH first_build AS (
    WITH {series_cte("(SELECT * FROM readings WHERE received_at < '2024-03-04')")} {_WINDOW_MEMBERS}),
{WINDOWS}, full_build AS ({_WINDOW_MEMBERS})
SELECT asset_id, ts,
       CASE WHEN first_build.members IS NULL THEN 'inserted'
            WHEN first_build.members = full_build.members THEN 'unchanged'
            ELSE 'updated' END AS change,
       {FEATURE_COLUMNS}, label
FROM windows JOIN full_build USING (asset_id, ts) LEFT JOIN first_build USING (asset_id, ts)"""

_CUSTOM_STATISTICS = """if(list_count($) = 30, list_median($), NULL) AS $__median,
       CASE WHEN list_count($) < 30 THEN NULL WHEN list_min($) = list_max($) THEN 0
            ELSE $_off[30] / list_stddev_pop($) END AS $__zscore,
       CASE WHEN list_count($) < 30 THEN NULL WHEN list_min($) = list_max($) THEN 0
            ELSE list_sum([$_off[i] * $_off[i + 1] FOR i IN range(1, 30)])
                 / list_sum([d * d FOR d IN $_off]) END AS $__autocorr"""

CUSTOM_WINDOW_STATISTICS = f"""
WITH {SERIES},
histories AS (
    SELECT asset_id, pos - 29 AS window_idx,
           {expand_template("list($) OVER past AS $, avg($) OVER past AS $_mean")}
    FROM series WINDOW past AS (PARTITION BY asset_id ORDER BY pos ROWS 29 PRECEDING)
    QUALIFY pos >= 29 AND pos + 10 < n_rows),
centred AS (SELECT *, {expand_template("[v - $_mean FOR v IN $] AS $_off")} FROM histories)
SELECT asset_id, window_idx, {expand_template(_CUSTOM_STATISTICS)} FROM centred"""

_SIGNALS = """signals AS (
    SELECT user_id, ts, event_id, if(isfinite(value), value, NULL) AS value,
           coalesce(event_type = 'error', false)::DOUBLE AS is_error,
           coalesce(event_type = 'error' AND isfinite(value) AND value >= 200, false)::INT
               AS incident
    FROM events WHERE ts IS NOT NULL)"""

SINGLE_SERIES_FEATURES = f"""
WITH {_SIGNALS},
series AS (
    SELECT *, 0 AS only_series, count(*) OVER () AS n_rows,
           row_number() OVER (ORDER BY ts, event_id, value NULLS FIRST, is_error) - 1 AS pos
    FROM signals),
{windows_cte("only_series", ["value", "is_error"])}
SELECT window_idx, ts, {expand_template("$", feature_names(["value", "is_error"]))}, label FROM windows"""

EVENT_WINDOW_FEATURES = f"""
WITH {_SIGNALS},
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_rows,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY ts, event_id, value NULLS FIRST, incident) - 1 AS pos
    FROM signals WHERE user_id IS NOT NULL),
series AS (
    SELECT *, ((epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY pos))
               // 1000000)::DOUBLE AS gap_s
    FROM numbered),
{windows_cte("user_id", ["value", "gap_s"], size=20, horizon=5)}
SELECT user_id, window_idx, ts, {expand_template("$", feature_names(["value", "gap_s"]))}, label
FROM windows"""

_FEATURE_VALUES = f"""{WINDOWS}, {feature_values_cte("windows")},
comparable AS (
    SELECT feature, split, label, round(value, 9) AS score
    FROM feature_values WHERE value IS NOT NULL)"""

FEATURE_PROFILE = f"""
WITH {_FEATURE_VALUES}
SELECT feature, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM {FEATURE_NAMES_SUBQUERY} LEFT JOIN feature_values USING (feature) GROUP BY feature"""

FEATURE_AUC_RANKING = f"""
WITH {_FEATURE_VALUES},
training AS (SELECT * FROM comparable WHERE split = 'train'), {ranks_cte("training", "feature")}
SELECT feature, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative, max(won / nullif(pairs, 0)) AS roc_auc
FROM {FEATURE_NAMES_SUBQUERY} LEFT JOIN training USING (feature) LEFT JOIN ranks USING (feature)
GROUP BY feature"""

_CUMULATIVE_SHARE = """count(*) FILTER (split = '$') OVER (PARTITION BY feature ORDER BY score)
           / nullif(count(*) FILTER (split = '$') OVER (PARTITION BY feature), 0) AS $_share"""

FEATURE_DRIFT = f"""
WITH {_FEATURE_VALUES}, shares AS (SELECT *, {expand_template(_CUMULATIVE_SHARE, ["train", "test"])} FROM comparable)
SELECT feature, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'test') AS n_test,
       avg(score) FILTER (split = 'train') AS train_mean,
       avg(score) FILTER (split = 'test') AS test_mean, max(abs(train_share - test_share)) AS ks
FROM {FEATURE_NAMES_SUBQUERY} LEFT JOIN shares USING (feature) GROUP BY feature"""

_IMPUTED = f"""{WINDOWS},
medians AS (
    SELECT {expand_template("coalesce(median($), 0) AS $_fill", FEATURES)} FROM windows WHERE split = 'train'),
filled AS (
    SELECT asset_id, window_idx, split, {expand_template("($ IS NULL)::INT", FEATURES, " + ")} AS n_filled,
           {expand_template("coalesce($, $_fill) AS $", FEATURES)}
    FROM windows, medians)"""

MEDIAN_IMPUTE = f"WITH {_IMPUTED} SELECT * FROM filled"

_SCALE = "avg($) AS $_centre, if(min($) < max($), stddev_pop($), 1) AS $_spread"

STANDARDIZE_FEATURES = f"""
WITH {_IMPUTED}, scales AS (SELECT {expand_template(_SCALE, FEATURES)} FROM filled WHERE split = 'train')
SELECT asset_id, window_idx, split, {expand_template("($ - coalesce($_centre, 0)) / $_spread AS $", FEATURES)}
FROM filled, scales"""
