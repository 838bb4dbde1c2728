"""DuckDB reference queries for the expected output of the jobs in `windows`."""

from forewatch.plans.common_sql import (
    FEATURE_COLUMNS,
    SENSOR_COLUMNS,
    SERIES,
    WINDOWS,
    share,
)

WINDOW_DATASET_BUILD = f"""
WITH {WINDOWS},
histories AS (
    SELECT asset_id, pos,
           list([{SENSOR_COLUMNS}]) OVER (PARTITION BY asset_id ORDER BY pos ROWS 29 PRECEDING)
               AS window_values
    FROM series)
SELECT asset_id, window_idx, ts, window_values, label
FROM windows JOIN histories USING (asset_id, pos)"""

FLAT_WINDOWS = f"""
SELECT asset_id, window_idx, flatten(window_values) AS flat_values, label
FROM ({WINDOW_DATASET_BUILD})"""

HORIZON_LABELS = f"""
WITH {SERIES}
SELECT asset_id, pos - 29 AS window_idx, ts,
       max(incident) OVER (asset ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS label_5,
       if(pos + 10 < n_rows,
          max(incident) OVER (asset ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING), NULL) AS label_10,
       min(if(incident = 1, pos, NULL))
           OVER (asset ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - pos AS steps_to_incident
FROM series WINDOW asset AS (PARTITION BY asset_id ORDER BY pos)
QUALIFY pos >= 29 AND pos + 5 < n_rows"""

CLASS_BALANCE = f"""
WITH {SERIES},
shapes AS (SELECT * FROM (VALUES (20), (30), (60)) w(window_size), (VALUES (5), (10)) h(horizon)),
labelled AS (
    SELECT *, max(incident) OVER (PARTITION BY window_size, horizon, asset_id ORDER BY pos
                                  ROWS BETWEEN 1 FOLLOWING AND horizon FOLLOWING) AS label
    FROM shapes, series QUALIFY pos >= window_size - 1 AND pos + horizon < n_rows)
SELECT window_size, horizon, count(DISTINCT asset_id) AS n_series, count(label) AS n_windows,
       count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       {share("n_positive", "n_windows")} AS positive_share,
       {share("n_negative", "n_windows")} AS negative_share
FROM shapes LEFT JOIN labelled USING (window_size, horizon) GROUP BY window_size, horizon"""

CHRONOLOGICAL_SPLIT = f"""
WITH {WINDOWS} SELECT asset_id, window_idx, ts, label, split_index, split FROM windows"""

PURGED_CLOCK_SPLIT = f"""
WITH {WINDOWS},
moment AS (SELECT list(ts ORDER BY ts)[4 * count(*) // 5 + 1] AS cutoff FROM windows)
SELECT asset_id, window_idx, ts, horizon_end, label, cutoff,
       CASE WHEN ts >= cutoff THEN 'test' WHEN horizon_end < cutoff THEN 'train' ELSE 'purged' END
           AS split
FROM windows, moment"""

CLASS_WEIGHTS = f"""
WITH {WINDOWS}
SELECT asset_id, window_idx, label,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
           AS weight
FROM windows WHERE split = 'train'"""

WINDOW_DATASET_FEATURES = f"""
WITH {WINDOWS}
SELECT asset_id, window_idx, ts, {FEATURE_COLUMNS}, flat_values, label
FROM windows JOIN ({FLAT_WINDOWS}) USING (asset_id, window_idx, label)"""
