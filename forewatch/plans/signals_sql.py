"""DuckDB reference queries for the jobs in `signals`."""

from forewatch.plans.common_sql import (
    SENSOR_VALUES,
    SERIES,
    expand_template,
    series_cte,
)

RECURSIVE_FILTER = f"""
WITH RECURSIVE {SERIES.replace(" AS (", " AS MATERIALIZED (", 1)},
levels AS (
    SELECT asset_id, pos, ts, 0::DOUBLE AS filtered, 0::DOUBLE AS filtered_slow
    FROM series WHERE pos = 0
    UNION ALL
    SELECT s.asset_id, s.pos, s.ts, 0.7 * filtered + coalesce(sensor_b, 0),
           0.999 * filtered_slow + coalesce(sensor_b, 0)
    FROM levels l JOIN series s ON s.asset_id = l.asset_id AND s.pos = l.pos + 1)
SELECT * FROM levels"""

_WINDOW_HOURS = ("1", "8", "24")
_WINDOW_TEMPLATE = """last_$h AS (PARTITION BY asset_id ORDER BY epoch_us(ts)
                     RANGE $ * 3600000000 - 1 PRECEDING)"""
_ROLLING_MEANS = ", ".join(
    f"avg($) OVER last_{hours}h AS $__mean_{hours}h" for hours in _WINDOW_HOURS
)

LONG_RANGE_FEATURES = f"""
WITH {SERIES}
SELECT asset_id, ts, {expand_template("count(*) OVER last_$h AS n_$h", _WINDOW_HOURS)}, {expand_template(_ROLLING_MEANS)}
FROM series WINDOW {expand_template(_WINDOW_TEMPLATE, _WINDOW_HOURS)}"""

PRE_INCIDENT_PROFILE = f"""
WITH {SERIES}, {SENSOR_VALUES},
onsets AS (
    SELECT asset_id, pos AS onset FROM series
    QUALIFY incident = 1 AND lag(incident) OVER (PARTITION BY asset_id ORDER BY pos) = 0)
SELECT sensor, (onset - pos)::INT AS rows_before, count(*) AS n_values, avg(value) AS mean,
       stddev_pop(value) AS std
FROM onsets JOIN sensor_values USING (asset_id)
WHERE onset - pos BETWEEN 0 AND 50 AND value IS NOT NULL GROUP BY ALL"""

SENSOR_LAG_CORRELATION = f"""
WITH {SERIES}, {SENSOR_VALUES},
followers AS (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS lag_rows FROM sensor_values)
SELECT f.asset_id, sensor AS follower, lag_rows, count(*) AS n_pairs,
       if(count(DISTINCT value) > 1 AND count(DISTINCT sensor_b) > 1, corr(value, sensor_b), NULL)
           AS correlation
FROM followers f JOIN series s ON s.asset_id = f.asset_id AND s.pos = f.pos - lag_rows
WHERE sensor <> 'sensor_b' AND value IS NOT NULL AND sensor_b IS NOT NULL
GROUP BY ALL HAVING count(*) >= 30"""

SENSOR_FAULT_RUNS = f"""
WITH {SERIES}, {SENSOR_VALUES},
islands AS (
    SELECT *, pos - row_number() OVER (PARTITION BY asset_id, sensor, value ORDER BY pos) AS island
    FROM sensor_values)
SELECT asset_id, sensor, min(ts) AS start_ts, max(ts) AS last_ts,
       if(value IS NULL, 'missing', 'stuck') AS fault, count(*) AS n_rows, value AS stuck_value
FROM islands GROUP BY asset_id, sensor, value, island HAVING count(*) >= 5"""

ZSCORE_PREFILTER = f"""
WITH {SERIES}, {SENSOR_VALUES},
judged AS (
    SELECT asset_id, ts, sensor, value, avg(value) OVER baseline AS baseline_mean,
           stddev_pop(value) OVER baseline AS baseline_std
    FROM sensor_values
    WINDOW baseline AS (PARTITION BY asset_id, sensor ORDER BY pos
                        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY count(value) OVER baseline >= 20
        AND min(value) OVER baseline < max(value) OVER baseline)
SELECT *, (value - baseline_mean) / baseline_std AS zscore FROM judged WHERE abs(zscore) > 4"""

SENSOR_OFFSET_CORRECTION = f"""
WITH {series_cte("drifting_readings")}, {SENSOR_VALUES},
calm AS (
    SELECT * FROM sensor_values
    QUALIFY value IS NOT NULL AND 0 = max(incident) OVER (
        PARTITION BY asset_id, sensor ORDER BY ts ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING)),
cuts AS (
    SELECT asset_id, sensor, ts, avg(value) OVER later - avg(value) OVER earlier AS shift,
           count(*) OVER earlier AS n_earlier, count(*) OVER later AS n_later,
           (n_earlier * var_pop(value) OVER earlier + n_later * var_pop(value) OVER later)
               / (n_earlier + n_later) AS unexplained,
           count(DISTINCT value) OVER (PARTITION BY asset_id, sensor) AS n_distinct
    FROM calm
    WINDOW own AS (PARTITION BY asset_id, sensor ORDER BY ts),
           earlier AS (own ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (own ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
shifts AS (
    SELECT asset_id, sensor, ts AS since, shift FROM cuts WHERE least(n_earlier, n_later) >= 30
    QUALIFY row_number() OVER (PARTITION BY asset_id, sensor ORDER BY unexplained, ts) = 1
        AND n_distinct > 1 AND abs(shift) > sqrt(unexplained)),
offsets AS (
    SELECT reading_id,
           {expand_template("coalesce(max(shift) FILTER (sensor = '$' AND ts >= since), 0) AS $__offset")}
    FROM series LEFT JOIN shifts USING (asset_id) GROUP BY reading_id)
SELECT asset_id, ts, {expand_template("$ - $__offset AS $")}, {expand_template("$__offset")}, sent.incident
FROM series JOIN offsets USING (reading_id)
     JOIN (SELECT DISTINCT reading_id, incident FROM drifting_readings) sent USING (reading_id)"""
