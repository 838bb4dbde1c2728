"""DuckDB reference queries for the jobs in `streams`, once all input has been processed."""

from forewatch.plans.common_sql import (
    CONTRIBUTIONS,
    FEATURE_COLUMNS,
    FINITE_SENSORS,
    LIVE_SERIES,
    CONFUSION_COUNTS,
    SCORED,
    SENSOR_VALUES,
    THRESHOLDS,
    VALID_SCORES,
    WINDOWS,
    rounded_ratio,
    series_cte,
    windows_cte,
)

_ON_TIME = series_cte(
    "(SELECT * FROM readings WHERE received_at <= ts + INTERVAL 1 HOUR)"
)

STREAM_SERIES_INGEST = f"""
SELECT DISTINCT reading_id,
       CASE WHEN ts IS NULL THEN 'no_ts' WHEN received_at > ts + INTERVAL 1 HOUR THEN 'late'
            ELSE 'on_time' END AS route,
       asset_id, ts, {FINITE_SENSORS}, incident, received_at
FROM readings"""

STREAM_WINDOW_FEATURES = f"""
WITH {_ON_TIME}, {windows_cte()} SELECT asset_id, ts, {FEATURE_COLUMNS} FROM all_windows"""

STREAM_FEATURE_STORE = f"""
WITH {WINDOWS},
newest AS (
    SELECT asset_id, max(ts) AS ts, least(count(*), 30)::INT AS n_held FROM series GROUP BY ALL)
SELECT asset_id, ts, n_held, {FEATURE_COLUMNS}
FROM newest LEFT JOIN all_windows USING (asset_id, ts)"""

STREAM_LONG_RANGE_STATS = f"""
WITH {_ON_TIME}, {SENSOR_VALUES}
SELECT asset_id, sensor, date_trunc('hour', ts) - to_hours(back) AS period_start,
       count(*) AS n_values, avg(value) AS mean, min(value) AS min, max(value) AS max
FROM sensor_values, range(8) hours_back(back) WHERE value IS NOT NULL GROUP BY ALL"""

STREAM_SCORING_ALERTS = f"""
WITH {LIVE_SERIES}, {windows_cte()}, {CONTRIBUTIONS}
SELECT reading_id, asset_id, ts, score, (score >= 0.5)::INT AS alert FROM model_scores"""

STREAM_HORIZON_LABELS = f"""
WITH {LIVE_SERIES}, {windows_cte()}
SELECT w.asset_id, window_idx, w.ts, label, closing.reading_id AS closed_by
FROM windows w JOIN series closing ON closing.asset_id = w.asset_id AND closing.pos = w.pos + 10"""

STREAM_SCORE_MONITOR = """
SELECT model_name, date_trunc('hour', ts) AS hour_start, count(good) AS n_valid,
       count(*) - count(good) AS n_invalid, avg(good) AS mean_score, stddev_pop(good) AS std_score,
       max(good) AS max_score, count(*) FILTER (good >= 0.5) AS n_alerts
FROM (SELECT DISTINCT *, if(score BETWEEN 0 AND 1, score, NULL) AS good FROM score_log)
GROUP BY ALL"""

STREAM_THRESHOLD_METRICS = f"""
WITH {SCORED}
SELECT model_name, ts::DATE AS score_date, threshold, {CONFUSION_COUNTS},
       {rounded_ratio("true_positives", "true_positives + false_positives")} AS precision,
       {rounded_ratio("true_positives", "true_positives + false_negatives")} AS recall
FROM (SELECT *, score >= threshold AS raised FROM scored, {THRESHOLDS})
GROUP BY model_name, score_date, threshold"""

STREAM_ALERT_EPISODES = f"""
WITH {VALID_SCORES},
alerts AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY model_name, asset_id ORDER BY ts)
                            + INTERVAL 15 MINUTE, true) AS opens
    FROM valid WHERE score >= 0.5 AND logged_at <= ts + INTERVAL 1 HOUR),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY model_name, asset_id ORDER BY ts) AS episode
    FROM alerts)
SELECT model_name, asset_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_alerts,
       max(score) AS peak_score
FROM numbered GROUP BY model_name, asset_id, episode"""

STREAM_ALERT_TICKET_MATCH = f"""
WITH {VALID_SCORES}
SELECT score_id, model_name, v.asset_id, ts, ticket_id,
       (epoch_us(started_at) - epoch_us(ts)) // 1000000 AS lead_seconds
FROM valid v LEFT JOIN incident_tickets t
  ON t.asset_id = v.asset_id AND ts < started_at AND started_at <= ts + INTERVAL 60 MINUTE
WHERE score >= 0.5
QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY started_at, ticket_id) = 1"""
