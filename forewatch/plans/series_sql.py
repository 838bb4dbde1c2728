"""DuckDB reference queries for the jobs in `series`."""

from forewatch.plans.common_sql import (
    FINITE_SENSORS,
    CONFUSION_COUNTS,
    SENSOR_COLUMNS,
    SERIES,
    expand_template,
    share,
)

SERIES_INTAKE = f"""
WITH {SERIES}
SELECT asset_id, pos, ts, reading_id, {SENSOR_COLUMNS}, incident FROM series"""

_IS_PARSEABLE = (
    r"regexp_full_match(lower($), '|nan|inf|-inf|-?\d+(\.\d+)?(e[-+]?\d+)?')"
)

CSV_SERIES_INGEST = rf"""
WITH lines AS (
    SELECT *, if(ends_with(raw_line, chr(13)), raw_line[:-2], raw_line) AS line FROM export_lines),
fields AS (
    SELECT line_id, asset_id, string_split(line, ',') AS f, f[1] AS stamp, f[2] AS sensor_a,
           f[3] AS sensor_b, f[4] AS sensor_c, f[5] AS sensor_d, f[6] AS flag,
           try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS moment
    FROM lines WHERE line <> '' AND NOT starts_with(line, 'timestamp,')),
judged AS (
    SELECT *, CASE WHEN len(f) <> 6 THEN 'bad_fields'
                   WHEN strftime(moment, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM stamp
                        OR length(stamp) <> 19 OR year(moment) < 1 THEN 'bad_timestamp'
                   WHEN NOT ({expand_template(_IS_PARSEABLE, separator=" AND ")}) THEN 'bad_sensor'
                   WHEN flag NOT IN ('0', '1') THEN 'bad_label'
                   ELSE 'ok' END AS status
    FROM fields),
parsed AS (
    SELECT line_id, asset_id, status, if(status = 'ok', moment, NULL) AS ts,
           {expand_template("if(status = 'ok', try_cast($ AS DOUBLE), NULL) AS $")},
           if(status = 'ok', try_cast(flag AS INT), NULL) AS incident
    FROM judged)
SELECT line_id, asset_id, status, ts, {FINITE_SENSORS}, incident FROM parsed"""

SERIES_UPSERT = f"""
SELECT asset_id, ts, reading_id, {FINITE_SENSORS}, incident,
       min(received_at::DATE) OVER (PARTITION BY asset_id, ts) AS first_load_date,
       received_at::DATE AS winner_load_date
FROM readings WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id, ts ORDER BY reading_id DESC) = 1"""

SERIES_VALIDATION = f"""
WITH judged AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY reading_id) > 1 THEN 'repeat'
                   WHEN ts IS NULL THEN 'no_ts'
                   WHEN reading_id < max(reading_id) OVER (PARTITION BY asset_id, ts)
                       THEN 'superseded'
                   ELSE 'kept' END AS fate,
           {expand_template("coalesce(isfinite($), false)", separator=" AND ")} AS complete
    FROM readings)
SELECT asset_id, bool_or(asset_name IS NOT NULL) AS registered, count(fate) AS n_raw,
       count(*) FILTER (fate = 'repeat') AS n_repeats,
       count(*) FILTER (fate = 'no_ts') AS n_no_ts,
       count(*) FILTER (fate = 'superseded') AS n_superseded,
       count(*) FILTER (fate = 'kept') AS n_rows,
       count(*) FILTER (fate = 'kept' AND NOT complete) AS n_incomplete,
       count(*) FILTER (fate = 'kept' AND coalesce(incident, 2) NOT IN (0, 1)) AS n_bad_label,
       greatest(n_rows - 39, 0) AS n_windows, n_rows < 40 AS too_short
FROM judged FULL JOIN assets USING (asset_id) GROUP BY asset_id"""

_INCIDENT_RUNS_CTE = f"""{SERIES},
runs AS (
    SELECT asset_id, min(pos) AS start_pos, max(pos) + 1 AS end_pos, min(ts) AS start_ts,
           max(ts) AS last_ts, max(pos) + 1 = max(n_rows) AS ongoing
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY asset_id ORDER BY pos) AS island
          FROM series WHERE incident = 1)
    GROUP BY asset_id, island)"""

SERIES_SUMMARY = f"""
WITH {_INCIDENT_RUNS_CTE}
SELECT asset_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (incident = 1) AS n_flagged,
       (SELECT count(*) FROM runs WHERE runs.asset_id = series.asset_id) AS n_incidents,
       avg(incident) AS incident_rate
FROM series GROUP BY asset_id"""

SERIES_PREVIEW = f"""
WITH {SERIES}
SELECT asset_id, pos, ts, {SENSOR_COLUMNS}, incident FROM series WHERE pos < 5"""

INCIDENT_EPISODES = f"""
WITH {_INCIDENT_RUNS_CTE}
SELECT asset_id, start_pos, end_pos, start_ts, last_ts,
       start_pos - lag(end_pos) OVER (PARTITION BY asset_id ORDER BY start_pos) AS gap_rows, ongoing
FROM runs"""

REGULAR_GRID_RESAMPLE = f"""
WITH {SERIES},
observed AS (
    SELECT asset_id, time_bucket(INTERVAL 5 MINUTE, ts) AS slot_start, count(*) AS n_readings,
           {expand_template("arg_max($, ts) FILTER ($ IS NOT NULL) AS $")}, max(incident) AS incident
    FROM series GROUP BY ALL),
slots AS (
    SELECT asset_id,
           unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 5 MINUTE))
               AS slot_start
    FROM observed GROUP BY asset_id)
SELECT asset_id, slot_start, coalesce(n_readings, 0) AS n_readings,
       {expand_template("last_value($ IGNORE NULLS) OVER recent AS $")}, incident
FROM slots LEFT JOIN observed USING (asset_id, slot_start)
WINDOW recent AS (PARTITION BY asset_id ORDER BY slot_start ROWS 3 PRECEDING)"""

TICKET_INTERVAL_LABELS = f"""
WITH {SERIES}
SELECT s.asset_id, ts, (count(ticket_id) > 0)::INT AS ticket_flag, count(ticket_id) AS n_tickets,
       min(ticket_id) AS first_ticket_id, incident AS feed_flag
FROM series s LEFT JOIN incident_tickets t
  ON t.asset_id = s.asset_id AND started_at <= ts AND ts < coalesce(ended_at, 'infinity')
GROUP BY ALL"""

TICKET_FLAG_AGREEMENT = f"""
SELECT asset_id, {CONFUSION_COUNTS},
       {share("true_positives", "true_positives + false_positives")} AS precision,
       {share("true_positives", "true_positives + false_negatives")} AS recall
FROM (SELECT asset_id, ticket_flag = 1 AS raised, feed_flag AS label
      FROM ({TICKET_INTERVAL_LABELS}))
GROUP BY asset_id"""
