"""DuckDB reference queries for the jobs in `recordings`."""

from forewatch.plans.common_sql import (
    FINITE_SENSORS,
    SENSOR_COLUMNS,
    share,
    windows_cte,
)

_LABELLED_SAMPLES_CTE = f"""samples AS (SELECT DISTINCT run_id, sample_no, {FINITE_SENSORS} FROM logger_samples),
lead_ups AS (
    SELECT *, greatest(0, start_pos - 50) AS foot FROM logger_intervals WHERE start_pos < end_pos),
graded AS (
    SELECT s.*,
           coalesce(max(CASE WHEN sample_no >= start_pos THEN 1
                             WHEN sample_no >= foot
                                 THEN {share("sample_no - foot", "start_pos - foot - 1")} END),
                    0) AS ramp,
           coalesce(bool_or(sample_no >= start_pos), false)::INT AS incident
    FROM samples s LEFT JOIN lead_ups l ON l.run_id = s.run_id AND sample_no < end_pos
    GROUP BY ALL)"""

LABELLED_SERIES_EXPORT = f"""
WITH {_LABELLED_SAMPLES_CTE},
clocks AS (
    SELECT run_id, coalesce(start_time, TIMESTAMP '2023-01-01') AS origin,
           regexp_extract(lower(trim(coalesce(freq, '1min'), ' ')), '^([0-9]{{1,4}})(s|min|h)$',
                          ['number', 'unit']) AS step,
           try_cast(step['number'] AS BIGINT)
               * CASE step['unit'] WHEN 's' THEN 1 WHEN 'min' THEN 60 ELSE 3600 END AS step_seconds
    FROM logger_runs)
SELECT run_id, sample_no, origin + to_seconds(sample_no * step_seconds) AS ts, {SENSOR_COLUMNS},
       incident
FROM graded JOIN clocks USING (run_id) WHERE step_seconds > 0"""

RECORDING_WINDOWS = f"""
WITH {_LABELLED_SAMPLES_CTE},
series AS (
    SELECT *, sample_no AS ts, count(*) OVER (PARTITION BY run_id) AS n_rows,
           row_number() OVER (PARTITION BY run_id ORDER BY sample_no) - 1 AS pos
    FROM graded),
{windows_cte("run_id")}
SELECT * FROM windows"""

LEADUP_RAMP = (
    f"WITH {_LABELLED_SAMPLES_CTE} SELECT run_id, sample_no, ramp, incident FROM graded"
)

LAGGED_CHANNEL_SUMS = f"""
WITH {_LABELLED_SAMPLES_CTE}
SELECT g.run_id, g.sample_no,
       0.6 * if(g.sample_no < 3, 0, earlier.sensor_b) + 2.5 * ramp AS channel_a,
       0.5 * g.sensor_a + 0.3 * g.sensor_b + 1.8 * ramp AS channel_c
FROM graded g LEFT JOIN samples earlier
  ON earlier.run_id = g.run_id AND earlier.sample_no = g.sample_no - 3"""
