"""DuckDB reference queries for the jobs in `monitoring` that have an exact result."""

from forewatch.plans.common_sql import (
    SCORED,
    SERIES,
    VALID_SCORES,
    ranks_cte,
    rounded_ratio,
)

SCORE_LABEL_BACKFILL = f"""
WITH {SERIES},
horizons AS (
    SELECT asset_id, ts, if(count(*) OVER ahead = 10, max(incident) OVER ahead, NULL) AS outcome
    FROM series
    WINDOW ahead AS (PARTITION BY asset_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING))
SELECT score_id, model_name, p.asset_id, p.ts,
       if(true_label IN (0, 1), true_label, outcome) AS label,
       CASE WHEN true_label IN (0, 1) THEN 'logged' WHEN outcome IS NULL THEN 'pending'
            ELSE 'derived' END AS label_source
FROM (SELECT DISTINCT * FROM score_log) p
ASOF LEFT JOIN horizons h ON h.asset_id = p.asset_id AND p.ts < h.ts"""

_TRUE_POSITIVES = "count(*) FILTER (score >= 0.5 AND label = 1)"

METRICS_BY_SEGMENT = f"""
WITH {SCORED},
segmented AS (
    SELECT model_name, score, label, unnest(['site', 'asset_type']) AS dimension,
           unnest([coalesce(nullif(lower(trim(name, ' ')), ''), 'unknown')
                   FOR name IN [site, asset_type]]) AS segment
    FROM scored LEFT JOIN assets USING (asset_id)),
{ranks_cte("segmented", "model_name, dimension, segment")}
SELECT model_name, dimension, segment, count(*) AS n_windows,
       count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (score >= 0.5) AS n_alerts,
       {rounded_ratio(_TRUE_POSITIVES, "n_alerts")} AS precision, {rounded_ratio(_TRUE_POSITIVES, "n_positive")} AS recall,
       {rounded_ratio("max(won)", "max(pairs)", "NULL")} AS roc_auc
FROM segmented JOIN ranks USING (model_name, dimension, segment)
GROUP BY model_name, dimension, segment"""

INCIDENT_LEAD_TIME = f"""
WITH {VALID_SCORES},
cases AS (
    SELECT * FROM incident_tickets, (SELECT DISTINCT model_name FROM valid)
    WHERE asset_id IS NOT NULL AND started_at IS NOT NULL)
SELECT ticket_id, c.model_name, c.asset_id, count(score) AS n_scores,
       count(*) FILTER (score >= 0.5) AS n_alerts,
       CASE WHEN n_scores = 0 THEN 'unscored' WHEN n_alerts = 0 THEN 'missed' ELSE 'warned' END
           AS outcome,
       max(epoch_us(started_at) - epoch_us(ts)) FILTER (score >= 0.5) // 1000000 AS lead_seconds
FROM cases c LEFT JOIN valid v
  ON v.model_name = c.model_name AND v.asset_id = c.asset_id
 AND ts >= started_at - INTERVAL 60 MINUTE AND ts < started_at
GROUP BY ticket_id, c.model_name, c.asset_id"""

_PREDICTIONS_CTE = f"""{SCORED},
final AS (
    SELECT *, score >= 0.5 AS raised, (score >= 0.5) = (label = 1) AS correct FROM scored
    QUALIFY row_number() OVER (PARTITION BY model_name, asset_id, ts ORDER BY score_id DESC) = 1)"""

NOISIEST_ASSETS = f"""
WITH {_PREDICTIONS_CTE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, asset_id ORDER BY ts)
              - row_number() OVER (PARTITION BY model_name, asset_id, raised ORDER BY ts) AS island
    FROM final),
bursts AS (
    SELECT model_name, asset_id, max(label) = 0 AS is_false, count(*) AS n_rows
    FROM islands WHERE raised GROUP BY model_name, asset_id, island),
totals AS (
    SELECT model_name, asset_id, count(*) AS n_bursts, count(*) FILTER (is_false) AS n_false_bursts,
           (sum(n_rows) FILTER (is_false))::BIGINT AS n_false_burst_rows
    FROM bursts GROUP BY ALL HAVING bool_or(is_false))
SELECT model_name,
       row_number() OVER (PARTITION BY model_name
                          ORDER BY n_false_bursts DESC, n_false_burst_rows DESC, asset_id)::INT
           AS rank,
       asset_id, n_bursts, n_false_bursts, n_false_burst_rows
FROM totals QUALIFY rank <= 10"""

MODEL_DISAGREEMENT = f"""
WITH {_PREDICTIONS_CTE}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
       count(*) FILTER (a.raised AND b.raised) AS n_both_alert,
       count(*) FILTER (a.raised > b.raised) AS n_only_a_alerts,
       count(*) FILTER (a.raised < b.raised) AS n_only_b_alerts,
       count(*) FILTER (a.correct > b.correct) AS n_only_a_right,
       count(*) FILTER (a.correct < b.correct) AS n_only_b_right,
       avg(abs(a.score - b.score)) AS mean_abs_diff
FROM final a JOIN final b USING (asset_id, ts) WHERE a.model_name < b.model_name GROUP BY ALL"""

SCORE_DRIFT_DAILY = f"""
WITH {VALID_SCORES},
banded AS (
    SELECT model_name, ts::DATE AS score_date, score, least(9, floor(10 * score)) = band AS inside,
           band, ts::DATE < min(ts::DATE) OVER (PARTITION BY model_name) + 7 AS in_baseline
    FROM valid, range(10) bands(band)),
days AS (
    SELECT model_name, score_date, band, count(*) AS n_scores, avg(score) AS mean_score,
           (count(*) FILTER (inside) + 0.5::DOUBLE) / (count(*) + 5) AS today
    FROM banded GROUP BY ALL),
baselines AS (
    SELECT model_name, band, (count(*) FILTER (inside) + 0.5::DOUBLE) / (count(*) + 5) AS usual
    FROM banded WHERE in_baseline GROUP BY ALL)
SELECT model_name, score_date, max(n_scores) AS n_scores, max(mean_score) AS mean_score,
       sum((today - usual) * ln(today / usual)) AS psi, psi > 0.2 AS drifted
FROM days JOIN baselines USING (model_name, band) GROUP BY model_name, score_date"""
