"""DuckDB reference queries for the jobs in `scoring` that use the stored model."""

from forewatch.plans.common_sql import (
    CONTRIBUTIONS,
    LIVE_SERIES,
    SERIES,
    WINDOWS,
    windows_cte,
)


def _scores_with_window_inputs(series_cte: str) -> str:
    return f"""(
    WITH {series_cte}, {windows_cte()}, {CONTRIBUTIONS}
    SELECT asset_id, ts, score, list(ts) OVER past AS times,
           list(series.reading_id) OVER past AS reading_ids
    FROM series LEFT JOIN model_scores USING (asset_id, ts)
    WINDOW past AS (PARTITION BY asset_id ORDER BY ts ROWS 29 PRECEDING) QUALIFY pos >= 29)"""


STORED_MODEL_SCORING = f"""
WITH {WINDOWS}, {CONTRIBUTIONS}
SELECT asset_id, window_idx, ts, score, (score >= 0.5)::INT AS alert FROM model_scores"""

ALERT_EXPLANATIONS = f"""
WITH {WINDOWS}, {CONTRIBUTIONS}
SELECT asset_id, ts,
       row_number() OVER (PARTITION BY asset_id, ts ORDER BY contribution DESC, feature)::INT
           AS rank,
       feature, contribution, value IS NULL AS was_missing
FROM contributions WHERE log_odds >= 0 QUALIFY rank <= 3"""

RECALL_BY_LEAD = f"""
WITH {WINDOWS}, {CONTRIBUTIONS},
leads AS (
    SELECT quiet.asset_id, quiet.ts, min(flagged.pos - quiet.pos) AS steps_to_incident
    FROM series quiet JOIN series flagged
      ON flagged.asset_id = quiet.asset_id AND flagged.pos - quiet.pos BETWEEN 1 AND 50
    WHERE quiet.incident = 0 AND flagged.incident = 1 GROUP BY ALL)
SELECT steps_to_incident, count(*) AS n_windows, count(*) FILTER (score >= 0.5) AS n_alerts,
       n_alerts / n_windows AS alert_rate, avg(score) AS mean_score
FROM leads JOIN model_scores USING (asset_id, ts) GROUP BY steps_to_incident"""

LIVE_ALERT_RECONCILIATION = f"""
SELECT asset_id, ts, live.score AS live_score, settled.score AS settled_score,
       CASE WHEN live.times IS NULL THEN 'unscored' WHEN live.times <> settled.times THEN 'late'
            WHEN live.reading_ids <> settled.reading_ids THEN 'corrected' ELSE 'same' END AS cause,
       CASE WHEN live_score >= 0.5 THEN if(settled_score >= 0.5, 'confirmed', 'withdrawn')
            ELSE if(settled_score >= 0.5, 'missed', 'quiet') END AS verdict
FROM {_scores_with_window_inputs(SERIES)} settled
     LEFT JOIN {_scores_with_window_inputs(LIVE_SERIES)} live USING (asset_id, ts)"""
