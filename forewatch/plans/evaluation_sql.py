"""DuckDB reference queries for the jobs in `evaluation`."""

from forewatch.plans.common_sql import (
    CONFUSION_COUNTS,
    SCORED,
    THRESHOLDS,
    ranks_cte,
    rounded_ratio,
    share,
)


def _quality_cte(thresholds_table: str, group_columns: str) -> str:
    return f"""{SCORED}, {ranks_cte("scored", "model_name")},
counts AS (
    SELECT model_name, {group_columns}, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (raised) AS n_alerts, {CONFUSION_COUNTS}
    FROM (SELECT *, score >= threshold AS raised FROM scored, {thresholds_table}) GROUP BY ALL),
quality AS (
    SELECT counts.* EXCLUDE (n_rows), {rounded_ratio("true_positives", "n_alerts")} AS precision,
           {rounded_ratio("true_positives", "n_positive")} AS recall,
           {rounded_ratio("2 * true_positives", "n_alerts + n_positive")} AS f1,
           {rounded_ratio("n_alerts", "n_rows")} AS alert_rate,
           {rounded_ratio("false_negatives", "n_positive")} AS miss_rate,
           {rounded_ratio("won", "pairs", "NULL")} AS roc_auc
    FROM counts JOIN ranks USING (model_name))"""


EVALUATION_REPORT = (
    f"WITH {_quality_cte(THRESHOLDS, 'threshold')} SELECT * FROM quality"
)

POLICY_THRESHOLD_SWEEP = f"""
WITH {_quality_cte("alert_policies", "policy_id, threshold")}
SELECT model_name, policy_id, threshold, precision, recall, f1, roc_auc, n_alerts, n_positive
FROM quality WHERE threshold > 0 AND threshold <= 1"""

ALERT_FLAGS = """
SELECT *, coalesce(score >= 0.5, false)::INT AS alert,
       coalesce(score > 0.5, false)::INT AS prediction
FROM (SELECT DISTINCT score_id, model_name, asset_id, ts,
             if(score BETWEEN 0 AND 1, score, NULL) AS score
      FROM score_log)"""

ALERT_BREAKDOWN_BY_ASSET = f"""
SELECT model_name, asset_id, {CONFUSION_COUNTS},
       {rounded_ratio("true_positives + false_positives", "count(*)")} AS alert_rate,
       {rounded_ratio("false_negatives", "true_positives + false_negatives")} AS miss_rate
FROM (SELECT DISTINCT *, true_label AS label, coalesce(score BETWEEN 0.5 AND 1, false) AS raised
      FROM score_log WHERE true_label IN (0, 1))
GROUP BY model_name, asset_id"""

_CLASSES = f"""{SCORED},
classes AS (
    SELECT model_name, class, count(*) FILTER (label = class AND predicted = class) AS hits,
           count(*) FILTER (predicted = class) AS called,
           count(*) FILTER (label = class) AS support,
           {share("hits", "called")} AS precision, {share("hits", "support")} AS recall,
           {share("2 * hits", "called + support")} AS f1
    FROM (SELECT *, (score > 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM scored)
    GROUP BY model_name, class HAVING called + support > 0)"""

HOLDOUT_SUMMARY = f"""
WITH {_CLASSES}, {ranks_cte("scored", "model_name")}
SELECT model_name, won / nullif(pairs, 0) AS roc_auc, precision, recall, f1, support
FROM ranks LEFT JOIN (SELECT * FROM classes WHERE class = 1) USING (model_name)"""

CLASS_REPORT = f"""
WITH {_CLASSES}
SELECT model_name, class::VARCHAR AS entry, precision, recall, f1, support FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name"""

_POINTS = f"""{SCORED},
points AS (
    SELECT DISTINCT model_name, score AS threshold,
           count(*) FILTER (label = 1) OVER from_top AS true_positives,
           count(*) FILTER (label = 0) OVER from_top AS false_positives,
           count(*) FILTER (label = 1) OVER model AS positives,
           count(*) FILTER (label = 0) OVER model AS negatives
    FROM scored
    WINDOW model AS (PARTITION BY model_name),
           from_top AS (PARTITION BY model_name ORDER BY score DESC)),
curves AS (
    SELECT model_name, threshold, true_positives, false_positives,
           true_positives / (true_positives + false_positives) AS precision,
           {share("true_positives", "positives")} AS recall,
           {share("false_positives", "negatives")} AS false_positive_rate
    FROM points)"""

ROC_PR_CURVE = f"WITH {_POINTS} SELECT * FROM curves"

THRESHOLD_FOR_RECALL = f"""
WITH {_POINTS}
SELECT model_name, policy_id, c.threshold AS chosen_threshold,
       true_positives + false_positives AS n_alerts, recall, precision
FROM curves c JOIN alert_policies ON recall >= min_recall
WHERE c.threshold > 0 AND min_recall > 0 AND min_recall <= 1
QUALIFY row_number() OVER (PARTITION BY model_name, policy_id ORDER BY c.threshold DESC) = 1"""

THRESHOLD_BY_COST = f"""
WITH {_POINTS},
candidates AS (
    SELECT model_name, threshold AS chosen_threshold,
           positives - true_positives AS false_negatives, false_positives
    FROM points WHERE threshold > 0
    UNION ALL
    SELECT model_name, 1, max(positives), 0 FROM points GROUP BY model_name
    HAVING max(threshold) < 1)
SELECT model_name, policy_id, chosen_threshold, false_negatives, false_positives,
       miss_cost * false_negatives + false_alarm_cost * false_positives AS total_cost
FROM candidates, alert_policies WHERE miss_cost >= 0 AND false_alarm_cost >= 0
QUALIFY row_number() OVER (PARTITION BY model_name, policy_id
                           ORDER BY total_cost, chosen_threshold DESC) = 1"""

RELIABILITY_TABLE = f"""
WITH {SCORED}
SELECT model_name, least(9, floor(10 * score))::INT AS band, count(*) AS n_windows,
       count(*) FILTER (label = 1) AS n_positive, avg(score) AS mean_score,
       avg(label) AS observed_rate, avg((score - label) ** 2) AS brier
FROM scored GROUP BY ALL"""

# Leave-one-asset-out jackknife. Rows with a null `left_out` give the full-sample estimate.
QUALITY_CONFIDENCE_INTERVALS = f"""
WITH {SCORED},
remaining AS (
    SELECT scored.model_name, left_out, score, label, score >= 0.5 AS raised
    FROM scored JOIN (SELECT DISTINCT model_name, unnest([asset_id, NULL]) AS left_out FROM scored)
         USING (model_name)
    WHERE asset_id IS DISTINCT FROM left_out),
{ranks_cte("remaining", "model_name, left_out")},
counts AS (SELECT model_name, left_out, {CONFUSION_COUNTS} FROM remaining GROUP BY ALL),
measured AS (
    SELECT model_name, left_out, unnest(['precision', 'recall', 'f1']) AS metric, unnest([
               {share("true_positives", "true_positives + false_positives")},
               {share("true_positives", "true_positives + false_negatives")},
               {share("true_positives", "true_positives + (false_positives + false_negatives) / 2")}
           ]) AS value
    FROM counts
    UNION ALL SELECT model_name, left_out, 'roc_auc', won / nullif(pairs, 0) FROM ranks),
errors AS (
    SELECT model_name, metric, greatest(count(left_out), 1) AS n_assets,
           max(value) FILTER (left_out IS NULL) AS estimate,
           if(n_assets > 1 AND count(value) = count(*),
              stddev_pop(value) FILTER (left_out IS NOT NULL) * sqrt(n_assets - 1), NULL)
               AS std_error
    FROM measured GROUP BY model_name, metric)
SELECT *, if(std_error IS NULL, NULL, greatest(estimate - 1.96 * std_error, 0)) AS ci_low,
       if(std_error IS NULL, NULL, least(estimate + 1.96 * std_error, 1)) AS ci_high
FROM errors"""
