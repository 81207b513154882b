"""DuckDB SQL equivalents of the score queries."""

from lapsewise.queries.events_sql import (
    MICROS_PER_DAY,
    PREVIOUS_RUN_MICROS,
    RECEIVED_BEFORE_PREVIOUS_RUN,
)

VALID_SCORES = """
    SELECT *, (score >= 0.5)::BIGINT AS predicted,
           IF(score BETWEEN 0 AND 1, (score - label) ** 2, NULL) AS error,
           make_timestamp(epoch_us(scored_ts))::DATE AS score_day
    FROM score_log WHERE label IN (0, 1) AND NOT isnan(score)"""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND predicted = 0) AS tn,
    count(*) FILTER (label = 0 AND predicted = 1) AS fp,
    count(*) FILTER (label = 1 AND predicted = 0) AS fn,
    count(*) FILTER (label = 1 AND predicted = 1) AS tp"""

# AUC from the Mann-Whitney U statistic, using the average rank for tied scores.
_AUC = """
    (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0)"""


def _mid_rank_sql(scores_sql: str, partition_by: str) -> str:
    return f"""
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
                      + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS mid_rank
        FROM ({scores_sql})"""


ROC_AUC = f"""
    SELECT model_name, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
           {_AUC} AS auc
    FROM ({_mid_rank_sql(VALID_SCORES, "model_name")}) GROUP BY model_name"""

CONFUSION_MATRIX = f"""
    SELECT model_name, {CONFUSION_COUNTS}, avg((label = predicted)::INT) AS accuracy
    FROM ({VALID_SCORES}) GROUP BY model_name"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT model_name, class::VARCHAR AS class_name,
               coalesce(avg((label = class)::INT) FILTER (predicted = class), 0) AS "precision",
               coalesce(avg((predicted = class)::INT) FILTER (label = class), 0) AS recall,
               coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
               count(*) FILTER (label = class) AS support
        FROM (SELECT *, unnest(list_distinct([label, predicted])) AS class FROM ({VALID_SCORES}))
        GROUP BY model_name, class)
    SELECT * FROM classes
    UNION ALL
    SELECT model_name, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted', sum("precision" * support) / sum(support),
           sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
           sum(support)::BIGINT
    FROM classes GROUP BY model_name"""

DECISION_THRESHOLD_SWEEP = f"""
    SELECT model_name, threshold, n_flagged, tp, tp / n_flagged AS "precision",
           coalesce(tp / nullif(p, 0), 0) AS recall,
           coalesce((n_flagged - tp) / nullif(n, 0), 0) AS false_positive_rate,
           2 * tp / (n_flagged + p) AS f1,
           row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1 AS is_best
    FROM (
        SELECT DISTINCT model_name, score + 0 AS threshold, count(*) OVER flagged AS n_flagged,
               (sum(label) OVER flagged)::BIGINT AS tp,
               sum(label) OVER model AS p, sum(1 - label) OVER model AS n
        FROM ({VALID_SCORES})
        WINDOW model AS (PARTITION BY model_name), flagged AS (model ORDER BY score DESC))"""

# Platt scaling on standardised scores: 40 Newton iterations from a = b = 0, step norm capped at 2.
CALIBRATE_SIGMOID = f"""
    WITH RECURSIVE models AS MATERIALIZED (
        SELECT model_name, (sum(label) + 1) / (sum(label) + 2) AS high,
               1 / (sum(1 - label) + 2) AS low, avg(score) AS centre,
               IF(min(score) < max(score), 1 / stddev_pop(score), 0) AS scale
        FROM ({VALID_SCORES}) GROUP BY model_name),
    points AS MATERIALIZED (
        SELECT model_name, (score - centre) * scale AS x, IF(label = 1, high, low) AS target
        FROM ({VALID_SCORES}) JOIN models USING (model_name)),
    curves AS (
        SELECT model_name, 0 AS steps, 0::DOUBLE AS a, 0::DOUBLE AS b FROM models
        UNION ALL
        SELECT model_name, steps + 1, a + da / damping, b + db / damping
        FROM (
            SELECT *, (hbb * ga - hab * gb) / (haa * hbb - hab * hab) AS da,
                   (haa * gb - hab * ga) / (haa * hbb - hab * hab) AS db,
                   greatest(1, sqrt(da * da + db * db) / 2) AS damping
            FROM (
                SELECT model_name, steps, a, b, sum((target - p) * x) AS ga, sum(target - p) AS gb,
                       sum(p * (1 - p) * x * x) + 1e-12 AS haa, sum(p * (1 - p) * x) AS hab,
                       sum(p * (1 - p)) AS hbb
                FROM (
                    SELECT *, 1 / (1 + exp(-a * x - b)) AS p
                    FROM curves JOIN points USING (model_name) WHERE steps < 40)
                GROUP BY model_name, steps, a, b)))
    SELECT score_id, model_name, 1 / (1 + exp(-a * (score - centre) * scale - b)) AS calibrated
    FROM score_log
    LEFT JOIN (SELECT * FROM curves JOIN models USING (model_name) WHERE steps = 40)
        USING (model_name)
    WHERE NOT isnan(score)"""

BRIER_SCORE = f"""
    SELECT model_name, count(error) AS n_rows, count(*) - count(error) AS n_out_of_range,
           avg(error) AS brier
    FROM ({VALID_SCORES}) GROUP BY model_name"""

CALIBRATION_CURVE = f"""
    SELECT model_name, len([tenth FOR tenth IN range(1, 10) IF tenth / 10 < score]) AS bin,
           count(*) AS n_rows, avg(label) AS prob_true, avg(score) AS prob_pred
    FROM ({VALID_SCORES}) WHERE score BETWEEN 0 AND 1 GROUP BY 1, 2"""

SCORE_DISTRIBUTION = """
    SELECT model_name, count(*) AS n_rows, min(score) AS score_min,
           quantile_cont(score, 0.25) AS score_q25, median(score) AS score_median,
           quantile_cont(score, 0.75) AS score_q75, max(score) AS score_max
    FROM score_log WHERE NOT isnan(score) GROUP BY model_name"""

_MONTHLY_SCORES = f"""
    SELECT *, date_trunc('month', score_day)::DATE AS month
    FROM ({VALID_SCORES}) WHERE scored_ts IS NOT NULL"""

MONTHLY_MODEL_QUALITY = f"""
    SELECT model_name, month, count(*) AS n_rows, avg(label) AS churn_rate, {_AUC} AS auc,
           avg((label = predicted)::INT) AS accuracy, avg(error) AS brier
    FROM ({_mid_rank_sql(_MONTHLY_SCORES, "model_name, month")}) GROUP BY model_name, month"""


def _resolved_outcomes_sql(
    score_filter: str = "true", event_filter: str = "true"
) -> str:
    """Build SQL for the outcomes of unlabelled scores, using only rows that match the filters."""
    events_sql = f"(SELECT * FROM activity_log WHERE {event_filter})"
    return f"""
        SELECT score_id, make_timestamp(bought) AS next_purchase_ts,
               CASE WHEN bought <= deadline THEN 0
                    WHEN deadline <= (SELECT max(epoch_us(event_ts)) FROM {events_sql}) THEN 1
               END::BIGINT AS label
        FROM (
            SELECT score_id, epoch_us(scored_ts) + 30 * {MICROS_PER_DAY} AS deadline,
                   min(epoch_us(event_ts)) AS bought
            FROM score_log s LEFT JOIN (SELECT * FROM {events_sql} WHERE is_purchase = 1) e
                ON e.user_id = s.user_id AND event_ts > scored_ts
            WHERE s.label IS NULL AND {score_filter} GROUP BY 1, 2)"""


SETTLE_SCORE_OUTCOMES = _resolved_outcomes_sql()

_SERVED_BEFORE_PREVIOUS_RUN = (
    f"coalesce(epoch_us(scored_ts) < {PREVIOUS_RUN_MICROS}, true)"
)

SCORE_OUTCOME_CHANGES = f"""
    SELECT score_id, IF({_SERVED_BEFORE_PREVIOUS_RUN}, 'updated', 'inserted') AS change,
           earlier.label AS previous_label, coalesce(s.label, now.label) AS label,
           now.next_purchase_ts
    FROM score_log s
    LEFT JOIN ({SETTLE_SCORE_OUTCOMES}) now USING (score_id)
    LEFT JOIN ({_resolved_outcomes_sql(_SERVED_BEFORE_PREVIOUS_RUN, RECEIVED_BEFORE_PREVIOUS_RUN)}) earlier USING (score_id)
    WHERE change = 'inserted' OR now.label IS DISTINCT FROM earlier.label
        OR now.next_purchase_ts IS DISTINCT FROM earlier.next_purchase_ts"""
