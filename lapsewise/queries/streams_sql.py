"""DuckDB SQL equivalents of the streaming jobs' final outputs."""

from lapsewise.queries.events_sql import (
    MICROS_PER_DAY,
    NORMALIZE_EVENT_FEED,
    TIMESTAMPED_EVENTS,
    nth_anchor_sql,
)
from lapsewise.queries.feature_store_sql import (
    FEATURE_COLUMNS,
    POINT_IN_TIME_FEATURES,
    latest_snapshots_sql,
)
from lapsewise.queries.features_sql import anchor_aggregates_sql, expand_per_window
from lapsewise.queries.labels_sql import CHURN_LABELS_AT_ANCHORS, LOG_END
from lapsewise.queries.scores_sql import CONFUSION_COUNTS, VALID_SCORES

INGESTED_EVENTS = f"""
    SELECT user_id, event_ts, event_ts::DATE AS event_day, is_purchase, order_value
    FROM ({NORMALIZE_EVENT_FEED})"""

CURRENT_USER_FEATURES = f"""
    SELECT user_id, as_of_ts, recency_days, {expand_per_window("num_orders_$Wd, avg_amount_$Wd")},
           pct_active_60d, sudden_drop_flag
    FROM ({anchor_aggregates_sql(nth_anchor_sql(1))})"""

DECIDED_CHURN_LABELS = f"""
    SELECT user_id, as_of_ts,
           IF(label = 0, next_purchase_ts, as_of_ts + INTERVAL 30 DAY) AS decided_ts,
           label
    FROM ({CHURN_LABELS_AT_ANCHORS}) WHERE epoch_us(decided_ts) <= {LOG_END}"""

LAPSE_ALERTS = f"""
    SELECT user_id, make_timestamp(t) AS last_order_ts, make_timestamp(t + 30 * {MICROS_PER_DAY}) AS lapsed_ts,
           make_timestamp(lead(t) OVER (PARTITION BY user_id ORDER BY t)) AS returned_ts
    FROM (SELECT DISTINCT user_id, t FROM ({TIMESTAMPED_EVENTS}) WHERE is_purchase = 1)
    QUALIFY t + 30 * {MICROS_PER_DAY} <= {LOG_END} AND coalesce(returned_ts > lapsed_ts, true)"""

ONLINE_FEATURES = f"""
    SELECT *, event_ts + INTERVAL 90 DAY < max(event_ts) OVER () AS expired
    FROM ({latest_snapshots_sql()})"""

LOOKED_UP_FEATURES = f"""
    SELECT user_id, as_of_ts, {FEATURE_COLUMNS},
           (epoch_us(as_of_ts) - epoch_us(snapshot_ts)) / {MICROS_PER_DAY} AS age_days
    FROM ({POINT_IN_TIME_FEATURES})"""

DAILY_MODEL_QUALITY = f"""
    SELECT model_name, score_day, {CONFUSION_COUNTS}, avg(error) AS brier
    FROM ({VALID_SCORES}) WHERE scored_ts IS NOT NULL GROUP BY model_name, score_day"""
