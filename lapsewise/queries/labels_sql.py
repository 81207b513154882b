"""The label and training-set queries in DuckDB SQL."""

from lapsewise.queries.events_sql import (
    MICROS_PER_DAY,
    FEED_EVENTS,
    TIMESTAMPED_EVENTS,
    nth_anchor_sql,
    number,
)
from lapsewise.queries.feature_store_sql import FEATURE_COLUMNS, POINT_IN_TIME_FEATURES
from lapsewise.queries.features_sql import (
    SUPPLIED_ANCHORS,
    USER_FEATURES_PENULTIMATE,
    anchor_aggregates_sql,
    expand_per_window,
    recency_bucket,
)
from lapsewise.queries.preparation_sql import cutoff

LOG_END = "(SELECT max(epoch_us(event_ts)) FROM activity_log)"

_OUTCOME_COLUMNS = "next_purchase_ts, days_to_next, label"
_USER_AGGREGATES = anchor_aggregates_sql(nth_anchor_sql(2))
_PURCHASES = f"{TIMESTAMPED_EVENTS} AND is_purchase = 1"

_NUMERIC_FEATURES = sorted(
    f"""recency_days n_events_total pct_active_60d
    {expand_per_window("num_orders_$Wd sum_amount_$Wd avg_amount_$Wd std_amount_$Wd", " ")}
    delta_orders_30_60 value_slope_7_30 recent_big_spender sudden_drop_flag freq_ratio_30_60
    value_ratio_7_60 log_avg_amount_30d orders_30d avg_order_value avg_amount_30d_filled""".split()
)

_ORDERS_LOG = f"""
    SELECT o_custkey AS user_id, epoch_us(o_orderdate) AS t,
           (o_orderstatus <> 'P')::BIGINT AS is_purchase, {number("o_totalprice")} AS order_value
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL"""

ORDERS_CHURN_ENTRY = f"""
    SELECT user_id, as_of_ts, {expand_per_window("num_orders_$Wd, sum_amount_$Wd")}, {_OUTCOME_COLUMNS}
    FROM ({anchor_aggregates_sql(nth_anchor_sql(2), _ORDERS_LOG)})"""

COMBINED_LOG_CHURN_LABELS = f"""
    SELECT user_id, as_of_ts, n_events_total, num_orders_30d, sum_amount_30d, label
    FROM ({anchor_aggregates_sql(nth_anchor_sql(2), f"{TIMESTAMPED_EVENTS} UNION ALL {FEED_EVENTS}")})"""

CHURN_LABELS_AT_ANCHORS = f"SELECT user_id, as_of_ts, {_OUTCOME_COLUMNS} FROM ({anchor_aggregates_sql(SUPPLIED_ANCHORS)})"

BUILD_TRAINING_DATASET = f"""
    SELECT user_id, as_of_ts, {", ".join(_NUMERIC_FEATURES)}, {_OUTCOME_COLUMNS}
    FROM ({USER_FEATURES_PENULTIMATE})
    JOIN (SELECT user_id, {_OUTCOME_COLUMNS} FROM ({_USER_AGGREGATES})) USING (user_id)"""

TRAINING_SET_SUMMARY = f"""
    SELECT n_rows,
           coalesce(nullif(len([n FOR n IN distinct_counts IF n > 1]), 0),
                    len([n FOR n IN distinct_counts IF n > 0])) AS n_features,
           n_positive, n_rows - n_positive AS n_negative, n_no_next, 30::BIGINT AS churn_window_days
    FROM (
        SELECT count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
               count(*) - count(next_purchase_ts) AS n_no_next,
               [{", ".join(f"count(DISTINCT {name})" for name in _NUMERIC_FEATURES)}]
                   AS distinct_counts
        FROM ({BUILD_TRAINING_DATASET}))"""

PURCHASE_LEVEL_TRAINING_SET = f"""
    SELECT user_id, as_of_ts, {expand_per_window("num_orders_$Wd, avg_amount_$Wd")},
           pct_active_60d, days_to_next, label
    FROM ({anchor_aggregates_sql("SELECT DISTINCT user_id, t AS a FROM log", _PURCHASES)})"""

LABEL_INPUT_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, (SELECT count(*) FROM {source}) AS n_events,
           (SELECT count(*) FROM {source}) - count(*) AS n_untimed,
           count(*) FILTER (is_purchase = 1) AS n_purchases, make_timestamp(max(t)) AS log_end
    FROM ({events_sql})"""
    for source, events_sql in (
        ("activity_log", TIMESTAMPED_EVENTS),
        ("event_feed", FEED_EVENTS),
    )
)

FEATURE_VIEW_TRAINING_SET = f"""
    SELECT DISTINCT user_id, as_of_ts, {FEATURE_COLUMNS}, label,
           IF(5 * epoch_us(as_of_ts) <= {cutoff(f"SELECT a AS t FROM ({SUPPLIED_ANCHORS})")},
              'train', 'valid') AS split
    FROM ({POINT_IN_TIME_FEATURES}) JOIN ({CHURN_LABELS_AT_ANCHORS}) USING (user_id, as_of_ts)"""

LABEL_CENSORING_REPORT = f"WITH users AS ({_USER_AGGREGATES})" + expand_per_window(
    f"""
    SELECT $W::BIGINT AS horizon_days, count(*) AS n_users,
           count(*) FILTER (coalesce(days_to_next > $W, true)) AS n_churned,
           count(*) FILTER (days_to_next > $W) AS n_returned_later,
           count(*) FILTER (coalesce(days_to_next > $W, true) AND a + $W * {MICROS_PER_DAY} > {LOG_END})
               AS n_censored,
           n_churned / nullif(n_users, 0) AS churn_rate
    FROM users""",
    " UNION ALL ",
)

CHURN_RATE_BY_RECENCY = f"""
    SELECT {recency_bucket("recency_days")} AS recency_bucket, sudden_drop_flag,
           count(*) AS n_users,
           sum(label)::BIGINT AS n_churned, avg(label) AS churn_rate
    FROM ({_USER_AGGREGATES}) GROUP BY 1, 2"""

OUTCOME_LEAK_AUDIT = f"WITH users AS ({_USER_AGGREGATES})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count({name}) AS n_present,
           {number(f"corr(coalesce({name}, 0), label)")} AS corr_zero_filled,
           {number(f"corr({name}, label)")} AS corr_present,
           coalesce(abs(corr_present) > 0.8, false) AS suspect
    FROM users"""
    for name in (
        "n_events_total",
        "recency_days",
        "days_to_next",
        *expand_per_window("num_orders_$Wd", " ").split(),
    )
)
