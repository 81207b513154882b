"""The feature queries in brute-force DuckDB SQL: each anchor is joined to all its user's events."""

from lapsewise.queries.events_sql import (
    MICROS_PER_DAY,
    TIMESTAMPED_EVENTS,
    ALL_EVENTS,
    nth_anchor_sql,
    number,
)

WINDOWS = (7, 14, 30, 60, 90)

SUPPLIED_ANCHORS = """
    SELECT DISTINCT user_id, epoch_us(as_of_ts) AS a
    FROM entity_anchors WHERE as_of_ts IS NOT NULL"""


def expand_per_window(template: str, separator: str = ", ") -> str:
    return separator.join(template.replace("$W", str(days)) for days in WINDOWS)


def anchor_aggregates_sql(
    anchors_query: str, events_query: str = TIMESTAMPED_EVENTS, inclusive: bool = False
) -> str:
    """Build SQL for each anchor's history summary, window aggregates and label.

    ``anchors_query`` may reference ``events_query`` through the ``log`` CTE.
    """
    in_window = (
        f"t > a - $W * {MICROS_PER_DAY} AND t <= a"
        if inclusive
        else f"t >= a - $W * {MICROS_PER_DAY} AND t < a"
    )
    window_filter = f"FILTER (is_purchase = 1 AND {in_window})"
    window_aggregates = expand_per_window(
        f"""count(t) {window_filter} AS num_orders_$Wd,
            coalesce(sum(order_value) {window_filter}, 0) AS sum_amount_$Wd,
            avg(order_value) {window_filter} AS avg_amount_$Wd,
            coalesce(stddev_samp(order_value) {window_filter}, 0) AS std_amount_$Wd,
            count(DISTINCT make_timestamp(t)::DATE) {window_filter} AS active_days_$Wd,
            make_timestamp(max(t) {window_filter}) AS last_order_$Wd"""
    )
    return f"""
        WITH log AS ({events_query}), anchors AS ({anchors_query})
        SELECT user_id, a, make_timestamp(a) AS as_of_ts,
               count(t) FILTER (t <= a) AS n_events_total,
               make_timestamp(min(t) FILTER (is_purchase = 1 AND t <= a)) AS first_order_ts,
               make_timestamp(max(t) FILTER (is_purchase = 1 AND t <= a)) AS last_order_ts,
               make_timestamp(min(t) FILTER (is_purchase = 1 AND t > a)) AS next_purchase_ts,
               (a - epoch_us(last_order_ts)) / {MICROS_PER_DAY} AS recency_days,
               (epoch_us(next_purchase_ts) - a) / {MICROS_PER_DAY} AS days_to_next,
               coalesce(days_to_next > 30, true)::BIGINT AS label,
               {window_aggregates},
               active_days_60d / 60 AS pct_active_60d,
               (num_orders_30d = 0 AND num_orders_60d > 0)::BIGINT AS sudden_drop_flag
        FROM anchors LEFT JOIN log USING (user_id) GROUP BY user_id, a"""


def recency_bucket(days: str, max_days: str = "'inf'::DOUBLE") -> str:
    return f"""CASE WHEN {days} <= 7 THEN '0-7' WHEN {days} <= 30 THEN '8-30'
        WHEN {days} <= 60 THEN '31-60' WHEN {days} <= 180 THEN '61-180'
        WHEN {days} IS NULL OR {days} <= {max_days} THEN '>180' END"""


def _bins(edges_query: str, include_lowest: bool) -> str:
    """Build SQL for labelled bins between consecutive ``edge`` values of ``edges_query``."""
    formatted_edge = (
        r"regexp_replace(printf('%.' || places || 'f', shown), '(\.\d+?)0*$', '\1')"
    )
    return f"""
        WITH edges AS (
            SELECT edge, row_number() OVER (ORDER BY edge) - 1 AS bin
            FROM (SELECT DISTINCT edge FROM ({edges_query}) WHERE edge IS NOT NULL)),
        rounded AS (
            SELECT *, IF(abs(edge) < 1 AND edge <> 0, -floor(log10(abs(edge))) - 1, 0) AS zeros,
                   (digits + zeros)::INT AS places,
                   round_even(edge * pow(10, places), 0) / pow(10, places) AS rounded
            FROM (SELECT *, unnest(range(3, 20)) AS digits FROM edges)),
        shown AS (
            SELECT *, rounded - IF(bin = 0 AND {include_lowest}, pow(10, -digits), 0) AS shown
            FROM rounded
            WHERE digits = (
                SELECT min(digits) FROM (
                    SELECT digits FROM rounded GROUP BY digits
                    HAVING count(DISTINCT rounded) = count(*))))
        SELECT bin, edge AS lower_edge, lead(edge) OVER (ORDER BY bin) AS upper_edge,
               '(' || {formatted_edge} || ', ' || lead({formatted_edge}) OVER (ORDER BY bin) || ']' AS bin_label
        FROM shown QUALIFY upper_edge IS NOT NULL"""


def _join_quintiles_sql(table: str, value_col: str) -> str:
    edges_query = f"SELECT unnest(quantile_cont({value_col}, [0, 0.2, 0.4, 0.6, 0.8, 1])) AS edge FROM {table}"
    return _join_bins_sql(_bins(edges_query, include_lowest=True), value_col)


def _join_bins_sql(bins_query: str, value_col: str) -> str:
    return f"LEFT JOIN ({bins_query}) ON ({value_col} > lower_edge OR bin = 0) AND {value_col} <= upper_edge"


def strict_features_sql(anchors_query: str) -> str:
    return f"""
        WITH users AS ({anchor_aggregates_sql(anchors_query)}),
        spend AS (
            SELECT quantile_cont(order_value, 0.9) AS big
            FROM ({TIMESTAMPED_EVENTS})
            JOIN (SELECT user_id, max(a) AS a FROM users GROUP BY 1) USING (user_id)
            WHERE is_purchase = 1 AND t <= a),
        filled AS (
            SELECT *, coalesce(avg_amount_60d, median(avg_amount_60d) OVER ()) AS avg_order_value,
                   coalesce(avg_amount_30d, avg_amount_60d,
                            median(coalesce(avg_amount_30d, avg_amount_60d)) OVER ()) AS mean
            FROM users)
        SELECT user_id, as_of_ts, last_order_ts, first_order_ts, recency_days,
               {recency_bucket("recency_days", "99999")} AS recency_bucket,
               n_events_total, pct_active_60d,
               {expand_per_window("num_orders_$Wd, sum_amount_$Wd, avg_amount_$Wd, std_amount_$Wd")},
               num_orders_30d - num_orders_60d AS delta_orders_30_60,
               avg_amount_7d - avg_amount_30d AS value_slope_7_30,
               coalesce(avg_amount_7d >= (SELECT big FROM spend), false)::BIGINT
                   AS recent_big_spender,
               sudden_drop_flag,
               num_orders_30d / (nullif(num_orders_60d, 0) + 1e-9) AS freq_ratio_30_60,
               avg_amount_7d / (nullif(avg_amount_60d, 0) + 1e-9) AS value_ratio_7_60,
               CASE WHEN mean > -1 THEN ln(1 + mean) END AS log_avg_amount_30d,
               bin_label AS avg_amount_30d_q,
               num_orders_30d::DOUBLE AS orders_30d, avg_order_value, mean AS avg_amount_30d_filled
        FROM filled {_join_quintiles_sql("filled", "mean")}"""


USER_FEATURES_LAST_EVENT = strict_features_sql(nth_anchor_sql(1))
USER_FEATURES_PENULTIMATE = strict_features_sql(nth_anchor_sql(2))
USER_FEATURES_AT_ANCHORS = strict_features_sql(SUPPLIED_ANCHORS)

USER_FEATURES_INCLUSIVE = f"""
    WITH filled AS (
        SELECT * REPLACE (coalesce(floor(recency_days), 999)::BIGINT AS recency_days,
                          {expand_per_window("coalesce(avg_amount_$Wd, 0) AS avg_amount_$Wd")}),
               avg_amount_7d - avg_amount_30d AS value_slope_7_30
        FROM ({anchor_aggregates_sql(nth_anchor_sql(1), ALL_EVENTS, inclusive=True)})),
    spend AS (SELECT quantile_cont(order_value, 0.9) AS big FROM ({ALL_EVENTS}))
    SELECT user_id, as_of_ts, last_order_ts, recency_days,
           {recency_bucket("recency_days", "9999")} AS recency_bucket,
           n_events_total, least(pct_active_60d, 1) AS pct_active_60d,
           {expand_per_window("num_orders_$Wd, sum_amount_$Wd, avg_amount_$Wd, std_amount_$Wd")},
           num_orders_30d - num_orders_60d AS delta_orders_30_60, value_slope_7_30,
           coalesce(avg_amount_7d > 0 AND avg_amount_7d >= (SELECT big FROM spend), false)::BIGINT
               AS recent_big_spender,
           sudden_drop_flag,
           num_orders_30d / (nullif(num_orders_60d, 0) + 1e-9) AS freq_ratio_30_60,
           avg_amount_7d / (nullif(avg_amount_60d, 0) + 1e-9) AS value_ratio_7_60,
           CASE WHEN avg_amount_30d > -1 THEN ln(1 + avg_amount_30d) END AS log_avg_amount_30d,
           bin_label AS avg_amount_30d_q
    FROM filled {_join_quintiles_sql("filled", "avg_amount_30d")}"""

_NON_NUMERIC_COLUMNS = (
    "as_of_ts last_order_ts first_order_ts recency_bucket avg_amount_30d_q".split()
)

FEATURE_TABLE_SUMMARY = f"""
    WITH features AS MATERIALIZED ({USER_FEATURES_PENULTIMATE}),
    cells AS (
        SELECT unnest(names) AS name, unnest(range(len(names))) AS place, unnest(texts) AS text
        FROM (
            SELECT list_value(UNPACK(alias(COLUMNS(*)))) AS names,
                   list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS texts
            FROM features)),
    profile AS (
        SELECT name, place, NOT list_contains({_NON_NUMERIC_COLUMNS}, name) AS is_numeric,
               count(*) FILTER (try_cast(text AS DOUBLE) = 0) / count(*) AS zeros,
               avg((text IS NULL)::INT) AS nulls, count(DISTINCT text) AS n_distinct
        FROM cells GROUP BY name, place)
    SELECT (SELECT count(*) FROM features) AS n_rows,
           (SELECT count(DISTINCT user_id) FROM features) AS n_users,
           count(*) FILTER (is_numeric) AS n_numeric,
           coalesce(list(name ORDER BY place) FILTER (is_numeric AND zeros > 0.95), [])
               AS high_zero,
           coalesce(list(name ORDER BY place) FILTER (nulls > 0.6), []) AS nan_heavy,
           coalesce(list(name ORDER BY place) FILTER (is_numeric AND n_distinct < 2), [])
               AS low_unique,
           {list(WINDOWS)}::BIGINT[] AS windows_days, 0.95::DOUBLE AS drop_zero_frac,
           0.6::DOUBLE AS drop_nan_frac, 2::BIGINT AS nth_from_last
    FROM profile"""

HISTORY_SUMMARY = f"""
    SELECT user_id, as_of_ts, n_events_total, first_order_ts, last_order_ts
    FROM ({anchor_aggregates_sql(SUPPLIED_ANCHORS)})"""

TRAILING_WINDOWS_STRICT = f"WITH wide AS ({anchor_aggregates_sql(SUPPLIED_ANCHORS)})" + expand_per_window(
    """
    SELECT user_id, as_of_ts, $W::BIGINT AS window_days, num_orders_$Wd AS num_orders,
           sum_amount_$Wd AS sum_amount, avg_amount_$Wd AS avg_amount, std_amount_$Wd AS std_amount,
           active_days_$Wd AS active_days, last_order_$Wd AS last_order_ts
    FROM wide""",
    " UNION ALL ",
)

_INCLUSIVE_AGGREGATES = anchor_aggregates_sql(SUPPLIED_ANCHORS, inclusive=True)

TRAILING_WINDOWS_INCLUSIVE = f"WITH wide AS ({_INCLUSIVE_AGGREGATES})" + expand_per_window(
    """
    SELECT user_id, as_of_ts, $W::BIGINT AS window_days, num_orders_$Wd AS num_orders,
           sum_amount_$Wd AS sum_amount, coalesce(avg_amount_$Wd, 0) AS avg_amount,
           std_amount_$Wd AS std_amount
    FROM wide""",
    " UNION ALL ",
)

WINDOW_PROFILE_COMPARISON = f"""
    WITH s AS ({anchor_aggregates_sql(nth_anchor_sql(1))}),
         i AS ({anchor_aggregates_sql(nth_anchor_sql(1), inclusive=True)})""" + expand_per_window(
    """
    SELECT $W::BIGINT AS window_days, count(*) AS n_users,
           count(*) FILTER (s.num_orders_$Wd <> i.num_orders_$Wd) AS n_users_differing,
           coalesce(sum(s.num_orders_$Wd), 0)::BIGINT AS strict_orders,
           coalesce(sum(i.num_orders_$Wd), 0)::BIGINT AS inclusive_orders,
           coalesce(sum(s.sum_amount_$Wd), 0) AS strict_amount,
           coalesce(sum(i.sum_amount_$Wd), 0) AS inclusive_amount
    FROM s JOIN i USING (user_id)""",
    " UNION ALL ",
)

INCREMENTAL_FEATURE_REFRESH = f"""
    WITH loads AS (
        SELECT user_id,
               CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated'
                    ELSE 'kept' END AS action
        FROM (
            SELECT user_id,
                   coalesce(received_ts >= TIMESTAMPTZ '2025-06-01 00:00:00+00', false) AS late
            FROM activity_log WHERE event_ts IS NOT NULL)
        GROUP BY user_id)
    SELECT user_id, as_of_ts, last_order_ts, n_events_total,
           {expand_per_window("num_orders_$Wd, sum_amount_$Wd")}, action
    FROM ({anchor_aggregates_sql(nth_anchor_sql(1))}) JOIN loads USING (user_id)"""

_IMPUTED_SPEND = f"""
    SELECT user_id, coalesce(spend, median(spend) OVER ()) AS filled_value
    FROM (
        SELECT user_id,
               coalesce({number("avg_order_value_30d")}, {number("avg_order_value_60d")}) AS spend
        FROM churn_examples)"""

SPEND_QUANTILE_BUCKETS = f"""
    WITH filled AS ({_IMPUTED_SPEND}) SELECT * FROM filled {_join_quintiles_sql("filled", "filled_value")}"""

_EQUAL_WIDTH_EDGES = """
    SELECT low - widening + step * ((high - low + 2 * widening) / 5)
               - IF(step = 0, (high - low) * 0.001, 0) AS inner_edge,
           IF(step = 5, high + widening, inner_edge) AS edge
    FROM (
        SELECT min(filled_value) AS low, max(filled_value) AS high,
               CASE WHEN low < high THEN 0 WHEN low = 0 THEN 0.001 ELSE abs(low) * 0.001 END
                   AS widening,
               unnest(range(6)) AS step
        FROM filled)"""

SPEND_EQUAL_WIDTH_BUCKETS = f"""
    WITH filled AS ({_IMPUTED_SPEND})
    SELECT * FROM filled
    {_join_bins_sql(_bins(_EQUAL_WIDTH_EDGES, include_lowest=False), "filled_value")}"""
