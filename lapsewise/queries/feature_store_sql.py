"""The feature view queries in DuckDB SQL."""

from lapsewise.queries.events_sql import (
    MICROS_PER_DAY,
    PREVIOUS_RUN_MICROS,
    RECEIVED_BEFORE_PREVIOUS_RUN,
    LIFETIME_ROLLUP,
    TIMESTAMPED_EVENTS,
    epoch_to_micros_sql,
    number,
)

FEATURE_COLUMNS = "orders_30d, avg_order_value, last_order_ts"

SNAPSHOT_ORDER_BY = """
    ORDER BY event_ts DESC NULLS LAST, orders_30d DESC NULLS LAST,
             avg_order_value DESC NULLS LAST, last_order_ts DESC NULLS LAST"""

SNAPSHOTS = f"""
    SELECT user_id, make_timestamp(epoch_us(event_ts)) AS event_ts,
           {number("orders_30d")} AS orders_30d, {number("avg_order_value")} AS avg_order_value,
           make_timestamp(epoch_us(last_order_ts)) AS last_order_ts
    FROM stat_snapshots WHERE event_ts IS NOT NULL"""


def latest_snapshots_sql(condition: str = "true") -> str:
    return f"""
        SELECT * FROM ({SNAPSHOTS}) WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY user_id {SNAPSHOT_ORDER_BY}) = 1"""


REPAIR_FEATURE_EXPORT = f"""
    SELECT user_id, make_timestamp({epoch_to_micros_sql("event_ts")}) AS event_ts,
           {number("orders_30d")} AS orders_30d, {number("avg_order_value")} AS avg_order_value,
           last_order_ts
    FROM stat_exports"""

MERGE_EXPORT_INTO_SNAPSHOTS = f"""
    SELECT user_id, event_ts, {FEATURE_COLUMNS},
           CASE WHEN bool_and(exported) OVER same_key THEN 'inserted' WHEN exported THEN 'updated'
                ELSE 'kept' END AS action
    FROM (
        SELECT *, true AS exported FROM ({REPAIR_FEATURE_EXPORT}) WHERE event_ts IS NOT NULL
        UNION ALL
        SELECT *, false FROM ({SNAPSHOTS}))
    WINDOW same_key AS (PARTITION BY user_id, event_ts)
    QUALIFY exported = bool_or(exported) OVER same_key
        AND row_number() OVER (PARTITION BY user_id, event_ts, exported {SNAPSHOT_ORDER_BY}) = 1"""

MATERIALIZE_FEATURE_VIEW = latest_snapshots_sql(
    "event_ts BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-06-01'"
)

SERVING_TABLE_CHANGES = f"""
    SELECT now.*, earlier.event_ts AS previous_ts
    FROM ({latest_snapshots_sql(f"epoch_us(event_ts) > {PREVIOUS_RUN_MICROS}")}) now
    LEFT JOIN ({latest_snapshots_sql(f"epoch_us(event_ts) <= {PREVIOUS_RUN_MICROS}")}) earlier
        ON earlier.user_id = now.user_id"""

SYNC_SERVING_TABLE = latest_snapshots_sql()

ONLINE_FEATURE_LOOKUP = f"""
    SELECT user_id, make_timestamp(epoch_us(as_of_ts)) AS as_of_ts, event_ts AS snapshot_ts,
           {", ".join(f"IF(alive, {name}, NULL) AS {name}" for name in FEATURE_COLUMNS.split(", "))},
           CASE alive WHEN true THEN 'served' WHEN false THEN 'expired' ELSE 'unknown' END AS status
    FROM entity_anchors LEFT JOIN (
        SELECT *, event_ts + INTERVAL 90 DAY >= max(event_ts) OVER () AS alive
        FROM ({latest_snapshots_sql()})) USING (user_id)"""

POINT_IN_TIME_FEATURES = f"""
    WITH entities AS (
        SELECT row_number() OVER () AS id, user_id, make_timestamp(epoch_us(as_of_ts)) AS as_of_ts
        FROM entity_anchors)
    SELECT e.user_id, as_of_ts, event_ts AS snapshot_ts, {FEATURE_COLUMNS}
    FROM entities e LEFT JOIN ({SNAPSHOTS}) s
        ON s.user_id = e.user_id AND event_ts BETWEEN as_of_ts - INTERVAL 90 DAY AND as_of_ts
    QUALIFY row_number() OVER (PARTITION BY id {SNAPSHOT_ORDER_BY}) = 1"""

FEATURE_VIEW_COVERAGE = f"""
    SELECT date_trunc('month', make_timestamp(a))::DATE AS month, count(*) AS n_anchors,
           count(*) FILTER (age <= 90) AS n_served, count(*) FILTER (age > 90) AS n_expired,
           count(*) - count(age) AS n_without_snapshot, avg(age) FILTER (age <= 90) AS mean_age_days
    FROM (
        SELECT e.user_id, epoch_us(as_of_ts) AS a, (a - max(epoch_us(event_ts))) / {MICROS_PER_DAY} AS age
        FROM entity_anchors e
        LEFT JOIN stat_snapshots s ON s.user_id = e.user_id AND event_ts <= as_of_ts
        WHERE as_of_ts IS NOT NULL GROUP BY 1, 2)
    GROUP BY month"""

FEATURE_VIEW_MISS_CAUSES = f"""
    WITH missed AS (
        SELECT e.user_id, epoch_us(as_of_ts) AS a, max(epoch_us(event_ts)) AS published
        FROM entity_anchors e
        LEFT JOIN stat_snapshots s ON s.user_id = e.user_id AND event_ts <= as_of_ts
        WHERE as_of_ts IS NOT NULL GROUP BY 1, 2
        HAVING published IS NULL OR published < a - 90 * {MICROS_PER_DAY})
    SELECT m.user_id, make_timestamp(a) AS as_of_ts, make_timestamp(published) AS snapshot_ts,
           (a - published) / {MICROS_PER_DAY} AS ttl_needed_days, count(t) AS n_unpublished_orders,
           IF(published IS NULL, IF(count(t) = 0, 'no_purchases', 'never_published'),
              IF(count(t) = 0, 'ttl_too_short', 'not_refreshed')) AS cause
    FROM missed m LEFT JOIN ({TIMESTAMPED_EVENTS} AND is_purchase = 1) log
        ON log.user_id = m.user_id AND t <= a AND t > coalesce(published, t - 1)
    GROUP BY m.user_id, a, published"""

MONTHLY_FEATURE_BACKFILL = f"""
    WITH log AS ({TIMESTAMPED_EVENTS}),
    months AS (
        SELECT epoch_us(unnest(generate_series(
            date_trunc('month', make_timestamp(min(t)))::TIMESTAMP,
            make_timestamp(max(t)),
            INTERVAL 1 MONTH))) AS a
        FROM log),
    buyers AS (
        SELECT user_id, a, count(*) FILTER (t >= a - 30 * {MICROS_PER_DAY} AND t < a)::DOUBLE AS orders_30d,
               avg(order_value) FILTER (t >= a - 60 * {MICROS_PER_DAY} AND t < a) AS mean,
               make_timestamp(max(t)) AS last_order_ts
        FROM log JOIN months ON t BETWEEN a - 90 * {MICROS_PER_DAY} AND a
        WHERE is_purchase = 1 GROUP BY user_id, a HAVING min(t) < a)
    SELECT user_id, make_timestamp(a) AS snapshot_ts, orders_30d,
           coalesce(mean, median(mean) OVER (PARTITION BY a)) AS avg_order_value, last_order_ts
    FROM buyers"""

MONTHLY_SNAPSHOT_REFRESH = f"""
    WITH snapshots AS MATERIALIZED ({MONTHLY_FEATURE_BACKFILL}),
    log AS (
        SELECT epoch_us(event_ts) AS t, is_purchase, {RECEIVED_BEFORE_PREVIOUS_RUN} AS known FROM activity_log),
    months AS (
        SELECT make_timestamp(a) AS snapshot_ts, bool_and(known) AS unchanged,
               bool_or(known) AND a <= (SELECT max(t) FROM log WHERE known) AS existed
        FROM (SELECT DISTINCT epoch_us(snapshot_ts) AS a FROM snapshots)
        JOIN log ON is_purchase = 1 AND t BETWEEN a - 90 * {MICROS_PER_DAY} AND a GROUP BY a)
    SELECT snapshots.*, IF(existed, IF(unchanged, 'kept', 'rebuilt'), 'added') AS action
    FROM snapshots JOIN months USING (snapshot_ts)"""

SERVE_FEATURES_FROM_LOG = f"""
    WITH entities AS (
        SELECT row_number() OVER () AS id, user_id, make_timestamp(epoch_us(as_of_ts)) AS as_of_ts
        FROM entity_anchors)
    SELECT e.user_id, as_of_ts, snapshot_ts, {FEATURE_COLUMNS}
    FROM entities e LEFT JOIN ({MONTHLY_FEATURE_BACKFILL}) s
        ON s.user_id = e.user_id AND snapshot_ts BETWEEN as_of_ts - INTERVAL 90 DAY AND as_of_ts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC) = 1"""

TRAINING_SERVING_SKEW = f"""
    WITH published AS MATERIALIZED (
        SELECT row_number() OVER () AS id, epoch_us(event_ts) AS a, * FROM ({SNAPSHOTS})),
    logged AS (
        SELECT id, count(*) FILTER (t >= a - 30 * {MICROS_PER_DAY} AND t < a) AS n_orders,
               avg(order_value) FILTER (t >= a - 60 * {MICROS_PER_DAY} AND t < a) AS mean, max(t) AS latest
        FROM published p
        LEFT JOIN ({TIMESTAMPED_EVENTS}) log ON log.user_id = p.user_id AND is_purchase = 1 AND t <= a
        GROUP BY id),
    pairs AS (
        SELECT date_trunc('month', event_ts)::DATE AS month,
               unnest(['orders_30d', 'avg_order_value', 'last_order_ts']) AS feature,
               unnest([orders_30d, avg_order_value, (epoch_us(last_order_ts) - a) / {MICROS_PER_DAY}]) AS x,
               unnest([n_orders, mean, (latest - a) / {MICROS_PER_DAY}]) AS y
        FROM published JOIN logged USING (id))
    SELECT month, feature, count(*) AS n_snapshots, count(x) - count(x - y) AS n_only_published,
           count(y) - count(x - y) AS n_only_log, count(x - y) AS n_both,
           count(*) FILTER (abs(x - y) > 1e-6) AS n_different, avg(abs(x - y)) AS mean_gap
    FROM pairs GROUP BY month, feature"""

ROLLUP_BESIDE_SNAPSHOT = f"""
    SELECT r.*, s.orders_30d AS orders_30d_dup1, s.avg_order_value AS avg_order_value_dup1,
           s.last_order_ts AS last_order_ts_dup1
    FROM ({LIFETIME_ROLLUP}) r LEFT JOIN ({latest_snapshots_sql()}) s ON s.user_id = r.user_id"""

FUTURE_LEAK_CHECK = """
    SELECT count(*) AS n_rows,
           count(*) FILTER (event_ts IS NOT NULL AND last_order_ts IS NOT NULL) AS n_checked,
           count(*) FILTER (last_order_ts > event_ts) AS n_leaking,
           count(DISTINCT user_id) FILTER (last_order_ts > event_ts) AS n_users_leaking
    FROM stat_snapshots"""
