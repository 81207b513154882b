"""The event queries in DuckDB SQL. Column ``t`` holds timestamps as epoch microseconds."""

MICROS_PER_DAY = 86_400_000_000


def number(column: str) -> str:
    return f"IF(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def valid_micros_sql(micros: str) -> str:
    bounds = "epoch_us(TIMESTAMP '1678-01-01') AND epoch_us(TIMESTAMP '2262-01-01') - 1"
    return f"CASE WHEN ({micros}) BETWEEN {bounds} THEN ({micros})::BIGINT END"


def epoch_to_micros_sql(epoch: str) -> str:
    return valid_micros_sql(
        f"{epoch}::HUGEINT * IF({epoch} > 1000000000000, 1000, 1000000)"
    )


def nth_anchor_sql(n: int, table: str = "log") -> str:
    """Build SQL for each user's n-th-from-last event time ``a``, falling back to the last."""
    return f"""
        SELECT user_id, coalesce(list(t ORDER BY t DESC NULLS LAST)[{n}], max(t)) AS a
        FROM {table} GROUP BY user_id"""


ALL_EVENTS = f"""
    SELECT user_id, epoch_us(event_ts) AS t, is_purchase, {number("order_value")} AS order_value
    FROM activity_log"""

TIMESTAMPED_EVENTS = f"{ALL_EVENTS} WHERE event_ts IS NOT NULL"

PREVIOUS_RUN_MICROS = "epoch_us(TIMESTAMP '2025-06-01')"
RECEIVED_BEFORE_PREVIOUS_RUN = (
    f"coalesce(epoch_us(received_ts) < {PREVIOUS_RUN_MICROS}, true)"
)

_ISO_PARTS = r"""regexp_extract(
    text,
    '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
        || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
    ['day', 'clock', 'sign', 'hours', 'minutes'])"""

FEED_EVENTS = f"""
    SELECT user_id, t, (order_value IS NOT NULL)::BIGINT AS is_purchase, order_value
    FROM (
        SELECT user_id, order_value,
               coalesce({epoch_to_micros_sql("digits")},
                        {valid_micros_sql("wall - zone_minutes * 60000000")}) AS t
        FROM (
            SELECT user_id, {number("order_value")} AS order_value, trim(ts, ' ') AS text,
                   {_ISO_PARTS} AS iso,
                   IF(regexp_full_match(text, '[0-9]+'), try_cast(text AS BIGINT), NULL) AS digits,
                   epoch_us(try_cast(trim(iso['day'] || ' ' || iso['clock']) AS TIMESTAMP)) AS wall,
                   coalesce(try_cast(iso['hours'] AS BIGINT) * 60
                                + try_cast(iso['minutes'] AS BIGINT), 0)
                       * IF(iso['sign'] = '-', -1, 1) AS zone_minutes
            FROM event_feed))
    WHERE t IS NOT NULL"""

NORMALIZE_EVENT_FEED = f"""
    SELECT user_id, make_timestamp(t) AS event_ts, is_purchase, order_value FROM ({FEED_EVENTS})"""

NORMALIZE_TYPED_EVENTS = f"""
    SELECT event_id, user_id, ts AS event_ts,
           coalesce(event_type = 'purchase', false)::BIGINT AS is_purchase,
           CASE WHEN event_type = 'purchase' THEN {number("value")} END AS order_value
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL"""

INVALID_TIME_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source, count(*) AS n_rows, count(*) - count({time_col}) AS n_dropped,
           count(DISTINCT user_id) AS n_users,
           n_users - count(DISTINCT user_id) FILTER ({time_col} IS NOT NULL) AS n_users_lost
    FROM {table}"""
    for table, time_col in (
        ("activity_log", "event_ts"),
        ("entity_anchors", "as_of_ts"),
        ("stat_snapshots", "event_ts"),
        ("churn_examples", "event_timestamp"),
    )
)

LIFETIME_ROLLUP = f"""
    SELECT user_id, coalesce(sum(is_purchase), 0)::BIGINT AS orders_30d,
           avg(order_value) AS avg_order_value, make_timestamp(max(t)) AS last_order_ts
    FROM ({ALL_EVENTS}) GROUP BY user_id"""

NTH_FROM_LAST_ANCHORS = f"""
    SELECT user_id, n, make_timestamp(coalesce(times[n], times[1])) AS as_of_ts,
           len(times) < n AS fell_back
    FROM (
        SELECT user_id, list(t ORDER BY t DESC) AS times, unnest([1, 2, 3])::BIGINT AS n
        FROM ({TIMESTAMPED_EVENTS}) GROUP BY user_id)"""

HISTORY_AS_OF = f"""
    WITH log AS ({TIMESTAMPED_EVENTS})
    SELECT user_id, make_timestamp(a) AS as_of_ts, make_timestamp(t) AS event_ts,
           coalesce(is_purchase, 0) AS is_purchase, order_value, (a - t) / {MICROS_PER_DAY} AS delta_days,
           make_timestamp(t)::DATE AS event_day
    FROM log JOIN ({nth_anchor_sql(2)}) USING (user_id) WHERE t <= a"""
