"""DuckDB SQL equivalents of the audit queries."""

from lapsewise.queries.events_sql import MICROS_PER_DAY, number
from lapsewise.queries.features_sql import SUPPLIED_ANCHORS, expand_per_window
from lapsewise.queries.preparation_sql import (
    FEATURES,
    LISTED_FEATURES,
    SPLIT_EXAMPLES,
    TRAINING_ROWS,
)

_OTHER_COLUMNS = ("event_timestamp", "last_order_ts", "agent_note")


def _cells(columns: list[str], table: str = "churn_examples") -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS feature, {number(name)} AS x, label FROM {table}"
        for name in columns
    )


def _correlation_sql(expr: str) -> str:
    has_variance = f"count(DISTINCT {expr}) > 1 AND count(DISTINCT label) FILTER ({expr} IS NOT NULL) > 1"
    return f"CASE WHEN {has_variance} THEN corr({expr}, label) END"


_PROFILE = f"""
    SELECT feature AS column_name, true AS is_numeric, count(DISTINCT x) AS n_distinct,
           avg((x IS NULL)::INT) AS null_frac, count(*) FILTER (x = 0) / count(*) AS zero_frac,
           feature <> 'label' AND bool_and(coalesce(x = label, false)) AS equals_label,
           IF(feature <> 'label', {_correlation_sql("coalesce(x, 0)")}, NULL) AS label_corr
    FROM ({_cells(["user_id", *FEATURES, "label"])}) GROUP BY feature""" + "".join(
    f"""
    UNION ALL
    SELECT '{name}', false, count(DISTINCT {name}), avg(({name} IS NULL)::INT), NULL, false, NULL
    FROM churn_examples""" for name in _OTHER_COLUMNS
)

AUDIT_TRAINING_SET = f"""
    SELECT column_name, with_null AS n_distinct, with_null = 1 AS is_constant, null_frac,
           null_frac > 0.9 AS mostly_null, equals_label, label_corr,
           IF(place <= 20 AND label_corr IS NOT NULL, place, NULL) AS corr_rank
    FROM (
        SELECT *, n_distinct + (null_frac > 0)::INT AS with_null,
               row_number() OVER (ORDER BY round(abs(label_corr), 12) DESC NULLS LAST, column_name)
                   AS place
        FROM ({_PROFILE}))"""

LABEL_CORRELATIONS = f"""
    SELECT corr_rank, column_name, label_corr FROM ({AUDIT_TRAINING_SET}) WHERE corr_rank > 0"""

FEATURE_DIAGNOSTICS = f"""
    SELECT column_name, null_frac, zero_frac, IF(is_numeric, n_distinct, NULL) AS n_distinct,
           is_numeric AND zero_frac > 0.95 AS high_zero, null_frac > 0.6 AS nan_heavy,
           is_numeric AND n_distinct < 2 AS low_unique,
           is_numeric AND zero_frac > 0.9 AS high_zero_inclusive,
           null_frac > 0.5 AS nan_heavy_inclusive
    FROM ({_PROFILE})"""

THRESHOLD_LEAK_SCAN = f"""
    WITH cells AS ({_cells(FEATURES)}),
    sorted AS (SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE x IS NOT NULL GROUP BY 1),
    candidates AS (
        SELECT DISTINCT feature, unnest(IF(
            list_unique(xs) <= 10,
            list_distinct(xs),
            [xs[p // 100 + 1] + (xs[(p + 99) // 100 + 1] - xs[p // 100 + 1]) * (p % 100) / 100
                FOR p IN [k * (len(xs) - 1) FOR k IN range(1, 100)]])) AS threshold
        FROM sorted),
    rules AS (
        SELECT feature, threshold, unnest(['gt', 'le']) AS direction,
               unnest([count(*) FILTER ((coalesce(x, -1) > threshold)::INT = label),
                       count(*) FILTER ((coalesce(x, -1) <= threshold)::INT = label)])
                   / count(*) AS accuracy
        FROM candidates JOIN cells USING (feature) GROUP BY feature, threshold)
    SELECT feature, accuracy, threshold, direction, accuracy >= 0.995 AS is_leak FROM rules
    QUALIFY row_number()
        OVER (PARTITION BY feature ORDER BY accuracy DESC, threshold, direction) = 1"""

SELECT_INFORMATIVE_FEATURES = f"""
    SELECT *, IF(selected, row_number() OVER (PARTITION BY selected ORDER BY feature), NULL)
                  AS list_order
    FROM (
        SELECT *, IF(bool_or(varies) OVER (), varies, n_values > 0) AS selected
        FROM (
            SELECT feature, count(x) AS n_values, count(DISTINCT x) > 1 AS varies
            FROM ({_cells(FEATURES)}) GROUP BY feature))"""

DROP_NEAR_CONSTANT_FEATURES = f"""
    SELECT feature, count(*) FILTER (x = 0) / count(*) AS zero_frac, stddev_samp(x) AS std,
           coalesce(zero_frac > 0.9 OR std < 1e-6 OR count(x) = 0, false) AS dropped
    FROM ({_cells(FEATURES)}) GROUP BY feature"""

DROP_LEAKY_FEATURES = f"""
    SELECT feature, accuracy, correlation,
           CASE WHEN accuracy >= 0.999 THEN 'threshold'
                WHEN abs(correlation) > 0.8 THEN 'correlation'
                ELSE 'keep' END AS verdict
    FROM (SELECT feature, {_correlation_sql("x")} AS correlation FROM ({_cells(FEATURES)}) GROUP BY 1)
    LEFT JOIN ({THRESHOLD_LEAK_SCAN}) USING (feature)"""

DROP_LOW_VARIANCE_FEATURES = f"""
    WITH train AS MATERIALIZED ({TRAINING_ROWS})
    SELECT feature, count(DISTINCT x) AS n_distinct, avg((x IS NULL)::INT) AS null_frac,
           avg((coalesce(x, 0) = 0)::INT) AS zero_frac, stddev_samp(coalesce(x, 0)) AS std,
           CASE WHEN count(DISTINCT coalesce(x, 0)) <= 1 THEN 'constant'
                WHEN zero_frac >= 0.995 THEN 'zeros' WHEN std < 1e-8 THEN 'deviation'
                ELSE 'keep' END AS verdict
    FROM ({_cells(FEATURES, "train")}) GROUP BY feature"""

FEATURE_DRIFT_REPORT = f"""
    WITH examples AS MATERIALIZED ({SPLIT_EXAMPLES}),
    cells AS MATERIALIZED (
        SELECT * FROM (
            SELECT split, unnest({FEATURES}) AS feature,
                   unnest([{", ".join(map(number, FEATURES))}]) AS x
            FROM examples)
        WHERE list_contains(({LISTED_FEATURES}), feature)),
    shares AS (
        SELECT feature,
               count(*) FILTER (split = 'train') OVER so_far
               / nullif(count(*) FILTER (split = 'train') OVER whole, 0) AS of_train,
               count(*) FILTER (split = 'valid') OVER so_far
               / nullif(count(*) FILTER (split = 'valid') OVER whole, 0) AS of_valid
        FROM cells WHERE x IS NOT NULL
        WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x))
    SELECT feature, avg((x IS NULL)::INT) FILTER (split = 'train') AS null_frac_train,
           avg((x IS NULL)::INT) FILTER (split = 'valid') AS null_frac_valid,
           median(x) FILTER (split = 'train') AS median_train,
           median(x) FILTER (split = 'valid') AS median_valid, any_value(gap) AS ks_distance
    FROM cells
    LEFT JOIN (SELECT feature, max(abs(of_train - of_valid)) AS gap FROM shares GROUP BY feature)
        USING (feature)
    GROUP BY feature"""

LATE_ARRIVAL_LEAK_AUDIT = f"""
    WITH orders AS (
        SELECT user_id, epoch_us(event_ts) AS t, epoch_us(received_ts) AS received
        FROM activity_log WHERE is_purchase = 1),
    windows AS (
        SELECT *, unnest([{expand_per_window("$W::BIGINT")}]) AS window_days FROM ({SUPPLIED_ANCHORS})),
    counted AS (
        SELECT a, window_days, count(t) AS n, count(*) FILTER (received > a) AS n_late
        FROM windows w
        LEFT JOIN orders o ON o.user_id = w.user_id AND t >= a - window_days * {MICROS_PER_DAY} AND t < a
        GROUP BY w.user_id, a, window_days)
    SELECT date_trunc('month', make_timestamp(a))::DATE AS month, window_days,
           count(*) AS n_anchors, count(*) FILTER (n_late > 0) AS n_anchors_leaking,
           sum(n)::BIGINT AS n_orders, sum(n_late)::BIGINT AS n_late_orders
    FROM counted GROUP BY month, window_days"""
