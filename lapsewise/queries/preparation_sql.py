"""DuckDB SQL equivalents of the split and preprocessing queries."""

from lapsewise.queries.events_sql import number

# Numeric columns of the examples table, excluding the key and the label.
FEATURES = """
    avg_order_value_7d avg_order_value_30d avg_order_value_60d avg_order_value orders_30d
    pct_active_60d num_orders_60d num_visits_30d num_tickets_90d num_gift_orders num_chargebacks
    has_app tenure_days days_since_visit visit_trend pct_discounted credit_balance survey_rating
    fx_residue legacy_rank schema_version tax_class account_closed reminder_stage renewal_amount
    winback_offer
""".split()


def cutoff(timestamps_sql: str) -> str:
    """Build SQL for the exact 0.8 quantile of a query's ``t`` column, in fifths of a microsecond."""
    return f"""(
        SELECT 5 * times[fifths // 5 + 1]
               + (times[(fifths + 4) // 5 + 1] - times[fifths // 5 + 1]) * (fifths % 5)
        FROM (
            SELECT list(t ORDER BY t) AS times, 4 * (count(*) - 1) AS fifths
            FROM ({timestamps_sql}) WHERE t IS NOT NULL))"""


_CUTOFF = cutoff("SELECT epoch_us(event_timestamp) AS t FROM churn_examples")

SPLIT_EXAMPLES = f"""
    SELECT *, CASE 5 * epoch_us(event_timestamp) <= {_CUTOFF}
                  WHEN true THEN 'train' WHEN false THEN 'valid' END AS split
    FROM churn_examples"""

TRAINING_ROWS = f"SELECT * FROM ({SPLIT_EXAMPLES}) WHERE split = 'train'"

TEMPORAL_SPLIT = f"""
    SELECT user_id, split, make_timestamp(({_CUTOFF} + 2) // 5) AS cutoff_ts
    FROM ({SPLIT_EXAMPLES})"""

LABEL_BALANCE = f"WITH examples AS ({SPLIT_EXAMPLES})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS split, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = 0) AS n_negative, n_positive = 0 OR n_negative = 0 AS one_class,
           IF(n_positive > 0, n_negative / (n_positive + 1e-9), 1) AS scale_pos_weight
    FROM examples WHERE '{name}' IN ('all', examples.split)"""
    for name in ("all", "train", "valid")
)

STRATIFIED_FOLDS = f"""
    WITH train AS ({TRAINING_ROWS}),
    leader AS (SELECT label FROM train ORDER BY event_timestamp, user_id LIMIT 1),
    dealt AS (
        SELECT label,
               (row_number() OVER (ORDER BY label <> (SELECT label FROM leader)) - 1) % 5 AS fold
        FROM train)
    SELECT user_id, label, fold
    FROM (
        SELECT *, row_number() OVER (PARTITION BY label ORDER BY event_timestamp, user_id) AS place
        FROM train)
    JOIN (SELECT *, row_number() OVER (PARTITION BY label ORDER BY fold) AS place FROM dealt)
        USING (label, place)"""

TIME_SERIES_FOLDS = """
    SELECT fold, user_id, row_position,
           IF(row_position < n - (5 - fold) * m, 'train', 'test') AS role
    FROM (
        SELECT *, n // 6 AS m, unnest(range(5)) AS fold
        FROM (
            SELECT user_id, count(*) OVER () AS n,
                   row_number() OVER (ORDER BY event_timestamp NULLS LAST, user_id) - 1
                       AS row_position
            FROM churn_examples))
    WHERE m > 0 AND row_position < n - (4 - fold) * m"""

_FEATURE_VALUES = ", ".join(f"coalesce({number(name)}, 0)" for name in FEATURES)

LISTED_FEATURES = f"""
    SELECT coalesce(
        list(feature_name ORDER BY list_order, feature_name),
        ['avg_order_value_7d', 'avg_order_value_30d', 'avg_order_value_60d', 'pct_active_60d',
         'orders_30d', 'avg_order_value', 'num_orders_60d']) AS names
    FROM feature_list WHERE list_contains({FEATURES}, feature_name)"""

MODEL_FRAME = f"""
    WITH chosen AS ({LISTED_FEATURES})
    SELECT user_id, label, len(names) AS n_features,
           list_select([{_FEATURE_VALUES}], [list_position({FEATURES}, name) FOR name IN names]) AS features
    FROM (SELECT *, (SELECT names FROM chosen) AS names FROM churn_examples)"""


def _impute_sql(name: str) -> str:
    median = f"median({number(name)}) FILTER (split = 'train') OVER ()"
    return f"coalesce({number(name)}, {'0' if name[:4] in ('num_', 'pct_') else median}, 0) AS {name}"


def _robust_scale_sql(name: str) -> str:
    q25, median, q75 = (
        f"(SELECT quantile_cont({name}, {q}) FROM filled WHERE split = 'train')"
        for q in (0.25, 0.5, 0.75)
    )
    return f"({name} - {median}) / coalesce(nullif({q75} - {q25}, 0), 1) AS {name}"


IMPUTE_FEATURES = f"""
    SELECT user_id, split, {", ".join(map(_impute_sql, FEATURES))}
    FROM ({SPLIT_EXAMPLES}) WHERE split IS NOT NULL"""

ROBUST_SCALE_FEATURES = f"""
    WITH filled AS MATERIALIZED ({IMPUTE_FEATURES})
    SELECT user_id, split, {", ".join(map(_robust_scale_sql, FEATURES))} FROM filled"""
