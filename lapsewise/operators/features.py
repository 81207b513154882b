"""Recency, frequency and spend feature tables, in a strict and an inclusive profile.

The strict profile (39 columns) excludes the anchor from its windows and leaves missing means null.
The inclusive profile (35 columns) includes the anchor, fills missing means with 0 and rounds
recency down to whole days.

The big-spender threshold, medians and quintiles are computed over all rows of a table, so each row
depends on other users' data, which may be later than its own anchor.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, least, lit

from lapsewise.functions import features as derive
from lapsewise.functions.bins import Bins
from lapsewise.operators.anchors import ANCHOR_KEY, LAST, PENULTIMATE, with_anchor
from lapsewise.operators.buckets import evenly_spaced_quantiles
from lapsewise.operators.census import LogCensus
from lapsewise.operators.events import (
    drop_invalid_timestamps,
    purchases,
    materialize_purchases,
)
from lapsewise.operators.joins import skew_join
from lapsewise.operators.quantiles import compute_distributions, quantile
from lapsewise.operators.timeline import (
    history_summary,
    get_history_sample,
    materialize_history,
    trailing_aggregates,
)
from lapsewise.operators.windows import summarize_users, window_columns
from lapsewise.session import run_in_parallel
from lapsewise.sources.scratch import materialize

BIG_SPENDER_QUANTILE = 0.9
SPEND_BINS = 5

# Recency in days. Values above the limits get no bucket; the default means "never ordered".
STRICT_RECENCY_LIMIT = 99_999
INCLUSIVE_RECENCY_LIMIT = 9_999
INCLUSIVE_RECENCY_DEFAULT = 999

_AMOUNT_COLUMNS = window_columns("num_orders", "sum_amount", "avg_amount", "std_amount")
_SUMMARY_COLUMNS = [
    *ANCHOR_KEY,
    "last_order_ts",
    "first_order_ts",
    "n_events_total",
    "active_days_60d",
    *_AMOUNT_COLUMNS,
]

# Output columns of the two feature tables, in schema order.
STRICT_COLUMNS = [
    *ANCHOR_KEY,
    "last_order_ts",
    "first_order_ts",
    "recency_days",
    "recency_bucket",
    "n_events_total",
    "pct_active_60d",
    *_AMOUNT_COLUMNS,
    "delta_orders_30_60",
    "value_slope_7_30",
    "recent_big_spender",
    "sudden_drop_flag",
    "freq_ratio_30_60",
    "value_ratio_7_60",
    "log_avg_amount_30d",
    "avg_amount_30d_q",
    "orders_30d",
    "avg_order_value",
    "avg_amount_30d_filled",
]
_STRICT_ONLY_COLUMNS = (
    "first_order_ts",
    "orders_30d",
    "avg_order_value",
    "avg_amount_30d_filled",
)
INCLUSIVE_COLUMNS = [
    name for name in STRICT_COLUMNS if name not in _STRICT_ONLY_COLUMNS
]


def user_features(
    events: DataFrame,
    n: int = LAST,
    keep: Sequence[str] = (),
    census: LogCensus | None = None,
) -> DataFrame:
    """Build the strict feature table as of each user's n-th most recent event.

    ``keep`` appends additional ``summarize_users`` columns without an extra pass. Pass the log's
    ``census``, if available, to avoid recomputing it.
    """
    census = census or LogCensus.take(events)
    summary = summarize_users(with_anchor(drop_invalid_timestamps(events), n, census))
    summary = materialize(
        summary.select(*_SUMMARY_COLUMNS, "largest_later_amount", *keep)
    )

    def compute_threshold() -> float | None:
        if n > PENULTIMATE:
            return _big_spender_threshold(
                _purchase_amounts_as_of(events, summary.select(*ANCHOR_KEY))
            )
        # At most one event follows each anchor, so subtract it from the counts to avoid a join.
        retractions = summary.selectExpr("largest_later_amount", "-1")
        return _big_spender_threshold(census.purchase_amounts.union(retractions))

    return _strict_features(summary, compute_threshold).select(*STRICT_COLUMNS, *keep)


def user_features_at(events: DataFrame, anchors: DataFrame) -> DataFrame:
    """Build the strict feature table for each distinct anchor, including users without events."""
    events = materialize_history(events, anchors)
    orders = materialize_purchases(events)
    history_df, trailing_df = run_in_parallel(
        events.sparkSession,
        lambda: history_summary(events, anchors),
        lambda: trailing_aggregates(orders, anchors, sample=get_history_sample(events)),
    )
    summary = materialize(
        history_df.join(trailing_df, ANCHOR_KEY).select(*_SUMMARY_COLUMNS)
    )
    latest_anchors = summary.groupBy("user_id").agg(F.max("as_of_ts").alias("as_of_ts"))
    features = _strict_features(
        summary,
        lambda: _big_spender_threshold(_purchase_amounts_as_of(orders, latest_anchors)),
    )
    return features.select(*STRICT_COLUMNS)


def user_features_inclusive(events: DataFrame) -> DataFrame:
    """Build the inclusive feature table as of each user's last event.

    Users whose timestamps are all null still get a row.
    """
    census = LogCensus.take(events)
    summary = summarize_users(with_anchor(events, LAST, census), inclusive=True)
    summary = summary.select(*_SUMMARY_COLUMNS)
    # Compute the slope before filling null means with 0; all other features use the filled values.
    summary = summary.withColumns(derive.trend_features()).fillna(
        0.0, window_columns("avg_amount")
    )
    summary = materialize(summary)

    probabilities = evenly_spaced_quantiles(SPEND_BINS)
    threshold, distribution = run_in_parallel(
        events.sparkSession,
        lambda: quantile(
            census.amounts, "order_value", BIG_SPENDER_QUANTILE, weight="copies"
        ),
        lambda: compute_distributions(summary, ["avg_amount_30d"], probabilities)[
            "avg_amount_30d"
        ],
    )
    bins = Bins.from_quantiles([distribution.quantile(q) for q in probabilities])
    recency = coalesce(floor(derive.recency_days()), lit(INCLUSIVE_RECENCY_DEFAULT))
    return summary.withColumns(
        {
            "recency_days": recency,
            "recency_bucket": derive.recency_bucket(recency, INCLUSIVE_RECENCY_LIMIT),
            "pct_active_60d": least(derive.active_day_share(), lit(1.0)),
            "recent_big_spender": derive.recent_big_spender(
                threshold, must_be_positive=True
            ),
            **_shared_features(col("avg_amount_30d"), bins),
        }
    ).select(*INCLUSIVE_COLUMNS)


def _strict_features(
    summary: DataFrame, compute_threshold: Callable[[], float | None]
) -> DataFrame:
    summary = summary.withColumn(
        "recent_mean", coalesce("avg_amount_30d", "avg_amount_60d")
    )
    probabilities = evenly_spaced_quantiles(SPEND_BINS)
    threshold, distributions = run_in_parallel(
        summary.sparkSession,
        compute_threshold,
        lambda: compute_distributions(
            summary,
            ["recent_mean", "avg_amount_60d"],
            probabilities,
            median_filled=True,
        ),
    )
    imputed_mean = derive.coalesce_means(
        "recent_mean", default=distributions["recent_mean"].quantile(0.5)
    )
    bins = Bins.from_quantiles(
        [distributions["recent_mean"].median_filled_quantile(q) for q in probabilities]
    )
    recency = derive.recency_days()
    return summary.withColumns(
        {
            "recency_days": recency,
            "recency_bucket": derive.recency_bucket(recency, STRICT_RECENCY_LIMIT),
            "pct_active_60d": derive.active_day_share(),
            "recent_big_spender": derive.recent_big_spender(threshold),
            "avg_amount_30d_filled": imputed_mean,
            **derive.trend_features(),
            **derive.view_features(distributions["avg_amount_60d"].quantile(0.5)),
            **_shared_features(imputed_mean, bins),
        }
    )


def _shared_features(mean_30d: Column, bins: Bins) -> dict[str, Column]:
    return {
        "sudden_drop_flag": derive.sudden_drop_flag(),
        "log_avg_amount_30d": derive.log_amount(mean_30d),
        "avg_amount_30d_q": bins.label(mean_30d),
        **derive.ratio_features(),
    }


def _purchase_amounts_as_of(events: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return purchase amounts up to the anchor, each with weight 1. Expects one anchor per user."""
    joined_df = skew_join(purchases(events), anchors, ["user_id"])
    return joined_df.where("event_ts <= as_of_ts").selectExpr(
        "order_value", "1 AS copies"
    )


def _big_spender_threshold(amounts: DataFrame) -> float | None:
    """Compute the big-spender threshold from value counts, since amounts repeat heavily."""
    value_counts = amounts.groupBy("order_value").agg(F.sum("copies").alias("copies"))
    value_counts = materialize(
        value_counts.where("order_value IS NOT NULL AND copies > 0")
    )
    return quantile(value_counts, "order_value", BIG_SPENDER_QUANTILE, weight="copies")
