"""Row-level features derived from trailing-window aggregates."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, log1p, when

from lapsewise.functions.numbers import safe_ratio
from lapsewise.functions.times import days_between

# Maps each recency bucket label to its inclusive upper bound in days.
RECENCY_BUCKETS = {"0-7": 7, "8-30": 30, "31-60": 60, "61-180": 180}
LAST_RECENCY_BUCKET = ">180"


def recency_days() -> Column:
    """Return fractional days from the last order to ``as_of_ts``, or null if there is no order."""
    return days_between("last_order_ts", "as_of_ts")


def recency_bucket(days: Column, max_days: float = float("inf")) -> Column:
    """Return the right-closed recency bucket: the last if no order, null above ``max_days``."""
    bucket = when(days > max_days, lit(None))
    for label, upper_bound in RECENCY_BUCKETS.items():
        bucket = bucket.when(days <= upper_bound, label)
    return bucket.otherwise(LAST_RECENCY_BUCKET)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, else 0. Flags are numeric so that models can use them."""
    return when(condition, 1).otherwise(0).cast("long")


def active_day_share(window_days: int = 60) -> Column:
    """Return active days divided by window length. Can exceed 1, as 60 days span 61 dates."""
    return col(f"active_days_{window_days}d") / window_days


def trend_features() -> dict[str, Column]:
    """Return the deltas in order count and mean amount between a short and a longer window."""
    return {
        "delta_orders_30_60": col("num_orders_30d") - col("num_orders_60d"),
        "value_slope_7_30": col("avg_amount_7d") - col("avg_amount_30d"),
    }


def ratio_features() -> dict[str, Column]:
    """Return the ratios of the recent order count and mean amount to their 60-day values."""
    return {
        "freq_ratio_30_60": safe_ratio(col("num_orders_30d"), col("num_orders_60d")),
        "value_ratio_7_60": safe_ratio(col("avg_amount_7d"), col("avg_amount_60d")),
    }


def sudden_drop_flag() -> Column:
    """Flag users with orders in the last 60 days but none in the last 30."""
    return flag((col("num_orders_30d") == 0) & (col("num_orders_60d") > 0))


def recent_big_spender(
    threshold: float | None, must_be_positive: bool = False
) -> Column:
    """Flag users whose 7-day mean amount is at least ``threshold``; 0 if either is null."""
    avg_amount_7d = col("avg_amount_7d")
    meets_threshold = avg_amount_7d >= lit(threshold).cast("double")
    return flag(
        meets_threshold & (avg_amount_7d > 0) if must_be_positive else meets_threshold
    )


def coalesce_means(*means: Column | str, default: float | None) -> Column:
    """Return the first non-null mean, falling back to ``default``."""
    return coalesce(*means, lit(default).cast("double"))


def view_features(median_60d: float | None) -> dict[str, Column]:
    """Return the two features served by the feature view, conformed to its schema."""
    return {
        "orders_30d": col("num_orders_30d").cast("double"),
        "avg_order_value": coalesce_means("avg_amount_60d", default=median_60d),
    }


def log_amount(amount: Column) -> Column:
    """Return ``ln(1 + amount)``, or null if ``amount <= -1``."""
    return log1p(amount)
