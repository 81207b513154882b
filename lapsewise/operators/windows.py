"""Purchase aggregates over trailing windows, for one anchor per user.

A strict window of W days is ``[anchor - W, anchor)``; an inclusive one is ``(anchor - W, anchor]``.
Use ``timeline`` to compute the same columns for multiple anchors per user.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, unix_micros

from lapsewise.functions.times import DAY, epoch_day
from lapsewise.operators.anchors import ANCHOR_KEY
from lapsewise.operators.events import is_purchase

# Lengths of the trailing windows, in days.
WINDOW_DAYS = (7, 14, 30, 60, 90)

# Prefixes of aggregates that default to 0 instead of null when a user has no matching events.
ZERO_DEFAULT_PREFIXES = (
    "n_events_",
    "num_orders_",
    "sum_amount_",
    "std_amount_",
    "active_days_",
)

_WORD_BITS = 64


def window_columns(*measures: str, windows: Sequence[int] = WINDOW_DAYS) -> list[str]:
    """Return column names such as ``num_orders_7d``, ordered by window and then by measure."""
    return [f"{measure}_{days}d" for days in windows for measure in measures]


def summarize_users(
    anchored_events: DataFrame,
    windows: Sequence[int] = WINDOW_DAYS,
    inclusive: bool = False,
) -> DataFrame:
    """Reduce events joined with their user's anchor to one row per anchor in a single aggregation.

    At or before the anchor: ``n_events_total``, ``first_order_ts`` and ``last_order_ts``. After it:
    ``n_events_later``, ``next_purchase_ts`` and ``largest_later_amount``. Per window, with a suffix
    such as ``_7d``: ``num_orders``, ``sum_amount``, ``avg_amount``, ``std_amount``, ``active_days``,
    ``last_order``. Spark prunes any columns that the caller does not use.
    """
    past_order_filter, future_order_filter = (
        f"FILTER (WHERE is_order AND age {op} 0)" for op in (">=", "<")
    )
    measures = [
        "count_if(age >= 0) AS n_events_total",
        f"min(event_ts) {past_order_filter} AS first_order_ts",
        f"max(event_ts) {past_order_filter} AS last_order_ts",
        "count_if(age < 0) AS n_events_later",
        f"min(event_ts) {future_order_filter} AS next_purchase_ts",
        f"max(order_value) {future_order_filter} AS largest_later_amount",
    ]
    for days in windows:
        # Most events fall outside a window. Unlike a null input, FILTER skips the buffer update.
        window_filter = f"FILTER (WHERE {_in_window(days, inclusive)})"
        sum_amount = f"sum(order_value) {window_filter}"
        measures += [
            f"count(*) {window_filter} AS num_orders_{days}d",
            f"coalesce({sum_amount}, 0) AS sum_amount_{days}d",
            f"try_divide({sum_amount}, count(order_value) {window_filter}) AS avg_amount_{days}d",
            f"coalesce(stddev_samp(order_value) {window_filter}, 0) AS std_amount_{days}d",
            f"{_count_distinct_dates(_in_window(days, inclusive), days)} AS active_days_{days}d",
            f"max(event_ts) {window_filter} AS last_order_{days}d",
        ]
    return (
        _with_event_age(anchored_events).groupBy(*ANCHOR_KEY).agg(*map(expr, measures))
    )


def join_aggregates(anchors: DataFrame, *aggregates: DataFrame) -> DataFrame:
    """Left-join aggregates to their anchors, so that inactive users keep a row.

    Counts, sums and standard deviations default to 0; means and timestamps stay null.
    """
    for agg_df in aggregates:
        zero_fill_cols = [
            name for name in agg_df.columns if name.startswith(ZERO_DEFAULT_PREFIXES)
        ]
        anchors = anchors.join(agg_df, ANCHOR_KEY, "left").fillna(
            0, subset=zero_fill_cols
        )
    return anchors


def unpivot_windows(
    aggregates: DataFrame, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Unpivot the suffixed window columns into one row per anchor and ``window_days``."""
    window_structs = [f"""struct(
            {days}L AS window_days, num_orders_{days}d AS num_orders,
            sum_amount_{days}d AS sum_amount, avg_amount_{days}d AS avg_amount,
            std_amount_{days}d AS std_amount, active_days_{days}d AS active_days,
            last_order_{days}d AS last_order_ts)""" for days in windows]
    return aggregates.select(*ANCHOR_KEY, inline(array(*map(expr, window_structs))))


def compare_window_profiles(
    anchored_events: DataFrame, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Compare strict and inclusive window aggregates across all users, per window length."""
    user_aggs, total_aggs = [], []
    for days in windows:
        for profile in ("strict", "inclusive"):
            in_window = _in_window(days, inclusive=profile == "inclusive")
            user_aggs += [
                f"count_if({in_window}) AS {profile}_orders_{days}",
                f"sum(IF({in_window}, order_value, NULL)) AS {profile}_amount_{days}",
            ]
        total_aggs.append(f"""struct(
                {days}L AS window_days, count(*) AS n_users,
                count_if(strict_orders_{days} <> inclusive_orders_{days}) AS n_users_differing,
                coalesce(sum(strict_orders_{days}), 0) AS strict_orders,
                coalesce(sum(inclusive_orders_{days}), 0) AS inclusive_orders,
                coalesce(sum(strict_amount_{days}), 0) AS strict_amount,
                coalesce(sum(inclusive_amount_{days}), 0) AS inclusive_amount)""")
    user_stats = (
        _with_event_age(anchored_events).groupBy("user_id").agg(*map(expr, user_aggs))
    )
    return user_stats.agg(array(*map(expr, total_aggs)).alias("windows")).select(
        inline("windows")
    )


def _with_event_age(anchored_events: DataFrame) -> DataFrame:
    return anchored_events.withColumns(
        {
            "is_order": is_purchase(),
            "age": unix_micros("as_of_ts") - unix_micros("event_ts"),
            "dates_back": (epoch_day("as_of_ts") - epoch_day("event_ts")).cast("int"),
        }
    )


def _in_window(days: int, inclusive: bool) -> str:
    min_age = 0 if inclusive else 1
    return f"is_order AND age >= {min_age} AND age < {min_age + days * DAY}"


def _count_distinct_dates(in_window: str, days: int) -> str:
    """Build a SQL aggregate that counts a window's distinct dates with a bitmap instead of a set."""
    bit_counts = []
    for start in range(0, days + 1, _WORD_BITS):
        in_word = f"{in_window} AND dates_back >= {start} AND dates_back < {start + _WORD_BITS}"
        bitmap = f"bit_or(shiftleft(1L, dates_back - {start})) FILTER (WHERE {in_word})"
        bit_counts.append(f"coalesce(bit_count({bitmap}), 0)")
    return f"bigint({' + '.join(bit_counts)})"
