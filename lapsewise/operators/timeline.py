"""Point-in-time history and trailing-window aggregates for any number of anchors per user.

Joining anchors to events would produce a cross product per user. Instead, anchors are unioned into
the user's event timeline and read from running aggregates. The cost scales with anchors plus
events, and a hot user's timeline is split across multiple tasks.

These operators scan their inputs several times. To read the source log only once, pass the output
of ``materialize_history``, or of ``events.materialize_purchases`` if only purchases are needed.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, rand, try_divide, when

from lapsewise.functions.numbers import floor_div
from lapsewise.functions.times import DAY, timestamp_literal
from lapsewise.operators.anchors import ANCHOR_KEY
from lapsewise.operators.events import (
    drop_invalid_timestamps,
    is_purchase,
    max_timestamp_micros,
    purchases,
)
from lapsewise.operators.joins import SKEW_SAMPLE_FRACTION, detect_hot_keys, salted_join
from lapsewise.operators.ordering import (
    Measure,
    greatest,
    least,
    running_aggregates,
    count_measure,
    total,
)
from lapsewise.operators.windows import WINDOW_DAYS
from lapsewise.session import run_in_parallel
from lapsewise.sources.scratch import make_key_filter, materialize

# Partial aggregate of the purchases in an interval: order count, non-null amount count, sum of
# amounts, sum of squared deviations from the mean (M2), distinct date count, latest timestamp.
_PARTIAL_AGG_FIELDS = ("orders", "valued", "amount", "squares", "dates", "latest")

_SAMPLED_COL = "_sampled"


def aggregate_as_of(
    facts: DataFrame,
    anchors: DataFrame,
    *,
    before: Sequence[Measure] = (),
    after: Sequence[Measure] = (),
    key: str = "user_id",
    time: str = "event_ts",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Compute as-of aggregates per distinct anchor with a timestamp, including unmatched keys.

    ``<name>_before`` covers the key's facts at or before ``as_of_ts`` and ``<name>_after`` those
    strictly after it. Measures are also evaluated on anchor rows, where all fact columns are null.
    Passing a ``sample`` of the facts from ``get_history_sample`` avoids two scans.
    """

    def build_timeline(facts: DataFrame, anchors: DataFrame) -> DataFrame:
        facts = drop_invalid_timestamps(facts, time).withColumn("as_of_ts", col(time))
        anchors = drop_invalid_timestamps(anchors.select(key, "as_of_ts"), "as_of_ts")
        return _tagged_union(anchors, facts, "is_anchor")

    anchor_aggs = running_aggregates(
        build_timeline(facts, anchors),
        by=[key],
        order=["as_of_ts", "is_anchor"],
        before=before,
        after=after,
        probes=col("is_anchor"),
        sample=(
            None if sample is None else build_timeline(sample, _sample_anchors(anchors))
        ),
    )
    return anchor_aggs.select(
        key,
        "as_of_ts",
        *(f"{measure.name}_before" for measure in before),
        *(f"{measure.name}_after" for measure in after),
    )


def materialize_history(
    events: DataFrame, anchors: DataFrame, with_amounts: bool = True
) -> DataFrame:
    """Materialize the event history needed by the anchors in a single scan.

    Drops events after the latest anchor. Also drops users without an anchor, if the set of anchored
    users is small enough to collect. Amounts are kept only for purchases. The same scan writes the
    sample returned by ``get_history_sample``.
    """
    filter_anchored_users, max_anchor_micros = run_in_parallel(
        events.sparkSession,
        lambda: make_key_filter(anchors, ["user_id"]),
        lambda: max_timestamp_micros(anchors, "as_of_ts"),
    )
    history = filter_anchored_users(
        events.where(col("event_ts") <= timestamp_literal(max_anchor_micros))
    )
    amount = when(is_purchase() & lit(with_amounts), col("order_value"))
    history = history.withColumns(
        {"order_value": amount, _SAMPLED_COL: rand(0) < SKEW_SAMPLE_FRACTION}
    )
    return materialize(history, split_by=_SAMPLED_COL)


def get_history_sample(events: DataFrame) -> DataFrame | None:
    """Return the 1% random sample written by ``materialize_history``, or None for other inputs.

    The sample is stored in separate files. It only affects partitioning, never the results.
    """
    return events.where(col(_SAMPLED_COL)) if _SAMPLED_COL in events.columns else None


def history_summary(events: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the user's event count and first and last order times as of each distinct anchor."""
    event_ts = col("event_ts")
    order_ts = when(is_purchase(), event_ts)
    measures = [
        count_measure("n", event_ts.isNotNull()),
        least("first", order_ts),
        greatest("last", order_ts),
    ]
    return aggregate_as_of(
        events, anchors, before=measures, sample=get_history_sample(events)
    ).toDF(*ANCHOR_KEY, "n_events_total", "first_order_ts", "last_order_ts")


def trailing_aggregates(
    events: DataFrame,
    anchors: DataFrame,
    windows: Sequence[int] = WINDOW_DAYS,
    inclusive: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Compute the window columns of ``windows.summarize_users`` for each distinct anchor.

    Each window merges three partial aggregates: the rest of its first UTC day, the full days that
    follow, and the start of its last day. These are only added, never subtracted, so a very large
    amount outside a window cannot cause precision loss inside it.
    Passing a ``sample`` of the events from ``get_history_sample`` avoids two scans.
    """
    # Timestamps are whole microseconds, so (t - W, t] equals the strict window ending at t + 1.
    offset = int(inclusive)
    valid_anchors = drop_invalid_timestamps(anchors, "as_of_ts")
    window_ends = valid_anchors.selectExpr(
        "user_id", f"unix_micros(as_of_ts) + {offset} AS at"
    )
    window_ends, orders = _with_day(window_ends), _dated_orders(events)
    sampled_orders = None if sample is None else _dated_orders(sample)
    partial_days, full_days, is_hot_key = run_in_parallel(
        events.sparkSession,
        lambda: _with_day(
            _aggregate_partial_days(orders, window_ends, windows, sampled_orders)
        ),
        lambda: _aggregate_full_days(orders, window_ends, windows),
        lambda: detect_hot_keys(window_ends, ["user_id", "day"]),
    )
    partial_aggs = salted_join(
        partial_days, full_days, ["user_id", "day"], is_hot_key, spread_by="at"
    )
    measures = [
        f"{expr} AS {name}_{days}d"
        for days in windows
        for name, expr in _merge_partial_aggregates(
            f"edge_{days}", f"whole_{days}", "edge_0"
        ).items()
    ]
    return partial_aggs.selectExpr(
        "user_id", f"timestamp_micros(at - {offset}) AS as_of_ts", *measures
    )


def _tagged_union(tagged_df: DataFrame, other_df: DataFrame, tag_col: str) -> DataFrame:
    return tagged_df.withColumn(tag_col, lit(True)).unionByName(
        other_df.withColumn(tag_col, lit(False)), allowMissingColumns=True
    )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", floor_div(col("at"), DAY))


def _dated_orders(events: DataFrame) -> DataFrame:
    orders = purchases(events).selectExpr(
        "user_id", "unix_micros(event_ts) AS at", "order_value"
    )
    return _with_day(orders)


def _sample_anchors(anchors: DataFrame) -> DataFrame:
    """Sample anchors at the same rate as the events in ``get_history_sample``."""
    return anchors.sample(SKEW_SAMPLE_FRACTION, seed=0)


def _purchase_measures() -> list[Measure]:
    def merge_m2(frame: WindowSpec) -> Column:
        # Each row contributes its own M2 plus a term for its deviation from the running mean.
        count = col("valued")
        running_count = F.sum("valued").over(frame)
        delta = try_divide("amount", count) - try_divide(
            F.sum("amount").over(frame), running_count
        )
        correction = coalesce(
            try_divide(delta * delta * count * running_count, count + running_count),
            lit(0.0),
        )
        return F.sum(col("squares") + correction).over(frame)

    m2_agg = F.expr("sum(squares) + var_pop(amount) * count(amount)")
    return [
        total("orders", F.expr("int(is_order)")),
        total("valued", F.expr("int(order_value IS NOT NULL)")),
        total("amount", col("order_value")),
        Measure("squares", lit(0.0), m2_agg, merge_m2),
        greatest("latest", F.expr("IF(is_order, at, NULL)")),
    ]


def _union_orders_and_boundaries(
    orders: DataFrame, window_ends: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Union orders with window start and end boundaries, adding ``step`` as the intraday sort key.

    Each day's orders appear twice, in ascending and descending time order, so both kinds of partial
    day are prefix aggregates up to a boundary. Boundaries sort before orders with an equal ``step``.
    """
    orders = orders.withColumn("backward", F.expr("explode(array(false, true))"))
    orders = orders.withColumn("step", F.expr("IF(backward, -at, at)"))
    boundaries = window_ends.withColumn(
        "reach", explode(lit([0, *windows]))
    ).selectExpr(
        "user_id",
        "reach",
        "day - reach AS day",
        "reach > 0 AS backward",
        f"IF(reach > 0, 1 - (at - reach * {DAY}), at) AS step",
    )
    return _tagged_union(orders, boundaries, "is_order")


def _aggregate_partial_days(
    orders: DataFrame,
    window_ends: DataFrame,
    windows: Sequence[int],
    sample: DataFrame | None,
) -> DataFrame:
    """Aggregate the partial last day (``edge_0``) and first days (``edge_<days>``) per window end."""
    measures = _purchase_measures()
    boundary_aggs = running_aggregates(
        _union_orders_and_boundaries(orders, window_ends, windows),
        by=["user_id", "day", "backward"],
        order=["step", "is_order", "reach"],
        before=measures,
        probes=~col("is_order"),
        sample=(
            None
            if sample is None
            else _union_orders_and_boundaries(
                sample, _sample_anchors(window_ends), windows
            )
        ),
    )
    partial_aggs = boundary_aggs.where("reach = 0 OR orders_before > 0").selectExpr(
        "user_id",
        "reach",
        f"IF(backward, 1 - step + reach * {DAY}, step) AS at",
        "least(orders_before, 1) AS dates",
        *(f"{measure.name}_before AS {measure.name}" for measure in measures),
    )
    pivot_exprs = [
        F.expr(f"max(IF(reach = {days}, {field}, NULL)) AS edge_{days}_{field}")
        for days in (0, *windows)
        for field in _PARTIAL_AGG_FIELDS
    ]
    return partial_aggs.groupBy("user_id", "at").agg(*pivot_exprs)


def _aggregate_full_days(
    orders: DataFrame, window_ends: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Aggregate the full days in each window (``whole_<days>``) per user and window end day.

    After daily pre-aggregation a user has at most one row per calendar day, so the number of rows
    in each lookback is bounded by the longest window's length in days.
    """
    measures = _purchase_measures()
    timeline = _tagged_union(orders, window_ends, "is_order")
    timeline = timeline.withColumns(
        {measure.name: measure.value for measure in measures}
    )
    daily_aggs = timeline.groupBy("user_id", "day").agg(
        F.expr("bool_or(NOT is_order) AS has_end"),
        *(measure.collapse.alias(measure.name) for measure in measures),
    )

    by_day = Window.partitionBy("user_id").orderBy("day")
    daily_struct = (
        f"struct(day AS order_day, {', '.join(measure.name for measure in measures)})"
    )
    earlier_days = F.expr(f"collect_list(IF(orders > 0, {daily_struct}, NULL))")
    # The latest daily mean falls inside every window that contains an amount. Centering the other
    # means on it, rather than on zero, avoids catastrophic cancellation in the sum of squares.
    reference_mean = F.expr("last(try_divide(amount, valued), true)")
    lookback_df = (
        daily_aggs.withColumns(
            {
                "origin": reference_mean.over(
                    by_day.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "earlier_days": earlier_days.over(
                    by_day.rangeBetween(-max(windows), -1)
                ),
            }
        )
        .where("has_end")
        .selectExpr("user_id", "day", "origin", "inline(earlier_days)")
        .selectExpr(
            "*", "day - order_day AS age", "try_divide(amount, valued) - origin AS gap"
        )
    )

    def build_window_aggs(days: int) -> list[Column]:
        def sum_in_window(term: str) -> str:
            return f"sum(IF(age < {days}, {term}, NULL))"

        mean_correction = f"try_divide(pow({sum_in_window('gap * valued')}, 2), {sum_in_window('valued')})"
        fields = {
            "orders": sum_in_window("orders"),
            "valued": sum_in_window("valued"),
            "amount": sum_in_window("amount"),
            "squares": f"{sum_in_window('squares + gap * gap * valued')} - {mean_correction}",
            "dates": sum_in_window("1"),
            "latest": f"max(IF(age < {days}, latest, NULL))",
        }
        return [
            F.expr(f"{expr} AS whole_{days}_{name}") for name, expr in fields.items()
        ]

    return lookback_df.groupBy("user_id", "day").agg(
        *(c for days in windows for c in build_window_aggs(days))
    )


def _merge_partial_aggregates(*prefixes: str) -> dict[str, str]:
    """Build SQL to merge a window's partial aggregates, using Chan et al. (1979) for variance."""

    def sum_partials(field: str) -> str:
        return (
            "("
            + " + ".join(f"coalesce({prefix}_{field}, 0)" for prefix in prefixes)
            + ")"
        )

    def build_cross_term(left: str, right: str) -> str:
        delta = f"try_divide({left}_amount, {left}_valued) - try_divide({right}_amount, {right}_valued)"
        return f"coalesce(pow({delta}, 2) * {left}_valued * {right}_valued, 0)"

    amount_count = sum_partials("valued")
    latest_cols = ", ".join(f"{prefix}_latest" for prefix in prefixes)
    cross_terms = " + ".join(
        build_cross_term(*pair) for pair in combinations(prefixes, 2)
    )
    m2 = f"greatest({sum_partials('squares')} + ({cross_terms}) / {amount_count}, 0)"
    return {
        "num_orders": sum_partials("orders"),
        "sum_amount": sum_partials("amount"),
        "avg_amount": f"try_divide({sum_partials('amount')}, {amount_count})",
        "std_amount": f"IF({amount_count} > 1, sqrt({m2} / ({amount_count} - 1)), 0)",
        "active_days": sum_partials("dates"),
        "last_order": f"timestamp_micros(greatest({latest_cols}))",
    }
