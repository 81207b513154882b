"""Point-in-time availability checks for unpublished snapshots and late-arriving purchases.

Both checks merge the anchors into each user's event timeline, avoiding an anchor-to-event join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    unix_micros,
)

from lapsewise.functions.times import DAY, days_between, utc_month
from lapsewise.operators.anchors import ANCHOR_KEY
from lapsewise.operators.events import drop_invalid_timestamps
from lapsewise.operators.feature_view import (
    USER_STATS,
    FeatureView,
    find_missed_anchors,
)
from lapsewise.operators.joins import skew_join
from lapsewise.operators.ordering import running_aggregates, count_measure, total
from lapsewise.operators.timeline import aggregate_as_of
from lapsewise.operators.windows import WINDOW_DAYS
from lapsewise.sources.scratch import materialize

MISS_CAUSES = ("ttl_too_short", "not_refreshed", "no_purchases", "never_published")


def classify_lookup_misses(
    anchors: DataFrame,
    source: DataFrame,
    orders: DataFrame,
    view: FeatureView = USER_STATS,
) -> DataFrame:
    """Classify the cause for each distinct anchor that has no unexpired snapshot in the view.

    ``n_unpublished_orders`` counts the purchases in ``orders`` from the user's last snapshot (or
    the start of the log) through the anchor. If it is zero, either the expired snapshot was still
    accurate (``ttl_too_short``) or there was nothing to publish (``no_purchases``). Otherwise, the
    snapshot was ``not_refreshed`` or ``never_published``.
    """
    missed_anchors = materialize(find_missed_anchors(anchors, source, view))
    cutoffs = missed_anchors.select(
        "user_id", explode(array("snapshot_ts", "as_of_ts")).alias("as_of_ts")
    )
    order_counts = aggregate_as_of(
        orders, cutoffs, before=[count_measure("orders", isnotnull("event_ts"))]
    )
    order_counts = materialize(order_counts)
    snapshot_counts = order_counts.toDF("user_id", "snapshot_ts", "published")
    joined_df = skew_join(
        missed_anchors, snapshot_counts, ["user_id", "snapshot_ts"], "left"
    )

    n_unpublished = expr("orders_before - coalesce(published, 0)")
    cause_index = 2 * isnull("snapshot_ts").cast("int") + (n_unpublished > 0).cast(
        "int"
    )
    return joined_df.join(order_counts, ANCHOR_KEY).select(
        *ANCHOR_KEY,
        "snapshot_ts",
        days_between("snapshot_ts", "as_of_ts").alias("ttl_needed_days"),
        n_unpublished.alias("n_unpublished_orders"),
        get(lit(list(MISS_CAUSES)), cause_index).alias("cause"),
    )


def count_late_orders(
    orders: DataFrame, anchors: DataFrame, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Count all (``num_orders_<W>d``) and late (``num_late_<W>d``) orders per distinct anchor.

    Windows exclude the anchor. An order is late if its ``received_ts`` is after the anchor, and
    never if that is null. Counts use a sweep line: an order adds 1 to a running sum one microsecond
    after its event time, and subtracts 1 when it arrives or leaves the window, whichever is first.
    """
    order_events = orders.select(
        "user_id",
        (unix_micros("event_ts") + 1).alias("opens"),
        unix_micros("received_ts").alias("arrives"),
    )
    late_start, sweep_ts = col("opens"), col("at")

    def late_end(days: int) -> Column:
        return least(late_start + days * DAY, greatest(late_start, "arrives"))

    endpoints = array_distinct(array(late_start, *map(late_end, windows)))
    order_events = order_events.withColumn("at", explode(endpoints))
    window_bounds = drop_invalid_timestamps(anchors.select(*ANCHOR_KEY), "as_of_ts")
    window_bounds = window_bounds.withColumn("reach", explode(lit([0, *windows])))
    window_bounds = window_bounds.selectExpr(
        "user_id", "reach", f"unix_micros(as_of_ts) - reach * {DAY} AS at"
    )

    increment = (sweep_ts == late_start).cast("int")
    late_measures = [
        total(f"late_{days}", increment - (sweep_ts == late_end(days)).cast("int"))
        for days in windows
    ]
    # Order events have a null `reach`, so they sort before window bounds at the same microsecond.
    running_totals = running_aggregates(
        order_events.unionByName(window_bounds, allowMissingColumns=True),
        by=["user_id"],
        order=["at", "reach"],
        before=[total("placed", increment), *late_measures],
        probes=isnotnull("reach"),
    )

    def running_total_sql(name: str, offset_days: int = 0) -> str:
        return f"sum(IF(reach = {offset_days}, {name}_before, 0))"

    anchor = expr(f"timestamp_micros(at + reach * {DAY}) AS as_of_ts")
    return running_totals.groupBy("user_id", anchor).agg(
        *(
            expr(
                f"{running_total_sql('placed')} - {running_total_sql('placed', days)} AS num_orders_{days}d"
            )
            for days in windows
        ),
        *(
            expr(f"{running_total_sql(f'late_{days}')} AS num_late_{days}d")
            for days in windows
        ),
    )


def late_orders_by_month(
    anchor_counts: DataFrame, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Aggregate the output of ``count_late_orders`` by anchor month (UTC) and window."""
    window_stats = [
        struct(
            lit(days).cast("long").alias("window_days"),
            count("*").alias("n_anchors"),
            count_if(col(f"num_late_{days}d") > 0).alias("n_anchors_leaking"),
            F.sum(f"num_orders_{days}d").alias("n_orders"),
            F.sum(f"num_late_{days}d").alias("n_late_orders"),
        )
        for days in windows
    ]
    by_month = anchor_counts.groupBy(utc_month("as_of_ts").alias("month"))
    return by_month.agg(array(*window_stats).alias("windows")).select(
        "month", inline("windows")
    )
