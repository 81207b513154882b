"""Incrementally updated feature table, anchored at each user's latest event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lapsewise.functions.times import add_days
from lapsewise.operators.anchors import ANCHOR_KEY
from lapsewise.operators.events import (
    EVENT_COLUMNS,
    drop_invalid_timestamps,
    is_purchase,
    purchases,
)
from lapsewise.operators.joins import skew_join
from lapsewise.operators.windows import (
    WINDOW_DAYS,
    join_aggregates,
    summarize_users,
    window_columns,
)
from lapsewise.sources import files
from lapsewise.sources.scratch import make_key_filter, materialize
from lapsewise.sources.versioned import LoadId, VersionedTable

_MEASURES = ("num_orders", "sum_amount", "avg_amount", "std_amount", "active_days")
_ANCHORED_COLUMNS = (*EVENT_COLUMNS, "as_of_ts")


class IncrementalFeatures:
    """Strict window features that always match a full recompute over all events loaded so far.

    A load updates only the users it contains, even with late-arriving events. The directory also
    stores the purchases that may still fall within a window, so earlier loads are never reread.
    Each load's events are scanned twice: once for per-user totals and once for purchases.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.features = VersionedTable(
            spark, files.join(path, "features"), keys=["user_id"]
        )
        self.purchases = VersionedTable(
            spark,
            files.join(path, "recent_purchases"),
            condense=self._without_old_purchases,
            order=["user_id"],
        )

    def load(self, events: DataFrame, load_id: LoadId) -> None:
        """Load normalized events. Idempotent per load ID, even after a partial failure."""
        if self.features.has(load_id):
            return
        events = drop_invalid_timestamps(events)
        load_number = self.features.properties.get("n_loads", 0) + 1
        user_totals = materialize(
            self._running_totals(events).withColumn("load_number", lit(load_number))
        )
        if not self.purchases.has(load_id):
            recent_orders = _filter_orders_in_lookback(
                purchases(events), user_totals, "inner", size="n_arrived"
            )
            self.purchases.append(recent_orders.drop("as_of_ts"), load_id)

        user_totals = user_totals.drop("n_arrived")
        stored_orders = self.purchases.read()
        if self.features.exists:
            stored_orders = make_key_filter(user_totals, ["user_id"])(stored_orders)
        window_aggs = summarize_users(
            _filter_orders_in_lookback(stored_orders, user_totals, "inner")
        )
        updates = join_aggregates(
            user_totals, window_aggs.select(*ANCHOR_KEY, *window_columns(*_MEASURES))
        )
        self.features.upsert(updates, load_id, n_loads=load_number)

    def read(self) -> DataFrame:
        """Return the features with the latest load's ``action``: inserted, updated or kept."""
        in_latest_load = col("load_number") == self.features.properties.get("n_loads")
        action = when(in_latest_load, col("action")).otherwise("kept")
        return self.features.read().withColumn("action", action).drop("load_number")

    def _running_totals(self, events: DataFrame) -> DataFrame:
        """Return the anchor, event count and last order time for each user in ``events``.

        These are merged with the stored totals; ``n_arrived`` counts only the given events.
        """
        batch_totals = events.groupBy("user_id").agg(
            F.max("event_ts").alias("as_of_ts"),
            F.max(when(is_purchase(), col("event_ts"))).alias("last_order_ts"),
            count("*").alias("n_events_total"),
        )
        if not self.features.exists:
            return batch_totals.selectExpr(
                "*", "'inserted' AS action", "n_events_total AS n_arrived"
            )
        batch_totals = materialize(batch_totals)
        return (
            batch_totals.alias("new")
            .join(
                self.features.read(to_join=batch_totals).alias("old"), "user_id", "left"
            )
            .selectExpr(
                "user_id",
                "greatest(new.as_of_ts, old.as_of_ts) AS as_of_ts",
                "greatest(new.last_order_ts, old.last_order_ts) AS last_order_ts",
                "new.n_events_total + coalesce(old.n_events_total, 0) AS n_events_total",
                "IF(old.as_of_ts IS NULL, 'inserted', 'updated') AS action",
                "new.n_events_total AS n_arrived",
            )
        )

    def _without_old_purchases(self, orders: DataFrame) -> DataFrame:
        """Drop purchases older than their user's longest window; safe as anchors only advance."""
        if not self.features.exists:
            return orders
        return _filter_orders_in_lookback(orders, self.features.read(), "left").drop(
            "as_of_ts"
        )


def _filter_orders_in_lookback(
    orders: DataFrame, users: DataFrame, how: str, size: str | None = None
) -> DataFrame:
    """Join purchases to their user's anchor and drop those older than the longest lookback window.

    ``is_purchase`` is always 1, so it is dropped and re-added after the join to avoid shuffling it.
    """
    anchors = users.select(*ANCHOR_KEY, *([size] if size else []))
    joined_df = skew_join(
        orders.drop("is_purchase"), anchors, ["user_id"], how, size=size
    )
    is_expired = col("event_ts") < add_days("as_of_ts", -max(WINDOW_DAYS))
    recent_orders = joined_df.where(~is_expired.eqNullSafe(True))
    return recent_orders.withColumn("is_purchase", lit(1).cast("long")).select(
        *_ANCHORED_COLUMNS
    )
