"""Label a stream of anchors from a stream of events as soon as each outcome is known."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.times import add_days, timestamp_literal
from lapsewise.operators.anchors import ANCHOR_KEY
from lapsewise.operators.events import drop_invalid_timestamps, purchases
from lapsewise.operators.joins import filter_to_user_time_range
from lapsewise.operators.labels import (
    CHURN_HORIZON_DAYS,
    label_if_observed,
    find_next_purchase,
)
from lapsewise.sources import files
from lapsewise.sources.scratch import materialize
from lapsewise.sources.versioned import LoadId, VersionedTable
from lapsewise.streaming import io
from lapsewise.streaming.io import AVAILABLE_NOW, TriggerConfig


class ChurnLabels:
    """Maintains a churn label for every anchor seen so far. Pending anchors have a null label.

    Each batch recomputes only the anchors it can affect: new anchors, pending anchors whose
    deadline has passed in event time, and anchors with one of the batch's purchases in their
    horizon, however late that purchase arrives.
    """

    def __init__(
        self, spark: SparkSession, path: str, horizon_days: int = CHURN_HORIZON_DAYS
    ):
        self.horizon_days = horizon_days
        self.labels = VersionedTable(spark, files.join(path, "labels"), keys=ANCHOR_KEY)
        self.purchases = VersionedTable(
            spark, files.join(path, "purchases"), order=["user_id"]
        )

    def load(self, batch_df: DataFrame, load_id: LoadId) -> None:
        """Process a batch in which each row is a normalized event or an anchor (``as_of_ts``)."""
        if self.labels.has(load_id):
            return
        orders = purchases(batch_df)
        anchors = drop_invalid_timestamps(batch_df, "as_of_ts").select(*ANCHOR_KEY)
        max_event_time = io.advance_event_time(self.labels, batch_df)
        self.purchases.append(orders, load_id)

        candidate_orders = self.purchases.read()
        if self.labels.exists:
            anchors = materialize(
                anchors.unionByName(self._anchors_to_revisit(orders, max_event_time))
            )
            time_range = col("as_of_ts"), self._deadline
            candidate_orders = materialize(
                filter_to_user_time_range(
                    candidate_orders, "event_ts", anchors, *time_range
                )
            )
        outcomes = find_next_purchase(candidate_orders, anchors)
        label = label_if_observed(max_event_time, self.horizon_days)
        decided_ts = when(label == 0, col("next_purchase_ts")).when(
            label == 1, self._deadline
        )
        updates = outcomes.select(
            *ANCHOR_KEY, decided_ts.alias("decided_ts"), label.alias("label")
        )
        self.labels.upsert(updates, load_id, clock=max_event_time)

    def read(self) -> DataFrame:
        """Return the labelled anchors: 0 as of the next purchase, or 1 as of the deadline."""
        return self.labels.read().where(col("label").isNotNull())

    @property
    def _deadline(self) -> Column:
        return add_days("as_of_ts", self.horizon_days)

    def _anchors_to_revisit(
        self, orders: DataFrame, max_event_time: int | None
    ) -> DataFrame:
        """Return stored anchors that are newly due or have one of ``orders`` in their horizon.

        Both sets are filtered on key columns to avoid shuffling any other stored labels.
        """
        is_newly_due = col("as_of_ts") <= add_days(
            timestamp_literal(max_event_time), -self.horizon_days
        )
        if (previous_max_time := self.labels.properties["clock"]) is not None:
            is_newly_due &= col("as_of_ts") > add_days(
                timestamp_literal(previous_max_time), -self.horizon_days
            )
        newly_due = self.labels.read().where(is_newly_due & col("label").isNull())
        stored_labels = self.labels.read(to_join=orders)
        horizon_start = add_days("event_ts", -self.horizon_days)
        affected_anchors = filter_to_user_time_range(
            stored_labels, "as_of_ts", orders, horizon_start, col("event_ts")
        )
        return newly_due.unionByName(affected_anchors).select(*ANCHOR_KEY)


def maintain_churn_labels(
    spark: SparkSession,
    anchors_dir: str,
    events_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update ``ChurnLabels``. Both inputs share one query and one checkpoint."""
    anchors = io.read_file_stream(spark, anchors_dir, io.ANCHOR_SCHEMA, pace)
    events = io.read_event_stream(spark, events_dir, pace)
    combined_df = events.unionByName(anchors, allowMissingColumns=True)
    return io.for_each_batch(
        combined_df, ChurnLabels(spark, output_dir).load, output_dir, pace
    )
