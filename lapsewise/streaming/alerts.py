"""Alerts for customers who make no repeat purchase within the churn horizon."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.numbers import floor_div
from lapsewise.functions.times import add_days, epoch_day, timestamp_literal
from lapsewise.operators.events import purchases
from lapsewise.operators.labels import CHURN_HORIZON_DAYS
from lapsewise.sources import files
from lapsewise.sources.scratch import make_key_filter, materialize
from lapsewise.sources.versioned import LoadId, VersionedTable
from lapsewise.streaming import io
from lapsewise.streaming.io import AVAILABLE_NOW, TriggerConfig

ALERT_KEY = ["user_id", "last_order_ts"]


class LapseAlerts:
    """Maintains one alert for each purchase with no subsequent purchase within the horizon.

    Purchases are bucketed into periods of one horizon each. A lapse cannot fit inside a single
    period, so only the first and last purchase of each period are stored. This limits the state
    to a few rows per year, even for the most active user.
    """

    def __init__(
        self, spark: SparkSession, path: str, horizon_days: int = CHURN_HORIZON_DAYS
    ):
        self.horizon_days = horizon_days
        self.alerts = VersionedTable(spark, files.join(path, "alerts"), keys=ALERT_KEY)
        self.periods = VersionedTable(
            spark, files.join(path, "periods"), condense=_merge_periods
        )

    def load(self, events: DataFrame, load_id: LoadId) -> None:
        """Insert newly due alerts, record returning users, and delete invalidated alerts."""
        if self.alerts.has(load_id):
            return
        orders = purchases(events).select(
            "user_id",
            floor_div(epoch_day("event_ts"), self.horizon_days).alias("period"),
            col("event_ts").alias("first_order_ts"),
            col("event_ts").alias("last_order_ts"),
        )
        max_event_time = io.advance_event_time(self.alerts, events)
        self.periods.append(_merge_periods(orders), load_id)
        periods = self.periods.read()
        if not self.alerts.exists:
            self.alerts.upsert(
                self._lapses(periods, max_event_time), load_id, clock=max_event_time
            )
            return

        previous_max_ts = timestamp_literal(self.alerts.properties["clock"])
        newly_due = periods.where(
            add_days("last_order_ts", self.horizon_days).between(
                previous_max_ts, timestamp_literal(max_event_time)
            )
        )
        users = materialize(
            orders.select("user_id").union(newly_due.select("user_id")).distinct()
        )
        affected_periods = make_key_filter(users, ["user_id"])(periods).join(
            users, "user_id", "left_semi"
        )
        current_alerts = materialize(self._lapses(affected_periods, max_event_time))
        stored_alerts = self.alerts.read(to_join=users).join(
            users, "user_id", "left_semi"
        )
        stale_alerts = stored_alerts.join(current_alerts, self.alerts.keys, "left_anti")
        self.alerts.upsert(
            current_alerts.subtract(stored_alerts),
            load_id,
            deletions=stale_alerts,
            clock=max_event_time,
        )

    def read(self) -> DataFrame:
        """Return ``user_id``, ``last_order_ts``, ``lapsed_ts`` and a nullable ``returned_ts``."""
        return self.alerts.read()

    def _lapses(self, periods: DataFrame, max_event_time: int | None) -> DataFrame:
        next_order_ts = lead("first_order_ts").over(
            Window.partitionBy("user_id").orderBy("period")
        )
        gaps = _merge_periods(periods).select(
            "user_id",
            "last_order_ts",
            add_days("last_order_ts", self.horizon_days).alias("lapsed_ts"),
            next_order_ts.alias("returned_ts"),
        )
        is_due = col("lapsed_ts") <= timestamp_literal(max_event_time)
        return gaps.where(
            is_due & expr("returned_ts IS NULL OR returned_ts > lapsed_ts")
        )


def maintain_lapse_alerts(
    spark: SparkSession,
    events_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a streaming query that incrementally updates ``LapseAlerts``."""
    events = io.read_event_stream(spark, events_dir, pace)
    return io.for_each_batch(
        events, LapseAlerts(spark, output_dir).load, output_dir, pace
    )


def _merge_periods(periods: DataFrame) -> DataFrame:
    return periods.groupBy("user_id", "period").agg(
        F.min("first_order_ts").alias("first_order_ts"),
        F.max("last_order_ts").alias("last_order_ts"),
    )
