"""Backfill the feature view's source table with monthly snapshots built from the event log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    unix_micros,
    when,
)

from lapsewise.functions.times import (
    DAY,
    add_days,
    timestamp_literal,
    utc_midnight,
    utc_month,
)
from lapsewise.operators.events import purchases
from lapsewise.operators.feature_view import USER_STATS
from lapsewise.operators.joins import join_group_stats
from lapsewise.operators.quantiles import grouped_quantiles
from lapsewise.plans.events import read_events
from lapsewise.plans.purchase_log import PurchaseLog
from lapsewise.plans.result import JobResult
from lapsewise.sources import files
from lapsewise.sources.monthly import (
    MAX_MONTHS_PER_WRITE,
    EMPTY_INPUT_DIGEST,
    MonthlyTable,
)
from lapsewise.sources.scratch import materialize

# The feature view over the backfilled snapshots.
MONTHLY_USER_STATS = USER_STATS.timed_by("snapshot_ts")

# A user counts as a recent buyer for the duration of the feature view's TTL.
BUYER_LOOKBACK_DAYS = USER_STATS.ttl_days

SNAPSHOT_SCHEMA = (
    "user_id long, snapshot_ts timestamp, orders_30d double, avg_order_value double,"
    " last_order_ts timestamp"
)


class MonthlySnapshots:
    """Snapshots of the event log, with one ``month=YYYY-MM-01`` partition per month covered.

    Each month is recorded with a digest of its input purchases. After an interruption, any run
    resumes from the first incomplete month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        months_per_write: int = MAX_MONTHS_PER_WRITE,
    ):
        self.table = MonthlyTable(spark, path, SNAPSHOT_SCHEMA)
        self._months_per_write = months_per_write

    def backfill(
        self, events: DataFrame, months: Sequence[date] | None = None
    ) -> list[str]:
        """Write missing months, or rebuild only ``months`` if given. Return the months written.

        Other completed months are left unchanged, even if the log no longer covers them.
        """
        purchase_log = PurchaseLog.of(events)
        digests = compute_month_digests(purchase_log)
        if months is None:
            pending_months = digests.keys() - self.table.digests.keys()
        else:
            pending_months = {str(month.replace(day=1)) for month in months}
        return self._write(
            purchase_log,
            {month: digests.get(month, EMPTY_INPUT_DIGEST) for month in pending_months},
        )

    def refresh(self, events: DataFrame) -> list[str]:
        """Rewrite stale months to match a full backfill of this log. Return the months written.

        An inserted, updated or deleted purchase invalidates at most four months. Non-purchase
        events and changes to the log's file layout invalidate none.
        """
        return self._refresh(PurchaseLog.of(events))

    def follow(self, events_path: str) -> list[str]:
        """Run ``refresh`` incrementally against the event log at ``events_path``.

        Reads only the files added since the last call and those containing a purchase that affects
        a month being written.
        """
        manifest_path = files.join(self.table.path, "_log_files")
        return self._refresh(
            PurchaseLog.follow(self.table.spark, events_path, manifest_path)
        )

    def _refresh(self, purchase_log: PurchaseLog) -> list[str]:
        return self._write(
            purchase_log, self.table.outdated(compute_month_digests(purchase_log))
        )

    def _write(self, purchase_log: PurchaseLog, digests: dict[str, str]) -> list[str]:
        def build_batch(months: Sequence[str]) -> DataFrame:
            month_starts = list(map(date.fromisoformat, months))
            log_end = timestamp_literal(purchase_log.end)
            days = _explode_snapshot_months(purchase_log.days, log_end).where(
                col("month").isin(month_starts)
            )
            return build_monthly_snapshots(
                purchase_log.read(days), log_end, month_starts
            )

        return self.table.write(digests, build_batch, self._months_per_write)


def backfill_monthly_snapshots(
    spark: SparkSession,
    events_path: str,
    snapshots_path: str,
    months: Sequence[date] | None = None,
    months_per_write: int = MAX_MONTHS_PER_WRITE,
) -> JobResult:
    """Add the missing months to ``MonthlySnapshots``, or rebuild the given ``months``."""
    snapshots = MonthlySnapshots(spark, snapshots_path, months_per_write)
    months_written = snapshots.backfill(read_events(spark, events_path), months)
    return JobResult(snapshots.table.read(), {"months_written": months_written})


def refresh_monthly_snapshots(
    spark: SparkSession, events_path: str, snapshots_path: str
) -> JobResult:
    """Rewrite the ``MonthlySnapshots`` partitions affected by changes to the event log."""
    snapshots = MonthlySnapshots(spark, snapshots_path)
    months_written = snapshots.follow(events_path)
    return JobResult(snapshots.table.read(), {"months_written": months_written})


def compute_month_digests(purchase_log: PurchaseLog) -> dict[str, str]:
    """Return a digest of the purchases in each month's lookback window, omitting empty months.

    All purchases on a given day affect the same months, except those at exactly midnight. So only
    their pre-aggregated hash sums are exploded by month.
    """
    by_month = _explode_snapshot_months(
        purchase_log.days, timestamp_literal(purchase_log.end)
    ).groupBy(col("month").cast("string"))
    return dict(by_month.agg(F.sum("hashes").cast("string")).collect())


def build_monthly_snapshots(
    events: DataFrame, log_end: Column, months: Sequence[date]
) -> DataFrame:
    """Build a snapshot at each month start for every user with a purchase in the prior 90 days.

    A null 60-day mean is imputed with that month's median, so later events never change a row.
    """
    age = unix_micros(utc_midnight(col("month"))) - unix_micros("event_ts")
    first_ts, last_ts = (
        utc_midnight(lit(month)) for month in (min(months), max(months))
    )
    orders = purchases(events).where(
        col("event_ts").between(add_days(first_ts, -BUYER_LOOKBACK_DAYS), last_ts)
    )
    orders_by_month = _explode_snapshot_months(orders, log_end).where(
        col("month").isin(list(months))
    )
    snapshots = materialize(
        orders_by_month.groupBy("user_id", "month")
        .agg(
            count_if(age > 0).alias("n_earlier"),
            count_if(age.between(1, 30 * DAY)).cast("double").alias("orders_30d"),
            avg(when(age.between(1, 60 * DAY), col("order_value"))).alias("mean_60d"),
            F.max("event_ts").alias("last_order_ts"),
        )
        .where("n_earlier > 0")
    )
    medians = grouped_quantiles(snapshots, ["month"], "mean_60d", {"median": 0.5})
    return join_group_stats(snapshots, medians, ["month"]).select(
        "user_id",
        utc_midnight(col("month")).alias("snapshot_ts"),
        "orders_30d",
        coalesce("mean_60d", "median").alias("avg_order_value"),
        "last_order_ts",
        "month",
    )


def _explode_snapshot_months(orders: DataFrame, log_end: Column) -> DataFrame:
    """Explode each purchase into one row per snapshot month it affects (at most four)."""
    max_snapshot_ts = least(add_days("event_ts", BUYER_LOOKBACK_DAYS), log_end)
    exploded_df = orders.withColumn(
        "ahead", explode(lit(list(range(BUYER_LOOKBACK_DAYS // 28 + 2))))
    )
    monthly_df = exploded_df.withColumn(
        "month", add_months(utc_month("event_ts"), col("ahead"))
    )
    return monthly_df.where(
        utc_midnight(col("month")).between(col("event_ts"), max_snapshot_ts)
    )
