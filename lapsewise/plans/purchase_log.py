"""Daily purchase aggregates of an event log, which let a rerun read only the days it needs."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_micros,
)

from lapsewise.functions.times import DAY, epoch_day, utc_date
from lapsewise.operators.changes import sum_row_hashes, format_period_key
from lapsewise.operators.events import (
    LogExtract,
    is_purchase,
    normalize_events,
    purchases,
    materialize_purchases,
)
from lapsewise.plans.events import read_events
from lapsewise.sources.ledger import FILE_ID, FileLedger
from lapsewise.sources.observed import observe_write
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import is_versioned

_DAILY_AGG_COLUMNS = ("event_ts", "n_purchases", "hashes", "time_hashes")


@dataclass(frozen=True)
class PurchaseLog:
    """Daily purchase aggregates, with a reader for the underlying purchases.

    ``days`` has one or more partial aggregates for each UTC day with purchases. Each row holds the
    earliest ``event_ts``, the count ``n_purchases``, and the sums of the row hashes with amounts
    (``hashes``) and without (``time_hashes``). Purchases at exactly midnight are aggregated
    separately. A row's ``edition`` is the version in which its purchases were first ingested; the
    log's ``edition`` is the latest version.

    ``read`` takes a subset of ``days`` and returns a materialized superset of its purchases.
    ``end`` is the latest timestamp of any event in epoch microseconds, or None.
    """

    days: DataFrame
    read: Callable[[DataFrame], DataFrame]
    end: int | None
    edition: int = 0

    @classmethod
    def of(cls, events: DataFrame, with_amounts: bool = True) -> "PurchaseLog":
        """Build the purchase log from a single full scan of the events."""
        extract = LogExtract.take(events, with_amounts)
        daily_aggs = _aggregate_daily_purchases(extract.purchases).withColumn(
            "edition", lit(0)
        )
        return cls(daily_aggs, lambda _: extract.purchases, extract.end)

    @classmethod
    def follow(
        cls, spark: SparkSession, events_path: str, ledger_path: str
    ) -> "PurchaseLog":
        """Build the purchase log incrementally, from a single scan of the files new to the ledger.

        The ledger stores each file's aggregates, so an older file is reread only when ``read``
        requests one of its days.
        """
        if is_versioned(spark, events_path):
            return cls.of(read_events(spark, events_path))
        ledger = FileLedger(spark, events_path, ledger_path)
        new_purchases, metrics = observe_write(
            normalize_events(ledger.unread_rows(), keep=[FILE_ID]),
            lambda df: materialize(df.where(is_purchase() & isnotnull("event_ts"))),
            files=collect_set(FILE_ID),
            **_log_end_aggregates(),
        )
        new_file_ids = set(metrics.pop("files"))
        file_stats = _aggregate_daily_purchases(new_purchases, FILE_ID).groupBy(FILE_ID)
        file_stats = file_stats.agg(
            collect_list(struct(*_DAILY_AGG_COLUMNS)).alias("days")
        )
        ledger.enter(new_file_ids, file_stats, **_find_log_end(ledger, metrics))

        def read_purchases(selected_days: DataFrame) -> DataFrame:
            if old_file_ids := ledger.entered - new_file_ids:
                old_file_ids &= {
                    file_id
                    for (file_id,) in selected_days.select(FILE_ID).distinct().collect()
                }
            if not old_file_ids:
                return purchases(new_purchases)
            return purchases(new_purchases).union(
                materialize_purchases(normalize_events(ledger.rows(old_file_ids)))
            )

        daily_aggs = ledger.table.read().select(FILE_ID, "edition", inline("days"))
        return cls(
            daily_aggs,
            read_purchases,
            ledger.table.properties["end"],
            ledger.table.version,
        )

    def time_digests(self, version: int | None = None) -> dict[str, str]:
        """Return a digest of each day's user IDs and purchase timestamps.

        If ``version`` is given, only rows ingested up to that version are included.
        """
        daily_aggs = (
            self.days if version is None else self.days.where(col("edition") <= version)
        )
        digest = concat_ws(":", F.sum("n_purchases"), F.sum("time_hashes"))
        return dict(
            daily_aggs.groupBy(format_period_key(utc_date("event_ts")))
            .agg(digest)
            .collect()
        )


def _aggregate_daily_purchases(orders: DataFrame, *keys: str) -> DataFrame:
    by_day = orders.groupBy(
        *keys, epoch_day("event_ts"), unix_micros("event_ts") % DAY == 0
    )
    return by_day.agg(
        F.min("event_ts").alias("event_ts"),
        count("*").alias("n_purchases"),
        sum_row_hashes(orders.select("user_id", "event_ts", "order_value")).alias(
            "hashes"
        ),
        sum_row_hashes(orders.select("user_id", "event_ts")).alias("time_hashes"),
    ).select(*keys, *_DAILY_AGG_COLUMNS)


def _log_end_aggregates() -> dict[str, Column]:
    return {
        "end": unix_micros(F.max("event_ts")),
        "end_file": max_by(FILE_ID, "event_ts"),
    }


def _find_log_end(ledger: FileLedger, new_files_end: dict[str, Any]) -> dict[str, Any]:
    """Return the log's latest event timestamp and the file that contains it.

    Older files are rescanned only if the log may have been truncated.
    """

    def sort_key(log_end: dict[str, Any]) -> tuple[bool, int]:
        return log_end["end"] is not None, log_end["end"] or 0

    old_files_end = {name: ledger.table.properties.get(name) for name in new_files_end}
    if (
        sort_key(old_files_end) > sort_key(new_files_end)
        and old_files_end["end_file"] not in ledger.kept
    ):
        retained_events = normalize_events(ledger.rows(ledger.kept), keep=[FILE_ID])
        agg_exprs = (expr.alias(name) for name, expr in _log_end_aggregates().items())
        old_files_end = retained_events.agg(*agg_exprs).first().asDict()
    return max(new_files_end, old_files_end, key=sort_key)
