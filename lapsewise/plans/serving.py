"""Feature view serving: the latest values per entity, and point-in-time values for entity rows."""

import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from hashlib import sha256
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lapsewise.functions.times import add_days, timestamp_literal, utc_month
from lapsewise.operators.anchors import ANCHOR_KEY
from lapsewise.operators.changes import (
    NULL_PERIOD_KEY,
    Digests,
    find_changed_periods,
    compute_period_digests,
    format_period_key,
    diff_rows_by_block,
)
from lapsewise.operators.columns import require_columns
from lapsewise.operators.events import max_timestamp_micros
from lapsewise.operators.feature_view import (
    USER_STATS,
    FeatureView,
    get_latest_snapshots,
    point_in_time_lookup,
)
from lapsewise.operators.joins import skew_join
from lapsewise.plans.backfill import (
    MONTHLY_USER_STATS,
    SNAPSHOT_SCHEMA,
    MonthlySnapshots,
)
from lapsewise.plans.events import read_anchors
from lapsewise.plans.result import JobResult
from lapsewise.session import run_in_parallel
from lapsewise.sources import files
from lapsewise.sources.ledger import read_incremental
from lapsewise.sources.monthly import MonthlyTable
from lapsewise.sources.scratch import make_key_filter, materialize
from lapsewise.sources.tables import read_table
from lapsewise.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

_SERVED_SCHEMA = SNAPSHOT_SCHEMA.replace(
    "snapshot_ts", "as_of_ts timestamp, snapshot_ts"
)


class ServingTable:
    """The latest snapshot per entity, used to load an online store.

    Loads and lookups read only the table pages that contain their entity keys.
    """

    def __init__(self, spark: SparkSession, path: str, view: FeatureView = USER_STATS):
        self.view = view
        self.table = VersionedTable(spark, path, keys=[view.key])

    def materialize(
        self,
        source: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
        **properties: Any,
    ) -> DataFrame:
        """Upsert each entity's latest snapshot in a time range, overwriting only older snapshots.

        Loads are therefore idempotent and can run in any order. Returns the changed rows, which
        are the only ones that need to be pushed to an online store. ``previous_ts`` is the
        timestamp of the replaced snapshot, or null for a new entity.
        """
        view = self.view
        latest = get_latest_snapshots(source, self.view, start, end)
        if not self.table.exists:
            self.table.upsert(latest, **properties)
            return self.read().withColumn("previous_ts", timestamp_literal(None))
        existing = self.table.read(to_join=latest).select(
            view.key, view.precedence.alias("served")
        )
        is_newer = col("served").isNull() | (view.precedence > col("served"))
        changed = latest.join(existing, view.key, "left").where(is_newer)
        previous_ts = col("served")[view.time].alias("previous_ts")
        changed = materialize(changed.select(*latest.columns, previous_ts))
        self.table.upsert(changed.drop("previous_ts"), **properties)
        return changed

    def catch_up(
        self, source: DataFrame, end: datetime, late_days: float = 0
    ) -> DataFrame:
        """Run ``materialize`` from the high watermark of earlier catch-ups through ``end``.

        ``late_days`` adds a lookback window for late-arriving snapshots.
        """
        end = end.replace(tzinfo=end.tzinfo or UTC)
        if watermark := self.table.properties.get("caught_up_to"):
            watermark = datetime.fromisoformat(watermark)
        start = watermark - timedelta(days=late_days) if watermark else None
        new_watermark = max(watermark or end, end)
        return self.materialize(
            source, start, end, caught_up_to=new_watermark.isoformat()
        )

    def restate(
        self, source: DataFrame, since: datetime | None = None, **properties: Any
    ) -> None:
        """Reconcile the table with a source whose snapshots were corrected or deleted.

        Snapshots before ``since`` must be unchanged. Unlike a load, this can revert an entity to
        an older snapshot or delete it. Earlier snapshots are read only for those entities, and
        only changed rows are written.
        """
        view = self.view
        properties = {"source_files": None} | properties
        if not self.table.exists:
            self.table.replace(get_latest_snapshots(source, view), **properties)
            return
        is_recent = col(view.time) >= timestamp_literal(since) if since else lit(True)
        recent = materialize(get_latest_snapshots(source, view, start=since))
        changes = materialize(
            diff_rows_by_block(self.read().where(is_recent), recent, [view.key])
        )
        missing_keys = changes.where("after IS NULL").select(f"before.{view.key}")
        fallbacks = make_key_filter(missing_keys, [view.key])(source.where(~is_recent))
        fallbacks = materialize(
            get_latest_snapshots(fallbacks, view).join(
                missing_keys, view.key, "left_semi"
            )
        )
        upserts = (
            changes.where("after IS NOT NULL").select("after.*").unionByName(fallbacks)
        )
        deleted_keys = missing_keys.join(fallbacks, view.key, "left_anti")
        self.table.upsert(upserts, deletions=deleted_keys, **properties)

    def follow(self, source_path: str) -> str:
        """Sync with a stored source, however late its snapshots arrive, and return the action taken.

        The action is ``loaded`` if files were only appended since the last call: just those files
        and the table pages containing their entities are read. It is ``restated`` (from all files)
        on the first call and after a file was rewritten or deleted, and otherwise ``unchanged``.
        """
        ledger_path = files.join(self.table.path, "_source_files")
        state = self.table.properties
        source = read_incremental(
            self.table.spark, source_path, ledger_path, state.get("source_files")
        )
        if source.added is None:
            self.restate(source.rows, source_files=source.mark)
            return "restated"
        if source.mark == state["source_files"]:
            return "unchanged"
        self.materialize(materialize(source.added), source_files=source.mark)
        return "loaded"

    def read(self) -> DataFrame:
        return self.table.read()

    def read_with_expiry(self, now: datetime | None = None) -> DataFrame:
        """Read the table with an ``expired`` flag for snapshots older than the view's TTL.

        ``now`` defaults to the latest snapshot timestamp. Evaluating expiry at read time means
        that loads do not have to rewrite rows just because they have aged.
        """
        served = self.read()
        reference_time = now or max_timestamp_micros(served, self.view.time)
        return served.withColumn(
            "expired", self._has_expired(col(self.view.time), reference_time)
        )

    def look_up(self, entities: DataFrame, now: datetime | int | None) -> DataFrame:
        """Enrich each entity row with its served ``snapshot_ts`` and the view's fields.

        ``status`` is ``served``, ``expired`` as of ``now``, or ``unknown``. The fields are null in
        the last two cases. Input columns with the same names as the added ones are overwritten.
        """
        view, snapshot = self.view, col("_served")
        require_columns(entities, [view.key], source="the entity table")
        stored = self.table.read(to_join=entities.select(view.key))
        stored = stored.select(view.key, view.precedence.alias("_served"))
        is_within_ttl = ~self._has_expired(snapshot[view.time], now)
        status = (
            when(is_within_ttl, "served")
            .when(~is_within_ttl, "expired")
            .otherwise("unknown")
        )
        fields = {
            name: when(is_within_ttl, snapshot[name]) for name in view.fields.names
        }
        enriched = skew_join(entities, stored, [view.key], "left")
        enriched = enriched.withColumns(
            {"snapshot_ts": snapshot[view.time], **fields, "status": status}
        )
        return enriched.drop("_served")

    def _has_expired(self, snapshot_ts: Column, now: datetime | int | None) -> Column:
        return add_days(snapshot_ts, self.view.ttl_days) < timestamp_literal(now)


def sync_serving_table(
    spark: SparkSession,
    source_path: str,
    serving_path: str,
    view: FeatureView = USER_STATS,
) -> JobResult:
    """Sync a ``ServingTable`` with the view's source and report the ``action`` taken."""
    serving = ServingTable(spark, serving_path, view)
    action = serving.follow(source_path)
    return JobResult(serving.read(), {"action": action})


def serve_features_from_log(
    spark: SparkSession, events_path: str, anchors_path: str, output_dir: str
) -> JobResult:
    """Publish monthly snapshots of the event log as the view's source, and serve them.

    The output directory contains ``snapshots``, the ``serving`` table, and ``served_features``:
    each entity row with its point-in-time values, partitioned by month. A rerun matches a full
    recompute, even after an interrupted run. It writes only the months whose input has changed,
    which are listed in the report, and the changed serving rows.
    """
    entities = read_anchors(spark, anchors_path)
    entities = entities.withColumn("user_id", col("user_id").cast("long")).select(
        *ANCHOR_KEY
    )
    snapshots = MonthlySnapshots(spark, files.join(output_dir, "snapshots"))
    source, view = snapshots.table, MONTHLY_USER_STATS
    months_written, entity_digests = run_in_parallel(
        spark,
        lambda: snapshots.follow(events_path),
        lambda: compute_period_digests(entities, utc_month("as_of_ts")),
    )
    if source.digests:
        view.check(read_table(spark, source.path))

    def look_up_features(months: Sequence[str]) -> DataFrame:
        month = format_period_key(utc_month("as_of_ts"))
        snapshots_in_ttl = source.read(
            {key for name in months for key in _months_within_ttl(name, source.digests)}
        )
        features = point_in_time_lookup(
            entities.where(month.isin(*months)), snapshots_in_ttl, view
        )
        return features.withColumn("month", month)

    def load_serving_table() -> None:
        serving = ServingTable(spark, files.join(output_dir, "serving"), view)
        loaded_digests = serving.table.properties.get("months")
        if loaded_digests is None:
            serving.restate(source.read(), months=source.digests)
        elif changed_months := find_changed_periods(loaded_digests, source.digests):
            since = datetime.fromisoformat(changed_months[0])
            serving.restate(source.read(), since, months=source.digests)

    served = MonthlyTable(
        spark, files.join(output_dir, "served_features"), _SERVED_SCHEMA
    )
    input_digests = {
        month: sha256(
            json.dumps([digest, _months_within_ttl(month, source.digests)]).encode()
        ).hexdigest()
        for month, digest in entity_digests.items()
    }
    months_served, _ = run_in_parallel(
        spark,
        lambda: served.write(served.outdated(input_digests), look_up_features),
        load_serving_table,
    )
    report = {"months_written": months_written, "months_served": months_served}
    logger.info("%s: %s", output_dir, report)
    return JobResult(served.read(), {"source": source.path, **report})


def _months_within_ttl(month: str, snapshot_digests: Digests) -> dict[str, str]:
    """Return the digests, in month order, of the snapshots that can serve entity rows in ``month``."""
    if month == NULL_PERIOD_KEY:
        return {}
    month_start = np.datetime64(month)
    return {
        snapshot_month: digest
        for snapshot_month, digest in sorted(snapshot_digests.items())
        if month_start - MONTHLY_USER_STATS.ttl_days
        <= np.datetime64(snapshot_month)
        <= month_start
    }
