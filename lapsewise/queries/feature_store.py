"""Queries that repair, merge, backfill, serve and look up feature view snapshots."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from lapsewise.functions.times import utc_date
from lapsewise.operators import profiling
from lapsewise.operators.anchors import ANCHOR_KEY
from lapsewise.operators.changes import in_periods
from lapsewise.operators.columns import dedupe_column_names
from lapsewise.operators.events import max_timestamp_micros, lifetime_rollup
from lapsewise.operators.feature_view import (
    USER_STATS,
    get_latest_snapshots,
    lookup_coverage,
    point_in_time_lookup,
)
from lapsewise.plans import audits, serving
from lapsewise.plans import feature_store as jobs
from lapsewise.plans.backfill import MonthlySnapshots, backfill_monthly_snapshots
from lapsewise.queries import data_folder as data
from lapsewise.sources.parquet import write_table
from lapsewise.sources.scratch import new_scratch_path

# Each consecutive pair is the start and end time of one serving table load.
LOAD_BOUNDS = tuple(datetime(2025, month, 1, tzinfo=UTC) for month in (1, 4, 6))


def repair_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast an export's epoch and naive timestamps and narrow numeric types to the view's schema."""
    export_path = data.path(data_dir, "stat_exports")
    return jobs.repair_feature_export(
        spark, export_path, new_scratch_path(spark, "export")
    ).table


def merge_export_into_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the repaired export into the snapshots, keeping one row per user and timestamp."""
    export_path = data.path(data_dir, "stat_exports")
    snapshots_path = data.path(data_dir, "stat_snapshots")
    merged_path = new_scratch_path(spark, "snapshots")
    return jobs.merge_export_into_snapshots(
        spark, export_path, snapshots_path, merged_path
    ).table


def materialize_feature_view(
    spark: SparkSession, data_dir: str, bounds: Sequence[datetime] = LOAD_BOUNDS
) -> DataFrame:
    """Load each user's latest snapshot into the serving table, one time range at a time."""
    serving_table = serving.ServingTable(spark, new_scratch_path(spark, "serving"))
    snapshots = data.snapshots(spark, data_dir)
    for start, end in pairwise(bounds):
        serving_table.materialize(snapshots, start, end)
    return serving_table.read()


def serving_table_changes(
    spark: SparkSession, data_dir: str, earlier_run: datetime = data.PREVIOUS_RUN_TS
) -> DataFrame:
    """Return the rows to push to an online store after loading snapshots since ``earlier_run``."""
    serving_table = serving.ServingTable(spark, new_scratch_path(spark, "serving"))
    snapshots = data.snapshots(spark, data_dir)
    serving_table.catch_up(snapshots, earlier_run)
    return serving_table.catch_up(snapshots, datetime.max)


def sync_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sync each user's latest snapshot to a serving table, file by file."""
    source_path = data.path(data_dir, "stat_snapshots")
    return serving.sync_serving_table(
        spark, source_path, new_scratch_path(spark, "serving")
    ).table


def online_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each entity row's features in the serving table as of the latest snapshot time."""
    serving_table = serving.ServingTable(spark, new_scratch_path(spark, "serving"))
    serving_table.materialize(data.snapshots(spark, data_dir))
    entities = data.anchors(spark, data_dir).select(*ANCHOR_KEY)
    return serving_table.look_up(
        entities, max_timestamp_micros(serving_table.read(), USER_STATS.time)
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each entity row to the feature values that were valid at its timestamp."""
    entities = data.anchors(spark, data_dir).select(*ANCHOR_KEY)
    return point_in_time_lookup(entities, data.snapshots(spark, data_dir))


def feature_view_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anchors with a valid, expired or missing snapshot, per month."""
    return lookup_coverage(
        data.anchors(spark, data_dir), data.snapshots(spark, data_dir)
    )


def feature_view_miss_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anchor whose lookup misses, and whether a longer TTL or a snapshot would help."""
    table_names = ("entity_anchors", "stat_snapshots", "activity_log")
    input_paths = (data.path(data_dir, name) for name in table_names)
    return audits.feature_view_miss_causes(
        spark, *input_paths, new_scratch_path(spark, "misses")
    ).table


def monthly_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one snapshot per recent buyer and month from the event log."""
    log_path = data.path(data_dir, "activity_log")
    return backfill_monthly_snapshots(
        spark, log_path, new_scratch_path(spark, "snapshots")
    ).table


def monthly_snapshot_refresh(
    spark: SparkSession, data_dir: str, earlier_run: datetime = data.PREVIOUS_RUN_TS
) -> DataFrame:
    """Build monthly snapshots from events received before a cutoff, then refresh from the full log.

    ``action`` indicates whether the refresh ``added``, ``rebuilt`` or ``kept`` a row's month.
    """
    snapshots = MonthlySnapshots(spark, new_scratch_path(spark, "snapshots"))
    initial_months = snapshots.refresh(
        data.read_events_received_before(spark, data_dir, earlier_run)
    )
    refreshed_months = snapshots.refresh(data.events(spark, data_dir))
    month = utc_date("snapshot_ts")
    action = when(~in_periods(month, initial_months), "added").when(
        in_periods(month, refreshed_months), "rebuilt"
    )
    return snapshots.table.read().withColumn("action", action.otherwise("kept"))


def serve_features_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time join each entity row to monthly snapshots built from the event log."""
    log_path = data.path(data_dir, "activity_log")
    anchors_path = data.path(data_dir, "entity_anchors")
    return serving.serve_features_from_log(
        spark, log_path, anchors_path, new_scratch_path(spark, "served")
    ).table


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published snapshots with values recomputed from the log, per month and feature."""
    snapshots_path = data.path(data_dir, "stat_snapshots")
    log_path = data.path(data_dir, "activity_log")
    return audits.training_serving_skew(spark, snapshots_path, log_path).table


def rollup_beside_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's lifetime rollup to their latest snapshot, suffixing the snapshot columns."""
    latest_snapshots = get_latest_snapshots(data.snapshots(spark, data_dir)).drop(
        USER_STATS.time
    )
    joined_df = lifetime_rollup(data.events(spark, data_dir)).join(
        latest_snapshots, "user_id", "left"
    )
    return write_table(
        dedupe_column_names(joined_df), new_scratch_path(spark, "comparison")
    )


def future_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots that leak future data: a last order later than the snapshot timestamp."""
    return profiling.future_leak_check(data.snapshots(spark, data_dir), USER_STATS.time)
