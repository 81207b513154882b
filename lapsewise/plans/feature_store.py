"""Jobs that maintain a feature view's source table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewise.functions.times import utc_date
from lapsewise.operators.changes import (
    find_changed_periods,
    diff_rows,
    count_undated_rows,
    in_periods,
    compute_period_digests,
)
from lapsewise.operators.events import stored_timed_rows
from lapsewise.operators.feature_view import (
    USER_STATS,
    FeatureView,
    conform_to_view,
    deduplicate_snapshots,
)
from lapsewise.plans.events import log_null_timestamp_rows
from lapsewise.plans.result import JobResult
from lapsewise.sources import files
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import read_table
from lapsewise.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def repair_feature_export(
    spark: SparkSession,
    export_path: str,
    working_path: str,
    view: FeatureView = USER_STATS,
) -> JobResult:
    """Overwrite a working copy of an export with the same rows cast to the view's schema.

    The copy is recreated whenever the export changes, and stays readable until the repaired table
    is fully written. Rerunning on the same export is a no-op.
    """
    export_df = read_table(spark, export_path, [view.time])
    export_fingerprint = files.fingerprint(spark, export_path)
    working_table = VersionedTable(spark, working_path)
    if working_table.properties.get("export") != export_fingerprint:
        working_table.replace(export_df, export=export_fingerprint, is_repaired=False)
    before_df = working_table.read()
    if not working_table.properties["is_repaired"]:
        working_table.replace(conform_to_view(before_df, view), is_repaired=True)
    after_df = working_table.read()
    report = {
        "types_before": dict(before_df.dtypes),
        "types_after": dict(after_df.dtypes),
    }
    logger.info("repaired %s: %s", working_path, report)
    return JobResult(after_df, report)


def merge_export_into_snapshots(
    spark: SparkSession,
    export_path: str,
    snapshots_path: str,
    merged_path: str,
    view: FeatureView = USER_STATS,
) -> JobResult:
    """Repair an export and upsert it into a copy of the snapshots, keyed by entity and timestamp.

    When the snapshots change, days whose digests differ are diffed against the copy and only the
    changed rows are written; rows from this and earlier exports still take precedence. The
    ``action`` column records whether a row was ``kept`` from the snapshots, or ``updated`` or
    ``inserted`` by an export. Inputs whose files have not changed are not read again.
    """
    export_df = conform_to_view(read_table(spark, export_path), view)
    snapshots = read_table(spark, snapshots_path, [view.time])
    target = VersionedTable(spark, merged_path, keys=[view.key, view.time])

    def with_action(export_rows: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
        existing_keys = snapshot_rows.select(
            *target.keys, lit("updated").alias("action")
        )
        return export_rows.join(existing_keys, target.keys, "left").fillna(
            {"action": "inserted"}
        )

    def deduplicate_and_mark_kept(snapshot_rows: DataFrame) -> DataFrame:
        return deduplicate_snapshots(snapshot_rows, view).withColumn(
            "action", lit("kept")
        )

    snapshots_fingerprint = files.fingerprint(spark, snapshots_path)
    stored_digests = target.properties.get("days")
    if (
        stored_digests is None
        or target.properties["snapshots"] != snapshots_fingerprint
    ):
        view.check(snapshots)
        daily_digests = compute_period_digests(
            snapshots.select(*view.schema.names), utc_date(view.time)
        )
        if not target.exists:
            target.replace(
                deduplicate_and_mark_kept(snapshots),
                snapshots=snapshots_fingerprint,
                days=daily_digests,
            )
        else:
            in_changed_days = lit(True)
            if stored_digests is not None:
                in_changed_days = in_periods(
                    utc_date(view.time),
                    find_changed_periods(stored_digests, daily_digests),
                )
            stored_rows = materialize(target.read().where(in_changed_days))
            new_rows = materialize(
                deduplicate_and_mark_kept(snapshots.where(in_changed_days))
            )
            prior_exports = stored_rows.where("action <> 'kept'").drop("action")
            new_rows = new_rows.join(prior_exports, target.keys, "anti").unionByName(
                with_action(prior_exports, new_rows)
            )
            changes = materialize(diff_rows(stored_rows, new_rows, target.keys))
            target.apply(changes, snapshots=snapshots_fingerprint, days=daily_digests)

    export_fingerprint = files.fingerprint(spark, export_path)
    if target.properties.get("delivery") != export_fingerprint:
        valid_df, n_null_timestamps = stored_timed_rows(export_df, view.time)
        snapshot_rows = target.read(to_join=valid_df).where("action <> 'inserted'")
        new_rows = with_action(deduplicate_snapshots(valid_df, view), snapshot_rows)
        target.upsert(
            new_rows, delivery=export_fingerprint, n_untimed=n_null_timestamps
        )

    report = {
        "n_untimed_export_rows": target.properties["n_untimed"],
        "n_untimed_snapshot_rows": count_undated_rows(target.properties["days"]),
    }
    for path, n_null_timestamps in zip((export_path, snapshots_path), report.values()):
        log_null_timestamp_rows(path, n_null_timestamps, view.time)
    return JobResult(target.read(), report)
