"""Incrementally backfill the labels of served scores from the event log."""

import logging
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, unix_micros, when

from lapsewise.functions.numbers import quoted
from lapsewise.functions.times import timestamp_literal, utc_date
from lapsewise.operators.anchors import ANCHOR_KEY
from lapsewise.operators.changes import (
    Digests,
    change_counts,
    find_changed_periods,
    diff_rows,
    in_periods,
    diff_rows_by_block,
)
from lapsewise.operators.joins import skew_join
from lapsewise.operators.labels import label_if_observed, find_next_purchase
from lapsewise.plans.monitoring import read_scores
from lapsewise.plans.purchase_log import PurchaseLog
from lapsewise.plans.result import JobResult
from lapsewise.session import run_in_parallel
from lapsewise.sources import files
from lapsewise.sources.ledger import IncrementalRead, read_incremental
from lapsewise.sources.scratch import make_key_filter, materialize
from lapsewise.sources.tables import find_first_existing_path
from lapsewise.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

_SCORE_KEY = ["score_id"]
_DERIVED_COLUMNS = ("next_purchase_ts", "is_recorded")
_FILE_MANIFESTS = ("_score_files", "_log_files")


class LabelledScores:
    """A copy of the score log with missing labels backfilled from the event log where possible.

    ``is_recorded`` marks labels that came from the score log; these are never overwritten. The
    other rows get a ``next_purchase_ts``, and a label once the outcome has been observed.

    The table always matches a full recompute. An update diffs the score log against it block by
    block, and compares the purchases with the daily digests saved by the previous update. Only
    scores that may be affected by those changes or by elapsed time are relabelled. The changed
    rows and the new digests are written in a single commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, keys=_SCORE_KEY)

    def update(
        self, scores: DataFrame, events: DataFrame, **properties: Any
    ) -> DataFrame:
        """Sync with the full contents of both logs and return the changes in ``diff_rows`` format.

        If the score log's schema has changed, all of its rows are reported as inserts.
        """
        log = PurchaseLog.of(events, with_amounts=False)
        return self._update(IncrementalRead(scores), log, **properties)

    def follow(
        self, scores_path: str, events_path: str, **properties: Any
    ) -> DataFrame:
        """Like ``update``, but read the logs incrementally from storage.

        While the logs are append-only, this reads the new files and the event files that extend
        to the earliest new score or beyond. If a file was rewritten or deleted, all scores are
        compared (score log), or purchases are reread from the earliest day that lost one (event log).
        """
        spark = self.table.spark
        checkpoint = self.table.properties.get("score_files")
        score_ledger_path, event_ledger_path = (
            files.join(self.table.path, name) for name in _FILE_MANIFESTS
        )
        score_read, log = run_in_parallel(
            spark,
            lambda: read_incremental(spark, scores_path, score_ledger_path, checkpoint),
            lambda: PurchaseLog.follow(spark, events_path, event_ledger_path),
        )
        return self._update(score_read, log, **properties)

    def read(self) -> DataFrame:
        return self.table.read()

    def _update(
        self, score_read: IncrementalRead, log: PurchaseLog, **properties: Any
    ) -> DataFrame:
        scores = score_read.rows.drop(*_DERIVED_COLUMNS)
        properties = {
            "logs": None,
            "score_files": score_read.mark,
            "edition": log.edition,
        } | properties
        stored_digests = self.table.properties.get("purchase_days")
        if (
            stored_digests is None
            or _restore_logged_scores(self.read()).dtypes != scores.dtypes
        ):
            daily_digests, labelled = run_in_parallel(
                scores.sparkSession,
                log.time_digests,
                lambda: _with_outcomes(scores, log.read(log.days), log.end),
            )
            self.table.replace(labelled, purchase_days=daily_digests, **properties)
            return diff_rows(self.read().limit(0), self.read(), _SCORE_KEY)

        daily_digests, score_changes = run_in_parallel(
            scores.sparkSession,
            log.time_digests,
            lambda: materialize(self._edits(score_read)),
        )
        changed_ids = score_changes.selectExpr(
            "coalesce(after, before).score_id AS score_id"
        )
        purchase_delta, revised_days = self._purchase_changes(log, daily_digests)
        affected_ids = self._affected_by(purchase_delta, revised_days, log.end)
        refresh_ids = materialize(changed_ids.union(affected_ids).distinct())
        before = materialize(
            self.table.read(to_join=refresh_ids).join(
                refresh_ids, _SCORE_KEY, "left_semi"
            )
        )
        to_relabel = _restore_logged_scores(before).join(
            changed_ids, _SCORE_KEY, "left_anti"
        )
        to_relabel = (
            score_changes.where("after IS NOT NULL")
            .select("after.*")
            .unionByName(to_relabel)
        )
        to_relabel = materialize(to_relabel)

        orders = _find_candidate_purchases(
            log, purchase_delta, revised_days, before, score_changes
        )
        orders = materialize(make_key_filter(to_relabel, ["user_id"])(orders))
        after = _with_outcomes(to_relabel, orders, log.end)
        changes = materialize(diff_rows(before, after, _SCORE_KEY))
        self.table.apply(changes, purchase_days=daily_digests, **properties)
        return changes

    def _edits(self, score_read: IncrementalRead) -> DataFrame:
        if score_read.added is None:
            return diff_rows_by_block(
                _restore_logged_scores(self.read()), score_read.rows, _SCORE_KEY
            )
        added = materialize(score_read.added)
        stored = self.table.read(to_join=added).join(added, _SCORE_KEY, "left_semi")
        return diff_rows(_restore_logged_scores(stored), added, _SCORE_KEY)

    def _purchase_changes(
        self, log: PurchaseLog, daily_digests: Digests
    ) -> tuple[DataFrame, list[str]]:
        """Return a superset of the newly added purchases, and the days that may have deletions.

        If a day's older files still match its stored digest, its only changes are inserts in new files.
        """
        state = self.table.properties
        stored_digests = state["purchase_days"]
        last_version = state.get("edition", 0)
        changed_days = find_changed_periods(stored_digests, daily_digests)
        old_file_digests = log.time_digests(last_version)
        revised_days = [
            key
            for key in changed_days
            if old_file_digests.get(key) != stored_digests.get(key)
        ]
        event_date = utc_date("event_ts")
        may_have_inserts = (col("edition") > last_version) | in_periods(
            event_date, revised_days
        )
        candidates = log.read(
            log.days.where(in_periods(event_date, changed_days) & may_have_inserts)
        )
        return candidates.where(in_periods(event_date, changed_days)), revised_days

    def _affected_by(
        self, purchase_delta: DataFrame, revised_days: list[str], log_end: int | None
    ) -> DataFrame:
        """Return the IDs of stored scores whose next purchase may have been deleted or superseded
        by an earlier one, or whose label changes with the log's new end time.
        """
        derived = self.read().where("NOT is_recorded")
        may_be_deleted = in_periods(utc_date("next_purchase_ts"), revised_days)
        stale = derived.where(
            may_be_deleted | ~_observed_label(log_end).eqNullSafe(col("label"))
        )

        purchase_ranges = purchase_delta.groupBy("user_id").agg(
            F.min("event_ts").alias("earliest"), F.max("event_ts").alias("latest")
        )
        purchase_ranges = materialize(purchase_ranges)
        intervals = derived.select(
            "score_id", "user_id", "scored_ts", "next_purchase_ts"
        )
        intervals = materialize(
            make_key_filter(purchase_ranges, ["user_id"])(intervals)
        )
        intervals = skew_join(intervals, purchase_ranges, ["user_id"])
        overlaps_range = (
            "scored_ts < latest AND coalesce(next_purchase_ts > earliest, true)"
        )
        return stale.select(*_SCORE_KEY).union(
            intervals.where(overlaps_range).select(*_SCORE_KEY)
        )


def backfill_score_labels(
    spark: SparkSession, scores_path: str, events_path: str, labelled_path: str
) -> JobResult:
    """Update the ``LabelledScores`` table and return its rows that have no recorded label.

    The report counts inserted, updated and deleted rows, and the rows given a new label by this
    run (``n_settled``). A rerun on unchanged files scans neither log.
    """
    events_path = find_first_existing_path(spark, [events_path])
    read_scores(spark, scores_path, "score_id", "user_id", "scored_ts")
    fingerprints = [
        files.fingerprint(spark, path) for path in (scores_path, events_path)
    ]
    labelled = LabelledScores(spark, labelled_path)
    if labelled.table.properties.get("logs") == fingerprints:
        changes = diff_rows(*[labelled.read().limit(0)] * 2, _SCORE_KEY)
    else:
        changes = labelled.follow(scores_path, events_path, logs=fingerprints)
    has_new_label = (
        "NOT (after.is_recorded OR after.label IS NULL OR after.label <=> before.label)"
    )
    counts = changes.agg(
        expr(f"count_if({has_new_label}) AS n_settled"), *change_counts()
    )
    report = counts.first().asDict()
    logger.info("settled %s: %s", labelled_path, report)
    return JobResult(
        labelled.read().where("NOT is_recorded").drop("is_recorded"), report
    )


def _observed_label(log_end: int | None) -> Column:
    return label_if_observed(log_end, anchor="scored_ts")


def _restore_logged_scores(labelled: DataFrame) -> DataFrame:
    """Recover the original score log rows by removing backfilled labels and derived columns."""
    return labelled.withColumn("label", when(col("is_recorded"), col("label"))).drop(
        *_DERIVED_COLUMNS
    )


def _find_candidate_purchases(
    log: PurchaseLog,
    purchase_delta: DataFrame,
    revised_days: list[str],
    stored_scores: DataFrame,
    score_changes: DataFrame,
) -> DataFrame:
    """Return a set of purchases that includes the next purchase of every stored or changed score.

    A stored score either keeps its next purchase or gets one from ``purchase_delta``. The log is
    scanned only for new or updated scores and for those whose next purchase may have been deleted,
    starting from the earliest such score or purchase time.
    """
    may_be_deleted = in_periods(utc_date("next_purchase_ts"), revised_days)
    known_purchases = stored_scores.where(
        isnotnull("next_purchase_ts") & ~may_be_deleted
    ).selectExpr(
        "bigint(user_id) AS user_id",
        "next_purchase_ts AS event_ts",
        "1L AS is_purchase",
    )
    start_times = stored_scores.where(may_be_deleted).selectExpr(
        "next_purchase_ts AS start"
    )
    start_times = start_times.union(
        score_changes.where("after.label IS NULL").select("after.scored_ts")
    )
    scan_start = timestamp_literal(
        start_times.agg(unix_micros(F.min("start"))).first()[0]
    )
    scanned_purchases = log.read(
        log.days.where(utc_date("event_ts") >= utc_date(scan_start))
    )
    return scanned_purchases.union(purchase_delta).unionByName(
        known_purchases, allowMissingColumns=True
    )


def _with_outcomes(
    scores: DataFrame, orders: DataFrame, log_end: int | None
) -> DataFrame:
    unlabelled = scores.where("label IS NULL")
    next_purchases = find_next_purchase(
        orders, unlabelled.select("user_id", "scored_ts").toDF(*ANCHOR_KEY)
    )
    next_purchases = next_purchases.withColumnRenamed("as_of_ts", "scored_ts")
    derived = skew_join(
        unlabelled, next_purchases, ["user_id", "scored_ts"], "left", is_costly=True
    )
    label = _observed_label(log_end).cast(scores.schema["label"].dataType)
    derived = materialize(
        derived.withColumns({"label": label, "is_recorded": lit(False)})
    )
    recorded = scores.where("label IS NOT NULL").withColumn("is_recorded", lit(True))
    labelled = recorded.unionByName(derived, allowMissingColumns=True)
    return labelled.select(*map(quoted, scores.columns), *_DERIVED_COLUMNS)
