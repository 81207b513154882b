"""Jobs that build feature tables and their metadata from the event log."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewise.operators.anchors import LAST, PENULTIMATE
from lapsewise.operators.census import LogCensus
from lapsewise.operators.features import (
    user_features,
    user_features_at,
    user_features_inclusive,
)
from lapsewise.operators.profiling import (
    INCLUSIVE_THRESHOLDS,
    STRICT_THRESHOLDS,
    SparsityThresholds,
    feature_diagnostics,
    future_leak_check,
)
from lapsewise.operators.splits import sample_entities
from lapsewise.operators.windows import WINDOW_DAYS
from lapsewise.plans.events import read_anchors, read_events
from lapsewise.plans.result import JobResult
from lapsewise.session import run_in_parallel
from lapsewise.sources import files
from lapsewise.sources.parquet import write_table

logger = logging.getLogger(__name__)

_DIAGNOSTIC_FLAGS = ("high_zero", "nan_heavy", "low_unique")


def feature_table_name(n: int) -> str:
    """Return the name of the strict feature table anchored at the n-th most recent event."""
    return "user_features_" + {LAST: "last_event", PENULTIMATE: "penultimate"}.get(
        n, f"{n}_from_last"
    )


def build_feature_table(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    n: int = PENULTIMATE,
    limits: SparsityThresholds = STRICT_THRESHOLDS,
    with_sample: bool = False,
    census: LogCensus | None = None,
) -> JobResult:
    """Write the strict feature table as of each user's n-th most recent event, and its metadata.

    Use ``n=1`` for scoring and ``n=2`` for training, which leaves a later event to derive the label
    from. Flagged columns are reported but never dropped. ``with_sample`` also writes
    ``entity_sample``. Pass ``census`` to reuse precomputed event log statistics.
    """
    events = read_events(spark, events_path)
    path = files.join(output_dir, feature_table_name(n))
    census = census or LogCensus.take(events)
    features = user_features(events, n, keep=["n_events_later"], census=census)
    written_df = write_table(features.drop("n_events_later"), path)
    fallback_users = features.where(col("n_events_total") + col("n_events_later") < n)
    summary, n_null_timestamps, n_fallback_users = run_in_parallel(
        spark,
        lambda: feature_table_summary(written_df, limits),
        census.count_untimed,
        fallback_users.count,
    )
    logger.info(
        "%s: leaving out %d row(s) without event_ts", events_path, n_null_timestamps
    )
    logger.info(
        "%d user(s) have fewer than %d events and keep their last one",
        n_fallback_users,
        n,
    )
    report = summary | {
        "nth_from_last": n,
        "n_untimed_events": n_null_timestamps,
        "n_users_fell_back": n_fallback_users,
    }
    files.write_json(spark, report, f"{path}.json")
    if with_sample:
        write_entity_sample(written_df, output_dir)
    return JobResult(written_df, report)


def build_inclusive_feature_table(
    spark: SparkSession, events_path: str, output_dir: str, with_sample: bool = False
) -> JobResult:
    """Write ``user_features_inclusive`` and its metadata, which counts rows leaking future data."""
    path = files.join(output_dir, "user_features_inclusive")
    written_df = write_table(
        user_features_inclusive(read_events(spark, events_path)), path
    )
    summary, leakage = run_in_parallel(
        spark,
        lambda: feature_table_summary(written_df, INCLUSIVE_THRESHOLDS),
        future_leak_check(written_df).first,
    )
    if leakage.n_leaking:
        logger.warning(
            "%d feature row(s) know of an order after their anchor", leakage.n_leaking
        )
    report = summary | {"n_future_orders": leakage.n_leaking}
    files.write_json(spark, report, f"{path}.json")
    if with_sample:
        write_entity_sample(written_df, output_dir)
    return JobResult(written_df, report)


def build_features_at_anchors(
    spark: SparkSession, events_path: str, anchors_path: str, output_dir: str
) -> JobResult:
    """Write ``user_features_at_anchors``: strict features at any number of timestamps per user."""
    features = user_features_at(
        read_events(spark, events_path), read_anchors(spark, anchors_path)
    )
    return JobResult(
        write_table(features, files.join(output_dir, "user_features_at_anchors"))
    )


def write_entity_sample(anchors: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``entity_sample`` with a sample of anchors for testing feature retrieval."""
    return write_table(
        sample_entities(anchors), files.join(output_dir, "entity_sample")
    )


def feature_table_summary(
    features: DataFrame, limits: SparsityThresholds = STRICT_THRESHOLDS
) -> dict[str, Any]:
    """Return a feature table's metadata: counts, flagged columns in schema order, and settings."""
    column_stats, n_users = run_in_parallel(
        features.sparkSession,
        feature_diagnostics(features, limits).collect,
        features.select("user_id").distinct().count,
    )
    column_stats.sort(key=lambda row: row.position)
    flagged = {
        flag: [row.column_name for row in column_stats if row[flag]]
        for flag in _DIAGNOSTIC_FLAGS
    }
    for flag, names in flagged.items():
        if names:
            logger.info("columns flagged %s: %s", flag, ", ".join(names))
    return {
        "n_rows": column_stats[0].n_rows,
        "n_users": n_users,
        "n_numeric": sum(row.is_numeric for row in column_stats),
        **flagged,
        "windows_days": list(WINDOW_DAYS),
        "drop_zero_frac": limits.zero_frac,
        "drop_nan_frac": limits.null_frac,
    }
