"""Audit jobs for features, labels and saved models. Inputs are never modified."""

import logging
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr, greatest, lit

from lapsewise.models.churn_model import ChurnModel
from lapsewise.operators import availability
from lapsewise.operators.anchors import ANCHOR_KEY
from lapsewise.operators.columns import join_column_reports, numeric_columns
from lapsewise.operators.drift import feature_drift, serving_skew
from lapsewise.operators.events import (
    drop_invalid_timestamps,
    is_purchase,
    normalize_events,
    repair_timestamps,
    materialize_purchases,
)
from lapsewise.operators.feature_view import USER_STATS, FeatureView
from lapsewise.operators.leakage import label_correlations, rank_correlations
from lapsewise.operators.metrics import SCORE_QUANTILES, roc_auc, score_distribution
from lapsewise.operators.profiling import exact_column_profile
from lapsewise.operators.selection import resolve_feature_list, with_standard_label
from lapsewise.operators.windows import window_columns
from lapsewise.plans.events import read_anchors, read_events
from lapsewise.plans.models import EXAMPLE_TIME_COL, read_feature_list, split_examples
from lapsewise.plans.result import JobResult
from lapsewise.session import run_in_parallel
from lapsewise.sources import files
from lapsewise.sources.observed import observe_write
from lapsewise.sources.parquet import write_table
from lapsewise.sources.reports import create_local_df
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import read_table

logger = logging.getLogger(__name__)

_MODEL_AUDIT_SCHEMA = ", ".join(
    [
        "n_rows long",
        "n_positive long",
        *(f"{name} double" for name in (*SCORE_QUANTILES, "auc")),
    ]
)


def audit_training_set(spark: SparkSession, examples_path: str) -> JobResult:
    """Check each column for constant values, nulls, and equality or correlation with the label.

    In this audit, ``n_distinct`` counts null as a value and ``label_corr`` treats nulls as 0.
    """
    examples = with_standard_label(read_table(spark, examples_path))
    label = col("label")
    counts = examples.agg(
        count("*").alias("n_rows"),
        count_if(label == 0).alias("n_negative"),
        count_if(label == 1).alias("n_positive"),
        count_if(label.isNull()).alias("n_unlabelled"),
    )
    report = {"n_columns": len(examples.columns), **counts.first().asDict()}
    logger.info("%s: %s", examples_path, report)

    correlations = label_correlations(
        examples, numeric_columns(examples, exclude=["label"])
    )
    profile = exact_column_profile(examples)
    audit_df = join_column_reports(
        profile, rank_correlations(correlations), "column_name"
    ).select(
        "column_name",
        expr("n_distinct + IF(n_values < n_rows, 1, 0) AS n_distinct"),
        "is_constant",
        "null_frac",
        "mostly_null",
        coalesce("equals_label", lit(False)).alias("equals_label"),
        col("corr_zero_filled").alias("label_corr"),
        "corr_rank",
    )
    return JobResult(audit_df, report)


def audit_saved_model(
    spark: SparkSession, examples_path: str, model_path: str
) -> JobResult:
    """Return one row with a saved model's score distribution and AUC on the full training set.

    If the model is missing, log a warning and return an empty table with ``model_found=False``.
    """
    examples = with_standard_label(read_table(spark, examples_path))
    if not ChurnModel.is_saved(spark, model_path):
        logger.warning("there is no saved model at %s", model_path)
        return JobResult(
            create_local_df(spark, [], _MODEL_AUDIT_SCHEMA), {"model_found": False}
        )
    scores = materialize(
        ChurnModel.load(spark, model_path).score(examples).select("score", "label")
    )
    distribution_row, auc_row = run_in_parallel(
        spark,
        lambda: score_distribution(scores).first(),
        lambda: roc_auc(scores).first(),
    )
    report = {"model_found": True, **distribution_row.asDict(), **auc_row.asDict()}
    return JobResult(create_local_df(spark, [report], _MODEL_AUDIT_SCHEMA), report)


def feature_drift_report(
    spark: SparkSession,
    examples_path: str,
    feature_list_path: str,
    time_col: str = EXAMPLE_TIME_COL,
) -> JobResult:
    """Measure drift between the training and validation sets for each feature in a saved list.

    Falls back to the default features if the list is missing, unreadable or matches no columns.
    """
    examples, split = split_examples(spark, examples_path, time_col)
    features = resolve_feature_list(
        examples, read_feature_list(spark, feature_list_path)
    )
    split_sizes = examples.agg(
        count_if(split.is_train).alias("n_train"),
        count_if(split.is_valid).alias("n_valid"),
    )
    cutoff = split.cutoff_time and split.cutoff_time.isoformat()
    report = {"cutoff": cutoff, **split_sizes.first().asDict(), "features": features}
    logger.info("%s: %s", examples_path, report)
    return JobResult(feature_drift(examples, features, split), report)


def training_serving_skew(
    spark: SparkSession,
    snapshots_path: str,
    events_path: str,
    view: FeatureView = USER_STATS,
) -> JobResult:
    """Compare published snapshots with values recomputed from the event log, by month."""
    snapshots = read_table(spark, snapshots_path)
    events = read_events(spark, events_path)
    return JobResult(serving_skew(snapshots, events, view))


def feature_view_miss_causes(
    spark: SparkSession,
    anchors_path: str,
    snapshots_path: str,
    events_path: str,
    output_dir: str,
    view: FeatureView = USER_STATS,
) -> JobResult:
    """Classify lookup misses using the event log, write ``missed_anchors`` and count by cause."""
    anchors = read_anchors(spark, anchors_path)
    snapshots = read_table(spark, snapshots_path)
    view.check(snapshots)
    orders = materialize_purchases(read_events(spark, events_path), with_amounts=False)
    misses_df, report = observe_write(
        availability.classify_lookup_misses(anchors, snapshots, orders, view),
        partial(write_table, path=files.join(output_dir, "missed_anchors")),
        **{
            cause: count_if(col("cause") == cause) for cause in availability.MISS_CAUSES
        },
    )
    logger.info("anchors that view %s misses: %s", view.name, report)
    return JobResult(misses_df, report)


def late_arrival_leak_audit(
    spark: SparkSession, anchors_path: str, events_path: str, output_dir: str
) -> JobResult:
    """Count the late-arriving purchases included in features, per month and window.

    Features rebuilt from the full log leak data that was not yet available at the anchor. Affected
    anchors are written to ``leaking_anchors`` and reported with a warning; the job does not fail.
    """
    raw_events = read_table(spark, events_path, ["user_id", "received_ts"])
    events = normalize_events(
        repair_timestamps(raw_events, ["received_ts"]), keep=["received_ts"]
    )
    orders = drop_invalid_timestamps(events).where(is_purchase())
    orders = materialize(orders.select("user_id", "event_ts", "received_ts"))
    late_counts = materialize(
        availability.count_late_orders(orders, read_anchors(spark, anchors_path))
    )

    late_cols = window_columns("num_late")
    is_leaking = greatest(*late_cols) > 0
    _, report = observe_write(
        late_counts.select(*ANCHOR_KEY, *late_cols),
        lambda df: write_table(
            df.where(is_leaking), files.join(output_dir, "leaking_anchors")
        ),
        n_anchors=count("*"),
        n_anchors_leaking=count_if(is_leaking),
    )
    if report["n_anchors_leaking"]:
        logger.warning(
            "windows count purchases that had not arrived at their anchor: %s", report
        )
    return JobResult(availability.late_orders_by_month(late_counts), report)
