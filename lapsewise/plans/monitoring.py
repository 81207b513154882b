"""Jobs that calibrate logged serving scores and evaluate the effect of recalibration."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, unix_micros, when

from lapsewise.operators import calibration
from lapsewise.operators.events import drop_invalid_timestamps
from lapsewise.operators.joins import join_group_stats
from lapsewise.operators.metrics import (
    filter_scored_rows,
    squared_error,
    filter_evaluable_rows,
)
from lapsewise.operators.quantiles import grouped_quantiles
from lapsewise.operators.splits import TRAIN_FRACTION
from lapsewise.plans.result import JobResult
from lapsewise.session import run_in_parallel
from lapsewise.sources import files
from lapsewise.sources.parquet import write_table
from lapsewise.sources.reports import write_report
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import read_table

MODEL_KEY = ["model_name"]

_CALIBRATION_METHODS = {
    "sigmoid": (calibration.fit_sigmoid, calibration.apply_sigmoid),
    "isotonic": (calibration.fit_isotonic, calibration.apply_isotonic),
}


def read_scores(spark: SparkSession, path: str, *required_cols: str) -> DataFrame:
    return read_table(spark, path, [*MODEL_KEY, "score", "label", *required_cols])


def calibrate_scores(
    spark: SparkSession,
    scores_path: str,
    output_dir: str,
    method: Literal["sigmoid", "isotonic"],
) -> JobResult:
    """Save each model's curve to ``<method>_curves`` and calibrate all scores, labelled or not."""
    fit_fn, apply_fn = _CALIBRATION_METHODS[method]
    scores = filter_scored_rows(read_scores(spark, scores_path))
    curves = write_table(
        fit_fn(scores, MODEL_KEY), files.join(output_dir, f"{method}_curves")
    )
    return JobResult(apply_fn(scores, curves, MODEL_KEY))


def recalibration_report(
    spark: SparkSession, scores_path: str, output_dir: str
) -> JobResult:
    """Report each model's Brier score before and after recalibration.

    Calibration curves are fitted on the earlier scores and evaluated on the later ones.
    """
    scores = filter_evaluable_rows(read_scores(spark, scores_path, "scored_ts"))
    scores = drop_invalid_timestamps(scores, "scored_ts")
    scored_micros = unix_micros("scored_ts").alias("at")
    scores = materialize(scores.select(*MODEL_KEY, "score", "label", scored_micros))
    cutoffs = grouped_quantiles(
        scores, MODEL_KEY, "at", {"cutoff": TRAIN_FRACTION}
    ).drop("n_values")
    is_train = col("at") <= col("cutoff")
    has_min_positives = (
        count_if(is_train & (col("label") == 1)) >= calibration.ISOTONIC_MIN_POSITIVES
    )
    model_methods = join_group_stats(scores, cutoffs, MODEL_KEY).groupBy(
        *MODEL_KEY, "cutoff"
    )
    model_methods = model_methods.agg(
        when(has_min_positives, "isotonic").otherwise("sigmoid").alias("method")
    )
    scores = join_group_stats(scores, model_methods, MODEL_KEY)

    def calibrate_with(method: str) -> DataFrame:
        (fit_fn, apply_fn), method_scores = _CALIBRATION_METHODS[method], scores.where(
            col("method") == method
        )
        train_df = materialize(
            method_scores.where(is_train).select(*MODEL_KEY, "score", "label")
        )
        return apply_fn(
            method_scores, materialize(fit_fn(train_df, MODEL_KEY)), MODEL_KEY
        )

    isotonic_df, sigmoid_df = run_in_parallel(
        spark, lambda: calibrate_with("isotonic"), lambda: calibrate_with("sigmoid")
    )
    report = (
        isotonic_df.unionByName(sigmoid_df)
        .groupBy(*MODEL_KEY, "method")
        .agg(
            count_if(is_train).alias("n_fit"),
            count_if(~is_train).alias("n_test"),
            avg(when(~is_train, squared_error("score"))).alias("brier_before"),
            avg(when(~is_train, squared_error("calibrated"))).alias("brier_after"),
        )
    )
    return JobResult(
        write_report(report, files.join(output_dir, "recalibration_report"))
    )
