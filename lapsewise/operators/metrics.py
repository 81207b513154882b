"""Evaluation metrics for any DataFrame with a ``score`` and a 0/1 ``label``, overall or per group.

Rows without a label, or with a null or NaN score, are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnan,
    lit,
    struct,
    try_divide,
    when,
)

from lapsewise.functions.bins import Bins
from lapsewise.functions.features import flag
from lapsewise.operators.buckets import evenly_spaced_quantiles
from lapsewise.operators.joins import join_group_stats
from lapsewise.operators.ordering import (
    running_aggregates,
    count_measure,
    with_count_below,
)
from lapsewise.operators.quantiles import approx_quantiles, grouped_quantiles
from lapsewise.sources.scratch import materialize

DECISION_THRESHOLD = 0.5
CALIBRATION_BINS = 10
SCORE_QUANTILES = {
    "score_min": 0,
    "score_q25": 0.25,
    "score_median": 0.5,
    "score_q75": 0.75,
    "score_max": 1,
}

# This many bins limits the error of the approximate AUC to about 0.001.
AUC_BINS = 510
MAX_BROADCAST_AUC_GROUPS = 2_000


def filter_scored_rows(scores: DataFrame) -> DataFrame:
    return scores.where(col("score").isNotNull() & ~isnan("score"))


def filter_evaluable_rows(scores: DataFrame) -> DataFrame:
    return filter_scored_rows(scores).where(col("label").isin(0, 1))


def predicted(
    score_col: str = "score", threshold: float = DECISION_THRESHOLD
) -> Column:
    return flag(col(score_col) >= threshold)


def is_probability() -> Column:
    return col("score").between(0, 1)


def squared_error(score_col: str = "score") -> Column:
    return (col(score_col) - col("label")) ** 2


def brier() -> Column:
    """Return an aggregate expression for the mean squared error of the scores in [0, 1]."""
    return avg(when(is_probability(), squared_error())).alias("brier")


def confusion_counts(threshold: float = DECISION_THRESHOLD) -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    outcome = col("label") * 2 + predicted(threshold=threshold)
    return [
        count_if(outcome == code).alias(name)
        for code, name in enumerate(("tn", "fp", "fn", "tp"))
    ]


def roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC. Ties count as half; the AUC is null if only one class occurs."""
    return (
        _ranked_scores(scores, by)
        .groupBy(*by)
        .agg(*_class_counts(), _auc().alias("auc"))
    )


def approx_roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate the ROC AUC to within 0.002, using two scans and without shuffling the scores.

    Bin edges are quantiles of the positive-class scores, and each edge gets its own bin. Only pairs
    in the same open interval can be misordered, and each holds about 1/500 of the positives.
    """
    df = filter_evaluable_rows(scores).select(*by, "score", "label")
    score = col("score")
    edges = approx_quantiles(
        when(col("label") == 1, score), evenly_spaced_quantiles(AUC_BINS)
    )
    edges = df.groupBy(*by).agg(edges.alias("edges"))
    df = join_group_stats(df, edges, by, MAX_BROADCAST_AUC_GROUPS)
    df = with_count_below(df, "bin", col("edges"), score, AUC_BINS + 1)
    on_edge = score.eqNullSafe(get("edges", "bin")).alias("on_edge")
    bin_counts = df.groupBy(*by, "bin", on_edge).agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
    cum_negatives = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy("bin", "on_edge")
    )
    ranked = bin_counts.withColumn("negatives_before", cum_negatives - col("negatives"))
    return ranked.groupBy(*by).agg(*_class_counts(), _auc().alias("approx_auc"))


def confusion_matrix(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix counts and the accuracy."""
    counts = (
        filter_evaluable_rows(scores).groupBy(*by).agg(*confusion_counts(threshold))
    )
    return counts.withColumn("accuracy", expr("try_divide(tp + tn, tn + fp + fn + tp)"))


def classification_report(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute precision, recall, F1 and support per observed class, plus macro/weighted averages."""
    class_counts = confusion_matrix(scores, by, threshold).select(
        *by,
        expr(
            "stack(2, '0', tn, tn + fn, tn + fp, '1', tp, tp + fp, tp + fn)"
            " AS (name, hits, predictions, support)"
        ),
    )
    # Each class contributes to its own row and, with the appropriate weight, to both averages.
    contributions = class_counts.where("predictions + support > 0").select(
        "*",
        expr(
            "stack(3, name, 1L, 'macro', 1L, 'weighted', support) AS (class_name, weight)"
        ),
    )
    metrics = {
        "precision": try_divide("hits", "predictions"),
        "recall": try_divide("hits", "support"),
        "f1": expr("2 * hits / (predictions + support)"),
    }
    means = [
        (F.sum(coalesce(metric, lit(0.0)) * col("weight")) / F.sum("weight")).alias(
            name
        )
        for name, metric in metrics.items()
    ]
    return contributions.groupBy(*by, "class_name").agg(
        *means, F.sum("support").alias("support")
    )


def threshold_sweep(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute flagged-row counts and metrics using each distinct score as the ``threshold``.

    Ratios of 0/0 evaluate to 0. ``is_best`` marks each group's highest F1, with ties broken by the
    lowest threshold. The scores are shuffled once, in blocks, to avoid sorting a whole group in a
    single task.
    """
    score = col("score").cast("double")
    threshold = when(score == 0, 0.0).otherwise(score).alias("threshold")
    df = filter_evaluable_rows(scores).select(*by, threshold, "label")
    measures = [
        count_measure("rows", lit(True)),
        count_measure("positives", col("label") == 1),
    ]
    counts = running_aggregates(df, by, ["threshold"], after=measures).selectExpr(
        *by,
        "threshold",
        "rows + rows_after AS n_flagged",
        "positives + positives_after AS tp",
    )
    counts = materialize(counts)
    class_counts = counts.groupBy(*by).agg(
        F.max("tp").alias("positives"), expr("max(n_flagged - tp) AS negatives")
    )
    sweep = join_group_stats(counts, class_counts, by).selectExpr(
        *counts.columns,
        "tp / n_flagged AS precision",
        "coalesce(try_divide(tp, positives), 0) AS recall",
        "coalesce(try_divide(n_flagged - tp, negatives), 0) AS false_positive_rate",
        "2 * tp / (n_flagged + positives) AS f1",
    )
    # Lower thresholds flag more rows, so n_flagged breaks F1 ties towards the lowest threshold.
    ranking_key = struct("f1", "n_flagged")
    best = sweep.groupBy(*by).agg(F.max(ranking_key)["n_flagged"].alias("best"))
    is_best = col("n_flagged") == col("best")
    return join_group_stats(sweep, best, by).withColumn("is_best", is_best).drop("best")


def brier_score(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Brier score. Scores outside [0, 1] are counted and excluded, not clipped."""
    return (
        filter_evaluable_rows(scores)
        .groupBy(*by)
        .agg(
            count_if(is_probability()).alias("n_rows"),
            count_if(~is_probability()).alias("n_out_of_range"),
            brier(),
        )
    )


def calibration_curve(
    scores: DataFrame, by: Sequence[str] = (), n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the observed and predicted churn rate per non-empty, right-closed bin of [0, 1]."""
    bins = Bins(edges=tuple(evenly_spaced_quantiles(n_bins)))
    return (
        filter_evaluable_rows(scores)
        .where(is_probability())
        .groupBy(*by, bins.index(col("score")).cast("long").alias("bin"))
        .agg(
            count("*").alias("n_rows"),
            avg("label").alias("prob_true"),
            avg("score").alias("prob_pred"),
        )
    )


def score_distribution(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum of the scores, including unlabelled rows."""
    quartiles = grouped_quantiles(
        scores.select(*by, "score"), by, "score", SCORE_QUANTILES
    )
    return quartiles.withColumnRenamed("n_values", "n_rows")


def model_quality(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute churn rate, AUC, accuracy and Brier score in one aggregation of the ranked scores."""
    score = col("score")
    positives = col("positives")
    negatives = col("negatives")
    n_rows = positives + negatives
    n_correct = when(score >= threshold, positives).otherwise(negatives)
    squared_errors = when(
        is_probability(), positives * (1 - score) ** 2 + negatives * score**2
    )
    return (
        _ranked_scores(scores, by)
        .groupBy(*by)
        .agg(
            coalesce(F.sum(n_rows), lit(0)).alias("n_rows"),
            (F.sum(positives) / F.sum(n_rows)).alias("churn_rate"),
            _auc().alias("auc"),
            (F.sum(n_correct) / F.sum(n_rows)).alias("accuracy"),
            (F.sum(squared_errors) / F.sum(when(is_probability(), n_rows))).alias(
                "brier"
            ),
        )
    )


def _ranked_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each distinct score, count the rows of each class and the lower-scoring negatives."""
    label = col("label")
    positives = count_measure("positives", label == 1)
    negatives = count_measure("negatives", label == 0)
    df = filter_evaluable_rows(scores).select(*by, "score", "label")
    return running_aggregates(df, by, ["score"], own=[positives], before=[negatives])


def _class_counts() -> list[Column]:
    return [
        coalesce(F.sum("positives"), lit(0)).alias("n_positive"),
        coalesce(F.sum("negatives"), lit(0)).alias("n_negative"),
    ]


def _auc() -> Column:
    u_statistic = F.sum(
        col("positives") * (col("negatives_before") + col("negatives") / 2)
    )
    return try_divide(
        u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
    )
