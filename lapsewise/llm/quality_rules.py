"""Quality rules with cutoffs calibrated to guarantee a maximum false rejection rate.

A rule rejects a document if the corresponding ratio signal exceeds a cutoff. A tenth of the
labelled documents define a single path of cutoffs, from loose to strict, along which all rules
tighten together. The rest form the holdout set. Each stratum advances along the path as long as an
exact binomial test shows that the combined false rejection rate stays within the risk limit.
Fixed-sequence testing needs no multiple-testing correction; across strata, the Bonferroni
correction applies. Loosening a cutoff never rejects more documents, so each rule is then relaxed
to the cutoff that best separates bad from good documents.

The whole corpus is tested as an additional stratum. Its cutoffs are the fallback for strata with
too few labels for their own test, and the results flag those strata.

Two base rules, on length and repetition, need no labels. They are applied first, and the guarantee
covers the documents that pass them.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from lapsewise.functions.numbers import quoted
from lapsewise.llm.frames import assign_fold, temp_column_name
from lapsewise.llm.shipping import ship_package
from lapsewise.operators.joins import join_group_stats, skew_join
from lapsewise.sources.scratch import materialize

logger = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
RULES = (
    "symbol_share",
    "capital_share",
    "letterless_word_share",
    "top_word_share",
    "dup_line_share",
)
# Cutoffs are multiples of 1 / GRID_STEPS, from 0 to 1.
GRID_STEPS = 200

# One of PATH_FOLDS folds defines the cutoff path. Along the path, each rule's cutoff is
# proportional to the PATH_QUANTILE quantile of its signal among that fold's good documents.
PATH_FOLDS = 10
PATH_QUANTILE = 0.95

_CUTOFFS_SCHEMA = (
    "stratum string, rule string, is_proven boolean, n_holdout long, step int, cutoff double, "
    "n_good long, n_good_rejected long, n_bad long, n_bad_rejected long"
)


@dataclass(frozen=True)
class Guarantee:
    """With probability ``confidence``, the combined false rejection rate is at most
    ``max_false_rejection`` in all strata simultaneously. Labelled data must be a random sample.
    """

    max_false_rejection: float = 0.1
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("the risk and the confidence must lie between 0 and 1")


def fails_base_rules() -> Column:
    """Return whether a document has under 50 words, or over half of them in repeated sequences."""
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def calibrate_rules(
    signals: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: Guarantee = Guarantee(),
    rules: Sequence[str] = RULES,
) -> DataFrame:
    """Return the ``cutoff`` and labelled rejection counts for each ``stratum`` and ``rule``.

    ``signals`` comes from ``with_signals``. ``labels`` has ``doc_id`` and ``quality``, 1 for good.
    Null labels are ignored, a document is good if any of its labels is, and duplicate rows count
    once.

    The null stratum represents the whole corpus. Documents with a null stratum belong only to it,
    as do all documents if ``stratum_col`` is missing. ``is_proven`` is false, and a warning is
    logged, when the ``n_holdout`` good documents are too few for any test. In that case, or when
    no cutoff helps, the cutoff is 1.
    """
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(bool_or(col("quality") == 1).alias("is_good"))
    candidates = signals.where(~fails_base_rules()).select(
        "doc_id",
        _get_stratum_column(signals, stratum_col).alias("stratum"),
        array(*map(_min_passing_step, rules)).alias("steps"),
    )
    labelled = materialize(
        skew_join(materialize(candidates.distinct()), doc_labels, ["doc_id"])
    )

    in_path_fold = assign_fold(PATH_FOLDS) == 0
    pooled = _build_histograms(labelled, in_path_fold.alias("lays_out_path")).toArrow()
    cum_good = _histograms_to_arrays(
        pooled.filter(pooled["lays_out_path"]), len(rules)
    )[0].cumsum(axis=1)
    scales = np.argmax(cum_good >= PATH_QUANTILE * cum_good[:, -1:], axis=1).clip(1)
    good_rejected, bad_rejected = map(
        _count_rejected, _histograms_to_arrays(pooled, len(rules))
    )
    n_tests = labelled.select("stratum").dropna().distinct().count() + 1
    test = _CalibrationTest(
        tuple(rules), scales, bad_rejected - good_rejected, guarantee, n_tests
    )

    # Treat the strictest path position that a document passes as the step of one extra rule.
    positions = (
        expr(f"ceil(steps[{i}] * {GRID_STEPS} / {scale})")
        for i, scale in enumerate(scales)
    )
    path_step = when(
        col("is_good") & ~in_path_fold, array_max(array(*positions)).cast("int")
    )
    strata = array_distinct(array("stratum", lit(None)))
    df = labelled.withColumn("steps", array_compact(array_append("steps", path_step)))
    histograms = _build_histograms(
        df.withColumn("stratum", explode(strata)), col("stratum")
    )

    ship_package()
    cutoffs = histograms.groupBy("stratum").applyInArrow(
        lambda group: test.cutoffs(group), _CUTOFFS_SCHEMA
    )
    cutoffs = materialize(cutoffs)
    unproven = (
        cutoffs.where("NOT is_proven")
        .select("stratum", "n_holdout")
        .distinct()
        .take(10)
    )
    if unproven:
        logger.warning(
            "strata with too few good labels for a guarantee: %s", dict(unproven)
        )
    return cutoffs


def apply_rules(
    signals: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names), ``kept`` (no failures) and ``guarantee``.

    ``guarantee`` is ``stratum`` if the document's stratum has proven cutoffs. Small, null and
    unseen strata fall back to the corpus-wide cutoffs and get ``corpus``. If those are also
    unproven, it is ``none`` and only the base rules apply. A signal equal to its cutoff passes.

    Null or empty text fails the base rules, and long text is not truncated. Duplicate rows get
    identical results, and empty input gives empty output. Other columns are preserved unless their
    names collide with the new ones.
    """
    proven = cutoffs.where("is_proven")
    rules = sorted(row.rule for row in proven.select("rule").distinct().collect())
    corpus_steps = dict(
        proven.where("stratum IS NULL").select("rule", "step").collect()
    )
    join_key = temp_column_name("stratum")
    limits_col = temp_column_name("limits")
    per_stratum = proven.where("stratum IS NOT NULL").groupBy(
        col("stratum").alias(join_key)
    )
    per_stratum = per_stratum.agg(
        map_from_entries(collect_list(struct("rule", "step"))).alias(limits_col)
    )
    df = signals.withColumn(join_key, _get_stratum_column(signals, stratum_col))

    def name_if_failed(rule: str) -> Column:
        stratum_step = try_element_at(limits_col, lit(rule))
        return when(
            _min_passing_step(rule)
            > coalesce(stratum_step, lit(corpus_steps.get(rule, GRID_STEPS))),
            rule,
        )

    failed_rules = array_compact(
        array(*map(name_if_failed, rules)).cast("array<string>")
    )
    fallback = "corpus" if corpus_steps else "none"
    result_cols = {
        "base_failed": fails_base_rules(),
        "failed_rules": failed_rules,
        "kept": ~fails_base_rules() & (size(failed_rules) == 0),
        "guarantee": when(isnull(limits_col), fallback).otherwise("stratum"),
    }
    return (
        join_group_stats(df, per_stratum, [join_key])
        .withColumns(result_cols)
        .drop(join_key, limits_col)
    )


def max_allowed_rejections(n_trials: int, risk: float, alpha: float) -> int:
    """Return the most rejections in ``n_trials`` that prove a rate below ``risk``, or -1 if none.

    This is the largest k with P(Binomial(n, risk) <= k) <= alpha, which puts the Clopper-Pearson
    upper bound at or below the risk. Terms that would underflow a double are skipped.
    """
    mean = n_trials * risk
    min_k = max(0, int(mean - 40 * math.sqrt(mean)))
    cdf = 0.0
    for k in range(min_k, n_trials + 1):
        log_comb = (
            math.lgamma(n_trials + 1)
            - math.lgamma(k + 1)
            - math.lgamma(n_trials - k + 1)
        )
        cdf += math.exp(
            log_comb + k * math.log(risk) + (n_trials - k) * math.log1p(-risk)
        )
        if cdf > alpha:
            return k - 1
    return n_trials - 1


def _min_passing_step(rule: str) -> Column:
    """Return the smallest grid step at which a document passes the rule."""
    return ceil(F.round(col(quoted(rule)) * GRID_STEPS, 9)).cast("int")


def _get_stratum_column(df: DataFrame, name: str) -> Column:
    return (col(quoted(name)) if name in df.columns else lit(None)).cast("string")


def _build_histograms(labelled: DataFrame, group_col: Column) -> DataFrame:
    """Count good and bad documents by ``group_col``, ``rule`` index and ``step``."""
    steps = labelled.select(
        group_col, "is_good", posexplode("steps").alias("rule", "step")
    )
    return steps.groupBy(steps.columns[0], "rule", "step").agg(
        count_if("is_good").alias("n_good"), count_if(~col("is_good")).alias("n_bad")
    )


def _histograms_to_arrays(histograms: pa.Table, n_rules: int) -> np.ndarray:
    """Return the good and bad document counts, each indexed by rule and step."""
    counts = np.zeros((2, n_rules, GRID_STEPS + 1), np.int64)
    indices = histograms["rule"].to_numpy(), histograms["step"].to_numpy()
    for class_counts, count_col in zip(counts, ("n_good", "n_bad")):
        np.add.at(class_counts, indices, histograms[count_col].to_numpy())
    return counts


def _count_rejected(counts: np.ndarray) -> np.ndarray:
    """Count the documents above each cutoff of each rule."""
    return counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)


@dataclass(frozen=True)
class _CalibrationTest:
    """Fixed-sequence test along a path whose steps at position p are ``p * scales // GRID_STEPS``.

    ``pooled_benefit`` is the corpus-wide count of bad minus good documents each cutoff rejects.
    """

    rules: tuple[str, ...]
    scales: np.ndarray
    pooled_benefit: np.ndarray
    guarantee: Guarantee
    n_tests: int

    def cutoffs(self, histograms: pa.Table) -> pa.Table:
        """Compute the ``calibrate_rules`` output rows for one stratum.

        Ties within the stratum are broken by corpus-wide benefit. If several cutoffs are still
        tied, the middle one is chosen to leave a margin on both sides.
        """
        is_path = histograms["rule"].to_numpy() == len(self.rules)
        path = histograms.filter(is_path).sort_by("step")
        holdout_counts = path["n_good"].to_numpy()
        risk = self.guarantee.max_false_rejection
        alpha = 1 - self.guarantee.confidence
        max_rejections = max_allowed_rejections(
            int(holdout_counts.sum()), risk, alpha / self.n_tests
        )
        min_steps = np.full(len(self.rules), GRID_STEPS)
        if max_rejections >= 0:
            position = path["step"].to_numpy()[
                np.argmax(
                    holdout_counts.sum() - holdout_counts.cumsum() <= max_rejections
                )
            ]
            min_steps = np.minimum(position * self.scales // GRID_STEPS, GRID_STEPS)

        good, bad = _histograms_to_arrays(histograms.filter(~is_path), len(self.rules))
        steps = []
        benefit = _count_rejected(bad) - _count_rejected(good)
        for min_step, stratum_benefit, pooled_benefit in zip(
            min_steps, benefit.tolist(), self.pooled_benefit.tolist()
        ):
            scores = list(zip(stratum_benefit, pooled_benefit))
            best_score = max(scores[min_step:])
            best_steps = [
                step
                for step in range(min_step, GRID_STEPS + 1)
                if scores[step] == best_score
            ]
            steps.append(
                best_steps[len(best_steps) // 2] if best_score > (0, 0) else GRID_STEPS
            )
        cutoff_indices = np.arange(len(steps)), steps
        return pa.table(
            {
                "stratum": pa.repeat(histograms["stratum"][0], len(steps)),
                "rule": self.rules,
                "is_proven": [max_rejections >= 0] * len(steps),
                "n_holdout": [int(holdout_counts.sum())] * len(steps),
                "step": pa.array(steps, pa.int32()),
                "cutoff": np.array(steps) / GRID_STEPS,
                "n_good": good.sum(axis=1),
                "n_good_rejected": _count_rejected(good)[cutoff_indices],
                "n_bad": bad.sum(axis=1),
                "n_bad_rejected": _count_rejected(bad)[cutoff_indices],
            }
        )
