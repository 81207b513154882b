"""Calibration curves that map raw scores to probabilities, fitted for all groups at once.

The ``fit_*`` functions take ``score`` and ``label`` columns and return a DataFrame of curves. The
``apply_*`` functions add a ``calibrated`` column, which is null for groups without a curve.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    log2,
    signum,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from lapsewise.errors import TrainingError
from lapsewise.functions.numbers import logistic
from lapsewise.operators.joins import join_group_stats
from lapsewise.operators.metrics import filter_evaluable_rows
from lapsewise.operators.ordering import BLOCK_COL, Blocks, with_count_below
from lapsewise.sources.scratch import materialize, pin

# An isotonic curve needs this many positives; with fewer, a sigmoid is the safer choice.
ISOTONIC_MIN_POSITIVES = 200

BINS_PER_OCTAVE = 128
MAX_HISTOGRAM_ITERATIONS = 100
MAX_NEWTON_STEPS = 100
NEWTON_TOLERANCE = 1e-6
MAX_INITIAL_STEP = 4
MAX_BROADCAST_KNOTS = 1_000_000

_NEWTON_STATE_COLUMNS = (
    "high_target low_target centre inverse_spread a b loss step_a step_b".split()
)


def fit_sigmoid(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit the ``slope`` and ``intercept`` of a logistic curve per group (Platt, 1999).

    Minimises cross-entropy against the smoothed targets (P + 1) / (P + 2) and 1 / (N + 2), which
    keeps the coefficients finite even for separable scores. The fit is warm-started on a score
    histogram and refined by Newton steps over the full data; one step is usually enough. Groups
    that need more are materialized first, so ``scores`` is scanned at most three times. Raises
    ``TrainingError`` if the fit does not converge.
    """
    rows = filter_evaluable_rows(scores).select(
        *by, col("score").cast("double"), "label"
    )
    state = pin(_warm_start(rows, by))
    is_unconverged = greatest(F.abs("step_a"), F.abs("step_b")) > NEWTON_TOLERANCE
    for iteration in range(MAX_NEWTON_STEPS):
        if state.where(is_unconverged).isEmpty():
            break
        unconverged_df = join_group_stats(rows, state, by).where(is_unconverged)
        if iteration == 1:
            rows = materialize(unconverged_df.select(*rows.columns))
            unconverged_df = join_group_stats(rows, state, by)
        updated_state = _next_newton_step(unconverged_df, state.columns)
        state = pin(state.where(~is_unconverged).unionByName(updated_state))
    else:
        raise TrainingError(
            f"a sigmoid fit had not settled after {MAX_NEWTON_STEPS} steps"
        )
    slope = expr("(a + step_a) * inverse_spread")
    intercept = expr("b + step_b") - slope * col("centre")
    return state.select(*by, slope.alias("slope"), intercept.alias("intercept"))


def apply_sigmoid(
    scores: DataFrame, curves: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    calibrated = logistic(col("slope") * col("score") + col("intercept"))
    rows = join_group_stats(scores, curves.select(*by, "slope", "intercept"), by)
    return rows.withColumn("calibrated", calibrated).drop("slope", "intercept")


def fit_isotonic(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit an isotonic regression per group, returned as ``knots`` and ``levels`` arrays.

    The pool adjacent violators algorithm (PAVA) can merge in any order, so it runs on each score
    range block independently, then once per group on the few remaining segments. Segment levels
    are strictly increasing fractions, so a block of m rows yields at most about m ** (2/3)
    segments.
    """
    rows = filter_evaluable_rows(scores).select(
        *by, col("score").cast("double"), "label"
    )
    score_counts = rows.groupBy(*by, "score").agg(
        count("*").alias("rows"), count_if(col("label") == 1).alias("positives")
    )
    score_counts = Blocks.choose(rows, by, ["score"]).assign(score_counts)
    segments = score_counts.withColumnRenamed("score", "low").withColumn(
        "high", col("low")
    )
    segments = _pool_adjacent_violators(
        _pool_adjacent_violators(segments, [*by, BLOCK_COL]), by
    )

    endpoints = segments.select(
        *by,
        explode(array_distinct(array("low", "high"))).alias("knot"),
        (col("positives") / col("rows")).alias("level"),
    )
    curves = endpoints.groupBy(*by).agg(
        sort_array(collect_list(struct("knot", "level"))).alias("ends")
    )
    return curves.select(
        *by, col("ends.knot").alias("knots"), col("ends.level").alias("levels")
    )


def apply_isotonic(
    scores: DataFrame, curves: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Interpolate linearly between knots and clamp outside them. ``curves`` is scanned twice."""
    max_knots = curves.agg(F.max(size("knots"))).first()[0] or 1
    curves = curves.select(*by, "knots", "levels")
    rows = join_group_stats(scores, curves, by, MAX_BROADCAST_KNOTS // max_knots)
    score = col("score")
    knot_index = col("calibrated")
    rows = with_count_below(rows, "calibrated", col("knots"), score, max_knots)

    left = greatest(knot_index - 1, lit(0))
    right = least(knot_index, size("knots") - 1)
    x0 = get("knots", left)
    x1 = get("knots", right)
    y0 = get("levels", left)
    y1 = get("levels", right)
    interpolated = least(y0 + (y1 - y0) * try_divide(score - x0, x1 - x0), y1)
    return rows.withColumn("calibrated", when(score.isNotNull(), interpolated)).drop(
        "knots", "levels"
    )


def _score_histogram(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count and summary statistics of the scores per group, label and bin.

    Bins have equal width on a log scale, so no scan is needed to find their edges, and the range
    of a double bounds their number.
    """
    bin_index = floor(log2(F.abs("score")) * BINS_PER_OCTAVE)
    return rows.groupBy(
        *by, "label", signum("score").alias("sign"), bin_index.alias("bin")
    ).agg(
        count("*").alias("n"),
        avg("score").alias("mean"),
        stddev_pop("score").alias("deviation"),
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
    )


def _warm_start(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the initial Newton state: an intercept-only fit and the step to the histogram's fit.

    Each bin is approximated by two points that match its mean and standard deviation. The solver
    runs on standardised scores. ``a`` and ``b`` are the best coefficients so far and ``loss`` is
    their exact loss; the next iteration evaluates ``a + step_a`` and ``b + step_b``.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def fit_histogram(bins: pa.Table) -> pa.Table:
        n, mean, stddev, label, min_score, max_score = (
            bins[name].to_numpy().astype(float)
            for name in ("n", "mean", "deviation", "label", "lowest", "highest")
        )
        positives, negatives = n @ label, n @ (1 - label)
        high_target = (positives + 1) / (positives + 2)
        low_target = 1 / (negatives + 2)
        points = np.append(mean - stddev, mean + stddev)
        weight = np.tile(n / n.sum() / 2, 2)
        target = np.tile(np.where(label, high_target, low_target), 2)
        overall_mean = weight @ points
        overall_stddev = np.sqrt(weight @ (points - overall_mean) ** 2)
        inverse_stddev = (
            1 / overall_stddev
            if overall_stddev and min_score.min() < max_score.max()
            else 0.0
        )
        design = np.stack(
            [(points - overall_mean) * inverse_stddev, np.ones(len(points))]
        )

        def loss(params: np.ndarray) -> float:
            return weight @ (
                np.logaddexp(0, params @ design) - target * (params @ design)
            )

        coef = initial_coef = np.array(
            [0, np.log(weight @ target) - np.log(weight @ (1 - target))]
        )
        for _ in range(MAX_HISTOGRAM_ITERATIONS):
            predicted = np.exp(-np.logaddexp(0, -coef @ design))
            hessian = design * (weight * predicted * (1 - predicted)) @ design.T
            step = np.linalg.pinv(hessian) @ design @ (weight * (target - predicted))
            while loss(coef + step) > loss(coef) * (1 + 1e-12):
                step /= 2
            coef = coef + step
            if np.abs(step).max() < NEWTON_TOLERANCE / 100:
                break
        values = (
            high_target,
            low_target,
            overall_mean,
            inverse_stddev,
            *initial_coef,
            loss(initial_coef),
            *(coef - initial_coef),
        )
        state = {
            name: [float(value)] for name, value in zip(_NEWTON_STATE_COLUMNS, values)
        }
        return pa.table({name: bins[name][:1] for name in by} | state)

    schema = rows.select(
        *by, *(lit(0.0).alias(name) for name in _NEWTON_STATE_COLUMNS)
    ).schema
    return (
        _score_histogram(rows, by)
        .groupBy(*by)
        .applyInArrow(fit_histogram, schema.toNullable())
    )


def _next_newton_step(rows: DataFrame, state_columns: Sequence[str]) -> DataFrame:
    """Accept the pending step and compute the next if the loss decreases; otherwise halve it."""
    x = expr("(score - centre) * inverse_spread")
    logit = expr("a + step_a") * x + expr("b + step_b")
    target = expr("IF(label = 1, high_target, low_target)")
    terms_df = rows.withColumns(
        {
            "x": x,
            "error": logistic(logit) - target,
            "weight": logistic(logit) * logistic(-logit),
            "entropy": greatest(logit, lit(0.0))
            + log1p(exp(-F.abs(logit)))
            - target * logit,
        }
    )
    candidate_state = terms_df.groupBy(*state_columns).agg(
        expr("avg(entropy) AS new_loss"),
        expr("avg(error * x) AS ga"),
        expr("avg(error) AS gb"),
        expr("avg(weight * x * x) AS haa"),
        expr("avg(weight * x) AS hab"),
        expr("avg(weight) AS hbb"),
    )
    determinant = "haa * hbb - hab * hab"
    update_exprs = {
        "a": ("a + step_a", "a"),
        "b": ("b + step_b", "b"),
        "loss": ("new_loss", "loss"),
        "step_a": (
            f"coalesce(try_divide(hab * gb - hbb * ga, {determinant}), 0)",
            "step_a / 2",
        ),
        "step_b": (
            f"coalesce(try_divide(hab * ga - haa * gb, {determinant}), 0)",
            "step_b / 2",
        ),
    }
    # The tolerance stops floating-point summation error near the optimum from rejecting a good step.
    updates = {
        name: expr(f"IF(new_loss <= loss * (1 + 1e-9), {if_accepted}, {if_rejected})")
        for name, (if_accepted, if_rejected) in update_exprs.items()
    }
    return _clip_newton_step(
        candidate_state.withColumns(updates).select(*state_columns)
    )


def _clip_newton_step(state: DataFrame) -> DataFrame:
    """Clip the step norm: a saturated sigmoid gives huge steps that take many scans to backtrack."""
    clip_factor = expr(
        f"greatest(1, hypot(step_a, step_b) / ({MAX_INITIAL_STEP} + abs(a)))"
    )
    return state.withColumns(
        {name: col(name) / clip_factor for name in ("step_a", "step_b")}
    )


def _pool_adjacent_violators(segments: DataFrame, by: Sequence[str]) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def pool_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("low")
        row_counts = group["rows"].to_numpy()
        positives = group["positives"].to_numpy()
        first_indices = np.arange(len(row_counts))
        while True:
            starts = np.flatnonzero(np.diff(positives / row_counts, prepend=-1.0) > 0)
            if len(starts) == len(row_counts):
                break
            first_indices = first_indices[starts]
            row_counts = np.add.reduceat(row_counts, starts)
            positives = np.add.reduceat(positives, starts)
        last_indices = np.append(first_indices[1:], len(group)) - 1
        pooled_columns = {
            "high": group["high"].take(last_indices),
            "rows": row_counts,
            "positives": positives,
        }
        base_columns = {
            name: group[name].take(first_indices) for name in group.column_names
        }
        return pa.table(base_columns | pooled_columns, schema=group.schema)

    return segments.groupBy(*by).applyInArrow(pool_group, segments.schema)
