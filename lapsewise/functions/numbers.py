"""Numeric expressions that treat NaN as missing and are safe under ANSI mode."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    covar_pop,
    exp,
    expr,
    from_json,
    lit,
    pmod,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

# Added to the denominator of every ratio feature and of the class weight.
RATIO_EPSILON = 1e-9


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def number(name: str) -> Column:
    """Cast the named column to double, replacing NaN with null."""
    return expr(f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)")


def complex_literal(value: Any, data_type: str) -> Column:
    """Build an array or struct literal of any size in one call; the optimiser constant-folds it."""
    return from_json(lit(json.dumps(value)), data_type)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / (denominator + 1e-9)``, or null if the denominator is zero."""
    return when(denominator != 0, try_divide(numerator, denominator + RATIO_EPSILON))


def logistic(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def sample_std(value: Column) -> Column:
    """Aggregate: sample standard deviation; exactly 0 if constant, null if under two values."""
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(stddev_samp(value))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation over non-null pairs; null if either column is constant.

    The built-in ``corr`` fails on a constant column under ANSI mode.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
