"""Data-quality profiles for any DataFrame, with one row per column.

NaN is treated as null. Fractions use the total row count, and nulls are not counted as zeros.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
    TimestampType,
)

from lapsewise.errors import InputError
from lapsewise.functions.numbers import quoted
from lapsewise.operators.columns import (
    join_column_reports,
    column_name_at_position,
    require_columns,
)
from lapsewise.sources.reports import create_local_df

MOSTLY_NULL_FRAC = 0.9

# 2**16 sketch buckets give distinct counts a standard error of 0.4%.
DISTINCT_SKETCH_BITS = 16

_COLUMN_INFO_SCHEMA = "position int, column_name string, is_numeric boolean"


@dataclass(frozen=True)
class SparsityThresholds:
    """Thresholds for flagging columns with too many zeros or nulls, or too few distinct values."""

    zero_frac: float = 0.95
    null_frac: float = 0.6
    min_unique: int = 2

    def flags(self, n_distinct: Column) -> dict[str, Column]:
        conditions = {
            "high_zero": col("zero_frac") > self.zero_frac,
            "nan_heavy": col("null_frac") > self.null_frac,
            "low_unique": col("is_numeric") & (n_distinct < self.min_unique),
        }
        return {
            name: coalesce(condition, lit(False))
            for name, condition in conditions.items()
        }


STRICT_THRESHOLDS = SparsityThresholds()
INCLUSIVE_THRESHOLDS = SparsityThresholds(zero_frac=0.9, null_frac=0.5, min_unique=0)


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute counts and fractions per column, reading each once and shuffling only aggregates.

    Returns ``position``, ``column_name``, ``is_numeric``, ``n_rows``, ``n_values``, ``null_frac``,
    ``zero_frac`` (numeric columns only), ``varies`` (two or more distinct non-null values),
    ``is_constant`` (one distinct value, counting null as a value) and ``mostly_null``.
    """
    return _profile_columns(df, columns, count_distinct=False).drop("n_distinct")


def exact_column_profile(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``column_profile`` plus ``n_distinct``, which requires shuffling distinct values.

    The distinct count excludes nulls.
    """
    return _profile_columns(df, columns, count_distinct=True)


def approx_column_profile(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``column_profile`` plus ``approx_distinct``, a HyperLogLog estimate ignoring nulls."""
    estimates = []
    for field in _fields(df, columns):
        _, value_expr = _lossless_cast(field)
        value_hash = expr(f"IF({value_expr} IS NULL, NULL, xxhash64({value_expr}))")
        estimates.append(
            hll_sketch_estimate(hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS))
        )
    estimates_df = df.agg(array(*estimates).alias("estimates"))
    estimates_df = estimates_df.select(
        posexplode("estimates").alias("position", "approx_distinct")
    )
    profile = join_column_reports(column_profile(df, columns), estimates_df, "position")
    return profile.withColumn("approx_distinct", least("approx_distinct", "n_values"))


def feature_diagnostics(
    df: DataFrame, thresholds: SparsityThresholds = STRICT_THRESHOLDS
) -> DataFrame:
    """Profile columns and flag ``high_zero``, ``nan_heavy`` and ``low_unique``. Drops nothing."""
    if thresholds.min_unique > 2:
        return exact_column_profile(df).withColumns(thresholds.flags(col("n_distinct")))
    capped_distinct = when(col("varies"), 2).otherwise(least("n_values", lit(1)))
    return column_profile(df).withColumns(thresholds.flags(capped_distinct))


def future_leak_check(features: DataFrame, time_col: str = "as_of_ts") -> DataFrame:
    """Return a one-row count of feature rows whose ``last_order_ts`` is later than ``time_col``."""
    require_columns(features, ["user_id", time_col, "last_order_ts"])
    is_leaking = col("last_order_ts") > col(time_col)
    per_leaking_user = features.groupBy(
        when(is_leaking, col("user_id")).alias("user_id")
    ).agg(
        count("*").alias("n_rows"),
        count(is_leaking).alias("n_checked"),
        count_if(is_leaking).alias("n_leaking"),
    )
    return per_leaking_user.agg(
        *map(_total, ("n_rows", "n_checked", "n_leaking")),
        count("user_id").alias("n_users_leaking"),
    )


def missing_time_report(df: DataFrame, time_col: str) -> DataFrame:
    """Return a one-row count of the rows and users that dropping null timestamps would remove."""
    require_columns(df, ["user_id", time_col])
    user_counts = df.groupBy("user_id").agg(
        count("*").alias("n_rows"), count_if(col(time_col).isNull()).alias("n_dropped")
    )
    return user_counts.agg(
        _total("n_rows"),
        _total("n_dropped"),
        count("*").alias("n_users"),
        count_if(col("n_dropped") == col("n_rows")).alias("n_users_lost"),
    )


def _total(name: str) -> Column:
    return coalesce(F.sum(name), lit(0)).alias(name)


def _fields(df: DataFrame, columns: Sequence[str] | None) -> list[StructField]:
    names = df.columns if columns is None else columns
    if not names:
        raise InputError("there is no column to profile")
    require_columns(df, names)
    return [df.schema[name] for name in names]


def _lossless_cast(field: StructField) -> tuple[str, str]:
    """Return a lossless SQL type and value expression for a column (doubles would round long IDs)."""
    name = quoted(field.name)
    match field.dataType:
        case IntegralType():
            return "bigint", name
        case FloatType() | DoubleType():
            return "double", f"nanvl({name}, NULL)"
        case TimestampType():
            return "bigint", f"unix_micros({name})"
    return "string", f"string({name})"


def _profile_columns(
    df: DataFrame, columns: Sequence[str] | None, count_distinct: bool
) -> DataFrame:
    """Profile columns by unpivoting them per type, several times faster than one wide aggregate."""
    fields = _fields(df, columns)
    exprs_by_type: dict[str, dict[str, str]] = defaultdict(dict)
    for field in fields:
        sql_type, value_expr = _lossless_cast(field)
        exprs_by_type[sql_type][field.name] = f"{sql_type}({value_expr})"

    stats_dfs = []
    for sql_type, exprs in exprs_by_type.items():
        unpivot_expr = (
            f"posexplode(array({', '.join(exprs.values())})) AS (position, value)"
        )
        unpivoted_df = df.selectExpr(unpivot_expr, "1L AS count")
        if count_distinct:
            unpivoted_df = unpivoted_df.groupBy("position", "value").count()
        is_zero = "false" if sql_type == "string" else "value = 0"
        stats_df = unpivoted_df.groupBy("position").agg(
            expr("sum(count) AS n_rows"),
            expr("sum(IF(value IS NULL, 0, count)) AS n_values"),
            expr(f"sum(IF({is_zero}, count, 0)) AS n_zeros"),
            expr("count(value) AS n_distinct"),
            expr("min(value) < max(value) AS varies"),
        )
        stats_dfs.append(
            stats_df.withColumn("column_name", column_name_at_position(list(exprs)))
        )

    column_info = [
        {
            "position": i,
            "column_name": f.name,
            "is_numeric": isinstance(f.dataType, NumericType),
        }
        for i, f in enumerate(fields)
    ]
    counts = reduce(DataFrame.union, stats_dfs).drop("position")
    column_info_df = create_local_df(df.sparkSession, column_info, _COLUMN_INFO_SCHEMA)
    return (
        join_column_reports(column_info_df, counts, "column_name")
        .fillna({"n_rows": 0, "n_values": 0, "n_distinct": 0, "varies": False})
        .selectExpr(
            "* EXCEPT (n_zeros)",
            "try_divide(n_rows - n_values, n_rows) AS null_frac",
            "IF(is_numeric, try_divide(n_zeros, n_rows), NULL) AS zero_frac",
            "n_rows > 0 AND NOT varies AND n_values IN (0, n_rows) AS is_constant",
        )
        .withColumn(
            "mostly_null", expr(f"coalesce(null_frac > {MOSTLY_NULL_FRAC}, false)")
        )
    )
