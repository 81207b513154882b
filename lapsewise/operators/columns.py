"""Helpers to select, validate and rename columns. None of them triggers a Spark job."""

from collections.abc import Collection, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, get, posexplode
from pyspark.sql.types import NumericType

from lapsewise.errors import InputError
from lapsewise.functions.numbers import complex_literal, number, quoted


def require_columns(
    df: DataFrame, columns: Sequence[str], source: str = "the table"
) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(f"{source} lacks the column(s) {', '.join(missing)}")


def resolve_column_name(df: DataFrame, candidates: Sequence[str]) -> str:
    """Return the first name in ``candidates`` that is a column of ``df``."""
    for name in candidates:
        if name in df.columns:
            return name
    raise InputError(f"the table needs one of the columns {', '.join(candidates)}")


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def dedupe_column_names(df: DataFrame) -> DataFrame:
    """Keep each name's first occurrence and give duplicates the first unused ``_dupN`` suffix."""
    unique_names: list[str] = []
    for name in df.columns:
        candidates = chain([name], (f"{name}_dup{n}" for n in count(1)))
        unique_names.append(
            next(candidate for candidate in candidates if candidate not in unique_names)
        )
    return df.toDF(*unique_names)


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown so later filters do not recompute it.

    Spark inlines a column's expression into every filter that it pushes down, but it does not push
    a filter through the generator that produces the column.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(quoted(name))))


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], *id_columns: Column | str
) -> DataFrame:
    """Unpivot ``columns`` into ``position`` (the index in ``columns``) and ``value`` rows.

    Grouping by ``position`` then profiles any number of columns in a single scan.
    """
    values = array(*map(number, columns)).cast("array<double>")
    return df.select(*id_columns, posexplode(values).alias("position", "value"))


def column_name_at_position(columns: Sequence[str]) -> Column:
    """Map an unpivoted row's ``position`` back to its column name."""
    return get(complex_literal(list(columns), "array<string>"), col("position"))


def aggregate_per_column(
    unpivoted_df: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate unpivoted values into one row per ``column_name``, with nulls for empty input."""
    positions = unpivoted_df.sparkSession.range(len(columns), numPartitions=1)
    column_names_df = positions.selectExpr("int(id) AS position").withColumn(
        "column_name", column_name_at_position(columns)
    )
    return join_column_reports(
        column_names_df, unpivoted_df.groupBy("position").agg(*agg_exprs), "position"
    )


def join_column_reports(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Left-join two per-column reports. The broadcast size is bounded by the number of columns."""
    return left.join(broadcast(right), on, "left")
