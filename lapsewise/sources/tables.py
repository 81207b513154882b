"""Locating and reading a job's input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewise.errors import InputError
from lapsewise.operators.columns import require_columns
from lapsewise.sources import files
from lapsewise.sources.parquet import read_parquet
from lapsewise.sources.versioned import VersionedTable


def find_first_existing_path(spark: SparkSession, paths: Sequence[str]) -> str:
    for path in paths:
        if files.exists(spark, path):
            return str(path)
    raise InputError(f"no table at {' or '.join(map(str, paths))}")


def is_versioned(spark: SparkSession, path: str) -> bool:
    return not files.is_file(spark, path) and VersionedTable(spark, path).exists


def read_table(
    spark: SparkSession,
    paths: str | Sequence[str],
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the first path that exists, plain Parquet or versioned, and check required columns."""
    path = find_first_existing_path(
        spark, paths if isinstance(paths, list | tuple) else [paths]
    )
    if (
        not files.is_file(spark, path)
        and (versioned_table := VersionedTable(spark, path)).exists
    ):
        df = versioned_table.read()
    else:
        df = read_parquet(spark, path)
    require_columns(df, required_columns, source=path)
    return df
