"""Conversion of small report tables between DataFrames, Python records and JSON."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewise.sources import files


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Overwrite a JSON Lines directory, keeping null fields, and return the written data."""
    files.check_safe_to_overwrite(report.sparkSession, path)
    report.write.json(str(path), mode="overwrite", ignoreNullFields=False)
    return report.sparkSession.read.schema(report.schema).json(str(path))


def collect_records(
    report: DataFrame, order: str | None = None
) -> list[dict[str, Any]]:
    """Collect a report as dicts for JSON output. Its size must not depend on the data volume."""
    records = [row.asDict() for row in report.collect()]
    return sorted(records, key=lambda record: record[order]) if order else records


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few records, such as one per column."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )
