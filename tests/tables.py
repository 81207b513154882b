"""Helpers for building small test tables from Python rows and collecting results."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

BASE_TIME = datetime(2024, 4, 1, 12, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
NAN = float("nan")

EVENTS_SCHEMA = "user_id long, event_ts timestamp, is_purchase long, order_value double"
ANCHORS_SCHEMA = "user_id long, as_of_ts timestamp"
SNAPSHOTS_SCHEMA = (
    "user_id long, event_ts timestamp, orders_30d double, avg_order_value double,"
    " last_order_ts timestamp"
)

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days from ``BASE_TIME``."""
    return BASE_TIME + timedelta(days=offset)


def make_arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[type_name])
            for index, (name, type_name) in enumerate(fields)
        }
    )


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_rows(path: Path, schema: str, rows: Sequence[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, sorted with nulls last."""
    arrow_table = (frame.select(*columns) if columns else frame).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_by_key(frame: DataFrame, key: str) -> dict:
    """Collect rows as dictionaries indexed by the ``key`` column, which must be unique."""
    rows = frame.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key
