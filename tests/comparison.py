"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_values, expected_values = (
            actual[name].to_pylist(),
            expected[name].to_pylist(),
        )
        if actual_values == expected_values:
            continue
        mismatches = [
            i
            for i, pair in enumerate(zip(actual_values, expected_values))
            if not _is_close(*pair)
        ]
        assert not mismatches, (
            f"{len(mismatches)} row(s) differ in {name}: {actual_values[mismatches[0]]} is not {expected_values[mismatches[0]]}"
            f" in {actual.slice(mismatches[0], 1).to_pylist()}"
        )


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    return ours == theirs


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    """Cast to naive UTC timestamps and plain types, then sort rows, using float columns last."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    fields = []
    for field in table.schema:
        if pa.types.is_timestamp(field.type):
            fields.append((field.name, pa.timestamp("us")))
        elif pa.types.is_list(field.type):
            fields.append((field.name, pa.list_(field.type.value_type)))
        else:
            fields.append((field.name, field.type))
    sort_fields = [
        (name, data_type)
        for name, data_type in fields
        if not pa.types.is_list(data_type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
