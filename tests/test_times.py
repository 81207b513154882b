from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from lapsewise.errors import InputError
from lapsewise.functions import times
from lapsewise.operators.events import repair_timestamps
from tests.tables import NAN, rows_of, table


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def assert_repaired(spark, data_type, cases, pattern=None):
    input_df = table(spark, f"place long, time {data_type}", list(enumerate(cases)))
    repaired = rows_of(repair_timestamps(input_df, ["time"], pattern))
    assert dict(zip(cases, (timestamp for _, timestamp in repaired))) == cases


def test_parses_iso_and_epoch_strings(spark):
    assert_repaired(
        spark,
        "string",
        {
            "2024-01-01T03:00:00-03:00": utc(2024, 1, 1, 6),
            "2024-01-01T03:00:00.5+05:30": utc(2023, 12, 31, 21, 30, 0, 500_000),
            "2024-01-01T00:00:00-00:30": utc(2024, 1, 1, 0, 30),
            "  2024-02-29 23:59:59.000001Z ": utc(2024, 2, 29, 23, 59, 59, 1),
            "2025-03-09T00:30:00": utc(2025, 3, 9, 0, 30),
            "2024-05-01": utc(2024, 5, 1),
            "1678-01-01": utc(1678, 1, 1),
            "2262-01-01T00:00:00+00:01": utc(2261, 12, 31, 23, 59),
            "1700000000": utc(2023, 11, 14, 22, 13, 20),
            "0001700000000123": utc(2023, 11, 14, 22, 13, 20, 123_000),
        },
    )


def test_unparseable_strings_become_null(spark):
    # Synthetic, deliberately malformed timestamps.
    invalid_values = [
        None,
        "",
        "junk",
        "2023-02-29",
        "2024-1-1",
        "2024-01-01T10:00",
        "2024-01-01T23:59:60",
        "2024-01-01T10:00:00+24:00",
        "2024-01-01T10:00:00 UTC",
        "2024-01-01\n",
        "1677-12-31T23:59:59",
        "2262-01-01",
        "１７００００００００",
        "1700000000.5",
        "999999999999",
        "9" * 40,
    ]
    assert_repaired(spark, "string", dict.fromkeys(invalid_values))


def test_epoch_unit_is_inferred_per_value(spark):
    assert_repaired(
        spark,
        "long",
        {
            1_700_000_000: utc(2023, 11, 14, 22, 13, 20),
            1_700_000_000_000: utc(2023, 11, 14, 22, 13, 20),
            -1: utc(1969, 12, 31, 23, 59, 59),
            10**12 + 1: utc(2001, 9, 9, 1, 46, 40, 1000),
            **dict.fromkeys([None, 10**12, 1_700_000_000 * 10**9, 2**63 - 1, -(2**63)]),
        },
    )
    assert_repaired(
        spark,
        "double",
        {1.25: utc(1970, 1, 1, 0, 0, 1, 250_000), NAN: None, 1e300: None},
    )


def test_naive_timestamps_are_treated_as_utc_even_in_dst_gap(spark):
    naive_timestamps = [
        datetime(2025, 3, 9, 0, 30),
        datetime(1700, 1, 1, 0, 0, 0, 1),
        datetime(2024, 11, 3, 0, 30),
    ]
    assert_repaired(
        spark, "timestamp_ntz", {ts: ts.replace(tzinfo=UTC) for ts in naive_timestamps}
    )
    assert_repaired(spark, "date", {date(2025, 3, 9): utc(2025, 3, 9)})


def test_parses_strings_with_custom_pattern(spark):
    cases = {"09/03/2025 00:30": utc(2025, 3, 9, 0, 30), "soon": None}
    assert_repaired(spark, "string", cases, "dd/MM/yyyy HH:mm")
    assert_repaired(
        spark, "string", {"09.03.2025 10 +02": utc(2025, 3, 9, 8)}, "dd.MM.yyyy HH X"
    )


def test_rejects_unsupported_types(spark):
    with pytest.raises(InputError, match="boolean"):
        repair_timestamps(spark.range(1).select(lit(True).alias("time")), ["time"])


def test_date_functions_use_utc_including_before_1970(spark):
    timestamps_df = table(
        spark, "t timestamp", [[utc(1969, 12, 31, 23, 59)], [utc(2025, 3, 1, 0, 0)]]
    )
    result_df = timestamps_df.select(
        times.utc_date("t"), times.utc_month("t"), times.add_days("t", 30)
    )
    assert rows_of(result_df) == [
        (date(1969, 12, 31), date(1969, 12, 1), utc(1970, 1, 30, 23, 59)),
        (date(2025, 3, 1), date(2025, 3, 1), utc(2025, 3, 31)),
    ]
