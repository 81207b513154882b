from datetime import date

import pytest
from pyspark.sql.functions import lit

from lapsewise.errors import InputError
from lapsewise.operators import ordering
from lapsewise.operators.availability import count_late_orders
from lapsewise.operators.events import purchases
from lapsewise.operators.timeline import trailing_aggregates
from lapsewise.operators.windows import window_columns
from lapsewise.plans.audits import feature_view_miss_causes, late_arrival_leak_audit
from lapsewise.queries import data_folder as data
from lapsewise.sources.tables import read_table
from tests.comparison import assert_tables_equal
from tests.metering import metered
from tests.tables import (
    ANCHORS_SCHEMA,
    EVENTS_SCHEMA,
    MICROSECOND,
    BASE_TIME,
    SNAPSHOTS_SCHEMA,
    day,
    rows_of,
    write_rows,
)

RECEIVED_EVENTS_SCHEMA = f"{EVENTS_SCHEMA}, received_ts timestamp"


def test_classifies_feature_view_misses_by_cause(spark, tmp_path):
    past_ttl = day(90) + MICROSECOND
    anchor_rows = [
        (1, day(90)),
        (1, past_ttl),
        (1, past_ttl),
        (2, day(100)),
        (3, BASE_TIME),
        (4, BASE_TIME),
        (4, None),
    ]
    snapshot_rows = [
        (1, BASE_TIME),
        (2, day(-5)),
        (2, BASE_TIME),
        (3, day(1)),
        (4, None),
    ]
    purchase_rows = [
        (1, BASE_TIME),
        (1, day(91)),
        (2, day(100)),
        (2, day(100)),
        (3, day(1)),
        (4, day(-400)),
    ]
    input_paths = (
        write_rows(tmp_path / "anchors", ANCHORS_SCHEMA, anchor_rows),
        write_rows(
            tmp_path / "view",
            SNAPSHOTS_SCHEMA,
            [(*row, None, None, None) for row in snapshot_rows],
        ),
        write_rows(
            tmp_path / "log",
            EVENTS_SCHEMA,
            [*((*r, 1, None) for r in purchase_rows), (3, BASE_TIME, 2, 1)],
        ),
    )
    result = feature_view_miss_causes(spark, *input_paths, tmp_path / "out")
    assert rows_of(result.table) == [
        (1, past_ttl, BASE_TIME, pytest.approx(90), 0, "ttl_too_short"),
        (2, day(100), BASE_TIME, 100, 2, "not_refreshed"),
        (3, BASE_TIME, None, None, 0, "no_purchases"),
        (4, BASE_TIME, None, None, 1, "never_published"),
    ]
    assert set(result.report.values()) == {1} and len(result.report) == 4
    with pytest.raises(InputError, match="orders_30d"):
        feature_view_miss_causes(
            spark, input_paths[0], input_paths[2], input_paths[2], tmp_path / "out"
        )


def test_purchase_is_late_only_if_in_window_and_received_after_anchor(
    spark, tmp_path, caplog
):
    arrivals = [
        (day(-7), BASE_TIME + MICROSECOND),
        (day(-7) - MICROSECOND, day(200)),
        (day(-91), day(200)),
        (BASE_TIME - MICROSECOND, BASE_TIME),
        (BASE_TIME, day(1)),
        (day(-1), None),
        (day(-2), day(-3)),
    ]
    rows = [(1, event_ts, 1, None, received_ts) for event_ts, received_ts in arrivals]
    log_path = write_rows(
        tmp_path / "log", RECEIVED_EVENTS_SCHEMA, [*rows, (1, day(-1), 0, None, day(9))]
    )
    anchor_rows = [(1, BASE_TIME), (1, BASE_TIME), (2, BASE_TIME), (1, None)]
    anchors_path = write_rows(tmp_path / "anchors", ANCHORS_SCHEMA, anchor_rows)
    result = late_arrival_leak_audit(spark, anchors_path, log_path, tmp_path / "out")
    assert rows_of(result.table) == [
        (date(2024, 4, 1), days, 2, 1, 4 + (days > 7), 1 + (days > 7))
        for days in (7, 14, 30, 60, 90)
    ]
    leaking_df = read_table(spark, tmp_path / "out" / "leaking_anchors")
    assert rows_of(leaking_df) == [(1, BASE_TIME, 1, 2, 2, 2, 2)]
    assert result.report == {"n_anchors": 2, "n_anchors_leaking": 1}
    assert "had not arrived" in caplog.text


def test_empty_inputs_produce_empty_audits(spark, tmp_path):
    anchors_path = write_rows(tmp_path / "a", ANCHORS_SCHEMA, [])
    log_path = write_rows(tmp_path / "l", RECEIVED_EVENTS_SCHEMA, [])
    snapshots_path = write_rows(tmp_path / "view", SNAPSHOTS_SCHEMA, [])
    for result in (
        late_arrival_leak_audit(spark, anchors_path, log_path, tmp_path / "out"),
        feature_view_miss_causes(
            spark, anchors_path, snapshots_path, log_path, tmp_path / "out"
        ),
    ):
        assert result.table.isEmpty() and set(result.report.values()) == {0}


@pytest.mark.usefixtures("nothing_is_small")
def test_late_order_count_avoids_join_explosion_on_skewed_users(
    spark, skewed_dir, tmp_path
):
    orders_df = purchases(data.events(spark, skewed_dir))
    anchors_df = data.anchors(spark, skewed_dir)
    late_orders_df = orders_df.withColumn("received_ts", lit(BASE_TIME))
    with metered(spark, tmp_path / "log") as metrics:
        actual = count_late_orders(late_orders_df, anchors_df).toArrow()
    assert metrics.shuffled_rows < 6 * orders_df.count() + 20 * anchors_df.count()
    columns = ["user_id", "as_of_ts", *window_columns("num_orders")]
    assert_tables_equal(
        actual.select(columns),
        trailing_aggregates(orders_df, anchors_df).select(*columns),
    )
    assert (
        actual.select(window_columns("num_late")).columns
        == actual.select(columns[2:]).columns
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_sorting_large_log_bounds_rows_per_task(spark, tmp_path, monkeypatch):
    orders_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS user_id",
        "timestamp_seconds(id * 100) AS event_ts",
        "timestamp_seconds(id * 100 + 90000) AS received_ts",
    )
    anchors_df = spark.range(200).selectExpr(
        "id AS user_id", "timestamp_seconds(3e6) AS as_of_ts"
    )
    expected = count_late_orders(orders_df, anchors_df).toArrow()
    monkeypatch.setattr(ordering, "ROWS_PER_SORT", 3000)
    with metered(spark, tmp_path / "log") as metrics:
        actual = count_late_orders(orders_df, anchors_df).toArrow()
    assert metrics.most_rows_shuffled_to_a_task < 10_000
    assert_tables_equal(actual, expected)
