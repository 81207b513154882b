import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, lit

from lapsewise.errors import InputError
from lapsewise.operators.anchors import (
    history_as_of,
    last_event_anchor,
    nth_last_event_anchors,
)
from lapsewise.operators.events import LogExtract, normalize_events, stored_timed_rows
from lapsewise.plans import events as jobs
from lapsewise.sources.observed import observe_write
from lapsewise.sources.scratch import materialize
from tests.comparison import assert_tables_equal
from tests.tables import EVENTS_SCHEMA, NAN, BASE_TIME, day, rows_of, table, write_rows

FEED_SCHEMA = "user_id long, ts string, order_value double"


def test_infers_purchase_from_amount_when_flag_is_missing(spark):
    amounts = [0.0, -5.0, None, NAN]
    raw_df = table(
        spark,
        FEED_SCHEMA,
        [
            (user_id, "2024-04-01T12:00:00Z", amount)
            for user_id, amount in enumerate(amounts)
        ],
    )
    assert rows_of(normalize_events(raw_df)) == [
        (0, BASE_TIME, 1, 0.0),
        (1, BASE_TIME, 1, -5.0),
        (2, BASE_TIME, 0, None),
        (3, BASE_TIME, 0, None),
    ]


def test_prefers_event_ts_over_ts_and_allows_missing_amount(spark):
    raw_df = table(
        spark, "user_id int, ts timestamp, event_ts timestamp", [(1, day(5), BASE_TIME)]
    )
    assert rows_of(normalize_events(raw_df)) == [(1, BASE_TIME, 0, None)]


@pytest.mark.parametrize("schema", ["ts string", "user_id long"])
def test_requires_user_id_and_timestamp_columns(spark, schema):
    with pytest.raises(InputError):
        normalize_events(table(spark, schema, []))


def test_null_user_id_raises(spark, tmp_path):
    path = write_rows(
        tmp_path / "feed.parquet", FEED_SCHEMA, [(None, "2024-01-01", 1.0)]
    )
    with pytest.raises(PySparkException, match="no user_id"):
        jobs.read_events(spark, path).collect()
    with pytest.raises(InputError, match="without a user_id"):
        jobs.ingest_event_feed(spark, path, tmp_path / "out")


def test_ingestion_quarantines_unparseable_rows_unchanged(spark, tmp_path):
    rejected_rows = [(2, " junk ", 2.0), (3, None, None)]
    path = write_rows(
        tmp_path / "feed.parquet",
        FEED_SCHEMA,
        [(1, "1711972800", 1.0)] * 2 + rejected_rows,
    )
    result = jobs.ingest_event_feed(spark, path, tmp_path)
    assert rows_of(result.table) == [(1, BASE_TIME, 1, 1.0)] * 2
    assert rows_of(spark.read.parquet(str(tmp_path / "rejected"))) == rejected_rows
    assert json.loads((tmp_path / "ingest_report.json").read_text()) == {
        "n_clean": 2,
        "n_rejected": 2,
    }
    assert (
        str(pq.read_table(tmp_path / "events")["event_ts"].type)
        == "timestamp[us, tz=UTC]"
    )


def test_dropped_rows_are_reported_per_source(spark, tmp_path):
    log_path = write_rows(
        tmp_path / "log.parquet",
        EVENTS_SCHEMA,
        [(1, BASE_TIME, 0, None), (1, None, 1, 3.0)],
    )
    feed_path = write_rows(
        tmp_path / "feed.parquet",
        FEED_SCHEMA,
        [(2, "x", 1.0), (2, "", 1.0), (2, "0", 1.0)],
    )
    result = jobs.union_event_logs(spark, [log_path, feed_path])
    assert result.report == {"n_dropped": {log_path: 1, feed_path: 2}}
    assert result.table.count() == 2


def test_purchase_predicate_is_configurable(spark, tmp_path):
    schema = "event_id long, user_id long, ts timestamp, kind string, value double"
    rows = [
        (1, 1, BASE_TIME, "renewal", 5.0),
        (2, 1, BASE_TIME, "view", 6.0),
        (3, None, BASE_TIME, "renewal", 7.0),
    ]
    path = write_rows(tmp_path / "typed.parquet", schema, rows)
    result = jobs.read_typed_events(spark, path, col("kind") == "renewal")
    assert rows_of(result.table) == [
        (1, 1, BASE_TIME, 1, 5.0),
        (2, 1, BASE_TIME, 0, None),
    ]
    assert result.report == {"n_dropped": 1}


def test_anchors_rank_ties_separately_and_fall_back_for_short_histories(spark):
    days_by_user = {1: [0, 1, 2, 2], 2: [3, 4]}
    events_df = table(
        spark,
        EVENTS_SCHEMA,
        [(u, day(d), 0, None) for u in days_by_user for d in days_by_user[u]]
        + [(3, None, 0, None)],
    )
    assert rows_of(nth_last_event_anchors(events_df, [2, 3])) == [
        (1, 2, day(2), False),
        (1, 3, day(1), False),
        (2, 2, day(3), False),
        (2, 3, day(4), True),
    ]
    with pytest.raises(ValueError, match="at least 1"):
        nth_last_event_anchors(events_df, [0])


def test_history_as_of_accepts_anchor_dataframe(spark, odd_dir):
    events_df = jobs.read_events(spark, f"{odd_dir}/activity_log.parquet")
    assert_tables_equal(
        history_as_of(events_df, last_event_anchor(events_df)),
        history_as_of(events_df, 1),
    )


@pytest.mark.parametrize("with_amounts", [True, False])
def test_log_extract_counts_all_events_and_materializes_purchases(spark, with_amounts):
    rows = [
        (1, BASE_TIME, 1, 2.0),
        (1, BASE_TIME, 1, 2.0),
        (1, None, 1, 3.0),
        (2, day(1), None, None),
    ]
    extract = LogExtract.take(table(spark, EVENTS_SCHEMA, rows), with_amounts)
    assert (extract.n_events, extract.n_untimed, extract.n_purchases) == (4, 1, 2)
    assert extract.end == day(1).timestamp() * 1e6
    assert (
        rows_of(extract.purchases)
        == [(1, BASE_TIME, 1, 2.0 if with_amounts else None)] * 2
    )


def test_observed_counts_survive_optimiser_pruning(spark):
    events_df = table(spark, EVENTS_SCHEMA, [(1, None, 1, 3.0)])
    assert stored_timed_rows(events_df.limit(0))[1] == 0
    assert (
        stored_timed_rows(
            events_df.withColumn("event_ts", lit(None).cast("timestamp"))
        )[1]
        == 1
    )
    _, metrics = observe_write(
        events_df, lambda df: materialize(df.where("false")), n=count("*")
    )
    assert metrics == {"n": 1}
