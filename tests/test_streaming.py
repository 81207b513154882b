"""Test streaming jobs with out-of-order input files, restarts and injected failures.

In every case, the final table must match the reference SQL run over the full input.
"""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapsewise.errors import InputError
from lapsewise.operators.events import lifetime_rollup
from lapsewise.operators.labels import labelled_users
from lapsewise.plans.events import read_events
from lapsewise.plans.serving import ServingTable
from lapsewise.plans.incremental import IncrementalFeatures
from lapsewise.queries import events_sql, streams_sql
from lapsewise.sources.tables import read_table
from lapsewise.sources.versioned import LoadId
from lapsewise.streaming import alerts, events, labels, serving
from lapsewise.streaming.io import FEED_SCHEMA, TriggerConfig, await_all
from tests.comparison import assert_tables_equal, run_sql
from tests.stops import stopped_at
from tests.tables import (
    EVENTS_SCHEMA,
    MICROSECOND,
    BASE_TIME,
    day,
    rows_of,
    table,
    write_rows,
)

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)
N_PARTS = 3


class BatchFeeder:
    """Write the edge-case tables to streaming input directories, one batch at a time."""

    def __init__(self, data_dir: str, folder: Path):
        self.data_dir, self.folder = data_dir, folder
        self.output = str(folder / "output")

    def inbox(self, table_name: str) -> str:
        return str(self.folder / table_name)

    def deliver(self, table_name: str, part: int) -> None:
        rows = pq.read_table(f"{self.data_dir}/{table_name}.parquet")
        start, stop = (len(rows) * n // N_PARTS for n in (part, part + 1))
        pq.write_table(rows[start:stop], self.folder / "in_transit")
        (self.folder / table_name).mkdir(exist_ok=True)
        (self.folder / "in_transit").rename(
            self.folder / table_name / f"{part}.parquet"
        )

    def run(self, start_query, *table_names: str, last_table: str = "output") -> None:
        """Process the first batch, inject a failure during the second, then restart and finish."""
        for table_name in table_names:
            self.deliver(table_name, 0)
        start_query().awaitTermination()
        for table_name in table_names:
            self.deliver(table_name, 1)
            self.deliver(table_name, 2)
        with stopped_at(f"/{last_table}/_versions"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    def assert_result(self, result_df, sql: str) -> None:
        expected = run_sql(sql, self.data_dir)
        assert_tables_equal(result_df.select(*expected.column_names), expected)


@pytest.fixture
def post(odd_dir, tmp_path):
    return BatchFeeder(odd_dir, tmp_path)


def test_ingestion_appends_each_row_exactly_once(spark, post):
    n_rejected = 0
    for part in range(N_PARTS):
        post.deliver("event_feed", part)
        valid_query, rejected_query = events.ingest_event_feed(
            spark, post.inbox("event_feed"), post.output
        )
        valid_query.awaitTermination()
        rejected_query.awaitTermination()
        n_rejected += sum(
            progress.observedMetrics["rejected"].n_rows
            for progress in rejected_query.recentProgress
        )
    ingested_df = read_table(spark, f"{post.output}/events")
    post.assert_result(ingested_df, streams_sql.INGESTED_EVENTS)
    assert read_table(spark, f"{post.output}/rejected").count() == n_rejected
    assert (
        ingested_df.count() + n_rejected
        == read_table(spark, post.inbox("event_feed")).count()
    )


def test_lifetime_rollup(spark, post):
    input_dir = post.inbox("activity_log")
    post.run(
        lambda: events.maintain_lifetime_rollup(
            spark, input_dir, post.output, ONE_FILE_PER_TRIGGER
        ),
        "activity_log",
    )
    post.assert_result(read_table(spark, post.output), events_sql.LIFETIME_ROLLUP)


def test_user_features(spark, post):
    input_dir = post.inbox("activity_log")
    post.run(
        lambda: events.maintain_user_features(
            spark, input_dir, post.output, ONE_FILE_PER_TRIGGER
        ),
        "activity_log",
        last_table="features",
    )
    features = IncrementalFeatures(spark, post.output).read().drop("action")
    assert_tables_equal(
        features,
        labelled_users(read_events(spark, input_dir), n=1).select(*features.columns),
    )


def test_churn_labels(spark, post):
    table_names = "entity_anchors", "activity_log"
    input_dirs = [post.inbox(name) for name in table_names]
    post.run(
        lambda: labels.maintain_churn_labels(
            spark, *input_dirs, post.output, ONE_FILE_PER_TRIGGER
        ),
        *table_names,
        last_table="labels",
    )
    post.assert_result(
        labels.ChurnLabels(spark, post.output).read(), streams_sql.DECIDED_CHURN_LABELS
    )


def test_lapse_alerts(spark, post):
    input_dir = post.inbox("activity_log")
    post.run(
        lambda: alerts.maintain_lapse_alerts(
            spark, input_dir, post.output, ONE_FILE_PER_TRIGGER
        ),
        "activity_log",
        last_table="alerts",
    )
    post.assert_result(
        alerts.LapseAlerts(spark, post.output).read(), streams_sql.LAPSE_ALERTS
    )


def test_online_features(spark, post):
    input_dir = post.inbox("stat_snapshots")
    post.run(
        lambda: serving.maintain_serving_table(
            spark, input_dir, post.output, pace=ONE_FILE_PER_TRIGGER
        ),
        "stat_snapshots",
    )
    post.assert_result(
        ServingTable(spark, post.output).read_with_expiry(), streams_sql.ONLINE_FEATURES
    )


def test_feature_lookup(spark, post):
    input_paths = (
        post.inbox("entity_anchors"),
        f"{post.data_dir}/stat_snapshots.parquet",
    )
    post.run(
        lambda: serving.look_up_features(
            spark, *input_paths, post.output, ONE_FILE_PER_TRIGGER
        ),
        "entity_anchors",
    )
    post.assert_result(read_table(spark, post.output), streams_sql.LOOKED_UP_FEATURES)


def test_model_quality(spark, post):
    input_dir = post.inbox("score_log")
    post.run(
        lambda: serving.maintain_model_quality(
            spark, input_dir, post.output, ONE_FILE_PER_TRIGGER
        ),
        "score_log",
    )
    post.assert_result(read_table(spark, post.output), streams_sql.DAILY_MODEL_QUALITY)


def test_label_is_emitted_at_horizon_and_corrected_by_late_purchase(spark, tmp_path):
    steps = [
        ((1, None, None, None, BASE_TIME), []),
        ((2, day(30) - MICROSECOND, 0, None, None), []),
        ((2, day(30), 0, None, None), [(1, BASE_TIME, day(30), 1)]),
        ((1, day(12), 1, 5.0, None), [(1, BASE_TIME, day(12), 0)]),
    ]
    label_table = labels.ChurnLabels(spark, tmp_path)
    for batch_id, (input_row, expected) in enumerate(steps):
        label_table.load(
            table(spark, f"{EVENTS_SCHEMA}, as_of_ts timestamp", [input_row]),
            LoadId("test", batch_id),
        )
        assert rows_of(label_table.read()) == expected


def test_alert_is_raised_updated_on_reactivation_and_retracted_by_late_purchase(
    spark, tmp_path
):
    steps = [
        ((1, BASE_TIME, 1, 5.0), []),
        ((2, day(30), 0, None), [(1, BASE_TIME, day(30), None)]),
        ((1, day(60), 1, 5.0), [(1, BASE_TIME, day(30), day(60))]),
        ((1, day(30), 1, 5.0), []),
    ]
    alert_table = alerts.LapseAlerts(spark, tmp_path)
    for batch_id, (event, expected) in enumerate(steps):
        alert_table.load(table(spark, EVENTS_SCHEMA, [event]), LoadId("test", batch_id))
        assert rows_of(alert_table.read()) == expected


def test_running_query_processes_new_files(spark, post):
    post.deliver("activity_log", 0)
    input_dir = post.inbox("activity_log")
    trigger = TriggerConfig(interval="100 milliseconds")
    query = events.maintain_lifetime_rollup(spark, input_dir, post.output, trigger)
    try:
        for part in range(1, N_PARTS):
            query.processAllAvailable()
            post.deliver("activity_log", part)
        # The first call can return based on a file listing taken just before the last file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    post.assert_result(read_table(spark, post.output), events_sql.LIFETIME_ROLLUP)


def test_failure_in_one_ingestion_query_stops_the_other(spark, tmp_path):
    write_rows(
        tmp_path / "inbox/0.parquet", FEED_SCHEMA, [(None, "2024-01-01", "order", 1.0)]
    )
    queries = events.ingest_event_feed(
        spark, tmp_path / "inbox", tmp_path, TriggerConfig("1 second")
    )
    with pytest.raises(StreamingQueryException, match="no user_id"):
        await_all(*queries)
    assert not any(query.isActive for query in queries)


@pytest.mark.parametrize(
    ("name", "times"),
    [
        ("ts", pa.array([day(0), day(1), day(40)], pa.timestamp("us", "UTC"))),
        ("ts", pa.array(["2024-04-01T12:00:00Z", "2024-04-02 12:00:00", "1715428800"])),
        ("event_ts", pa.array([day(0), day(1), day(40)], pa.timestamp("ns", "UTC"))),
    ],
    ids=["ts", "text", "nanoseconds"],
)
def test_streams_support_same_log_schemas_as_batch_jobs(spark, tmp_path, name, times):
    log_path = str(tmp_path / "log.parquet")
    user_ids = pa.array([1, 1, 1], pa.int32())
    pq.write_table(
        pa.table({"user_id": user_ids, name: times, "order_value": [1.0, 2.0, 6.0]}),
        log_path,
    )
    await_all(
        events.maintain_lifetime_rollup(spark, log_path, tmp_path / "rollup"),
        alerts.maintain_lapse_alerts(spark, log_path, tmp_path / "alerts"),
    )
    batch_rows = rows_of(lifetime_rollup(read_events(spark, log_path)))
    assert (
        rows_of(read_table(spark, tmp_path / "rollup"))
        == batch_rows
        == [(1, 3, 3.0, day(40))]
    )
    alerts_df = alerts.LapseAlerts(spark, tmp_path / "alerts").read()
    assert rows_of(alerts_df) == [(1, day(1), day(31), day(40))]


def test_missing_column_raises_instead_of_reading_nulls(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    write_rows(
        input_dir / "0.parquet",
        EVENTS_SCHEMA,
        [(1, BASE_TIME, 1, 5.0), (1, None, None, None)],
    )
    with pytest.raises(InputError, match="lacks the column.*model_name"):
        serving.maintain_model_quality(spark, input_dir, tmp_path / "quality")
    events.maintain_lifetime_rollup(
        spark, input_dir, tmp_path / "rollup"
    ).awaitTermination()

    write_rows(
        input_dir / "1.parquet",
        EVENTS_SCHEMA.replace("event_ts", "ts"),
        [(1, BASE_TIME, 1, 5.0)],
    )
    with pytest.raises(StreamingQueryException, match="lacks the column event_ts"):
        events.maintain_lifetime_rollup(
            spark, input_dir, tmp_path / "rollup"
        ).awaitTermination()
    assert rows_of(read_table(spark, tmp_path / "rollup")) == [(1, 1, 5.0, BASE_TIME)]


def test_stream_starts_on_empty_input_directory(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    query = events.maintain_lifetime_rollup(
        spark,
        tmp_path / "inbox",
        tmp_path / "rollup",
        TriggerConfig(interval="1 second"),
    )
    try:
        staged_file = write_rows(
            tmp_path / "in_transit", EVENTS_SCHEMA, [(1, BASE_TIME, 1, 5.0)]
        )
        Path(staged_file).rename(tmp_path / "inbox" / "0.parquet")
        # The first call can return based on a file listing that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(read_table(spark, tmp_path / "rollup")) == [(1, 1, 5.0, BASE_TIME)]
