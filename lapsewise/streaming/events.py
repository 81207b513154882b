"""Streaming jobs on the event log: ingestion, the lifetime rollup and window features."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.times import utc_date
from lapsewise.operators.events import (
    drop_invalid_timestamps,
    lifetime_rollup,
    normalize_events,
    get_invalid_timestamp_rows,
)
from lapsewise.plans.incremental import IncrementalFeatures
from lapsewise.sources.versioned import VersionedTable
from lapsewise.streaming import io
from lapsewise.streaming.io import AVAILABLE_NOW, TriggerConfig


def ingest_event_feed(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append valid events to ``events`` and raw rows with invalid timestamps to ``rejected``.

    The second query reports each batch's ``n_rows`` as the observed metric ``rejected``.
    """
    raw_df = io.read_file_stream(spark, feed_dir, io.FEED_SCHEMA, pace)
    valid_df = drop_invalid_timestamps(normalize_events(raw_df))
    valid_df = valid_df.withColumn("event_day", utc_date("event_ts"))
    rejected_df = get_invalid_timestamp_rows(raw_df).observe(
        "rejected", count("*").alias("n_rows")
    )
    return (
        io.append_to_parquet(valid_df, output_dir, "events", pace),
        io.append_to_parquet(rejected_df, output_dir, "rejected", pace),
    )


def maintain_lifetime_rollup(
    spark: SparkSession,
    events_dir: str,
    table_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert lifetime rollups into a ``VersionedTable``. State is one fixed-size row per user."""
    events = io.read_event_stream(spark, events_dir, pace)
    table = VersionedTable(spark, table_path, keys=["user_id"])
    return io.upsert_aggregate(lifetime_rollup(events), table, pace)


def maintain_user_features(
    spark: SparkSession,
    events_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a streaming query that updates ``IncrementalFeatures``.

    Recent purchases are stored in a table rather than in per-user streaming state, because 90 days
    of one user's purchases may far exceed what a state row can hold.
    """
    events = io.read_event_stream(spark, events_dir, pace)
    return io.for_each_batch(
        events, IncrementalFeatures(spark, output_dir).load, output_dir, pace
    )
