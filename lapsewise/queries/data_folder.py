"""Readers for the standard tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from lapsewise.functions.times import timestamp_literal
from lapsewise.operators.events import normalize_events
from lapsewise.plans.events import read_anchors, read_events
from lapsewise.plans.models import read_examples, split_examples
from lapsewise.plans.monitoring import read_scores
from lapsewise.sources import files
from lapsewise.sources.tables import read_table

# Queries that simulate a rerun first process the tables as of this time, then in full.
PREVIOUS_RUN_TS = datetime(2025, 6, 1, tzinfo=UTC)


def path(data_dir: str, table: str) -> str:
    return files.join(data_dir, f"{table}.parquet")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, path(data_dir, "activity_log"))


def read_events_received_before(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> DataFrame:
    """Read events received before the cutoff, including those with a null ``received_ts``."""
    raw_events = read_table(spark, path(data_dir, "activity_log"), ["received_ts"])
    is_received = isnull("received_ts") | (
        col("received_ts") < timestamp_literal(cutoff)
    )
    return normalize_events(raw_events.where(is_received))


def anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_anchors(spark, path(data_dir, "entity_anchors"))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, path(data_dir, "stat_snapshots"))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scores(spark, path(data_dir, "score_log"))


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_examples(spark, path(data_dir, "churn_examples"))


def read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split: the earliest 80% of the examples."""
    examples_df, split = split_examples(spark, path(data_dir, "churn_examples"))
    return examples_df.where(split.is_train)


def feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, path(data_dir, "feature_list"), ["feature_name", "list_order"]
    )
