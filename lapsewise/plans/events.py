"""Jobs that load, clean and aggregate event logs."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lapsewise.errors import InputError
from lapsewise.operators.events import (
    drop_invalid_timestamps,
    normalize_events_by_rule,
    lifetime_rollup,
    normalize_events,
    repair_timestamps,
    stored_timed_rows,
    get_invalid_timestamp_rows,
)
from lapsewise.plans.result import JobResult
from lapsewise.session import run_in_parallel
from lapsewise.sources import files
from lapsewise.sources.observed import observe_write
from lapsewise.sources.parquet import write_table
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import read_table

logger = logging.getLogger(__name__)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event log and normalize its schema, keeping rows with a null timestamp."""
    return normalize_events(read_table(spark, path, ["user_id"]))


def read_anchors(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with ``user_id`` and ``as_of_ts``, converting the latter to a UTC timestamp."""
    return repair_timestamps(
        read_table(spark, path, ["user_id", "as_of_ts"]), ["as_of_ts"]
    )


def log_null_timestamp_rows(
    source: str, n_dropped: int, time_col: str = "event_ts"
) -> None:
    logger.info("%s: leaving out %d row(s) without %s", source, n_dropped, time_col)


def union_event_logs(spark: SparkSession, paths: Sequence[str]) -> JobResult:
    """Normalize and union event logs with different raw schemas, reporting dropped rows per log.

    Each log is read, parsed and counted in a single pass.
    """
    tasks = (partial(stored_timed_rows, read_events(spark, path)) for path in paths)
    event_dfs, dropped_counts = zip(*run_in_parallel(spark, *tasks))
    dropped_by_path = dict(zip(map(str, paths), dropped_counts))
    for path, n_dropped in dropped_by_path.items():
        log_null_timestamp_rows(path, n_dropped)
    return JobResult(
        reduce(DataFrame.unionByName, event_dfs), {"n_dropped": dropped_by_path}
    )


def read_typed_events(
    spark: SparkSession, path: str, purchase_rule: Column
) -> JobResult:
    """Read a log of ``event_id``, ``user_id``, ``ts`` and ``value``, flagging purchases by rule."""

    def normalize_and_materialize(
        raw_df: DataFrame,
    ) -> tuple[DataFrame, dict[str, int]]:
        events = normalize_events_by_rule(
            raw_df,
            purchase_rule,
            user="user_id",
            time="ts",
            amount="value",
            keep=["event_id"],
        )
        return observe_write(events, materialize, n_rows=count("*"))

    (events, output_metrics), input_metrics = observe_write(
        read_table(spark, path), normalize_and_materialize, n_rows=count("*")
    )
    n_dropped = input_metrics["n_rows"] - output_metrics["n_rows"]
    logger.info("%s: leaving out %d row(s) without a user or a time", path, n_dropped)
    return JobResult(events, {"n_dropped": n_dropped})


def ingest_event_feed(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    time_pattern: str | None = None,
) -> JobResult:
    """Ingest a raw feed into ``events``; write rows with invalid timestamps as is to ``rejected``."""
    raw_df = read_table(spark, feed_path, ["user_id"])
    if n_null_user_ids := raw_df.where(col("user_id").isNull()).count():
        raise InputError(f"{feed_path} has {n_null_user_ids} row(s) without a user_id")

    def write_and_count(df: DataFrame, table_name: str) -> tuple[DataFrame, int]:
        written_df = write_table(df, files.join(output_dir, table_name))
        return written_df, written_df.count()

    events = drop_invalid_timestamps(normalize_events(raw_df, time_pattern)).fillna(
        0, ["is_purchase"]
    )
    (clean_df, n_clean), (_, n_rejected) = run_in_parallel(
        spark,
        lambda: write_and_count(events, "events"),
        lambda: write_and_count(
            get_invalid_timestamp_rows(raw_df, time_pattern), "rejected"
        ),
    )
    report = {"n_clean": n_clean, "n_rejected": n_rejected}
    logger.info("ingested %s: %s", feed_path, report)
    files.write_json(spark, report, files.join(output_dir, "ingest_report.json"))
    return JobResult(clean_df, report)


def build_lifetime_rollup(
    spark: SparkSession, events_path: str, output_dir: str
) -> JobResult:
    """Overwrite ``lifetime_rollup`` with one row per user, and report the written schema."""
    rollup = lifetime_rollup(read_events(spark, events_path))
    written_df = write_table(rollup, files.join(output_dir, "lifetime_rollup"))
    logger.info("wrote the lifetime rollup as %s", written_df.schema.simpleString())
    return JobResult(written_df, {"schema": dict(written_df.dtypes)})
