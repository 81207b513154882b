"""Collect Spark execution metrics for a block of code from the event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from lapsewise.session import session_setting


class SparkEventLog:
    """Spark listener events captured while a block of code ran."""

    def __init__(self):
        self.events: list[dict] = []

    @property
    def shuffled_rows(self) -> int:
        return self._total("internal.metrics.shuffle.write.recordsWritten")

    @property
    def bytes_of_first_shuffle(self) -> int:
        name = "internal.metrics.shuffle.write.bytesWritten"
        return next(
            int(metric["Value"])
            for metric in self._stage_metrics()
            if metric["Name"] == name
        )

    @property
    def written_rows(self) -> int:
        """Number of rows written to any file, including intermediate tables."""
        return self._total("internal.metrics.output.recordsWritten")

    @property
    def most_rows_shuffled_to_a_task(self) -> int:
        task_metrics = (
            event["Task Metrics"] for event in self.events if "Task Metrics" in event
        )
        return max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        )

    def scans_of(self, table_name: str) -> int:
        """Count the stages that read rows from files whose path contains ``table_name``."""
        return len(self._rows_by_scan(table_name))

    def rows_read_from(self, table_name: str) -> int:
        """Count the rows decoded from matching files, excluding those skipped via Parquet statistics."""
        return sum(self._rows_by_scan(table_name))

    def _total(self, name: str) -> int:
        return sum(
            int(metric["Value"])
            for metric in self._stage_metrics()
            if metric["Name"] == name
        )

    def _rows_by_scan(self, table_name: str) -> list[int]:
        accumulator_ids = {
            metric["accumulatorId"]
            for event in self.events
            for node in _iter_plan_nodes(event.get("sparkPlanInfo"))
            if table_name in node["metadata"].get("Location", "")
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        }
        return [
            int(metric["Value"])
            for metric in self._stage_metrics()
            if metric["ID"] in accumulator_ids
        ]

    def _stage_metrics(self) -> Iterator[dict]:
        for event in self.events:
            if event["Event"] == "SparkListenerStageCompleted":
                yield from event["Stage Info"]["Accumulables"]


@contextmanager
def metered(spark: SparkSession, folder: Path) -> Iterator[SparkEventLog]:
    """Log the block's Spark events to ``folder`` without enabling session-wide event logging."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    event_log = SparkEventLog()
    folder.mkdir()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            yield event_log
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    event_log.events = list(
        map(json.loads, (folder / "events").read_text().splitlines())
    )


def _iter_plan_nodes(plan: dict | None) -> Iterator[dict]:
    if plan:
        yield plan
        for child in plan["children"]:
            yield from _iter_plan_nodes(child)
