"""Collect DataFrame metrics during a write with the Observation API, avoiding an extra scan."""

from collections.abc import Callable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation


def observe_write[Written](
    rows: DataFrame, write_fn: Callable[[DataFrame], Written], **metrics: Column
) -> tuple[Written, dict[str, Any]]:
    """Call ``write_fn`` on ``rows`` and return its result with metrics over all input rows.

    ``write_fn`` may filter and project the rows, but must consume them in a single action. It must
    not shuffle them: Spark only deduplicates metrics from retried tasks in a job's final stage.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    write_result = write_fn(rows.observe(observation, *metric_exprs))
    try:
        return write_result, observation.get
    except Py4JJavaError:
        # If the optimiser proves the result is empty, it prunes the observation along with the
        # scan, so fall back to a separate aggregation.
        return write_result, rows.agg(*metric_exprs).first().asDict()
