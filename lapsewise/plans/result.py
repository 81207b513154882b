"""The return type of a job."""

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's main output table, read back from storage, and its reported metrics."""

    table: DataFrame
    report: dict[str, Any] = field(default_factory=dict)
