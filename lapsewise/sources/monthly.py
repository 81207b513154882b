"""A Parquet table partitioned by month that tracks an input digest for each partition."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from lapsewise.sources import files
from lapsewise.sources.observed import observe_write
from lapsewise.sources.parquet import use_microsecond_timestamps, write_table
from lapsewise.sources.reports import create_local_df

logger = logging.getLogger(__name__)

MAX_MONTHS_PER_WRITE = 24

# Digest of a month that has no contributing input rows.
EMPTY_INPUT_DIGEST = ""

_PARTITION_PREFIX = "month="


class MonthlyTable:
    """A plain Parquet table with ``month=YYYY-MM-01`` partitions. Supports one writer at a time.

    ``digests`` maps each completed month to a digest of the input it was built from.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._records = files.join(self.path, "_finished_months")
        recorded = files.read_latest_json(spark, self._records) or {}
        stored = self._stored_months()
        self.digests: dict[str, str] = {
            m: digest for m, digest in recorded.items() if m in stored
        }

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the given completed months, or all of them by default."""
        selected_months = sorted(self.digests if months is None else months)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, selected_months)
        )

    def outdated(self, digests: Mapping[str, str]) -> dict[str, str]:
        """Return the months, with their digests, that must be written to match the given input.

        These are the months that are new, changed, partially written or no longer have any input.
        """
        expected = dict.fromkeys(self._stored_months(), EMPTY_INPUT_DIGEST) | dict(
            digests
        )
        return {
            m: digest for m, digest in expected.items() if self.digests.get(m) != digest
        }

    def write(
        self,
        digests: Mapping[str, str],
        build_fn: Callable[[Sequence[str]], DataFrame],
        months_per_write: int = MAX_MONTHS_PER_WRITE,
    ) -> list[str]:
        """Overwrite only the given months with ``build_fn`` output, which needs a ``month`` column.

        Each month is marked incomplete before its files are modified, and complete once they are
        fully written. Returns the written months in sorted order.
        """
        pending = sorted(digests)
        for month in pending:
            files.check_safe_to_overwrite(self.spark, self._folder(month))
        for batch in batched(pending, months_per_write):
            other_digests = {
                m: digest for m, digest in self.digests.items() if m not in batch
            }
            if other_digests != self.digests:
                self._record(other_digests)
            df = build_fn(batch).withColumn("month", col("month").cast("string"))
            _, metrics = observe_write(
                df.hint("rebalance", "month"),
                self._overwrite,
                months=collect_set("month"),
            )
            # Dynamic partition overwrite skips months with no rows, which would leave stale data.
            for month in set(batch) - set(metrics["months"]):
                write_table(
                    create_local_df(self.spark, [], self.schema), self._folder(month)
                )
            self._record(other_digests | {month: digests[month] for month in batch})
            logger.info(
                "%s: wrote %d month(s) through %s", self.path, len(batch), batch[-1]
            )
        return pending

    def _overwrite(self, df: DataFrame) -> None:
        with use_microsecond_timestamps(self.spark):
            writer = df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, mode="overwrite", partitionBy="month")

    def _record(self, digests: dict[str, str]) -> None:
        files.publish_json_version(self.spark, digests, self._records)
        self.digests = digests

    def _folder(self, month: str) -> str:
        return files.join(self.path, _PARTITION_PREFIX + month)

    def _stored_months(self) -> set[str]:
        names = files.list_names(self.spark, self.path)
        return {
            name.removeprefix(_PARTITION_PREFIX)
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        }
