"""File sources, triggers and sinks shared by the streaming jobs."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, raise_error, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import NumericType, StructType, TimestampType

from lapsewise.errors import InputError
from lapsewise.functions.numbers import quoted
from lapsewise.operators.events import (
    TIME_NAMES,
    max_timestamp_micros,
    normalize_events,
    repair_timestamps,
)
from lapsewise.sources import files
from lapsewise.sources.parquet import (
    convert_nanosecond_columns,
    use_microsecond_timestamps,
    read_raw_parquet,
)
from lapsewise.sources.scratch import materialize, scratch_scope
from lapsewise.sources.tables import find_first_existing_path
from lapsewise.sources.versioned import LoadId, VersionedTable

# Expected schemas of the input files. Extra columns are ignored.
EVENT_SCHEMA = "user_id long, event_ts timestamp, is_purchase long, order_value double"
FEED_SCHEMA = "user_id long, ts string, event_type string, order_value double"
ANCHOR_SCHEMA = "user_id long, as_of_ts timestamp"
SCORE_SCHEMA = "model_name string, scored_ts timestamp, score double, label long"

POLL_SECONDS = 5

# One sentinel per column type, chosen so that it does not occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2147483629",
    "bigint": "-9223372036854775783L",
    "float": "-3.14159E38F",
    "double": "-1.41421356237E308D",
    "string": "'(this file has no such column)'",
    "date": "DATE '9999-12-13'",
    "timestamp": "TIMESTAMP '9999-12-13 01:02:03.456789Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-13 01:02:03.456789'",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming job. By default, it processes available data and stops.

    With an ``interval`` such as ``"5 minutes"`` it keeps running. ``max_files`` limits the number
    of files per micro-batch.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, trigger: TriggerConfig
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with the given schema.

    The stored timestamp and numeric types are inferred from the files present at startup and
    converted as in a batch job. Raises ``InputError`` if those files are missing a column. A later
    file that is missing a column, or stores it as a different type, fails the stream.
    """
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    source = _FileSource(spark, path, expected_schema)
    df = source.stream(expected_schema.names, trigger)
    for field in expected_schema:
        name = field.name
        source_type = df.schema[field.name].dataType
        if isinstance(field.dataType, TimestampType):
            df = repair_timestamps(df, [name])
        elif isinstance(field.dataType, NumericType) and isinstance(
            source_type, NumericType
        ):
            df = df.withColumn(name, col(quoted(name)).cast(field.dataType))
        elif source_type != field.dataType:
            raise InputError(
                f"{path} has {source_type.simpleString()} for {field.simpleString()}"
            )
    return df


def read_event_stream(
    spark: SparkSession, path: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream normalized events from files in any schema that ``normalize_events`` accepts.

    The schema is inferred from the files present at startup, and a later file that is missing one
    of their columns fails the stream. An empty directory defaults to ``EVENT_SCHEMA``.
    """
    source = _FileSource(spark, path, StructType.fromDDL(EVENT_SCHEMA))
    time_col = next(
        (name for name in TIME_NAMES if name in source.stored.names), TIME_NAMES[0]
    )
    optional_cols = [
        name for name in ("is_purchase", "order_value") if name in source.stored.names
    ]
    return normalize_events(
        source.stream(["user_id", time_col, *optional_cols], trigger)
    )


class _FileSource:
    """A streaming Parquet source whose schema is inferred from its existing files."""

    def __init__(self, spark: SparkSession, path: str, default_schema: StructType):
        self._spark = spark
        self._path = find_first_existing_path(spark, [path])
        try:
            df, self._nanosecond_times = read_raw_parquet(spark, self._path)
            self.stored = df.schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            self.stored = default_schema
            self._nanosecond_times = []

    def stream(self, columns: Sequence[str], trigger: TriggerConfig) -> DataFrame:
        """Stream the given columns, failing if a file is missing one of them.

        Spark fills a missing column with its default value, so a sentinel default detects it.
        """
        if missing := [name for name in columns if name not in self.stored.names]:
            raise InputError(f"{self._path} lacks the column(s) {', '.join(missing)}")
        schema = StructType()
        has_all_columns = lit(True)
        for name in columns:
            data_type = self.stored[name].dataType
            sentinel = _MISSING_COLUMN_SENTINELS.get(data_type.simpleString())
            schema.add(
                name,
                data_type,
                metadata={"EXISTS_DEFAULT": sentinel} if sentinel else None,
            )
            if sentinel:
                error_expr = raise_error(
                    f"a file in {self._path} lacks the column {name}"
                )
                has_all_columns = when(
                    col(quoted(name)) == expr(sentinel), error_expr
                ).otherwise(has_all_columns)
        reader = self._spark.readStream.schema(schema)
        if trigger.max_files:
            reader = reader.option("maxFilesPerTrigger", trigger.max_files)
        df = reader.parquet(self._pattern()).where(has_all_columns)
        df = df.select(
            *(col(quoted(name)).alias(name, metadata={}) for name in columns)
        )
        return convert_nanosecond_columns(
            df, [name for name in columns if name in self._nanosecond_times]
        )

    def _pattern(self) -> str:
        """Return the path, as a glob for a single file, since Spark needs a directory or glob."""
        if not files.is_file(self._spark, self._path):
            return self._path
        directory, filename = posixpath.split(self._path)
        return files.join(directory, f"{{{filename}}}")


def append_to_parquet(
    stream: DataFrame, output_dir: str, name: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Append a stream exactly once to the Parquet table ``name`` in the output directory."""
    with use_microsecond_timestamps(stream.sparkSession):
        return _create_stream_writer(stream, output_dir, name, trigger).start(
            files.join(output_dir, name), "parquet"
        )


def upsert_aggregate(
    aggregate_df: DataFrame, table: VersionedTable, trigger: TriggerConfig
) -> StreamingQuery:
    """Upsert the groups updated by each micro-batch. Replaying a batch is idempotent."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize first: sorting reads the rows twice, but the state must be updated only once.
        with scratch_scope(batch_df.sparkSession):
            table.upsert(materialize(batch_df))

    writer = _create_stream_writer(
        aggregate_df, table.path, "state", trigger
    ).outputMode("update")
    return writer.foreachBatch(upsert_batch).start()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, LoadId], None],
    output_dir: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Call a function on each micro-batch, with a ``LoadId`` that tables use to detect replays."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, LoadId("stream", batch_id))

    return (
        _create_stream_writer(stream, output_dir, "batches", trigger)
        .foreachBatch(run_batch)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def advance_event_time(table: VersionedTable, events: DataFrame) -> int | None:
    """Return the maximum of the table's ``clock`` and the event times, in epoch microseconds."""
    timestamps = (table.properties.get("clock"), max_timestamp_micros(events))
    return max((ts for ts in timestamps if ts is not None), default=None)


def _create_stream_writer(
    stream: DataFrame, output_dir: str, name: str, trigger: TriggerConfig
) -> DataStreamWriter:
    writer = stream.writeStream.option(
        "checkpointLocation", files.join(output_dir, "_checkpoints", name)
    )
    if trigger.interval:
        return writer.trigger(processingTime=trigger.interval)
    return writer.trigger(availableNow=True)
