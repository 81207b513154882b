"""Reading and writing plain Parquet tables with UTC timestamps."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros

from lapsewise.errors import InputError
from lapsewise.functions.numbers import floor_div, quoted
from lapsewise.session import NANOS_AS_LONG, session_setting
from lapsewise.sources import files

_NANOSECOND_TYPE = "TIMESTAMP(NANOS"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a table, truncating nanosecond timestamps (as written by pandas) to microseconds."""
    return convert_nanosecond_columns(*read_raw_parquet(spark, path))


def read_raw_parquet(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return a table and the names of its long columns that hold nanosecond timestamps.

    Nanosecond timestamps require ``NANOS_AS_LONG`` to be enabled, and all files must use that type.
    """
    try:
        table = spark.read.parquet(path)
    except AnalysisException as error:
        if _NANOSECOND_TYPE not in str(error):
            raise
        raise InputError(
            f"{path} has nanosecond times; set {NANOS_AS_LONG} to true"
        ) from None
    nanos_cols = (
        _find_nanosecond_columns(table)
        if spark.conf.get(NANOS_AS_LONG) == "true"
        else []
    )
    if nanos_cols:
        try:
            table = spark.read.parquet(path, mergeSchema=True)
        except Py4JJavaError as error:
            raise InputError(
                f"the files of {path} disagree on their column types"
            ) from error
    return table, nanos_cols


def convert_nanosecond_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    converted = {
        name: timestamp_micros(floor_div(col(quoted(name)), 1000)) for name in columns
    }
    return table.withColumns(converted) if converted else table


def write_table(
    table: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Overwrite a Parquet table using UTC microsecond timestamps, and return the written data.

    Raises ``InputError`` if ``table`` reads from the path, since Spark would clear it before
    reading, or if the path contains anything other than the output of an unpartitioned write.
    """
    spark, path = table.sparkSession, str(path)
    if files.exists(spark, path) and _reads_from(table, path):
        raise InputError(f"cannot overwrite {path} with rows that are read from it")
    files.check_safe_to_overwrite(spark, path)
    with use_microsecond_timestamps(spark):
        table.write.options(**options).mode("overwrite").parquet(
            path, partitionBy=partition_by
        )
    return spark.read.schema(table.schema).parquet(path)


def use_microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Parquet writers store standard UTC timestamps instead of the legacy INT96 format."""
    return session_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def _reads_from(table: DataFrame, path: str) -> bool:
    def normalize_uri(uri: str) -> str:
        parts = urlsplit(uri)
        return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"

    target = normalize_uri(files.absolute_uri(table.sparkSession, path))
    return any(
        normalize_uri(source).startswith(target) for source in table.inputFiles()
    )


def _find_nanosecond_columns(table: DataFrame) -> list[str]:
    """Find nanosecond timestamp columns in the Parquet footer that Spark inferred the schema from.

    The DataFrame schema cannot identify them, because Spark reads them as plain longs.
    """
    spark = table.sparkSession
    input_files = table.inputFiles()
    if not input_files:
        return []
    fs, hadoop_path = files.resolve_hadoop_path(spark, unquote(min(input_files)))
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    fields = (
        reader.readFooter(fs.getConf(), hadoop_path)
        .getFileMetaData()
        .getSchema()
        .getFields()
    )
    return [field.getName() for field in fields if _NANOSECOND_TYPE in field.toString()]
