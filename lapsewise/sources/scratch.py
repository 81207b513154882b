"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, inline, struct

from lapsewise.session import session_setting
from lapsewise.sources import files
from lapsewise.sources.parquet import write_table
from lapsewise.sources.skipping import (
    MAX_RANGES,
    KeyStats,
    supports_data_skipping,
    compute_covering_ranges,
    build_range_predicate,
    plan_range_scans,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_KEYS = 1_000_000

_RUN_DIR_NAME = files.unique_name("lapsewise")
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also becomes the checkpoint folder.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lapsewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_run_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the checkpoint dir, which is deleted on exit."""
    run_dir = files.join(get_checkpoint_dir(spark), _RUN_DIR_NAME)
    fs, hadoop_path = files.resolve_hadoop_path(spark, run_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return run_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the application or its ``scratch_scope`` ends."""
    return files.join(_scope_dir.get() or get_run_dir(spark), files.unique_name(prefix))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for a ``with`` block and delete it on exit.

    Without this, a long-running stream would accumulate the intermediate tables of every batch.
    """
    scope_path = new_scratch_path(spark, "scope")
    token = _scope_dir.set(scope_path)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, scope_path)
        fs.delete(hadoop_path, True)


def materialize(table: DataFrame, split_by: str | None = None) -> DataFrame:
    """Compute a table once and truncate its lineage by writing it to shared storage.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark size statistics.
    The output is partitioned by the boolean column ``split_by`` to enable partition pruning.
    """
    path = new_scratch_path(table.sparkSession, "table")
    if split_by is None:
        return write_table(table, path)
    # Allowing more concurrent writers than partition values avoids a sort in each task.
    with session_setting(
        table.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "4"
    ):
        return write_table(table, path, partition_by=split_by)


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint a table to shared storage, preserving its partitioning and row order."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def copy_if_broadcastable(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Return an in-memory copy safe to broadcast, or None if the table exceeds ``max_rows``."""
    head = table.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return None
    return table.sparkSession.createDataFrame(head, table.schema)


def make_key_filter(
    batch_df: DataFrame, keys: Sequence[str]
) -> Callable[..., DataFrame]:
    """Build a pre-filter so a join with ``batch_df`` need not scan and shuffle a whole large table.

    The filter semi-joins against the batch's broadcast keys. Range predicates around the keys are
    pushed down, so key-sorted files are read only within those ranges. If the batch has too many
    keys to broadcast, the filter keeps all rows between its minimum and maximum key.

    The filter takes the files' ``KeyStats`` as an optional second argument. It then skips the files
    entirely if no key is within their range, and splits many scattered keys across several scans.
    """
    keys_df = batch_df.select(*keys).distinct()
    values = keys_df.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    can_broadcast = values.num_rows <= MAX_BROADCAST_KEYS
    if not can_broadcast:
        bounds = (
            struct(*(agg_fn(key).alias(key) for key in keys))
            for agg_fn in (F.min, F.max)
        )
        values = (
            batch_df.agg(array(*bounds).alias("ends")).select(inline("ends")).toArrow()
        )

    fields = {
        field.name: field for field in keys_df.schema if supports_data_skipping(field)
    }
    int_values = {
        name: values[name].drop_null().cast("int64").to_numpy() for name in fields
    }
    range_predicates = {
        name: build_range_predicate(
            field,
            compute_covering_ranges(
                int_values[name], MAX_RANGES if can_broadcast else 1
            ),
        )
        for name, field in fields.items()
    }
    if not can_broadcast:
        return lambda df, stats=None: reduce(
            DataFrame.where, range_predicates.values(), df
        )
    broadcast_keys_df = broadcast(
        batch_df.sparkSession.createDataFrame(values, keys_df.schema)
    )

    def filter_by_keys(df: DataFrame, stats: KeyStats | None = None) -> DataFrame:
        predicates = dict(range_predicates)
        if stats and stats.key in predicates:
            del predicates[stats.key]
            field = fields[stats.key]
            scans = plan_range_scans(int_values[stats.key], stats) or [[]]
            df = reduce(
                DataFrame.union,
                (df.where(build_range_predicate(field, ranges)) for ranges in scans),
            )
        pruned_df = reduce(DataFrame.where, predicates.values(), df)
        return pruned_df.join(broadcast_keys_df, list(keys), "left_semi").select(
            df["*"]
        )

    return filter_by_keys


def pin(table: DataFrame) -> DataFrame:
    """Eagerly compute a table and truncate its lineage: in memory if small, else on storage."""
    local_df = copy_if_broadcastable(table)
    return materialize(table) if local_df is None else local_df
