"""Skew-aware equi-joins for tables in which a few hot keys account for many of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from lapsewise.functions.numbers import complex_literal
from lapsewise.functions.times import timestamp_literal
from lapsewise.session import get_shuffle_bucket_count
from lapsewise.sources.scratch import (
    MAX_BROADCAST_ROWS,
    make_key_filter,
    materialize,
    copy_if_broadcastable,
)

SAMPLE_COUNT_COL = "_hits"
SKEW_SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_SAMPLE_COUNT = 20
MAX_HOT_KEYS = 32_768
MAX_SALTS = 2048


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], size: str | None = None
) -> Column | None:
    """Return a predicate matching the table's hot keys, or None if there are none.

    A key is hot if it has thousands of rows and at least 1/32,768 of the table, which bounds the
    number of hot keys. Counts are estimated from a 1% sample of the key columns. The estimate only
    selects between two exact join strategies, so it never affects the result.

    If the table has one row per key, pass its row count column as ``size`` to skip sampling.
    """
    if size:
        candidates_df = df.where(
            col(size) >= round(MIN_HOT_KEY_SAMPLE_COUNT / SKEW_SAMPLE_FRACTION)
        )
        return build_hot_key_condition(
            candidates_df.select(
                *keys, (col(size) * SKEW_SAMPLE_FRACTION).alias(SAMPLE_COUNT_COL)
            ),
            keys,
        )
    grouped_sample = (
        df.select(*keys).sample(SKEW_SAMPLE_FRACTION, seed=0).groupBy(*keys)
    )
    return build_hot_key_condition(
        grouped_sample.agg(count("*").alias(SAMPLE_COUNT_COL)), keys
    )


def build_hot_key_condition(
    sample_counts: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Build the ``detect_hot_keys`` predicate from per-key sample counts.

    A single integer key is not hashed, so the predicate can be pushed down to a Parquet scan.
    """
    count_threshold = sample_counts.agg(F.sum(SAMPLE_COUNT_COL) / MAX_HOT_KEYS).scalar()
    hot_keys_df = sample_counts.where(
        col(SAMPLE_COUNT_COL)
        >= greatest(count_threshold, lit(MIN_HOT_KEY_SAMPLE_COUNT))
    )
    key_types = [sample_counts.schema.toNullable()[key].dataType for key in keys]
    if len(keys) == 1 and isinstance(key_types[0], IntegralType):
        key_expr = col(keys[0])
    else:
        key_expr = xxhash64(
            *(col(key).try_cast(data_type) for key, data_type in zip(keys, key_types))
        )
    hot_values = {value for (value,) in hot_keys_df.select(key_expr).collect()}
    if not hot_values:
        return None
    in_hot_values = key_expr.isin(sorted(hot_values - {None}))
    return (
        key_expr.isNull() | in_hot_values
        if None in hot_values
        else key_expr.isNotNull() & in_hot_values
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_costly: bool = False,
    max_broadcast: int = MAX_BROADCAST_ROWS,
    size: str | None = None,
) -> DataFrame:
    """Inner or left join a skewed table to a lookup table that has few rows per key.

    Hot keys use a broadcast join, so only the evenly distributed remainder is shuffled. If the hot
    keys have more than ``max_broadcast`` lookup rows, they are salted instead. The lookup is read
    twice, so set ``is_costly`` to materialize an expensive one first.

    This scans ``df`` three times. One scan is enough if ``size`` names a lookup column that bounds
    each key's row count: hot keys are then detected from that column and salted.
    """
    if size:
        is_hot_key = detect_hot_keys(lookup_df, keys, size)
        return salted_join(df, lookup_df, keys, is_hot_key, struct(*df.columns), how)
    is_hot_key = detect_hot_keys(df, keys)
    if is_hot_key is None:
        return df.join(lookup_df, list(keys), how)
    if is_costly:
        lookup_df = materialize(lookup_df)
    broadcast_df = copy_if_broadcastable(lookup_df.where(is_hot_key), max_broadcast)
    if broadcast_df is None:
        return salted_join(df, lookup_df, keys, is_hot_key, spark_partition_id(), how)
    hot_joined_df = df.where(is_hot_key).join(broadcast(broadcast_df), list(keys), how)
    return (
        df.where(~is_hot_key)
        .join(lookup_df, list(keys), how)
        .unionByName(hot_joined_df)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot_key: Column | None,
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join by salting hot keys across tasks and replicating their lookup rows for each salt.

    Unlike ``skew_join``, this reads each side once, but it needs a ``spread_by`` column that varies
    within a key. The salt is a hash of that column, so it is deterministic across task retries.
    """
    if is_hot_key is None:
        return df.join(lookup_df, list(keys), how)
    n_salts = min(get_shuffle_bucket_count(df.sparkSession), MAX_SALTS)
    max_salt = when(is_hot_key, n_salts - 1).otherwise(0)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), max_salt + 1))
    replicated_df = lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def filter_to_user_time_range(
    df: DataFrame, time_col: str, batch_df: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Keep rows between their user's minimum ``start`` and maximum ``end`` in ``batch_df``.

    This narrows a large table to the rows relevant to a small batch. The global bounds are pushed
    down to the scan, so files entirely outside them are skipped.
    """
    user_ranges = batch_df.groupBy("user_id").agg(
        F.min(start).alias("_start"), F.max(end).alias("_end")
    )
    min_start, max_end = batch_df.agg(
        unix_micros(F.min(start)), unix_micros(F.max(end))
    ).first()
    df = df.where(
        col(time_col).between(timestamp_literal(min_start), timestamp_literal(max_end))
    )
    df = make_key_filter(batch_df, ["user_id"])(df)
    in_range = col(time_col).between(col("_start"), col("_end"))
    return (
        skew_join(df, user_ranges, ["user_id"]).where(in_range).drop("_start", "_end")
    )


def join_group_stats(
    df: DataFrame,
    stats_df: DataFrame,
    group_cols: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join each row to its group's statistics. ``stats_df`` must have one row per group.

    The statistics are computed once, and broadcast unless there are over ``max_broadcast`` groups.
    As in ``groupBy``, null is a valid key, and with no grouping columns all rows form one group.
    """
    if not group_cols:
        values = stats_df.first() or [None] * len(stats_df.columns)
        stats_struct = complex_literal(
            dict(zip(stats_df.columns, values)), stats_df.schema.toDDL()
        )
        return df.withColumns({name: stats_struct[name] for name in stats_df.columns})
    group_key = struct(*group_cols)
    df, stats_df = df.withColumn("_group", group_key), stats_df.withColumn(
        "_group", group_key
    ).drop(*group_cols)
    broadcast_df = copy_if_broadcastable(stats_df, max_broadcast)
    if broadcast_df is None:
        materialized_df = materialize(stats_df)
        joined_df = skew_join(
            df, materialized_df, ["_group"], "left", max_broadcast=max_broadcast
        )
        return joined_df.drop("_group")
    return df.join(broadcast(broadcast_df), "_group", "left").drop("_group")
