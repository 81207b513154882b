"""The standard event log: ``user_id``, ``event_ts``, ``is_purchase`` and ``order_value``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    raise_error,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType

from lapsewise.functions.features import flag
from lapsewise.functions.numbers import number
from lapsewise.functions.times import to_utc
from lapsewise.operators.columns import (
    resolve_column_name,
    require_columns,
    with_pushdown_barrier,
)
from lapsewise.sources.observed import observe_write
from lapsewise.sources.scratch import materialize

EVENT_COLUMNS = ("user_id", "event_ts", "is_purchase", "order_value")

# Accepted timestamp column names in a raw log, in order of preference.
TIME_NAMES = ("event_ts", "ts")


def normalize_events(
    raw_df: DataFrame, time_pattern: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Normalize a raw log to the standard schema, retaining all rows and the ``keep`` columns.

    Timestamps are converted to UTC, or null if unparseable. NaN amounts become null. A missing
    purchase flag is inferred from the amount. A null ``user_id`` raises an error at execution time.
    """
    require_columns(raw_df, ["user_id"], source="the event log")
    # Validate in a filter rather than a projection to preserve predicate pushdown on user_id.
    user_id = col("user_id").cast("long")
    raw_df = raw_df.where(
        when(user_id.isNull(), raise_error("an event has no user_id")).otherwise(True)
    )
    amount = (
        number("order_value")
        if "order_value" in raw_df.columns
        else lit(None).cast("double")
    )
    parsed_df = _with_utc_time(
        raw_df, "event_ts", resolve_column_name(raw_df, TIME_NAMES), time_pattern
    )
    typed_df = parsed_df.withColumns({"user_id": user_id, "order_value": amount})
    return infer_purchases(typed_df).select(*EVENT_COLUMNS, *keep)


def get_invalid_timestamp_rows(
    raw_df: DataFrame, time_pattern: str | None = None
) -> DataFrame:
    """Return the raw rows, unchanged, whose timestamp is missing or unparseable."""
    parsed_df = _with_utc_time(
        raw_df, "_time", resolve_column_name(raw_df, TIME_NAMES), time_pattern
    )
    return parsed_df.where("_time IS NULL").drop("_time")


def infer_purchases(events: DataFrame) -> DataFrame:
    """Cast ``is_purchase`` to long, or infer it from ``order_value`` if the column is missing.

    When inferring, any non-null amount is a purchase, including zero and negative amounts. An
    existing flag is only cast, which preserves predicate pushdown. A null flag is not a purchase.
    """
    if "is_purchase" in events.columns:
        return events.withColumn("is_purchase", col("is_purchase").try_cast("long"))
    return events.withColumn("is_purchase", flag(number("order_value").isNotNull()))


def normalize_events_by_rule(
    raw_df: DataFrame,
    purchase_rule: Column,
    *,
    user: str,
    time: str,
    amount: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map any table to the event log schema, using ``purchase_rule`` to identify purchases.

    Only purchases keep their amount. Rows without a user ID or a valid timestamp are dropped.
    """
    require_columns(raw_df, [user, time, amount, *keep])
    events = raw_df.select(
        *keep,
        col(user).cast("long").alias("user_id"),
        to_utc(col(time), raw_df.schema[time].dataType).alias("event_ts"),
        flag(purchase_rule).alias("is_purchase"),
        when(purchase_rule, number(amount)).alias("order_value"),
    )
    return drop_invalid_timestamps(events).where(col("user_id").isNotNull())


def repair_timestamps(
    table: DataFrame, columns: Sequence[str], time_pattern: str | None = None
) -> DataFrame:
    """Convert epoch values, strings, dates and naive timestamps in ``columns`` to UTC."""
    require_columns(table, columns)
    for name in columns:
        table = _with_utc_time(table, name, name, time_pattern)
    return table


def drop_invalid_timestamps(table: DataFrame, time: str = "event_ts") -> DataFrame:
    return table.where(col(time).isNotNull())


def stored_timed_rows(
    table: DataFrame, time: str = "event_ts"
) -> tuple[DataFrame, int]:
    """Materialize rows with a non-null timestamp and count the dropped rows in the same pass."""
    materialized_df, metrics = observe_write(
        table,
        lambda df: materialize(drop_invalid_timestamps(df, time)),
        n_dropped=count_if(col(time).isNull()),
    )
    return materialized_df, metrics["n_dropped"]


def is_purchase() -> Column:
    """Return the purchase predicate for windows and labels: the flag must be exactly 1."""
    return col("is_purchase") == 1


def purchases(events: DataFrame) -> DataFrame:
    """Return the purchases with a non-null timestamp, in the standard event log schema."""
    return drop_invalid_timestamps(events).where(is_purchase()).select(*EVENT_COLUMNS)


def materialize_purchases(events: DataFrame, with_amounts: bool = True) -> DataFrame:
    """Materialize the purchases for operators that scan their input more than once."""
    if not with_amounts:
        events = events.withColumn("order_value", lit(None).cast("double"))
    return materialize(purchases(events))


@dataclass(frozen=True)
class LogExtract:
    """A log's materialized purchases, plus metrics on all events collected in the same pass.

    ``end`` is the latest event time in epoch microseconds, or None if no event has a timestamp.
    """

    purchases: DataFrame
    n_events: int
    n_untimed: int
    n_purchases: int
    end: int | None

    @classmethod
    def take(cls, events: DataFrame, with_amounts: bool = True) -> "LogExtract":
        # An observation blocks column pruning, so drop unneeded amounts before observing.
        projected_df = events.select(*EVENT_COLUMNS).drop(
            *([] if with_amounts else ["order_value"])
        )
        purchases_df, metrics = observe_write(
            projected_df,
            lambda df: materialize_purchases(df, with_amounts),
            n_events=count("*"),
            n_untimed=count_if(isnull("event_ts")),
            n_purchases=count_if(is_purchase() & isnotnull("event_ts")),
            end=unix_micros(F.max("event_ts")),
        )
        return cls(purchases_df, **metrics)


def max_timestamp_micros(table: DataFrame, time: str = "event_ts") -> int | None:
    """Return the latest timestamp in epoch microseconds: the end of the observation period."""
    return table.agg(unix_micros(F.max(time))).first()[0]


def lifetime_rollup(events: DataFrame) -> DataFrame:
    """Aggregate the feature view's three fields per user, over all time and all event types.

    Column names match the view, but ``orders_30d`` sums the stored purchase flags regardless of
    age, and ``last_order_ts`` is the latest event of any type. Supports streaming DataFrames.
    """
    return events.groupBy("user_id").agg(
        coalesce(F.sum("is_purchase"), lit(0)).alias("orders_30d"),
        avg("order_value").alias("avg_order_value"),
        F.max("event_ts").alias("last_order_ts"),
    )


def _with_utc_time(
    table: DataFrame, output_col: str, source_col: str, pattern: str | None
) -> DataFrame:
    source_type = table.schema[source_col].dataType
    utc_ts = to_utc(col(source_col), source_type, pattern)
    if isinstance(source_type, StringType):
        return with_pushdown_barrier(table, output_col, utc_ts)
    return table.withColumn(output_col, utc_ts)
