"""Feature views: typed snapshots of an entity's features with a time to live (TTL)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, struct, when
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from lapsewise.errors import InputError
from lapsewise.functions.numbers import number
from lapsewise.functions.times import (
    add_days,
    days_between,
    timestamp_literal,
    to_utc,
    utc_month,
)
from lapsewise.operators.columns import require_columns
from lapsewise.operators.events import drop_invalid_timestamps
from lapsewise.operators.joins import skew_join
from lapsewise.operators.ordering import greatest
from lapsewise.operators.timeline import aggregate_as_of


@dataclass(frozen=True)
class FeatureView:
    """Definition of a snapshot table: its entity key, timestamp column, feature fields and TTL."""

    name: str
    key: str
    time: str
    fields: StructType
    ttl_days: int

    def timed_by(self, time_col: str) -> "FeatureView":
        """Return a copy of this view that uses a different timestamp column."""
        return replace(self, time=time_col)

    @property
    def schema(self) -> StructType:
        key_fields = [
            StructField(self.key, LongType()),
            StructField(self.time, TimestampType()),
        ]
        return StructType([*key_fields, *self.fields])

    @property
    def precedence(self) -> Column:
        """The snapshot as a sortable struct, whose maximum is the latest snapshot.

        Timestamp ties are broken by the greater field values in declared order, with nulls
        lowest, so the result is deterministic regardless of input row order.
        """
        return struct(self.time, *self.fields.names)

    def check(self, source: DataFrame) -> None:
        """Validate that the source has the view's columns with the declared types."""
        require_columns(
            source, self.schema.names, source=f"the source of view {self.name}"
        )
        for expected_field in self.schema:
            actual_field = source.schema[expected_field.name]
            if actual_field.dataType != expected_field.dataType:
                raise InputError(
                    f"view {self.name} declares {expected_field.simpleString()},"
                    f" but its source has {actual_field.simpleString()}"
                )


USER_STATS = FeatureView(
    name="user_stats",
    key="user_id",
    time="event_ts",
    fields=StructType(
        [
            StructField("orders_30d", DoubleType()),
            StructField("avg_order_value", DoubleType()),
            StructField("last_order_ts", TimestampType()),
        ]
    ),
    ttl_days=90,
)


def conform_to_view(df: DataFrame, view: FeatureView = USER_STATS) -> DataFrame:
    """Cast any of the view's columns present in ``df`` to their declared types, keeping all rows.

    Timestamps may be epoch values, ISO strings or timezone-naive. NaN becomes null. The conversion
    is idempotent.
    """
    require_columns(df, [view.time])
    cast_exprs = {}
    for field in view.schema:
        name = field.name
        if name not in df.columns:
            continue
        if field.dataType == TimestampType():
            cast_exprs[name] = to_utc(col(name), df.schema[name].dataType)
        elif field.dataType == DoubleType():
            cast_exprs[name] = number(name)
        else:
            cast_exprs[name] = col(name).cast(field.dataType)
    return df.withColumns(cast_exprs)


def get_valid_snapshots(source: DataFrame, view: FeatureView = USER_STATS) -> DataFrame:
    """Validate and select the view's columns, nulling NaNs and dropping null-timestamp rows."""
    view.check(source)
    return drop_invalid_timestamps(conform_to_view(source, view), view.time).select(
        *view.schema.names
    )


def deduplicate_snapshots(
    source: DataFrame, view: FeatureView = USER_STATS
) -> DataFrame:
    """Keep one snapshot per entity and timestamp, chosen by ``view.precedence``."""
    return _latest_snapshot_per_group(
        get_valid_snapshots(source, view), [view.key, view.time], view
    )


def get_latest_snapshots(
    source: DataFrame,
    view: FeatureView = USER_STATS,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return each entity's latest snapshot between ``start`` and ``end``, inclusive.

    Timezone-naive bounds are treated as UTC. Supports streaming DataFrames.
    """
    snapshots = get_valid_snapshots(source, view)
    if start is not None:
        snapshots = snapshots.where(col(view.time) >= timestamp_literal(start))
    if end is not None:
        snapshots = snapshots.where(col(view.time) <= timestamp_literal(end))
    return _latest_snapshot_per_group(snapshots, [view.key], view)


def snapshots_as_of(
    anchors: DataFrame, source: DataFrame, view: FeatureView = USER_STATS
) -> DataFrame:
    """Return each distinct anchor's latest snapshot in ``[as_of_ts - ttl, as_of_ts]``, or nulls."""
    unexpired_snapshot = when(col("is_alive"), col("snapshot"))
    return _latest_snapshot_per_anchor(anchors, source, view).select(
        view.key,
        "as_of_ts",
        unexpired_snapshot[view.time].alias("snapshot_ts"),
        *(unexpired_snapshot[name].alias(name) for name in view.fields.names),
    )


def point_in_time_lookup(
    entities: DataFrame, source: DataFrame, view: FeatureView = USER_STATS
) -> DataFrame:
    """Add ``snapshot_ts`` and the view's fields as of ``as_of_ts`` to every entity row."""
    require_columns(entities, [view.key, "as_of_ts"], source="the entity table")
    snapshots = snapshots_as_of(entities, source, view)
    return skew_join(
        entities, snapshots, [view.key, "as_of_ts"], "left", is_costly=True
    )


def lookup_coverage(
    anchors: DataFrame, source: DataFrame, view: FeatureView = USER_STATS
) -> DataFrame:
    """Count distinct anchors per UTC month with an unexpired, expired or missing snapshot.

    A lookup returns nulls for both expired and missing snapshots. This report distinguishes a
    short TTL from missing data.
    """
    age_days = days_between(col("snapshot")[view.time], "as_of_ts")
    return (
        _latest_snapshot_per_anchor(anchors, source, view)
        .groupBy(utc_month("as_of_ts").alias("month"))
        .agg(
            count("*").alias("n_anchors"),
            expr("count_if(is_alive) AS n_served"),
            expr("count_if(NOT is_alive) AS n_expired"),
            expr("count_if(is_alive IS NULL) AS n_without_snapshot"),
            avg(when(col("is_alive"), age_days)).alias("mean_age_days"),
        )
    )


def find_missed_anchors(
    anchors: DataFrame, source: DataFrame, view: FeatureView = USER_STATS
) -> DataFrame:
    """Return distinct anchors whose snapshot is missing or expired, with any ``snapshot_ts``."""
    unmatched_df = _latest_snapshot_per_anchor(anchors, source, view).where(
        "is_alive IS NOT TRUE"
    )
    return unmatched_df.select(
        view.key, "as_of_ts", col("snapshot")[view.time].alias("snapshot_ts")
    )


def _latest_snapshot_per_anchor(
    anchors: DataFrame, source: DataFrame, view: FeatureView
) -> DataFrame:
    """Return each distinct anchor's latest ``snapshot``, with ``is_alive`` true if within TTL."""
    latest_agg = greatest("snapshot", when(col(view.time).isNotNull(), view.precedence))
    as_of_df = aggregate_as_of(
        get_valid_snapshots(source, view),
        anchors,
        before=[latest_agg],
        key=view.key,
        time=view.time,
    ).withColumnRenamed("snapshot_before", "snapshot")
    expiry_ts = add_days(col("snapshot")[view.time], view.ttl_days)
    return as_of_df.withColumn("is_alive", col("as_of_ts") <= expiry_ts)


def _latest_snapshot_per_group(
    snapshots: DataFrame, group_cols: Sequence[str], view: FeatureView
) -> DataFrame:
    latest_df = snapshots.groupBy(*group_cols).agg(F.max(view.precedence).alias("best"))
    return latest_df.select(view.key, "best.*")
