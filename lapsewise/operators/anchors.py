"""Compute anchors: the point in time (``as_of_ts``) at which a user's features are evaluated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    first,
    inline,
    lit,
    nth_value,
    row_number,
    struct,
    when,
)

from lapsewise.functions.times import days_between, utc_date
from lapsewise.operators.census import LogCensus
from lapsewise.operators.events import drop_invalid_timestamps
from lapsewise.operators.joins import detect_hot_keys, skew_join

ANCHOR_KEY = ["user_id", "as_of_ts"]
LAST, PENULTIMATE = 1, 2


def last_event_anchor(events: DataFrame) -> DataFrame:
    """Return each user's latest event timestamp as ``as_of_ts``."""
    valid_events = drop_invalid_timestamps(events)
    return valid_events.groupBy("user_id").agg(F.max("event_ts").alias("as_of_ts"))


def nth_last_event_anchors(events: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Return the timestamp of each user's n-th most recent event, for each ``n`` in ``positions``.

    Ties get distinct ranks. Users with too few events get their latest timestamp and ``fell_back``.
    Spark applies the rank limit before the shuffle, so each task shuffles only a few rows per user.
    """
    _validate_anchor_positions(positions)
    rank, event_ts = col("place"), col("event_ts")
    recency_window = Window.partitionBy("user_id").orderBy(event_ts.desc())
    anchor_structs = [
        struct(
            lit(n).cast("long").alias("n"),
            F.max(when(rank == n, event_ts)).alias("found"),
        )
        for n in positions
    ]
    return (
        drop_invalid_timestamps(events)
        .select("user_id", event_ts, row_number().over(recency_window).alias("place"))
        .where(rank <= max(positions))
        .groupBy("user_id")
        .agg(F.max(event_ts).alias("latest"), array(*anchor_structs).alias("picks"))
        .select("user_id", "latest", inline("picks"))
        .select(
            "user_id",
            "n",
            coalesce("found", "latest").alias("as_of_ts"),
            col("found").isNull().alias("fell_back"),
        )
    )


def with_anchor(
    events: DataFrame, n: int, census: LogCensus | None = None
) -> DataFrame:
    """Add the user's n-th most recent event time as ``as_of_ts``; null if they have no timestamps.

    Events of non-skewed users are shuffled once, and a later aggregation by user can reuse that
    partitioning. Events with hot keys avoid the shuffle: their anchors (one per key) are broadcast.
    Pass a ``census`` of the event log to skip the hot key detection scan.
    """
    _validate_anchor_positions([n])
    user_window = (
        Window.partitionBy("user_id")
        .orderBy(desc_nulls_last("event_ts"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    anchor = coalesce(
        nth_value("event_ts", n).over(user_window), first("event_ts").over(user_window)
    )
    is_hot_key = census.is_heavy if census else detect_hot_keys(events, ["user_id"])
    if is_hot_key is None:
        return events.withColumn("as_of_ts", anchor)
    hot_key_events = events.where(is_hot_key)
    other_events = events.where(~is_hot_key)
    hot_key_anchors = nth_last_event_anchors(hot_key_events, [n]).select(*ANCHOR_KEY)
    return other_events.withColumn("as_of_ts", anchor).unionByName(
        hot_key_events.join(broadcast(hot_key_anchors), "user_id", "left")
    )


def history_as_of(events: DataFrame, anchors: DataFrame | int) -> DataFrame:
    """Return the events at or before each user's anchor, with their age in days and UTC date.

    ``anchors`` is a DataFrame with one anchor per user, or ``n`` for the n-th most recent event.
    """
    if isinstance(anchors, int):
        anchored_events = with_anchor(drop_invalid_timestamps(events), anchors)
    else:
        anchored_events = skew_join(events, anchors.select(*ANCHOR_KEY), ["user_id"])
    return anchored_events.where(col("event_ts") <= col("as_of_ts")).select(
        *ANCHOR_KEY,
        "event_ts",
        coalesce("is_purchase", lit(0)).alias("is_purchase"),
        "order_value",
        days_between("event_ts", "as_of_ts").alias("delta_days"),
        utc_date("event_ts").alias("event_day"),
    )


def _validate_anchor_positions(positions: Sequence[int]) -> None:
    if not positions or min(positions) < 1:
        raise ValueError(
            f"an anchor's place from the end must be at least 1, not {list(positions)}"
        )
