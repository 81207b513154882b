"""Churn labels: 0 if the user purchases again within the horizon, otherwise 1 (churned)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from lapsewise.functions.features import flag
from lapsewise.functions.times import add_days, days_between, timestamp_literal
from lapsewise.operators.anchors import ANCHOR_KEY, PENULTIMATE, with_anchor
from lapsewise.operators.events import drop_invalid_timestamps, purchases
from lapsewise.operators.ordering import least
from lapsewise.operators.timeline import aggregate_as_of
from lapsewise.operators.windows import summarize_users

CHURN_HORIZON_DAYS = 30

# Columns derived from events after the anchor. They must never be used as features.
OUTCOME_COLUMNS = ("next_purchase_ts", "days_to_next", "label")


def find_next_purchase(events: DataFrame, anchors: DataFrame) -> DataFrame:
    """Find the user's first purchase strictly after each distinct anchor, with no time limit."""
    earliest_agg = least("purchase", col("event_ts"))
    next_purchases = aggregate_as_of(purchases(events), anchors, after=[earliest_agg])
    return next_purchases.toDF(*ANCHOR_KEY, "next_purchase_ts")


def returned_within(horizon_days: int, anchor: str = "as_of_ts") -> Column:
    """Return whether ``next_purchase_ts`` falls within the horizon (end inclusive)."""
    within_horizon = col("next_purchase_ts") <= add_days(anchor, horizon_days)
    return coalesce(within_horizon, lit(False))


def with_label(df: DataFrame, horizon_days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Add ``days_to_next`` and ``label``, derived from ``as_of_ts`` and ``next_purchase_ts``."""
    return df.withColumns(
        {
            "days_to_next": days_between("as_of_ts", "next_purchase_ts"),
            "label": flag(~returned_within(horizon_days)),
        }
    )


def churn_labels(
    events: DataFrame, anchors: DataFrame, horizon_days: int = CHURN_HORIZON_DAYS
) -> DataFrame:
    """Compute the outcome columns for each distinct anchor.

    An anchor whose horizon extends past the end of the log counts as churned unless the user has
    already returned. ``label_if_observed`` returns null for these censored anchors instead.
    """
    return with_label(find_next_purchase(events, anchors), horizon_days)


def labelled_users(
    events: DataFrame, n: int = PENULTIMATE, horizon_days: int = CHURN_HORIZON_DAYS
) -> DataFrame:
    """Compute window aggregates and outcome columns as of each user's n-th most recent event.

    The anchor, aggregates and label share a single shuffle of the log.
    """
    return with_label(
        summarize_users(with_anchor(drop_invalid_timestamps(events), n)), horizon_days
    )


def label_if_observed(
    observed_until: int | None,
    horizon_days: int = CHURN_HORIZON_DAYS,
    anchor: str = "as_of_ts",
) -> Column:
    """Return the churn label, or null if the outcome is censored at ``observed_until``."""
    horizon_elapsed = add_days(anchor, horizon_days) <= timestamp_literal(
        observed_until
    )
    return (
        when(returned_within(horizon_days, anchor), 0)
        .when(horizon_elapsed, 1)
        .cast("long")
    )


def censoring_report(
    outcomes: DataFrame, observed_until: int | None, horizons: Sequence[int]
) -> DataFrame:
    """Report the churn rate and the number of right-censored labels for each horizon."""
    horizon_stats = []
    for horizon_days in horizons:
        is_churned = ~returned_within(horizon_days)
        horizon_stats.append(
            struct(
                lit(horizon_days).cast("long").alias("horizon_days"),
                count("*").alias("n_users"),
                count_if(is_churned).alias("n_churned"),
                count(when(is_churned, col("next_purchase_ts"))).alias(
                    "n_returned_later"
                ),
                count_if(
                    label_if_observed(observed_until, horizon_days).isNull()
                ).alias("n_censored"),
                avg(flag(is_churned)).alias("churn_rate"),
            )
        )
    return outcomes.agg(array(*horizon_stats).alias("horizons")).select(
        inline("horizons")
    )


def churn_rate_by(labelled_df: DataFrame, *segments: Column | str) -> DataFrame:
    """Compute the user count, churned user count and churn rate per segment."""
    return labelled_df.groupBy(*segments).agg(
        count("*").alias("n_users"),
        F.sum("label").alias("n_churned"),
        avg("label").alias("churn_rate"),
    )
