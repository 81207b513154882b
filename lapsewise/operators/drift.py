"""Measure feature drift between two periods, and skew between served features and the event log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from lapsewise.functions.times import days_between, utc_month
from lapsewise.operators.anchors import ANCHOR_KEY
from lapsewise.operators.columns import (
    join_column_reports,
    aggregate_per_column,
    unpivot_numeric_columns,
)
from lapsewise.operators.events import materialize_purchases
from lapsewise.operators.feature_view import (
    USER_STATS,
    FeatureView,
    get_valid_snapshots,
)
from lapsewise.operators.joins import skew_join
from lapsewise.operators.ordering import greatest, running_aggregates, count_measure
from lapsewise.operators.splits import TemporalSplit
from lapsewise.operators.timeline import aggregate_as_of, trailing_aggregates
from lapsewise.session import run_in_parallel

# Smaller differences between a served and a recomputed value are treated as rounding error.
SKEW_TOLERANCE = 1e-6

_SPLIT_NAMES = ("train", "valid")


def feature_drift(
    examples: DataFrame, features: Sequence[str], split: TemporalSplit
) -> DataFrame:
    """Compute each split's null fraction and exact median, and ``ks_distance``, per ``feature``.

    The Kolmogorov-Smirnov distance is the maximum difference between the splits' empirical CDFs.
    Medians and distances are all derived from a single running count over the sorted values.
    """
    unpivoted_df = unpivot_numeric_columns(
        examples, features, split.name.alias("side")
    ).where("side IS NOT NULL")
    in_split = {side: col("side") == side for side in _SPLIT_NAMES}
    is_null = col("value").isNull().cast("int")
    null_fractions = [
        avg(when(in_split[side], is_null)).alias(f"null_frac_{side}")
        for side in _SPLIT_NAMES
    ]

    counts = [count_measure(side, in_split[side]) for side in _SPLIT_NAMES]
    non_null_df = unpivoted_df.where("value IS NOT NULL")
    ranked_df = running_aggregates(
        non_null_df, ["position"], ["value"], before=counts, after=counts
    )
    cdf_diff = F.abs(_empirical_cdf("train") - _empirical_cdf("valid"))
    stats_df = ranked_df.groupBy("position").agg(
        *map(_median, _SPLIT_NAMES), F.max(cdf_diff).alias("ks_distance")
    )
    report = join_column_reports(
        aggregate_per_column(unpivoted_df, features, *null_fractions),
        stats_df,
        "position",
    )
    return report.drop("position").withColumnRenamed("column_name", "feature")


def serving_skew(
    source: DataFrame, events: DataFrame, view: FeatureView = USER_STATS
) -> DataFrame:
    """Compare snapshots with values recomputed from the log, per UTC ``month`` and ``feature``.

    The 30-day order count, 60-day mean order value and latest order time are recomputed as of each
    snapshot. Timestamp differences are in days.
    """
    snapshots = get_valid_snapshots(source, view).withColumnRenamed(
        view.time, "as_of_ts"
    )
    orders = materialize_purchases(events)
    window_aggs, latest_orders = run_in_parallel(
        events.sparkSession,
        lambda: trailing_aggregates(orders, snapshots, windows=(30, 60)),
        lambda: aggregate_as_of(
            orders, snapshots, before=[greatest("order", col("event_ts"))]
        ),
    )
    recomputed_df = window_aggs.select(*ANCHOR_KEY, "num_orders_30d", "avg_amount_60d")
    joined_df = skew_join(
        snapshots,
        recomputed_df.join(latest_orders, ANCHOR_KEY),
        ANCHOR_KEY,
        is_costly=True,
    )

    def compare_feature(
        feature: str, recomputed_col: str, diff: Column | None = None
    ) -> Column:
        return struct(
            lit(feature).alias("feature"),
            col(feature).isNotNull().alias("is_published"),
            col(recomputed_col).isNotNull().alias("is_logged"),
            F.abs(col(feature) - col(recomputed_col) if diff is None else diff).alias(
                "gap"
            ),
        )

    comparisons = array(
        compare_feature("orders_30d", "num_orders_30d"),
        compare_feature("avg_order_value", "avg_amount_60d"),
        compare_feature(
            "last_order_ts",
            "order_before",
            days_between("order_before", "last_order_ts"),
        ),
    )
    comparison_df = joined_df.select(
        utc_month("as_of_ts").alias("month"), inline(comparisons)
    )
    return comparison_df.groupBy("month", "feature").agg(
        count("*").alias("n_snapshots"),
        expr("count_if(is_published AND NOT is_logged) AS n_only_published"),
        expr("count_if(is_logged AND NOT is_published) AS n_only_log"),
        count("gap").alias("n_both"),
        count_if(col("gap") > SKEW_TOLERANCE).alias("n_different"),
        avg("gap").alias("mean_gap"),
    )


def _split_size(side: str) -> Column:
    return col(f"{side}_before") + col(side) + col(f"{side}_after")


def _empirical_cdf(side: str) -> Column:
    return try_divide(col(f"{side}_before") + col(side), _split_size(side))


def _median(side: str) -> Column:
    """Return an aggregate for the split's exact median: the mean of its one or two middle values."""
    max_tail_count = F.greatest(f"{side}_before", f"{side}_after")
    is_middle_value = (col(side) > 0) & (2 * max_tail_count <= _split_size(side))
    return avg(when(is_middle_value, col("value"))).alias(f"median_{side}")
