"""Queries that normalize event logs and derive anchors and event histories from them."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit, posexplode

from lapsewise.operators import anchors
from lapsewise.operators.events import purchases
from lapsewise.operators.profiling import missing_time_report
from lapsewise.operators.quantiles import approx_quantiles
from lapsewise.plans import events as jobs
from lapsewise.plans.features import write_entity_sample
from lapsewise.queries import data_folder as data
from lapsewise.sources.scratch import materialize, new_scratch_path
from lapsewise.sources.tables import read_table

logger = logging.getLogger(__name__)

TIME_COLUMNS = {
    "activity_log": "event_ts",
    "entity_anchors": "as_of_ts",
    "stat_snapshots": "event_ts",
    "churn_examples": "event_timestamp",
}

# The quintile edges, the median and the big-spender threshold.
SPEND_PERCENTILES = (20, 40, 50, 60, 80, 90)


def normalize_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize a feed with string timestamps and no purchase flag, dropping unparseable rows."""
    output_dir = new_scratch_path(spark, "ingest")
    return jobs.ingest_event_feed(
        spark, data.path(data_dir, "event_feed"), output_dir
    ).table


def normalize_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize a log with timezone-naive timestamps, identifying purchases by event type."""
    is_purchase = col("event_type") == "purchase"
    return jobs.read_typed_events(
        spark, data.path(data_dir, "events"), is_purchase
    ).table


def invalid_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and users that would be dropped for missing timestamps, per input table."""
    reports = (
        missing_time_report(
            read_table(spark, data.path(data_dir, table)), time_col
        ).select(lit(table).alias("source"), "*")
        for table, time_col in TIME_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, reports)


def lifetime_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's lifetime purchase count, mean amount and latest event time."""
    output_dir = new_scratch_path(spark, "rollup")
    return jobs.build_lifetime_rollup(
        spark, data.path(data_dir, "activity_log"), output_dir
    ).table


def nth_from_last_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last, penultimate and third-from-last event times; log fallback counts."""
    anchors_df = materialize(
        anchors.nth_last_event_anchors(data.events(spark, data_dir), [1, 2, 3])
    )
    fallback_counts = dict(anchors_df.where("fell_back").groupBy("n").count().collect())
    logger.info("users with too few events, by n: %s", fallback_counts)
    return anchors_df


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's events up to and including the penultimate one, with each event's age."""
    return anchors.history_as_of(data.events(spark, data_dir), anchors.PENULTIMATE)


def sample_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 users with their latest event time."""
    population = anchors.last_event_anchor(data.events(spark, data_dir))
    return write_entity_sample(population, new_scratch_path(spark, "sample"))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the purchase amounts in a single pass."""
    quantiles_df = purchases(data.events(spark, data_dir)).agg(
        count("order_value").alias("n_values"),
        approx_quantiles("order_value", [pct / 100 for pct in SPEND_PERCENTILES]).alias(
            "values"
        ),
    )
    exploded_df = quantiles_df.select(
        "*", posexplode(lit(list(SPEND_PERCENTILES))).alias("index", "pct")
    )
    return exploded_df.select(
        col("pct").cast("long").alias("quantile_pct"),
        "n_values",
        get("values", "index").alias("approx_value"),
    )
