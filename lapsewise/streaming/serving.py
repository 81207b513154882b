"""Streaming jobs for serving: online features, lookups, scoring and model quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lapsewise.functions.times import add_days, days_between, utc_date
from lapsewise.models.churn_model import ChurnModel
from lapsewise.operators.events import drop_invalid_timestamps
from lapsewise.operators.feature_view import (
    USER_STATS,
    FeatureView,
    point_in_time_lookup,
)
from lapsewise.operators.joins import filter_to_user_time_range
from lapsewise.operators.metrics import brier, confusion_counts, filter_evaluable_rows
from lapsewise.plans.serving import ServingTable
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import read_table
from lapsewise.sources.versioned import LoadId, VersionedTable
from lapsewise.streaming import io
from lapsewise.streaming.io import AVAILABLE_NOW, TriggerConfig

# For batches below this fraction of the snapshot row count, prefilter snapshots before the join.
SMALL_BATCH_FRACTION = 0.25


def maintain_serving_table(
    spark: SparkSession,
    snapshots_dir: str,
    table_path: str,
    view: FeatureView = USER_STATS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stream snapshots into a ``ServingTable``. Replayed or late ones never replace newer ones."""
    serving_table = ServingTable(spark, table_path, view)
    snapshots = io.read_file_stream(spark, snapshots_dir, view.schema, pace)
    return io.for_each_batch(
        snapshots,
        lambda batch_df, _: serving_table.materialize(batch_df),
        table_path,
        pace,
    )


def look_up_features(
    spark: SparkSession,
    anchors_dir: str,
    snapshots_path: str,
    table_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    view: FeatureView = USER_STATS,
) -> StreamingQuery:
    """Append entity rows to a ``VersionedTable`` with point-in-time features and feature age."""
    snapshots = read_table(spark, snapshots_path)
    output_table = VersionedTable(spark, table_path)
    view.check(snapshots)
    n_snapshots = snapshots.count()

    def enrich_batch(entities: DataFrame, load_id: LoadId) -> None:
        lookup_df = snapshots
        if entities.count() < n_snapshots * SMALL_BATCH_FRACTION:
            ttl_range = add_days("as_of_ts", -view.ttl_days), col("as_of_ts")
            lookup_df = materialize(
                filter_to_user_time_range(lookup_df, view.time, entities, *ttl_range)
            )
        enriched_df = point_in_time_lookup(entities, lookup_df, view)
        output_table.append(
            enriched_df.withColumn("age_days", days_between("snapshot_ts", "as_of_ts")),
            load_id,
        )

    entities = io.read_file_stream(spark, anchors_dir, io.ANCHOR_SCHEMA, pace)
    return io.for_each_batch(entities, enrich_batch, table_path, pace)


def score_rows(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    model_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score input rows with a saved model and append the results to ``predictions``."""
    input_df = io.read_file_stream(spark, input_dir, schema, pace)
    scored_df = (
        ChurnModel.load(spark, model_path)
        .score(input_df)
        .select("user_id", "score", "predicted")
    )
    return io.append_to_parquet(scored_df, output_dir, "predictions", pace)


def maintain_model_quality(
    spark: SparkSession,
    scores_dir: str,
    table_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert confusion counts and Brier scores per model and UTC day into a ``VersionedTable``."""
    scores = filter_evaluable_rows(
        io.read_file_stream(spark, scores_dir, io.SCORE_SCHEMA, pace)
    )
    daily_metrics = (
        drop_invalid_timestamps(scores, "scored_ts")
        .groupBy("model_name", utc_date("scored_ts").alias("score_day"))
        .agg(*confusion_counts(), brier())
    )
    table = VersionedTable(spark, table_path, keys=["model_name", "score_day"])
    return io.upsert_aggregate(daily_metrics, table, pace)
