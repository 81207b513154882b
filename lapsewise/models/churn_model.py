"""A fitted churn model that bundles preprocessing, trees and calibration into one artifact."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, count, desc, row_number, size

from lapsewise.errors import InputError, TrainingError
from lapsewise.models.boosting import FEATURES_COL, GBTModel
from lapsewise.models.preparation import Preparation
from lapsewise.operators import calibration
from lapsewise.operators.columns import aggregate_per_column
from lapsewise.operators.metrics import DECISION_THRESHOLD, predicted
from lapsewise.sources import files
from lapsewise.sources.reports import create_local_df

METADATA_DIR = "descriptions"
FEATURE_LIST_FILE = "feature_list.json"

_GBT_MODEL_CLASSES = {
    "classifier": GBTClassificationModel,
    "regressor": GBTRegressionModel,
}


@dataclass(frozen=True)
class Curve:
    """A fitted calibration curve, holding one output row of ``fit_sigmoid`` or ``fit_isotonic``."""

    method: Literal["sigmoid", "isotonic"]
    parameters: dict[str, Any]

    @classmethod
    def fit(cls, scores: DataFrame, method: Literal["sigmoid", "isotonic"]) -> "Curve":
        if method == "sigmoid":
            return cls(method, calibration.fit_sigmoid(scores).first().asDict())
        max_knots = calibration.MAX_BROADCAST_KNOTS
        curve = (
            calibration.fit_isotonic(scores).where(size("knots") <= max_knots).first()
        )
        if curve is None:
            raise TrainingError(
                f"the isotonic curve has over {max_knots} knots, too many for a model"
            )
        return cls(method, curve.asDict())

    def apply(self, scores: DataFrame) -> DataFrame:
        if self.method == "sigmoid":
            calibrate = calibration.apply_sigmoid
            schema = "slope double, intercept double"
        else:
            calibrate = calibration.apply_isotonic
            schema = "knots array<double>, levels array<double>"
        return calibrate(
            scores, create_local_df(scores.sparkSession, [self.parameters], schema)
        )


@dataclass(frozen=True)
class EnsembleMember:
    """A GBT model and its optional calibration curve."""

    trees: GBTModel
    curve: Curve | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column to a DataFrame that contains the assembled feature vector."""
        if isinstance(self.trees, GBTRegressionModel):
            scored_df = self.trees.transform(df, {self.trees.predictionCol: "score"})
        else:
            output_cols = {
                "probabilityCol": "score",
                "rawPredictionCol": "",
                "predictionCol": "",
            }
            params = {
                self.trees.getParam(name): column
                for name, column in output_cols.items()
            }
            scored_df = self.trees.transform(df, params)
            scored_df = scored_df.withColumn("score", vector_to_array("score")[1])
        if self.curve is None:
            return scored_df
        return (
            self.curve.apply(scored_df)
            .drop("score")
            .withColumnRenamed("calibrated", "score")
        )


@dataclass(frozen=True)
class ChurnModel:
    """Scores raw feature rows by averaging the scores of its ensemble members."""

    preparation: Preparation
    members: Sequence[EnsembleMember]

    @property
    def features(self) -> list[str]:
        return self.preparation.names

    def score(self, df: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
        """Add ``member_scores``, their mean ``score`` and ``predicted`` (batch or streaming)."""
        scored_df = self.preparation.assemble(df, FEATURES_COL).drop("score")
        score_cols = [f"_score_{index}" for index in range(len(self.members))]
        for member, score_col in zip(self.members, score_cols):
            scored_df = member.score(scored_df).withColumnRenamed("score", score_col)
        mean_score = sum(map(col, score_cols[1:]), col(score_cols[0])) / len(score_cols)
        scored_df = scored_df.withColumns(
            {"member_scores": array(*score_cols), "score": mean_score}
        )
        return scored_df.withColumn("predicted", predicted(threshold=threshold)).drop(
            FEATURES_COL, *score_cols
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write each GBT model to its own directory, then publish metadata that references them.

        Loading uses the latest metadata version, so an interrupted save leaves the previous model
        intact. The feature list is a copy for other jobs and is not needed for loading.
        """
        member_metadata = [
            {
                "kind": (
                    "regressor"
                    if isinstance(member.trees, GBTRegressionModel)
                    else "classifier"
                ),
                "folder": files.unique_name("trees"),
                "curve": member.curve and vars(member.curve),
            }
            for member in self.members
        ]
        for member, entry in zip(self.members, member_metadata):
            member.trees.save(files.join(path, entry["folder"]))
        metadata = {"features": self.preparation.to_json(), "members": member_metadata}
        files.publish_json_version(spark, metadata, files.join(path, METADATA_DIR))
        files.write_json(spark, self.features, files.join(path, FEATURE_LIST_FILE))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return files.read_latest_json(spark, files.join(path, METADATA_DIR)) is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        metadata = _read_model_metadata(spark, path)
        members = [
            EnsembleMember(
                _GBT_MODEL_CLASSES[entry["kind"]].load(
                    files.join(path, entry["folder"])
                ),
                entry["curve"] and Curve(**entry["curve"]),
            )
            for entry in metadata["members"]
        ]
        return cls(Preparation.from_json(metadata["features"]), members)


def feature_importance(spark: SparkSession, path: str) -> DataFrame:
    """Rank a saved model's features by split count, breaking ties by name.

    Counts come from the saved nodes, whereas MLlib's ``featureImportances`` measures gain. The
    unpartitioned ranking window holds only one row per feature.
    """
    metadata = _read_model_metadata(spark, path)
    nodes_df = spark.read.parquet(
        *(files.join(path, entry["folder"], "data") for entry in metadata["members"])
    )
    splits_df = nodes_df.where("nodeData.leftChild >= 0").selectExpr(
        "nodeData.split.featureIndex AS position"
    )
    feature_names = Preparation.from_json(metadata["features"]).names
    counts_df = aggregate_per_column(
        splits_df, feature_names, count("*").alias("n_splits")
    ).fillna(0)
    rank = row_number().over(Window.orderBy(desc("n_splits"), "column_name"))
    return counts_df.select(
        col("column_name").alias("feature"),
        "n_splits",
        rank.cast("long").alias("importance_rank"),
    )


def _read_model_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    metadata = files.read_latest_json(spark, files.join(path, METADATA_DIR))
    if metadata is None:
        raise InputError(f"no saved model at {path}")
    return metadata
