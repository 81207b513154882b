"""Block-based gradient boosting for large training sets, producing the same trees as MLlib.

MLlib traverses several objects per row at every level of every tree. Here each level is one Spark
job: tasks aggregate blocks of binned rows into histograms, a shuffle merges them by feature, and
only each feature's best splits are collected to the driver. Bin edges come from MLlib, and the
result is an MLlib model.
"""

import json
import math
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, raise_error

from lapsewise.models import histograms
from lapsewise.sources import files
from lapsewise.sources.scratch import new_scratch_path

# Target task size, given enough data. Task overhead is comparable to aggregating millions of bins.
BINS_PER_TASK = 3_000_000
# Each task shuffles a set of histograms and reports to the driver at every level. Once every core
# has a task, grow tasks to this size before adding more.
MAX_BINS_PER_TASK = 200_000_000
# Computing a row's node and target costs about as much as aggregating this many bins.
BINS_PER_ROW_VISIT = 8
FEATURES_PER_TASK = 8
BATCHES_PER_BLOCK = 8
BLOCKS_PER_MERGE = 32
TREES_PER_CHECKPOINT = 20

_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_TREE_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: long, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


class BlockBoosting:
    """Trains boosted trees with an MLlib estimator's params on checkpointed, unweighted rows."""

    def __init__(self, estimator: GBTClassifier | GBTRegressor, rows: DataFrame):
        self.estimator, self.rows = estimator, rows
        self.loss = estimator.getLossType()
        self.edges = _find_bin_edges(estimator, rows)

    def grow(self) -> Iterator[np.ndarray]:
        """Train and yield one tree at a time. Close the iterator to stop early."""
        with self.blocks_of(self.rows, merge=True) as blocks:
            tree = self._grow_tree(blocks, loss=None)
            yield tree
            prev_blocks = blocks
            try:
                for n_trees, weight in enumerate(self._weights()[:-1], start=1):
                    prev_blocks, blocks = blocks, blocks.map(
                        partial(histograms.add_tree, tree, weight)
                    )
                    blocks.persist(_STORAGE_LEVEL)
                    if n_trees % TREES_PER_CHECKPOINT == 0:
                        blocks.checkpoint()
                    tree = self._grow_tree(blocks, self.loss)
                    prev_blocks.unpersist()
                    yield tree
            finally:
                prev_blocks.unpersist()
                blocks.unpersist()

    @contextmanager
    def blocks_of(self, rows: DataFrame, merge: bool = False) -> Iterator[RDD]:
        """Bin rows using the training bin edges and persist the blocks until the context exits.

        With ``merge``, each task collapses duplicate rows into weighted rows.
        """
        edges = self.edges
        label = col("label").cast("double")

        def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in batched(batches, BATCHES_PER_BLOCK):
                vectors, labels = pa.Table.from_batches(group).columns
                values = (
                    vectors.combine_chunks()
                    .flatten()
                    .to_numpy()
                    .reshape(-1, len(edges))
                )
                block = histograms.build_block(values, labels.to_numpy(), edges)
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        def merge_duplicates(
            partition: Iterator[histograms.Block],
        ) -> Iterator[histograms.Block]:
            for group in batched(partition, BLOCKS_PER_MERGE):
                yield from histograms.merge_duplicate_rows(group)

        n_bins = rows.count() * (len(edges) + BINS_PER_ROW_VISIT)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = _task_count(rows.rdd.getNumPartitions(), n_bins, n_cores)
        label = coalesce(label, raise_error("a row has no label"))
        serialized_df = rows.select(
            vector_to_array(self.estimator.getFeaturesCol()).alias("values"),
            (2 * label - 1 if self.loss == "logistic" else label).alias("label"),
        ).mapInArrow(bin_batches, "block binary")
        blocks = serialized_df.coalesce(n_tasks).rdd.map(
            lambda row: pickle.loads(row.block)
        )
        blocks = blocks.mapPartitions(merge_duplicates) if merge else blocks
        blocks.persist(_STORAGE_LEVEL).checkpoint()
        try:
            yield blocks
        finally:
            blocks.unpersist()

    @contextmanager
    def losses_on(
        self, rows: DataFrame
    ) -> Iterator[Callable[[Sequence[np.ndarray]], list[float]]]:
        """Yield a function that returns the mean loss on ``rows`` after each tree in a list.

        The list must be append-only: scores are cached between calls, so each tree is applied once.
        """
        n_rows = rows.count()
        mean_losses = []
        scored_rdds = []

        def evaluate_losses(trees: Sequence[np.ndarray]) -> list[float]:
            new_trees = trees[len(mean_losses) :]
            weights = self._weights()[len(mean_losses) :]
            prev_blocks = scored_rdds[-1].keys() if scored_rdds else blocks
            scored_rdd = prev_blocks.map(
                partial(histograms.add_trees, new_trees, weights, self.loss)
            )
            scored_rdds.append(scored_rdd.persist(_STORAGE_LEVEL))
            if len(scored_rdds) % TREES_PER_CHECKPOINT == 0:
                scored_rdd.checkpoint()
            mean_losses.extend((scored_rdd.values().sum() / n_rows).tolist())
            (scored_rdds[-2] if len(scored_rdds) > 1 else blocks).unpersist()
            return list(mean_losses)

        with self.blocks_of(rows) as blocks:
            try:
                yield evaluate_losses
            finally:
                for scored_rdd in scored_rdds[-2:]:
                    scored_rdd.unpersist()

    def model(
        self, trees: Sequence[np.ndarray]
    ) -> GBTClassificationModel | GBTRegressionModel:
        """Convert the trees to an MLlib model.

        The model cannot be constructed directly, so write it in MLlib's format and load it back.
        """
        spark = self.rows.sparkSession
        model_cls = (
            GBTClassificationModel if self.loss == "logistic" else GBTRegressionModel
        )
        params = {
            param.name: value
            for param, value in self.estimator.extractParamMap().items()
        }
        metadata = {
            "class": f"{model_cls.__module__}.{model_cls.__name__}".replace(
                "pyspark", "org.apache.spark"
            ),
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": self.estimator.uid,
            "paramMap": params,
            "defaultParamMap": {},
            "numFeatures": len(self.edges),
            "numTrees": len(trees),
        }
        tree_class = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
        tree_metadata = json.dumps(metadata | {"class": tree_class, "paramMap": {}})
        tree_rows = [
            (i, tree_metadata, weight) for i, weight in enumerate(self._weights())
        ]
        node_rows = [
            (i, node)
            for i, tree in enumerate(trees)
            for node in self._saved_nodes(tree)
        ]

        path = new_scratch_path(spark, "trees")
        for subdir, file_format, schema, records in (
            ("metadata", "text", "value string", [(json.dumps(metadata),)]),
            (
                "treesMetadata",
                "parquet",
                _TREE_METADATA_SCHEMA,
                tree_rows[: len(trees)],
            ),
            ("data", "parquet", _TREE_NODES_SCHEMA, node_rows),
        ):
            df = spark.createDataFrame(
                spark.sparkContext.parallelize(records, 1), schema
            )
            df.write.save(files.join(path, subdir), file_format)
        return model_cls.load(path)

    def _weights(self) -> list[float]:
        """Return tree weights: 1 for the first tree, which fits the labels, then the step size."""
        return [1.0] + [self.estimator.getStepSize()] * (
            self.estimator.getMaxIter() - 1
        )

    def _grow_tree(self, blocks: RDD, loss: str | None) -> np.ndarray:
        tree = np.array([histograms.make_leaf(1j)], histograms.NODE_DTYPE)
        n_open = 1
        levels = []
        for depth in range(self.estimator.getMaxDepth()):
            children = []
            levels.append(self._level_sums(blocks, tree.copy(), n_open, depth, loss))
            splits_by_node = zip(*self._best_cuts(levels, tree))
            for node_id, splits in enumerate(splits_by_node, start=len(tree) - n_open):
                feature = histograms.argmax_with_tolerance(
                    np.array([gain for gain, *_ in splits])
                )
                gain, split_bin, left, right = splits[feature]
                tree[node_id] = node = histograms.make_leaf(left + right)
                # Rounding error can produce a nonzero gain even when all targets are equal.
                if gain > sys.float_info.epsilon:
                    tree[node_id] = (
                        len(tree) + len(children),
                        feature,
                        split_bin,
                        gain,
                        *node[-2:],
                    )
                    children += [
                        histograms.make_leaf(left),
                        histograms.make_leaf(right),
                    ]
            if not children:
                break
            tree = np.append(tree, np.array(children, histograms.NODE_DTYPE))
            n_open = len(children)
        return tree

    def _level_sums(
        self, blocks: RDD, tree: np.ndarray, n_open: int, depth: int, loss: str | None
    ) -> RDD:
        """Compute per-task histograms for the tree's last level, partitioned by feature."""
        n_bins = [len(feature_edges) + 1 for feature_edges in self.edges]
        build_histograms = partial(
            histograms.level_histograms, tree, n_open, n_bins, loss
        )
        freeze_imports = histograms.freeze_imports

        def aggregate_partition(
            task_id: int, partition: Iterator[histograms.Block]
        ) -> list[tuple]:
            freeze_imports()
            return [
                (feature, (depth, task_id, hist))
                for feature, hist in enumerate(build_histograms(partition))
            ]

        n_tasks = math.ceil(len(n_bins) / FEATURES_PER_TASK)
        return blocks.mapPartitionsWithIndex(aggregate_partition).partitionBy(n_tasks)

    def _best_cuts(self, levels: Sequence[RDD], tree: np.ndarray) -> list:
        """Return each feature's best split for every node in the tree's last level.

        The level RDDs are co-partitioned, so earlier levels are read from their shuffle files.
        """
        min_leaf_rows = self.estimator.getMinInstancesPerNode()
        n_levels = len(levels)
        # Referencing the module in the closure would pickle the whole module for every job.
        best_cuts = histograms.best_cuts
        last_level = histograms.last_level

        def find_best_splits(partial_histograms: Iterator[tuple]) -> list[tuple]:
            level_totals = [0] * n_levels
            # Sum in task order so that floating-point rounding is deterministic.
            for depth, _, histogram in sorted(partial_histograms):
                level_totals[depth] += histogram
            return best_cuts(last_level(tree, level_totals), min_leaf_rows)

        splits = (
            reduce(RDD.union, levels)
            .groupByKey(levels[0].getNumPartitions())
            .mapValues(find_best_splits)
        )
        return [node_splits for _, node_splits in sorted(splits.collect())]

    def _saved_nodes(self, tree: np.ndarray) -> Iterator[tuple]:
        """Yield nodes in MLlib's persistence format. Variance is unused, so it is left as NaN."""
        for node_id, (left, feature, split_bin, gain, value, n_rows) in enumerate(
            tree.tolist()
        ):
            right, threshold = (
                (left + 1, [float(self.edges[feature][split_bin])])
                if left >= 0
                else (-1, [])
            )
            stats = [float(n_rows), value * n_rows, math.nan]
            yield node_id, value, math.nan, stats, n_rows, gain, left, right, (
                feature,
                threshold,
                -1,
            )


def _task_count(n_partitions: int, n_bins: int, n_cores: int) -> int:
    """Choose the task count for equally sized partitions holding ``n_bins`` bins in total."""
    min_per_task, max_per_task = (
        max(size * n_partitions // n_bins, 1)
        for size in (BINS_PER_TASK, MAX_BINS_PER_TASK)
    )
    return math.ceil(
        n_partitions
        / min(max(math.ceil(n_partitions / n_cores), min_per_task), max_per_task)
    )


def _find_bin_edges(
    estimator: GBTClassifier | GBTRegressor, rows: DataFrame
) -> list[np.ndarray]:
    """Get the estimator's candidate split thresholds via JVM methods PySpark does not expose."""
    jvm = rows.sparkSession._jvm

    def get_scala_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    n_classes = jvm.scala.Option.apply(
        2 if isinstance(estimator, GBTClassifier) else None
    )
    instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
        estimator._to_java(), rows._jdf, n_classes
    )
    strategy = get_scala_object("mllib.tree.configuration.Strategy").defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(estimator.getMaxBins())
    metadata = get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    random_forest = get_scala_object("ml.tree.impl.RandomForest")
    splits = random_forest.findSplits(instances, metadata, estimator.getSeed())
    return [
        np.array([split.threshold() for split in feature_splits])
        for feature_splits in splits
    ]
