"""Test that block boosting produces the same models as MLlib at a lower cost."""

import gc
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from lapsewise.models import histograms, training
from lapsewise.models.block_boosting import BlockBoosting
from lapsewise.models.boosting import FEATURES_COL, Boosting
from lapsewise.models.churn_model import ChurnModel, feature_importance
from lapsewise.models.preparation import Preparation
from lapsewise.sources.scratch import checkpoint
from tests.metering import metered
from tests.tables import rows_of

FEATURES = ["signal", "visits", "rare", "flat"]
SMALL_BOOSTING_CONFIG = Boosting(n_trees=4, max_depth=3, min_leaf_rows=40)
ROOT_ONLY_TREE = np.array([histograms.make_leaf(1j)], histograms.NODE_DTYPE)


def make_synthetic_churn_df(spark, n_rows: int):
    """Generate examples where churn depends on ``signal`` and is always 1 if ``visits >= 7``."""
    return spark.range(n_rows).selectExpr(
        "id AS user_id",
        "hash(id) / 2e9 AS signal",
        "nullif(id % 9, 4) AS visits",
        "IF(id % 5 = 0, hash(id, 2), 0) AS rare",
        "3 AS flat",
        "bigint(id % 9 > 6 OR signal / 3 + hash(id, 1) / 2e9 > 0.5) AS label",
    )


def force_block_boosting(monkeypatch) -> None:
    monkeypatch.setattr("lapsewise.models.boosting.MIN_BLOCK_FIT_ROWS", 1)
    monkeypatch.setattr("lapsewise.models.block_boosting.TREES_PER_CHECKPOINT", 2)


def scores(model: ChurnModel, examples_df) -> list[float]:
    return model.score(examples_df).orderBy("user_id").toArrow()["score"].to_pylist()


@pytest.mark.parametrize(
    ("n_rows", "boosting"),
    [
        (80_000, SMALL_BOOSTING_CONFIG),
        (3000, replace(SMALL_BOOSTING_CONFIG, loss="squared", max_bins=400)),
    ],
)
def test_block_boosting_matches_mllib(spark, tmp_path, monkeypatch, n_rows, boosting):
    examples_df = make_synthetic_churn_df(spark, n_rows)
    mllib_model = training.train_classifier(examples_df, FEATURES, boosting)
    mllib_model.save(spark, tmp_path / "plain")

    force_block_boosting(monkeypatch)
    monkeypatch.setattr("lapsewise.models.block_boosting.BINS_PER_TASK", 1)
    monkeypatch.setattr("lapsewise.models.block_boosting.FEATURES_PER_TASK", 2)
    training.train_classifier(examples_df, FEATURES, boosting).save(
        spark, tmp_path / "blocks"
    )
    block_model = ChurnModel.load(spark, tmp_path / "blocks")
    holdout_df = make_synthetic_churn_df(spark, n_rows + 2000).where(
        f"user_id >= {n_rows}"
    )
    assert scores(block_model, holdout_df) == pytest.approx(
        scores(mllib_model, holdout_df), abs=1e-10
    )
    importance_df = feature_importance(spark, tmp_path / "blocks").select(
        "feature", "n_splits"
    )
    n_splits = dict(rows_of(importance_df))
    assert n_splits["flat"] == 0 < min(n_splits["signal"], n_splits["visits"])


def test_large_fit_shuffles_one_record_per_task_feature_and_level(spark, tmp_path):
    n_rows = 750_000
    boosting = Boosting(n_trees=2, max_depth=5)
    with metered(spark, tmp_path / "log") as metrics:
        training.train_classifier(
            make_synthetic_churn_df(spark, n_rows), FEATURES, boosting
        )
    # The row count and bin edge computation shuffle up to 150 records.
    assert 0 < metrics.shuffled_rows - n_rows <= 150 + 2 * 5 * len(FEATURES)


@pytest.mark.parametrize(("loss", "n_trees"), [("squared", 30), ("logistic", 3)])
def test_block_boosting_grows_no_trees_after_early_stopping(
    spark, monkeypatch, loss, n_trees
):
    examples_df = make_synthetic_churn_df(spark, 3000)
    train_args = (
        examples_df.where("user_id >= 600"),
        examples_df.where("user_id < 600"),
        FEATURES,
    )
    boosting = replace(
        SMALL_BOOSTING_CONFIG, n_trees=n_trees, learning_rate=0.9, loss=loss
    )
    mllib_model, expected_curve = training.train_baseline(
        *train_args, boosting, patience=3
    )

    force_block_boosting(monkeypatch)
    grown_trees = []
    original_grow = BlockBoosting.grow
    monkeypatch.setattr(
        BlockBoosting,
        "grow",
        lambda b: (grown_trees.append(t) or t for t in original_grow(b)),
    )
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    block_model, curve = training.train_baseline(*train_args, boosting, patience=3)
    assert len(grown_trees) == len(expected_curve.valid) < 30
    assert curve.train == pytest.approx(expected_curve.train, abs=1e-12)
    assert curve.valid == pytest.approx(expected_curve.valid, abs=1e-12)
    assert scores(block_model, examples_df) == pytest.approx(
        scores(mllib_model, examples_df), abs=1e-10
    )
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_sibling_subtraction_recovers_all_node_histograms():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 10, (2, 1000), np.uint8)
    labels = rng.normal(size=1000)
    blocks = [(bins, labels, np.zeros(1000))]
    n_bins = [10, 10]
    tree = np.array([histograms.make_leaf(1000j)], histograms.NODE_DTYPE)
    node_masks = [np.ones(1000, bool)]
    levels = [histograms.level_histograms(tree, 1, n_bins, None, blocks)[0]]
    for splits in ([(0, 0, 6)], [(1, 1, 1), (2, 1, 7)], [(4, 0, 0), (5, 0, 8)]):
        for node, feature, split_bin in splits:
            tree[node] = len(tree), feature, split_bin, 1.0, 0.0, node_masks[node].sum()
            child_masks = [
                node_masks[node] & (bins[feature] <= split_bin),
                node_masks[node] & (bins[feature] > split_bin),
            ]
            children = [
                histograms.make_leaf(child_mask.sum() * 1j)
                for child_mask in child_masks
            ]
            tree = np.append(tree, np.array(children, histograms.NODE_DTYPE))
            node_masks = node_masks + child_masks
        n_active_nodes = 2 * len(splits)
        levels.append(
            histograms.level_histograms(tree, n_active_nodes, n_bins, None, blocks)[0]
        )
        assert levels[-1].imag.sum() <= 500
        for histogram, mask in zip(
            histograms.last_level(tree, levels),
            node_masks[-n_active_nodes:],
            strict=True,
        ):
            assert (
                histogram.imag.tolist()
                == np.bincount(bins[0, mask], minlength=10).tolist()
            )
            assert histogram.real == pytest.approx(
                np.bincount(bins[0, mask], labels[mask], 10), abs=1e-12
            )
            assert not histogram[histogram.imag == 0].any()


def test_split_tie_breaking_ignores_floating_point_error():
    for last_bin_sum in (0.3, 0.1 + 0.2, 0.3 + 1e-14):
        [(_, split_bin, *_)] = histograms.best_cuts(
            np.array([[0.3 + 2j, 2j, last_bin_sum + 2j]]), 1
        )
        assert split_bin == 0


def test_early_stopping_applies_each_tree_to_validation_set_once(spark, monkeypatch):
    examples_df = make_synthetic_churn_df(spark, 3000)
    n_valid = 600
    train_df = examples_df.where(f"user_id >= {n_valid}")
    valid_df = examples_df.where(f"user_id < {n_valid}")
    n_applied = spark.sparkContext.accumulator(0)
    original_add_tree = histograms.add_tree

    def spy_add_tree(tree, weight, block):
        n_applied.add(int(len(block[1]) == n_valid))
        return original_add_tree(tree, weight, block)

    force_block_boosting(monkeypatch)
    monkeypatch.setattr(histograms, "add_tree", spy_add_tree)
    _, curve = training.train_baseline(
        train_df, valid_df, FEATURES, SMALL_BOOSTING_CONFIG, patience=1
    )
    assert n_applied.value == len(curve.valid) == SMALL_BOOSTING_CONFIG.n_trees


def test_histogram_shuffle_does_not_grow_when_partitions_exceed_cores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lapsewise.models.block_boosting.BINS_PER_TASK", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    examples_df = make_synthetic_churn_df(spark, 3000)
    assembled_df = Preparation.fit(examples_df, FEATURES).assemble(
        examples_df, FEATURES_COL
    )
    shuffle_counts, splits = [], []
    for n_partitions in (2, 8):
        booster = BlockBoosting(
            SMALL_BOOSTING_CONFIG.estimator(),
            checkpoint(assembled_df.repartition(n_partitions)),
        )
        with metered(spark, tmp_path / str(n_partitions)) as metrics:
            splits.append(
                [tree[["left", "feature", "cut"]].tolist() for tree in booster.grow()]
            )
        # Counting the rows shuffles one record per partition.
        shuffle_counts.append(metrics.shuffled_rows - n_partitions)
    assert shuffle_counts[0] == shuffle_counts[1] > 0
    assert splits[0] == splits[1]


@pytest.mark.parametrize(
    ("n_bins", "n_passes"),
    [([255, 2, 255, 6, 1, 20], 2), ([16, 16], 1), ([400, 3, 400, 2], 2)],
)
def test_histograms_aggregate_multiple_features_per_pass(monkeypatch, n_bins, n_passes):
    rng = np.random.default_rng(0)
    values = rng.integers(0, n_bins, (5000, len(n_bins)))
    labels = rng.normal(size=5000)
    block = histograms.build_block(
        values, labels, [np.arange(size - 1) for size in n_bins]
    )
    monkeypatch.setattr(np, "add", Mock(wraps=np.add))
    feature_histograms = histograms.level_histograms(
        ROOT_ONLY_TREE, 1, n_bins, None, [block]
    )
    assert np.add.at.call_count == n_passes
    for [histogram], column, size in zip(
        feature_histograms, values.T, n_bins, strict=True
    ):
        assert histogram.imag.tolist() == np.bincount(column, minlength=size).tolist()
        assert histogram.real == pytest.approx(
            np.bincount(column, labels, size), abs=1e-11
        )


@pytest.mark.parametrize("depth", [0, 3, 8])
def test_add_tree_assigns_leaf_value_to_each_row(depth):
    n_internal = 2**depth - 1
    internal_nodes = [
        (2 * n + 1, (n + 1).bit_length() - 1, 0, 1.0, 0.0, 1) for n in range(n_internal)
    ]
    tree = np.array(
        internal_nodes + [histograms.make_leaf(n + 1j) for n in range(2**depth)],
        histograms.NODE_DTYPE,
    )
    row_ids = np.arange(256)
    block = (
        np.unpackbits(row_ids.astype(np.uint8)[None], axis=0),
        row_ids,
        np.zeros(256),
    )
    assert (
        histograms.add_tree(tree, 1.0, block)[2].tolist()
        == (row_ids >> (8 - depth)).tolist()
    )


def test_pre_aggregates_rows_with_identical_bins_and_label(spark, monkeypatch):
    examples_df = make_synthetic_churn_df(spark, 6000)
    features = ["visits", "flat"]
    boosting = replace(SMALL_BOOSTING_CONFIG, min_leaf_rows=700)
    mllib_model = training.train_classifier(examples_df, features, boosting)
    n_processed_rows = spark.sparkContext.accumulator(0)
    original_targets = histograms.targets

    def spy_targets(loss, labels, scores):
        n_processed_rows.add(len(labels))
        return original_targets(loss, labels, scores)

    force_block_boosting(monkeypatch)
    monkeypatch.setattr(histograms, "targets", spy_targets)
    block_model = training.train_classifier(examples_df, features, boosting)
    n_distinct = examples_df.select(*features, "label").distinct().count()
    assert (
        0 < n_processed_rows.value <= n_distinct * boosting.n_trees * boosting.max_depth
    )
    assert scores(block_model, examples_df) == pytest.approx(
        scores(mllib_model, examples_df), abs=1e-10
    )


def test_workers_exclude_module_objects_from_garbage_collection(spark, monkeypatch):
    n_tasks, n_objects = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_level_histograms = histograms.level_histograms

    def spy_level_histograms(*args):
        n_tasks.add(1)
        n_objects.add(len(gc.get_objects()))
        return original_level_histograms(*args)

    force_block_boosting(monkeypatch)
    monkeypatch.setattr(histograms, "level_histograms", spy_level_histograms)
    training.train_classifier(
        make_synthetic_churn_df(spark, 3000),
        FEATURES,
        replace(SMALL_BOOSTING_CONFIG, n_trees=1),
    )
    assert n_objects.value / n_tasks.value < 15_000
