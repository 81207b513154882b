"""Model tests on synthetic data with a known signal, using ensembles just big enough to fit it."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from lapsewise.errors import InputError, TrainingError
from lapsewise.models import training
from lapsewise.models.boosting import Boosting, find_stopping_point
from lapsewise.models.churn_model import ChurnModel
from lapsewise.models.preparation import Preparation
from lapsewise.operators.metrics import model_quality
from lapsewise.operators.splits import ClassCounts
from lapsewise.plans import end_to_end
from lapsewise.plans import models as jobs
from lapsewise.plans.audits import audit_saved_model
from lapsewise.sources.tables import read_table
from lapsewise.streaming.serving import score_rows
from tests.comparison import assert_tables_equal
from tests.metering import metered
from tests.stops import stopped_at
from tests.tables import (
    EVENTS_SCHEMA,
    NAN,
    collect_by_key,
    day,
    rows_of,
    table,
    write_rows,
)

SMALL_BOOSTING_CONFIG = Boosting(n_trees=3, max_depth=3)
ORDER_COLUMNS = ["event_timestamp", "user_id"]
EXAMPLES_SCHEMA = (
    "user_id long, event_timestamp timestamp, signal double, noise double, flat long,"
    " leak long, churn long"
)


def make_synthetic_churn_rows(n_rows: int) -> list[tuple]:
    """Generate rows whose churn probability increases with ``signal``.

    ``leak`` is a copy of the label, and some rows contain null or NaN values.
    """
    rng, rows = np.random.default_rng(5), []
    for user_id in range(n_rows):
        signal = rng.normal()
        label = int(rng.random() < 1 / (1 + np.exp(-2.5 * signal)))
        event_ts = None if user_id % 97 == 0 else day(user_id % 300)
        rows.append(
            (
                user_id,
                event_ts,
                {0: None, 1: NAN}.get(user_id % 40, signal),
                rng.random(),
                3,
                label,
                label,
            )
        )
    return rows


@pytest.fixture(scope="module")
def examples_path(tmp_path_factory):
    return write_rows(
        tmp_path_factory.mktemp("examples") / "rows.parquet",
        EXAMPLES_SCHEMA,
        make_synthetic_churn_rows(3000),
    )


@pytest.fixture(scope="module")
def baseline(spark, examples_path, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("baseline")
    boosting = Boosting(n_trees=20, max_depth=3, learning_rate=0.5, loss="squared")
    return (
        jobs.train_baseline_model(
            spark, examples_path, output_dir, boosting=boosting, patience=3
        ),
        output_dir,
    )


def test_default_settings():
    for boosting in (training.BASELINE_BOOSTING, training.CLASSIFIER_BOOSTING):
        assert boosting == replace(
            boosting, n_trees=300, max_depth=6, min_leaf_rows=5, seed=42
        )
    assert (
        training.CROSS_VALIDATION_BOOSTING.n_trees,
        training.EARLY_STOPPING_PATIENCE,
    ) == (200, 50)
    assert Boosting().relaxed_for(ClassCounts(100, 10), 4).min_leaf_rows == 5
    assert Boosting().relaxed_for(ClassCounts(100, 9), 4).min_leaf_rows == 1
    assert Boosting().relaxed_for(ClassCounts(100, 10), 3).min_leaf_rows == 1


@pytest.mark.parametrize(
    ("losses", "stop"),
    [([3, 2, 2, 2, 1], 4), ([3, 4, 2, 5, 1, 6], None), ([1, 2, 3], 3), ([1], None)],
)
def test_patience_counts_from_first_minimum_loss(losses, stop):
    assert find_stopping_point(losses, patience=2) == stop


@pytest.mark.parametrize(
    ("negatives", "positives", "method"),
    [
        (9, 49, "sigmoid_cv"),
        (9, 50, "sigmoid"),
        (9, 199, "sigmoid"),
        (9, 200, "isotonic"),
        (0, 900, "sigmoid_cv"),
    ],
)
def test_calibration_method_depends_on_holdout_class_counts(
    negatives, positives, method
):
    assert (
        training.choose_calibration_method(ClassCounts(negatives, positives)) == method
    )


def test_preparation_interpolates_quantiles_and_only_centres_zero_iqr_columns(spark):
    columns = [
        [1, 2, 3, 4, 5, 10],
        [0, 0, 0, 0, 0, 9],
        [4, 6, None, NAN, None, None],
        [None] * 6,
    ]
    rows = [(*row, row[2]) for row in zip(*columns)]
    train_df = table(
        spark,
        "wide double, narrow double, gaps double, empty double, num_gaps double",
        rows,
    )
    preparation = Preparation.fit(
        train_df, train_df.columns, impute="median", scale=True
    )
    assert [(f.fill, f.centre, f.divisor) for f in preparation.features] == [
        (3.5, 3.5, 2.5),
        (0, 0, 1),
        (5, 5, 1),
        (0, 0, 1),
        (0, 0, 3),
    ]
    reloaded = Preparation.from_json(preparation.to_json())
    assert rows_of(reloaded.transform(train_df))[-1] == (2.6, 9, 0, 0, 0)


def test_baseline_selects_features_and_reports_metrics(baseline):
    result, output_dir = baseline
    report = json.loads((output_dir / "baseline_report.json").read_text())
    assert report["dropped_features"] == {
        "flat": "near_constant",
        "leak": "leak_by_threshold",
    }
    assert json.loads(
        (output_dir / "baseline_model/feature_list.json").read_text()
    ) == [
        "signal",
        "noise",
    ]
    assert 0.8 < report["validation"]["auc"] < 0.95
    assert report["importance"][0]["feature"] == "signal"
    assert (
        0
        < sum(row["n_splits"] for row in report["importance"])
        <= 7 * report["best_size"]
    )
    assert result.table.count() == report["class_balance"]["valid"]["n_rows"]


def test_baseline_scores_with_best_iteration(baseline):
    result, _ = baseline
    losses = result.report["loss"]
    best_size = result.report["best_size"]
    assert len(losses["valid"]) == len(losses["train"]) == best_size + 3
    assert losses["train"][-1] < losses["train"][0]
    mse = result.table.agg(avg((col("score") - col("label")) ** 2)).first()[0]
    assert mse == pytest.approx(min(losses["valid"]), abs=1e-12)


def test_reloaded_model_reproduces_scores(spark, baseline, examples_path, tmp_path):
    result, output_dir = baseline
    scored_df = jobs.score_table(
        spark, examples_path, output_dir / "baseline_model", tmp_path
    ).table
    assert scored_df.where("score IS NOT NULL AND NOT isnan(score)").count() == 3000
    assert_tables_equal(
        scored_df.join(result.table, "user_id", "semi"), result.table.drop("label")
    )

    audit = audit_saved_model(
        spark, examples_path, output_dir / "baseline_model"
    ).table.first()
    assert (
        audit.n_rows == 3000
        and audit.auc > 0.8
        and list(audit[2:7]) == sorted(audit[2:7])
    )


def test_missing_model_is_reported_by_audit_but_raises_on_load(
    spark, examples_path, tmp_path
):
    audit = audit_saved_model(spark, examples_path, tmp_path)
    assert audit.report == {"model_found": False} and audit.table.isEmpty()
    with pytest.raises(InputError, match="no saved model"):
        ChurnModel.load(spark, tmp_path)


@pytest.mark.parametrize(
    ("n_rows", "method"), [(400, "sigmoid_cv"), (1200, "sigmoid"), (3000, "isotonic")]
)
def test_saved_calibrated_model_matches_batch_scores_in_streaming(
    spark, tmp_path, n_rows, method
):
    rows = make_synthetic_churn_rows(n_rows)
    source_dir = tmp_path / "inbox"
    path = write_rows(tmp_path / "examples.parquet", EXAMPLES_SCHEMA, rows)
    result = jobs.calibrate_churn_model(
        spark,
        path,
        tmp_path,
        ["flat", "signal", "gone"],
        boosting=SMALL_BOOSTING_CONFIG,
    )
    report = json.loads((tmp_path / "calibration_report.json").read_text())
    assert report["method"] == method
    assert (report["features_used"], report["dropped_features"]) == (
        ["signal"],
        ["flat"],
    )
    assert (
        min(report["auc_before"], report["auc_after"]) > 0.75
        and report["brier_after"] < 0.2
    )
    assert report["prob_pred"] == sorted(report["prob_pred"])

    for batch_id in range(2):
        write_rows(
            source_dir / f"{batch_id}.parquet", EXAMPLES_SCHEMA, rows[batch_id::2]
        )
        model_path = tmp_path / "calibrated_model"
        score_rows(
            spark, source_dir, "user_id long, signal double", model_path, tmp_path
        ).awaitTermination()
    streamed_df = read_table(spark, tmp_path / "predictions").drop("predicted")
    assert streamed_df.where("score BETWEEN 0 AND 1").count() == n_rows
    assert_tables_equal(
        streamed_df.join(result.table, "user_id", "semi"), result.table.drop("label")
    )


def test_classifier_ignores_row_order_and_requires_both_classes(spark, examples_path):
    examples_df = jobs.read_examples(spark, examples_path)
    shuffled_df = examples_df.repartition(5, "noise")
    score_dfs = [
        training.train_classifier(train_df, ["signal", "noise"], SMALL_BOOSTING_CONFIG)
        .score(examples_df)
        .select("user_id", "score")
        for train_df in (examples_df, shuffled_df)
    ]
    assert rows_of(score_dfs[0]) == rows_of(score_dfs[1])
    with pytest.raises(TrainingError, match="both classes"):
        training.train_classifier(
            examples_df.where("label = 1"), ["signal"], SMALL_BOOSTING_CONFIG
        )


def test_class_balancing_increases_minority_class_predictions(spark, examples_path):
    imbalanced_df = jobs.read_examples(spark, examples_path).where(
        "label = 0 OR user_id % 8 = 0"
    )
    unweighted_df, weighted_df = (
        training.train_classifier(
            imbalanced_df,
            ["signal"],
            replace(SMALL_BOOSTING_CONFIG, balance_classes=balance),
        ).score(imbalanced_df)
        for balance in (False, True)
    )
    assert (
        weighted_df.where("predicted = 1").count()
        > 2 * unweighted_df.where("predicted = 1").count()
    )


def test_training_fails_without_usable_input(spark, tmp_path):
    path = write_rows(
        tmp_path / "examples.parquet", EXAMPLES_SCHEMA, make_synthetic_churn_rows(200)
    )
    with pytest.raises(TrainingError, match="too flat"):
        jobs.calibrate_churn_model(spark, path, tmp_path, ["flat"])
    with pytest.raises(TrainingError, match="no feature is left"):
        training.screen_features(jobs.read_examples(spark, path), ["flat", "leak"])
    with pytest.raises(TrainingError, match="no feature is left"):
        training.screen_features(jobs.read_examples(spark, path), ["flat"])
    with pytest.raises(InputError, match="as_of_ts"):
        jobs.train_baseline_model(spark, path, tmp_path, time="as_of_ts")
    with pytest.raises(InputError, match="gone"):
        jobs.cross_validate(spark, path, ["signal", "gone"])


def test_cross_validation_never_trains_on_future_rows(spark):
    # The signal is inverted in the last sixth, so only a model with leakage could score well there.
    rows = [
        (n, day(n), float(n % 2), 0.0, 0, 0, (n + (n >= 500)) % 2) for n in range(600)
    ]
    examples_df = table(spark, EXAMPLES_SCHEMA, rows).withColumnRenamed(
        "churn", "label"
    )
    folds = rows_of(
        training.time_series_cv(
            examples_df, ["signal"], ORDER_COLUMNS, SMALL_BOOSTING_CONFIG
        )
    )
    assert folds == [
        (fold, 100 * (fold + 1), 100, 50, float(fold < 4), 0.8) for fold in range(5)
    ]
    assert training.time_series_cv(
        examples_df.limit(5), ["signal"], ORDER_COLUMNS, SMALL_BOOSTING_CONFIG
    ).isEmpty()


def write_purchase_log(path, n_users: int = 900) -> str:
    """Write a log with a mean purchase interval of 7 days for even user IDs and 70 for odd ones."""
    rng, rows = np.random.default_rng(6), []
    for user_id in range(n_users):
        interval_days = rng.exponential(7 if user_id % 2 == 0 else 70, 8)
        rows += [
            (user_id, day(offset), 1, float(rng.integers(5, 90)))
            for offset in user_id % 200 - interval_days.cumsum()
        ]
    return write_rows(path, EVENTS_SCHEMA, [*rows, (0, None, 1, 1.0)])


def test_churn_pipeline_resumes_after_crash(spark, tmp_path):
    log_path = write_purchase_log(tmp_path / "log.parquet")
    output_dir = tmp_path / "output"
    with stopped_at("_progress", skip=2):
        end_to_end.churn_end_to_end(spark, log_path, output_dir, SMALL_BOOSTING_CONFIG)
    result = end_to_end.churn_end_to_end(
        spark, log_path, output_dir, SMALL_BOOSTING_CONFIG
    )
    assert result.report == {"stages_run": ["training_set", "model", "probabilities"]}
    assert end_to_end.churn_end_to_end(
        spark, log_path, output_dir, SMALL_BOOSTING_CONFIG
    ).report == {"stages_run": []}

    assert result.table.where("churn_probability BETWEEN 0 AND 1").count() == 900
    validation_df = result.table.where("split = 'valid'").withColumnRenamed(
        "churn_probability", "score"
    )
    assert 0.75 < model_quality(validation_df).first().auc < 0.97
    features_used = json.loads((output_dir / "calibration_report.json").read_text())[
        "features_used"
    ]
    assert not {"user_id", "days_to_next", "label"} & set(features_used)


def test_changed_inputs_rerun_all_stages(spark, tmp_path):
    stages = dict.fromkeys(["first", "second"], lambda: None)
    assert end_to_end.run_stages(spark, stages, {"log": 1}, tmp_path) == [
        "first",
        "second",
    ]
    with stopped_at(".json", skip=1):
        end_to_end.run_stages(spark, stages, {"log": 2}, tmp_path)
    assert end_to_end.run_stages(spark, stages, {"log": 1}, tmp_path) == [
        "first",
        "second",
    ]


def test_infrequent_buyers_have_higher_churn_probability(spark, tmp_path):
    log_path = write_purchase_log(tmp_path / "log.parquet", n_users=300)
    scores_by_user = collect_by_key(
        end_to_end.score_current_users(
            spark, log_path, tmp_path, SMALL_BOOSTING_CONFIG
        ).table,
        "user_id",
    )
    frequent_mean, infrequent_mean = (
        np.mean([scores_by_user[u]["churn_probability"] for u in range(parity, 300, 2)])
        for parity in (0, 1)
    )
    assert infrequent_mean > frequent_mean + 0.3
    assert ChurnModel.is_saved(spark, tmp_path / "classifier_model")


@pytest.mark.parametrize("has_validation", [True, False])
def test_early_stopping_with_logistic_loss_and_optional_validation_set(
    spark, examples_path, has_validation
):
    examples_df = jobs.read_examples(spark, examples_path)
    train_df = examples_df.where("user_id >= 500")
    validation_df = examples_df.where(f"user_id < 500 AND {has_validation}")
    model, curve = training.train_baseline(
        train_df, validation_df, ["signal"], SMALL_BOOSTING_CONFIG
    )
    assert (len(curve.train), len(curve.valid)) == (3, 3 * has_validation)
    assert model.members[0].trees.getNumTrees == curve.best_size
    assert model.score(examples_df).where("score > 0 AND score < 1").count() == 3000


def test_leaky_feature_masked_by_nulls_is_kept_with_warning(spark, caplog):
    examples_df = spark.range(1000).selectExpr(
        "id % 2 AS label",
        "CASE WHEN id > 5 THEN label * IF(id = 7, 999, 1) END AS stage",
    )
    assert training.screen_features(examples_df, ["stage"]) == (["stage"], {})
    assert "keeping stage, a likely leak: accuracy 0.9970" in caplog.text


def test_training_is_independent_of_core_count(spark, monkeypatch):
    examples_df = spark.range(100_000).selectExpr(
        "id AS user_id",
        "hash(id) / 2e9 AS signal",
        "bigint(signal + hash(id, 1) / 2e9 > 0) AS label",
    )
    score_dfs = []
    for n_cores in (2, 8):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        model = training.train_classifier(
            examples_df.repartition(n_cores), ["signal"], SMALL_BOOSTING_CONFIG
        )
        score_dfs.append(model.score(examples_df).select("user_id", "score"))
    assert_tables_equal(*score_dfs)


@pytest.mark.parametrize(
    ("depth", "rate", "budgets"), [(3, 0.9, [8]), (1, 0.1, [8, 24])]
)
def test_early_stopping_refits_at_most_once_and_matches_full_fit(
    spark, examples_path, monkeypatch, depth, rate, budgets
):
    examples_df = jobs.read_examples(spark, examples_path)
    train_args = (
        examples_df.where("user_id >= 500"),
        examples_df.where("user_id < 500"),
        ["signal", "noise"],
    )
    boosting = Boosting(n_trees=24, max_depth=depth, learning_rate=rate, loss="squared")
    _, full_curve = training.train_baseline(*train_args, boosting, patience=24)

    tree_counts = []
    original_estimator = Boosting.estimator
    monkeypatch.setattr(
        Boosting,
        "estimator",
        lambda b: tree_counts.append(b.n_trees) or original_estimator(b),
    )
    _, curve = training.train_baseline(*train_args, boosting, patience=4)
    assert tree_counts == budgets
    assert curve.valid == pytest.approx(
        full_curve.valid[: find_stopping_point(full_curve.valid, 4)], abs=1e-12
    )


def test_crash_during_save_preserves_previous_model(spark, baseline, tmp_path):
    first_model = ChurnModel.load(spark, baseline[1] / "baseline_model")
    second_model = replace(first_model, members=first_model.members * 2)
    first_model.save(spark, tmp_path)
    with stopped_at("descriptions"):
        second_model.save(spark, tmp_path)
    assert len(ChurnModel.load(spark, tmp_path).members) == 1
    second_model.save(spark, tmp_path)
    assert len(ChurnModel.load(spark, tmp_path).members) == 2


def test_baseline_pipeline_excludes_outcome_columns_from_features(spark, tmp_path):
    log_path = write_purchase_log(tmp_path / "log.parquet")
    result = end_to_end.baseline_from_log(
        spark, log_path, tmp_path, replace(SMALL_BOOSTING_CONFIG, loss="squared")
    )
    assert result.table.where("as_of_ts IS NOT NULL").count() == 180
    assert 0.75 < result.report["validation"]["auc"] < 0.97
    candidate_features = {
        *result.report["features"],
        *result.report["dropped_features"],
    }
    assert not {"user_id", "days_to_next", "label"} & candidate_features
    assert (
        ChurnModel.load(spark, tmp_path / "baseline_model").features
        == result.report["features"]
    )


def test_histogram_shuffle_does_not_grow_with_row_count(spark, tmp_path):
    shuffle_overheads = []
    for n_rows in (300_000, 900_000):
        examples_df = spark.range(n_rows).selectExpr(
            "id AS user_id",
            "id % 8 AS signal",
            "bigint(pmod(hash(id), 9) <= id % 8) AS label",
        )
        with metered(spark, tmp_path / str(n_rows)) as metrics:
            training.train_classifier(
                examples_df, ["signal"], replace(SMALL_BOOSTING_CONFIG, max_depth=2)
            )
        shuffle_overheads.append(metrics.shuffled_rows - n_rows)
    assert 0 < shuffle_overheads[1] <= shuffle_overheads[0]


def test_large_training_set_is_fitted_only_once(spark, examples_path, monkeypatch):
    examples_df = jobs.read_examples(spark, examples_path)
    train_args = (
        examples_df.where("user_id >= 500"),
        examples_df.where("user_id < 500"),
        ["signal"],
    )
    boosting = Boosting(n_trees=4, max_depth=1, loss="squared")
    _, refit_curve = training.train_baseline(*train_args, boosting, patience=1)

    tree_counts = []
    original_estimator = Boosting.estimator
    monkeypatch.setattr(
        Boosting,
        "estimator",
        lambda b: tree_counts.append(b.n_trees) or original_estimator(b),
    )
    monkeypatch.setattr("lapsewise.models.boosting.MAX_SHORT_FIT_ROWS", 2000)
    _, curve = training.train_baseline(*train_args, boosting, patience=1)
    assert tree_counts == [4] and curve == refit_curve


def test_scoring_current_users_computes_log_statistics_once(spark, tmp_path):
    log_path = write_purchase_log(tmp_path / "shop_log.parquet", n_users=100)
    with metered(spark, tmp_path / "events") as metrics:
        end_to_end.score_current_users(
            spark, log_path, tmp_path, replace(SMALL_BOOSTING_CONFIG, n_trees=1)
        )
    # One scan for the log statistics, one for each of the two feature tables, one for the labels.
    assert metrics.scans_of("shop_log") == 4
