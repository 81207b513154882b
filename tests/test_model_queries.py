"""The model queries on the odd tables, evaluated on held-out rows.

The odd examples have a planted signal in ``orders_30d`` and ``visit_trend``, and three leaks.
"""

from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from lapsewise.models.boosting import Boosting
from lapsewise.queries import audits_sql, labels_sql, models, streams, streams_sql
from lapsewise.session import run_in_parallel
from tests.comparison import run_sql

CLASSIFIER_CONFIG = Boosting(n_trees=3, max_depth=3)
BASELINE_CONFIG = Boosting(n_trees=3, max_depth=3, loss="squared")

CONFIG_BY_QUERY = {
    models.train_baseline_model: BASELINE_CONFIG,
    models.early_stopping_curve: BASELINE_CONFIG,
    models.feature_importance: BASELINE_CONFIG,
    models.audit_saved_model: BASELINE_CONFIG,
    models.score_with_saved_model: BASELINE_CONFIG,
    models.train_classifier: CLASSIFIER_CONFIG,
    models.calibrate_churn_model: CLASSIFIER_CONFIG,
    models.calibrate_cross_validated: CLASSIFIER_CONFIG,
    models.time_series_cross_validation: CLASSIFIER_CONFIG,
    models.baseline_from_log: BASELINE_CONFIG,
    models.churn_end_to_end: CLASSIFIER_CONFIG,
    models.score_current_users: CLASSIFIER_CONFIG,
    models.score_from_feature_view: CLASSIFIER_CONFIG,
    streams.stream_score_examples: CLASSIFIER_CONFIG,
}


def auc(labels, scores) -> float:
    """The share of rightly ordered pairs, by looking at every pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def index_by_user_id(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.set_index("user_id").sort_index() if "user_id" in rows else rows


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    def run(query, boosting):
        return query.__name__, index_by_user_id(
            query(spark, odd_dir, boosting).toArrow().to_pandas()
        )

    return dict(
        run_in_parallel(
            spark, *(partial(run, *case) for case in CONFIG_BY_QUERY.items())
        )
    )


@pytest.fixture(scope="module")
def examples(odd_dir):
    return index_by_user_id(pd.read_parquet(f"{odd_dir}/churn_examples.parquet"))


@pytest.fixture(scope="module")
def valid(examples):
    times = sorted(examples.event_timestamp.dropna())
    return examples[examples.event_timestamp > times[4 * (len(times) - 1) // 5]]


@pytest.mark.parametrize(
    ("name", "score", "scores_all_rows"),
    [
        ("train_baseline_model", "score", False),
        ("score_with_saved_model", "score", True),
        ("train_classifier", "churn_probability", False),
        ("calibrate_cross_validated", "churn_probability", False),
        ("stream_score_examples", "churn_probability", True),
    ],
)
def test_held_out_rows_are_ranked_well_but_not_suspiciously_well(
    results, examples, valid, name, score, scores_all_rows
):
    scored = results[name]
    assert scored.index.equals((examples if scores_all_rows else valid).index)
    assert np.isfinite(scored[score]).all()
    assert 0.75 < auc(valid.label, scored[score][valid.index]) < 0.98
    if "predicted" in scored:
        assert (scored.predicted == (scored[score] >= 0.5)).all()


def test_the_baseline_queries_describe_one_and_the_same_model(results, examples, valid):
    scores = results["score_with_saved_model"].score
    curve = results["early_stopping_curve"]
    assert list(scores[valid.index]) == pytest.approx(
        list(results["train_baseline_model"].score)
    )
    [best] = curve[curve.is_best].itertuples()
    assert (best.n_valid, best.valid_loss) == (len(valid), curve.valid_loss.min())
    assert best.valid_loss == pytest.approx(
        ((scores[valid.index] - valid.label) ** 2).mean()
    )
    quartiles = scores.quantile([0, 0.25, 0.5, 0.75, 1])
    expected = [
        len(examples),
        examples.label.sum(),
        *quartiles,
        auc(examples.label, scores),
    ]
    assert list(results["audit_saved_model"].iloc[0]) == pytest.approx(expected)


def test_importance_covers_exactly_the_features_that_pass_both_screens(
    results, odd_dir
):
    passing = f"""
        SELECT feature FROM ({audits_sql.DROP_NEAR_CONSTANT_FEATURES}) WHERE NOT dropped
        INTERSECT SELECT feature FROM ({audits_sql.DROP_LEAKY_FEATURES}) WHERE verdict = 'keep'"""
    ranked = results["feature_importance"].sort_values("importance_rank")
    assert sorted(ranked.feature) == sorted(
        run_sql(passing, odd_dir)["feature"].to_pylist()
    )
    assert ranked.equals(
        ranked.sort_values(["n_splits", "feature"], ascending=[False, True])
    )
    assert ranked.set_index("feature").n_splits["orders_30d"] > 0
    assert set(results["train_baseline_model"].n_features) == {len(ranked)}


def test_the_stream_scores_as_the_batch_does(results, valid):
    streamed = results["stream_score_examples"].churn_probability[valid.index]
    assert list(streamed) == pytest.approx(
        list(results["train_classifier"].churn_probability)
    )


def test_fold_probabilities_average_to_the_result(results):
    calibrated = results["calibrate_cross_validated"]
    folds = np.stack(calibrated.fold_probabilities)
    assert folds.shape[1] == 5 and ((0 <= folds) & (folds <= 1)).all()
    assert list(calibrated.churn_probability) == pytest.approx(folds.mean(axis=1))


def test_the_calibration_report_follows_the_stale_feature_list(results):
    report = results["calibrate_churn_model"].iloc[0]
    assert list(report.features_used) == ["tenure_days", "orders_30d", "visit_trend"]
    assert list(report.dropped_features) == ["legacy_rank"]
    assert report.method == "sigmoid_cv" and report.positives_in_calib < 50
    assert min(report.auc_before, report.auc_after) > 0.75


def test_cross_validation_tests_each_later_sixth(results, examples):
    folds = results["time_series_cross_validation"].sort_values("fold")
    labels = examples.sort_values(["event_timestamp", "user_id"]).label.to_numpy()
    starts = range(103, 603, 100)
    assert list(folds.n_train) == list(starts)
    assert list(folds.test_positives) == [
        labels[start : start + 100].sum() for start in starts
    ]
    assert (
        list(folds.mean_auc) == pytest.approx([folds.auc.mean()] * 5)
        and folds.auc.min() > 0.7
    )


def test_the_log_queries_give_every_timed_user_a_probability(results, odd_dir):
    users = index_by_user_id(
        run_sql(labels_sql.BUILD_TRAINING_DATASET, odd_dir).to_pandas()
    )
    assert results["churn_end_to_end"].label.equals(users.label)
    for name in ("churn_end_to_end", "score_current_users"):
        assert results[name].index.equals(users.index)
        assert results[name].churn_probability.between(0, 1).all()
    later = users[users.as_of_ts > users.as_of_ts.quantile(0.8)]
    assert results["baseline_from_log"].label.equals(later.label)


def test_the_view_model_scores_validation_anchors_and_served_users_alike(
    results, odd_dir
):
    scored = results["score_from_feature_view"]
    stored = ["orders_30d", "avg_order_value"]

    def ordered(rows, *columns):
        rows = rows.reset_index().assign(at=rows.as_of_ts.astype("int64").to_numpy())
        return rows.sort_values(["user_id", "at"], ignore_index=True)[
            ["user_id", "at", *columns]
        ]

    examples = run_sql(labels_sql.FEATURE_VIEW_TRAINING_SET, odd_dir).to_pandas()
    valid = [rows.query("split == 'valid'") for rows in (scored, examples)]
    valid = [ordered(rows, *stored, "label") for rows in valid]
    pd.testing.assert_frame_equal(*valid, check_dtype=False)

    alive = (
        run_sql(streams_sql.ONLINE_FEATURES, odd_dir).to_pandas().query("not expired")
    )
    alive = alive.assign(as_of_ts=alive.event_ts.max())
    alive["recency_days"] = (alive.as_of_ts - alive.last_order_ts) / pd.Timedelta(
        days=1
    )
    served = scored.query("split == 'serve'")
    inputs = [*stored, "recency_days"]
    pd.testing.assert_frame_equal(ordered(served, *inputs), ordered(alive, *inputs))

    assert served.label.isna().all() and scored.churn_probability.between(0, 1).all()
    assert (scored.predicted == (scored.churn_probability >= 0.5)).all()
    filled = scored.fillna(
        {"orders_30d": 0, "avg_order_value": 0, "recency_days": 9999}
    )
    assert filled.groupby(inputs).churn_probability.nunique().max() == 1


def test_models_reach_their_quality_marks_at_their_real_settings(spark, shop_dir):
    larger_shop = str(Path(shop_dir).with_name("sf0.01"))
    baseline, classifier = run_in_parallel(
        spark,
        lambda: models.train_baseline_model(spark, larger_shop).toArrow(),
        lambda: models.train_classifier(spark, larger_shop).toArrow(),
    )
    assert 0.75 <= auc(baseline["label"], baseline["score"]) <= 0.95
    assert 0.70 <= auc(classifier["label"], classifier["churn_probability"]) <= 0.92
