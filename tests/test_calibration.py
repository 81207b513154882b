import numpy as np
import pandas as pd
import pytest

from lapsewise.errors import TrainingError
from lapsewise.operators import calibration
from lapsewise.plans.monitoring import calibrate_scores
from lapsewise.plans.outcomes import backfill_score_labels
from lapsewise.queries.scores import (
    calibrate_isotonic,
    calibrate_sigmoid,
    recalibration_report,
)
from lapsewise.sources.tables import read_table
from lapsewise.sources.versioned import VersionedTable
from tests.metering import metered
from tests.tables import (
    EVENTS_SCHEMA,
    BASE_TIME,
    collect_by_key,
    day,
    rows_of,
    table,
    write_rows,
)

SCORES_SCHEMA = "score double, label long"
EXAMPLE_SCORES = [(0.1, 0), (0.4, 0), (0.4, 1), (0.5, 1), (0.8, 0), (0.9, 1)]


def root(increasing_fn, low, high):
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (low, mid) if increasing_fn(mid) > 0 else (mid, high)
    return low


def brute_sigmoid(rows: pd.DataFrame):
    """Fit Platt scaling by bisection on both partial derivatives of the cross-entropy."""
    x = rows.score.to_numpy()
    n_positives = rows.label.sum()
    target = np.where(
        rows.label == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(x) - n_positives + 2),
    )

    def sigmoid(slope, intercept, scores=x):
        return (1 + np.tanh((slope * scores + intercept) / 2)) / 2

    def fit_intercept(slope):
        return root(
            lambda intercept: (sigmoid(slope, intercept) - target).sum(), -500, 500
        )

    slope = (
        root(lambda a: (sigmoid(a, fit_intercept(a)) - target) @ x, -200, 200)
        if np.ptp(x)
        else 0
    )
    return lambda scores: sigmoid(slope, fit_intercept(slope), np.asarray(scores))


def brute_isotonic(rows: pd.DataFrame):
    """Fit isotonic regression using the max-min formula over the label means of all score ranges."""
    label_stats = rows.groupby("score").label.agg(["sum", "count"])
    sums, counts = (
        np.append(0, label_stats[name].cumsum()) for name in ("sum", "count")
    )
    fitted = np.zeros(len(label_stats))
    for start in range(len(label_stats)):
        means = (sums[start + 1 :] - sums[start]) / (
            counts[start + 1 :] - counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return lambda scores: np.interp(scores, label_stats.index, fitted)


BRUTE_FORCE_CALIBRATORS = {"sigmoid": brute_sigmoid, "isotonic": brute_isotonic}


def test_calibration_curves_match_known_values(spark):
    scores_df = table(spark, SCORES_SCHEMA, EXAMPLE_SCORES)
    assert rows_of(calibration.fit_sigmoid(scores_df))[0] == pytest.approx(
        [1.433302, -0.740368]
    )
    new_scores_df = table(
        spark, "score double", [[-1.0], [0.1], [0.25], [0.5], [0.85], [2.0], [None]]
    )
    calibrated_df = calibration.apply_isotonic(
        new_scores_df, calibration.fit_isotonic(scores_df)
    )
    assert [row[1] for row in rows_of(calibrated_df)] == pytest.approx(
        [0, 0, 0.25, 0.5, 0.75, 1, None]
    )


def test_sigmoid_converges_when_full_newton_step_overshoots(spark):
    rows = [(i / 1000, 0) for i in range(1000)] + [(30.0, 1), (31.0, 1)]
    slope, intercept = calibration.fit_sigmoid(
        table(spark, SCORES_SCHEMA, rows)
    ).first()
    test_scores = np.array([0, 1, 15, 30])
    expected = brute_sigmoid(pd.DataFrame(rows, columns=["score", "label"]))(
        test_scores
    )
    assert 1 / (1 + np.exp(-slope * test_scores - intercept)) == pytest.approx(
        expected, abs=1e-8
    )


@pytest.mark.parametrize("folder", ["shop_dir", "odd_dir"])
@pytest.mark.parametrize("method", BRUTE_FORCE_CALIBRATORS)
def test_per_model_calibration_matches_brute_force(spark, request, method, folder):
    data_dir = request.getfixturevalue(folder)
    scores_pdf = pd.read_parquet(f"{data_dir}/score_log.parquet").dropna(subset="score")
    query = calibrate_sigmoid if method == "sigmoid" else calibrate_isotonic
    actual = collect_by_key(query(spark, data_dir), "score_id")
    assert actual.keys() == set(scores_pdf.score_id)
    for _, model_pdf in scores_pdf.groupby("model_name"):
        labelled_pdf = model_pdf.dropna(subset="label")
        expected = (
            list(BRUTE_FORCE_CALIBRATORS[method](labelled_pdf)(model_pdf.score))
            if len(labelled_pdf)
            else [None] * len(model_pdf)
        )
        assert [
            actual[key]["calibrated"] for key in model_pdf.score_id
        ] == pytest.approx(expected, abs=1e-8)


def test_curves_are_saved_per_model(spark, tmp_path):
    rows = [("trees", *row) for row in EXAMPLE_SCORES]
    path = write_rows(
        tmp_path / "scores.parquet", f"model_name string, {SCORES_SCHEMA}", rows
    )
    calibrate_scores(spark, path, tmp_path, "isotonic")
    curves_df = read_table(spark, tmp_path / "isotonic_curves")
    assert rows_of(curves_df) == [("trees", [0.1, 0.4, 0.8, 0.9], [0, 0.5, 0.5, 1])]


def test_recalibration_uses_time_based_train_test_split(spark, odd_dir):
    path = f"{odd_dir}/score_log.parquet"
    actual = collect_by_key(recalibration_report(spark, odd_dir), "model_name")
    scores_by_model = pd.read_parquet(path).dropna().groupby("model_name")
    assert actual.keys() == scores_by_model.groups.keys()
    assert {row["method"] for row in actual.values()} == set(BRUTE_FORCE_CALIBRATORS)
    for name, model_pdf in scores_by_model:
        is_train = (
            model_pdf.scored_ts
            <= sorted(model_pdf.scored_ts)[4 * (len(model_pdf) - 1) // 5]
        )
        train_pdf, test_pdf = model_pdf[is_train], model_pdf[~is_train]
        method = "isotonic" if train_pdf.label.sum() >= 200 else "sigmoid"
        brier_scores = [
            ((s - test_pdf.label) ** 2).mean()
            for s in (
                test_pdf.score,
                BRUTE_FORCE_CALIBRATORS[method](train_pdf)(test_pdf.score),
            )
        ]
        assert list(actual[name].values()) == pytest.approx(
            [name, method, len(train_pdf), len(test_pdf), *brier_scores]
        )


def test_label_backfill_fills_only_missing_labels_and_is_idempotent(spark, tmp_path):
    log_path = write_rows(
        tmp_path / "log.parquet",
        EVENTS_SCHEMA,
        [(1, day(30), 1, 5.0), (2, day(40), 0, None)],
    )
    score_rows = [
        (1, BASE_TIME, 1),
        (1, BASE_TIME, None),
        (2, day(10), None),
        (2, day(11), None),
        (2, None, None),
    ]
    scores_path = write_rows(
        tmp_path / "scores.parquet",
        "score_id long, model_name string, score double, user_id long, scored_ts timestamp,"
        " label long",
        [(score_id, "trees", 0.5, *row) for score_id, row in enumerate(score_rows)],
    )
    output_path = tmp_path / "settled"
    expected_counts = {"n_settled": 2, "n_inserted": 5, "n_updated": 0, "n_deleted": 0}
    assert (
        backfill_score_labels(spark, scores_path, log_path, output_path).report
        == expected_counts
    )
    version = VersionedTable(spark, output_path).version
    assert backfill_score_labels(
        spark, scores_path, log_path, output_path
    ).report == dict.fromkeys(expected_counts, 0)
    assert VersionedTable(spark, output_path).version == version
    labels = rows_of(read_table(spark, output_path), "score_id", "label")
    assert labels == list(enumerate([1, 0, 1, None, None]))


def test_label_backfill_rerun_picks_up_new_scores_labels_and_late_purchases(
    spark, tmp_path
):
    schema = (
        "score_id long, user_id long, model_name string, scored_ts timestamp, "
        + SCORES_SCHEMA
    )
    log_path = tmp_path / "log"
    scores_path = tmp_path / "scores.parquet"
    output_path = tmp_path / "settled"

    def run_backfill(*recorded_labels):
        write_rows(
            scores_path,
            schema,
            [
                (n, n, "m", BASE_TIME, 0.5, label)
                for n, label in enumerate(recorded_labels)
            ],
        )
        result_df = backfill_score_labels(
            spark, scores_path, log_path, output_path
        ).table
        return result_df.count(), rows_of(
            read_table(spark, output_path), "score_id", "label"
        )

    write_rows(log_path / "first", EVENTS_SCHEMA, [(9, day(50), 0, None)])
    assert run_backfill(None, None) == (2, [(0, 1), (1, 1)])
    write_rows(log_path / "late", EVENTS_SCHEMA, [(0, day(3), 1, 5.0)])
    assert run_backfill(None, 0, None) == (2, [(0, 0), (1, 0), (2, 1)])


def test_sigmoid_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(calibration, "MAX_NEWTON_STEPS", 1)
    with pytest.raises(TrainingError, match="not settled"):
        calibration.fit_sigmoid(
            table(spark, SCORES_SCHEMA, [(0.1, 0), (0.4, 1), (0.5, 0), (0.9, 1)])
        )


@pytest.mark.parametrize(
    ("offset", "scale"), [(1000, 0.01), (0.5, 1e-4), (0, 1e-9), (-3, 1e6)]
)
def test_sigmoid_is_exact_regardless_of_score_binning(spark, tmp_path, offset, scale):
    rng = np.random.default_rng(0)
    base_scores = rng.exponential(size=3000) - 1
    labels = (
        (rng.random(3000) < 1 / (1 + np.exp(-3 * base_scores))).astype(int).tolist()
    )
    rows = [
        ("moved", offset + scale * x, label) for x, label in zip(base_scores, labels)
    ]
    rows += [("plain", x, label) for x, label in zip(base_scores, labels)]
    path = write_rows(
        tmp_path / "scores.parquet", f"model_name string, {SCORES_SCHEMA}", rows
    )
    with metered(spark, tmp_path / "log") as metrics:
        rescaled_fit, base_fit = rows_of(
            calibration.fit_sigmoid(read_table(spark, path), ["model_name"])
        )
    assert metrics.scans_of("scores.parquet") <= 3
    expected = brute_sigmoid(pd.DataFrame({"score": base_scores, "label": labels}))(
        base_scores
    )
    for (_, slope, intercept), scores in (
        (rescaled_fit, offset + scale * base_scores),
        (base_fit, base_scores),
    ):
        assert 1 / (1 + np.exp(-slope * scores - intercept)) == pytest.approx(
            expected, abs=1e-8
        )


def test_sigmoid_fit_is_empty_without_labelled_scores(spark):
    assert (
        rows_of(
            calibration.fit_sigmoid(
                table(spark, SCORES_SCHEMA, [(None, 1), (0.5, None)])
            )
        )
        == []
    )
