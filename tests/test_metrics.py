import pytest

from lapsewise.operators import metrics
from lapsewise.queries.scores import approx_roc_auc
from lapsewise.queries.scores_sql import ROC_AUC
from tests.comparison import run_sql
from tests.tables import NAN, collect_by_key, rows_of, table

SCORES_SCHEMA = "score double, label long"
EXAMPLE_SCORES = [(0.1, 0), (0.4, 0), (0.4, 1), (0.5, 1), (0.8, 0), (0.9, 1)]


@pytest.fixture
def scores(spark):
    return table(spark, SCORES_SCHEMA, [*EXAMPLE_SCORES, (NAN, 1), (None, 0)])


def test_auc_counts_ties_as_half(scores):
    assert rows_of(metrics.roc_auc(scores)) == [(3, 3, pytest.approx(6.5 / 9))]
    assert rows_of(metrics.approx_roc_auc(scores)) == [(3, 3, pytest.approx(6.5 / 9))]


def test_auc_is_null_without_both_classes(scores):
    assert rows_of(metrics.roc_auc(scores.where("label = 0"))) == [(0, 3, None)]
    assert rows_of(metrics.approx_roc_auc(scores.where("label = 0"))) == [(0, 3, None)]
    assert rows_of(metrics.model_quality(scores.limit(0))) == [
        (0, None, None, None, None)
    ]


def test_classification_metrics_at_threshold(scores):
    assert rows_of(metrics.confusion_matrix(scores)) == [
        (2, 1, 1, 2, pytest.approx(2 / 3))
    ]
    assert rows_of(metrics.confusion_matrix(scores, threshold=0.85))[0][:4] == (
        3,
        0,
        2,
        1,
    )
    for row in rows_of(metrics.classification_report(scores)):
        assert row[1:4] == pytest.approx([2 / 3] * 3)


def test_brier_score_calibration_curve_and_score_distribution(scores):
    assert rows_of(metrics.brier_score(scores)) == [(6, 0, pytest.approx(1.43 / 6))]
    assert rows_of(
        metrics.calibration_curve(scores), "bin", "prob_true", "prob_pred"
    ) == [
        (0, 0, 0.1),
        (3, 0.5, 0.4),
        (4, 1, 0.5),
        (7, 0, 0.8),
        (8, 1, 0.9),
    ]
    assert rows_of(metrics.score_distribution(scores))[0] == pytest.approx(
        [6, 0.1, 0.4, 0.45, 0.725, 0.9]
    )


def test_approx_auc_is_accurate_for_clustered_tied_and_imbalanced_data(spark):
    distributions = {
        "spread": ("u", "v < u"),
        "clustered": ("IF(id % 1000 = 0, 1e9, 0.5 + u * 1e-9)", "v < u"),
        "tied": ("IF(id % 2 = 0, 0.5, u)", "v < u * u"),
        "lopsided": ("u", "u > 0.998 AND v < 0.5"),
    }
    stack_args = ", ".join(
        f"'{name}', double({score}), bigint({label})"
        for name, (score, label) in distributions.items()
    )
    random_df = spark.range(40_000, numPartitions=4).selectExpr(
        "id", "rand(1) AS u", "rand(2000) AS v"
    )
    scores = random_df.selectExpr(
        f"stack({len(distributions)}, {stack_args}) AS (shape, score, label)"
    )
    exact = collect_by_key(metrics.roc_auc(scores, ["shape"]), "shape")
    estimated = collect_by_key(metrics.approx_roc_auc(scores, ["shape"]), "shape")
    for name in distributions:
        assert estimated[name]["approx_auc"] == pytest.approx(
            exact[name]["auc"], abs=0.002
        )
        assert estimated[name]["n_positive"] == exact[name]["n_positive"]


def test_approx_auc_query_is_within_tolerance_on_edge_case_scores(spark, odd_dir):
    exact = run_sql(ROC_AUC, odd_dir).sort_by("model_name").to_pylist()
    estimated = rows_of(approx_roc_auc(spark, odd_dir))
    assert estimated == [pytest.approx(tuple(row.values()), abs=0.002) for row in exact]


def test_threshold_sweep_merges_ties_and_signed_zeros_and_picks_lowest_best_threshold(
    spark,
):
    rows = [
        ("a", 2.0, 1),
        ("a", 0.5, 0),
        ("a", 0.0, 0),
        ("a", -0.0, 1),
        ("a", 9.0, None),
    ]
    rows += [("a", NAN, 1), ("b", 0.1, 0), ("b", -0.0, 0), ("c", 0.3, 1)]
    scores = table(spark, "model string, score double, label long", rows)
    sweep = rows_of(metrics.threshold_sweep(scores, ["model"]))
    assert sweep == [
        ("a", 0.0, 4, 2, 0.5, 1.0, 1.0, 2 / 3, True),
        ("a", 0.5, 2, 1, 0.5, 0.5, 0.5, 0.5, False),
        ("a", 2.0, 1, 1, 1.0, 0.5, 0.0, 2 / 3, False),
        ("b", 0.0, 2, 0, 0.0, 0.0, 1.0, 0.0, True),
        ("b", 0.1, 1, 0, 0.0, 0.0, 0.5, 0.0, False),
        ("c", 0.3, 1, 1, 1.0, 1.0, 0.0, 1.0, True),
    ]
    assert "-0.0" not in str(sweep)
    assert metrics.threshold_sweep(scores).where("is_best").count() == 1
    assert metrics.threshold_sweep(scores.limit(0)).isEmpty()
