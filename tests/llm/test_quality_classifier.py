import math
from itertools import combinations, product

import numpy as np
import pytest

from lapsewise.llm.additive_model import Boosting, fit_additive_model
from lapsewise.llm.quality_classifier import score_quality, train_quality_classifier
from tests.llm.corpus import (
    LABELS_SCHEMA,
    assert_extra_columns_preserved,
    make_docs_df,
    make_labelled_corpus,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.tables import rows_of


def reference_boosting_probabilities(
    bins: list[list[int]], labels: list[float], config: Boosting
) -> list:
    """Return each row's fitted probability from boosted trees built by exhaustive split search."""
    rows = range(len(labels))
    log_odds = [math.log((sum(labels) + 0.5) / (len(rows) - sum(labels) + 0.5))] * len(
        rows
    )

    def predict(row):
        return 1 / (1 + math.exp(-log_odds[row]))

    def leaf_value(leaf):
        hessian = (
            sum(predict(row) * (1 - predict(row)) for row in leaf) + config.shrinkage
        )
        return sum(labels[row] - predict(row) for row in leaf) / hessian

    def gain(leaves):
        return sum(
            leaf_value(leaf) * sum(labels[r] - predict(r) for r in leaf)
            for leaf in leaves
        )

    def grow_tree(node_rows, term, depth):
        candidates = [[node_rows]]
        split_points = (
            sorted({bins[r][feature] for r in node_rows})[:-1] for feature in term
        )
        for splits in product(*split_points) if depth else ():
            sides = {
                r: tuple(
                    bins[r][feature] > split for feature, split in zip(term, splits)
                )
                for r in node_rows
            }
            candidates.append(
                [[r for r in node_rows if sides[r] == s] for s in set(sides.values())]
            )
        best = max(candidates, key=gain)
        return (
            best
            if len(best) == 1
            else [leaf for child in best for leaf in grow_tree(child, term, depth - 1)]
        )

    def boost(terms, n_cycles):
        for term in terms * n_cycles:
            for leaf in grow_tree(list(rows), term, 2):
                step = config.learning_rate * leaf_value(leaf)
                for row in leaf:
                    log_odds[row] += step

    features = range(len(bins[0]))
    boost(list(combinations(features, 1)), config.n_cycles)
    pairs = sorted(
        combinations(features, 2),
        key=lambda pair: -gain(grow_tree(list(rows), pair, 1)),
    )
    boost(pairs[: config.n_pairs], config.n_pair_cycles)
    return list(map(predict, rows))


def test_additive_model_matches_reference_boosting():
    rng = np.random.default_rng(2)
    features = rng.uniform(-1, 1, (200, 3))
    signal = features[:, 0] * features[:, 2] + features[:, 1] / 3
    labels = (signal > rng.normal(0, 0.2, 200)).astype(float)
    config = Boosting(
        n_bins=5, n_cycles=4, n_pairs=2, n_pair_cycles=3, learning_rate=0.4
    )
    model = fit_additive_model(features, labels, config)
    bins = [
        [sum(edges < value) for edges, value in zip(model.edges, row)]
        for row in features
    ]
    expected = reference_boosting_probabilities(bins, labels.tolist(), config)
    assert model.probabilities(features) == pytest.approx(expected, abs=1e-12)


def test_additive_model_recovers_nonlinear_effect_and_ignores_noise():
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.uniform(-1, 1, (20_000, 2)), np.ones(20_000)])
    true_probabilities = 1 / (1 + np.exp(2 - 4 * np.abs(features[:, 0])))
    model = fit_additive_model(
        features, (rng.random(20_000) < true_probabilities).astype(float)
    )
    assert np.abs(model.probabilities(features) - true_probabilities).mean() < 0.03
    assert np.ptp(model.tables[0,]) > 10 * np.ptp(model.tables[1,])


@pytest.mark.parametrize(("n_pairs", "low", "high"), [(1, 0.95, 1), (0, 0.4, 0.6)])
def test_learning_interaction_requires_pairwise_term(n_pairs, low, high):
    features = np.random.default_rng(1).uniform(-1, 1, (6000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    model = fit_additive_model(
        features[:4000], labels[:4000], Boosting(n_pairs=n_pairs)
    )
    assert [term for term in model.tables if len(term) == 2] == [(1, 3)][:n_pairs]
    assert (
        low
        < ((model.probabilities(features[4000:]) > 0.5) == labels[4000:]).mean()
        <= high
    )


def test_classifies_holdout_despite_label_noise_and_sample_limit(spark):
    rows, labels = make_labelled_corpus(900)
    noisy_labels = [
        (doc_id, quality ^ (doc_id % 29 == 0)) for doc_id, quality in labels[:700]
    ]
    labels_df = make_docs_df(
        spark,
        [*noisy_labels, *noisy_labels[:5], (None, 1), (800, None), (10**6, 0)],
        LABELS_SCHEMA,
    )
    docs_df = make_docs_df(spark, rows + rows[:20])
    model = train_quality_classifier(docs_df, labels_df, max_rows=500)
    holdout_df = score_quality(docs_df.where("doc_id >= 700"), model)
    assert len(set(rows_of(holdout_df, "doc_id", "predicted")) & set(labels)) >= 196

    retrained_model = train_quality_classifier(
        docs_df.repartition(5), labels_df.repartition(2), max_rows=500
    )
    assert rows_of(
        score_quality(docs_df.where("doc_id >= 700"), retrained_model)
    ) == rows_of(holdout_df)

    edge_case_df = score_quality(
        with_conflicting_columns(make_docs_df(spark, make_edge_case_rows())), model
    )
    assert_extra_columns_preserved(edge_case_df, "score", "predicted")
    is_valid = "score > 0 AND score < 1 AND predicted = int(score >= 0.7)"
    assert edge_case_df.where(is_valid).count() == len(make_edge_case_rows())
    assert (
        edge_case_df.where("coalesce(text, '') = ''").select("score").distinct().count()
        == 1
    )
    assert rows_of(score_quality(make_docs_df(spark, []), model)) == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 0.75), ([(2, 0)], 0.25)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = make_docs_df(spark, [(1, "some words"), (2, None)])
    model = train_quality_classifier(
        docs_df, make_docs_df(spark, labels, LABELS_SCHEMA)
    )
    assert (
        rows_of(score_quality(docs_df, model), "score") == [(pytest.approx(score),)] * 2
    )


def test_score_equal_to_threshold_is_predicted_positive(spark):
    docs_df = make_docs_df(spark, [(1, "some words")])
    untrained_model = train_quality_classifier(
        docs_df, make_docs_df(spark, [], LABELS_SCHEMA)
    )
    for threshold, predicted in ((0.5, 1), (math.nextafter(0.5, 1), 0)):
        scored_df = score_quality(docs_df, untrained_model, threshold)
        assert rows_of(scored_df, "score", "predicted") == [(0.5, predicted)]
