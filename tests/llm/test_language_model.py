import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewise.llm.attention import Architecture, Attention
from lapsewise.llm.batches import lengths_to_offsets
from lapsewise.llm.language_model import (
    LanguageModel,
    _aggregate_updates,
    score_by_language_model,
    subword_ids,
    train_language_model,
    schedule_rounds,
)
from lapsewise.llm.tree_softmax import IdTree
from lapsewise.llm.unigram import WordLookup, count_words, score_by_word_counts
from lapsewise.sources.scratch import materialize
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import rows_of

ARCHITECTURE = Architecture()
TRAINING_ROWS = [
    *((seed, generate_text(seed, 300)) for seed in range(200)),
    (None, None),
]


@pytest.fixture(scope="module")
def encode(spark, subwords):
    return lambda rows: materialize(
        make_docs_df(spark, rows).withColumn("ids", subword_ids(subwords))
    )


@pytest.fixture(scope="module")
def model(encode, subwords):
    return train_language_model(encode(TRAINING_ROWS), subwords, share_tokens=30_000)


def reference_score(model: LanguageModel, ids: list[int]) -> float:
    """Compute the log10 probability one token at a time, without windowing, tiling or masking."""
    weights = Attention(model.shape, model.tree, model.parameters.astype(float)).weights

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    padded = [model.tree.padding] * (ARCHITECTURE.overlap + 1) + ids
    total = 0.0
    for position, target in enumerate(ids):
        row = position % ARCHITECTURE.stride
        context = weights.embedding[
            padded[position - row : position + ARCHITECTURE.overlap + 1]
        ]
        attention = softmax(
            context @ weights.query @ context[-1]
            + weights.position[row, : len(context)]
        )
        state = context[-1] + attention @ context @ weights.from_context
        for step in model.tree.paths[:, target]:
            if step >= 0:
                node, branch = divmod(step, ARCHITECTURE.n_branches)
                logits = np.append(state[:-1], 1) @ weights.output[node]
                total += math.log10(softmax(logits)[branch])
    return total


@given(st.lists(st.lists(st.integers(0, 8), min_size=1, max_size=40), min_size=1))
@settings(deadline=None)
def test_windows_target_each_token_once_with_context_from_same_text(texts):
    windows, offsets = ARCHITECTURE.windows(
        np.concatenate(texts), lengths_to_offsets(list(map(len, texts))), 9
    )
    for text, rows in zip(texts, np.split(windows, offsets[1:-1]), strict=True):
        assert [
            token_id
            for token_id in rows[:, -ARCHITECTURE.stride :].ravel()
            if token_id != 9
        ] == text
        prefix_len = ARCHITECTURE.overlap + 1
        assert (rows[0, :prefix_len] == 9).all() and (
            rows[1:, :prefix_len] == rows[:-1, -prefix_len:]
        ).all()


@given(st.lists(st.integers(0, 10**6), min_size=2, max_size=60), st.integers(2, 7))
@settings(deadline=None)
def test_untrained_model_predicts_smoothed_unigram_frequencies(counts, n_branches):
    architecture = Architecture(n_branches=n_branches)
    counts = np.array(counts)
    layer = Attention(architecture, IdTree.of(counts, n_branches))
    windows, _ = architecture.windows(
        np.arange(len(counts)), np.array([0, len(counts)]), len(counts)
    )
    actual = np.exp(layer.log_probabilities(windows).ravel()[: len(counts)])
    assert actual == pytest.approx((counts + 0.1) / (counts + 0.1).sum(), rel=1e-4)


def test_scores_are_finite_with_large_weights():
    tree = IdTree.of(np.arange(99), ARCHITECTURE.n_branches)
    layer = Attention(
        ARCHITECTURE, tree, 1000 * (Attention(ARCHITECTURE, tree).parameters + 0.1)
    )
    windows, _ = ARCHITECTURE.windows(np.arange(99), np.array([0, 99]), 99)
    assert np.isfinite(layer.log_probabilities(windows)).all()


def test_gradients_match_finite_differences():
    architecture = Architecture(width=4, stride=4, overlap=2, n_branches=3)
    tree = IdTree.of(np.arange(6) ** 2, 3)
    rng = np.random.default_rng(0)
    initial_params = Attention(architecture, tree).parameters
    layer = Attention(
        architecture,
        tree,
        initial_params + 0.7 * rng.standard_normal(len(initial_params)),
    )
    windows, _ = architecture.windows(rng.integers(0, 6, 50), np.array([0, 21, 50]), 6)

    def loss(delta: np.ndarray) -> float:
        return (
            -Attention(architecture, tree, layer.parameters + delta)
            .log_probabilities(windows)
            .sum()
        )

    steps = 1e-6 * np.eye(len(layer.parameters))
    numerical_gradients = [(loss(step) - loss(-step)) / 2e-6 for step in steps]
    (_, nodes), gradients = layer.gradients(windows)
    gradients = gradients._replace(output=gradients.output[np.argsort(nodes)])
    assert np.allclose(
        np.concatenate([grad.ravel() for grad in gradients]),
        numerical_gradients,
        atol=1e-5,
    )


def test_attention_learns_dependency_on_earlier_position():
    ids = np.tile(np.random.default_rng(0).integers(0, 16, (20_000, 3)), 16)
    windows, _ = ARCHITECTURE.windows(
        ids.ravel(), lengths_to_offsets([48] * len(ids)), 16
    )
    layer = Attention(ARCHITECTURE, IdTree.of(np.ones(16), ARCHITECTURE.n_branches))
    layer.learn(windows[400:], np.zeros_like(layer.parameters))
    repeated_token_log_probs = layer.log_probabilities(windows[:400]).reshape(-1, 48)[
        :, 3:
    ]
    assert repeated_token_log_probs.mean() > math.log(0.7)


def test_probabilities_sum_to_one_and_ignore_future_tokens(encode, model):
    [window, *_] = model.windows(
        pa.array([encode([(1, generate_text(999, 20))]).first().ids])
    )[0]
    position = 6
    variants = np.tile(window, (model.tree.padding, 1))
    variants[:, ARCHITECTURE.overlap + 1 + position] = np.arange(model.tree.padding)
    log_probabilities = Attention(
        ARCHITECTURE, model.tree, model.parameters
    ).log_probabilities(variants)
    assert np.exp(log_probabilities[:, position]).sum() == pytest.approx(1, abs=1e-4)
    assert np.ptp(log_probabilities[:, :position], axis=0).max() < 1e-5


def test_model_outperforms_unigram_and_no_attention_baselines_on_holdout(
    encode, subwords, shop_dir
):
    rows = list(
        enumerate(pq.read_table(f"{shop_dir}/documents.parquet")["text"].to_pylist())
    )
    training_df = encode(rows[20:])
    holdout_ids = encode(rows[:20]).toArrow()["ids"]
    model = train_language_model(training_df, subwords)
    ids = np.frombuffer(b"".join(row.ids for row in training_df.collect()), "<u2")
    unigram_model = LanguageModel.untrained(np.bincount(ids), ARCHITECTURE)
    ablated_model = replace(model, parameters=model.parameters.copy())
    Attention(ARCHITECTURE, model.tree, ablated_model.parameters).weights.from_context[
        :
    ] = 0
    trained_score, *baseline_scores = (
        sum(lm.scores(holdout_ids.combine_chunks()).to_pylist())
        for lm in (model, unigram_model, ablated_model)
    )
    assert max(baseline_scores) < 1.05 * trained_score < 0


def test_weight_update_is_averaged_over_only_the_shards_that_changed_it():
    base_model = LanguageModel.untrained(np.ones(9), ARCHITECTURE)
    shards = [
        pa.array([np.array([*ids * 9, 8], "<u2").tobytes()]) for ids in ([0, 1], [1, 2])
    ]
    base_model = base_model.taught(base_model.report_on(pa.concat_arrays(shards)))
    updates = [base_model.report_on(shard) for shard in shards]
    merged_update = pa.Table.from_batches(
        _aggregate_updates(pa.concat_tables(updates).to_batches())
    )
    first_params, second_params, merged_params = (
        base_model.taught(update).parameters for update in (*updates, merged_update)
    )
    deltas = np.stack([first_params, second_params]) - base_model.parameters
    n_updates = np.count_nonzero(deltas, axis=0)
    assert set(n_updates) == {0, 1, 2}
    assert np.allclose(
        merged_params - base_model.parameters,
        deltas.sum(axis=0) / n_updates.clip(1),
        atol=1e-5,
    )


def test_rounds_grow_with_corpus_size_and_cover_each_shard_once():
    assert [
        shard for round_shards in schedule_rounds(100) for shard in round_shards
    ] == list(range(100))
    assert [
        len(list(schedule_rounds(n_shards))) for n_shards in (0, 1, 5, 6, 10**7)
    ] == [0, 1, 2, 3, 13]


def test_holdout_text_scores_higher_than_scrambled_text(encode, model):
    texts = [generate_text(seed, 100) for seed in range(500, 520)]
    scrambled = ["".join(random.Random(0).sample(text, len(text))) for text in texts]
    docs_df = encode(list(enumerate(texts + scrambled)))
    scores = np.array(
        rows_of(score_by_language_model(docs_df, model), "doc_id", "score")
    )[:, 1]
    assert (scores[20:] < 1.5 * scores[:20]).all()


def test_training_uses_every_token_and_is_independent_of_partitioning(
    encode, model, subwords, library_ids
):
    texts = [" ".join(split_lowercase_words(text)) for _, text in TRAINING_ROWS]
    assert model.n_tokens == sum(len(library_ids(text)) + 1 for text in texts)
    docs_df = encode(TRAINING_ROWS[::-1]).repartition(5)
    retrained_model = train_language_model(
        with_conflicting_columns(docs_df), subwords, share_tokens=30_000
    )
    assert np.array_equal(retrained_model.parameters, model.parameters)


def test_edge_case_scores_match_reference(encode, model):
    docs_df = with_conflicting_columns(encode(make_edge_case_rows())).withColumnRenamed(
        "ids", "all_ids"
    )
    docs_df = docs_df.selectExpr("*", "IF(text IS NULL, NULL, all_ids) AS ids")
    scored_df = score_by_language_model(docs_df, model)
    assert_extra_columns_preserved(scored_df, "score")
    rows = scored_df.select("text", "all_ids", "score").collect()
    assert len(rows) == len(make_edge_case_rows())
    for text, ids, score in rows:
        assert -math.inf < score < 0 and (len(ids) == 2) == (not text)
        expected = reference_score(model, np.frombuffer(ids, "<u2").tolist())
        assert score == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("max_common_words", [10**6, 50, 1])
def test_word_scores_are_exact_for_any_broadcast_limit(spark, max_common_words):
    training_rows = make_edge_case_rows()[::2] + TRAINING_ROWS[:5]
    rows = make_edge_case_rows()
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*split_lowercase_words(text), None]
    )
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [(n, text) for n, (_, text) in enumerate(rows)])
    )
    scored_df = score_by_word_counts(
        docs_df, count_words(make_docs_df(spark, training_rows)), max_common_words
    )
    assert_extra_columns_preserved(scored_df, "n_tokens")

    total = counts.total() + 0.1 * (len(counts) + 1)
    actual = rows_of(scored_df, "doc_id", "n_tokens", "n_known", "base_score")
    for (_, text), (_, n_tokens, n_known, score) in zip(rows, actual, strict=True):
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        assert (n_tokens, n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert score == pytest.approx(
            sum(math.log10((c + 0.1) / total) for c in token_counts), rel=1e-10
        )


def test_single_pass_scoring_matches_scoring_each_model_separately(
    spark, subwords, model
):
    docs_df = with_conflicting_columns(make_docs_df(spark, make_edge_case_rows()))
    counts = count_words(make_docs_df(spark, make_edge_case_rows()[::2]))
    ids = subword_ids(subwords)
    lookup = WordLookup(docs_df, counts, max_common_words=50, ids=ids)
    single_pass_df = lookup.with_scores(score_by_language_model(lookup.rows, model))
    lm_scored_df = score_by_language_model(docs_df.withColumn("ids", ids), model)
    two_pass_df = score_by_word_counts(lm_scored_df, counts)
    columns = "doc_id", "n_tokens", "n_known", "base_score", "score"
    assert sorted(single_pass_df.columns) == sorted(two_pass_df.columns)
    assert rows_of(single_pass_df, *columns) == [
        pytest.approx(row) for row in rows_of(two_pass_df, *columns)
    ]


def test_empty_tables(encode, subwords, model):
    empty_df = encode([])
    single_doc_df = encode([(1, "two words")])
    untrained_model = train_language_model(empty_df, subwords)
    assert (
        -40 < score_by_language_model(single_doc_df, untrained_model).first().score < 0
    )
    assert rows_of(score_by_language_model(empty_df, model)) == []
    assert rows_of(
        score_by_word_counts(single_doc_df.drop("ids"), count_words(empty_df))
    ) == [(1, 3, 0, 0.0)]
    assert rows_of(score_by_word_counts(empty_df, count_words(single_doc_df))) == []
