import random
import zlib
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import accumulate, takewhile
from math import ceil, comb
from operator import gt

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lapsewise.llm.quality_rules import (
    Guarantee,
    max_allowed_rejections,
    apply_rules,
    calibrate_rules,
)
from lapsewise.llm.signals import (
    COUNT_COLUMNS,
    RATIO_COLUMNS,
    compute_signals,
    with_signals,
)
from lapsewise.sources.scratch import materialize
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_docs_df,
    make_labelled_corpus,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.tables import rows_of

DOCS_WITH_LANG_SCHEMA = f"{DOCS_SCHEMA}, lang string"


def counts_one_by_one(text: str) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    n_duplicates = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        n_duplicates,
        len(repeated_positions),
    )


@given(st.lists(st.text("aAé#  \n\n\r\xa0", max_size=60), min_size=1))
@example(EDGE_CASE_TEXTS[1:])
@example(["a b c", "a b c", "a b c d a b c", "a a a a", "x\n x\nx\n \n \nx"])
@settings(max_examples=300, deadline=None)
def test_count_signals_match_reference(texts):
    signals = compute_signals(pa.array(texts, pa.string()))
    assert list(zip(*(signals[name] for name in COUNT_COLUMNS))) == list(
        map(counts_one_by_one, texts)
    )
    assert all(
        ((0 <= signals[name]) & (signals[name] <= 1)).all() for name in RATIO_COLUMNS
    )


def test_ratio_signals_match_worked_example():
    signals = compute_signals(pa.array(["Go go go. | 42\nGo go go. | 42\n" + "z" * 22]))
    char_ratios = np.array([2, 2, 4, 2]) / 42
    word_ratios = np.array([4, 10, 1, 2, 6, 2, 10]) / 11
    assert [signals[name][0] for name in RATIO_COLUMNS] == [
        *char_ratios,
        *word_ratios,
        1 / 3,
    ]


@pytest.mark.parametrize("n_trials", [0, 10, 58, 59, 500])
@pytest.mark.parametrize("risk", [Fraction(1, 20), Fraction(1, 2)])
def test_binomial_bound_is_exact(n_trials, risk):
    terms = (
        comb(n_trials, k) * risk**k * (1 - risk) ** (n_trials - k)
        for k in range(n_trials)
    )
    expected = sum(tail <= Fraction(1, 20) for tail in accumulate(terms)) - 1
    assert max_allowed_rejections(n_trials, float(risk), 0.05) == expected


def test_binomial_bound_is_accurate_for_a_billion_labels():
    assert max_allowed_rejections(10**9, 0.01, 0.025) == pytest.approx(
        10**7 - 1.96 * 3146.4, abs=5
    )


def test_guarantee_holds_when_bad_documents_favour_stricter_cutoff(spark):
    # Ratios of good documents are uniform on [0, 1], so cutoff c has a true false rejection rate of 1 - c.
    signals_df = spark.range(120_000).selectExpr(
        "id AS doc_id",
        "string(id % 20) AS lang",
        "100 AS n_words",
        "0 AS n_repeat_words",
        "int(id < 20000) AS quality",
        "pow(pmod(xxhash64(id), 1000000) / 1000000, IF(quality = 1, 1, 0.5)) AS share",
    )
    cutoffs_df = calibrate_rules(
        signals_df, signals_df, guarantee=Guarantee(0.1, 0.95), rules=["share"]
    )
    actual = np.array(rows_of(cutoffs_df, "cutoff"))
    assert len(actual) == 20 + 1 and (actual >= 0.9).all() and (actual < 0.96).all()


def test_calibrated_rules_generalise_to_unlabelled_documents(spark):
    docs, labels = make_labelled_corpus(2400)
    docs = [
        (doc_id, text, None if doc_id % 3 == 0 else lang) for doc_id, text, lang in docs
    ]
    signals_df = materialize(
        with_signals(make_docs_df(spark, docs + docs[:50], DOCS_WITH_LANG_SCHEMA))
    )
    calibration_labels = [*labels[:1800], *labels[:9], (1, 0), (None, 1), (2000, None)]
    cutoffs_df = calibrate_rules(
        signals_df, make_docs_df(spark, calibration_labels, LABELS_SCHEMA)
    )
    strata = rows_of(cutoffs_df.select("stratum", "is_proven", "n_good").distinct())
    assert [row[:2] for row in strata] == [
        ("aa", True),
        ("bb", True),
        ("cc", False),
        (None, True),
    ]
    assert strata[-1][2] == 1800 * 4 // 5
    results_df = apply_rules(signals_df, cutoffs_df).select(
        "doc_id", col("kept").cast("int")
    )
    assert rows_of(results_df.distinct()) == labels


def brute_force_cutoffs(rows: list[tuple]) -> dict[str | None, list[int]]:
    """Return each proven stratum's cutoff steps, given rows of (id, stratum, label, *rule_steps)."""
    strata = {row[1] for row in rows} | {None}
    rules = range(len(rows[0]) - 3)
    tuning_rows = [
        row for row in rows if row[2] and zlib.crc32(str(row[0]).encode()) % 10 == 0
    ]
    scales = [
        sorted(row[3 + n] for row in tuning_rows)[ceil(0.95 * len(tuning_rows)) - 1]
        for n in rules
    ]

    def passes_binomial_test(holdout, steps):
        n, risk = len(holdout), Fraction(1, 10)
        n_rejected = sum(any(map(gt, row[3:], steps)) for row in holdout)
        p_value = sum(
            comb(n, k) * risk**k * (1 - risk) ** (n - k) for k in range(n_rejected + 1)
        )
        return p_value <= Fraction(1, 20) / len(strata)

    def net_benefit(labelled_rows, rule, step):
        return sum(1 - 2 * row[2] for row in labelled_rows if row[3 + rule] > step)

    cutoffs, positions = {}, range(200 * 200, -1, -1)
    candidates = dict.fromkeys(
        tuple(min(p * max(scale, 1) // 200, 200) for scale in scales) for p in positions
    )
    for stratum in strata:
        stratum_rows = [row for row in rows if stratum in (None, row[1])]
        holdout = [row for row in stratum_rows if row[2] and row not in tuning_rows]
        if proven := list(
            takewhile(partial(passes_binomial_test, holdout), candidates)
        ):
            cutoffs[stratum] = []
            for rule, min_step in zip(rules, proven[-1]):
                steps = range(min_step, 201)
                scores = [
                    (net_benefit(stratum_rows, rule, s), net_benefit(rows, rule, s))
                    for s in steps
                ]
                best_steps = [
                    step for step, score in zip(steps, scores) if score == max(scores)
                ]
                cutoffs[stratum].append(
                    best_steps[len(best_steps) // 2] if max(scores) > (0, 0) else 200
                )
    return cutoffs


def test_filtering_imbalanced_strata_matches_brute_force(spark, caplog):
    rng = random.Random(2)
    sizes = {"large": 700, "small": 110, "tiny": 20, None: 30}
    strata = [stratum for stratum, size in sizes.items() for _ in range(size)]
    rows = []
    for doc_id, stratum in enumerate(strata):
        steps, is_good = [
            int(rng.expovariate(1 / 4)),
            rng.randrange(40, 90),
        ], doc_id % 5 > 0
        steps[doc_id % 2] += 0 if is_good else rng.randrange(10, 100)
        rows.append((doc_id, stratum, int(is_good), *steps))
    unlabelled = [(9000, "unseen", None, 150, 50), (9001, "unseen", None, 1, 50)]
    schema = "doc_id long, lang string, quality int, a long, b long"
    signals_df = make_docs_df(spark, rows + unlabelled, schema).selectExpr(
        "* EXCEPT (a, b)",
        "a / 200 AS a",
        "b / 200 AS b",
        "99 AS n_words",
        "0 AS n_repeat_words",
    )
    cutoffs_df = calibrate_rules(signals_df, signals_df, rules=["a", "b"])
    expected = brute_force_cutoffs(rows)
    assert expected.keys() == {"large", "small", None} and "'tiny'" in caplog.text
    actual = rows_of(cutoffs_df.where("is_proven"), "stratum", "rule", "step")
    assert set(actual) == {
        (s, *rule_step)
        for s, steps in expected.items()
        for rule_step in zip("ab", steps)
    }

    results = rows_of(
        apply_rules(signals_df, cutoffs_df), "doc_id", "kept", "guarantee"
    )
    for (_, stratum, _, *steps), (_, kept, scope) in zip(
        rows + unlabelled, results, strict=True
    ):
        assert kept == (not any(map(gt, steps, expected.get(stratum, expected[None]))))
        assert scope == ("stratum" if stratum in ("large", "small") else "corpus")
    strata_with_rejections = {
        row[1] for row, (_, kept, _) in zip(rows + unlabelled, results) if not kept
    }
    assert strata_with_rejections == {*sizes, "unseen"}


def test_only_base_rules_apply_with_insufficient_labels(spark):
    def make_unique_words(count):
        return " ".join(map(str, range(count)))

    half_repeated = f"{make_unique_words(50)} {'a b c d e ' * 10}"
    boundary_texts = [
        make_unique_words(49),
        make_unique_words(50),
        half_repeated,
        half_repeated + "a",
    ]
    rows = [
        (*row, None)
        for row in [*make_edge_case_rows(), *enumerate(boundary_texts, start=500)]
    ]
    signals_df = with_signals(
        with_conflicting_columns(make_docs_df(spark, rows, DOCS_WITH_LANG_SCHEMA))
    )
    for labels in ([], [(501, 0), (502, 1)]):
        results_df = apply_rules(
            signals_df,
            calibrate_rules(signals_df, make_docs_df(spark, labels, LABELS_SCHEMA)),
        )
        assert results_df.where(
            "kept <> base_failed AND guarantee = 'none'"
        ).count() == len(rows)
        assert rows_of(results_df.where("kept"), "doc_id") == [(92,), (501,), (502,)]
    assert_extra_columns_preserved(results_df, "n_words", "kept")


def test_empty_input_returns_no_rows(spark):
    signals_df = with_signals(make_docs_df(spark, [], DOCS_WITH_LANG_SCHEMA))
    cutoffs_df = calibrate_rules(
        signals_df, make_docs_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert rows_of(cutoffs_df) == rows_of(apply_rules(signals_df, cutoffs_df)) == []
