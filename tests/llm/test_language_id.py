import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import explode, lit, lower, regexp_extract_all

from lapsewise.errors import InputError
from lapsewise.llm import language_id
from lapsewise.llm.batches import hash_strings, aggregate_counts
from lapsewise.llm.language_id import (
    UNSEEN_LOG_FREQUENCY,
    identify_languages,
    train_language_profiles,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.metering import metered
from tests.tables import rows_of

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 60, lang), lang) for seed in range(5) for lang in SYLLABLES
]
HOLDOUT_ROWS = [
    (generate_text(seed, 1 + seed % 4, lang), lang)
    for seed in range(50, 90)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(
        make_docs_df(
            spark, [*TRAINING_ROWS, (None, "aa"), ("zzz", None)], LABELLED_SCHEMA
        )
    )


def ngrams_by_level(word: str) -> list[list[str]]:
    padded = f" {word} "
    ngrams = [
        [padded[i : i + n] for i in range(len(padded) - n + 1)] for n in (5, 4, 3, 2)
    ]
    return [[word], *ngrams, list(word)]


def extract_letter_words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}]+", text.lower())


def reference_log_frequencies(text: str, counts: dict) -> dict[str, float]:
    totals = dict.fromkeys(SYLLABLES, 0.0)
    for word in extract_letter_words(text):
        for level, ngrams in enumerate(ngrams_by_level(word)):
            known_ngrams = [
                ngram
                for ngram in ngrams
                if any(counts[lang, level][ngram] for lang in totals)
            ]
            for lang in totals:
                for ngram in known_ngrams:
                    frequency = counts[lang, level][ngram] / counts[lang, level].total()
                    totals[lang] += math.log10(
                        frequency or 10**UNSEEN_LOG_FREQUENCY
                    ) / len(known_ngrams)
            if known_ngrams:
                break
    return totals


def test_scores_match_reference_ngram_backoff(spark, profiles):
    counts = defaultdict(Counter)
    for text, lang in TRAINING_ROWS:
        for word in extract_letter_words(text):
            for level, ngrams in enumerate(ngrams_by_level(word)):
                counts[lang, level].update(ngrams)
    mixed_rows = [
        (text, None) for text in ("e", "xnx", "THERsch, ez!", "qqq h", "ines ero")
    ]
    predictions_df = identify_languages(
        make_docs_df(spark, HOLDOUT_ROWS + mixed_rows, LABELLED_SCHEMA), profiles
    )
    for text, lang, score in rows_of(predictions_df, "text", "lang_pred", "score"):
        totals = reference_log_frequencies(text, counts)
        assert lang == max(totals, key=totals.get)
        temperature = math.sqrt(len(extract_letter_words(text)))
        log_ratios = [(total - totals[lang]) / temperature for total in totals.values()]
        assert score == pytest.approx(
            1 / sum(10**log_ratio for log_ratio in log_ratios)
        )


@pytest.mark.parametrize("max_entries", [10**6, 400])
def test_identifies_short_holdout_texts_even_with_small_model(spark, max_entries):
    profiles = train_language_profiles(
        make_docs_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_entries
    )
    assert sum(map(len, profiles.entries.values())) <= max_entries
    predictions_df = identify_languages(
        make_docs_df(spark, HOLDOUT_ROWS, LABELLED_SCHEMA), profiles
    )
    assert predictions_df.where("lang = lang_pred").count() >= 0.98 * len(HOLDOUT_ROWS)


@pytest.mark.parametrize("max_entries", [400, 0])
def test_results_are_independent_of_broadcast_limit(spark, max_entries):
    # Synthetic data: a word that is common in one language and rare in another.
    training_df = make_docs_df(
        spark, [*TRAINING_ROWS, ("quux " * 50, "zz"), ("quux", "aa")], LABELLED_SCHEMA
    )
    texts = [text for text, _ in HOLDOUT_ROWS + TRAINING_ROWS] + [
        "quux",
        "xnx xnx",
        "qqq h",
        "привет",
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    small_profiles = train_language_profiles(training_df, max_entries)
    full_profiles = train_language_profiles(training_df)
    actual_df, expected_df = (
        identify_languages(docs_df, profiles)
        for profiles in (small_profiles, full_profiles)
    )
    assert actual_df.columns == expected_df.columns
    columns = "doc_id", "text", "lang_pred", "score"
    assert rows_of(actual_df, *columns) == rows_of(expected_df, *columns)
    assert rows_of(identify_languages(make_docs_df(spark, []), small_profiles)) == []


def test_edge_cases_get_trained_language_unless_they_have_no_letters(spark, profiles):
    predictions_df = identify_languages(
        with_conflicting_columns(make_docs_df(spark, make_edge_case_rows())), profiles
    )
    assert_extra_columns_preserved(predictions_df, "lang_pred", "score")
    rows = rows_of(predictions_df, "text", "lang_pred", "score")
    assert len(rows) == len(make_edge_case_rows())
    for text, lang, score in rows:
        if regex.search(r"\p{L}", text or ""):
            assert lang in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_unknown_script_tie_resolves_to_first_language(spark, profiles):
    predictions_df = identify_languages(make_docs_df(spark, [(1, "привет")]), profiles)
    assert rows_of(predictions_df, "lang_pred", "score") == [("aa", 1 / 3)]


def test_rejects_label_column_exceeding_max_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", len(SYLLABLES) - 1)
    with pytest.raises(InputError, match="different values"):
        train_language_profiles(make_docs_df(spark, TRAINING_ROWS, LABELLED_SCHEMA))


@pytest.mark.parametrize("max_bytes", [1, 400, 10**6])
def test_aggregate_counts_preserves_totals_under_any_memory_limit(max_bytes):
    rows = [{"lang": "ab"[n % 2], "count": n, "unit": n % 3} for n in range(200)]
    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=7)
    aggregated_rows = pa.Table.from_batches(
        aggregate_counts(batches, max_bytes)
    ).to_pylist()
    actual, expected = (
        sum(
            (Counter({(row["lang"], row["unit"]): row["count"]}) for row in records),
            Counter(),
        )
        for records in (aggregated_rows, rows)
    )
    assert actual == expected
    assert (len(aggregated_rows) == len(expected)) == (max_bytes > 1)


def test_word_counts_shuffle_fewer_bytes_than_plain_group_by(spark, tmp_path):
    docs_df = make_docs_df(
        spark,
        [(generate_text(seed, 400, "aa"), "aa") for seed in range(200)],
        LABELLED_SCHEMA,
    )
    docs_df = docs_df.coalesce(2)
    words = regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)
    with metered(spark, tmp_path / "plain") as baseline_metrics:
        docs_df.withColumn("word", explode(words)).groupBy(
            "lang", "word"
        ).count().toArrow()
    with metered(spark, tmp_path / "learning") as training_metrics:
        train_language_profiles(docs_df)
    assert (
        training_metrics.bytes_of_first_shuffle
        < 0.9 * baseline_metrics.bytes_of_first_shuffle
    )


def test_word_counts_are_correct_with_duplicate_and_wordless_texts(spark):
    # Synthetic data: the words sort differently by length, alphabetically and by position.
    duplicate_rows = [("ccc b b éé ccc ccc", "aa")] * 2
    rows = [*duplicate_rows, (None, "aa"), ("", "bb"), ("1 2", "bb"), ("b", None)]
    profiles = train_language_profiles(make_docs_df(spark, rows, LABELLED_SCHEMA))
    assert profiles.languages == ["aa"]
    word_hashes = hash_strings(pa.array(["éé", "b", "ccc"])).view("int64").tolist()
    gains = {entry["unit"]: entry["gain"] for entry in profiles.entries[0].to_pylist()}
    expected = [math.log10(count / 12) - UNSEEN_LOG_FREQUENCY for count in (2, 4, 6)]
    assert gains == pytest.approx(dict(zip(word_hashes, expected)))


def test_empty_tables(spark, profiles):
    empty_profiles = train_language_profiles(make_docs_df(spark, [], LABELLED_SCHEMA))
    predictions_df = identify_languages(
        make_docs_df(spark, [(1, "words")]), empty_profiles
    )
    assert rows_of(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert rows_of(identify_languages(make_docs_df(spark, []), profiles)) == []
