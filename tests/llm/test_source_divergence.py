import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lapsewise.errors import InputError
from lapsewise.llm import term_vectors
from lapsewise.llm.source_divergence import (
    compute_smoothed_frequencies,
    source_divergence,
)
from lapsewise.llm.term_vectors import term_sums
from tests.llm.corpus import (
    DOCS_SCHEMA,
    ASCII_LOWERCASE_MAP,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import rows_of

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def reference_divergence_audit(
    rows: list, min_documents: int = 3, top_terms: int = 200
) -> list[tuple]:
    doc_freqs = defaultdict(Counter)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source in rows:
        doc_freqs[lang or ""].update(set(extract_terms(text)))
        term_counts[lang or ""][source or ""].update(extract_terms(text))

    def smooth_counts(counts, vocab):
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    def rank_by_score(scores):
        sorted_items = sorted(
            scores.items(), key=lambda item: (-item[1], item[0].encode())
        )
        return [(*item, rank) for rank, item in enumerate(sorted_items, 1)]

    result = []
    for lang, source_counts in term_counts.items():
        vocab = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        lang_freqs = smooth_counts(sum(source_counts.values(), Counter()), vocab)
        source_freqs = {
            source: smooth_counts(counts, vocab)
            for source, counts in source_counts.items()
        }
        for source, p in source_freqs.items():
            other_freqs = {
                other: q for other, q in source_freqs.items() if other != source
            }
            pair_scores = {
                o: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for o, q in other_freqs.items()
            }
            overrepresented = [
                term
                for term in vocab
                if source_counts[source][term] and p[term] > lang_freqs[term]
            ]
            term_scores = {
                t: (p[t] - lang_freqs[t]) ** 2 // lang_freqs[t] for t in overrepresented
            }
            result += [
                (lang, source, "pair", *row) for row in rank_by_score(pair_scores)
            ]
            result += [
                (lang, source, "term", *row)
                for row in rank_by_score(term_scores)[:top_terms]
            ]
    return sorted(result)


def make_corpus() -> list[tuple]:
    """Build two large languages skewed to one source, plus edge-case texts and rare, null and tiny groups."""
    rows = [
        (n, generate_text(n, 150, lang), lang, "hot" if n % 3 else f"site {n % 4}")
        for n, lang in enumerate(["aa", "bb"] * 100)
    ]
    rows += [
        (*row, None, [None, "", "é", "🙂", "ｚ"][n % 5])
        for n, row in enumerate(make_edge_case_rows())
    ]
    rows += [(300, "Same, same; SAME but É é", "a:b", "one")] * 3
    rows += [
        (301, "but same other", "a:b", "two"),
        (302, "same other other", "a", "one"),
    ]
    return [
        *rows,
        (303, "other same", "a", "two"),
        (304, None, "aa", "mute"),
        (305, "", "-", "-"),
    ]


def test_source_divergence_matches_reference(spark):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, make_corpus(), DOCS_WITH_SOURCE_SCHEMA)
    )
    actual = rows_of(source_divergence(docs_df))
    expected = reference_divergence_audit(make_corpus())
    assert actual == expected
    assert ("a", "one", "pair", "two", 0, 1) in actual and max(
        row[-1] for row in actual
    ) == 200


def test_large_vocabulary_is_split_across_vectorizers(spark, monkeypatch):
    vocab_sizes = []
    original_fit = term_vectors.CountVectorizer.fit

    def spy_fit(vectorizer, df):
        model = original_fit(vectorizer, df)
        vocab_sizes.append(len(model.vocabulary))
        return model

    monkeypatch.setattr(term_vectors.CountVectorizer, "fit", spy_fit)
    rows = [row for row in make_corpus() if row[2] == "aa"]
    docs_df = make_docs_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA).toDF(
        "doc_id", "text", "a.b", "lang"
    )
    audit_df = source_divergence(
        docs_df, "a.b", "lang", 1, top_terms=5, max_vocabulary_bytes=250_000
    )
    assert rows_of(audit_df) == reference_divergence_audit(rows, 1, 5)
    assert (
        len(vocab_sizes) > 1
        and max(vocab_sizes) * term_vectors.TERM_OVERHEAD_BYTES < 250_000
    )


def test_term_sums_preserve_counts_across_blocks_and_tasks(spark):
    rows = [(n, generate_text(n, 4000), "aa", f"site {n % 3}") for n in range(12)]
    sums = term_sums(
        make_docs_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA), min_documents=1
    ).collect()
    terms_by_block = {row.block: row.terms for row in sums if row.source is None}
    actual = Counter()
    for row in sums:
        assert row.total == sum(row.counts)
        actual.update(
            {
                (row.source, terms_by_block[row.block][s]): n
                for s, n in zip(row.slots, row.counts)
            }
        )
    expected = Counter(
        (source, term)
        for row in rows
        for source in (row[3], None)
        for term in extract_terms(row[1])
    )
    assert actual == expected and len(terms_by_block) > 1


def test_smoothed_frequencies_avoid_int64_overflow():
    counts = np.array([0, 7, 10**13 + 1, 3 * 10**14 - 2])
    total = 3 * 10**14 - 1
    assert compute_smoothed_frequencies(counts, total).tolist() == [
        1 + 10**9 * (n + 1) // total for n in counts.tolist()
    ]


def test_handles_empty_input_and_reports_missing_columns(spark):
    assert (
        rows_of(source_divergence(make_docs_df(spark, [], DOCS_WITH_SOURCE_SCHEMA)))
        == []
    )
    no_terms_df = make_docs_df(
        spark, [(1, None, None, "a"), (2, "1 2", None, "b")], DOCS_WITH_SOURCE_SCHEMA
    )
    assert rows_of(source_divergence(no_terms_df), "source", "item", "value") == [
        ("a", "b", 0),
        ("b", "a", 0),
    ]
    with pytest.raises(InputError, match="lang, source"):
        source_divergence(make_docs_df(spark, []))
