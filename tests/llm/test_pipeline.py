import pytest

import corpus_pipeline
from lapsewise.session import run_in_parallel
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    assert_extra_columns_preserved,
    make_docs_df,
    make_labelled_corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import rows_of, write_rows

DOCS_WITH_LANG_SCHEMA = f"{DOCS_SCHEMA}, lang string"
N_LABELLED = 1000


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """Write a corpus of labelled documents, followed by rows for each stage to filter out."""
    docs, labels = make_labelled_corpus(N_LABELLED)
    # Synthetic low-quality text that no rule detects, so only the classifier can filter it out.
    digit_noise_rows = [
        (n, generate_text(n, 90).replace(" ", "1234 "), "aa") for n in range(2000, 2100)
    ]
    duplicate_rows = [(3000, *docs[1][1:]), (3001, docs[2][1] + " and more", "aa")]
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *docs,
        *digit_noise_rows,
        *duplicate_rows,
        (3002, "too short", "aa"),
        (3003, None, None),
    ]
    write_rows(data_dir / "documents.parquet", DOCS_WITH_LANG_SCHEMA, rows)
    write_rows(
        data_dir / "labels.parquet",
        LABELS_SCHEMA,
        labels + [(n, 0) for n in range(2000, 2060)],
    )
    return str(data_dir)


def test_packs_exactly_the_clean_documents(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert rows_of(packed_df, "doc_id") == [(n,) for n in range(N_LABELLED) if n % 5]
    assert packed_df.where(
        "offset + length > 4096 OR length(ids) <> 4 * length"
    ).isEmpty()


def test_every_stage_handles_edge_cases_and_empty_tables(spark, corpus_dir):
    edge_case_df = with_conflicting_columns(
        make_docs_df(
            spark,
            [(*row, None) for row in make_edge_case_rows()],
            DOCS_WITH_LANG_SCHEMA,
        )
    )

    def run_stages(docs_df):
        stages = [stage for _, stage in corpus_pipeline.STAGES]
        return run_in_parallel(
            spark, *(lambda f=stage: f(spark, docs_df, corpus_dir) for stage in stages)
        )

    (*filtered_dfs, packed_df), empty_input_results = run_in_parallel(
        spark,
        lambda: run_stages(edge_case_df),
        lambda: run_stages(edge_case_df.limit(0)),
    )
    for filtered_df in filtered_dfs:
        assert filtered_df.dtypes == edge_case_df.dtypes and set(
            rows_of(filtered_df)
        ) <= set(rows_of(edge_case_df))
        assert_extra_columns_preserved(filtered_df)
    assert packed_df.where("piece = 0").count() == len(make_edge_case_rows())
    assert all(result.isEmpty() for result in empty_input_results)


def test_classifier_keeps_all_rows_without_labels(spark, tmp_path):
    rows = [(1, generate_text(1, 80), "aa")]
    write_rows(tmp_path / "documents.parquet", DOCS_WITH_LANG_SCHEMA, rows)
    write_rows(tmp_path / "labels.parquet", LABELS_SCHEMA, [])
    docs_df = make_docs_df(spark, rows, DOCS_WITH_LANG_SCHEMA)
    assert (
        rows_of(corpus_pipeline.filter_by_classifier(spark, docs_df, str(tmp_path)))
        == rows
    )


@pytest.mark.parametrize("labels", [[], [(None, 1), (1, None), (9, 0), (9, 0)]])
def test_only_base_rules_apply_without_labelled_documents(spark, tmp_path, labels):
    rows = [
        (1, generate_text(1, 80), "aa"),
        (2, generate_text(2, 80).upper(), None),
        (3, "too short", "aa"),
    ]
    write_rows(tmp_path / "documents.parquet", DOCS_WITH_LANG_SCHEMA, rows)
    write_rows(tmp_path / "labels.parquet", LABELS_SCHEMA, labels)
    docs_df = make_docs_df(spark, rows, DOCS_WITH_LANG_SCHEMA)
    assert (
        rows_of(corpus_pipeline.filter_by_rules(spark, docs_df, str(tmp_path)))
        == rows[:2]
    )


def test_uses_single_stratum_without_language_column(spark, tmp_path):
    docs, labels = make_labelled_corpus(200)
    rows = [row[:2] for row in docs]
    write_rows(tmp_path / "documents.parquet", DOCS_SCHEMA, rows)
    write_rows(tmp_path / "labels.parquet", LABELS_SCHEMA, labels)
    filtered_df = corpus_pipeline.filter_by_rules(
        spark, make_docs_df(spark, rows), str(tmp_path)
    )
    assert rows_of(filtered_df) == [row for row in rows if row[0] % 5]
