"""Test the corpus queries on generated documents against Python and SQL references."""

import hashlib
import zlib
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lapsewise.llm import queries
from lapsewise.llm.queries_sql import NEAR_DUPLICATE_GROUPS, SOURCE_DIVERGENCES
from lapsewise.llm.subwords import vocabulary_path
from lapsewise.session import run_in_parallel
from tests.comparison import assert_tables_equal, run_sql
from tests.llm.corpus import reference_secret_scan, split_words

QUERIES = [
    queries.token_file_index,
    queries.packed_pieces,
    queries.shard_assignment,
    queries.piece_round_trip,
    queries.language_predictions,
    queries.near_duplicate_groups,
    queries.language_model_scores,
    queries.quality_rule_verdicts,
    queries.quality_scores,
]


def index_by_doc_id(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.set_index("doc_id").sort_index()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def assign_folds(docs: pd.DataFrame, n_folds: int) -> np.ndarray:
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % n_folds for doc_id in docs.index]
    )


@pytest.fixture(scope="module")
def docs(shop_dir):
    return index_by_doc_id(pd.read_parquet(f"{shop_dir}/documents.parquet"))


@pytest.fixture(scope="module")
def results(spark, shop_dir):
    def run_query(query):
        return query, index_by_doc_id(query(spark, shop_dir).toArrow().to_pandas())

    return dict(
        run_in_parallel(spark, *(partial(run_query, query) for query in QUERIES))
    )


def test_token_file_index(results, docs, library_ids):
    actual = results[queries.token_file_index]
    ids = [[*library_ids(t), 2] for t in docs.text]
    assert list(actual.ids_crc32) == list(map(checksum, ids))
    assert list(actual.start + actual.n_tokens) == list(np.cumsum(list(map(len, ids))))


def test_packed_pieces(results, docs):
    actual = results[queries.packed_pieces].sort_values(["doc_id", "piece"])
    tokenizer = Tokenizer.from_file(str(vocabulary_path(queries.WORD_VOCABULARY)))
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in docs.text
    ]
    chunks = [
        ids[start : start + 4096]
        for ids in token_ids
        for start in range(0, len(ids), 4096)
    ]
    assert list(actual.ids_crc32) == list(map(checksum, chunks))
    seq_lengths = actual.groupby("sequence_id").length.sum()
    assert (
        seq_lengths.max() <= 4096 and len(seq_lengths) <= seq_lengths.sum() / 4096 + 2
    )


def test_shard_assignment(results, docs):
    actual = results[queries.shard_assignment]
    encoded_texts = docs.text.str.encode("utf-8")
    assert list(actual["size"]) == [len(encoded) + 16 for encoded in encoded_texts]
    assert list(actual.text_crc32) == list(map(zlib.crc32, encoded_texts))
    shard_sizes = actual.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(40))
        and shard_sizes.min() > 0.9 * shard_sizes.mean()
    )


def test_piece_round_trip(results, docs):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = SentencePieceProcessor(
        model_file=str(vocabulary_path(queries.PIECE_VOCABULARY))
    )
    expected = [
        (
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids)),
        )
        for ids in tokenizer.encode(list(docs.text), add_eos=True)
    ]
    assert list(results[queries.piece_round_trip].itertuples(index=False)) == expected


def test_language_predictions(results, docs):
    actual = results[queries.language_predictions]
    assert list(actual.held_out) == list(assign_folds(docs, 5) == 0)
    assert (actual.lang_pred == docs.lang)[actual.held_out].mean() >= 0.95


def test_near_duplicate_groups(results, shop_dir):
    actual = results[queries.near_duplicate_groups]
    assert actual.equals(
        index_by_doc_id(run_sql(NEAR_DUPLICATE_GROUPS, shop_dir).to_pandas())
    )
    assert actual.component_id.nunique() < len(actual)


def test_language_model_scores(results, docs):
    actual = results[queries.language_model_scores]
    assert list(actual.held_out) == list(assign_folds(docs, 10) == 0)
    assert list(actual.n_tokens) == [len(split_words(text)) + 1 for text in docs.text]
    train = actual[~actual.held_out]
    held_out = actual[actual.held_out]
    assert set(actual.train_tokens) == {train.n_tokens.sum()} == {train.n_known.sum()}
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
    assert 1.5 * held_out.base_score.sum() < held_out.score.sum() < 0


def test_quality_rule_verdicts(results, docs):
    actual = results[queries.quality_rule_verdicts]
    assert list(actual.n_words) == [len(split_words(text)) for text in docs.text]
    assert actual.base_failed.equals(
        actual.eval("n_words < 50 or 2 * n_repeat_words > n_words")
    )
    assert not (actual.kept & actual.base_failed).any()


def test_quality_scores(results, docs, shop_dir):
    actual = results[queries.quality_scores]
    assert list(actual.held_out) == list(assign_folds(docs, 4) == 2)
    labels = index_by_doc_id(pd.read_parquet(f"{shop_dir}/labels.parquet"))
    labeled_held_out = actual[actual.held_out].join(labels, how="inner")
    assert (labeled_held_out.predicted == labeled_held_out.quality).mean() >= 0.85


def test_source_divergences(spark, shop_dir):
    expected = run_sql(SOURCE_DIVERGENCES, shop_dir)
    assert set(expected["part"].to_pylist()) == {"pair", "term"}
    assert_tables_equal(queries.source_divergences(spark, shop_dir), expected)


def test_secret_assignment_span_starts_at_key_but_detection_depends_on_value(
    spark, tmp_path
):
    # These are fake credentials used only for testing.
    texts = [
        "é🙂 Token = '" + "0a" * 12 + "'",
        "password=abcde",
        "api_key:abcdef",
        None,
    ]
    pd.DataFrame({"doc_id": range(4), "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    actual = index_by_doc_id(
        queries.secret_findings(spark, str(tmp_path)).toArrow().to_pandas()
    )
    expected = ["assign:3:36,hex:12:36", "", "assign:0:14", ""]
    assert list(actual.spans) == expected and list(actual.n_assign) == [1, 0, 1, 0]
    assert list(actual.base_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in expected
    ]


def test_secret_findings(spark, shop_dir):
    larger_data_dir = str(Path(shop_dir).with_name("sf0.01"))
    actual = index_by_doc_id(
        queries.secret_findings(spark, larger_data_dir).toArrow().to_pandas()
    )
    texts = index_by_doc_id(
        pd.read_parquet(f"{larger_data_dir}/documents.parquet")
    ).text
    spans_per_doc = (reference_secret_scan(text, with_lead=True) for text in texts)
    expected = [
        ",".join(":".join(map(str, span)) for span in spans) for spans in spans_per_doc
    ]
    assert list(actual.spans) == expected and any(expected)
    assert list(actual.base_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in expected
    ]
    for secret_type in ("assign", "access", "hex"):
        assert list(actual[f"n_{secret_type}"]) == [
            text.count(secret_type) for text in expected
        ]
