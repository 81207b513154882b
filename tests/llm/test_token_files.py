from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from lapsewise.errors import InputError
from lapsewise.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    unpack,
    with_conflicting_columns,
)
from tests.tables import rows_of


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_writes_all_documents_in_doc_id_order(
    spark, tmp_path, subwords, library_ids, end_id, id_type
):
    rows = make_edge_case_rows()
    output_dir = tmp_path / "my tokens"
    docs_df = with_conflicting_columns(make_docs_df(spark, rows[::-1]))
    manifest_df = write_token_files(docs_df, output_dir, subwords, end_id, n_parts=4)
    stored_rows = rows_of(
        read_token_files(spark, output_dir), "start", "n_tokens", "doc_id", "ids"
    )
    starts, lengths, doc_ids, token_ids = zip(*stored_rows)

    assert doc_ids == (None, None, *sorted(doc_id for doc_id, _ in rows[:-2]))
    assert starts == (0, *accumulate(lengths[:-1]))
    expected = [(doc_id, [*library_ids(text), end_id]) for doc_id, text in rows]
    assert sorted(zip(doc_ids, map(unpack, token_ids)), key=str) == sorted(
        expected, key=str
    )

    parts = rows_of(manifest_df, "base", "name")
    assert len(parts) == 4
    memmap_ids = np.concatenate(
        [np.memmap(output_dir / f"{name}.bin", id_type, "r") for _, name in parts]
    )
    assert memmap_ids.tolist() == unpack(b"".join(token_ids))
    offsets = [
        base + np.memmap(output_dir / f"{name}.idx", "<u8", "r")[:-1]
        for base, name in parts
    ]
    assert tuple(np.concatenate(offsets)) == starts


def test_duplicate_rows_are_distributed_across_parts(spark, tmp_path, subwords):
    docs_df = spark.range(3000, numPartitions=8).selectExpr(
        "1L AS doc_id", "'again' AS text"
    )
    manifest_df = write_token_files(docs_df, tmp_path, subwords, 2, n_parts=4)
    part_sizes = [size for (size,) in rows_of(manifest_df, "n_documents")]
    assert sum(part_sizes) == 3000 and max(part_sizes) < 1500


@pytest.mark.parametrize("n_documents", [1200, 2400])
def test_part_count_scales_with_corpus_and_part_size_is_bounded(
    spark, tmp_path, subwords, n_documents
):
    docs_df = spark.range(n_documents).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    manifest_df = write_token_files(docs_df, tmp_path, subwords, 2, part_bytes=1000)
    part_sizes = [size for (size,) in rows_of(manifest_df, "n_documents")]
    assert len(part_sizes) == n_documents // 100
    assert sum(part_sizes) == n_documents and max(part_sizes) < 150


def test_reads_only_files_listed_in_manifest(spark, tmp_path, subwords):
    docs_df = make_docs_df(spark, [(1, "some words")])
    [(part_name,)] = rows_of(write_token_files(docs_df, tmp_path, subwords, 2), "name")
    (tmp_path / "tokens-000000-lost.bin").write_bytes(b"left by a lost executor")
    assert rows_of(read_token_files(spark, tmp_path), "doc_id", "n_tokens") == [(1, 3)]
    with pytest.raises(InputError, match="already holds"):
        write_token_files(docs_df, tmp_path, subwords, 2)
    (tmp_path / f"{part_name}.bin").write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="shorter than its offsets"):
        read_token_files(spark, tmp_path).collect()


def test_empty_input_writes_no_parts(spark, tmp_path, subwords):
    assert write_token_files(make_docs_df(spark, []), tmp_path, subwords, 2).isEmpty()
    assert rows_of(read_token_files(spark, tmp_path)) == []
