import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh3_64_intdigest

from lapsewise.llm.fingerprints import LENGTH_MASK, containment, fingerprint
from lapsewise.llm.queries import revision_report
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import rows_of


def reference_chunks(content: bytes, target_size: int) -> list[bytes]:
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(content, start=1):
        rolling_hash = (
            2 * rolling_hash + (xxh3_64_intdigest(bytes([byte])) >> 48)
        ) % 2**16
        size = end - start
        divisor = 2 * target_size if size < target_size else target_size // 2
        is_boundary = size >= target_size // 4 and rolling_hash < 2**16 // divisor
        if is_boundary or size == 4 * target_size or end == len(content):
            chunks.append(content[start:end])
            start, rolling_hash = end, 0
    if len(chunks) > 1 and len(chunks[-1]) < target_size // 4:
        chunks[-2:] = [chunks[-2] + chunks[-1]]
    return chunks


@pytest.mark.parametrize("typical", [64, 512])
def test_fingerprint_matches_reference_chunker(spark, typical):
    docs = with_conflicting_columns(make_docs_df(spark, make_edge_case_rows()))
    rows = docs.select("text", fingerprint("text", typical)).collect()
    assert len(rows) == len(make_edge_case_rows())
    for text, entries in rows:
        chunks = reference_chunks((text or "").encode(), typical)
        expected = {
            xxh3_64_intdigest(chunk) & ~LENGTH_MASK | len(chunk) for chunk in chunks
        }
        assert [entry % 2**64 for entry in entries] == sorted(expected)
    sizes = np.array(max((entries for _, entries in rows), key=len)) & LENGTH_MASK
    assert 0.9 * typical < sizes.mean() < 1.4 * typical and sizes.std() < 0.7 * typical


def test_containment_measures_overlap_and_tolerates_shifts(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 2000)
    cases = {
        "equal": (text, text, 1, 1),
        "shifted": (text, "x" + text, 0.97, 1),
        "quoted": (text, other_text + text + other_text, 0.97, 1),
        "half": (text, text[: len(text) // 2] + other_text, 0.47, 0.5),
        "unrelated": (text, other_text, 0, 0),
        "both empty": (None, "", 1, 1),
        "empty part": ("", text, 0, 0),
        "empty whole": (text, None, 0, 0),
    }
    rows = [(name, *case[:2]) for name, case in cases.items()]
    pairs = make_docs_df(spark, rows, "name string, a string, b string")
    pairs = pairs.withColumns({"a": fingerprint("a"), "b": fingerprint("b")})
    for name, score in pairs.select("name", containment("a", "b")).collect():
        assert cases[name][2] <= score <= cases[name][3], name
    assert (
        pairs.select(containment("a", lit(None).cast("array<long>"))).first()[0] is None
    )


def test_revision_report_matches_reference_on_edge_cases(spark):
    def reference_containment(source: str | None, target: str | None) -> float:
        source_chunks, target_chunks = (
            set(reference_chunks((text or "").encode(), 64))
            for text in (source, target)
        )
        return (
            sum(map(len, source_chunks & target_chunks)) / sum(map(len, source_chunks))
            if source_chunks
            else float(not target_chunks)
        )

    rows = [
        (doc_id, text, text and text[: len(text) // 2] + (next_text or ""), next_text)
        for (doc_id, text), (_, next_text) in zip(
            make_edge_case_rows(), make_edge_case_rows()[1:] + make_edge_case_rows()[:1]
        )
    ]
    docs = make_docs_df(
        spark, rows, "doc_id long, text string, edited string, next_text string"
    )
    report = revision_report(with_conflicting_columns(docs))
    actual = report.select("doc_id", "n_chars", "near_edited", "near_next").collect()
    assert actual == [
        (
            doc_id,
            len(text or ""),
            reference_containment(text, a),
            reference_containment(text, b),
        )
        for doc_id, text, a, b in rows
    ]
    assert revision_report(docs.limit(0)).isEmpty()


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    # Synthetic input: the byte 0xFF never occurs in valid UTF-8.
    df = spark.sql(
        "SELECT CAST(X'61FF62' AS STRING) AS a, CAST(X'61EFBFBD62' AS STRING) AS b"
    )
    invalid, repaired = df.select(fingerprint("a"), fingerprint("b")).first()
    assert invalid == repaired


def test_fingerprint_handles_empty_input_and_rejects_invalid_chunk_size(spark):
    assert rows_of(make_docs_df(spark, []).select(fingerprint())) == []
    with pytest.raises(ValueError, match="power of two"):
        fingerprint("text", 100)
