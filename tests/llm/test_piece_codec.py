import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from lapsewise.errors import InputError
from lapsewise.llm import piece_codec
from lapsewise.llm.piece_codec import PieceCodec, merge_symbols
from lapsewise.llm.queries import PIECE_VOCABULARY
from lapsewise.llm.subwords import vocabulary_path
from tests.llm.corpus import make_docs_df, make_edge_case_rows, with_conflicting_columns
from tests.tables import rows_of


@pytest.fixture(scope="module")
def codec():
    return PieceCodec.load(vocabulary_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library(codec):
    return SentencePieceProcessor(model_proto=codec.model)


def reference_bpe_merge(text: str, costs: dict[str, float]) -> list[str]:
    symbols = list(text)
    while pairs := [
        (costs[left + right], index)
        for index, (left, right) in enumerate(zip(symbols, symbols[1:]))
        if left + right in costs
    ]:
        _, index = min(pairs)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols


@given(
    st.text("ab"),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 3)),
)
@settings(max_examples=300, deadline=None)
def test_merges_lowest_cost_leftmost_pair_first(text, costs):
    assert merge_symbols(text, costs) == reference_bpe_merge(text, costs)


def test_encode_and_decode_match_sentencepiece(spark, codec, library):
    rng = random.Random(0)
    alphabet = " " * 8 + "ab▁\n\r\t;){}é語🙂\x00.,1"
    random_rows = [(n, "".join(rng.choices(alphabet, k=n % 40))) for n in range(300)]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, make_edge_case_rows() + random_rows)
    )
    encoded_df = docs_df.select(
        "text", codec.round_trip("text"), codec.encode("text", add_end=False)
    )
    rows = encoded_df.collect()
    assert len(rows) == len(make_edge_case_rows()) + 300
    for text, (ids, decoded), ids_without_eos in rows:
        assert ids == [*ids_without_eos, 2] == library.encode(text or "", add_eos=True)
        assert decoded == library.decode(ids)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, codec, library):
    rng = random.Random(1)
    candidate_ids = [
        0,
        1,
        2,
        *(3 + byte for byte in "é語🙂 ".encode()),
        258,
        259,
        264,
        28705,
        28708,
    ]
    id_lists = [rng.choices(candidate_ids, k=n % 9) for n in range(2000)]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, 264]]], "ids array<long>"
    )
    for ids, text in ids_df.coalesce(2).select("ids", codec.decode("ids")).collect():
        assert text == library.decode(
            [1, *(token_id for token_id in ids or [] if token_id is not None)]
        )
    with pytest.raises(PythonException, match="between 0 and 31999"):
        spark.sql("SELECT array(32000) AS ids").select(codec.decode("ids")).collect()


def test_raises_on_mismatch_with_sentencepiece(codec, monkeypatch):
    monkeypatch.setattr(
        piece_codec, "merge_symbols", lambda segment, costs: list(segment)
    )
    with pytest.raises(
        InputError, match="encode the text of 5 characters with SHA-256 2cf24d"
    ):
        piece_codec._CodecImpl(codec).encode(pa.array(["", "hello"]), add_end=True)


@pytest.mark.parametrize("check_every", [1, 7])
def test_sampled_rows_are_verified_in_batched_sentencepiece_calls(
    codec, library, monkeypatch, check_every
):
    monkeypatch.setattr(piece_codec, "IDS_PER_CHECK", 500)
    texts = [f"row {n} " * (n % 5) for n in range(200)]
    codec_impl = piece_codec._CodecImpl(PieceCodec(codec.model, check_every))
    codec_impl._library = spy = Mock(wraps=library)
    codec_impl.decode(codec_impl.encode(pa.array(texts), add_end=False))
    sampled_texts = texts[::check_every]
    for method, expected in (
        (spy.encode, sampled_texts),
        (spy.decode, library.encode(sampled_texts)),
    ):
        assert 1 < method.call_count < 10
        assert [
            row for call in method.call_args_list for row in call.args[0]
        ] == expected


@pytest.mark.parametrize("texts", [[], [""], ["", ""], ["", "a"]])
def test_verification_handles_empty_batches_and_leading_empty_texts(codec, texts):
    codec_impl = piece_codec._get_codec_impl(codec)
    assert (
        codec_impl.decode(
            codec_impl.encode(pa.array(texts, pa.string()), False)
        ).to_pylist()
        == texts
    )


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        rows_of(make_docs_df(spark, []).select(codec.decode(codec.encode("text"))))
        == []
    )
