"""Tests that encoding and decoding match the SentencePiece library."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cineledger.llm.piece_model import load_piece_model
from cineledger.llm.sentence_pieces import Decoder, Encoder, decode, encode
from cineledger.llm.token_counts import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents
from tests.support import rows

TEXTS = (
    st.text() | st.text(" ▁\n-=*.ab") | st.text("etaoinshr", min_size=60, max_size=200)
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(model)


def test_encodes_edge_cases_and_repeated_characters(encoder, library):
    texts = EDGE_CASE_TEXTS + [
        f"x{char * count}x" for char in " -=a" for count in range(80)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(
        [text or "" for text in texts]
    )


def test_encodes_every_piece_individually_and_in_pairs(encoder, library):
    pieces = library.id_to_piece(list(range(library.get_piece_size())))
    texts = pieces + [
        left + right for left, right in zip(pieces, pieces[7001:] + pieces[:7001])
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encodes_arbitrary_texts(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == library.encode(
        texts
    )


@settings(deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 270)
        | st.integers(0, 31_999)
        | st.sampled_from([0, 1, 2, 28_705]),
        max_size=8,
    )
)
def test_decodes_arbitrary_ids(decoder, library, ids):
    assert decoder.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids)
    ]


def test_encode_decode_round_trip(spark, model):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (99, "a long text, " * 100_000),
    ]
    docs_df = make_documents(spark, texts).withColumn("ids", encode("text", model))
    for text, decoded in rows(
        docs_df.select("text", decode("ids", model).alias("decoded"))
    ):
        assert decoded == (text or "")
    assert docs_df.count() == len(texts)
    assert (
        make_documents(spark, []).select(decode(encode("text", model), model)).collect()
        == []
    )


def test_decodes_missing_and_unknown_ids(spark, model):
    ids_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None]), (4, [-1]), (5, [10**6])],
        "k int, ids array<long>",
    )
    unknown_text = " ⁇ "
    decoded = rows(ids_df.select("k", decode("ids", model).alias("text")))
    assert decoded == [
        (1, ""),
        (2, ""),
        (3, unknown_text),
        (4, unknown_text),
        (5, unknown_text),
    ]
