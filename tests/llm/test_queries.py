"""Tests for corpus queries on the bundled tables against reference SQL, tokenizer libraries and held-out labels."""

import math
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cineledger.llm import queries
from cineledger.llm.binary_codes import normalise_vectors
from cineledger.llm.token_counts import resolve_tokenizer_path
from cineledger.sources.tables import table_path
from tests.support import assert_same_table, collect_as_dict, rows

STATEMENTS = sorted(Path(queries.__file__).with_name("sql").glob("*.sql"))


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return collect_as_dict(
        queries.read_corpus_table(spark, data_dir, "documents").fillna(""),
        "doc_id",
        "text",
    )


@pytest.fixture(scope="module")
def word_ids(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("statement", STATEMENTS, ids=lambda statement: statement.stem)
def test_query_matches_reference_sql(spark, data_dir, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        expected = pa.table(connection.sql(statement.read_text()))
    assert_same_table(
        getattr(queries, statement.stem)(spark, data_dir).toArrow(), expected
    )


def test_token_counts(spark, data_dir, texts, word_ids):
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in word_ids.items()
    ]
    assert rows(queries.token_counts(spark, data_dir)) == sorted(expected)


def test_packed_sequences(spark, data_dir, word_ids):
    chunks = {
        (doc_id, start): np.array([*ids, 1], "<u4")[start : start + 4096]
        for doc_id, ids in word_ids.items()
        for start in range(0, len(ids) + 1, 4096)
    }
    packed_rows = queries.packed_sequences(spark, data_dir).collect()
    checksums = {(row.doc_id, row.start): row.ids_crc32 for row in packed_rows}
    assert checksums == {key: zlib.crc32(chunks[key]) for key in chunks}
    assert len({row.sequence_id for row in packed_rows}) <= math.ceil(
        1.01 * sum(map(len, chunks.values())) / 4096
    )


def test_sentence_piece_ids(spark, data_dir, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_TOKENIZER)
    )
    expected = [
        (doc_id, tokenizer.encode(text), True) for doc_id, text in sorted(texts.items())
    ]
    assert (
        rows(queries.sentence_piece_ids(spark, data_dir), "doc_id", "ids", "round_trip")
        == expected
    )


def test_embedding_duplicates_against_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = (
        queries.read_corpus_table(spark, data_dir, "embeddings")
        .toArrow()
        .sort_by("vec_id")
    )
    unit_vectors = normalise_vectors(np.array(vectors["embedding"].to_pylist()))
    labels = vectors["label"].to_numpy()
    expected = (
        (unit_vectors @ unit_vectors.T >= queries.MIN_COSINE_SIMILARITY)
        & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    ids, actual = np.array(
        rows(queries.embedding_duplicates(spark, data_dir), "vec_id", "n_links")
    ).T
    assert ids.tolist() == vectors["vec_id"].to_pylist()
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()


def test_toxicity_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    toxic, predicted = np.array(rows(held_out_df, "toxic", "predicted"), bool).T
    assert predicted[toxic].mean() >= 0.9 and toxic[predicted].mean() >= 0.9
