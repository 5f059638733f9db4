"""Test that each pipeline stage handles the documents targeting it and leaves the rest unchanged."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cineledger.llm.token_counts import resolve_tokenizer_path
from cineledger.workspace import materialize
from tests.llm.corpora import make_documents, generate_words
from tests.support import collect_as_dict, rows


def write_tables(spark, data_dir, texts, labels):
    docs = make_documents(spark, texts).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return spark.read.parquet(str(data_dir / "documents.parquet"))


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """Return the synthetic texts and a dict with the input DataFrame and each stage's output."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: " ".join(generate_words(rng, 150)) for doc_id in range(200)}
    # Nonsense words stand in for toxic terms.
    texts |= {doc_id: f"grubnik {texts[doc_id]} snarf blorg" for doc_id in range(40)}
    texts |= {
        300: texts[50].replace(" ", "\n"),
        301: texts[51] + " more",
        303: None,
        304: "",
        None: "no id",
    }
    texts[302] = f"Opening\nline {' '.join(texts[52].split()[:60])} closing\n\nline"
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(10, 150)]
    outputs = {
        "input": write_tables(
            spark, data_dir, [*texts.items(), (60, texts[60])], labels
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = materialize(
            stage(spark, list(outputs.values())[-1], str(data_dir)), name
        )
    return texts, outputs


def test_filter_stages_drop_expected_documents_and_preserve_schema(staged):
    texts, outputs = staged
    expected_ids = set(texts)
    dropped_by_stage = {
        "toxicity": range(40),
        "exact_dedup": [300, 304],
        "near_dedup": [301],
        "substring_dedup": [],
    }
    for name, dropped_ids in dropped_by_stage.items():
        expected_ids -= set(dropped_ids)
        actual = rows(outputs[name], "doc_id", "score", "kept", "n_words")
        assert set(actual) == {(doc_id, *["extra"] * 3) for doc_id in expected_ids}
        assert outputs[name].dtypes == outputs["input"].dtypes


def test_substring_dedup_removes_only_duplicate_span(staged):
    texts, outputs = staged
    actual = collect_as_dict(outputs["substring_dedup"], "doc_id", "text")
    assert actual == {doc_id: texts[doc_id] or "" for doc_id in actual} | {
        302: "Opening\nline closing\n\nline"
    }
    assert collect_as_dict(outputs["substring_dedup"], "doc_id", "n_chars")[302] == len(
        actual[302]
    )


def test_remaining_documents_are_packed(staged):
    _, outputs = staged
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    texts = collect_as_dict(outputs["substring_dedup"], "doc_id", "text")
    packed = collect_as_dict(outputs["packing"], "doc_id", "ids")
    assert packed == {
        doc_id: np.uint32([*tokenizer.encode(text).ids, 1]).tobytes()
        for doc_id, text in texts.items()
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path, monkeypatch):
    write_tables(spark, tmp_path, [], [])
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "sequences")]
    )
    corpus_pipeline.main()
    assert spark.read.parquet(str(tmp_path / "sequences")).collect() == []
