"""Toxicity scoring by compression distance, comparing text windows under a toxic and a non-toxic dictionary.

Each zstandard dictionary is built from the most discriminative words of one class. Every word is replaced with an
eight-byte hash before compression. On raw text, incidental substring matches affect a window's compressed size more
than an insult does, and a short insult saves no more bytes than the match costs to encode.

A document's evidence is the sum, over its windows, of the bytes the toxic dictionary saves beyond a threshold.
The dictionary size, the threshold and the mapping from evidence to probability are calibrated by cross-validation.
Scoring takes a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.llm.batches import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    sum_segments,
    find_run_boundaries,
    slice_by_bytes,
    make_text_udf,
)
from cineledger.llm.sampling import hash_sample
from cineledger.llm.words import WordBatch
from cineledger.operators.rows import union_by_name
from cineledger.workspace import materialize, scratch_space

SAMPLE_DOCUMENTS = 3000
SAMPLE_BYTES = 2**24
WINDOW_WORDS = 32

_NUM_FOLDS = 8
_DICTIONARY_SIZE_GRID = (8, 16, 32, 64, 96, 128, 192, 256, 1024, 4096)
_THRESHOLD_BYTES_GRID = (0, 2, 6)
# Leading zeros keep each window compressible, so zstandard never falls back to storing it uncompressed.
_PADDING_CODES = 4
_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


@dataclass(frozen=True)
class ToxicityModel:
    """The contents of both dictionaries, the per-window threshold in bytes, and the logistic regression weights."""

    toxic: bytes
    ordinary: bytes
    threshold: int
    weights: tuple[float, ...]


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses a random sample of full texts, capped per class at ``sample_documents`` and ``sample_bytes``. Null
    ids and labels are ignored, and an id with conflicting labels counts as toxic. If either class has no examples,
    every text gets the same score: the smoothed fraction of toxic labels, which is below 0.5 if there are no labels.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with scratch_space(docs.sparkSession):
        valid_labels = materialize(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
        )
        class_counts = dict(valid_labels.groupBy("toxic").count().collect())
        sampled_labels = union_by_name(
            hash_sample(
                valid_labels.filter(F.col("toxic") == label),
                "doc_id",
                sample_documents,
                class_counts.get(label, 0),
            )
            for label in (0, 1)
        )
        sample = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("toxic", "rank_no")
        )
        sample = materialize(
            sample.agg(F.make_valid_utf8(F.max("text")).alias("text")), "sample"
        )
        non_toxic, toxic = (
            _take_texts_within_budget(
                sample.filter(F.col("toxic") == label), sample_bytes
            )
            for label in (0, 1)
        )
    prior_odds = (class_counts.get(1, 0) + 0.5) / (class_counts.get(0, 0) + 1)
    if not len(non_toxic) or not len(toxic):
        return ToxicityModel(b"", b"", 0, (float(np.log(prior_odds)), 0.0, 0.0))
    return _fit(
        pa.concat_arrays([non_toxic, toxic]),
        np.arange(len(non_toxic) + len(toxic)) >= len(non_toxic),
        prior_odds,
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, 1 if the score is at least 0.5.

    The score depends only on the text and covers all of its windows. Null and empty texts score like any text without
    evidence. Rows are scored independently, so duplicates and nulls in other columns are preserved. Existing
    ``score`` and ``predicted`` columns are replaced.
    """

    def make_scorer():
        compressors = _make_compressor(model.ordinary), _make_compressor(model.toxic)

        def score(texts: pa.Array) -> pa.Array:
            windows, window_counts = _encode_windows(texts)
            features = _build_features(
                _compute_compression_savings(windows, *compressors),
                window_counts,
                model.threshold,
            )
            return pa.array(_sigmoid(features @ model.weights))

        return score

    scored = docs.withColumn(
        "score", make_text_udf(make_scorer, "double")(F.make_valid_utf8(text_col))
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _take_texts_within_budget(sample: DataFrame, byte_budget: int) -> pa.Array:
    """Collect the sampled texts in their random order, skipping any that exceed the remaining byte budget."""
    selected_ranks = []
    for rank_no, size in sorted(
        sample.select("rank_no", F.octet_length("text")).collect()
    ):
        if (size or 0) <= byte_budget:
            selected_ranks.append(rank_no)
            byte_budget -= size or 0
    selected = sample.filter(
        f"rank_no IN ({', '.join(map(str, selected_ranks)) or 'NULL'})"
    )
    return selected.toArrow().sort_by("rank_no")["text"].combine_chunks()


def _encode_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of word hashes per window, ignoring case and ASCII punctuation, and each text's window count."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    words = WordBatch(
        binary_array(
            np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8),
            offsets,
        )
    )
    window_counts = -(-words.counts // WINDOW_WORDS)
    hashes = np.zeros(window_counts.sum() * WINDOW_WORDS, np.uint64)
    hashes[
        words.per_word(sizes_to_offsets(window_counts)[:-1] * WINDOW_WORDS)
        + words.places()
    ] = words.hashes
    return (
        np.pad(hashes.reshape(-1, WINDOW_WORDS), ((0, 0), (_PADDING_CODES, 0))),
        window_counts,
    )


def _make_compressor(content: bytes):
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        window_log=17,
        hash_log=17,
        min_match=5,
        target_length=1,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compute_compression_savings(windows: np.ndarray, non_toxic, toxic) -> np.ndarray:
    """Return the bytes saved per window by the toxic dictionary relative to the non-toxic one."""
    if not len(windows):
        return np.zeros(0, np.int64)
    spans = (
        np.column_stack([np.arange(len(windows)), np.ones(len(windows))]).astype(
            np.uint64
        )
        * windows[0].nbytes
    )
    segments = zstandard.BufferWithSegments(windows.tobytes(), spans.tobytes())
    non_toxic_sizes, toxic_sizes = (
        np.fromiter(map(len, compressor.multi_compress_to_buffer(segments)), int)
        for compressor in (non_toxic, toxic)
    )
    return non_toxic_sizes - toxic_sizes


def _build_features(
    savings: np.ndarray, window_counts: np.ndarray, threshold: int
) -> np.ndarray:
    """Build the intercept, log evidence and evidence density. Density down-weights an isolated word in a long text."""
    evidence = sum_segments(
        np.maximum(savings - threshold, 0), sizes_to_offsets(window_counts)
    )
    return np.column_stack(
        [
            np.ones(len(window_counts)),
            np.log1p(evidence),
            np.sqrt(evidence / (window_counts + 1)),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit(texts: pa.Array, is_toxic: np.ndarray, prior_odds: float) -> ToxicityModel:
    windows, window_counts = map(
        np.concatenate,
        zip(*(_encode_windows(texts[rows]) for rows in slice_by_bytes(texts))),
    )
    folds = np.arange(len(texts)) % _NUM_FOLDS
    hashes, doc_freqs = _count_document_frequencies(
        windows, window_counts, 2 * folds + is_toxic
    )
    total_doc_freqs = doc_freqs.sum(axis=0)
    # Compute out-of-fold savings: each window is compressed with dictionaries trained without its document.
    savings = np.zeros((len(_DICTIONARY_SIZE_GRID), len(windows)), np.int64)
    for fold in range(_NUM_FOLDS):
        held_out = np.repeat(folds == fold, window_counts)
        rankings = list(
            _rank_discriminative_words(hashes, total_doc_freqs - doc_freqs[fold])
        )
        for row, size in enumerate(_DICTIONARY_SIZE_GRID):
            savings[row, held_out] = _compute_compression_savings(
                windows[held_out],
                *(_make_compressor(ranking[:size].tobytes()) for ranking in rankings),
            )
    # Reweight the sample to match the class odds across all labels.
    sample_weights = np.where(
        is_toxic, prior_odds / is_toxic.mean(), 1 / (1 - is_toxic.mean())
    ) / (1 + prior_odds)
    (_, weights), size, threshold = min(
        (
            _fit_logistic_regression(
                _build_features(window_savings, window_counts, threshold),
                is_toxic,
                sample_weights,
            ),
            size,
            threshold,
        )
        for size, window_savings in zip(_DICTIONARY_SIZE_GRID, savings)
        for threshold in _THRESHOLD_BYTES_GRID
    )
    non_toxic, toxic = (
        ranking[:size].tobytes()
        for ranking in _rank_discriminative_words(hashes, total_doc_freqs)
    )
    return ToxicityModel(toxic, non_toxic, threshold, weights)


def _count_document_frequencies(
    windows: np.ndarray, window_counts: np.ndarray, fold_class_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes found in multiple documents, and their document frequencies by fold, class and hash."""
    doc_hashes = [
        np.unique(document)[1:]
        for document in np.split(windows, sizes_to_offsets(window_counts)[1:-1])
    ]
    occurrences = np.concatenate(doc_hashes)
    fold_class_ids = np.repeat(fold_class_ids, list(map(len, doc_hashes)))
    sorted_hashes = np.sort(occurrences)
    boundaries = find_run_boundaries(sorted_hashes)
    hashes = sorted_hashes[boundaries[:-1][np.diff(boundaries) > 1]]
    hash_indices = (
        pc.index_in(occurrences, pa.array(hashes)).fill_null(len(hashes)).to_numpy()
    )
    doc_freqs = np.bincount(
        fold_class_ids * (len(hashes) + 1) + hash_indices,
        minlength=2 * _NUM_FOLDS * (len(hashes) + 1),
    )
    return hashes, doc_freqs.reshape(_NUM_FOLDS, 2, -1)[:, :, :-1]


def _rank_discriminative_words(
    hashes: np.ndarray, doc_freqs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the strongly overrepresented words of the non-toxic class, then the toxic class, by descending lift."""
    class_totals = doc_freqs.sum(axis=1) + 1
    for label, other_label in ((0, 1), (1, 0)):
        lift = (
            doc_freqs[label]
            / (doc_freqs[other_label] + 1)
            * class_totals[other_label]
            / class_totals[label]
        )
        discriminative = np.flatnonzero((lift >= 4) & (doc_freqs[label] >= 2))
        yield hashes[discriminative[np.argsort(-lift[discriminative], kind="stable")]]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a lightly L2-regularized logistic regression with bounded Newton steps. Return the loss and weights."""
    weights = np.zeros(features.shape[1])
    penalty = 0.1
    for _ in range(40):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + penalty * weights
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
    logits = features @ weights
    return float(
        sample_weights @ np.logaddexp(0, np.where(labels, -logits, logits))
    ), tuple(weights.tolist())
