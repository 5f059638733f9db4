"""Test distributed scoring against a reference implementation of context-tree weighting using exact fractions."""

import math
import random
from collections import Counter
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F

from cineledger.llm.lm_scoring import score_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_words, words_of
from tests.support import collect_as_dict, rows


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the text."""
    data = (
        b"\n" * depth
        + "".join(f"{word} " for word in words_of(text, lower=True)).encode()
        + b"\n"
    )
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:bit_index], data[pos - depth : pos][::-1], bit)
            for bit_index, bit in enumerate(bits)
        )


@cache
def weighted_probability(events):
    estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return estimate
    branches = {context[0] for context, _ in events}
    children = (
        tuple((context[1:], bit) for context, bit in events if context[0] == byte)
        for byte in branches
    )
    return (estimate + math.prod(map(weighted_probability, children))) / 2


def brute_force_score(train_texts, text, depth):
    train_events = [
        event
        for train_text in train_texts
        for event in get_bit_contexts(train_text, depth)
    ]
    log_prob = 0
    for bit_prefix, context, bit in get_bit_contexts(text, depth):
        events = tuple(event[1:] for event in train_events if event[0] == bit_prefix)
        log_prob += math.log10(
            weighted_probability((*events, (context, bit)))
            / weighted_probability(events)
        )
    return log_prob


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_scores_match_brute_force(spark, many_partitions, depth):
    rng = random.Random(depth)
    texts = [" ".join(generate_words(rng, 3)) for _ in range(9)] + [
        None,
        "",
        " É KA\x00\n\nlo",
        "\U0001f600 zz",
    ]
    scored = score_documents(
        make_documents(spark, enumerate(texts)),
        F.col("doc_id") % 3 == 0,
        depth,
        group_bytes=200,
    )
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    expected = {
        doc_id: brute_force_score(train_texts, text, depth)
        for doc_id, text in enumerate(texts)
    }
    assert collect_as_dict(scored, "doc_id", "score") == pytest.approx(
        expected, rel=1e-9
    )


def test_baseline_matches_smoothed_unigram_model(spark):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one again"),
        (4, "one"),
        (20, "ONE unseen"),
        (21, "long text " * 150_000),
    ]
    held_out = [doc_id is not None and doc_id % 5 == 0 for doc_id, _ in texts]
    tokenized = [[*words_of(text, lower=True), None] for _, text in texts]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized, held_out)
        if not is_held_out
        for token in tokens
    )
    normaliser = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            pytest.approx(
                sum(math.log10((counts[token] + 0.1) / normaliser) for token in tokens)
            ),
        )
        for (doc_id, _), tokens, is_held_out in zip(texts, tokenized, held_out)
    ]
    scored = score_documents(
        make_documents(spark, texts), F.col("doc_id") % 5 == 0, group_bytes=2**18
    )
    actual = rows(
        scored,
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
    )
    assert actual == sorted(expected, key=lambda row: (row[0] is not None, row[0]))


def test_in_distribution_text_has_lower_bits_per_byte_than_shuffled_text(spark):
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, 100)) for _ in range(50)]
    texts[1] = "".join(rng.sample(texts[0], len(texts[0])))
    bits_per_byte = collect_as_dict(
        score_documents(make_documents(spark, enumerate(texts)), F.col("doc_id") < 2),
        "doc_id",
        "bits_per_byte",
    )
    assert bits_per_byte[0] < 2.2 and bits_per_byte[1] > 6


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    scored = score_documents(make_documents(spark, [(1, "ab"), (2, None)]), F.lit(True))
    assert (
        rows(scored, "n_known", "train_tokens", "bits_per_byte")
        == [(0, 0, pytest.approx(8))] * 2
    )
    assert score_documents(make_documents(spark, []), F.lit(False)).collect() == []
