"""Test sum-of-squares bin packing of chunks, and that every document can be recovered from the packed sequences."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cineledger.llm import packing
from cineledger.llm.token_counts import load_vocabulary, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents
from tests.support import rows

END_ID = 1


def sum_of_squares(gaps):
    return sum(count**2 for gap, count in Counter(gaps).items() if gap)


@pytest.mark.parametrize("seed", range(5))
def test_each_placement_minimises_sum_of_squares(seed):
    capacity, gaps = 20, []
    lengths = random.Random(seed).choices(range(1, capacity + 1), k=200)
    for length, sequence_id, offset in zip(
        lengths, *packing.place_by_sum_of_squares(lengths, capacity)
    ):
        candidates = [
            [*gaps[:index], gap - length, *gaps[index + 1 :]]
            for index, gap in enumerate([*gaps, capacity])
        ]
        assert offset == capacity - [*gaps, capacity][sequence_id]
        gaps = candidates[sequence_id]
        assert min(gaps) >= 0
        assert sum_of_squares(gaps) == min(
            sum_of_squares(candidate) for candidate in candidates if min(candidate) >= 0
        )


def test_shard_sequence_count_is_near_lower_bound():
    lengths = np.sort(
        np.random.default_rng(0).lognormal(6.3, 1.1, 5000).astype(int).clip(1, 4096)
    )[::-1]
    sequence_ids, _ = packing.place_and_repack(lengths, 4096)
    assert len(set(sequence_ids)) <= math.ceil(lengths.sum() / 4096 * 1.003)


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError):
        packing.place_by_sum_of_squares([5], 4)


def test_sequences_contain_every_document_exactly_once(spark, many_partitions):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    capacity = 16
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        *((100 + size, "cat " * size) for size in range(34)),
    ]
    chunks = packing.tokenize_and_chunk(
        make_documents(spark, texts), load_vocabulary(path), END_ID, capacity
    )
    packed = packing.pack(chunks, capacity, pieces_per_shard=100).cache()

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        expected.update(
            (doc_id, pos // capacity, pos, *ids[pos : pos + capacity])
            for pos in range(0, len(ids), capacity)
        )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed.collect()
    )
    assert actual == expected
    assert max(map(len, sequences.values())) == capacity
    assert len(set(rows(packed, "sequence_id", "offset"))) == expected.total()
    packed.unpersist()


def test_placement_is_independent_of_partitioning_and_extra_columns(spark):
    chunks = spark.range(300).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 7 + 1 AS length"
    )
    conflicting = chunks.repartition(5).selectExpr(
        "*", "'x' AS row", "'x' AS shard", "'x' AS given", "'x' AS offset"
    )
    placements = [
        rows(packing.pack(df, 10, 100), "doc_id", "sequence_id", "offset")
        for df in (chunks, conflicting)
    ]
    assert placements[0] == placements[1]
    assert packing.pack(chunks.limit(0)).collect() == []
