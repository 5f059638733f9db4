"""Test that the inverted-index join finds the same connected components as a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from cineledger.llm import tiles
from cineledger.llm.near_dedup import (
    DOCUMENTS_PER_BLOCK,
    NUM_HASHES,
    compute_collision_threshold,
    near_copies,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    compute_component_ids,
    make_documents,
    generate_words,
    words_of,
)
from tests.support import rows


def brute_force_dedup(texts, percent):
    shingles = {}
    for doc_id, text in texts:
        words = words_of(text, lower=True)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (src, dst)
        for src, dst in combinations(shingles, 2)
        if shingles[src]
        and 100 * len(shingles[src] & shingles[dst])
        >= percent * len(shingles[src] | shingles[dst])
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in compute_component_ids(shingles, edges).items()
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return words


@pytest.mark.parametrize(
    ("percent", "block_documents"), [(80, DOCUMENTS_PER_BLOCK), (85, 16)]
)
def test_components_match_brute_force(spark, percent, block_documents):
    rng = random.Random(percent)
    cluster_words, chain_words, boundary_words = (
        generate_words(rng, size) for size in (110, 400, 104)
    )
    texts = [*EDGE_CASE_TEXTS * 2, "ONE", "two  words", "Two\nwords", "É", "é"]
    # Add a large cluster straddling the threshold, a transitive chain, and pairs at and just below the threshold.
    texts += [
        " ".join(apply_random_edits(rng, cluster_words, rng.randint(0, 4)))
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[: percent + 4]),
        " ".join(boundary_words[-percent - 3 :]),
    ]
    rng.shuffle(texts)
    texts = list(enumerate(texts))
    actual = near_copies(
        make_documents(spark, texts), percent, block_documents=block_documents
    )
    assert rows(actual) == brute_force_dedup(texts, percent)


def test_templated_pages_are_split_into_small_groups_before_comparison(
    spark, monkeypatch
):
    rng = random.Random(7)
    max_group_sizes = []
    original_spanning_links = tiles.spanning_links
    template = generate_words(rng, 74)
    pages = [template + generate_words(rng, rng.randint(25, 45)) for _ in range(300)]
    # Add near-duplicates, a chain of prefixes down to the template, and pairs at and just below the threshold.
    pages += [apply_random_edits(rng, page, rng.randint(1, 3)) for page in pages[:20]]
    pages += [pages[20][:size] for size in range(74, 100, 8)]
    for size in (89, 88):
        full_page = template + generate_words(rng, 30)
        pages += [full_page, full_page[:size]]
    texts = list(enumerate(map(" ".join, rng.sample(pages, len(pages)))))

    def spanning_links_spy(members, *args):
        max_group_sizes.append(
            members.groupBy("group").count().groupBy().max("count").first()[0]
        )
        return original_spanning_links(members, *args)

    monkeypatch.setattr(tiles, "spanning_links", spanning_links_spy)
    actual = near_copies(
        make_documents(spark, texts + texts[:50]), 85, block_documents=4
    )
    expected = brute_force_dedup(texts, 85)
    assert rows(actual) == sorted(expected + expected[:50])
    _, max_size_before_split, max_size_after_split = max_group_sizes
    assert max_size_before_split > 250 and max_size_after_split < 20


def test_null_ids_and_duplicate_rows(spark):
    docs = make_documents(spark, [(None, "a"), (2, "a"), (2, "a"), (None, "b")])
    assert rows(near_copies(docs)) == [
        (None, 1, None, True),
        (None, 1, 2, False),
        (2, 1, 2, True),
        (2, 1, 2, True),
    ]


def test_empty_input(spark):
    assert near_copies(make_documents(spark, [])).collect() == []


def test_collision_threshold_has_margin_below_expected_collisions(spark):
    assert (
        compute_collision_threshold(0.8)
        < compute_collision_threshold(0.85)
        < 0.7 * NUM_HASHES
        < compute_collision_threshold(1)
        == NUM_HASHES
    )
    with pytest.raises(ValueError):
        near_copies(make_documents(spark, []), percent=10)


def test_large_duplicate_group_skips_cross_block_comparisons(spark):
    num_compared = spark.sparkContext.accumulator(0)

    def make_match_all_predicate(data, offsets):
        num_compared.add(len(offsets) - 1)
        return lambda index, candidates: np.ones(len(candidates), bool)

    members = spark.range(3000).selectExpr(
        "0L AS group", "id AS node", "0.01D AS weight", "X'00' AS payload"
    )
    roots = tiles.find_connected_components(
        tiles.spanning_links(members, make_match_all_predicate), links_per_task=500
    )
    assert rows(roots) == [(node, 0) for node in range(1, 3000)]
    assert num_compared.value < 3100
