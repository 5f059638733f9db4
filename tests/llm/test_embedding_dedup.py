"""Test embedding deduplication with Hamming hash tables against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from cineledger.llm.binary_codes import fit_quantiser, learn_rotation, normalise_vectors
from cineledger.llm.embedding_dedup import VECTORS_PER_BLOCK, similar_vectors
from cineledger.llm.tiles import assign_all_tiles
from tests.llm.corpora import compute_component_ids, with_conflicting_columns
from tests.support import rows

THRESHOLD = 0.93


def table(spark, records):
    return with_conflicting_columns(
        spark.createDataFrame(
            records, "vec_id long, embedding array<double>, label int"
        )
    )


def rotate_vectors(rng, unit_vectors, cosines):
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalise_vectors(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        unit_vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]
    )


def brute_force_dedup(vectors, labels):
    unit_vectors = normalise_vectors(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= THRESHOLD)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = compute_component_ids(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, int(adjacency[node].sum()), root, node == root)
        for node, root in roots.items()
    ]


def run_similarity_search(spark, vectors, labels, **options):
    records = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    return rows(similar_vectors(table(spark, records), THRESHOLD, **options))


@pytest.mark.parametrize("offset", [0, 1.5], ids=["centred", "off-centre"])
def test_high_recall_and_no_false_positives_near_threshold(spark, offset):
    rng = np.random.default_rng(1)
    base_vectors = normalise_vectors(rng.normal(offset, size=(1000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors, np.tile([0.9301, 0.9299], 500)),
        ]
    )
    labels = np.zeros(len(vectors), int)
    actual = np.array(run_similarity_search(spark, vectors, labels))[:, 1]
    expected = np.array(brute_force_dedup(vectors, labels))[:, 1]
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum() >= 980


@pytest.mark.parametrize("block_vectors", [VECTORS_PER_BLOCK, 40])
def test_large_duplicate_groups_are_counted_exactly(spark, block_vectors):
    rng = np.random.default_rng(2)
    duplicates = np.tile(normalise_vectors(rng.normal(size=(1, 32))), (300, 1))
    # Some fall inside the duplicated vector's clique and some just outside, but all are well above the threshold.
    near_duplicates = rotate_vectors(
        rng, duplicates, np.tile([0.997, 0.997, 0.98], 100)
    )
    vectors = np.vstack(
        [
            duplicates[:100],
            3 * duplicates[:5],
            near_duplicates,
            rng.normal(size=(300, 32)),
        ]
    )
    vectors, labels = rng.permutation(vectors), rng.choice([0, 0, 0, 1], len(vectors))
    assert run_similarity_search(
        spark, vectors, labels, recall=0.99999, block_vectors=block_vectors
    ) == brute_force_dedup(vectors, labels)


def test_large_clique_is_not_replicated_across_tiles(spark):
    members = spark.range(5010).selectExpr(
        "0L AS group", "id node", "1 / 128 weight", "if(id < 5000, 3, NULL) clique"
    )
    tiled = assign_all_tiles(members)
    assert rows(tiled.groupBy("clique").count()) == [(None, 10 * 41), (3, 5000)]


def test_invalid_vectors_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    records = [(100 + index, vector, 1) for index, vector in enumerate(invalid_vectors)]
    records += [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1e-300], 1),
    ]
    records += [(4, [1.0, 1.0], None), (5, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    records += [(6, [1.0, 1.0, 0.0], 1), (7, [1.0, 1.0, 0.1], 1)]
    assert rows(similar_vectors(table(spark, records), THRESHOLD)) == [
        (None, 0, None, True),
        *[(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False)],
        *[(4, 0, 4, True), (5, 0, 5, True), (6, 1, 6, True), (7, 1, 6, False)],
        *((100 + index, 0, 100 + index, True) for index in range(len(invalid_vectors))),
    ]


def test_empty_input(spark):
    assert similar_vectors(table(spark, []), THRESHOLD).collect() == []


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    sample = np.random.default_rng(3).normal(
        2, np.linspace(0.2, 3, 16), size=(2000, 16)
    )
    centred = sample - sample.mean(axis=0)
    before, after = (
        centred @ learn_rotation(centred, np.random.default_rng(4), steps)
        for steps in (0, 25)
    )
    assert (
        np.square(np.sign(after) - after).sum()
        < np.square(np.sign(before) - before).sum()
    )
    codes = fit_quantiser(sample, len(sample), THRESHOLD, 0.99).codes(
        normalise_vectors(sample)
    )
    assert (
        np.abs(np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) - 0.5).max()
        < 0.1
    )


def test_hash_key_length_grows_with_vector_count():
    sample = np.random.default_rng(5).normal(size=(500, 64))
    small, large = (
        fit_quantiser(sample, num_vectors, THRESHOLD, 0.99)
        for num_vectors in (10**3, 10**7)
    )
    assert small.key_bits < large.key_bits == 18 and small.tables < large.tables
