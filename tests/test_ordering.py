"""Compare the distributed ordering operators with a Python reference, using groups that span many partitions."""

import random
import statistics
from collections import defaultdict

import pytest

from cineledger.operators.components import component_roots
from cineledger.operators.ordering import (
    number_rows,
    running_minimum,
    with_running_total,
    with_neighbours,
)
from tests import builders
from tests.support import collect_as_dict, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def grouped():
    """Return (group, position, weight) rows keyed by group, skewed so that most are in group 5."""
    rng, groups = random.Random(1), defaultdict(list)
    for pos in range(-300, 300):
        group = 5 if rng.random() < 0.6 else rng.randrange(40)
        groups[group].append((group, pos, rng.randrange(4)))
    return groups


def make_shuffled_df(spark, groups):
    data = [row for group_rows in groups.values() for row in group_rows]
    random.Random(2).shuffle(data)
    return builders.pairs(spark, "grp place weight", data)


def test_row_numbers_are_consecutive_in_sort_order(spark, grouped):
    numbered_df, row_count = number_rows(
        make_shuffled_df(spark, grouped), ["place"], "row_no"
    )
    assert row_count == 600
    assert collect_as_dict(numbered_df, "place", "row_no") == {
        pos: pos + 300 for pos in range(-300, 300)
    }


def test_running_total_spans_partitions(spark, grouped):
    expected = [
        (
            *row,
            sum(weight for _, _, weight in group_rows[:i]),
            sum(weight for _, _, weight in group_rows),
        )
        for group_rows in grouped.values()
        for i, row in enumerate(group_rows)
    ]
    assert rows(
        with_running_total(
            make_shuffled_df(spark, grouped), ["grp"], ["place"], "weight"
        )
    ) == sorted(expected)


def test_running_minimum_spans_partitions_and_ignores_nulls(spark, grouped):
    sparse_df = make_shuffled_df(spark, grouped).selectExpr(
        "grp", "place", "if(place % 90 = 0, -place, NULL) AS mark"
    )
    expected = [
        (
            pos,
            min(
                (
                    -prev_pos
                    for _, prev_pos, _ in group_rows[: i + 1]
                    if prev_pos % 90 == 0
                ),
                default=None,
            ),
        )
        for group_rows in grouped.values()
        for i, (_, pos, _) in enumerate(group_rows)
    ]
    assert rows(
        running_minimum(sparse_df, ["grp"], ["place"], "mark"), "place", "least"
    ) == sorted(expected)


def test_with_neighbours_finds_adjacent_rows_across_partitions(spark, grouped):
    expected = []
    for group_rows in grouped.values():
        positions = [None, *(pos for _, pos, _ in group_rows), None]
        expected += [
            (positions[i + 1], positions[i], positions[i + 2], i, len(group_rows))
            for i in range(len(group_rows))
        ]
    result_df = with_neighbours(
        make_shuffled_df(spark, grouped), ["grp"], ["place"], ["place"]
    )
    assert rows(
        result_df, "place", "previous.place", "following.place", "before", "total"
    ) == sorted(expected)


def test_empty_input_returns_empty_output(spark):
    empty_df = builders.pairs(spark, "grp place weight", [])
    numbered_df, row_count = number_rows(empty_df, ["place"], "row_no")
    assert (rows(numbered_df), row_count) == ([], 0)
    assert rows(with_running_total(empty_df, ["grp"], ["place"], "weight")) == []


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    chain = random.Random(3).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2**40, leaf) for leaf in range(1000, 1100)),
        (7, 8),
        (8, 7),
        (9, 9),
    ]
    expected = (
        dict.fromkeys(range(101, 300), 100)
        | dict.fromkeys([*range(1001, 1100), 2**40], 1000)
        | {8: 7}
    )
    assert (
        collect_as_dict(
            component_roots(builders.pairs(spark, "one other", edges)), "node", "root"
        )
        == expected
    )
