"""Test that each data quality check flags the invalid input it is meant to detect."""

import pytest
from cineledger.operators import cleaning, quality
from tests import builders
from tests.builders import raw_films, make_raw_record
from tests.support import rows


def test_violations_are_reported_per_source_file(spark):
    raw_df = raw_films(
        spark,
        make_raw_record(1, runtime=""),
        make_raw_record(
            1, src_file="films_b.json", release_date="soon", genre_ids=[98, 99]
        ),
        make_raw_record(None, src_file="films_b.json", budget="-1", vote_average="11"),
        make_raw_record(None, src_file="films_b.json"),
    )
    assert rows(quality.run_file_checks(raw_df, builders.genres(spark))) == [
        ("films_a.json", 1, 0, 0, 0, 0, 0, 0, "PASS"),
        ("films_b.json", 3, 2, 1, 1, 1, 1, 1, "FAIL"),
    ]


def test_duplicates_are_compared_after_type_casting(spark):
    raw_df = raw_films(
        spark,
        make_raw_record(1, budget="1e3"),
        make_raw_record(1, budget="5"),
        make_raw_record(1),
        make_raw_record(2),
        make_raw_record(2, src_file="films_b.json", title="film 2", runtime=None),
        make_raw_record(3),
    )
    actual = rows(
        quality.find_duplicate_conflicts(cleaning.normalize(raw_df)),
        "tmdb_id",
        "n_copies",
        "n_files",
        "differing",
    )
    assert actual == [(1, 3, 1, None), (2, 2, 2, "title,runtime")]


@pytest.mark.parametrize(
    ("batch", "stored", "expected"),
    [
        ([1, 2], [1, 2], (2, 2, 0, 0, None, "PASS")),
        ([1], [1, 2], (1, 2, 0, 1, None, "WARN")),
        (range(7, 14), [7, 50], (7, 2, 6, 1, "8,9,10,11,12", "FAIL")),
    ],
)
def test_reconcile_fails_on_missing_films_and_warns_on_extra_films(
    spark, batch, stored, expected
):
    input_dfs = (builders.pairs(spark, "tmdb_id", zip(ids)) for ids in (batch, stored))
    assert rows(quality.reconcile(*input_dfs)) == [expected]
