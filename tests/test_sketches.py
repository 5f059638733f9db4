"""Compare sketch estimates with exact counts."""

from collections import Counter

import pytest

from cineledger import schemas
from cineledger.analytics import sketches
from cineledger.queries import analytics, sql
from tests import builders
from tests.support import collect_as_dict, rows, run_sql


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1" if request.param == "supplied" else awkward_dir)


def test_approx_distinct_film_counts_are_within_five_percent(spark, data_dir):
    statement = """SELECT make_timestamp(epoch_us(fetched_at))::DATE, list(id)
                   FROM film_updates WHERE id IS NOT NULL GROUP BY 1"""
    ids_by_day = dict(
        zip(*run_sql(data_dir, statement).to_pydict().values(), strict=True)
    )
    actual = rows(analytics.approx_films_refreshed(spark, data_dir))
    assert [row[0] for row in actual] == sorted(ids_by_day)
    for window_end, *estimates in actual:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            exact = len(
                set().union(
                    *(
                        ids
                        for day, ids in ids_by_day.items()
                        if 0 <= (window_end - day).days < window_days
                    )
                )
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def assert_frequent_films_found(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        tmdb_id for tmdb_id, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for tmdb_id, estimate in estimates.items():
        assert exact_counts[tmdb_id] >= 0.001 * total
        assert abs(estimate - exact_counts[tmdb_id]) <= 0.001 * total


def test_finds_most_refreshed_films(spark, data_dir):
    exact_counts = Counter(
        run_sql(data_dir, "SELECT id FROM film_updates WHERE id IS NOT NULL")[
            0
        ].to_pylist()
    )
    assert_frequent_films_found(
        collect_as_dict(
            analytics.approx_most_refreshed_films(spark, data_dir),
            "tmdb_id",
            "est_rows",
        ),
        exact_counts,
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ids_df = spark.range(300_000, numPartitions=3).selectExpr(
        "if(id % 10 = 0, -(id DIV 10 % 50), id) AS id"
    )
    exact_counts = Counter(ids_df.toArrow()[0].to_pylist())
    assert_frequent_films_found(
        collect_as_dict(sketches.most_refreshed_films(ids_df), "tmdb_id", "est_rows"),
        exact_counts,
    )


def test_all_null_ids_produce_no_estimates(spark):
    updates_df = builders.make_df(
        spark, schemas.FILM_UPDATES, [builders.update(1, None, 0)]
    )
    assert (
        rows(sketches.most_refreshed_films(updates_df))
        == rows(sketches.count_refreshed_films(updates_df))
        == []
    )
