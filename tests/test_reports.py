"""Tests for report behaviour not covered by the SQL comparison: row order, parameters and empty stores."""

from datetime import date
from decimal import Decimal

from cineledger.analytics import reports
from cineledger.analytics.comparables import find_comparable_films
from tests import builders
from tests.builders import stored_film
from tests.support import rows


def test_genre_coverage_reports_one_film_and_zero_links_for_unused_genre(spark):
    _, genres_df, links_df = builders.catalog(
        spark, [], [(10, 3), (20, 3), (10, 1), (10, 99)]
    )
    assert reports.genre_coverage(genres_df, links_df).collect() == [
        (1, "Épopée", 2, 2),
        (2, "TV Movie", 1, 0),
        (3, "Thriller", 1, 1),
    ]


def test_report_parameters_are_honoured(spark):
    unprofitable_films = [
        stored_film(n, revenue=n, vote_average=Decimal(n)) for n in range(1, 9)
    ]
    films_df = builders.catalog(spark, unprofitable_films).films
    assert rows(reports.loved_but_lost(films_df), "rank_no", "tmdb_id") == [(1, 8)]
    assert rows(
        reports.loved_but_lost(films_df, min_rating=Decimal(3), limit=2),
        "rank_no",
        "tmdb_id",
    ) == [(1, 8), (2, 7)]
    assert rows(
        reports.top_by_year(films_df, years=[2015], limit=1), "release_year", "tmdb_id"
    ) == [(2015, 8)]
    assert rows(reports.release_day_profile(films_df, year=2015)) == [
        (date(2015, 6, 1), 8, 1, 8)
    ]


def test_comparable_films_in_large_genre_match_brute_force_search(
    spark, many_partitions
):
    films = [
        stored_film(n, release_year=2010 + n % 7, budget=1 + n * n % 211)
        for n in range(700)
    ]
    catalog = builders.catalog(spark, films, [(film["film_id"], 1) for film in films])
    expected = []
    for film in films:
        candidates = (
            other
            for other in films
            if 1 <= film["release_year"] - other["release_year"] <= 5
        )
        nearest = sorted(
            (abs(other["budget"] - film["budget"]), other["tmdb_id"])
            for other in candidates
        )[:5]
        expected += [
            (film["tmdb_id"], rank_no, other_id, gap)
            for rank_no, (gap, other_id) in enumerate(nearest, start=1)
        ]
    assert (
        rows(
            find_comparable_films(catalog.films, catalog.film_genres).drop(
                "comparable_roi"
            )
        )
        == expected
    )
