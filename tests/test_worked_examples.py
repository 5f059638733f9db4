"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import UTC, date, datetime
from decimal import Decimal
from math import sqrt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pytest import approx

from cineledger.queries.index import QUERIES
from cineledger.schemas import TABLES
from cineledger.sources.tables import table_path
from tests import builders
from tests.builders import (
    make_detail_response,
    make_page_response,
    make_raw_record,
    make_response,
    stored_film,
    update,
)
from tests.support import rows

THRILLER, TV, EPIC = builders.GENRE_NAMES.values()
HOURS_PER_DAY = 24


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables. ``links`` holds ``(tmdb_id, genre_id)`` pairs."""

    def run_query(name, links=(), raw_films=(), **tables):
        tables.setdefault(
            "genres",
            [
                {"genre_id": genre_id, "name": genre_name}
                for genre_id, genre_name in builders.GENRE_NAMES.items()
            ],
        )
        tables["film_genres"] = [
            {"film_id": 10 * tmdb_id, "genre_id": genre_id}
            for tmdb_id, genre_id in links
        ]
        tables["raw_films"] = [
            {"src_file": "films_a.json", "src_pos": pos, **record}
            for pos, record in enumerate(raw_films)
        ]
        for table, fields in TABLES.items():
            pq.write_table(
                builders.make_arrow_table(fields, tables.get(table, [])),
                table_path(tmp_path, table),
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def film(tmdb_id, revenue, rating=None, year=2015, **overrides):
    return stored_film(
        tmdb_id,
        revenue=revenue,
        vote_average=rating and Decimal(rating),
        release_year=year,
        **overrides,
    )


def hours_since_start(column):
    return ((F.unix_seconds(column) - builders.START.timestamp()) / 3600).alias(column)


def test_top_grossing_breaks_ties_by_lowest_id_including_at_limit(run):
    films = [
        film(6, 50),
        film(5, 50),
        film(4, 90, "7", None),
        film(3, 70),
        film(2, 70),
        film(1, 60),
        film(7, -1),
    ]
    assert rows(
        run("top_grossing", films=films),
        "rank_no",
        "tmdb_id",
        "release_year",
        "revenue",
        "vote_average",
    ) == [
        (1, 4, None, 90, 7),
        (2, 2, 2015, 70, None),
        (3, 3, 2015, 70, None),
        (4, 1, 2015, 60, None),
        (5, 5, 2015, 50, None),
    ]


def test_top_genres_are_ranked_after_rounding_half_up(run):
    films = [
        film(1, 1005),
        film(2, 1014),
        film(3, 9999, budget=0),
        film(4, -2125),
        film(5, 0),
    ]
    links = [(1, 2), (2, 1), (3, 1), (4, 3), (5, 3), (1, 99), (8, 1)]
    result_df = run("top_genres_by_roi", links, films=films)
    assert rows(result_df) == [
        (1, TV, 1.01, 1),
        (2, THRILLER, 1.01, 1),
        (3, EPIC, -1.06, 2),
    ]


def test_constraint_violations_count_each_film_once_and_check_both_foreign_keys(run):
    films = [
        film(1, 1, budget=1, vote_count=100),
        film(2, 0, budget=0, vote_count=99),
        film(3, -1),
    ]
    assert rows(
        run("constraint_violations", [(1, 1), (1, 99), (8, 99)], films=films)
    ) == [(2, 1, 2, 1, 1, 2)]


def test_change_set_uses_null_safe_comparison_of_rounded_values(run):
    def make_matching_record(tmdb_id, **overrides):
        stored_values = {
            "revenue": "2000",
            "runtime": "90",
            "vote_count": "200",
            "vote_average": "6.495",
            "popularity": "1",
        }
        return make_raw_record(
            tmdb_id, **{"title": f"Stored {tmdb_id}", **stored_values, **overrides}
        )

    raw_records = [
        make_matching_record(1),
        make_matching_record(2, imdb_id=None, revenue="1500"),
        make_matching_record(3, budget="0"),
        make_raw_record(4),
    ]
    assert rows(
        run(
            "load_change_set",
            [(1, 1), (1, 2), (3, 2)],
            raw_records,
            films=map(stored_film, [1, 2, 3]),
        )
    ) == [
        (1, "same", None, 0, 1),
        (2, "update", "imdb_id,revenue", -500, 0),
        (3, "absent", None, None, 0),
        (4, "insert", None, None, 0),
    ]


def test_correlations_average_tied_ranks_and_are_null_without_variance(run):
    films = [
        film(1, 10, "5"),
        film(2, 100, "5"),
        film(3, 1000, "8"),
        film(4, 10_000, "6", 2020),
    ]
    films += [film(5, 0, "9"), film(6, 50), film(7, 50, "9", None)]
    assert rows(
        run(
            "revenue_rating_correlation",
            [(tmdb_id, 1) for tmdb_id in range(1, 8)],
            films=films,
        )
    ) == [
        (THRILLER, "2010s", 3, approx(sqrt(3) / 2), approx(sqrt(3) / 2)),
        (THRILLER, "2020s", 1, None, None),
        (THRILLER, "all", 4, approx(3 / sqrt(5 * 6)), approx(3.5 / sqrt(5 * 4.5))),
    ]


def test_percentile_gaps_use_midranks_and_compare_only_adjacent_decades(run):
    films = [
        film(1, 20, "5", 2009),
        film(2, 10, "5", 2009),
        film(3, 10, "9", 2010),
        film(4, 20, "1", 2010),
    ]
    films += [film(5, 10, "5", 2020), film(6, 99, None, 2020)]
    assert rows(
        run(
            "genre_revenue_rating_gap",
            [(1, 1), (3, 1), (2, 2), (5, 2), (6, 2)],
            films=films,
        )
    ) == [
        (TV, "2000s", 1, 0.25, 0.5, -0.25, None),
        (TV, "2020s", 1, 0.5, 0.5, 0.0, None),
        (THRILLER, "2000s", 1, 0.75, 0.5, 0.25, None),
        (THRILLER, "2010s", 1, 0.25, 0.75, -0.5, -0.75),
    ]


def test_equal_revenues_can_fall_in_different_deciles(run):
    films = [
        film(1, 5, "2"),
        film(2, 7, "5"),
        film(3, 7, "9"),
        *(film(n, 10 * n, "6") for n in range(4, 12)),
    ]
    actual = rows(
        run("rating_by_revenue_decile", films=[*films, film(20, 0, "1"), film(21, 1)])
    )
    assert actual[:2] == [(1, 2, 5, 7, 3.5, 3.5), (2, 1, 7, 7, 9.0, 9.0)]
    assert actual[2:] == [(n - 1, 1, 10 * n, 10 * n, 6.0, 6.0) for n in range(4, 12)]


def test_cube_totals_count_each_film_once_and_hits_require_roi_above_two(run):
    films = [
        film(1, 2000, "6", 2025),
        film(2, 2001, None, 2020),
        film(3, 9000, "9", 2026),
        film(4, 9000, "9", None),
    ]
    metrics_by_genre = {
        None: (2, 1, 2001, 6.0),
        TV: (1, 0, 1000, 6.0),
        THRILLER: (1, 0, 1000, 6.0),
    }
    assert rows(
        run("dashboard_cube", [(1, 1), (1, 2), (2, 99), (3, 3)], films=films)
    ) == [
        (genre, decade, tier, *metrics)
        for genre, metrics in metrics_by_genre.items()
        for decade in (None, "2020s")
        for tier in (None, "Low (<$10M)")
    ]


def test_trends_split_revenue_among_genres_and_fill_missing_years(run):
    films = [
        film(1, 100, "4", 2000),
        film(2, 50, "8", 2000),
        film(3, 300, None, 2001),
        film(4, 70, "1", 1999),
    ]
    result_df = run(
        "genre_year_trend",
        [(1, 1), (1, 2), (1, 99), (2, 1), (3, 1), (4, 1)],
        films=films,
    )
    assert rows(
        result_df.filter(
            f"genre_name = '{THRILLER}' AND release_year NOT BETWEEN 2004 AND 2025"
        )
    ) == [
        (THRILLER, 2000, 2, 150, approx(2 / 3), None, 6.0, False),
        (THRILLER, 2001, 1, 300, 1.0, 2.0, 6.0, False),
        (THRILLER, 2002, 0, 0, None, 0.0, 6.0, False),
        (THRILLER, 2003, 0, 0, None, None, None, False),
        (THRILLER, 2026, 0, 0, None, None, None, True),
    ]
    assert result_df.count() == 3 * 27


def test_genre_pairs_exclude_films_without_revenue_or_known_genre(run):
    films = [film(1, 1000, "6"), film(2, 4000), film(3, 500), film(4, 500), film(5, 0)]
    links = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3), (4, 99), (5, 1), (5, 2)]
    assert rows(run("genre_pair_performance", links, films=films)) == [
        (TV, THRILLER, 2, 1.5, 2.5, 6.0),
        (TV, EPIC, 1, 0.75, 4.0, None),
        (THRILLER, EPIC, 1, 0.75, 4.0, None),
    ]


def test_roi_trimming_starts_at_twenty_films_and_drops_only_one_tied_value(run):
    films = [
        film(tmdb_id, revenue)
        for tmdb_id, revenue in enumerate([1000, 1000, *[2000] * 17, 64_000])
    ]
    links = [
        *((tmdb_id, 1) for tmdb_id in range(20)),
        *((tmdb_id, 2) for tmdb_id in range(1, 20)),
        (30, 2),
    ]
    assert rows(
        run("trimmed_genre_roi", links, films=[*films, film(30, 5, year=None)])
    ) == [
        (TV, "2010s", 19, approx(99 / 19), approx(99 / 19), 1.0, 64.0, approx(99 / 19)),
        (THRILLER, "2010s", 20, 5.0, approx(35 / 18), 1.0, 2.0, 5.0),
    ]


DUPLICATE_FILMS = [
    stored_film(1, title=" ÉTÉ ", film_id=90),
    stored_film(2, title="été"),
    stored_film(3, imdb_id="zz2"),
    stored_film(4, title="ete", imdb_id=""),
    stored_film(5, title="Undated", release_date=None, imdb_id=""),
    stored_film(6, title="Undated", release_date=None, imdb_id=None),
]


def test_duplicate_clusters_are_transitive_across_match_keys_and_ignore_blank_keys(run):
    result_df = run("duplicate_film_clusters", films=DUPLICATE_FILMS)
    assert rows(result_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_merge_keeps_first_stored_duplicate_with_union_of_genres(run):
    result_df = run(
        "merge_duplicate_films",
        [(9, 1), (9, 99), (2, 1), (3, 2), (4, 1)],
        films=DUPLICATE_FILMS[:4],
    )
    assert rows(result_df) == [
        (1, 90, 2, False, 0, 0),
        (2, 20, 2, True, 3, 2),
        (3, 30, 2, False, 0, 0),
        (4, 40, 4, True, 1, 0),
    ]


def test_drift_is_max_difference_between_cumulative_distributions(run):
    raw_records = [
        make_raw_record(1, revenue="10", popularity="1e300"),
        make_raw_record(2, revenue="20", popularity=None),
    ]
    result_df = run(
        "batch_drift_report",
        [],
        raw_records,
        films=[film(1, 10), film(2, 30), film(3, 30), film(4, 5, year=None)],
    )
    assert rows(result_df.filter("measure IN ('revenue', 'popularity')")) == [
        ("2015", "popularity", 1, 1, 3, 0, 1.0),
        ("2015", "revenue", 2, 0, 3, 0, approx(2 / 3)),
        ("all", "popularity", 1, 1, 4, 0, 1.0),
        ("all", "revenue", 2, 0, 4, 0, 0.5),
        ("unknown", "popularity", 0, 0, 1, 0, None),
        ("unknown", "revenue", 0, 0, 1, 0, None),
    ]


def test_history_breaks_timestamp_ties_by_highest_update_id_and_treats_revert_as_new_version(
    run,
):
    updates = [
        update(1, 1, 0),
        update(1, 1, 0),
        update(2, 1, 1),
        update(3, 1, 2, revenue=7),
        update(4, 1, 2, revenue=1900),
    ]
    updates += [update(5, 1, 3, revenue=5, vote_count=99), update(6, 1, 4)]
    columns = (
        "version_no",
        "revenue",
        hours_since_start("valid_from"),
        hours_since_start("valid_to"),
        "n_fetches",
        "revenue_change",
    )
    assert rows(run("film_history", film_updates=updates), *columns) == [
        (1, 1500, 0, 2, 2, None),
        (2, 1900, 2, 4, 1, 400),
        (3, 1500, 4, None, 1, -400),
    ]


def test_month_end_snapshots_forward_fill_and_assign_midnight_to_next_month(run):
    updates = [
        update(1, 1, 0, revenue=1000),
        update(2, 2, 0),
        update(3, 1, 61 * HOURS_PER_DAY, revenue=1001, release_date=None),
    ]
    assert rows(
        run(
            "catalog_month_ends",
            film_updates=[
                *updates,
                updates[1],
                update(4, 3, 99 * HOURS_PER_DAY, budget=0),
            ],
        )
    ) == [
        (date(2026, 3, 1), 2026, 2, 2, 1, 2500),
        (date(2026, 4, 1), 2026, 2, 0, 1, 2500),
        (date(2026, 5, 1), None, 1, 1, 1, 1001),
        (date(2026, 5, 1), 2026, 1, 0, 1, 1500),
    ]


def test_maturity_curve_uses_latest_update_per_week_since_release(run):
    updates = [
        update(1, 1, -25, revenue=1),
        update(2, 1, 0, revenue=100),
        update(3, 1, 6 * HOURS_PER_DAY - 1, revenue=500),
    ]
    updates += [
        update(4, 1, 6 * HOURS_PER_DAY, revenue=1000),
        update(5, 2, 0, revenue=300),
        update(6, 2, 20 * HOURS_PER_DAY, revenue=200),
    ]
    updates += [
        update(7, 3, 0, revenue=400),
        update(8, 3, 21 * HOURS_PER_DAY, revenue=100),
        update(9, 4, 0, release_date=None),
    ]
    assert rows(run("revenue_maturity_curve", film_updates=updates)) == [
        (0, 3, 2, 1.5),
        (1, 1, 1, 1),
        (3, 2, 1, 1),
    ]


def test_daily_activity_deduplicates_redeliveries_and_treats_one_day_delay_as_on_time(
    run,
):
    on_time_update = update(1, 1, 0, landed_at=datetime(2026, 3, 3, tzinfo=UTC))
    late_update = update(
        2,
        2,
        HOURS_PER_DAY,
        title=None,
        landed_at=datetime(2026, 3, 4, 0, 0, 1, tzinfo=UTC),
    )
    updates = [
        on_time_update,
        on_time_update,
        late_update,
        update(3, 1, 23.99, budget=0),
        update(4, None, 1),
    ]
    result_df = run("stream_daily_activity", film_updates=updates)
    assert rows(result_df) == [
        (date(2026, 3, 2), 3, 2, 1, 0),
        (date(2026, 3, 3), 0, 0, 0, 1),
    ]


def test_response_health_assigns_each_response_to_one_category(run):
    details = [
        make_detail_response(response_id, 1, http_status=status)
        for response_id, status in enumerate([200, 404, 429, None, 500, 502])
    ]
    details += [
        make_detail_response(7, 1, body="[]", minutes=59.9),
        make_detail_response(8, 1, minutes=60),
    ]
    result_df = run(
        "response_health",
        film_details=details,
        genre_payloads=[make_response(1, {"other": 1})],
    )
    assert rows(
        result_df.withColumn("hour_start", hours_since_start("hour_start"))
    ) == [
        ("details", 0, 7, 1, 1, 1, 1, 1, 2),
        ("details", 1, 1, 1, 0, 0, 0, 0, 0),
        ("genres", 0, 1, 0, 1, 0, 0, 0, 0),
    ]


def test_listing_coverage_counts_distinct_films_per_year(run):
    raw_records = [
        make_raw_record(1),
        make_raw_record(1),
        make_raw_record(2),
        make_raw_record(3, budget="0"),
        make_raw_record(None),
    ]
    pages = [
        make_page_response(1, 2010, [1, 1, 2, 3, 4]),
        make_page_response(2, 2011, [4]),
    ]
    result_df = run(
        "listing_coverage",
        [],
        raw_records,
        discover_pages=pages,
        films=[stored_film(1), stored_film(4)],
    )
    assert rows(result_df) == [(2010, 4, 3, 2, 2, 1), (2011, 1, 0, 0, 1, 0)]


def test_listed_films_get_first_matching_exclusion_reason(run):
    valid_record = {"id": 1, "release_date": "2010-12-31", "vote_count": 100}
    overrides = [
        {},
        {"id": None},
        {"vote_count": 99, "adult": True},
        {"release_date": None},
        {"adult": True},
        {"video": True},
    ]
    request = {"listing_id": 1, "request_year": 2010, "page_no": 1}
    pages = [
        make_response(
            1,
            {"results": [valid_record | override for override in overrides]},
            **request,
        ),
        make_page_response(2, 2010, [9], page_no=2),
    ]
    assert rows(
        run("flatten_discover_pages", discover_pages=pages), "result_pos", "excluded_by"
    ) == list(enumerate([None, "no_id", "few_votes", "other_year", "adult", "video"]))


GENRE_RECORDS = [
    make_raw_record(
        1, genres=[{"id": 1}, {"id": 2}, {"id": 1}], genre_ids=[2, None, 3]
    ),
    make_raw_record(1, genres=[], genre_ids=[2, 2, 4]),
    make_raw_record(2, budget="0"),
    make_raw_record(None),
    make_raw_record(3, genre_ids=None),
]


def test_detail_genres_take_precedence_over_listing_genres(run):
    assert rows(run("resolve_genre_ids", [], GENRE_RECORDS).drop("src_file")) == [
        (0, 1, 1, "detail", False),
        (0, 1, 2, "detail", True),
        (1, 1, 2, "listing", True),
        (1, 1, 4, "listing", True),
        (2, 2, 1, "listing", True),
        (3, None, 1, "listing", True),
    ]


def test_explode_links_unions_duplicate_records_and_flags_links_of_dropped_films(run):
    result_df = run("explode_links", [], GENRE_RECORDS)
    assert rows(result_df) == [
        (None, 1, False),
        (1, 1, True),
        (1, 2, True),
        (1, 4, True),
        (2, 1, False),
    ]
