"""Tests for upserts and deletes in the catalog store."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cineledger.errors import DataQualityError, ConstraintViolationError
from cineledger.operators import skew
from cineledger.operators.cleaning import normalize
from cineledger.plans import loading, maintenance
from cineledger.sources.store import CatalogStore
from tests import builders
from tests.builders import raw_films, make_raw_record, stored_film
from tests.support import collect_as_dict, rows

OCTOBER = datetime(2026, 10, 15, tzinfo=UTC)
NOVEMBER = datetime(2026, 11, 15, tzinfo=UTC)


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with films 1 and 2, plus an orphaned link that references surrogate key 70."""
    return builders.store(
        spark,
        tmp_path,
        [stored_film(1), stored_film(2, budget=0)],
        [(10, 1), (10, 2), (70, 1)],
    )


def load(store, records, links=(), run_time=OCTOBER):
    films_df = normalize(raw_films(store.spark, *records))
    return loading.upsert_films(
        store,
        films_df,
        builders.pairs(store.spark, "tmdb_id genre_id", links),
        run_time,
    )


def read_audit_columns(store):
    return rows(
        store.read("films"),
        "tmdb_id",
        "film_id",
        F.month("created_at"),
        F.month("updated_at"),
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_upsert_overwrites_values_preserves_surrogate_keys_and_only_appends_links(
    store, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_limit)
    batch = [
        make_raw_record(9),
        make_raw_record(1, imdb_id=None, vote_average="7.495", popularity="1.0005"),
        make_raw_record(5),
    ]
    links = [(1, 2), (1, 3), (9, 1)]
    assert load(store, batch, links) == (3, 3)
    assert read_audit_columns(store) == [
        (1, 10, 1, 10),
        (2, 20, 1, 1),
        (5, 72, 10, 10),
        (9, 71, 10, 10),
    ]
    updated_row = rows(
        store.read("films"), "tmdb_id", "imdb_id", "vote_average", "popularity"
    )[0]
    assert updated_row == (1, None, Decimal("7.50"), Decimal("1.001"))

    rows_before_rerun = rows(store.read("films").drop("updated_at"))
    load(store, batch[::-1], links, NOVEMBER)
    assert rows(store.read("films").drop("updated_at")) == rows_before_rerun
    assert read_audit_columns(store) == [
        (1, 10, 1, 11),
        (2, 20, 1, 1),
        (5, 72, 10, 11),
        (9, 71, 10, 11),
    ]
    assert rows(store.read("film_genres")) == [
        (10, 1),
        (10, 2),
        (10, 3),
        (70, 1),
        (71, 1),
    ]


@pytest.mark.parametrize(
    ("record", "links", "breach"),
    [
        (make_raw_record(6, title=None), [], "missing_values"),
        (make_raw_record(5), [], "repeated_ids"),
        (make_raw_record(6, vote_count="99"), [], "out_of_range"),
        (make_raw_record(6, popularity="1e7"), [], "beyond_stored_type"),
        (make_raw_record(6), [(6, 99)], "links_without_genre"),
        (make_raw_record(6), [(7, 1)], "links_without_film"),
    ],
)
def test_constraint_violation_rejects_entire_batch(store, record, links, breach):
    snapshot_before = store.snapshot()
    with pytest.raises(ConstraintViolationError, match=f"refused: {breach}=1$"):
        load(store, [make_raw_record(5), record], links)
    assert store.snapshot() == snapshot_before


def test_upsert_genres_inserts_renames_and_enforces_unique_names(spark, store):
    loading.upsert_genres(
        store, builders.genres(spark, {1: "TV Movie", 2: "Thriller", 4: "thriller"})
    )
    expected = {1: "TV Movie", 2: "Thriller", 3: "Épopée", 4: "thriller"}
    assert collect_as_dict(store.read("genres"), "genre_id", "name") == expected
    for invalid_genres in ({5: "New", 6: "Épopée"}, {1: None}):
        with pytest.raises(ConstraintViolationError):
            loading.upsert_genres(store, builders.genres(spark, invalid_genres))
    assert collect_as_dict(store.read("genres"), "genre_id", "name") == expected


def test_view_reflects_table_updates(spark, store):
    store.create_schema()
    query = "SELECT tmdb_id, profit, roi, genres FROM v_films_enriched"
    assert rows(spark.sql(query)) == [
        (1, 1000, 2.0, "TV Movie, Thriller"),
        (2, 2000, None, None),
    ]
    load(store, [make_raw_record(2, budget="9000")], [(2, 3)])
    assert rows(spark.sql(query))[1] == (2, -6000, 1 / 3, "Épopée")


def test_view_reflects_commits_from_another_store_instance(spark, store):
    store.register()
    load(CatalogStore(spark, store.folder.root), [make_raw_record(3)])
    assert spark.table("v_films_enriched").count() == 3


def test_year_filter_is_pushed_down_to_single_scan_after_ten_loads(store):
    for i in range(10):
        load(
            store,
            [
                make_raw_record(1),
                make_raw_record(100 + i, release_date=f"201{i}-01-01"),
            ],
        )
    filtered_df = store.read("films").filter("release_year = 2013")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan") == 1
        and "EqualTo(release_year,2013)" in plan
        and "Exchange" not in plan
    )
    assert rows(filtered_df, "tmdb_id") == [(103,)]


def test_surrogate_keys_are_never_reused(spark, store):
    maintenance.prune_links(store, builders.pairs(spark, "tmdb_id genre_id", []))
    load(store, [make_raw_record(777)])
    assert rows(
        maintenance.delete_films(store, builders.pairs(spark, "tmdb_id", [(777,)]))
    ) == [(777, 71)]
    load(CatalogStore(spark, store.folder.root), [make_raw_record(888)])
    assert collect_as_dict(store.read("films"), "tmdb_id", "film_id")[888] == 72


def test_merge_duplicates_is_idempotent_and_remaps_earlier_merges_to_new_survivor(
    spark, tmp_path
):
    store = builders.store(
        spark,
        tmp_path,
        [stored_film(1), stored_film(2), stored_film(3, imdb_id="zz2")],
        [(30, 1)],
    )
    assert maintenance.merge_duplicates(store) == 1
    snapshot_after_merge = store.snapshot()
    assert (maintenance.merge_duplicates(store), store.snapshot()) == (
        0,
        snapshot_after_merge,
    )
    load(store, [make_raw_record(2, imdb_id="zz1"), make_raw_record(4)])
    assert maintenance.merge_duplicates(store) == 1
    assert rows(store.read("merged_films")) == [(20, 2, 1), (30, 3, 1)]
    assert (rows(store.read("films"), "film_id"), rows(store.read("film_genres"))) == (
        [(10,), (31,)],
        [(10, 1)],
    )


def test_verify_stored_reports_missing_film_ids(spark, store):
    with pytest.raises(DataQualityError, match="such as 3,4"):
        loading.verify_stored(
            builders.pairs(spark, "tmdb_id", zip([1, 4, 3])), store.read("films")
        )


def test_delete_films_cascades_to_links(spark, store):
    delete_keys_df = builders.pairs(spark, "tmdb_id", zip([1, 1, 7]))
    assert rows(maintenance.delete_films(store, delete_keys_df)) == [(1, 10)]
    snapshot_after_delete = store.snapshot()
    assert rows(maintenance.delete_films(store, delete_keys_df)) == []
    assert store.snapshot() == snapshot_after_delete
    assert (rows(store.read("films"), "tmdb_id"), rows(store.read("film_genres"))) == (
        [(2,)],
        [(70, 1)],
    )


def test_referenced_genre_cannot_be_deleted(spark, store):
    outcomes_df = maintenance.delete_retired_genres(
        store, builders.genres(spark, {1: "Thriller"})
    )
    assert rows(outcomes_df, "genre_id", "outcome", "n_links") == [
        (1, "not_requested", 2),
        (2, "refused", 1),
        (3, "deleted", 0),
    ]
    assert rows(store.read("genres"), "genre_id") == [(1,), (2,)]


def test_prune_links_keeps_valid_links_of_films_not_in_batch(spark, tmp_path):
    store = builders.store(
        spark,
        tmp_path,
        [stored_film(1), stored_film(2)],
        [(10, 1), (10, 2), (20, 1), (20, 99), (70, 1)],
    )
    pruned_df = maintenance.prune_links(
        store, builders.pairs(spark, "tmdb_id genre_id", [(1, 2), (1, 3)])
    )
    assert rows(pruned_df) == [
        (10, 1, "unconfirmed"),
        (20, 99, "no_genre"),
        (70, 1, "no_film"),
    ]
    assert rows(store.read("film_genres")) == [(10, 2), (20, 1)]
