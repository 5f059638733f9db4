"""Tests for the physical plan properties that determine whether queries scale."""

import contextlib
import io
import re

import pytest

from cineledger import workspace
from cineledger.operators import skew
from cineledger.queries.index import QUERIES
from tests.support import settings

# The JVM does not JIT-compile methods above this bytecode size, so exceeding it makes a stage several times slower.
LARGEST_COMPILED_METHOD = 8000
SINGLE_PLAN_QUERIES = [
    "normalize_films",
    "clean_films",
    "cleaning_report",
    "film_metrics",
    "film_genre_links",
    "raw_file_checks",
    "duplicate_conflicts",
    "enforce_constraints",
    "load_change_set",
    "discover_candidates",
    "extract_yield",
    "listing_gaps",
    "pending_detail_requests",
    "films_view",
    "table_counts",
    "constraint_violations",
    "dashboard_cube",
    "genre_year_trend",
    "catalog_month_ends",
    "suspect_money_detection",
]


@pytest.fixture
def plan(spark, data_root):
    def explain(name: str, mode: str = "simple") -> str:
        overrides = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with settings(spark, overrides), contextlib.redirect_stdout(
            io.StringIO()
        ) as stdout:
            QUERIES[name](spark, str(data_root / "sf0.001")).explain(mode)
        return stdout.getvalue()

    return explain


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_unbounded_broadcast(
    plan, name, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 0)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 0)
    assert not re.search("Python|InPandas|Cartesian|NestedLoop|Broadcast", plan(name))


def test_small_genre_lookup_is_broadcast(plan):
    assert plan("films_view").count("BroadcastHashJoin [genre_id") == 1


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_codegen_method_size_is_within_jit_limit(plan, name):
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(name, "codegen"))))
        <= LARGEST_COMPILED_METHOD
    )


def test_cleaning_shuffles_once_after_partial_deduplication_and_column_pruning(plan):
    _, pre_shuffle_plan = plan("clean_films").split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)
    assert "overview" not in pre_shuffle_plan and "genre_ids" not in pre_shuffle_plan


def test_response_bodies_are_parsed_once_after_filter_pushdown(plan):
    plan_text = plan("discover_candidates")
    assert plan_text.count("from_json") == 1
    assert re.search(r"PushedFilters: .*EqualTo\(http_status,200\)", plan_text)


def test_year_filters_are_pushed_down(plan):
    assert re.search(
        r"PushedFilters: .*EqualTo\(release_year,2026\)", plan("release_day_profile")
    )
    assert re.search(r"PushedFilters: .*In\(release_year", plan("top_by_year"))


@pytest.mark.parametrize("name", ["top_grossing", "loved_but_lost"])
def test_top_n_queries_avoid_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name) and "Exchange" not in plan(name)
