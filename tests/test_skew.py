"""Test that salted joins match unsalted joins and spread hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from cineledger.operators import components, skew
from cineledger.operators.skew import prefilter_by_keys, salted_join
from cineledger.streaming import candidate_matching
from tests.support import rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def sides(spark):
    """Return a skewed DataFrame (a third of the keys are 7 and a third are null) and a lookup DataFrame."""
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    return skewed_df, spark.range(3000).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    skewed_df, lookup_df = sides
    assert rows(salted_join(skewed_df, lookup_df, ["key"], ["id"], how)) == rows(
        skewed_df.join(lookup_df, "key", how)
    )


def max_partition_size(df):
    return rows(
        df.groupBy(F.spark_partition_id()).agg(F.count(F.hash(*df.columns)).alias("n")),
        "n",
    )[-1][0]


def capture_return_values(monkeypatch, module, name):
    """Patch a function in ``module`` and return a list that records the result of each call."""
    original_func, results = getattr(module, name), []
    monkeypatch.setattr(
        module,
        name,
        lambda *args, **kwargs: results.append(original_func(*args, **kwargs))
        or results[-1],
    )
    return results


def test_lower_id_neighbours_of_hub_node_are_spread_across_partitions(
    spark, monkeypatch
):
    joined_dfs = capture_return_values(monkeypatch, components, "salted_join")
    roots_df = components.component_roots(
        spark.range(5000).selectExpr("id", "9999L AS hub")
    )
    assert rows(roots_df.groupBy("root").count()) == [(0, 5000)]
    assert len(joined_dfs) == 2 and max_partition_size(joined_dfs[1]) < 2000


def test_events_for_same_film_and_hour_are_spread_across_partitions(spark, monkeypatch):
    running_min_dfs = capture_return_values(
        monkeypatch, candidate_matching, "running_minimum"
    )
    events_df = spark.range(4000).selectExpr(
        "id AS n", "7L AS id", "timestamp_micros(id) AS fetched_at"
    )
    listings_df = events_df.selectExpr(
        "n AS page_response_id", "0 AS result_pos", "id", "fetched_at"
    )
    response_events_df = events_df.filter("n % 2000 = 1999")
    responses_df = response_events_df.selectExpr(
        "*", "n response_id", "200 http_status", "1 budget", "1 revenue"
    )
    matches_df = candidate_matching.match_responses(listings_df, responses_df)
    assert rows(matches_df.groupBy("detail_response_id").count()) == [
        (1999, 2000),
        (3999, 2000),
    ]
    assert max_partition_size(running_min_dfs[0]) < 1000


def test_salted_join_splits_hot_key_across_partitions(sides):
    skewed_df, lookup_df = sides
    assert max_partition_size(skewed_df.join(lookup_df, "key", "left")) > 2000
    assert (
        max_partition_size(salted_join(skewed_df, lookup_df, ["key"], ["id"], "left"))
        < 1500
    )


def test_prefilter_applies_only_when_keys_fit_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 3)
    assert [
        prefilter_by_keys(spark.range(10), spark.range(num_keys)).count()
        for num_keys in (3, 4)
    ] == [3, 10]
