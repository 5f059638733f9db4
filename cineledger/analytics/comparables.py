"""Find each film's nearest neighbors by budget among earlier films with the same genres.

To avoid pairwise comparisons, the distinct candidate budgets are ranked within each peer group (genre
set and release year). The nearest neighbors of any budget are then within a few ranks of its insertion
point. The work is linear in the number of films, even if the data is skewed to one genre set or budget.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineledger.functions import metrics, validity
from cineledger.functions.rounding import exact_sum
from cineledger.operators.ordering import with_running_total
from cineledger.operators.rows import top_n_per_key
from cineledger.operators.skew import salted_join
from cineledger.workspace import materialize

COMPARABLES = 5
YEARS_BACK = 5

_PEER_GROUP_KEYS = ["genre_set", "release_year"]
_BUDGETS_PER_BLOCK = 16


def find_comparable_films(
    films: DataFrame,
    film_genres: DataFrame,
    n: int = COMPARABLES,
    years_back: int = YEARS_BACK,
) -> DataFrame:
    """Return each film's ``n`` nearest films by budget with the same genres in the prior ``years_back`` years."""
    eligible = films.filter(
        validity.has_budget_and_revenue() & F.col("release_year").isNotNull()
    )
    members = materialize(
        eligible.join(_fingerprint_genre_sets(film_genres), "film_id").select(
            *_PEER_GROUP_KEYS, "budget", "tmdb_id", metrics.exact_roi().alias("roi")
        ),
        "members",
    )
    nearest = _find_nearest_budgets(
        materialize(_rank_budgets(members, n, years_back), "ladders"), n
    )
    return (
        salted_join(
            members, nearest, [*_PEER_GROUP_KEYS, "budget"], spread_by=["tmdb_id"]
        )
        .select("tmdb_id", F.posexplode("nearest"))
        .select(
            "tmdb_id",
            (F.col("pos") + 1).alias("rank_no"),
            F.col("col.tmdb_id").alias("comparable_id"),
            F.col("col.gap").alias("budget_gap"),
            F.col("col.roi").alias("comparable_roi"),
        )
    )


def _fingerprint_genre_sets(film_genres: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint of each film's genre ids without collecting them into an array."""
    hash_sums = (
        exact_sum(F.xxhash64(F.lit(seed), "genre_id")).cast("string")
        for seed in ("low", "high")
    )
    return film_genres.groupBy("film_id").agg(
        F.unhex(F.md5(F.concat_ws(",", *hash_sums))).alias("genre_set")
    )


def _rank_budgets(members: DataFrame, n: int, years_back: int) -> DataFrame:
    """Return one ranked row per peer group and distinct candidate or query budget.

    ``before`` is the number of distinct lower candidate budgets. Ties are broken by lowest id, so only
    the ``n`` lowest ids per budget need to be kept.
    """
    budget_keys = [*_PEER_GROUP_KEYS, "budget"]
    films_by_budget = (
        top_n_per_key(members, budget_keys, ["tmdb_id"], n)
        .groupBy(*budget_keys)
        .agg(F.collect_list(F.struct("tmdb_id", "budget", "roi")).alias("films"))
    )
    # Each budget is a query in its release year and a candidate in the next `years_back` years.
    candidates = F.flatten(F.collect_list(F.when(F.col("age") > 0, F.col("films"))))
    budgets = (
        films_by_budget.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(years_back)))
        )
        .withColumn("release_year", F.col("release_year") + F.col("age"))
        .groupBy(*budget_keys)
        .agg(
            _smallest_n(candidates, n).alias("offers"),
            (F.min("age") == 0).alias("asked"),
        )
        .withColumn("is_rung", (F.array_size("offers") > 0).cast("int"))
    )
    return with_running_total(budgets, _PEER_GROUP_KEYS, ["budget"], "is_rung")


def _find_nearest_budgets(ranked_budgets: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` nearest candidates for each query budget, using blocks that overlap by ``n`` ranks."""
    rank = F.col("before")
    block_indices = F.sequence(
        _block_index(F.greatest(rank - n, F.lit(0))), _block_index(rank + n)
    )
    blocks = (
        ranked_budgets.filter(F.col("is_rung") == 1)
        .withColumn("block", F.explode(block_indices))
        .groupBy(*_PEER_GROUP_KEYS, "block")
        .agg(
            F.min(rank).alias("first_rung"),
            F.sort_array(F.collect_list(F.struct(rank, "offers"))).offers.alias(
                "rungs"
            ),
        )
    )
    search_window = F.slice(
        "rungs",
        F.greatest(rank - n - F.col("first_rung"), F.lit(0)).cast("int") + 1,
        2 * n,
    )
    candidates_with_gap = F.transform(
        F.flatten(search_window),
        lambda candidate: F.struct(
            F.abs(candidate.budget - F.col("budget")).alias("gap"),
            candidate.tmdb_id.alias("tmdb_id"),
            candidate.roi.alias("roi"),
        ),
    )
    queries = ranked_budgets.filter("asked").select(
        *_PEER_GROUP_KEYS, "budget", "before", _block_index(rank).alias("block")
    )
    joined = salted_join(
        queries, blocks, [*_PEER_GROUP_KEYS, "block"], spread_by=["budget"]
    )
    return joined.select(
        *_PEER_GROUP_KEYS,
        "budget",
        _smallest_n(candidates_with_gap, n).alias("nearest")
    )


def _block_index(rank: Column) -> Column:
    return F.floor(rank / _BUDGETS_PER_BLOCK)


def _smallest_n(values: Column, n: int) -> Column:
    return F.slice(F.sort_array(values), 1, n)
