"""Detect duplicate films stored under different source ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.functions.parsing import null_if_empty
from cineledger.operators.components import component_roots
from cineledger.operators.skew import salted_join
from cineledger.workspace import materialize


def find_duplicate_clusters(films: DataFrame) -> DataFrame:
    """Return each film's cluster id (the lowest id in its cluster) and cluster size.

    Films match on IMDb id, or on release date and trimmed, lowercased title. Clusters are the connected
    components of the match graph. Each film is linked only to the lowest id with the same match key, so
    the number of edges per key is linear rather than quadratic.
    """
    normalized_title = null_if_empty(F.lower(F.trim("title")))
    match_keys = F.array(
        F.concat(F.lit("id:"), null_if_empty(F.col("imdb_id"))),
        F.concat(F.col("release_date").cast("string"), F.lit(":"), normalized_title),
    )
    film_keys = materialize(
        films.select("tmdb_id", F.explode(match_keys).alias("key")).dropna(),
        "match-keys",
    )
    key_stats = film_keys.groupBy("key").agg(
        F.min("tmdb_id").alias("anchor"), F.count("*").alias("holders")
    )
    matches = salted_join(
        film_keys,
        key_stats.filter(F.col("holders") > 1),
        ["key"],
        spread_by=["tmdb_id"],
    )

    members = component_roots(matches.select("tmdb_id", "anchor")).toDF(
        "tmdb_id", "cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    roots = cluster_sizes.withColumn("tmdb_id", F.col("cluster_id"))
    clustered = salted_join(
        members, cluster_sizes, ["cluster_id"], spread_by=["tmdb_id"]
    ).unionByName(roots)
    return films.join(clustered, "tmdb_id", "left").select(
        "tmdb_id",
        F.coalesce("cluster_id", "tmdb_id").alias("cluster_id"),
        F.nvl("cluster_size", F.lit(1)).alias("cluster_size"),
    )
