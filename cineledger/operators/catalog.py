"""A container for the catalog's three tables, and the joins between them that most analyses use."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.functions import metrics
from cineledger.operators.skew import broadcast_if_small, salted_join


class Catalog(NamedTuple):
    """A snapshot of the three tables. Links may reference missing films or genres."""

    films: DataFrame
    genres: DataFrame
    film_genres: DataFrame


class Batch(NamedTuple):
    """Clean films, their ``(tmdb_id, genre_id)`` links and the genre lookup table."""

    films: DataFrame
    links: DataFrame
    genres: DataFrame


def join_genre_names(links: DataFrame, genres: DataFrame) -> DataFrame:
    """Add ``genre_name`` to each link, dropping links whose genre is not in the lookup table.

    After this join, the number of links per film is bounded by the size of the lookup table.
    """
    return links.join(
        broadcast_if_small(
            genres.select("genre_id", F.col("name").alias("genre_name"))
        ),
        "genre_id",
    )


def with_natural_key(film_genres: DataFrame, films: DataFrame) -> DataFrame:
    """Add the film's ``tmdb_id`` to each link, dropping links with no matching film."""
    return salted_join(
        film_genres,
        films.select("film_id", "tmdb_id"),
        ["film_id"],
        spread_by=["genre_id"],
    )


def explode_by_genre(films: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each row of ``films`` once per known genre linked to its ``film_id``."""
    return films.join(join_genre_names(catalog.film_genres, catalog.genres), "film_id")


def aggregate_genre_lists(
    links: DataFrame, genres: DataFrame, film_key: str
) -> DataFrame:
    """Aggregate each film's known genres into sorted ``genre_ids`` and ``genre_names`` and a ``genres`` string."""
    array_aggs = (
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("genre_id", "genre_name")
    )
    genre_lists = join_genre_names(links, genres).groupBy(film_key).agg(*array_aggs)
    return genre_lists.withColumn("genres", F.array_join("genre_names", ", "))


def with_genre_list(
    films: DataFrame, links: DataFrame, genres: DataFrame, film_key: str
) -> DataFrame:
    """Add ``genres``, the film's genre names in code point order joined by comma and space; null if it has none."""
    return films.join(
        aggregate_genre_lists(links, genres, film_key).select(film_key, "genres"),
        film_key,
        "left",
    )


def films_view(catalog: Catalog, *extra_columns: str) -> DataFrame:
    """Build the analysis view: every film with profit, unrounded ROI and genre names, then ``extra_columns``."""
    return with_genre_list(
        catalog.films, catalog.film_genres, catalog.genres, "film_id"
    ).select(
        "film_id",
        "tmdb_id",
        "imdb_id",
        "title",
        "release_date",
        "release_year",
        "budget",
        "revenue",
        metrics.profit().alias("profit"),
        metrics.exact_roi().alias("roi"),
        "runtime",
        "vote_count",
        "vote_average",
        "popularity",
        "original_language",
        "genres",
        *extra_columns,
    )


def with_link_count(
    df: DataFrame, links: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Add ``n_links``, the number of links matching the row's ``join_key``, or 0 if there are none."""
    link_counts = links.groupBy(join_key).agg(F.count("*").alias("n_links"))
    return df.join(link_counts, join_key, how).fillna(0, ["n_links"])
