"""Suggest a genre from the plot summary for films that would otherwise be excluded from every genre report.

The model is a noisy-OR over *predictive words*. A word is predictive of a genre if the two co-occur significantly
more often than expected by chance, and each such word implies the genre with an independent probability.
Naive Bayes is a poor fit because films have multiple genres and most words are uninformative.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cineledger.operators import cleaning
from cineledger.operators.catalog import join_genre_names
from cineledger.operators.rows import first_per_key, union_by_name
from cineledger.operators.skew import salted_join
from cineledger.workspace import materialize_for_join, materialize

FIRST_HELD_OUT_YEAR = 2023

# Only word-genre co-occurrences beyond this many standard deviations above the expected count are evidence.
_SIGNIFICANCE_THRESHOLD = 2.0
# Pseudo-count of films that use the word but lack the genre, which down-weights rare words.
_SMOOTHING = 2.0


def suggest_genres(
    raw_df: DataFrame, genres: DataFrame, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Predict one ``genre_id`` and its ``confidence`` for each clean film that has a summary but no genre.

    The model is trained on the full summaries of films that have genres. Recent films are held out and
    also scored, flagged as ``labelled``, so that the predictions can be evaluated.
    """
    films = materialize(_get_labelled_summaries(raw_df, genres), "summaries")
    should_score = F.col("labels").isNull() | (
        F.col("release_year") >= first_held_out_year
    ).eqNullSafe(True)
    training_df = films.filter(~should_score)
    scoring_df = films.filter(should_score)
    priors = materialize_for_join(_compute_genre_priors(training_df), "base-rates")
    predictions = _predict_top_genres(
        scoring_df, _find_predictive_words(training_df, priors), priors
    )
    return scoring_df.select(
        "tmdb_id", F.col("labels").isNotNull().alias("labelled")
    ).join(predictions, "tmdb_id", "left")


def _get_labelled_summaries(raw_df: DataFrame, genres: DataFrame) -> DataFrame:
    """Return clean films that have a summary, with its distinct ``words`` and their known genres as ``labels``."""
    films_with_summary = cleaning.clean(raw_df, F.col("overview")).filter(
        F.col("overview") != ""
    )
    matched_links = join_genre_names(cleaning.get_raw_genre_links(raw_df), genres)
    labels = matched_links.groupBy("tmdb_id").agg(
        F.collect_list("genre_id").alias("labels")
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("overview"), F.lit(r"([\p{L}\p{M}\p{N}]+)"))
    )
    return films_with_summary.join(labels, "tmdb_id", "left").select(
        "tmdb_id", "release_year", "labels", words.alias("words")
    )


def _compute_genre_priors(training_df: DataFrame) -> DataFrame:
    """Compute the fraction of films in each genre, smoothed to stay strictly below 1."""
    prior = (F.count("*") + 0.5) / (training_df.count() + 1)
    return (
        training_df.select(F.explode("labels").alias("genre_id"))
        .groupBy("genre_id")
        .agg(prior.alias("base_rate"))
    )


def _find_predictive_words(training_df: DataFrame, priors: DataFrame) -> DataFrame:
    """Return predictive word-genre pairs with ``chance``, the probability that the word alone implies the genre."""
    cooccurrences = (
        training_df.select("labels", F.explode("words").alias("word"))
        .select("word", F.posexplode("labels").alias("label_no", "genre_id"))
        .groupBy("word", "genre_id")
        .agg(
            F.count("*").alias("together"),
            F.count_if(F.col("label_no") == 0).alias("counted_once"),
        )
        .withColumn("users", F.sum("counted_once").over(Window.partitionBy("word")))
    )
    expected_count = F.col("users") * F.col("base_rate")
    prior_complement = 1 - F.col("base_rate")
    excess_count = (
        F.col("together")
        - expected_count
        - _SIGNIFICANCE_THRESHOLD * F.sqrt(expected_count * prior_complement)
    )
    probability = excess_count / ((F.col("users") + _SMOOTHING) * prior_complement)
    return (
        cooccurrences.join(priors, "genre_id")
        .filter(excess_count > 0)
        .select("word", "genre_id", probability.alias("chance"))
    )


def _predict_top_genres(
    scoring_df: DataFrame, predictive_words: DataFrame, priors: DataFrame
) -> DataFrame:
    """Return each film's most probable genre. Without word evidence, only the most common genre can rank first."""
    words = scoring_df.select("tmdb_id", F.explode("words").alias("word"))
    most_common_genre = (
        priors.orderBy(F.desc("base_rate"), "genre_id")
        .select("genre_id")
        .limit(1)
        .scalar()
    )
    evidence = union_by_name(
        [
            salted_join(words, predictive_words, ["word"], spread_by=["tmdb_id"]),
            scoring_df.select(
                "tmdb_id",
                most_common_genre.alias("genre_id"),
                F.lit(0.0).alias("chance"),
            ),
        ]
    )
    candidates = (
        evidence.groupBy("tmdb_id", "genre_id")
        .agg(F.product(1 - F.col("chance")).alias("all_wrong"))
        .join(priors, "genre_id")
        .select(
            "tmdb_id",
            "genre_id",
            (1 - (1 - F.col("base_rate")) * F.col("all_wrong")).alias("confidence"),
        )
    )
    return first_per_key(candidates, ["tmdb_id"], [F.desc("confidence"), "genre_id"])
