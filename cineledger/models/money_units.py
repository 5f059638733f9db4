"""Detect budgets and revenues entered in thousands or millions instead of dollars.

One such film can inflate a genre's mean ROI by orders of magnitude. There are two kinds of evidence:

``feed``
    The film's latest update shows about a thousand or a million times the stored amount.
``peers``
    The film's stored budget or ROI is an extreme outlier among films of the same genres,
    and rescaling an amount to another unit brings both back into the normal range.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineledger.functions import metrics
from cineledger.functions.validity import has_budget_and_revenue
from cineledger.operators.feed import get_latest_updates, filter_valid_updates
from cineledger.operators.rows import first_per_key
from cineledger.operators.skew import salted_join
from cineledger.workspace import materialize_for_join

# Powers of ten by which an amount may be too small.
MISSING_DIGITS = (0, 3, 6)
# A correction must explain a deviation of more than this many robust standard deviations.
OUTLIER_THRESHOLD = 6.0
MIN_PEERS = 30

_AMOUNT_COLUMNS = ("budget", "revenue")
_MEASURES = ("log_budget", "log_roi")
_BASELINE_COLUMNS = tuple(
    f"{measure}_{statistic}"
    for measure in _MEASURES
    for statistic in ("centre", "spread")
)
_MIN_SPREAD = 0.4
_STANDARD_NORMAL_IQR = 1.349
# Tolerance in log10 units: amounts entered in millions are rounded, and revenue may have grown since.
_FEED_TOLERANCE = 0.5


def detect_unit_errors(
    films: DataFrame, film_genres: DataFrame, film_updates: DataFrame
) -> DataFrame:
    """Return one row per film and suspect ``field``, with the suggested amount and the ROI before and after."""
    amounts = films.filter(has_budget_and_revenue()).select(
        "film_id", "tmdb_id", "title", *_AMOUNT_COLUMNS
    )
    log_measures = amounts.withColumns(
        {"log_budget": F.log10("budget"), "log_roi": F.log10(metrics.exact_roi())}
    )
    latest_updates = get_latest_updates(filter_valid_updates(film_updates)).select(
        "tmdb_id", F.struct(*_AMOUNT_COLUMNS).alias("feed")
    )
    digits_from_feed = F.struct(
        *(_digits_missing_against_feed(name).alias(name) for name in _AMOUNT_COLUMNS)
    )
    scored_df = (
        _with_robust_z_scores(log_measures, film_genres)
        .join(latest_updates, "tmdb_id", "left")
        .withColumn("by_feed", digits_from_feed)
        .withColumn(
            "feed_speaks", F.col("by_feed.budget") + F.col("by_feed.revenue") > 0
        )
    )
    # Below this threshold, no correction can reduce the deviation enough to offset its penalty.
    is_outlier = (
        F.hypot(*(f"{measure}_deviation" for measure in _MEASURES)) > OUTLIER_THRESHOLD
    )
    return _build_corrections(scored_df.filter(F.col("feed_speaks") | is_outlier))


def _build_corrections(flagged_df: DataFrame) -> DataFrame:
    field_structs = (
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).alias("stored_amount"),
            F.col(f"suggested.{name}").alias("suggested_amount"),
            _scale_factor(name).alias("unit_factor"),
        )
        for name in _AMOUNT_COLUMNS
    )
    return (
        _with_missing_digits(flagged_df)
        .withColumn(
            "suggested",
            F.struct(
                *(_suggested_amount(name).alias(name) for name in _AMOUNT_COLUMNS)
            ),
        )
        .select(
            "tmdb_id",
            "title",
            F.inline(F.array(*field_structs)),
            F.when(F.col("feed_speaks"), "feed").otherwise("peers").alias("evidence"),
            metrics.exact_roi().alias("stored_roi"),
            F.try_divide("suggested.revenue", "suggested.budget").alias(
                "suggested_roi"
            ),
        )
        .filter(F.col("unit_factor") > 1)
    )


def _with_robust_z_scores(log_measures: DataFrame, film_genres: DataFrame) -> DataFrame:
    """Add each measure's robust z-score relative to the film's baseline, stored in ``norm``.

    The baseline averages the medians and spreads of the film's genres, falling back to those of the whole catalog.
    """
    baseline_aggs = []
    for measure in _MEASURES:
        # Rounding the logs to two decimals limits the exact percentile to a few thousand distinct values.
        quartiles = F.percentile(F.round(measure, 2), [0.25, 0.5, 0.75])
        spread = F.greatest(
            (quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR, F.lit(_MIN_SPREAD)
        )
        baseline_aggs += [
            quartiles[1].alias(f"{measure}_centre"),
            spread.alias(f"{measure}_spread"),
        ]
    joined_df = salted_join(
        film_genres, log_measures, ["film_id"], spread_by=["genre_id"]
    )
    genre_baselines = joined_df.groupBy("genre_id").agg(
        F.count("*").alias("peers"), *baseline_aggs
    )
    film_baselines = (
        film_genres.join(
            materialize_for_join(
                genre_baselines.filter(F.col("peers") >= MIN_PEERS), "genre-norms"
            ),
            "genre_id",
        )
        .groupBy("film_id")
        .agg(
            F.struct(*(F.avg(name).alias(name) for name in _BASELINE_COLUMNS)).alias(
                "norm"
            )
        )
    )
    global_baseline = log_measures.agg(F.struct(*baseline_aggs)).scalar()
    z_scores = {
        f"{measure}_deviation": (F.col(measure) - F.col(f"norm.{measure}_centre"))
        / F.col(f"norm.{measure}_spread")
        for measure in _MEASURES
    }
    films_with_baseline = log_measures.join(
        film_baselines, "film_id", "left"
    ).withColumn("norm", F.coalesce("norm", global_baseline))
    return films_with_baseline.withColumns(z_scores)


def _with_missing_digits(flagged_df: DataFrame) -> DataFrame:
    """Add the ``digits`` missing from each amount, from the feed or else by minimizing the penalized deviation."""
    digit_combinations = (
        F.struct(
            F.lit(budget_digits).alias("budget"), F.lit(revenue_digits).alias("revenue")
        )
        for budget_digits, revenue_digits in product(MISSING_DIGITS, repeat=2)
    )
    candidates = F.when(F.col("feed_speaks"), F.array("by_feed")).otherwise(
        F.array(*digit_combinations)
    )
    budget_digits = F.col("digits.budget")
    revenue_digits = F.col("digits.revenue")
    shifts = {"log_budget": budget_digits, "log_roi": revenue_digits - budget_digits}
    squared_deviation = sum(
        (F.col(f"{measure}_deviation") + shift / F.col(f"norm.{measure}_spread")) ** 2
        for measure, shift in shifts.items()
    )
    penalty = OUTLIER_THRESHOLD**2 * (
        F.signum(budget_digits) + F.signum(revenue_digits)
    )
    return first_per_key(
        flagged_df.withColumn("digits", F.explode(candidates)),
        ["tmdb_id"],
        [squared_deviation + penalty, "digits"],
    )


def _digits_missing_against_feed(amount_column: str) -> Column:
    log_ratio = F.log10(f"feed.{amount_column}") - F.log10(amount_column)
    return F.coalesce(
        *(
            F.when(F.abs(log_ratio - digits) < _FEED_TOLERANCE, digits)
            for digits in MISSING_DIGITS
        ),
        F.lit(0),
    )


def _scale_factor(amount_column: str) -> Column:
    return F.pow(10, F.col(f"digits.{amount_column}")).cast("bigint")


def _suggested_amount(amount_column: str) -> Column:
    feed_amount = F.when(
        F.col(f"by_feed.{amount_column}") > 0, F.col(f"feed.{amount_column}")
    )
    return F.coalesce(
        feed_amount, F.try_multiply(amount_column, _scale_factor(amount_column))
    )
