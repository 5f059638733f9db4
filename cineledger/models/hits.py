"""Predict from pre-release features whether a film will earn more than twice its budget."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineledger import rules
from cineledger.functions import metrics, validity
from cineledger.workspace import materialize, new_scratch_path

LAST_TRAINING_YEAR = 2020

_NUM_HASHED_FEATURES = 2**13
_NUMERIC_FEATURES = ("size", "size_squared", "length")
# L2 penalty on the summed loss, so its effect is strong for small catalogs and diminishes for large ones.
_REGULARISATION_STRENGTH = 100.0


def score_hits(
    films: DataFrame,
    film_genres: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Train a logistic regression up to ``last_training_year`` and predict ``p_hit`` for later complete years."""
    examples = materialize(_build_examples(films, film_genres), "examples")
    training_df = examples.filter(F.col("release_year") <= last_training_year)
    scoring_df = examples.filter(F.col("release_year") > last_training_year)
    n_films, n_hits = training_df.agg(F.count("*"), F.count_if("is_hit")).first()
    if n_hits in (0, n_films):
        # The training set is empty or has a single class, so fall back to the smoothed hit rate.
        return scoring_df.select(
            "tmdb_id", "is_hit", F.lit((n_hits + 1) / (n_films + 2)).alias("p_hit")
        )
    model_path = new_scratch_path(films.sparkSession, "hit-model")
    labelled_df = _with_features(training_df).withColumn(
        "label", F.col("is_hit").cast("double")
    )
    LogisticRegression(regParam=_REGULARISATION_STRENGTH / n_films, tol=1e-5).fit(
        labelled_df
    ).save(model_path)
    # Reload the model: a freshly fitted one serializes its training summary and session into every scoring task.
    predictions = LogisticRegressionModel.load(model_path).transform(
        _with_features(scoring_df)
    )
    return predictions.select(
        "tmdb_id", "is_hit", vector_to_array("probability")[1].alias("p_hit")
    )


def _with_features(examples: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="trait_vector",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "trait_vector"], outputCol="features"
    )
    return assembler.transform(hashing_tf.transform(examples))


def _build_examples(films: DataFrame, film_genres: DataFrame) -> DataFrame:
    # Hash genre ids before collecting them to bound the array size, however many links a film has.
    genre_token = F.concat(
        F.lit("genre="), F.pmod(F.xxhash64("genre_id"), _NUM_HASHED_FEATURES)
    )
    genre_features = film_genres.groupBy("film_id").agg(
        F.collect_set(genre_token).alias("genres")
    )
    categorical_features = F.array(
        F.concat_ws("=", F.lit("month"), F.month("release_date")),
        F.concat_ws("=", F.lit("language"), "original_language"),
    )
    # Clip outliers so that budgets entered in the wrong unit do not dominate the fit.
    centred_log_budget = _clip(F.log10("budget") - 7, 2.5)
    scaled_runtime = _clip(
        F.nvl((validity.null_if_invalid_runtime() - 105) / 20, F.lit(0.0)), 4.0
    )
    return (
        films.filter(
            validity.has_budget_and_revenue()
            & (F.col("release_year") < rules.LAST_YEAR)
        )
        .join(genre_features, "film_id", "left")
        .select(
            "tmdb_id",
            "release_year",
            (metrics.performance() == rules.HIT).alias("is_hit"),
            centred_log_budget.alias("size"),
            (centred_log_budget * centred_log_budget).alias("size_squared"),
            scaled_runtime.alias("length"),
            F.concat(categorical_features, F.coalesce("genres", F.array())).alias(
                "traits"
            ),
        )
    )


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))
