"""Data quality checks. Each returns its results as rows, so they can be logged, stored or queried."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructType

from cineledger import rules
from cineledger.functions import validity
from cineledger.operators.cleaning import normalize, explode_genre_ids
from cineledger.operators.rows import (
    differing_fields,
    count_rows,
    combine_aggregates,
    union_by_name,
)
from cineledger.operators.skew import broadcast_if_small, prefilter_by_keys
from cineledger.schemas import INPUT_ORDER, MEASURES, FLOAT_MEASURES

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
MAX_MISSING_EXAMPLES = 5
CHECK_FIELDS = {"check_name": "string", "status": "string", "observed": "bigint"}

_EXPECTED_TYPES = {
    "budget": IntegralType,
    "revenue": IntegralType,
    "vote_count": IntegralType,
    "vote_average": (FloatType, DoubleType),
}
_DUPLICATE_COMPARE_COLUMNS = (
    "title",
    "release_date",
    "budget",
    "revenue",
    "runtime",
    "vote_count",
    "vote_average",
)
_FILE_CHECK_NAMES = (
    "null_required",
    "duplicates",
    "unreadable",
    "out_of_range",
    "bad_rating",
    "unknown_genre",
)


class CheckResult(NamedTuple):
    """The status and observed count of a single quality gate check."""

    check_name: str
    status: str
    observed: int


def compute_batch_metrics(
    films: DataFrame, links: DataFrame | None, genres: DataFrame
) -> DataFrame:
    """Compute all counts needed by the quality gate and the store's constraints in a single pass, as one row.

    Films and links are unioned and aggregated by ``tmdb_id`` rather than joined, so hot keys do not cause skew.
    """
    conditions = {
        "films": F.lit(True),
        **{f"null_{name}": F.col(name).isNull() for name in rules.REQUIRED_COLUMNS},
        "missing_values": ~validity.is_complete(),
        "out_of_range": ~validity.meets_minimums(),
        "bad_ratings": ~validity.rating_allowed(),
        "beyond_stored_type": ~validity.all_of(
            map(validity.fits_store, FLOAT_MEASURES)
        ),
        "links": F.lit(False),
        "links_without_genre": F.lit(False),
    }
    flagged_dfs = [
        films.select(
            "tmdb_id",
            *(condition.alias(name) for name, condition in conditions.items()),
        )
    ]
    if links is not None:
        known_genres = broadcast_if_small(
            genres.select("genre_id", F.lit(True).alias("known")).distinct()
        )
        flagged_links = links.join(known_genres, "genre_id", "left")
        flagged_dfs.append(
            flagged_links.selectExpr(
                "tmdb_id", "true AS links", "known IS NULL AS links_without_genre"
            )
        )
    counts_by_id = (
        union_by_name(flagged_dfs)
        .groupBy("tmdb_id")
        .agg(*(F.expr(f"count_if({name}) AS {name}") for name in conditions))
    )
    metric_exprs = {name: name for name in conditions} | {
        "repeated_ids": "greatest(films - 1, 0)",
        "links_without_film": "if(films = 0 OR tmdb_id IS NULL, links, 0)",
    }
    return counts_by_id.selectExpr(
        *(f"nvl(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items())
    )


def evaluate_quality_checks(metrics: Row, film_schema: StructType) -> list[CheckResult]:
    """Evaluate the eight quality gate checks. Links without a film are only reported, since the load skips them."""
    violation_counts = {
        "no_null_required": sum(
            metrics[f"null_{name}"] for name in rules.REQUIRED_COLUMNS
        ),
        "no_duplicate_tmdb_id": metrics.repeated_ids,
        "dtypes": sum(
            not isinstance(film_schema[name].dataType, expected_type)
            for name, expected_type in _EXPECTED_TYPES.items()
        ),
        "ranges": metrics.out_of_range,
        "vote_average_range": metrics.bad_ratings,
    }
    return [
        CheckResult("non_empty", PASS if metrics.films else FAIL, metrics.films),
        *(
            CheckResult(name, FAIL if count else PASS, count)
            for name, count in violation_counts.items()
        ),
        CheckResult("ref_integrity_film", PASS, metrics.links_without_film),
        CheckResult(
            "ref_integrity_genre",
            FAIL if metrics.links_without_genre else PASS,
            metrics.links_without_genre,
        ),
    ]


def count_orphans(
    links: DataFrame, parents: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Return one row whose ``output_col`` counts the links with a ``key`` that is null or missing from ``parents``.

    Both sides are unioned and aggregated by key rather than joined, so hot keys do not cause skew.
    """
    combined = union_by_name(
        [
            links.select(key, F.lit(1).alias("links")),
            parents.select(key, F.lit(1).alias("parents")),
        ]
    )
    counts_by_key = combined.groupBy(key).agg(
        F.count("links").alias("links"), F.count("parents").alias("parents")
    )
    orphaned = counts_by_key.filter((F.col("parents") == 0) | F.col(key).isNull())
    return orphaned.agg(F.nvl(F.sum("links"), F.lit(0)).alias(output_col))


def find_unknown_genre_records(raw: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the source position and ``tmdb_id`` of each raw record with a genre id missing from ``genres``."""
    unmatched = explode_genre_ids(raw).join(
        broadcast_if_small(genres.select("genre_id")), "genre_id", "left_anti"
    )
    return unmatched.select(*INPUT_ORDER, "tmdb_id").distinct()


def run_file_checks(raw: DataFrame, genres: DataFrame) -> DataFrame:
    """Run each check independently on the raw records and count violations per cache file."""
    parsed_cols = ("release_date", *MEASURES)
    typed = normalize(raw, F.struct(*parsed_cols).alias("text"))
    has_parse_error = validity.any_of(
        (F.col(f"text.{name}") != "") & F.col(name).isNull() for name in parsed_cols
    )
    file_counts = typed.groupBy("src_file").agg(
        F.count("*").alias("n_records"),
        F.count("tmdb_id").alias("duplicates"),
        F.count_if(~validity.is_complete()).alias("null_required"),
        F.count_if(has_parse_error).alias("unreadable"),
        F.count_if(~validity.meets_minimums()).alias("out_of_range"),
        F.count_if(~validity.rating_allowed()).alias("bad_rating"),
    )
    # Every record with an id was counted as a duplicate above, so subtract one from each film's first file.
    duplicate_adjustments = (
        raw.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("src_file").alias("src_file"))
        .select("src_file", F.lit(-1).alias("duplicates"))
    )
    unknown_genre_records = find_unknown_genre_records(raw, genres).select(
        "src_file", F.lit(1).alias("unknown_genre")
    )
    passes_all_checks = validity.all_of(F.col(name) == 0 for name in _FILE_CHECK_NAMES)
    return (
        union_by_name([file_counts, duplicate_adjustments, unknown_genre_records])
        .groupBy("src_file")
        .agg(*(F.sum(name).alias(name) for name in ("n_records", *_FILE_CHECK_NAMES)))
        .fillna(0)
        .withColumn("status", F.when(passes_all_checks, PASS).otherwise(FAIL))
    )


def find_duplicate_conflicts(typed: DataFrame) -> DataFrame:
    """For each duplicated film, report the fields that differ between its first and last records."""
    record = F.struct(*INPUT_ORDER, *_DUPLICATE_COMPARE_COLUMNS)
    per_file = (
        typed.filter(F.col("tmdb_id").isNotNull())
        .groupBy("tmdb_id", "src_file")
        .agg(
            F.count("*").alias("n_copies"),
            F.min(record).alias("first"),
            F.max(record).alias("last"),
        )
    )
    return (
        per_file.groupBy("tmdb_id")
        .agg(
            F.sum("n_copies").alias("n_copies"),
            F.count("*").alias("n_files"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter(F.col("n_copies") > 1)
        .select(
            "tmdb_id",
            "n_copies",
            "n_files",
            F.col("first.src_file").alias("first_file"),
            F.col("last.src_file").alias("last_file"),
            differing_fields("first", "last", _DUPLICATE_COMPARE_COLUMNS).alias(
                "differing"
            ),
        )
    )


def reconcile(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return a one-row reconciliation of the batch against the store. Missing films fail; extra films only warn."""
    return combine_aggregates(
        get_reconciliation_counts(batch, stored), get_missing_examples(batch, stored)
    ).select(
        "n_expected", "n_stored", "n_missing", "n_extra", "missing_examples", "status"
    )


def get_reconciliation_counts(
    batch: DataFrame, stored: DataFrame, batch_size: int | None = None
) -> DataFrame:
    """Compute the row counts and status for ``reconcile``."""
    dfs_by_metric = {
        "n_expected": batch,
        "n_stored": stored,
        "n_missing": _find_missing_films(batch, stored, batch_size),
    }
    extra_count = F.col("n_stored") - (F.col("n_expected") - F.col("n_missing"))
    status = (
        F.when(F.col("n_missing") > 0, FAIL).when(extra_count > 0, WARN).otherwise(PASS)
    )
    return count_rows(dfs_by_metric).withColumns(
        {"n_extra": extra_count, "status": status}
    )


def get_missing_examples(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row with the lowest batch ids missing from the store, comma-separated, or null if there are none."""
    examples = F.array_join(
        F.sort_array(F.collect_list("tmdb_id")).cast("array<string>"), ","
    )
    lowest_missing_ids = (
        _find_missing_films(batch, stored)
        .orderBy("tmdb_id")
        .limit(MAX_MISSING_EXAMPLES)
    )
    return lowest_missing_ids.agg(
        F.nullif(examples, F.lit("")).alias("missing_examples")
    )


def _find_missing_films(
    batch: DataFrame, stored: DataFrame, batch_size: int | None = None
) -> DataFrame:
    expected_ids = batch.select("tmdb_id")
    return expected_ids.join(
        prefilter_by_keys(stored.select("tmdb_id"), expected_ids, batch_size),
        "tmdb_id",
        "left_anti",
    )
