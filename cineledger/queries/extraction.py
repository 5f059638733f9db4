"""Queries on the landed API responses and the raw cache."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineledger.analytics import monitoring
from cineledger.functions.parsing import parse_double, parse_long
from cineledger.operators import cleaning, extraction
from cineledger.plans.extractor import response_shapes, run_extractor
from cineledger.queries import inputs
from cineledger.schemas import FILM_DETAIL, LISTED_FILM, RAW_RECORD, select_fields
from cineledger.sources.tables import read_table, read_tables
from cineledger.workspace import tidy


def check_payload_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each genre and listing response is a JSON object with the expected key."""
    return response_shapes(
        *read_tables(spark, data_dir, "genre_payloads", "discover_pages")
    )


def unwrap_genre_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genre lookup from the latest valid response and read it back."""
    cache = inputs.create_empty_cache(spark)
    cache.write_genres(
        extraction.build_genre_lookup(read_table(spark, data_dir, "genre_payloads"))
    )
    return cache.read_genres()


def flatten_discover_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the listings to one row per result, with an exclusion reason for non-candidates."""
    columns = ("id", "title", "release_date", "vote_count")
    return extraction.extract_listed_films(
        read_table(spark, data_dir, "discover_pages"), columns
    )


def discover_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed films that match their year's request filters, with their page and position."""
    columns = (
        "id",
        "title",
        "release_date",
        "original_language",
        "vote_count",
        "vote_average",
        "popularity",
    )
    return extraction.get_candidates(
        read_table(spark, data_dir, "discover_pages"), columns
    )


def extract_films_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract films into an empty cache and read the records back."""
    cache = inputs.create_empty_cache(spark)
    run_extractor(inputs.responses(spark, data_dir), cache)
    return cache.read_years({**LISTED_FILM, **FILM_DETAIL}).select(
        "request_year",
        "src_pos",
        "id",
        "title",
        "release_date",
        "vote_count",
        "vote_average",
        "imdb_id",
        "budget",
        "revenue",
        "runtime",
        F.array_size("genres").alias("n_genres"),
    )


def extract_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates by extraction outcome, per request year and in total."""
    pages, details = read_tables(spark, data_dir, "discover_pages", "film_details")
    candidates = extraction.get_candidates(pages, ["id"])
    latest = extraction.get_latest_details(details, extraction.FINANCIAL_COLUMNS)
    label = F.coalesce(F.col("request_year").cast("string"), F.lit("total")).alias(
        "year_label"
    )
    return extraction.count_outcomes_by_year(candidates, latest).select(
        label, "candidates", *extraction.OUTCOMES
    )


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listing, report the pages to retry and whether it hit the page limit."""
    return extraction.listing_gaps(read_table(spark, data_dir, "discover_pages"))


def pending_detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates still missing details and whether they have attempts remaining."""
    pages, details = read_tables(spark, data_dir, "discover_pages", "film_details")
    return extraction.get_pending_requests(
        extraction.get_candidates(pages, ["id"]), details
    )


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, malformed, throttled, timed-out and failed responses per endpoint and hour."""
    return monitoring.response_health(*inputs.responses(spark, data_dir))


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many films listed by the API are cached, pass cleaning and are stored, per request year."""
    pages, raw, stored = read_tables(
        spark, data_dir, "discover_pages", "raw_films", "films"
    )
    return monitoring.listing_coverage(
        extraction.get_candidates(pages, ["id"]), raw, cleaning.clean(raw), stored
    )


@tidy
def read_raw_film_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw records as JSON array files and read them back with their source file and position."""
    cache = inputs.create_empty_cache(spark)
    cache.write_films(read_table(spark, data_dir, "raw_films"))
    fields = select_fields(
        RAW_RECORD,
        [
            "id",
            "title",
            "release_date",
            "budget",
            "vote_average",
            "genres",
            "genre_ids",
        ],
    )
    return cache.read_films(fields).select(
        "src_file",
        "src_pos",
        "id",
        "title",
        "release_date",
        parse_long(F.col("budget")).alias("budget"),
        parse_double(F.col("vote_average")).alias("vote_average"),
        F.array_size("genres").alias("n_genres"),
        F.array_size("genre_ids").alias("n_genre_ids"),
    )
