"""Queries that parse, clean and validate the raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineledger.operators import cleaning, constraints, enrichment, quality
from cineledger.operators.catalog import aggregate_genre_lists
from cineledger.operators.catalog import Batch
from cineledger.plans.catalog_etl import run_checks
from cineledger.plans.quarantine import quarantine_rejects
from cineledger.plans.simple_loader import get_last_records
from cineledger.queries import inputs
from cineledger.schemas import TYPED_FILMS
from cineledger.session import create_report_df
from cineledger.sources.tables import read_table, read_tables
from cineledger.workspace import materialize, new_scratch_path, scratch_space


def normalize_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record into a typed film row, setting invalid numbers and dates to null."""
    return cleaning.normalize(read_table(spark, data_dir, "raw_films"))


def clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eight cleaning stages and return one valid row per film."""
    return cleaning.clean(read_table(spark, data_dir, "raw_films"))


def rejected_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records dropped during cleaning and return them with their rejection stage and raw values."""
    rejects = quarantine_rejects(
        read_table(spark, data_dir, "raw_films"), new_scratch_path(spark, "quarantine")
    )
    return rejects.select(
        "src_file",
        "src_pos",
        "id",
        "stage",
        "budget",
        "revenue",
        "vote_count",
        "film_survives",
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, output, dropped and repaired rows at each cleaning stage."""
    typed = normalize_films(spark, data_dir)
    return cleaning.build_stage_report(
        typed, cleaning.get_first_complete_records(typed)
    )


def resolve_genre_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw record's genres and report which of its two genre arrays supplied them."""
    return cleaning.get_genre_provenance(read_table(spark, data_dir, "raw_films"))


def explode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct film-genre pairs in the raw records, flagging those retained after cleaning."""
    raw = read_table(spark, data_dir, "raw_films")
    return cleaning.flag_retained_links(raw, cleaning.clean(raw))


def film_genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct film-genre pairs for the cleaned films."""
    raw = read_table(spark, data_dir, "raw_films")
    return cleaning.get_clean_genre_links(raw, cleaning.clean(raw))


def genre_ids_by_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each cleaned film's known genres into one row with an id list and a name list."""
    _, links, genres = inputs.build_clean_batch(spark, data_dir)
    ids = F.array_join(F.col("genre_ids").cast("array<string>"), ",")
    return aggregate_genre_lists(links, genres, "tmdb_id").select(
        "tmdb_id", ids.alias("genre_ids"), "genres"
    )


def film_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleaned film's profit, ROI, margin, budget tier, performance category and decade."""
    films = enrichment.with_metrics(clean_films(spark, data_dir))
    return films.select(
        "tmdb_id",
        "profit",
        "roi",
        "profit_margin",
        "budget_tier",
        "performance",
        "decade",
    )


def films_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized dashboard row per cleaned film from the input tables, bypassing the quality gate."""
    return enrichment.enriched_films(*inputs.build_unpruned_batch(spark, data_dir))


def film_genre_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drill-down rows for the genre and decade summary, one per cleaned film and genre."""
    pairs = enrichment.films_by_genre(*inputs.build_unpruned_batch(spark, data_dir))
    return pairs.select(
        "tmdb_id",
        "genre_id",
        "genre_name",
        "decade",
        "budget",
        "profit",
        "roi",
        "vote_average",
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight data quality checks that gate loading and exporting the cleaned batch."""
    raw = read_table(spark, data_dir, "raw_films")
    with scratch_space(spark):
        films = materialize(cleaning.clean(raw), "clean-films")
        checks = run_checks(
            Batch(
                films,
                cleaning.get_clean_genre_links(raw, films),
                inputs.read_cached_genres(spark, data_dir),
            )
        )
    return create_report_df(spark, checks, quality.CHECK_FIELDS)


def raw_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that fail each type of check, per cache file."""
    return quality.run_file_checks(
        read_table(spark, data_dir, "raw_films"),
        inputs.read_cached_genres(spark, data_dir),
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts between each film's first and last raw records, where the two loaders would differ."""
    return quality.find_duplicate_conflicts(normalize_films(spark, data_dir))


def loader_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's last record, uncleaned, as the simple loader would select it from the full cache."""
    films = get_last_records(
        cleaning.normalize(
            read_table(spark, data_dir, "raw_films").dropna(subset=["id"])
        )
    )
    return films.select(*TYPED_FILMS, F.col("first_seen.src_file").alias("first_file"))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw records against the store's constraints and return one row per record and violated constraint."""
    raw, stored_genres = read_tables(spark, data_dir, "raw_films", "genres")
    return constraints.record_violations(
        raw, stored_genres.unionByName(inputs.read_cached_genres(spark, data_dir))
    )
