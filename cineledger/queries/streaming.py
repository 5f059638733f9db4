"""Streaming jobs run on a replay of the landing tables, with a stop and restart between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineledger.queries import inputs
from cineledger.sources.table_set import TableSet
from cineledger.sources.tables import read_table, read_tables
from cineledger.streaming.candidate_matching import CandidateMatching
from cineledger.streaming.daily_activity import DailyActivity
from cineledger.streaming.live_summary import LiveSummary
from cineledger.streaming.performance_changes import PerformanceChanges
from cineledger.streaming.raw_cleaning import RawCleaning
from cineledger.streaming.replay import ReplaySource, replay
from cineledger.streaming.store_updates import StoreUpdates
from cineledger.streaming.weekly_gainers import WeeklyGainers
from cineledger.workspace import new_scratch_path


def stream_upsert_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire update feed into the store and return the stored films."""
    return replay(
        StoreUpdates(inputs.create_store_copy(spark, data_dir)),
        _create_feed_source(spark, data_dir),
    ).select(
        "tmdb_id",
        "film_id",
        "imdb_id",
        "title",
        "release_date",
        "budget",
        "revenue",
        "runtime",
        "vote_count",
        "vote_average",
        "updated_at",
        "n_links",
    )


def stream_raw_file_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw cache files in arbitrary order and return the cleaned films."""
    source = ReplaySource(read_table(spark, data_dir, "raw_films"), F.hash("src_file"))
    return replay(RawCleaning(_create_output_tables(spark)), source)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches, films, invalid records and late arrivals per day, deduplicating redelivered updates."""
    return replay(
        DailyActivity(_create_output_tables(spark)),
        _create_feed_source(spark, data_dir),
    )


def stream_genre_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate films by genre and decade, using each film's latest update."""
    return replay(
        LiveSummary(
            _create_output_tables(spark), inputs.read_cached_genres(spark, data_dir)
        ),
        _create_feed_source(spark, data_dir),
    )


def stream_performance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's transitions between the flop, profitable and hit performance bands."""
    return replay(
        PerformanceChanges(_create_output_tables(spark)),
        _create_feed_source(spark, data_dir),
    )


def stream_weekly_top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films by revenue increase for each week."""
    return replay(
        WeeklyGainers(_create_output_tables(spark)),
        _create_feed_source(spark, data_dir),
    )


def stream_enrich_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each listed film with the matching detail response fetched within an hour, if any."""
    tables = read_tables(spark, data_dir, "discover_pages", "film_details")
    sources = (ReplaySource(table, F.unix_seconds("fetched_at")) for table in tables)
    return replay(CandidateMatching(_create_output_tables(spark)), *sources)


def _create_feed_source(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(
        read_table(spark, data_dir, "film_updates"), F.unix_seconds("landed_at")
    )


def _create_output_tables(spark: SparkSession) -> TableSet:
    return TableSet(spark, new_scratch_path(spark, "stream"))
