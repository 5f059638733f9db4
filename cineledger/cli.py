"""Run the film catalog's jobs. Exits with 0 on success, 2 if a quality check fails and 1 on any other failure."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from cineledger import rules
from cineledger.errors import DataQualityError, ExitCode
from cineledger.operators.extraction import get_withdrawn_films
from cineledger.plans import maintenance
from cineledger.plans.catalog_etl import clean_batch, run_catalog_etl
from cineledger.plans.extractor import run_extractor
from cineledger.plans.journal import Journal
from cineledger.plans.loading import import_catalog
from cineledger.plans.publishing import publish_store
from cineledger.plans.quarantine import quarantine_rejects
from cineledger.plans.reporting import REPORT_SETS, run_reports
from cineledger.plans.simple_loader import recover_simple_load, run_simple_load
from cineledger.queries import inputs
from cineledger.queries.index import QUERIES
from cineledger.schemas import TABLES
from cineledger.session import session_builder
from cineledger.sources.cache import RawCache
from cineledger.sources.csv_exports import Exports
from cineledger.sources.database import SETTING_PREFIX, Database
from cineledger.sources.store import CatalogStore
from cineledger.sources.table_set import TableSet
from cineledger.sources.tables import read_table
from cineledger.streaming.candidate_matching import CandidateMatching
from cineledger.streaming.daily_activity import DailyActivity
from cineledger.streaming.live_summary import LiveSummary
from cineledger.streaming.performance_changes import PerformanceChanges
from cineledger.streaming.raw_cleaning import RawCleaning
from cineledger.streaming.replay import read_stream
from cineledger.streaming.store_updates import StoreUpdates
from cineledger.streaming.weekly_gainers import WeeklyGainers
from cineledger.workspace import scratch_space

log = logging.getLogger("cineledger")

STREAM_JOBS = {
    job.name: job
    for job in (
        StoreUpdates,
        RawCleaning,
        DailyActivity,
        LiveSummary,
        PerformanceChanges,
        WeeklyGainers,
        CandidateMatching,
    )
}
_FOLDER_HELP = {
    "responses": "folder with the Parquet tables of landed responses",
    "data": "folder with the landed Parquet tables",
    "cache": "folder of the raw cache",
    "store": "folder of the store",
    "exports": "folder for the CSV exports",
    "quarantine": "folder for records that are set aside",
    "journal": "folder of the run journal",
    "output": "folder to write the result to",
}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    options = _build_parser().parse_args(argv)
    handlers = [logging.StreamHandler()]
    if options.log_file:
        handlers.append(logging.FileHandler(options.log_file, encoding="utf-8"))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    log.setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
        with scratch_space(spark):
            return options.command(spark, options) or ExitCode.OK
    except DataQualityError as error:
        log.error("%s", error)
        return ExitCode.BAD_DATA
    except Exception:
        log.exception("The job failed")
        return ExitCode.ERROR


def _etl(spark: SparkSession, options: argparse.Namespace) -> ExitCode:
    """Clean the cache, check it, load the store and any configured database, and write the dashboard's exports."""
    report = run_catalog_etl(
        RawCache(spark, options.cache),
        CatalogStore(spark, options.store) if options.store else None,
        Exports(spark, options.exports),
        database=Database.from_settings(spark),
        responses=(
            inputs.responses(spark, options.responses) if options.responses else None
        ),
        refresh=options.refresh,
        csv_only=options.csv_only,
        run_time=options.run_time,
        journal=_open_journal(spark, options.journal),
    )
    return report.exit_code


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn landed responses into the raw cache, skipping finished years."""
    responses = inputs.responses(spark, options.responses)
    run_extractor(
        responses, RawCache(spark, options.cache), options.years, options.force
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> ExitCode:
    """Load the cache without cleaning. With a quarantine, set offending records aside and carry on."""
    places = (
        RawCache(spark, options.cache),
        CatalogStore(spark, options.store),
        Exports(spark, options.exports),
    )
    journal = _open_journal(spark, options.journal)
    if options.quarantine:
        return recover_simple_load(
            *places, options.quarantine, journal=journal
        ).exit_code
    return run_simple_load(*places, journal=journal).exit_code


def _journal(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the loaders' runs, the latest first."""
    _write_or_show(
        Journal(spark, options.journal).read().orderBy("run_no", ascending=False),
        options.output,
    )


def _rejects(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine the cache's records that cleaning drops."""
    rejects = quarantine_rejects(
        RawCache(spark, options.cache).read_films(), options.quarantine
    )
    log.info("%d records quarantined", rejects.count())


def _reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the standing reports on the store."""
    catalog = CatalogStore(spark, options.store).catalog()
    for written in run_reports(catalog, Exports(spark, options.exports), options.sets):
        log.info("Report set %s, %s: %d rows", *written)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the store to the database named in the Spark settings."""
    publish_store(CatalogStore(spark, options.store), _get_database(spark))


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a store from existing tables: those in a data folder, or else those in the configured database."""
    catalog = (
        inputs.catalog(spark, options.data)
        if options.data
        else _get_database(spark).catalog()
    )
    import_catalog(CatalogStore(spark, options.store), catalog)


def _prune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete films that the responses show as withdrawn, and links and genres that the cache no longer has."""
    store = CatalogStore(spark, options.store)
    if options.responses:
        withdrawn = get_withdrawn_films(
            read_table(spark, options.responses, "film_details")
        )
        log.info("%d films deleted", maintenance.delete_films(store, withdrawn).count())
    if options.cache:
        cache = RawCache(spark, options.cache)
        batch = clean_batch(cache.read_films(), cache.read_genres())
        log.info(
            "%d links deleted", maintenance.prune_links(store, batch.links).count()
        )
        decisions = maintenance.delete_retired_genres(store, batch.genres)
        log.info("Genres: %s", dict(decisions.groupBy("outcome").count().collect()))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge stored entries that are one film under several source ids."""
    log.info(
        "%d entries merged into others",
        maintenance.merge_duplicates(CatalogStore(spark, options.store)),
    )


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the store's folders that its current state no longer needs."""
    print(*CatalogStore(spark, options.store).unused_folders(), sep="\n")


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over films, genres, film_genres and v_films_enriched."""
    CatalogStore(spark, options.store).register()
    _write_or_show(spark.sql(options.statement), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a folder of landed tables."""
    _write_or_show(QUERIES[options.name](spark, options.data), options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over folders into which Parquet files are delivered."""
    kind = STREAM_JOBS[options.job]
    output = TableSet(spark, options.output)
    if len(options.inboxes) != len(kind.sources):
        raise ValueError(
            f"{kind.name} needs one inbox for each of: {', '.join(kind.sources)}"
        )
    if kind is not LiveSummary:
        job = kind(output)
    elif options.cache:
        job = LiveSummary(output, RawCache(spark, options.cache).read_genres())
    else:
        raise ValueError(f"{kind.name} takes its genre lookup from --cache")
    streams = [
        read_stream(spark, inbox, TABLES[name])
        for inbox, name in zip(options.inboxes, kind.sources)
    ]
    if options.every:
        job.start(*streams, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(*streams)


def _get_database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise ValueError(f"No database is configured; set {SETTING_PREFIX}url.")
    return database


def _open_journal(spark: SparkSession, folder: str | None) -> Journal | None:
    return Journal(spark, folder) if folder else None


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        """Leave exit code 2 to bad data, which schedulers treat differently from a wrong call."""
        self.exit(
            ExitCode.ERROR, f"{self.format_usage()}{self.prog}: error: {message}\n"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = _ArgumentParser(prog="cineledger", description=__doc__)
    parser.add_argument("--log-file", help="also append the log to this local file")
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, required: Sequence[str], optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for folder in (*required, *optional):
            sub.add_argument(
                f"--{folder}",
                required=folder in required,
                metavar="DIR",
                help=_FOLDER_HELP[folder],
            )
        return sub

    etl = add(_etl, ["cache", "exports"], ["store", "responses", "journal"])
    etl.add_argument(
        "--refresh",
        action="store_true",
        help="rebuild the cache from the responses first",
    )
    etl.add_argument("--csv-only", action="store_true", help="leave the store alone")
    etl.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="audit time of the load; default now",
    )

    extract = add(_extract, ["responses", "cache"])
    extract.add_argument(
        "--force", action="store_true", help="extract finished years again"
    )
    extract.add_argument(
        "--years", type=int, nargs="+", default=rules.YEARS, help="default all"
    )

    add(_load, ["cache", "store", "exports"], ["quarantine", "journal"])
    add(_rejects, ["cache", "quarantine"])
    reports = add(_reports, ["store", "exports"])
    reports.add_argument(
        "--sets",
        nargs="+",
        choices=REPORT_SETS,
        default=list(REPORT_SETS),
        help="default all",
    )
    add(_publish, ["store"])
    add(_import, ["store"], ["data"])
    add(_prune, ["store"], ["responses", "cache"])
    add(_merge, ["store"])
    add(_unused, ["store"])
    add(_journal, ["journal"], ["output"])
    add(_sql, ["store"], ["output"]).add_argument("statement")

    query = add(_query, ["data"], ["output"])
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))

    stream = add(_stream, ["output"], ["cache"])
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("inboxes", nargs="+", metavar="INBOX")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes'; default catch up once",
    )
    return parser
