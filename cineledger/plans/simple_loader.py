"""Simple loader: load the cache into the store without cleaning.

Files are processed in name order, keeping the last record per film, whereas the main job keeps the first.
The load stops at the first file with a constraint violation; earlier files are still loaded. Since the
stopping point can be computed up front, those files are written in a single commit.
"""

import logging
import uuid
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.errors import ExitCode, ConstraintViolationError
from cineledger.operators import cleaning, constraints
from cineledger.operators.rows import union_by_name
from cineledger.operators.skew import materialize_lookup
from cineledger.plans import loading
from cineledger.plans.journal import Journal, journalled, record_measures, stored_counts
from cineledger.plans.quarantine import quarantine_records
from cineledger.plans.reporting import export_view
from cineledger.schemas import INPUT_ORDER, RAW_RECORD, TYPED_FILMS, without
from cineledger.session import run_concurrently
from cineledger.sources.cache import RawCache
from cineledger.sources.csv_exports import Exports
from cineledger.sources.store import CatalogStore
from cineledger.workspace import (
    materialize,
    materialize_bucketed,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOutcome:
    """Result of a simple load.

    ``files`` has each file's ``status`` (``loaded``, ``failed`` or ``not_reached``) and ``n_records``, and is
    persisted in the store's ``_reports`` directory. ``films`` holds the films written, ``stored`` the final table
    counts, and ``stopped_by`` the reason the load stopped early, if any.
    """

    files: DataFrame
    films: DataFrame
    stored: dict[str, int]
    stopped_by: str | None

    @property
    def exit_code(self) -> ExitCode:
        """``ERROR`` if the load stopped early, otherwise ``OK``."""
        return ExitCode.ERROR if self.stopped_by else ExitCode.OK


def run_simple_load(
    cache: RawCache,
    store: CatalogStore,
    exports: Exports,
    run_time: datetime | None = None,
    journal: Journal | None = None,
) -> LoadOutcome:
    """Load the cache and export the analysis view if the load succeeds."""
    with journalled(journal, "load", store) as entry:
        records, genres, violations = _parse_and_validate(
            cache.read_films(without(RAW_RECORD, "overview")), cache, store, entry
        )
        outcome = _load(
            records, entry["extracted"], genres, violations, store, run_time
        )
        if outcome.stopped_by is None:
            export_view(store.catalog(), exports)
        else:
            entry.pop("warning", None)
        entry |= outcome.stored | {"exit_code": outcome.exit_code}
    return outcome


def recover_simple_load(
    cache: RawCache,
    store: CatalogStore,
    exports: Exports,
    quarantine_dir: str,
    run_time: datetime | None = None,
    journal: Journal | None = None,
) -> LoadOutcome:
    """Load up to the first failure, quarantine all invalid records, and retry from the first file.

    ``files`` covers both runs: each file's ``first_run`` status, ``n_records``, quarantined records
    (``n_set_aside``), newly inserted films (``n_new``) and films whose final values it supplied (``n_final``).
    """
    with journalled(journal, "load", store) as entry:
        raw = cache.read_films()
        join_keys = list(INPUT_ORDER)
        records, genres, violations = _parse_and_validate(raw, cache, store, entry)
        existing_ids, violations = store.read("films").select("tmdb_id"), materialize(
            violations, "violations"
        )
        first_run = _load(
            records, entry["extracted"], genres, violations, store, run_time
        )

        reasons = violations.groupBy(join_keys).agg(
            F.sort_array(F.collect_list("violation")).alias("violations")
        )
        quarantined = quarantine_records(
            raw.join(reasons, join_keys), quarantine_dir, "refused_records"
        )
        valid_records = records.join(quarantined, join_keys, "left_anti")
        second_run = _load(
            valid_records,
            entry["extracted"],
            genres,
            violations.limit(0),
            store,
            run_time,
        )
        export_view(store.catalog(), exports)
        entry |= second_run.stored | {"exit_code": second_run.exit_code}

    one = F.lit(1)
    report_inputs = [
        first_run.files,
        quarantined.select("src_file", one.alias("n_set_aside")),
        second_run.films.join(existing_ids, "tmdb_id", "left_anti").select(
            "first_seen.src_file", one.alias("n_new")
        ),
        second_run.films.select("src_file", one.alias("n_final")),
    ]
    per_file = union_by_name(report_inputs).groupBy("src_file")
    files = per_file.agg(
        F.max("status").alias("first_run"),
        F.max("n_records").alias("n_records"),
        *(F.count(name).alias(name) for name in ("n_set_aside", "n_new", "n_final")),
    )
    return replace(second_run, files=files)


def get_last_records(typed: DataFrame) -> DataFrame:
    """Return each film's last typed record, uncleaned, with its earliest source position as ``first_seen``."""
    typed = typed.fillna("", ["title"])
    position = F.struct(*INPUT_ORDER)
    last_record = F.max_by(F.struct(*without(TYPED_FILMS, "tmdb_id")), position)
    per_film = typed.groupBy("tmdb_id").agg(
        last_record.alias("last"), F.min(position).alias("first_seen")
    )
    return per_film.select("tmdb_id", "last.*", "first_seen")


def _parse_and_validate(
    raw: DataFrame, cache: RawCache, store: CatalogStore, entry: dict
) -> tuple[DataFrame, ...]:
    """Parse the records once and return them with the cached genre lookup and their constraint violations."""
    store.create()
    (records, metrics), genres, stored_genres = run_concurrently(
        store.spark,
        lambda: materialize_with_metrics(
            constraints.checked_records(raw),
            "checked",
            *record_measures(),
            compact=True,
        ),
        lambda: materialize_lookup(cache.read_genres()),
        lambda: materialize_lookup(store.read("genres")),
    )
    entry |= metrics
    if not metrics["extracted"] and not cache.is_filled():
        log.warning("The cache in %s has no film files", cache.folder.root)
        entry["warning"] = "no_film_files"
    return (
        records,
        genres,
        constraints.violations(
            records, materialize_lookup(genres.unionByName(stored_genres))
        ),
    )


def _load(
    records: DataFrame,
    record_count: int,
    genres: DataFrame,
    violations: DataFrame,
    store: CatalogStore,
    run_time: datetime | None,
) -> LoadOutcome:
    status, stopped_by = F.lit("loaded"), None
    try:
        _, violation = run_concurrently(
            store.spark,
            lambda: loading.upsert_genres(store, genres),
            lambda: violations.orderBy(*INPUT_ORDER, "violation").first(),
        )
    except ConstraintViolationError as exc:
        status, stopped_by = F.lit("not_reached"), str(exc)
    else:
        if violation is not None:
            stopped_by = f"Record {violation.src_pos} of {violation.src_file} breaks {violation.violation}"
            status = (
                F.when(F.col("src_file") < violation.src_file, "loaded")
                .when(F.col("src_file") == violation.src_file, "failed")
                .otherwise("not_reached")
            )

    accepted = records.filter(status == "loaded")
    count_expr = F.count("*").alias("films")
    (films, metrics), links = run_concurrently(
        store.spark,
        lambda: materialize_bucketed(
            get_last_records(accepted),
            "last-copies",
            "tmdb_id",
            record_count,
            count_expr,
        ),
        lambda: materialize(cleaning.get_raw_genre_links(accepted), "links"),
    )
    if film_count := metrics["films"]:
        loading.upsert_films(
            store,
            films,
            links,
            run_time or datetime.now(UTC),
            ["first_seen"],
            film_count,
        )
    if stopped_by:
        log.error("The load stopped: %s", stopped_by)

    files = (
        records.groupBy("src_file")
        .agg(F.count("*").alias("n_records"))
        .withColumn("status", status)
    )
    report_path = store.folder.path(f"_reports/loaded-files-{uuid.uuid4().hex}")
    _, table_counts, _ = run_concurrently(
        store.spark,
        lambda: files.write.parquet(report_path),
        lambda: stored_counts(store),
        store.register,
    )
    log.info("The films per file are reported in %s", report_path)
    return LoadOutcome(
        store.spark.read.schema(files.schema).parquet(report_path),
        films,
        table_counts,
        stopped_by,
    )
