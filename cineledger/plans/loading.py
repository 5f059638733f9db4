"""Validated, idempotent writes to the store. Every write is atomic."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from cineledger.errors import DataQualityError, ConstraintViolationError
from cineledger.functions.instants import timestamp_literal
from cineledger.operators import constraints, merging, quality
from cineledger.operators.catalog import Batch, Catalog
from cineledger.schemas import INPUT_ORDER
from cineledger.session import run_concurrently
from cineledger.sources.store import MAX_FILM_ID_KEY, CatalogStore, get_max_film_id
from cineledger.sources.table_set import Transaction

_FILM_CONSTRAINT_METRICS = (
    "missing_values",
    "repeated_ids",
    "out_of_range",
    "beyond_stored_type",
    "links_without_film",
    "links_without_genre",
)

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Counts of films upserted and links attempted, including links that already existed."""

    films: int
    links_attempted: int


def import_catalog(store: CatalogStore, catalog: Catalog) -> None:
    """Import a catalog into a new store without validation, preserving surrogate keys and audit timestamps."""
    store.create_schema()
    with store.transaction() as txn:
        if txn.base.folders:
            raise ConstraintViolationError(
                "Only a store that has never been written to can take an import"
            )
        txn.add_all(catalog._asdict())


def upsert_genres(store: CatalogStore, genres: DataFrame) -> None:
    """Insert new genres and update existing names. Raises ``ConstraintViolationError`` on duplicate names."""
    with store.transaction() as txn:
        txn.replace("genres", merge_and_validate_genres(txn.read("genres"), genres))


def upsert_films(
    store: CatalogStore,
    films: DataFrame,
    links: DataFrame | None,
    run_time: datetime,
    id_order: Sequence[str] = tuple(INPUT_ORDER),
    size: int | None = None,
) -> LoadCounts:
    """Upsert typed films on ``tmdb_id`` and add their distinct ``(tmdb_id, genre_id)`` links in one commit.

    Existing links are never removed. Raises ``ConstraintViolationError`` without writing anything if an incoming
    row violates a constraint; existing rows are not validated. Pass the film count as ``size`` to skip counting.
    """
    with store.transaction() as txn:
        counts, film_rows = run_concurrently(
            store.spark,
            lambda: validate_load_counts(
                quality.compute_batch_metrics(films, links, txn.read("genres")).first()
            ),
            lambda: _prepare_film_rows(
                txn, films, films.count() if size is None else size, run_time, id_order
            ),
        )
        _write_films(txn, film_rows, links)
    log.info("Stored %d films; %d links attempted", *counts)
    return counts


def upsert_batch(
    store: CatalogStore,
    batch: Batch,
    size: int,
    validate: Callable[[], Row],
    run_time: datetime,
) -> int:
    """Upsert a batch's genres, films and links, creating the store if needed. Returns the number of films loaded.

    ``size`` is the batch's film count. ``validate`` returns the batch metrics or raises. Both merges are computed
    concurrently with it, and nothing is written to the store until it succeeds.
    """
    if not store.exists():
        validate()
        store.create()
    with store.transaction() as txn:
        metrics, genres, film_rows = run_concurrently(
            store.spark,
            validate,
            lambda: merge_and_validate_genres(txn.read("genres"), batch.genres),
            lambda: _prepare_film_rows(
                txn, batch.films, size, run_time, tuple(INPUT_ORDER)
            ),
        )
        txn.replace("genres", genres)
        txn.commit()
        counts = validate_load_counts(metrics)
        _write_films(txn, film_rows, batch.links)
    log.info("Stored %d films; %d links attempted", *counts)
    return counts.films


def verify_stored(
    films: DataFrame, stored: DataFrame, film_count: int | None = None
) -> int:
    """Raise ``DataQualityError`` if any film is missing. Extra stored films only log a warning; returns their count."""
    counts = quality.get_reconciliation_counts(films, stored, film_count).first()
    if counts.status == quality.FAIL:
        (examples,) = quality.get_missing_examples(films, stored).first()
        raise DataQualityError(
            f"{counts.n_missing} films were not stored, such as {examples}"
        )
    level = logging.WARNING if counts.status == quality.WARN else logging.INFO
    log.log(
        level,
        "All %d films are stored, beside %d from other loads",
        counts.n_expected,
        counts.n_extra,
    )
    return counts.n_extra


def merge_and_validate_genres(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the merged genre lookup. Raises ``ConstraintViolationError`` if it violates a constraint."""
    merged = merging.merge_genres(stored, incoming)
    _raise_on_violations("genres", constraints.genre_breaches(merged).first().asDict())
    return merged


def validate_load_counts(metrics: Row) -> LoadCounts:
    """Return the film and link counts. Raises ``ConstraintViolationError`` if the metrics show any violations."""
    _raise_on_violations(
        "films", {name: metrics[name] for name in _FILM_CONSTRAINT_METRICS}
    )
    return LoadCounts(metrics.films, metrics.links)


def _prepare_film_rows(
    txn: Transaction,
    films: DataFrame,
    size: int,
    run_time: datetime,
    id_order: Sequence[str],
) -> merging.FilmRows:
    timestamped = films.withColumn("updated_at", timestamp_literal(run_time))
    return merging.build_film_rows(
        txn.read("films", near=films), timestamped, size, get_max_film_id(txn), id_order
    )


def _write_films(
    txn: Transaction, films: merging.FilmRows, links: DataFrame | None
) -> None:
    changes = {"films": films.rows}
    if links is not None:
        changes["film_genres"] = merging.get_new_link_rows(
            txn.read("film_genres", near=films.rows), links, films
        )
    txn.add_all(changes)
    txn.marks[MAX_FILM_ID_KEY] = films.highest_id


def _raise_on_violations(table: str, counts: Mapping[str, int]) -> None:
    violations = ", ".join(f"{name}={count}" for name, count in counts.items() if count)
    if violations:
        raise ConstraintViolationError(f"Write to {table} refused: {violations}")
