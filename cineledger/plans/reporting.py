"""Export the standard reports and the sorted analysis view as CSV."""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.analytics import reports
from cineledger.operators.catalog import Catalog, films_view
from cineledger.session import run_concurrently
from cineledger.sources.csv_exports import Exports

VIEW_EXPORT = "films_view"

REPORT_SETS: dict[str, dict[str, Callable[[Catalog], DataFrame]]] = {
    "verify": {
        "top_grossing": lambda catalog: reports.top_grossing(catalog.films),
        "top_genres_by_roi": reports.top_genres_by_roi,
        "loved_but_lost": lambda catalog: reports.loved_but_lost(catalog.films),
        "films_per_year": lambda catalog: reports.films_per_year(catalog.films),
        "constraint_violations": reports.constraint_violations,
    },
    "summary": {
        "table_counts": reports.table_counts,
        "catalog_profile": lambda catalog: reports.catalog_profile(catalog.films),
        "film_columns": lambda catalog: reports.film_columns(catalog.films),
        "top_languages": lambda catalog: reports.top_languages(catalog.films),
        "genre_coverage": lambda catalog: reports.genre_coverage(
            catalog.genres, catalog.film_genres
        ),
    },
    "recent": {
        "top_by_year": lambda catalog: reports.top_by_year(catalog.films),
        "release_day_profile": lambda catalog: reports.release_day_profile(
            catalog.films
        ),
    },
}


class WrittenReport(NamedTuple):
    """An exported report and the row count read back from its output."""

    report_set: str
    report: str
    n_rows: int


def run_reports(
    catalog: Catalog, exports: Exports, report_sets: Iterable[str] = REPORT_SETS
) -> list[WrittenReport]:
    """Write the selected report sets concurrently. All read the same ``catalog`` snapshot, so they are consistent."""

    def write_report(report_set: str, report: str) -> WrittenReport:
        df = REPORT_SETS[report_set][report](catalog)
        return WrittenReport(report_set, report, exports.write(report, df).count())

    tasks = (
        partial(write_report, name, report)
        for name in report_sets
        for report in REPORT_SETS[name]
    )
    return run_concurrently(exports.spark, *tasks)


def export_view(catalog: Catalog, exports: Exports) -> DataFrame:
    """Export the full analysis view, sorted by year and title, and read it back."""
    return exports.write(
        VIEW_EXPORT,
        films_view(catalog),
        [F.asc_nulls_last("release_year"), "title", "tmdb_id"],
    )
