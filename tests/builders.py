"""Test data builders. All films, titles and responses are synthetic, and some are deliberately malformed."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cineledger import schemas
from cineledger.operators.catalog import Catalog
from cineledger.sources.store import CatalogStore

START = datetime(2026, 3, 2, tzinfo=UTC)
LOADED_AT = datetime(2026, 1, 1, tzinfo=UTC)
GENRE_NAMES = {1: "Thriller", 2: "TV Movie", 3: "Épopée"}


def make_arrow_table(fields: schemas.Fields, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from records, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schemas.to_ddl(fields)))
    )


def make_df(
    spark: SparkSession, fields: schemas.Fields, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(fields, records), schemas.to_ddl(fields)
    )


def make_raw_record(film: int | None, /, **changes) -> dict:
    """Build a raw film record whose defaults pass cleaning. Use ``changes`` to override fields."""
    record = {
        "id": film,
        "imdb_id": f"zz{film}",
        "title": f"Film {film}",
        "release_date": "2015-06-01",
        "budget": "1000",
        "revenue": "3000",
        "runtime": "100",
        "vote_count": "500",
        "vote_average": "7.0",
        "popularity": "12.5",
        "original_language": "en",
        "genre_ids": [1],
    }
    return record | changes


def raw_films(spark: SparkSession, *records: Mapping) -> DataFrame:
    """Build a raw films DataFrame. By default, records share one ``src_file`` and ``src_pos`` follows their order."""
    source_records = (
        {"src_file": "films_a.json", "src_pos": index, **record}
        for index, record in enumerate(records)
    )
    return make_df(spark, schemas.RAW_FILMS, source_records)


def stored_film(film: int, /, **changes) -> dict:
    """Build a valid ``films`` record whose ``film_id`` is ten times its ``tmdb_id``."""
    record = {
        "film_id": film * 10,
        "tmdb_id": film,
        "imdb_id": f"zz{film}",
        "title": f"Stored {film}",
        "release_date": date(2015, 6, 1),
        "release_year": 2015,
        "budget": 1000,
        "revenue": 2000,
        "runtime": 90,
        "vote_count": 200,
        "vote_average": Decimal("6.50"),
        "popularity": Decimal("1.000"),
        "original_language": "en",
        "created_at": LOADED_AT,
        "updated_at": LOADED_AT,
    }
    return record | changes


def genres(spark: SparkSession, names: Mapping[int, str] = GENRE_NAMES) -> DataFrame:
    return make_df(
        spark,
        schemas.GENRES,
        ({"genre_id": genre_id, "name": name} for genre_id, name in names.items()),
    )


def pairs(spark: SparkSession, columns: str, values: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``bigint`` ids with the given space-separated column names."""
    fields = dict.fromkeys(columns.split(), "bigint")
    return make_df(
        spark, fields, (dict(zip(fields, row, strict=True)) for row in values)
    )


def catalog(
    spark: SparkSession,
    films: Iterable[Mapping],
    film_genres: Iterable[tuple[int, int]] = (),
) -> Catalog:
    return Catalog(
        make_df(spark, schemas.FILMS, films),
        genres(spark),
        pairs(spark, "film_id genre_id", film_genres),
    )


def store(
    spark: SparkSession,
    base_dir,
    films: Iterable[Mapping] = (),
    film_genres: Iterable[tuple] = (),
) -> CatalogStore:
    """Create a catalog store seeded with the given rows and the three default genres."""
    catalog_store = CatalogStore(spark, base_dir / "store")
    catalog_store.create()
    with catalog_store.transaction() as transaction:
        transaction.add_all(catalog(spark, films, film_genres)._asdict())
    return catalog_store


def update(update_id: int, film: int | None, hours: float, /, **changes) -> dict:
    """Build a valid update that was fetched ``hours`` after ``START`` and landed one minute later."""
    fetched_at = START + timedelta(hours=hours)
    record = {
        "update_id": update_id,
        "fetched_at": fetched_at,
        "landed_at": fetched_at + timedelta(minutes=1),
        "id": film,
        "title": f"Update {update_id}",
        "release_date": date(2026, 3, 1),
        "budget": 1000,
        "revenue": 1500,
        "runtime": 100,
        "vote_count": 500,
        "vote_average": 7.0,
        "genre_ids": [1],
    }
    return record | changes


def make_response(response_id: int, body, /, minutes: float = 0, **changes) -> dict:
    """Build an HTTP 200 response fetched ``minutes`` after ``START``. JSON-encode ``body`` unless a string or None."""
    record = {
        "response_id": response_id,
        "fetched_at": START + timedelta(minutes=minutes),
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }
    return record | changes


def make_page_response(
    response_id: int,
    year: int,
    films: Iterable[int],
    /,
    total_pages: int = 1,
    **changes,
) -> dict:
    """Build the response for the first page of a listing, with films that match the request filters."""
    results = [
        {
            "id": film,
            "title": f"Listed {film}",
            "release_date": f"{year}-05-05",
            "vote_count": 300,
            "genre_ids": [1],
        }
        for film in films
    ]
    request = {"listing_id": 1, "request_year": year, "page_no": 1}
    return make_response(
        response_id,
        {"total_pages": total_pages, "results": results},
        **request | changes,
    )


def make_detail_response(
    response_id: int, film: int, /, revenue: int = 900, **changes
) -> dict:
    return make_response(
        response_id,
        {"budget": 100, "revenue": revenue, "runtime": 95},
        id=film,
        **changes,
    )
