"""Explicit schemas, as ordered mappings from column name to Spark SQL type. Schema inference is never used."""

from collections.abc import Iterable, Mapping

Fields = Mapping[str, str]


def to_ddl(fields: Fields) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def select_fields(fields: Fields, names: Iterable[str]) -> Fields:
    """Return the named fields in the given order."""
    return {name: fields[name] for name in names}


def without(fields: Fields, *names: str) -> Fields:
    """Return all fields except the named ones."""
    return {name: data_type for name, data_type in fields.items() if name not in names}


# Landing tables of film API responses, and their JSON payloads.

_RESPONSE_FIELDS = {"fetched_at": "timestamp", "http_status": "int", "body": "string"}
GENRE_PAYLOADS = {"response_id": "bigint", **_RESPONSE_FIELDS}
DISCOVER_PAGES = {
    "response_id": "bigint",
    "listing_id": "bigint",
    "request_year": "int",
    "page_no": "int",
    **_RESPONSE_FIELDS,
}
FILM_DETAILS = {"response_id": "bigint", "id": "bigint", **_RESPONSE_FIELDS}

RAW_GENRES = {"id": "bigint", "name": "string"}
GENRE_LIST = f"array<struct<{to_ddl(RAW_GENRES)}>>"
LISTED_FILM = {
    "id": "bigint",
    "title": "string",
    "original_title": "string",
    "release_date": "string",
    "original_language": "string",
    "overview": "string",
    "vote_count": "bigint",
    "vote_average": "double",
    "popularity": "double",
    "adult": "boolean",
    "video": "boolean",
    "genre_ids": "array<bigint>",
}
FILM_DETAIL = {
    "imdb_id": "string",
    "budget": "bigint",
    "revenue": "bigint",
    "runtime": "bigint",
    "genres": GENRE_LIST,
}

# Raw cache. Measures are read as strings so that a malformed value invalidates one field, not the whole record.

INPUT_ORDER = {"src_file": "string", "src_pos": "bigint"}
RAW_RECORD = {
    "id": "bigint",
    "imdb_id": "string",
    "title": "string",
    "original_title": "string",
    "release_date": "string",
    "budget": "string",
    "revenue": "string",
    "runtime": "string",
    "vote_count": "string",
    "vote_average": "string",
    "popularity": "string",
    "original_language": "string",
    "overview": "string",
    "genres": GENRE_LIST,
    "genre_ids": "array<bigint>",
}
RAW_FILMS = {**INPUT_ORDER, **RAW_RECORD}
INTEGER_MEASURES = ("budget", "revenue", "runtime", "vote_count")
FLOAT_MEASURES = ("vote_average", "popularity")
MEASURES = INTEGER_MEASURES + FLOAT_MEASURES

# Store tables.

FILM_ATTRIBUTES = {
    "imdb_id": "string",
    "title": "string",
    "release_date": "date",
    "release_year": "int",
    "budget": "bigint",
    "revenue": "bigint",
    "runtime": "bigint",
    "vote_count": "bigint",
    "vote_average": "decimal(4,2)",
    "popularity": "decimal(10,3)",
    "original_language": "string",
}
FILMS = {
    "film_id": "bigint",
    "tmdb_id": "bigint",
    **FILM_ATTRIBUTES,
    "created_at": "timestamp",
    "updated_at": "timestamp",
}
GENRES = {"genre_id": "bigint", "name": "string"}
FILM_GENRES = {"film_id": "bigint", "genre_id": "bigint"}

# Intermediate schema between the raw cache and the store: typed, but not yet rounded to the store's decimal scale.

TYPED_FILMS = {
    **INPUT_ORDER,
    "tmdb_id": "bigint",
    **FILM_ATTRIBUTES,
    "vote_average": "double",
    "popularity": "double",
}

# Film export, in the column order that the dashboard expects.

ENRICHED_FILMS = {
    "tmdb_id": "bigint",
    "imdb_id": "string",
    "title": "string",
    "release_date": "date",
    "release_year": "int",
    "decade": "string",
    "budget": "bigint",
    "revenue": "bigint",
    "profit": "bigint",
    "roi": "double",
    "profit_margin": "double",
    "budget_tier": "string",
    "performance": "string",
    "runtime": "bigint",
    "vote_count": "bigint",
    "vote_average": "double",
    "popularity": "double",
    "original_language": "string",
    "genres": "string",
}

# Update feed of re-fetched films.

FILM_UPDATES = {
    "update_id": "bigint",
    "fetched_at": "timestamp",
    "landed_at": "timestamp",
    "id": "bigint",
    "imdb_id": "string",
    "title": "string",
    "release_date": "date",
    "budget": "bigint",
    "revenue": "bigint",
    "runtime": "bigint",
    "vote_count": "bigint",
    "vote_average": "double",
    "popularity": "double",
    "original_language": "string",
    "genre_ids": "array<bigint>",
}

TABLES = {
    "genre_payloads": GENRE_PAYLOADS,
    "discover_pages": DISCOVER_PAGES,
    "film_details": FILM_DETAILS,
    "raw_films": RAW_FILMS,
    "raw_genres": RAW_GENRES,
    "films": FILMS,
    "genres": GENRES,
    "film_genres": FILM_GENRES,
    "film_updates": FILM_UPDATES,
}
