"""Build the genre lookup and raw cache records from landed film API responses.

Each year is requested through paginated *listings*. A listed film that matches the request filters is a
*candidate*, and its *detail* response supplies the budget and revenue. A request may have multiple responses,
invalid responses or no response.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cineledger import rules
from cineledger.functions import validity
from cineledger.operators.ordering import number_rows
from cineledger.operators.responses import (
    RESPONSE_ORDER,
    NOT_FOUND,
    OK,
    has_key,
    with_payload,
)
from cineledger.operators.rows import last_per_key, union_by_name
from cineledger.operators.skew import salted_join
from cineledger.schemas import (
    FILM_DETAIL,
    GENRE_LIST,
    LISTED_FILM,
    to_ddl,
    select_fields,
)
from cineledger.session import create_report_df

LISTING_KEY = ("request_year", "listing_id")
LISTING_ORDER = (*LISTING_KEY, "page_no", "result_pos")
FINANCIAL_COLUMNS = ("budget", "revenue")
OUTCOMES = ("no_detail", "not_found", "no_money", "kept")

_REQUEST_FIELDS = ("id", "vote_count", "release_date", "adult", "video")


def get_latest_genre_response(genre_payloads: DataFrame) -> DataFrame:
    """Return the ``genres`` array from the latest successful response that has one (at most one row)."""
    parsed = with_payload(
        genre_payloads.filter(F.col("http_status") == OK), {"genres": GENRE_LIST}
    )
    valid_responses = parsed.select(*RESPONSE_ORDER, "payload.genres").filter(
        F.col("genres").isNotNull()
    )
    return (
        valid_responses.orderBy(*map(F.desc, RESPONSE_ORDER)).limit(1).select("genres")
    )


def build_genre_lookup(genre_payloads: DataFrame) -> DataFrame:
    """Return the current ``genre_id`` and ``name`` pairs, keeping the last entry for duplicate ids."""
    entries = (
        get_latest_genre_response(genre_payloads)
        .select(F.posexplode("genres"))
        .select("pos", F.col("col.id").alias("genre_id"), "col.name")
        .dropna()
    )
    return last_per_key(entries, ["genre_id"], ["pos"]).drop("pos")


def parse_pages(discover_pages: DataFrame, film_fields: Iterable[str]) -> DataFrame:
    """Parse successful listing responses that contain ``results``, reading only ``film_fields`` for each film."""
    fields = {
        "total_pages": "bigint",
        "results": f"array<struct<{to_ddl(select_fields(LISTED_FILM, film_fields))}>>",
    }
    return (
        with_payload(discover_pages.filter(F.col("http_status") == OK), fields)
        .withColumns(
            {
                "results": F.col("payload.results"),
                "total_pages": F.nvl("payload.total_pages", F.lit(1)),
            }
        )
        .filter(F.col("results").isNotNull())
        .drop("body", "payload")
    )


def get_latest_valid_pages(
    discover_pages: DataFrame, film_fields: Iterable[str]
) -> DataFrame:
    """Return the latest valid response for each page within the API's page limit.

    ``closing_page`` is the listing's first page with ``page_no >= total_pages``, or null if there is none.
    """
    pages_in_range = discover_pages.filter(F.col("page_no").between(1, rules.MAX_PAGES))
    latest_pages = last_per_key(
        parse_pages(pages_in_range, film_fields),
        [*LISTING_KEY, "page_no"],
        RESPONSE_ORDER,
    )
    final_page_no = F.when(F.col("page_no") >= F.col("total_pages"), F.col("page_no"))
    # After deduplication, each window partition has at most MAX_PAGES rows.
    return latest_pages.withColumn(
        "closing_page", F.min(final_page_no).over(Window.partitionBy(*LISTING_KEY))
    )


def extract_listed_films(
    discover_pages: DataFrame,
    film_fields: Iterable[str] = LISTED_FILM,
    years: Collection[int] = rules.YEARS,
) -> DataFrame:
    """Explode the pages for ``years`` into one row per result, up to each listing's final page.

    ``excluded_by`` names the first request filter that a result fails, or is null if it passes them all.
    """
    requested_pages = discover_pages.filter(F.col("request_year").isin(list(years)))
    pages = get_latest_valid_pages(requested_pages, [*film_fields, *_REQUEST_FIELDS])
    in_request_year = F.col("release_date").startswith(
        F.col("request_year").cast("string")
    )
    excluded_by = (
        F.when(F.col("id").isNull(), "no_id")
        .when(~validity.has_votes().eqNullSafe(True), "few_votes")
        .when(~in_request_year.eqNullSafe(True), "other_year")
        .when(F.col("adult"), "adult")
        .when(F.col("video"), "video")
    )
    return (
        pages.filter(F.col("page_no") <= F.nvl("closing_page", F.lit(rules.MAX_PAGES)))
        .select(
            *LISTING_KEY, "page_no", F.posexplode("results").alias("result_pos", "film")
        )
        .select(*LISTING_ORDER, "film.*")
        .select(*LISTING_ORDER, *film_fields, excluded_by.alias("excluded_by"))
    )


def get_candidates(
    discover_pages: DataFrame,
    film_fields: Iterable[str] = LISTED_FILM,
    years: Collection[int] = rules.YEARS,
) -> DataFrame:
    """Return listed films released in the requested year with enough votes, excluding adult and video titles."""
    listed_films = extract_listed_films(discover_pages, film_fields, years)
    return listed_films.filter(F.col("excluded_by").isNull()).drop("excluded_by")


def get_terminal_responses(
    film_details: DataFrame, detail_fields: Collection[str] = FILM_DETAIL
) -> DataFrame:
    """Return detail responses that need no retry: a 404 (film withdrawn) or a 200 with a JSON object body."""
    parsed = with_payload(
        film_details.filter(F.col("http_status").isin(OK, NOT_FOUND)), FILM_DETAIL
    )
    detail_cols = {name: F.col(f"payload.{name}") for name in detail_fields}
    if "genres" in detail_cols:
        detail_cols["genres"] = F.coalesce(
            detail_cols["genres"], F.when(~has_key("genres"), F.array())
        )
    return parsed.filter(
        (F.col("http_status") == NOT_FOUND) | F.col("payload").isNotNull()
    ).select(
        "id",
        *RESPONSE_ORDER,
        "http_status",
        *(column.alias(name) for name, column in detail_cols.items()),
    )


def get_latest_details(
    film_details: DataFrame, detail_fields: Collection[str] = FILM_DETAIL
) -> DataFrame:
    """Return the latest terminal response for each film."""
    return last_per_key(
        get_terminal_responses(film_details, detail_fields), ["id"], RESPONSE_ORDER
    ).drop(*RESPONSE_ORDER)


def get_withdrawn_films(film_details: DataFrame) -> DataFrame:
    """Return the ``tmdb_id`` of each film whose latest terminal response is a 404."""
    withdrawn = get_latest_details(film_details, []).filter(
        F.col("http_status") == NOT_FOUND
    )
    return withdrawn.select(F.col("id").alias("tmdb_id"))


def detail_outcome(no_response_label: str) -> Column:
    """Classify a film's terminal response. The API returns 0 for unknown amounts; negative amounts are accepted."""
    has_financials = (F.col("budget") != 0) & (F.col("revenue") != 0)
    return (
        F.when(F.col("http_status").isNull(), no_response_label)
        .when(F.col("http_status") == NOT_FOUND, "not_found")
        .when(has_financials, "kept")
        .otherwise("no_money")
    )


def with_details(candidates: DataFrame, details: DataFrame) -> DataFrame:
    """Left join candidates to the output of ``get_latest_details`` and add their ``outcome``."""
    joined = salted_join(
        candidates, details, ["id"], spread_by=LISTING_ORDER, how="left"
    )
    return joined.withColumn("outcome", detail_outcome("no_detail")).drop("http_status")


def build_cache_records(enriched_candidates: DataFrame) -> DataFrame:
    """Convert ``kept`` candidates to cache records, numbered per year in listing order as ``src_pos``."""
    numbered, _ = number_rows(
        enriched_candidates.filter(F.col("outcome") == "kept"), LISTING_ORDER, "row_no"
    )
    # Safe to broadcast: one row per request year.
    year_offsets = F.broadcast(
        numbered.groupBy("request_year").agg(F.min("row_no").alias("year_start"))
    )
    position = (F.col("row_no") - F.col("year_start")).alias("src_pos")
    return numbered.join(year_offsets, "request_year").select(
        "request_year", position, *LISTED_FILM, *FILM_DETAIL
    )


def count_outcomes_by_year(
    candidates: DataFrame, details: DataFrame, years: Collection[int] = rules.YEARS
) -> DataFrame:
    """Count candidates and their ``OUTCOMES`` for each of ``years``, plus a grand total row with a null year."""
    all_years = create_report_df(
        candidates.sparkSession, [(year,) for year in years], {"request_year": "int"}
    )
    candidate_counts = (
        candidates.groupBy("request_year", "id").count().join(details, "id", "left")
    )
    outcome = detail_outcome("no_detail")
    return (
        union_by_name([candidate_counts, all_years])
        .rollup("request_year")
        .agg(
            F.sum("count").alias("candidates"),
            *(
                F.sum(F.when(outcome == name, F.col("count"))).alias(name)
                for name in OUTCOMES
            ),
        )
        .fillna(0, ["candidates", *OUTCOMES])
    )


def listing_gaps(discover_pages: DataFrame) -> DataFrame:
    """Report each listing's expected last page, missing pages up to it, and whether it exceeded the page limit."""
    page_stats = (
        get_latest_valid_pages(discover_pages, ["id"])
        .groupBy(*LISTING_KEY)
        .agg(
            F.min("closing_page").alias("closing_page"),
            F.max_by("total_pages", "page_no").alias("announced"),
            F.max("total_pages").alias("most_announced"),
            F.collect_list("page_no").alias("pages"),
        )
    )
    expected_last_page = F.least(
        F.nvl("announced", F.lit(1)), F.lit(rules.MAX_PAGES)
    ).cast("int")
    missing_pages = F.array_except(
        F.sequence(F.lit(1), "last_page"), F.coalesce("pages", F.array())
    )
    return (
        discover_pages.select(*LISTING_KEY)
        .distinct()
        .join(page_stats, list(LISTING_KEY), "left")
        .withColumn("last_page", F.coalesce("closing_page", expected_last_page))
        .select(
            *LISTING_KEY,
            "last_page",
            F.array_size(missing_pages).alias("n_missing"),
            F.array_min(missing_pages).alias("first_missing"),
            (F.nvl("most_announced", F.lit(0)) > rules.MAX_PAGES).alias("capped"),
        )
    )


def get_pending_requests(candidates: DataFrame, film_details: DataFrame) -> DataFrame:
    """Return candidates that have no terminal response, with their attempt count and retry state."""
    attempts = film_details.groupBy("id").agg(
        F.count("*").alias("attempts"),
        F.max(F.struct(*RESPONSE_ORDER, "http_status")).alias("last"),
    )
    request_state = (
        F.when(F.col("attempts") == 0, "never_requested")
        .when(F.col("attempts") < rules.MAX_ATTEMPTS, "retry")
        .otherwise("exhausted")
    )
    # Reduce both sides to one row per film before joining. Catalyst would push an anti join below the aggregation.
    terminal_counts = (
        get_terminal_responses(film_details, [])
        .groupBy("id")
        .agg(F.count("*").alias("answers"))
    )
    return (
        candidates.select("id")
        .distinct()
        .join(terminal_counts, "id", "left")
        .filter(F.col("answers").isNull())
        .join(attempts, "id", "left")
        .fillna(0, ["attempts"])
        .select(
            "id",
            "attempts",
            F.col("last.http_status").alias("last_status"),
            F.col("last.fetched_at").alias("last_fetched_at"),
            request_state.alias("request_state"),
        )
    )
