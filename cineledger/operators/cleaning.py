"""Clean raw cache records into one valid row per film, and report what each stage drops.

Stage order matters: incomplete records are dropped first, then films are deduplicated, and only then
are ranges checked. A film whose first complete record is out of range is therefore dropped, even if a
later duplicate is valid.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineledger import rules
from cineledger.functions import validity
from cineledger.functions.parsing import (
    null_if_empty,
    parse_date,
    parse_double,
    parse_long,
)
from cineledger.operators.rows import first_per_key, combine_aggregates
from cineledger.operators.skew import salted_join
from cineledger.schemas import (
    INPUT_ORDER,
    FLOAT_MEASURES,
    TYPED_FILMS,
    INTEGER_MEASURES,
)


@dataclass(frozen=True)
class CleaningStage:
    """A cleaning stage. ``keeps`` is the filter predicate, set only for stages that validate a film's own values."""

    name: str
    reason: str
    keeps: Callable[[], Column] | None = None


class StageReportRow(NamedTuple):
    """A row of the stage report. Counts are either integers or the Column expressions that compute them."""

    stage_no: int
    stage: str
    rows_in: int | Column
    rows_out: int | Column
    dropped: int | Column
    repaired: int | Column
    reason: str


NULL_REQUIRED_STAGE = CleaningStage(
    "null_required", f"lacks one of {', '.join(rules.REQUIRED_COLUMNS)}"
)
DEDUP_STAGE = CleaningStage("dup_tmdb_id", "an earlier complete record has the same id")
RUNTIME_REPAIR_STAGE = CleaningStage(
    "normalize_runtime",
    "a runtime not from {} to {} minutes becomes unknown".format(*rules.RUNTIME_RANGE),
)
STAGES = (
    NULL_REQUIRED_STAGE,
    DEDUP_STAGE,
    CleaningStage("range_budget", "the budget is not above 0", validity.has_budget),
    CleaningStage("range_revenue", "the revenue is not above 0", validity.has_revenue),
    CleaningStage(
        "range_vote_count", f"fewer than {rules.MIN_VOTES} votes", validity.has_votes
    ),
    CleaningStage(
        "range_vote_average",
        "the rating is not from {} to {}".format(*rules.RATING_RANGE),
        validity.rating_allowed,
    ),
    RUNTIME_REPAIR_STAGE,
    CleaningStage(
        "range_release_year",
        f"not released from {rules.FIRST_YEAR} to {rules.LAST_YEAR}",
        validity.year_allowed,
    ),
)


def language_code() -> Column:
    """Extract the two-letter code from ``original_language``, e.g. ``pt`` from ``pt-BR``."""
    return null_if_empty(F.substring("original_language", 1, 2))


def record_genre_ids() -> Column:
    """Return a raw record's genre ids from its detail response, falling back to its listing.

    The array may be null and may contain nulls and duplicates.
    """
    return F.when(_has_detail_genres(), F.col("genres.id")).otherwise(
        F.col("genre_ids")
    )


def normalize(raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Parse raw records into typed columns, nulling malformed values. ``extra_columns`` use the raw values."""
    typed_df = raw_df.select(
        *INPUT_ORDER,
        F.col("id").alias("tmdb_id"),
        "imdb_id",
        F.coalesce(null_if_empty(F.col("title")), "original_title").alias("title"),
        parse_date(F.col("release_date")).alias("release_date"),
        *(parse_long(F.col(name)).alias(name) for name in INTEGER_MEASURES),
        *(parse_double(F.col(name)).alias(name) for name in FLOAT_MEASURES),
        language_code().alias("original_language"),
        *extra_columns,
    ).withColumn("release_year", F.year("release_date"))
    return typed_df.select(
        *TYPED_FILMS, *(name for name in typed_df.columns if name not in TYPED_FILMS)
    )


def failed_stage() -> Column:
    """Return the name of the first range stage that a complete record fails, or null if it passes them all."""
    return F.coalesce(
        *(F.when(~stage.keeps(), stage.name) for stage in STAGES if stage.keeps)
    )


def get_first_complete_records(typed_df: DataFrame) -> DataFrame:
    """Deduplicate to the first complete record per film and add its ``failed_stage``."""
    # Rank incomplete records last instead of filtering first: predicate pushdown would parse everything twice.
    flagged_df = typed_df.filter(F.col("tmdb_id").isNotNull()).withColumn(
        "complete", validity.is_complete()
    )
    deduplicated_df = first_per_key(
        flagged_df, ["tmdb_id"], [F.desc("complete"), *INPUT_ORDER]
    )
    return (
        deduplicated_df.filter("complete")
        .drop("complete")
        .withColumn("failed_stage", failed_stage())
    )


def apply_range_stages(deduplicated_df: DataFrame) -> DataFrame:
    """Keep the deduplicated records that pass every range stage, and set invalid runtimes to null."""
    valid_df = deduplicated_df.filter(F.col("failed_stage").isNull()).drop(
        "failed_stage"
    )
    return valid_df.withColumn("runtime", validity.null_if_invalid_runtime())


def clean(raw_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Apply all eight cleaning stages and return one row per valid film."""
    return apply_range_stages(
        get_first_complete_records(normalize(raw_df, *extra_columns))
    )


def explode_genre_ids(records: DataFrame) -> DataFrame:
    """Return one row per non-null genre id in each record. Accepts raw records, or typed ones with both genre lists."""
    renamed_df = records.withColumnRenamed("id", "tmdb_id")
    exploded_df = renamed_df.select(
        *INPUT_ORDER, "tmdb_id", F.explode(record_genre_ids()).alias("genre_id")
    )
    return exploded_df.filter(F.col("genre_id").isNotNull())


def get_genre_provenance(raw_df: DataFrame) -> DataFrame:
    """Return each raw record's distinct genre ids, with their source and whether they appear in its listing."""
    return (
        raw_df.withColumn("genre_id", F.explode(F.array_distinct(record_genre_ids())))
        .filter(F.col("genre_id").isNotNull())
        .select(
            *INPUT_ORDER,
            F.col("id").alias("tmdb_id"),
            "genre_id",
            F.when(_has_detail_genres(), "detail")
            .otherwise("listing")
            .alias("genre_source"),
            F.array_contains("genre_ids", F.col("genre_id"))
            .eqNullSafe(True)
            .alias("in_listing"),
        )
    )


def get_raw_genre_links(raw_df: DataFrame) -> DataFrame:
    """Return the distinct ``(tmdb_id, genre_id)`` pairs of all raw records, merging genres across duplicates."""
    return explode_genre_ids(raw_df).select("tmdb_id", "genre_id").distinct()


def get_clean_genre_links(raw_df: DataFrame, films: DataFrame) -> DataFrame:
    """Return the raw genre links that belong to one of the clean ``films``."""
    # Use an inner join so that the distinct runs first and shrinks heavily duplicated films. Catalyst would
    # push a semi join below the distinct.
    return get_raw_genre_links(raw_df).join(films.select("tmdb_id"), "tmdb_id")


def flag_retained_links(raw_df: DataFrame, films: DataFrame) -> DataFrame:
    """Return every raw genre link with a ``film_survives`` flag, which is false if its film was dropped."""
    links = get_raw_genre_links(raw_df)
    retained_films = films.select("tmdb_id", F.lit(True).alias("film_survives"))
    return links.join(retained_films, "tmdb_id", "left").fillna(
        False, ["film_survives"]
    )


def build_stage_report(typed_df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Report input, output, dropped and repaired row counts per stage, using one aggregation over each input."""
    counts = combine_aggregates(
        typed_df.agg(*record_count_aggs()),
        deduplicated_df.agg(*deduplicated_count_aggs()),
    )
    row_fields = (
        [F.lit(value).alias(name) for name, value in row._asdict().items()]
        for row in iter_stage_report_rows(counts)
    )
    return counts.select(F.inline(F.array(*map(F.struct, row_fields))))


def record_count_aggs() -> list[Column]:
    """Return the aggregates over the typed records that ``iter_stage_report_rows`` needs."""
    return [
        F.count("*").alias("records"),
        F.count_if(validity.is_complete()).alias("complete"),
    ]


def deduplicated_count_aggs() -> list[Column]:
    """Return the aggregates over the deduplicated records that ``iter_stage_report_rows`` needs."""
    failed_stage_col = F.col("failed_stage")
    reaches_repair_stage = failed_stage_col.isNull() | failed_stage_col.isin(
        [stage.name for stage in STAGES[STAGES.index(RUNTIME_REPAIR_STAGE) :]]
    )
    return [
        F.count("*").alias("films"),
        F.count_if(reaches_repair_stage & ~validity.is_valid_runtime()).alias(
            "repairs"
        ),
        *(
            F.count_if(failed_stage_col == stage.name).alias(stage.name)
            for stage in STAGES
            if stage.keeps
        ),
    ]


def iter_stage_report_rows(
    counts: Mapping[str, int] | DataFrame,
) -> Iterator[StageReportRow]:
    """Yield one report row per stage, with integers if ``counts`` is a mapping or Columns if it is a DataFrame."""
    dropped_by_stage = {
        NULL_REQUIRED_STAGE: counts["records"] - counts["complete"],
        DEDUP_STAGE: counts["complete"] - counts["films"],
    }
    rows_in = counts["records"]
    for stage_no, stage in enumerate(STAGES, start=1):
        dropped = counts[stage.name] if stage.keeps else dropped_by_stage.get(stage, 0)
        repaired = counts["repairs"] if stage is RUNTIME_REPAIR_STAGE else 0
        yield StageReportRow(
            stage_no,
            stage.name,
            rows_in,
            rows_in - dropped,
            dropped,
            repaired,
            stage.reason,
        )
        rows_in = rows_in - dropped


def get_rejected_records(raw_df: DataFrame) -> DataFrame:
    """Return each rejected raw record unchanged, with the ``stage`` that dropped it and whether its film is kept."""
    typed_df = normalize(raw_df, F.struct(*raw_df.columns).alias("record"))
    validation_results = get_first_complete_records(typed_df).select(
        "tmdb_id", F.struct(*INPUT_ORDER).alias("kept"), "failed_stage"
    )
    records = typed_df.select(
        "tmdb_id", *INPUT_ORDER, "record", validity.is_complete().alias("complete")
    )
    rejection_stage = (
        F.when(~F.col("complete"), NULL_REQUIRED_STAGE.name)
        .when(F.struct(*INPUT_ORDER) != F.col("kept"), DEDUP_STAGE.name)
        .otherwise(F.col("failed_stage"))
    )
    is_film_retained = F.col("kept").isNotNull() & F.col("failed_stage").isNull()
    return (
        salted_join(
            records,
            validation_results,
            ["tmdb_id"],
            spread_by=list(INPUT_ORDER),
            how="left",
        )
        .select(
            "record.*",
            rejection_stage.alias("stage"),
            is_film_retained.alias("film_survives"),
        )
        .filter(F.col("stage").isNotNull())
    )


def _has_detail_genres() -> Column:
    return F.get("genres", 0).isNotNull()
