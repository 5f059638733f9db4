"""Monitor film API response health and the coverage of listed films in the cache and the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.functions.instants import epoch_hours
from cineledger.operators.responses import NOT_FOUND, OK, classify_payload_shape
from cineledger.operators.rows import union_by_name

HTTP_TOO_MANY_REQUESTS = 429


def response_health(
    genre_payloads: DataFrame, discover_pages: DataFrame, film_details: DataFrame
) -> DataFrame:
    """Count responses by outcome per endpoint and hour, to show when requests need rate limiting or retries."""
    endpoints = (
        ("genres", genre_payloads, "genres"),
        ("discover", discover_pages, "results"),
        ("details", film_details, None),
    )
    status = F.col("http_status")
    is_well_formed = F.col("verdict") == "ok"
    return (
        union_by_name(
            classify_payload_shape(responses, key).withColumn("endpoint", F.lit(name))
            for name, responses, key in endpoints
        )
        .groupBy(
            "endpoint",
            F.timestamp_seconds(epoch_hours("fetched_at") * 3_600).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if((status == OK) & is_well_formed).alias("n_ok"),
            F.count_if((status == OK) & ~is_well_formed).alias("n_bad_body"),
            F.count_if(status == NOT_FOUND).alias("n_not_found"),
            F.count_if(status == HTTP_TOO_MANY_REQUESTS).alias("n_throttled"),
            F.count_if(status.isNull()).alias("n_timed_out"),
            F.count_if(~status.isin(OK, NOT_FOUND, HTTP_TOO_MANY_REQUESTS)).alias(
                "n_failed"
            ),
        )
    )


def listing_coverage(
    listed: DataFrame, raw: DataFrame, clean: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count the distinct listed films per request year that are cached, pass cleaning, and are stored."""
    ids_by_stage = {
        "n_cached": raw.select("id"),
        "n_clean": clean.select("tmdb_id"),
        "n_stored": stored.select("tmdb_id"),
    }
    flagged_ids = union_by_name(
        ids.toDF("id").withColumn(name, F.lit(True))
        for name, ids in ids_by_stage.items()
    )
    stage_flags = flagged_ids.groupBy("id").agg(
        *(F.max(name).alias(name) for name in ids_by_stage)
    )
    return (
        listed.select("request_year", "id")
        .distinct()
        .join(stage_flags, "id", "left")
        .groupBy("request_year")
        .agg(
            F.count("*").alias("n_listed"),
            *(F.count(name).alias(name) for name in ids_by_stage),
            F.count_if(F.col("n_clean") & F.col("n_stored").isNull()).alias(
                "n_awaiting_load"
            ),
        )
    )
