"""Incrementally match film listings with their detail responses as both streams arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.functions.instants import MICROS_PER_HOUR, micros_between
from cineledger.operators import extraction
from cineledger.operators.ordering import running_minimum
from cineledger.operators.responses import RESPONSE_ORDER
from cineledger.operators.rows import union_by_name
from cineledger.operators.skew import salted_join
from cineledger.sources.table_set import Table, Transaction
from cineledger.streaming.job import StreamJob
from cineledger.workspace import materialize

_JOIN_SIDES = ("listings", "answers")
_HOURLY_BUCKETING = {
    "bucketed_by": f"unix_micros(fetched_at) DIV {MICROS_PER_HOUR}",
    "clustered_by": ("fetched_at",),
}
_LISTING_FIELDS = {
    "page_response_id": "bigint",
    "result_pos": "int",
    "id": "bigint",
    "fetched_at": "timestamp",
}
_RESPONSE_FIELDS = {
    "id": "bigint",
    "fetched_at": "timestamp",
    "response_id": "bigint",
    "http_status": "int",
    "budget": "bigint",
    "revenue": "bigint",
}
_MATCH_FIELDS = {
    "page_response_id": "bigint",
    "result_pos": "int",
    "id": "bigint",
    "detail_response_id": "bigint",
    "outcome": "string",
    "budget": "bigint",
    "revenue": "bigint",
}


class CandidateMatching(StreamJob):
    """Match each listed film with the earliest terminal response fetched within an hour after its page.

    A stream-stream outer join would pair every listing of a popular film with every response in its time range,
    and delay unmatched films until the watermark passed. This job emits each film immediately, as ``unanswered``
    if necessary, and updates it when a better match arrives, regardless of which side arrives first.
    """

    name = "candidate_matching"
    sources = ("discover_pages", "film_details")
    tables = (
        Table("listings", _LISTING_FIELDS, **_HOURLY_BUCKETING),
        Table("answers", _RESPONSE_FIELDS, **_HOURLY_BUCKETING),
        Table("matches", _MATCH_FIELDS, key=("page_response_id", "result_pos")),
    )

    def prepare(self, discover_pages: DataFrame, film_details: DataFrame) -> DataFrame:
        listings_df = (
            extraction.parse_pages(discover_pages, ["id"])
            .select("response_id", F.posexplode("results.id"), "fetched_at")
            .toDF(*_LISTING_FIELDS)
            .dropna()
        )
        responses_df = extraction.get_terminal_responses(
            film_details, extraction.FINANCIAL_COLUMNS
        )
        return union_by_name(
            [
                listings_df.withColumn("table", F.lit("listings")),
                responses_df.withColumn("table", F.lit("answers")),
            ]
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        incoming_df = materialize(batch_df, "landed")
        min_micros, max_micros = incoming_df.agg(
            F.unix_micros(F.min("fetched_at")), F.unix_micros(F.max("fetched_at"))
        ).first()
        if min_micros is None:
            return
        txn.add_all(
            {side: incoming_df.filter(F.col("table") == side) for side in _JOIN_SIDES}
        )
        affected_ids_df = incoming_df.select("id").distinct()

        def read_affected_rows(
            side: str, end_micros: int, salt_column: str
        ) -> DataFrame:
            time_range = (
                F.timestamp_micros(F.lit(micros))
                for micros in (min_micros - MICROS_PER_HOUR, end_micros)
            )
            df = txn.read(side).filter(F.col("fetched_at").between(*time_range))
            return salted_join(df, affected_ids_df, ["id"], spread_by=[salt_column])

        # Read the listings that this batch can affect, and every response that could match them.
        listings_df = materialize(
            read_affected_rows("listings", max_micros, "page_response_id"), "listings"
        )
        responses_df = read_affected_rows(
            "answers", max_micros + MICROS_PER_HOUR, "response_id"
        )
        txn.add(
            "matches",
            materialize(match_responses(listings_df, responses_df), "matches"),
        )

    def result(self) -> DataFrame:
        return self.output.read("matches")


def match_responses(listings_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """As-of join each listing to the earliest response for its ``id`` fetched 0 to 60 minutes later.

    To avoid a many-to-many join, both sides are unioned into one timeline per film, aggregated by timestamp,
    and scanned backwards in slices.
    """
    fetched_at = F.col("fetched_at")
    response = F.struct(
        *RESPONSE_ORDER, "http_status", *extraction.FINANCIAL_COLUMNS
    ).alias("answer")
    timeline_df = (
        union_by_name(
            [
                listings_df.select("id", fetched_at, F.lit(True).alias("listed")),
                responses_df.select("id", fetched_at, response),
            ]
        )
        .groupBy("id", fetched_at)
        .agg(F.max("listed").alias("listed"), F.min("answer").alias("answer"))
        .withColumn("backwards", -F.unix_micros(fetched_at))
    )
    next_responses_df = (
        running_minimum(timeline_df, ["id"], ["backwards"], "answer")
        .filter(
            F.col("listed")
            & (micros_between(fetched_at, "least.fetched_at") <= MICROS_PER_HOUR)
        )
        .select(
            "id",
            fetched_at,
            "least.response_id",
            "least.http_status",
            "least.budget",
            "least.revenue",
        )
    )
    outcome = extraction.detail_outcome("unanswered")
    matched_df = salted_join(
        listings_df,
        next_responses_df,
        ["id", "fetched_at"],
        spread_by=["page_response_id"],
        how="left",
    )
    return matched_df.select(
        "page_response_id",
        "result_pos",
        "id",
        F.col("response_id").alias("detail_response_id"),
        outcome.alias("outcome"),
        *(
            F.when(outcome == "kept", F.col(name)).alias(name)
            for name in extraction.FINANCIAL_COLUMNS
        ),
    )
