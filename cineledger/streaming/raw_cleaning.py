"""Clean raw records as they arrive, in any order, with the same result as the batch job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.functions.validity import is_complete
from cineledger.operators import cleaning
from cineledger.schemas import INPUT_ORDER, TYPED_FILMS
from cineledger.sources.table_set import Table, Transaction
from cineledger.streaming.job import StreamJob
from cineledger.workspace import materialize


class RawCleaning(StreamJob):
    """Deduplicate in Spark's state store, keeping each film's first complete record by file and row position.

    A first record that fails range validation is flagged but stays in the table, so later duplicates remain excluded.
    """

    name = "raw_cleaning"
    sources = ("raw_films",)
    tables = (
        Table(
            "first_copies", {**TYPED_FILMS, "failed_stage": "string"}, key=("tmdb_id",)
        ),
    )
    output_mode = "update"

    def prepare(self, raw_films: DataFrame) -> DataFrame:
        first_record = F.min_by(F.struct(*TYPED_FILMS), F.struct(*INPUT_ORDER))
        deduplicated_df = (
            cleaning.normalize(raw_films)
            .filter(is_complete())
            .groupBy("tmdb_id")
            .agg(first_record.alias("first"))
        )
        return deduplicated_df.select("first.*").withColumn(
            "failed_stage", cleaning.failed_stage()
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        txn.add("first_copies", materialize(batch_df, "first-copies"))

    def result(self) -> DataFrame:
        return cleaning.apply_range_stages(self.output.read("first_copies"))
