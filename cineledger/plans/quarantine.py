"""Quarantine rejected records, complete and unparsed, for later inspection."""

from pyspark.sql import DataFrame

from cineledger.operators.cleaning import get_rejected_records


def quarantine_records(records: DataFrame, quarantine_dir: str, name: str) -> DataFrame:
    """Overwrite the quarantine table ``name`` and read it back."""
    path = f"{quarantine_dir}/{name}"
    records.write.parquet(path, mode="overwrite")
    return records.sparkSession.read.schema(records.schema).parquet(path)


def quarantine_rejects(raw: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine every raw record dropped during cleaning, tagged with the stage that dropped it."""
    return quarantine_records(
        get_rejected_records(raw), quarantine_dir, "rejected_records"
    )
