"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the ``documents`` schema. Intermediate results are materialized to shared storage, so losing an executor
recomputes at most part of one stage. To run it as a job: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineledger.llm import (
    exact_dedup,
    near_dedup,
    packing,
    queries,
    substring_dedup,
    toxicity,
)
from cineledger.session import session_builder
from cineledger.workspace import materialize_for_join, materialize, scratch_space, tidy

NEAR_DUPLICATE_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    nested_docs = docs.select("text", F.struct("*").alias("document"))
    scored = toxicity.with_toxicity(
        nested_docs, queries.train_toxicity_model(spark, sf_dir)
    )
    return scored.filter(F.col("predicted") == 0).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalised text, keeping the smallest id in each group."""
    return _filter_by_keep_flag(docs, exact_dedup.exact_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (shingle Jaccard similarity >= 80%), keeping the smallest id per connected component."""
    return _filter_by_keep_flag(
        docs, near_dedup.near_copies(docs, NEAR_DUPLICATE_PERCENT)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, keeping all rows and updating ``n_chars`` for modified texts."""
    metadata = F.struct(*docs.drop("text").columns).alias("document")
    deduplicated = substring_dedup.remove_duplicate_spans(
        docs.select("doc_id", "text", metadata)
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return (
        deduplicated.select(document.alias("document"))
        .select("document.*")
        .select(docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 4,096-token sequence."""
    return packing.pack(queries.chunk_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Null text is treated as empty, rows with the same id and text are deduplicated, and empty input gives empty output.
    Extra columns pass through the first four stages unchanged, regardless of their names.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write one row per training sequence as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    spark = session_builder().getOrCreate()
    with scratch_space(spark):
        packing.assemble_sequences(run(spark, args.data)).write.parquet(args.output)


def _filter_by_keep_flag(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents whose id is flagged as ``kept``. Null ids never match the join, so those rows are retained.

    Only dropped or duplicated ids are joined, and only rows with a duplicated id go through deduplication.
    """
    flags_by_id = keep_flags.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = materialize_for_join(
        flags_by_id.filter(~F.col("kept") | (F.col("rows") > 1)), "exceptions"
    )
    result = docs.join(affected_ids, "doc_id", "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if not duplicate_ids.isEmpty():
        result = result.unionByName(
            docs.join(duplicate_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return result.select(docs.columns)


if __name__ == "__main__":
    main()
