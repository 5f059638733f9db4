"""Queries that run each corpus operator on full tables with production settings, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cineledger.llm import (
    embedding_dedup,
    exact_dedup,
    lm_scoring,
    near_dedup,
    packing,
    sentence_pieces,
    substring_dedup,
    toxicity,
    url_filter,
)
from cineledger.llm.piece_model import load_piece_model
from cineledger.llm.token_counts import (
    load_vocabulary,
    resolve_tokenizer_path,
    with_token_counts,
)
from cineledger.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
CONTEXT_TOKENS = 2048
TOXICITY_FOLDS, LANGUAGE_MODEL_FOLDS = 5, 10
MIN_COSINE_SIMILARITY = 0.93
MIN_JACCARD_PERCENT = 85
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the 2,048-token context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    byte_counts_df = docs.select(
        "doc_id",
        "text",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )
    token_counts_df = with_token_counts(
        byte_counts_df, load_vocabulary(resolve_tokenizer_path(WORD_TOKENIZER))
    )
    return token_counts_df.drop("text").withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for a fifth of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = toxicity.with_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored_df.select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and connected component, linking same-label vectors at a 0.93 cosine threshold."""
    return embedding_dedup.similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE_SIMILARITY
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    return packing.pack(
        chunk_documents(read_corpus_table(spark, data_dir, "documents")).drop("ids")
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_TOKENIZER))
    encoded_df = read_corpus_table(spark, data_dir, "documents").withColumn(
        "ids", sentence_pieces.encode("text", model)
    )
    round_trip = sentence_pieces.decode("ids", model) == F.coalesce("text", F.lit(""))
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        round_trip.alias("round_trip"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at an 85% Jaccard similarity threshold on five-word shingles."""
    return near_dedup.near_copies(
        read_corpus_table(spark, data_dir, "documents"), MIN_JACCARD_PERCENT
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in an earlier document, and return word counts and a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped_df = substring_dedup.remove_duplicate_spans(docs, keep_layout=False)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allowlist/blocklist verdict and matching rule. Pages that match no rule are allowed."""
    verdicts_df = url_filter.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a language model trained on the corpus with a tenth held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return lm_scoring.score_documents(docs, is_held_out(LANGUAGE_MODEL_FOLDS))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.exact_copies(read_corpus_table(spark, data_dir, "documents"))


def is_held_out(num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string is divisible by ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return toxicity.train(read_corpus_table(spark, data_dir, "documents"), labels)


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into chunks for packing, each with an ``ids_crc32`` checksum."""
    chunks_df = packing.tokenize_and_chunk(
        docs,
        load_vocabulary(resolve_tokenizer_path(WORD_TOKENIZER)),
        END_OF_DOCUMENT_ID,
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))
