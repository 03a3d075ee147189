"""Built-in corpus jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2, size

from tableferry.llm.chat import audit_windows, format_chats
from tableferry.llm.embedding_dedup import dedup_embeddings
from tableferry.llm.exact_dedup import find_exact_duplicates
from tableferry.llm.jaccard_join import find_jaccard_components
from tableferry.llm.line_dedup import dedup_lines
from tableferry.llm.mixing import MixTarget, mix_sources, word_count
from tableferry.llm.passage_dedup import remove_repeated_passages
from tableferry.llm.tables import persist_result, text_or_empty
from tableferry.llm.tokenizer import Tokenizer
from tableferry.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity
from tableferry.llm.warc import index_archives, write_archives
from tableferry.storage import unique_folder_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def equivalent_sql(job_name: str) -> str:
    """Return the DuckDB SQL that produces the same rows as the job from its input tables."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(
        spark, f"{data_dir}/documents.parquet"
    ).withColumnRenamed("digest", "text_sha256")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return tokenize_documents(read(spark, data_dir, "documents"))


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trips`` for each row, using the default model."""
    encoded = Tokenizer(docs.sparkSession).encode_and_verify(text_or_empty())
    encoded_docs = docs.select("doc_id", encoded.alias("encoded"))
    return encoded_docs.select(
        "doc_id",
        size("encoded.token_ids").cast("bigint").alias("n_tokens"),
        "encoded.*",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = read(spark, data_dir, "documents")
    score = train_toxicity_model(docs, data_dir).score(text_or_empty())
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a model on two thirds of the labels, holding out the rest for evaluation."""
    return fit_toxicity(
        docs, read(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, using revisit records for duplicate payloads, and read the records back."""
    archive_dir = unique_folder_path(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), archive_dir)
    return index_archives(spark, archive_dir).records.drop(
        "archive", "offset", "length"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line within an edit distance of two."""
    return dedup_lines(read(spark, data_dir, "documents"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes and summarize the result for each document."""
    cleaned = remove_repeated_passages(read(spark, data_dir, "documents"))
    n_spans = size("removed").cast("bigint")
    digest = sha2("kept", 256)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at a cosine similarity threshold of 0.95, and its retained representative."""
    return dedup_embeddings(read(spark, data_dir, "embeddings"))


def audit_chat_windows(turns: DataFrame) -> DataFrame:
    """Format conversations as training windows and read each window back for auditing."""
    return audit_windows(
        persist_result(
            format_chats(turns, Tokenizer(turns.sparkSession)), "chat-windows"
        )
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return find_jaccard_components(read(spark, data_dir, "documents")).drop("n_rows")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a near-uniform mixture of the sources with the same total word count as the corpus."""
    doc_sizes = read(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("n_tokens")
    )
    mixture = mix_sources(
        persist_result(doc_sizes, "document-sizes"),
        col("n_tokens"),
        MixTarget(entropy=0.99),
    )
    return mixture.draws.select(
        "doc.*", "epoch", "block", "progress", lit(mixture.exponent).alias("exponent")
    )
