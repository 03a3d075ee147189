"""Build a tokenized training corpus: toxicity filtering, exact and near deduplication, then source mixing.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last returns rows from its input with the schema unchanged. Null text is
treated as empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.llm.exact_dedup import drop_exact_duplicates
from tableferry.llm.jaccard_join import drop_near_duplicates
from tableferry.llm.jobs import read, tokenize_documents, train_toxicity_model
from tableferry.llm.mixing import MixTarget, mix_sources, word_count
from tableferry.llm.tables import persist_result, text_or_empty, workspace
from tableferry.llm.toxicity import drop_toxic

# Sample 90% of the words, balancing sources as evenly as possible without repeating any document.
MIXTURE = MixTarget(budget=0.9, max_epochs=1.0)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents. Only the text is scored."""
    return drop_toxic(
        docs, train_toxicity_model(read(spark, sf_dir, "documents"), sf_dir)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep one row per group: the longest, or the first on a tie."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the first document in each near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources. Null counts as its own source, and rows with the same id are sampled together."""
    return mix_sources(docs, word_count(text_or_empty()), MIXTURE).draws.select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per input row, validated by round-trip decoding."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output to the shared directory."""
    docs = read(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus") as scratch:
        for _, stage in filter_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir), "corpus")
