"""Failure analysis: classify failed runs by known error phrases and cluster the unclassified errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    format_string,
    isnotnull,
    lit,
    md5,
    min_by,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tableferry.functions.expressions import first_matching_label, struct_of
from tableferry.functions.runs import first_failure
from tableferry.operators.frames import prepare_for_skew_join, with_computed
from tableferry.storage import ScratchSpace

# Failure causes and the case-insensitive phrases that identify them. The first matching cause takes precedence.
CAUSE_PHRASES = {
    "dns": ("could not translate host name", "nodename nor servname"),
    "refused": ("connection refused", "connection reset"),
    "timeout": ("timeout", "timed out"),
    "authentication": ("password authentication failed",),
    "not_found": ("no such table", "relation does not exist"),
}
OTHER_CAUSE = "other"

WILDCARD = "<*>"
# Lines that don't describe the error itself: stack frames and routine log output.
_LOG_NOISE_PATTERN = r"\A(?:\s|\z|(?:DEBUG|INFO|WARNING|WARN|Traceback)\b)"
# Tokens that are clearly variable: quoted text, and words with a digit or an inner dot or underscore.
_VARIABLE_TOKEN_PATTERN = (
    r""""[^"]*+"|(?<!\w)'[^']*+'|(?U)(?<![\w.-])(?=[\w.-]*?(?:\d|\w[._]\w))[\w.-]*\w"""
)
_WORD_PATTERN = r"(?U)\w(?:[\w.-]*\w)?"


def classify_cause(stderr: Column) -> Column:
    """Classify the failure cause by matching known phrases against a stage's full stderr."""
    conditions = {
        cause: stderr.rlike("(?i)" + "|".join(phrases))
        for cause, phrases in CAUSE_PHRASES.items()
    }
    return first_matching_label(conditions, OTHER_CAUSE)


def failed_runs(runs: DataFrame) -> DataFrame:
    """Return the failed runs with the failing ``stage`` and its ``exit_code`` and ``stderr``."""
    return (
        with_computed(runs, failure=first_failure())
        .filter(isnotnull("failure"))
        .select("job_id", "sync_id", "ended_at", "failure.*")
    )


def failure_causes(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate failed runs by connection, stage and cause. Target failures are attributed to the destination."""
    causes = failed_runs(runs).withColumn("cause", classify_cause(col("stderr")))
    connection_id = when(col("stage") == "target", col("dest_connection_id")).otherwise(
        col("source_connection_id")
    )
    return (
        causes.join(
            requests.select("job_id", "source_connection_id", "dest_connection_id"),
            "job_id",
        )
        .groupBy(connection_id.alias("connection_id"), "stage", "cause")
        .agg(
            count("*").alias("failed_runs"),
            count_distinct("sync_id").alias("sync_count"),
            F.max("ended_at").alias("last_failed_at"),
        )
    )


def cluster_errors(
    runs: DataFrame, scratch: ScratchSpace, min_variants: int = 3
) -> DataFrame:
    """Cluster unclassified failures by stage and error message template.

    The message is stderr with log noise removed. Clearly variable tokens are masked first. Any other
    token becomes a wildcard if at least ``min_variants`` messages differ only in that token.
    """
    unclassified = failed_runs(runs).filter(
        classify_cause(col("stderr")) == OTHER_CAUSE
    )
    failures = scratch.materialize(_with_message_signature(unclassified))
    templates = _extract_templates(
        failures.select("wording", "words").distinct(), min_variants
    )
    clusters = (
        failures.join(prepare_for_skew_join(templates), "wording")
        .groupBy("stage", "template")
        .agg(
            count("*").alias("failed_runs"),
            count_distinct("sync_id").alias("sync_count"),
            F.min("ended_at").alias("first_failed_at"),
            F.max("ended_at").alias("last_failed_at"),
            F.min("job_id").alias("example_job_id"),
            min_by("message", "job_id").alias("example_message"),
        )
    )
    return clusters.select(xxhash64("stage", "template").alias("problem_id"), "*")


def _with_message_signature(failures: DataFrame) -> DataFrame:
    """Replace ``stderr`` with the cleaned ``message``, its masked tokens (``words``) and their hash (``wording``)."""
    lines = F.filter(
        split("stderr", r"\r?\n"), lambda line: ~line.rlike(_LOG_NOISE_PATTERN)
    )
    masked_tokens = split(
        regexp_replace("message", _VARIABLE_TOKEN_PATTERN, WILDCARD), r"\s+"
    )
    placeholder = array(format_string("(no message, exit code %d)", "exit_code"))
    return (
        failures.withColumn("message", array_join(array_distinct(lines), " "))
        .withColumn(
            "words", when(col("message") == "", placeholder).otherwise(masked_tokens)
        )
        .withColumn("wording", md5(concat_ws(" ", "words")))
        .drop("stderr")
    )


def _extract_templates(signatures: DataFrame, min_variants: int) -> DataFrame:
    """Derive a template per message signature. Grouping on leave-one-out token hashes avoids pairwise comparison."""
    token_hashes = transform("words", lambda token, position: xxhash64(position, token))
    message_hash = aggregate(
        token_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    tokens = (
        with_computed(signatures, hash_of_all=message_hash)
        .select("wording", "hash_of_all", posexplode("words").alias("position", "word"))
        .withColumn(
            "hash_of_others",
            col("hash_of_all").bitwiseXOR(xxhash64("position", "word")),
        )
    )
    slot_key = ["hash_of_others", "position"]
    is_variable = (count("*") >= min_variants) | bool_or(col("word").contains(WILDCARD))
    # The first token identifies the error type, so it is always preserved.
    slots = tokens.groupBy(*slot_key).agg(
        (is_variable & (col("position") > 0)).alias("varies")
    )

    template_token = when(
        col("varies"), regexp_replace("word", _WORD_PATTERN, WILDCARD)
    ).otherwise(col("word"))
    sorted_tokens = sort_array(
        collect_list(struct_of(position="position", word=template_token))
    )
    return (
        tokens.join(prepare_for_skew_join(slots), slot_key)
        .groupBy("wording")
        .agg(array_join(sorted_tokens["word"], " ").alias("template"))
    )
