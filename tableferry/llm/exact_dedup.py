"""Exact deduplication as a checkpointed streaming query.

Two texts are duplicates if they are identical after removing ASCII whitespace. The RocksDB state store
keeps one entry per digest, with no expiry: the id, file path and row index of the first document seen
with it. A later document with the same digest is a candidate duplicate. Both texts are then read back
and compared in full, so hash collisions never merge different texts, even with a weak digest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnull,
    length,
    lit,
    max_by,
    replace,
    sha2,
    struct,
)

from tableferry.llm.arrays import WHITESPACE
from tableferry.llm.tables import (
    filter_by_ids,
    persist_result,
    text_or_empty,
    exclude_ids,
    workspace,
)
from tableferry.operators.frames import prepare_for_skew_join
from tableferry.session import session_settings
from tableferry.storage import (
    ALL_FILES_OPTIONS,
    Location,
    ScratchSpace,
    escape_glob,
    stream_path,
)

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_DECISION_SCHEMA = "doc_id bigint, digest string, n_chars int, variant string"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Keep state stores open only for running tasks, so memory doesn't grow with the number of partitions.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class ExactDeduplicator:
    """Incrementally finds duplicates in a Parquet table, persisting its state in ``folder``.

    Files may be added to ``source`` between runs, but not modified or deleted: they are reread to verify matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = spark
        self._source = source
        self._folder = Location(spark, folder)
        self._digest = digest

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process files added since the last run, with exactly-once results even if a run is interrupted."""
        reader = self._spark.readStream.schema(_DOCUMENT_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        docs = reader.options(**ALL_FILES_OPTIONS).parquet(stream_path(self._source))
        entry = struct(
            current_timestamp().alias("seen_at"), "doc_id", _row_locator(), _n_chars()
        )
        # Both branches below reuse this small shuffle, so each text is hashed only once.
        incoming = docs.select(
            self._digest(_normalised_content()).alias("digest"), entry.alias("entry")
        ).repartition("entry")
        # Partial aggregation runs before the shuffle, so a large group of duplicates doesn't become a hot key.
        first_seen = incoming.groupBy("digest").agg(F.min("entry").alias("holder"))
        writer = incoming.unionByName(
            first_seen, allowMissingColumns=True
        ).writeStream.outputMode("update")
        writer = writer.option(
            "checkpointLocation", (self._folder / "state").path
        ).trigger(availableNow=True)
        with session_settings(self._spark, _STATE_SETTINGS):
            query = writer.foreachBatch(self._settle).start()
        query.awaitTermination()

    def _settle(self, batch: DataFrame, batch_id: int) -> None:
        """Verify a micro-batch's candidates and commit the results. ``variant`` holds the text of a hash collision."""
        target = self._folder / f"verdicts/{batch_id}"
        with workspace(self._spark, "hits") as scratch:
            rows = scratch.materialize(batch)
            if target.exists():
                return
            incoming = rows.filter("entry is not null").select("digest", "entry.*")
            first_seen = rows.filter("holder is not null").select("digest", "holder")
            candidates = scratch.materialize(
                incoming.join(first_seen, "digest").filter("locator != holder.locator")
            )
            results = incoming.join(
                self._false_hits(candidates, scratch), "locator", "left"
            )
            staging = self._folder / f"drafts/{uuid.uuid4().hex}"
            results.select("doc_id", "digest", "n_chars", "variant").write.parquet(
                staging.path
            )
            staging.move_to(target)

    def _false_hits(self, candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return candidates whose content differs from the first-seen document's, reading only the referenced files."""
        locators = candidates.select("doc_id", "locator").union(
            candidates.select("holder.doc_id", "holder.locator")
        )
        paths = [
            escape_glob(unquote(row.file))
            for row in locators.select("locator.file").distinct().collect()
        ]
        source_docs = (
            self._spark.read.schema(_DOCUMENT_SCHEMA)
            .parquet(*paths)
            .select("doc_id", "text", _row_locator())
        )
        contents = scratch.materialize(
            filter_by_ids(source_docs, locators.select("doc_id")).select(
                "locator", _normalised_content()
            )
        )
        pairs = candidates.select("locator", col("holder.locator").alias("held_at"))
        content_pairs = pairs.join(contents, "locator").join(
            contents.toDF("held_at", "held"), "held_at"
        )
        return content_pairs.filter("content != held").select(
            "locator", col("content").alias("variant")
        )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each processed document.

        Each duplicate group keeps the text with the most code points before normalisation, breaking ties by
        smallest id. Null, empty and blank texts are equal. Null ids sort last. Repeated rows each count
        towards ``group_size`` and appear in the output, and every row whose id is ``keep_id`` is ``kept``.
        """
        folder = self._folder / "verdicts"
        folder.make_folder()
        results = (
            self._spark.read.schema(_DECISION_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(folder.path)
        )
        results = results.withColumn("text", struct("digest", "variant"))
        sort_key = struct(-col("n_chars"), isnull("doc_id"), "doc_id")
        groups = results.groupBy("text").agg(
            F.min(sort_key)["doc_id"].alias("keep_id"), count("*").alias("group_size")
        )
        is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return results.join(prepare_for_skew_join(groups), "text").select(
            "doc_id", "keep_id", "group_size", is_kept, "digest"
        )


def _normalised_content() -> Column:
    return remove_whitespace(text_or_empty()).alias("content")


def _n_chars() -> Column:
    return length(text_or_empty()).alias("n_chars")


def _row_locator() -> Column:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return ``ExactDeduplicator.decisions`` for a Parquet table, streaming it in place with temporary state."""
    with workspace(spark, "exact-copies") as scratch:
        deduplicator = ExactDeduplicator(spark, source, scratch.new_path())
        deduplicator.catch_up()
        return persist_result(deduplicator.decisions(), "exact-copies")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one full row per distinct text, even with repeated rows or null or duplicate ids."""
    with workspace(docs.sparkSession, "arrivals") as scratch:
        source = scratch.new_path()
        docs.select(
            col("doc_id").cast("bigint"), text_or_empty().alias("text")
        ).write.parquet(source)
        decisions = find_exact_duplicates(docs.sparkSession, source)
    id_stats = decisions.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("n_rows")
    )
    affected = persist_result(id_stats.filter("not kept or n_rows > 1"), "copied-ids")
    unique_docs = exclude_ids(docs, affected.select("doc_id"))
    ambiguous_ids = affected.filter("kept").select("doc_id")
    if ambiguous_ids.isEmpty():
        return unique_docs
    # doc_id is not unique for these rows, so use (doc_id, digest) as a composite key.
    rows = filter_by_ids(docs, ambiguous_ids).select(
        struct(
            col("doc_id").cast("bigint").alias("doc_id"),
            sha256(_normalised_content()).alias("digest"),
        ).alias("name"),
        struct(_n_chars(), text_or_empty()).alias("preference"),
        struct("*").alias("row"),
    )
    retained_rows = rows.join(
        decisions.filter("kept").select(struct("doc_id", "digest").alias("name")),
        "name",
        "left_semi",
    )
    return unique_docs.union(
        retained_rows.groupBy("name")
        .agg(max_by("row", "preference").alias("row"))
        .select("row.*")
    )
