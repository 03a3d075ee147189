"""Write web pages to WARC archives, and read archives back even when they are corrupt."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct

from tableferry.llm.batches import BLOCK_BYTES, map_batches, iter_text_blocks
from tableferry.llm.file_bytes import iter_file_streams, read_file_chunks
from tableferry.llm.tables import persist_result, text_or_empty, workspace
from tableferry.llm.warc_salvage import BLANK_LINE, Gap, Record, salvage_records
from tableferry.operators.frames import (
    prepare_for_skew_join,
    broadcast_if_small,
    union_all,
)
from tableferry.storage import Location

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY_SCHEMA = "archive string, offset bigint, length bigint, problem string, fields map<string, string>, payload binary"
# Approximate size of an entry, excluding its payload.
_ENTRY_BYTES = 1024
# Spark's text writer appends a separator to each row, so each gzip member's last byte is written as that separator.
_LAST_BYTE = b"\0"


class ArchiveIndex(NamedTuple):
    """Metadata for the records and corrupt byte ranges in a set of archives, excluding payloads."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    output_path: str,
    *,
    min_revisit_bytes: int = 100,
    records_per_archive: int = 2000,
    compression_level: int = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Each record is a separate gzip member and stores its id in ``WARC-Page-ID``. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response and the rest
    as revisits that refer to it. Writes use Spark's commit protocol, so task retries leave no partial output.

    Null html is written as an empty payload, and a null url as ``about:blank``. Control characters in urls are
    percent-encoded. A page with a null id is written without one and is never referenced by a revisit.
    Duplicate rows produce duplicate records, and empty input produces no archives.
    """
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    by_digest = records.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = (
        by_digest.agg(F.min("page_id").alias("original"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with workspace(pages.sparkSession, "warc") as scratch:
        records = records.join(
            broadcast_if_small(scratch.materialize(originals)), "digest", "left"
        )
        members = map_batches(
            records,
            partial(_build_gzip_members, date=date, level=compression_level),
            "member binary",
        )
        writer = members.select(col("member").cast("string")).write.option(
            "maxRecordsPerFile", records_per_archive
        )
        writer.text(output_path, compression="none", lineSep=_LAST_BYTE.decode())
    output_dir = Location(pages.sparkSession, output_path)
    for name in output_dir.names("part-*.txt"):
        if (output_dir / name).size():
            (output_dir / name).move_to(
                output_dir / f"{name.removesuffix('.txt')}.warc.gz"
            )


def _build_gzip_members(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[list]:
    empty_member = zlib.compress(b"", wbits=31)
    for batch in batches:
        for block in iter_text_blocks(batch["payload"]):
            members = (
                zlib.compress(_serialize_record(date, **page), level, wbits=31)
                for page in batch[block].to_pylist()
            )
            # A member ends with the high byte of its uncompressed size. From 16 MiB up that byte is nonzero,
            # so append an empty member to make the last byte match the separator.
            yield [
                [
                    (member if member.endswith(_LAST_BYTE) else member + empty_member)[
                        :-1
                    ]
                    for member in members
                ]
            ]


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    is_revisit = original is not None and original != page_id
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(url if page_id is None else page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Refers-To": _record_id(original, digest, date) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def _record_id(page_key: int | str | None, digest: str, date: str) -> str:
    """Build a deterministic record id, so revisits can derive their response's id and task retries reproduce it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_key} {digest} {date}').urn}>"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at a path into one row per valid record or gap (corrupt byte range).

    A valid record passes its gzip member's checksum, has a version line and the mandatory fields, and matches
    its declared length and block digest. After a failure, the reader resumes at the next gzip member or
    version line that passes validation, so only the corrupted records are lost.

    Every row has ``archive``, ``offset`` and ``length``. Gaps also have ``problem``, and records have
    ``fields`` and ``payload``. Offsets exclude any leading byte order mark. Each archive is streamed through
    a single task that buffers one member or record at a time, so archives can be any size.
    """
    chunks = union_all(
        read_file_chunks(spark, path, extension) for extension in (".warc", ".warc.gz")
    )
    return map_batches(chunks, _read_entries, _ENTRY_SCHEMA)


def _read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    rows, buffered_bytes = [], 0
    for path, size, chunks in iter_file_streams(batches):
        for entry in salvage_records(chunks, size):
            rows.append(_to_entry_row(path, entry))
            buffered_bytes += _ENTRY_BYTES + (
                len(entry.block) if isinstance(entry, Record) else 0
            )
            if buffered_bytes >= BLOCK_BYTES:
                yield [list(column) for column in zip(*rows)]
                rows, buffered_bytes = [], 0
    if rows:
        yield [list(column) for column in zip(*rows)]


def _to_entry_row(path: str, entry: Record | Gap) -> tuple:
    details = (
        (entry.problem, None, None)
        if isinstance(entry, Gap)
        else (None, entry.fields, entry.payload)
    )
    return path, entry.offset, entry.length, *details


def index_archives(spark: SparkSession, path: str) -> ArchiveIndex:
    """Scan the archives once and persist an index of their records and quarantined gaps.

    Each record has ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and its
    location. Size and SHA-256 are computed from the payload as read. A revisit takes the size and digest of the
    referenced response, with that response's page id in ``refers_to``, or nulls if the response is missing.
    """
    fields = col("fields")
    location_cols = ["archive", "offset", "length"]
    entries = read_archives(spark, path).select(
        *location_cols,
        "problem",
        fields["warc-page-id"].try_cast("bigint").alias("page_id"),
        fields["warc-type"].alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("referred_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    entries = persist_result(entries, "warc-index")
    full_records = entries.filter("record_type != 'revisit'")
    payloads = full_records.groupBy(col("record_id").alias("referred_id")).agg(
        F.min(
            struct(col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
        ).alias("payload")
    )
    revisits = entries.filter("record_type = 'revisit'").join(
        prepare_for_skew_join(payloads), "referred_id", "left"
    )
    revisits = revisits.select("page_id", "record_type", "payload.*", *location_cols)
    records = full_records.unionByName(revisits, allowMissingColumns=True)
    return ArchiveIndex(
        records.select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            *location_cols,
        ),
        entries.filter("problem is not null").select(*location_cols, "problem"),
    )
