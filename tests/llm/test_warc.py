import base64
import gzip
import hashlib
import random
import tracemalloc
from codecs import BOM_UTF8
from itertools import chain, repeat

import duckdb
import pytest

from tableferry.llm import jobs
from tableferry.llm.warc import index_archives, read_archives, write_archives
from tableferry.llm.warc_salvage import Gap, Record, salvage_records
from tableferry.session import session_settings
from tests.llm.support import (
    create_df_with_clashing_columns,
    data_dir,
    sort_rows,
    generate_text,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(number, block=None):
    """Build a synthetic WARC record as a third-party writer might format it. Tests deliberately corrupt these."""
    block = generate_text(40, number).encode() if block is None else block
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:n:{number}>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        f"Note: folded\r\n  line\r\nWARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"
        f"\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def salvage_in_chunks(data, chunk_bytes=2**20):
    return list(
        salvage_records(
            (
                data[offset : offset + chunk_bytes]
                for offset in range(0, len(data), chunk_bytes)
            ),
            len(data),
        )
    )


def assert_job_agrees_with_sql(spark, input_dir, pattern):
    connection = duckdb.connect()
    connection.read_parquet(f"{input_dir}/{pattern}").create_view("pages")
    expected = connection.sql(jobs.equivalent_sql("warc_round_trip")).fetchall()
    assert sort_rows(
        jobs.warc_round_trip(spark, str(input_dir)).collect()
    ) == sort_rows(expected)


def test_job_matches_equivalent_sql(spark):
    assert_job_agrees_with_sql(spark, data_dir(), "pages.parquet")


@pytest.mark.parametrize("is_empty", [False, True])
def test_job_handles_edge_case_pages(spark, tmp_path, is_empty):
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "é" * 50,
        record(1).decode(),
        "\0\r\n\r\n",
        "y" * 2**24,
    ]
    urls = [None, "", "http://a.example/é b\r\nWARC-Type: forged"]
    rows = (
        [] if is_empty else [(9 - i, urls[i % 3], html) for i, html in enumerate(htmls)]
    )
    create_df_with_clashing_columns(spark, rows, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_job_agrees_with_sql(spark, tmp_path, "pages.parquet/*.parquet")


def test_writes_standard_gzip_archives_with_one_record_per_row(spark, tmp_path):
    html = generate_text(50, 1)
    rows = [
        (1, "http://a.example/", html),
        (1, "http://a.example/", html),
        (None, "http://b.example/", html),
    ]
    write_archives(
        create_df_with_clashing_columns(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "out"),
        records_per_archive=1,
    )
    contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    ]
    assert len(contents) == 3 and all(
        content.startswith(b"WARC/1.1\r\n") for content in contents
    )
    records_df = index_archives(spark, str(tmp_path / "out")).records.select(
        "page_id", "record_type", "refers_to"
    )
    assert sort_rows(records_df.collect()) == [
        (1, "response", None),
        (1, "response", None),
        (None, "revisit", 1),
    ]


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
@pytest.mark.parametrize("seed", range(40))
def test_salvage_skips_only_corrupt_records(pack, seed):
    rng = random.Random(seed)
    parts = [pack(record(i)) for i in range(12)]
    corrupt_indices = rng.sample(range(12), 4)
    for i in corrupt_indices:
        part = parts[i]
        offset = rng.randrange(len(parts[i]) // 2, len(parts[i]) - 8)
        flipped = part[:offset] + bytes([part[offset] ^ 0xFF]) + part[offset + 1 :]
        padded = (
            part[:offset]
            + b"\x1f\x8b\x08WARC/1.1\r\n"
            + rng.randbytes(30)
            + part[offset:]
        )
        parts[i] = rng.choice(
            [part[:offset], part[:30], part[offset:], flipped, padded]
        )
    data = b"".join(parts)
    entries = salvage_in_chunks(data)
    assert all(
        salvage_in_chunks(data, chunk_bytes) == entries
        for chunk_bytes in (1, 7, 100, 1000)
    )
    assert [entry.block for entry in entries if isinstance(entry, Record)] == [
        generate_text(40, i).encode() for i in range(12) if i not in corrupt_indices
    ]
    assert (
        b"".join(data[entry.offset : entry.offset + entry.length] for entry in entries)
        == data
    )
    assert sum(entry.length for entry in entries if isinstance(entry, Gap)) == sum(
        len(parts[i]) for i in corrupt_indices
    )


def test_reads_multiple_records_from_one_gzip_member():
    entries = salvage_in_chunks(
        gzip.compress(record(1) + b"junk" + record(2, block=record(3)))
    )
    assert [type(entry) for entry in entries] == [Record, Gap, Record]
    assert entries[0].fields["note"] == "folded line" and entries[2].payload == record(
        3
    )


def test_gaps_report_offset_length_and_reason(spark, tmp_path):
    valid_record = record(1)
    corrupt_record = record(2).replace(b"w", b"v")
    (tmp_path / "plain.warc").write_bytes(
        corrupt_record + valid_record + record(3).replace(b" w", b" v")
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(valid_record)[:40])
    gaps_df = index_archives(spark, str(tmp_path)).gaps.drop("archive")
    assert sorted(map(tuple, gaps_df.collect())) == [
        (0, 40, "truncated_member"),
        (0, len(corrupt_record), "bad_header"),
        (len(corrupt_record + valid_record), len(record(3)), "bad_digest"),
    ]
    assert (
        read_archives(spark, str(tmp_path)).filter("problem is null").first().payload
        == generate_text(40, 1).encode()
    )


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_peak_memory_scales_with_record_size_not_archive_or_gap_size(pack):
    valid_record = pack(record(1, random.Random(1).randbytes(2**16)))
    junk = bytes(2**16)
    bad_length_record = record(2).replace(
        b"Content-Length: ", b"Content-Length: 999999999"
    )
    archive_bytes = len(bad_length_record) + 500 * len(junk + valid_record)
    tracemalloc.start()
    try:
        entry_types = [
            type(entry)
            for entry in salvage_records(
                chain(
                    [bad_length_record], repeat(junk, 500), repeat(valid_record, 500)
                ),
                archive_bytes,
            )
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert entry_types == [Gap] + [Record] * 500 and peak_bytes < archive_bytes / 30


def test_preserves_archive_bytes_across_split_and_batch_boundaries(spark, tmp_path):
    records = [
        record(i, random.Random(i).randbytes(20_000) + b"\r\r\n\r") for i in range(40)
    ]
    archives = {
        "packed.warc.gz": b"".join(map(gzip.compress, records)),
        "plain.warc": b"".join(records),
        "cut.warc": b"\r\n" + b"".join(records)[:-1],
        "marked.warc": BOM_UTF8 + records[0] + b"junk",
        "blank.warc": b"\r\n",
        "empty.warc.gz": b"",
    }
    for name, data in archives.items():
        (tmp_path / name).write_bytes(data)
    small_read_settings = {
        "spark.sql.files.maxPartitionBytes": "100k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with session_settings(spark, small_read_settings):
        rows = read_archives(spark, str(tmp_path)).collect()
    assert sort_rows(
        (row.archive.rpartition("/")[2], row.offset, row.length, row.payload)
        for row in rows
    ) == sort_rows(
        (
            name,
            entry.offset,
            entry.length,
            entry.payload if isinstance(entry, Record) else None,
        )
        for name, data in archives.items()
        for entry in salvage_in_chunks(data.removeprefix(BOM_UTF8))
    )
    assert sum(row.problem is None for row in rows) == 120
