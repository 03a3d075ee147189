"""Recover valid WARC records from a byte stream that may be corrupt at any position."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d{1,4}\.\d{1,4}\r\n")
_MAX_START_MARKER_BYTES = len(b"WARC/0000.0000\r\n")
_START_MARKER = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(rb"([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
_HEADER_FOLD = re.compile(rb"\r\n[ \t]+")
# ISO 28500 requires each of these fields exactly once per record.
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_STEP = 2**14


class Record(NamedTuple):
    """A valid record with lowercase field names. If compressed, its offset and length are those of its gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP headers. Transfer and content encodings are not decoded."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range that contains no valid record, with its first validation error."""

    offset: int
    length: int
    problem: str


class _ValidationError(Exception):
    """A validation failure that can be retried if the buffer held fewer than the ``needs`` bytes the check requires."""

    def __init__(self, reason: str, needs: int = 0) -> None:
        super().__init__(reason)
        self.needs = needs


class _StreamBuffer:
    """A sliding buffer over a stream. ``data`` holds the buffered bytes, starting at stream position ``offset``."""

    def __init__(self, chunks: Iterable[bytes], size: int) -> None:
        self.data, self.offset = b"", 0
        self._chunks, self._size = iter(chunks), size

    def slide(self, start: int, end: int) -> bool:
        """Discard the bytes before ``start`` and read ahead to ``end``. Return whether any new bytes were read.

        The retained data is at least doubled, so reparsing a long record after each slide takes linear time overall.
        """
        if not len(self.data) < end <= self._size - self.offset:
            return False
        new_chunks = []
        bytes_needed = max(end - len(self.data), len(self.data) - start)
        while bytes_needed > 0 and (chunk := next(self._chunks, None)) is not None:
            new_chunks.append(chunk)
            bytes_needed -= len(chunk)
        if not any(new_chunks):
            return False
        self.data, self.offset = (
            b"".join([self.data[start:], *new_chunks]),
            self.offset + start,
        )
        return True


def salvage_records(
    chunks: Iterable[bytes], size: int, *, compressed_members: bool = True
) -> Iterator[Record | Gap]:
    """Yield the records and gaps in a stream of at most ``size`` bytes, in order and regardless of chunk boundaries.

    After a validation failure, reading resumes at the next start marker that passes all checks. Only the
    member or record being validated is kept in memory.
    """
    start_pattern = _START_MARKER if compressed_members else _VERSION_LINE
    buffer = _StreamBuffer(chunks, size)
    pos = 0
    pending_gap = None
    while True:
        if pos == len(buffer.data):
            if not buffer.slide(pos, pos + 1):
                break
            pos = 0
        data = buffer.data
        try:
            is_member = compressed_members and data.startswith(_GZIP_MAGIC, pos)
            entries, end = (
                _read_member(data, pos) if is_member else _read_record(data, pos)
            )
        except _ValidationError as error:
            if buffer.slide(pos, error.needs):
                pos = 0
                continue
            pending_gap = pending_gap or Gap(buffer.offset + pos, 0, str(error))
            next_marker = start_pattern.search(data, pos + 1)
            pos = (
                next_marker.start()
                if next_marker
                else max(pos + 1, len(data) - _MAX_START_MARKER_BYTES)
            )
            continue
        if pending_gap:
            yield pending_gap._replace(length=buffer.offset + pos - pending_gap.offset)
        yield from (
            entry._replace(offset=buffer.offset + entry.offset) for entry in entries
        )
        pos, pending_gap = end, None
    if pending_gap:
        yield pending_gap._replace(length=buffer.offset + pos - pending_gap.offset)


def _read_member(data: bytes, start: int) -> tuple[list[Record | Gap], int]:
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    pos = start
    while not decompressor.eof:
        chunk = data[pos : pos + _INFLATE_STEP]
        if not chunk:
            raise _ValidationError("truncated_member", needs=pos + 1)
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _ValidationError("corrupt_member") from error
        pos += len(chunk)
    end = pos - len(decompressor.unused_data)
    entries = salvage_records(
        [b"".join(parts)], sum(map(len, parts)), compressed_members=False
    )
    return [entry._replace(offset=start, length=end - start) for entry in entries], end


def _read_record(data: bytes, start: int) -> tuple[list[Record | Gap], int]:
    version = _VERSION_LINE.match(data, start)
    if not version:
        raise _ValidationError("no_version_line", needs=start + _MAX_START_MARKER_BYTES)
    fields, pos = {}, version.end()
    while field := _FIELD.match(data, pos):
        name, value = field[1].decode().lower(), _HEADER_FOLD.sub(
            b" ", field[2]
        ).strip().decode(errors="replace")
        if name in fields and name in _MANDATORY_FIELDS:
            raise _ValidationError("bad_header")
        fields[name], pos = (
            f"{fields[name]}, {value}" if name in fields else value
        ), field.end()
    is_complete = data.startswith(b"\r\n", pos) and all(
        name in fields for name in _MANDATORY_FIELDS
    )
    if not is_complete or not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _ValidationError(
            "bad_header", needs=len(data) + 1 if data.find(b"\n", pos) < 0 else 0
        )
    block_end = pos + 2 + int(fields["content-length"])
    if not data.startswith(BLANK_LINE, block_end):
        raise _ValidationError("bad_length", needs=block_end + len(BLANK_LINE))
    block = data[pos + 2 : block_end]
    end = block_end + len(BLANK_LINE)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _ValidationError("bad_digest")
    return [Record(start, end - start, fields, block)], end


def _matches_digest(block: bytes, declared_digest: str) -> bool:
    """Return whether the block matches its declared hex, base32 or base64 digest. Unknown algorithms always pass."""
    algorithm, _, expected = declared_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    expected = expected.rstrip("=")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return (
        expected.lower() == digest.hex()
        or expected.upper() == base64.b32encode(digest).decode().rstrip("=")
        or expected == base64.b64encode(digest).decode().rstrip("=")
    )
