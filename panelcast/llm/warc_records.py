"""Build WARC 1.1 records and recover valid records from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Generator, Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Larger records are validated in chunks before being loaded into memory.
BUFFER_BYTES = 256 << 20
# Maximum size of a single value in a Spark row.
_MAX_VALUE_BYTES = (2 << 30) - (16 << 20)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_START_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_START_BYTES = 10
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 16 << 10
# Gzip members that decompress to more than this are validated first, then decompressed again as
# their records are read.
_HELD_BYTES = 4 << 20


class Record(NamedTuple):
    """A validated record with lowercase field names.

    The record, or its enclosing gzip member, occupies ``[offset, end)`` in the file. The end of a
    corrupt member is unknown, so in that case ``end`` equals ``offset``.
    """

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. A non-HTTP block is treated entirely as payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return _fields(header), payload


class Gap(NamedTuple):
    """A byte range ``[offset, end)`` with no valid record, and its first validation failure."""

    offset: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """A validation failure, with its reason and the number of bytes consumed before it."""

    def __init__(self, reason: str, consumed_bytes: int = 0) -> None:
        super().__init__(reason)
        self.used = consumed_bytes


class _GzipMemberReader:
    """File-like reader for the first ``size`` decompressed bytes of a gzip member.

    Seeking back more than ``lookback`` bytes may restart decompression.
    """

    def __init__(self, file: BinaryIO, at: int, size: int, lookback: int) -> None:
        self._member = (file, at, size)
        self._reach = lookback
        self._at = 0
        self._start_over()

    def _start_over(self) -> None:
        self._parts, self._held, self._first = _inflate(*self._member), bytearray(), 0

    def seek(self, at: int) -> None:
        if at < self._first:
            self._start_over()
        self._at = at

    def read(self, count: int) -> bytes:
        stop = self._at + count
        while self._first + len(self._held) < stop and (
            chunk := next(self._parts, None)
        ):
            self._held += chunk[0]
            self.forget(self._at - self._reach)
        start = self._at - self._first
        content = bytes(self._held[start : start + count])
        self._at += len(content)
        return content

    def forget(self, before_offset: int) -> None:
        count = min(max(before_offset - self._first, 0), len(self._held))
        del self._held[:count]
        self._first += count


def build_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize an uncompressed record, adding the block's length and digest to its header."""
    digest = hashlib.sha256(block).hexdigest()
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in all_fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def recover_records(
    file: BinaryIO,
    buffer_bytes: int = BUFFER_BYTES,
    start: int = 0,
    stop: int | None = None,
) -> Iterator[Record | Gap]:
    """Yield the valid records and gaps that start in a byte range of a seekable file, in order.

    Records may be uncompressed or in gzip members. Validation covers the version line, required
    fields, declared length, trailing blank line and block digest. After a failure, scanning resumes
    at the next byte to find a valid member or record, so an incorrect length can't cause later
    records to be skipped.

    A member may be any size, up to the whole file. If it is truncated or fails its checksum, a
    record in it is kept only if it has a matching block digest and is followed by a version line.
    """
    size, gap = file.seek(0, io.SEEK_END), None
    for item in _scan(file, start, size if stop is None else stop, size, buffer_bytes):
        if isinstance(item, Gap):
            gap = gap._replace(end=item.end) if gap else item
            continue
        if gap:
            yield gap
        yield item
        gap = None
    if gap:
        yield gap


def _scan(
    file: BinaryIO | _GzipMemberReader,
    at: int,
    stop: int,
    size: int,
    buffer_bytes: int,
    members: bool = True,
) -> Iterator[Record | Gap]:
    stop = min(stop, size)
    while at < stop:
        file.seek(at)
        head = file.read(_READ_BYTES)
        try:
            if members and head.startswith(_GZIP_MAGIC):
                at = yield from _read_member(file, at, buffer_bytes)
            else:
                record = _read_record(file, head, at, size, buffer_bytes)
                yield record
                at = record.end
        except _CorruptRecordError as error:
            gap_start = at + error.used
            at = _find_next_start(file, gap_start + 1, stop)
            yield Gap(gap_start, at, str(error))


def _read_member(
    file: BinaryIO, at: int, buffer_bytes: int
) -> Generator[Record | Gap, None, int]:
    """Yield a gzip member's records, then a gap for any invalid data, and return its end offset."""
    chunks, size, end, failure = [], 0, at, None
    try:
        for chunk, end in _inflate(file, at):
            if (size := size + len(chunk)) <= _HELD_BYTES:
                chunks.append(chunk)
    except _CorruptRecordError as error:
        failure, end = str(error), at
    is_streamed = size > _HELD_BYTES
    lookback = buffer_bytes + 2 * _MAX_HEADER_BYTES
    content = (
        _GzipMemberReader(file, at, size, lookback)
        if is_streamed
        else io.BytesIO(b"".join(chunks))
    )

    first_gap, last_valid_end = None, 0
    for item in _scan(content, 0, size, size, buffer_bytes, members=False):
        if isinstance(item, Record) and failure and not _is_verifiable(item, content):
            item = Gap(item.offset, item.end, failure)
        if is_streamed:
            content.forget(item.end)
        if isinstance(item, Gap):
            first_gap = first_gap or item
        else:
            last_valid_end = item.end
            yield item._replace(offset=at, end=end)
    if not failure:
        if first_gap:
            yield Gap(at, end, first_gap.reason)
        return end
    # Resuming the scan at the member's start would duplicate any records it stores uncompressed.
    consumed_bytes = max(
        (offset - at - 1 for _, offset in _inflate(file, at, last_valid_end)), default=0
    )
    if first_gap and first_gap.offset < last_valid_end:
        yield Gap(at, at + consumed_bytes, failure)
    raise _CorruptRecordError(failure, consumed_bytes)


def _inflate(
    file: BinaryIO, at: int, max_bytes: float = float("inf")
) -> Iterator[tuple[bytes, int]]:
    """Yield up to ``max_bytes`` of a member as decompressed chunks with the file offset reached."""
    decompressor = zlib.decompressobj(wbits=31)
    while max_bytes and not decompressor.eof:
        file.seek(at)
        compressed = file.read(_READ_BYTES)
        try:
            chunk = decompressor.decompress(compressed, min(max_bytes, _HELD_BYTES))
        except zlib.error:
            raise _CorruptRecordError("corrupt_member") from None
        if not compressed and not chunk:
            raise _CorruptRecordError("truncated_member")
        at += len(compressed) - len(
            decompressor.unused_data or decompressor.unconsumed_tail
        )
        max_bytes -= len(chunk)
        yield chunk, at


def _is_verifiable(record: Record, content: BinaryIO | _GzipMemberReader) -> bool:
    algorithm = record.fields.get("warc-block-digest", "").lower().partition(":")[0]
    content.seek(record.end)
    return algorithm in _DIGEST_ALGORITHMS and bool(
        _VERSION_LINE.match(content.read(_START_BYTES))
    )


def _read_record(
    file: BinaryIO | _GzipMemberReader,
    head: bytes,
    at: int,
    size: int,
    buffer_bytes: int,
) -> Record:
    if not _VERSION_LINE.match(head):
        raise _CorruptRecordError("no_version_line")
    while (header_end := head.find(_BLANK_LINE)) < 0:
        if len(head) > _MAX_HEADER_BYTES or not (chunk := file.read(_READ_BYTES)):
            raise _CorruptRecordError("bad_header")
        head += chunk
    fields = _fields(head[:header_end])
    length = fields.get("content-length", "")
    extra_version_line = _VERSION_LINE.search(head, 1, header_end + 2)
    if (
        extra_version_line
        or _REQUIRED_FIELDS - set(fields)
        or not re.fullmatch("[0-9]{1,18}", length)
    ):
        raise _CorruptRecordError("bad_header")
    start = at + header_end + len(_BLANK_LINE)
    end = start + int(length) + len(_BLANK_LINE)
    if end > size:
        raise _CorruptRecordError("truncated_record")
    return Record(
        at, end, fields, _read_block(file, start, int(length), fields, buffer_bytes)
    )


def _read_block(
    file: BinaryIO | _GzipMemberReader,
    start: int,
    length: int,
    fields: Mapping[str, str],
    buffer_bytes: int,
) -> bytes:
    def validate(chunks: Iterable[bytes]) -> None:
        digest_matches = _matches_digest(chunks, fields.get("warc-block-digest", ""))
        file.seek(start + length)
        if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptRecordError("bad_length")
        if not digest_matches:
            raise _CorruptRecordError("bad_digest")

    if length > buffer_bytes:
        file.seek(start)
        validate(
            file.read(min(_HELD_BYTES, length - pos))
            for pos in range(0, length, _HELD_BYTES)
        )
    if length > _MAX_VALUE_BYTES:
        raise _CorruptRecordError("too_large", length)
    file.seek(start)
    block = file.read(length)
    validate([block])
    return block


def _fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in pairs
        if colon
    }


def _matches_digest(chunks: Iterable[bytes], expected_digest: str) -> bool:
    """Verify a hex or Base32 digest. Missing digests and unknown algorithms always pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    hasher = hashlib.new(algorithm)
    for chunk in chunks:
        hasher.update(chunk)
    digest = hasher.digest()
    return value == digest.hex() or value.rstrip("=") == _base32(digest)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def _find_next_start(file: BinaryIO | _GzipMemberReader, at: int, stop: int) -> int:
    while at < stop:
        file.seek(at)
        if match := _START_PATTERN.search(file.read(_READ_BYTES + _START_BYTES)):
            return min(at + match.start(), stop)
        at += _READ_BYTES
    return stop
