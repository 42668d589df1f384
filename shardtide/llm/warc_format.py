"""WARC file format (ISO 28500): record serialisation and recovery from corrupt files.

The reader expects a gzip member or a version line at the current offset. If validation fails, it
scans forward to the next valid one and reports the skipped bytes as a gap.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START_MARKER = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_FIELD = re.compile(r"([!-9;-~]+):[ \t]*(.*)")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_READ_CHUNK_BYTES = 2**13
# Maximum bytes to buffer before validation, since a header or gzip member may be corrupt.
_TRUSTED_BYTES = 2**24


class Record(NamedTuple):
    """A validated record, with its byte range in the file or that of its enclosing gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    http_header: bytes
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the reason validation failed at its start.

    Corruption inside a valid gzip member is reported with the byte range of the whole member.
    """

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when no valid record or gzip member starts at the current offset."""


def serialise_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as a gzip member, omitting null fields and escaping control characters."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {_CONTROL.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for name, value in fields.items()
        if value is not None
    )
    header = "".join(["WARC/1.1\r\n", *lines, "\r\n"])
    return zlib.compress(header.encode() + block + _BLANK_LINE, level, _GZIP_WBITS)


def recover_records(
    file: BinaryIO, size: int, start_pattern: re.Pattern = _START_MARKER
) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or compressed file and the gaps between them, in order."""
    position, gap = 0, None
    while position < size:
        try:
            is_gzip_member = (
                start_pattern is _START_MARKER
                and _read_at(file, position, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            )
            entries, end = (
                _read_gzip_member(file, position)
                if is_gzip_member
                else _parse_record(file, position, size)
            )
        except _CorruptRecordError as error:
            gap = gap or Gap(position, size, str(error))
            position = _find_next_start(file, position + 1, size, start_pattern)
            continue
        if gap:
            yield gap._replace(end=position)
        yield from entries
        position, gap = end, None
    if gap:
        yield gap


def _read_at(file: BinaryIO, position: int, length: int) -> bytes:
    file.seek(position)
    return file.read(length)


def _find_next_start(
    file: BinaryIO, position: int, size: int, start_pattern: re.Pattern
) -> int:
    for offset in range(position, size, _READ_CHUNK_BYTES):
        if match := start_pattern.search(
            _read_at(file, offset, _READ_CHUNK_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return offset + match.start()
    return size


def _read_gzip_member(file: BinaryIO, start: int) -> tuple[Iterable[Record | Gap], int]:
    """Validate a gzip member and recover its records. Large members are decompressed twice."""
    decompressor, content, size, end = (
        zlib.decompressobj(_GZIP_WBITS),
        io.BytesIO(),
        0,
        start,
    )
    while not decompressor.eof:
        compressed = _read_at(file, end, _READ_CHUNK_BYTES)
        if not compressed:
            raise _CorruptRecordError("truncated_member")
        try:
            decompressed = decompressor.decompress(compressed)
        except zlib.error:
            raise _CorruptRecordError("corrupt_member") from None
        end += len(compressed) - len(decompressor.unused_data)
        size += len(decompressed)
        if size <= _TRUSTED_BYTES:
            content.write(decompressed)
    if size > _TRUSTED_BYTES:
        content = gzip.GzipFile(fileobj=_ByteRangeReader(file, start, end), mode="rb")
    return (
        entry._replace(start=start, end=end)
        for entry in recover_records(content, size, _VERSION)
    ), end


class _ByteRangeReader:
    """A read-only, file-like view of a byte range within a file."""

    def __init__(self, file: BinaryIO, start: int, end: int) -> None:
        self._file = file
        self._start = start
        self._end = end
        self._position = start

    def seek(self, offset: int) -> None:
        self._position = self._start + offset

    def read(self, length: int) -> bytes:
        data = _read_at(
            self._file, self._position, min(length, self._end - self._position)
        )
        self._position += len(data)
        return data


def _parse_record(file: BinaryIO, start: int, size: int) -> tuple[list[Record], int]:
    if not _VERSION.match(_read_at(file, start, _MAX_START_MARKER_BYTES)):
        raise _CorruptRecordError("no_record_start")
    fields = _fields(file)
    declared_length = fields.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", declared_length)
        or {"warc-type", "warc-record-id"} - fields.keys()
    ):
        raise _CorruptRecordError("bad_header")
    block_start = file.tell()
    length = int(declared_length)
    end = block_start + length + len(_BLANK_LINE)
    if end > size:
        raise _CorruptRecordError("truncated_record")
    if (
        length > _TRUSTED_BYTES
        and _read_at(file, block_start + length, len(_BLANK_LINE)) != _BLANK_LINE
    ):
        raise _CorruptRecordError("wrong_length")
    block = _read_at(file, block_start, length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong_length")

    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    if not _is_digest_valid(fields.get("warc-block-digest"), block):
        raise _CorruptRecordError("wrong_digest")
    # The payload digest covers the full entity body, which these records do not store verbatim.
    is_partial = (
        fields["warc-type"] == "revisit" or b"transfer-encoding" in http_header.lower()
    )
    is_partial |= bool({"warc-truncated", "warc-segment-number"} & fields.keys())
    if not is_partial and not _is_digest_valid(
        fields.get("warc-payload-digest"), payload
    ):
        raise _CorruptRecordError("wrong_digest")
    return [Record(start, end, fields, http_header, payload)], end


def _fields(file: BinaryIO) -> dict[str, str]:
    """Parse the header fields up to the blank line into a dict keyed by lowercase name."""
    header = bytearray()
    while (line := file.readline(_TRUSTED_BYTES - len(header))) != b"\r\n":
        if not line.endswith(b"\r\n"):
            raise _CorruptRecordError("bad_header")
        header += line
    fields: dict[str, str] = {}
    for field_line in _HEADER_CONTINUATION.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")[:-1]:
        match = _FIELD.fullmatch(field_line.rstrip(" \t"))
        name = match and match[1].lower()
        # Only WARC-Concurrent-To may repeat. Others do when a truncated header runs into the next.
        if not match or (name in fields and name != "warc-concurrent-to"):
            raise _CorruptRecordError("bad_header")
        fields[name] = f"{fields[name]}, {match[2]}" if name in fields else match[2]
    return fields


def _is_digest_valid(declared_digest: str | None, content: bytes) -> bool:
    """Check a hex or base32 digest against `content`. Missing digests and unknown algorithms pass."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
