"""Serialize and parse WARC records (ISO 28500), with recovery from corrupt data."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAX_RECORD_BYTES = 256 * 1024 * 1024

_MAX_HEADER_BYTES = 1024 * 1024
_READ_BYTES = 16 * 1024
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "content-length"}
_CHECKED_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A validated record and its byte range in the file. If compressed, the range is that of its gzip member."""

    offset: int
    length: int
    # Field names are lowercase.
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range that contains no valid record, with the validation error raised at its start."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length to the header and omitting fields that are None."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_fields.items()
        if value is not None
    )
    return b"".join([_VERSION_LINES[-1], header.encode(), b"\r\n", block, _BLANK_LINE])


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member, so it can be read independently of earlier records."""
    return zlib.compress(record, level, _GZIP_WBITS)


def recover_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | Gap]:
    """Yield the valid records of an uncompressed or per-record gzipped file, and the gaps between them, in order.

    Every byte belongs to a record or a gap. After a validation failure, scanning resumes at the next byte rather than
    at the record's declared end, because the length itself may be corrupt. The gap ends at the next gzip header or
    version line that starts a valid record. Only one record is held in memory at a time, and records larger than
    ``max_record_bytes`` are also reported as gaps.
    """
    position, size, gap = 0, stream.seek(0, io.SEEK_END), None
    while position < size:
        try:
            records = _read_records_at(stream, position, size, max_record_bytes)
        except _CorruptRecordError as error:
            gap = gap or Gap(position, 0, str(error))
            position = _find_next_record_start(stream, position + 1)
            continue
        end = stream.tell()
        if gap:
            yield gap._replace(length=position - gap.offset)
        yield from (
            Record(position, end - position, fields, block) for fields, block in records
        )
        position, gap = end, None
    if gap:
        yield gap._replace(length=size - gap.offset)


def parse_http_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into its headers, keyed by lowercase name, and its body."""
    head, _, body = block.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body


def parse_digest(digest_field: str) -> tuple[str, str]:
    """Parse a base16 or base32 digest field into its algorithm and lowercase hex value."""
    algorithm, _, value = digest_field.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if (
        algorithm in _CHECKED_ALGORITHMS
        and len(value) != 2 * hashlib.new(algorithm).digest_size
        or "=" in value
    ):
        try:
            value = base64.b32decode(
                value + "=" * (-len(value) % 8), casefold=True
            ).hex()
        except ValueError:
            value = ""
    return algorithm, value


def _read_records_at(
    stream: BinaryIO, position: int, size: int, limit: int
) -> list[tuple[dict[str, str], bytes]]:
    stream.seek(position)
    is_gzip = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(position)
    if not is_gzip:
        return [_parse_record(stream, size, limit)]
    content = _decompress_member(stream, limit)
    member = io.BytesIO(content)
    records = [_parse_record(member, len(content), limit)]
    while member.tell() < len(content):
        records.append(_parse_record(member, len(content), limit))
    return records


def _decompress_member(stream: BinaryIO, limit: int) -> bytes:
    """Decompress the gzip member at the current position. zlib verifies its checksum and length."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    size = 0
    while not decompressor.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            raise _CorruptRecordError("gzip member is cut off")
        try:
            chunks.append(decompressor.decompress(compressed, limit - size + 1))
        except zlib.error as error:
            raise _CorruptRecordError("gzip member is corrupt") from error
        if (size := size + len(chunks[-1])) > limit:
            raise _CorruptRecordError("record is too large")
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(chunks)


def _parse_record(
    stream: BinaryIO, size: int, limit: int
) -> tuple[dict[str, str], bytes]:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    fields = _parse_header(stream)
    if not (
        _MANDATORY_FIELDS <= set(fields)
        and re.fullmatch("[0-9]{1,18}", fields["content-length"])
    ):
        raise _CorruptRecordError("mandatory field is missing or malformed")
    if (length := int(fields["content-length"])) > limit:
        raise _CorruptRecordError("record is too large")
    # Check the record terminator first to avoid reading the block when the length is wrong.
    start = stream.tell()
    stream.seek(min(start + length, size))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("block does not end where its length says")
    stream.seek(start)
    block = stream.read(length)
    stream.seek(len(_BLANK_LINE), io.SEEK_CUR)
    algorithm, expected_digest = parse_digest(fields.get("warc-block-digest", ""))
    if (
        algorithm in _CHECKED_ALGORITHMS
        and hashlib.new(algorithm, block).hexdigest() != expected_digest
    ):
        raise _CorruptRecordError("block digest does not match")
    return fields, block


def _parse_header(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        # A truncated header runs into the version line of the next record.
        if not line.endswith(b"\r\n") or line.endswith(_VERSION_LINES):
            raise _CorruptRecordError("header is cut off")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
        elif field_match := re.match(r"([\w-]+):(.*)", text, re.ASCII):
            name = field_match[1].lower()
            fields[name] = field_match[2].strip()
        else:
            raise _CorruptRecordError("header line is malformed")
    return fields


def _find_next_record_start(stream: BinaryIO, position: int) -> int:
    """Return the offset of the next gzip header or version line, or the end of the file if there is none."""
    while True:
        stream.seek(position)
        chunk = stream.read(_READ_BYTES + len(_VERSION_LINES[0]))
        if match := _RECORD_START_PATTERN.search(chunk):
            return position + match.start()
        if len(chunk) <= _READ_BYTES:
            return position + len(chunk)
        position += _READ_BYTES
