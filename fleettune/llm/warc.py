"""Write web pages to WARC archives with payload deduplication, and read archives that may be corrupt.

Tasks stream the files through PyArrow, so the folder must be on a file system it supports: a shared mount, HDFS, S3,
GCS or Azure.
"""

import hashlib
import io
import itertools
import string
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.llm.columns import utf8_bytes
from fleettune.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    rebatch_by_size,
)
from fleettune.llm.warc_format import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    compress_record,
    parse_digest,
    parse_http_message,
    serialize_record,
    recover_records,
)
from fleettune.operators.joins import join_aggregate
from fleettune.sources.files import Folder
from fleettune.sources.scratch import materialize

# Below this size, a payload takes less space than the revisit headers that would replace it.
MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 2
# The record type of rows that represent a gap (a corrupt byte range).
QUARANTINED = "quarantined"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY_TYPES = {
    "path": "string",
    "offset": "bigint",
    "length": "bigint",
    "record_type": "string",
    "reason": "string",
    "record_id": "string",
    "page_id": "bigint",
    "url": "string",
    "captured_at": "string",
    "payload_bytes": "bigint",
    "payload_digest": "string",
    "refers_to": "bigint",
    "refers_to_record": "string",
    "payload": "binary",
}


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return each file's ``path`` and ``records``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the lowest id is written as a
    response record and the rest as revisit records. Rows tied for that id are all responses, so a duplicate row is
    written twice. A row with a null id is never a revisit target. Null html is written as an empty payload and a null
    URL as ``about:blank``. Other columns are ignored, and empty input produces no files. ``captured_at`` is the records'
    ``WARC-Date``, such as ``2025-04-01T00:00:00Z``.

    Each task writes one new file under a temporary name and renames it when complete. A retried task overwrites its own
    output.
    """
    payload = utf8_bytes("html")
    payloads_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    eligible_df = payloads_df.filter(F.length("payload") >= min_revisit_bytes)
    original = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    duplicates_df = (
        eligible_df.groupBy("digest")
        .agg(original.alias("original"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    records_df = join_aggregate(
        payloads_df, duplicates_df.drop("uses"), ["digest"], "left"
    )

    prefix = f"{Folder(pages_df.sparkSession, folder).uri}/{uuid.uuid4().hex[:12]}"
    write = partial(_write_partition, prefix=prefix, captured_at=captured_at)
    return materialize(map_partitions(records_df, write, "path string, records bigint"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in the folder, partitioned by size."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def read_archives(
    files_df: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the files in the ``path`` column, returning one row per valid record and one per gap (corrupt byte range).

    The rows' ``offset`` and ``length`` together cover each file. Gaps have ``record_type`` "quarantined" and a
    ``reason``. ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from the payload as read. Revisit records
    have no ``payload``, so their values come from the headers. Missing fields are null.
    """
    ddl = ", ".join(f"{name} {data_type}" for name, data_type in _ENTRY_TYPES.items())
    return map_partitions(
        files_df.select("path").dropna(),
        partial(_read_archive_entries, limit=max_record_bytes),
        ddl,
    )


def is_gap() -> Column:
    """Return a predicate matching the ``read_archives`` rows that represent quarantined byte ranges."""
    return F.col("reason").isNotNull()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@") if ":/" in path else path
    )


def _write_partition(
    batches: Batches, prefix: str, captured_at: str
) -> Iterator[Columns]:
    chunks = rebatch_by_size(batches, "payload")
    if (first_chunk := next(chunks, None)) is None:
        return
    uri = f"{prefix}-{TaskContext.get().partitionId():05d}.warc.gz"
    record_count = 0
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(temp_path, compression=None) as archive:
        for chunk in itertools.chain([first_chunk], chunks):
            gzip_members = (
                compress_record(
                    _build_page_record(page, captured_at), COMPRESSION_LEVEL
                )
                for page in chunk.to_pylist()
            )
            archive.write(b"".join(gzip_members))
            record_count += len(chunk)
    fs.move(temp_path, path)
    yield [uri], [record_count]


def _build_page_record(page: dict, captured_at: str) -> bytes:
    def make_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((row['url'], row['page_id'], page['digest'], captured_at))).urn}>"

    def make_target_uri(row: dict) -> str:
        # Escape "WARC/1." so that the end of a header line cannot be mistaken for a WARC version line.
        return quote(row["url"] or "about:blank", safe=string.punctuation).replace(
            "WARC/1.", "WARC/1%2E"
        )

    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": captured_at,
        "WARC-Target-URI": make_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    original = page["original"]
    if original is None or original["page_id"] == page["page_id"]:
        return serialize_record(fields, http_header + page["payload"])
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": make_target_uri(original),
        "WARC-Refers-To-Date": captured_at,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return serialize_record(fields, http_header)


def _read_archive_entries(batches: Batches, limit: int) -> Iterator[Columns]:
    entries, buffered_bytes = [], 0
    for uri in itertools.chain.from_iterable(
        batch["path"].to_pylist() for batch in batches
    ):
        fs, path = _resolve_filesystem(uri)
        with io.BufferedReader(fs.open_input_file(path), 4 * SLICE_BYTES) as archive:
            for record in recover_records(archive, limit):
                parsed = _record_to_entry(record)
                entries.append(
                    parsed
                    | {"path": uri, "offset": record.offset, "length": record.length}
                )
                if (
                    buffered_bytes := buffered_bytes
                    + max(record.length, len(parsed.get("payload", b"")))
                ) >= 4 * SLICE_BYTES:
                    yield [
                        [entry.get(name) for entry in entries] for name in _ENTRY_TYPES
                    ]
                    entries, buffered_bytes = [], 0
    yield [[entry.get(name) for entry in entries] for name in _ENTRY_TYPES]


def _record_to_entry(record: Record | Gap) -> dict:
    if isinstance(record, Gap):
        return {"record_type": QUARANTINED, "reason": record.reason}
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = (
        parse_http_message(record.block) if is_http else ({}, record.block)
    )
    if fields["warc-type"] == "revisit":
        algorithm, digest = parse_digest(fields.get("warc-payload-digest", ""))
        payload_fields = {
            "payload_bytes": _parse_int64(http_fields.get("content-length")),
            "payload_digest": digest if algorithm == "sha256" else None,
        }
    else:
        payload_fields = {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest(),
        }
    return payload_fields | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": _parse_int64(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "refers_to": _parse_int64(fields.get("warc-refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
    }


def _parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if the value is missing, invalid or out of range."""
    try:
        return number if -(2**63) <= (number := int(text or "")) < 2**63 else None
    except ValueError:
        return None
