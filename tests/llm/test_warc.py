import base64
import gzip
import hashlib
import io
import random

import pytest

from fleettune.llm import queries, warc
from fleettune.llm.warc_format import (
    Gap,
    Record,
    compress_record,
    serialize_record,
    recover_records,
)
from tests.llm.support import random_text, with_extra_columns
from tests.support import assert_matches_sql, collect_sorted_rows, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = "2025-04-01T00:00:00Z"
BLOCKS = [random_text(n, 8000 if n == 3 else 20 * n).encode() for n in range(8)]

# The archives in this file are synthetic and deliberately corrupted.
CORRUPTIONS = {
    "flipped byte": lambda record: record[:-40]
    + bytes([record[-40] ^ 1])
    + record[-39:],
    "lost end": lambda record: record[:-30],
    "lost all but the start": lambda record: record[:30],
    "lost start": lambda record: record[3:],
    "zeroed": lambda record: bytes(len(record)),
    "false starts": lambda record: b"\x1f\x8b\x08junk WARC/1.1\r\nnonsense\r\n" * 40,
}


def make_warc_records(compressed: bool) -> list[bytes]:
    records = [
        serialize_record(
            {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:x:{n}>"}, block
        )
        for n, block in enumerate(BLOCKS)
    ]
    return [compress_record(record, 6) for record in records] if compressed else records


def read_records_and_gaps(content: bytes, **limits) -> tuple[list[bytes], list[Gap]]:
    entries = list(recover_records(io.BytesIO(content), **limits))
    end_offsets = [0, *(entry.offset + entry.length for entry in entries)]
    assert [*(entry.offset for entry in entries), len(content)] == end_offsets
    return [entry.block for entry in entries if isinstance(entry, Record)], [
        entry for entry in entries if isinstance(entry, Gap)
    ]


@pytest.mark.parametrize("compressed", [True, False], ids=["gzip", "plain"])
@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_only_corrupt_records_are_quarantined(damage, compressed):
    records = [
        CORRUPTIONS[damage](record) if n in (1, 3, 7) else record
        for n, record in enumerate(make_warc_records(compressed))
    ]
    blocks, gaps = read_records_and_gaps(b"".join(records))
    assert blocks == [BLOCKS[n] for n in (0, 2, 4, 5, 6)]
    assert [gap[:2] for gap in gaps] == [
        (len(b"".join(records[:n])), len(records[n])) for n in (1, 3, 7)
    ]


@pytest.mark.parametrize("compressed", [True, False], ids=["gzip", "plain"])
def test_random_corruption_never_drops_valid_records_or_alters_blocks(compressed):
    rng = random.Random(1)
    records = make_warc_records(compressed)
    for _ in range(200):
        index = rng.randrange(len(records))
        corrupted = bytearray(records[index])
        offset = rng.randrange(len(records[index]))
        corrupted[offset : offset + rng.randint(0, 50)] = rng.randbytes(
            rng.randint(0, 50)
        )
        blocks, _ = read_records_and_gaps(
            b"".join([*records[:index], corrupted, *records[index + 1 :]])
        )
        assert blocks in (BLOCKS, BLOCKS[:index] + BLOCKS[index + 1 :])


def test_overstated_content_length_does_not_drop_later_records():
    content = b"".join(make_warc_records(False)).replace(
        b"Content-Length: 0", b"Content-Length: 9999"
    )
    assert read_records_and_gaps(content) == (
        BLOCKS[1:],
        [
            Gap(
                0,
                len(make_warc_records(False)[0]) + 3,
                "block does not end where its length says",
            )
        ],
    )


@pytest.mark.parametrize("compressed", [True, False], ids=["gzip", "plain"])
def test_oversized_record_is_reported_as_gap(compressed):
    blocks, [gap] = read_records_and_gaps(
        b"".join(make_warc_records(compressed)), max_record_bytes=5000
    )
    assert (len(blocks), gap.reason) == (7, "record is too large")


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nNote: folded\r\n line\r\n"
    record = (
        header
        + b"WARC-Block-Digest: sha1:"
        + digest
        + b"\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    entries = list(recover_records(io.BytesIO(gzip.compress(record * 2))))
    assert [(entry.block, entry.fields["note"]) for entry in entries] == [
        (b"hello", "folded line")
    ] * 2
    assert (
        read_records_and_gaps(record.replace(b"hello", b"jello"))[1][0].reason
        == "block digest does not match"
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    html_100_bytes = "é" * 50
    long_html = random_text(1, 300_000)
    nested_warc = make_warc_records(False)[1].decode()
    rows = [
        *[
            (None, "http://a", html_100_bytes),
            (1, "http://b\r\nWARC/1.1", html_100_bytes),
            (1, "http://b\r\nWARC/1.1", html_100_bytes),
        ],
        *[
            (2, None, html_100_bytes),
            (3, "http://ü", "x" * 99),
            (4, "", "x" * 99),
            (5, "c", None),
            (6, "d", ""),
        ],
        *[(7, "e", long_html), (8, "f", long_html), (9, "g", nested_warc)],
    ]
    archive_dir = str(tmp_path / "my archives")
    files_df = warc.write_archives(
        with_extra_columns(
            create_df(spark, PAGES_SCHEMA, rows), "digest", "original"
        ).repartition(3),
        archive_dir,
        CAPTURED_AT,
    )
    assert sum(count for _, count in collect_sorted_rows(files_df)) == len(rows)

    entries_df = warc.read_archives(warc.list_archives(spark, archive_dir))
    revisit_targets = {None: 1, 2: 1, 8: 7}
    assert collect_sorted_rows(
        entries_df,
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ) == [
        (
            page_id,
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
            len(payload),
        )
        + (
            hashlib.sha256(payload).hexdigest(),
            None if page_id in revisit_targets else payload,
        )
        for page_id, payload in (
            (page_id, (html or "").encode()) for page_id, _, html in rows
        )
    ]
    record_ids = dict(collect_sorted_rows(entries_df, "page_id", "record_id"))
    assert all(
        record_id == record_ids[page_id]
        for page_id, record_id in collect_sorted_rows(
            entries_df, "refers_to", "refers_to_record"
        )
        if page_id
    )


def test_reader_returns_gaps_alongside_recovered_records(spark, tmp_path):
    records = make_warc_records(True)
    (tmp_path / "torn.warc.gz").write_bytes(records[1] + records[2][:50] + records[4])
    (tmp_path / "junk.warc").write_bytes(b"not an archive")
    entries_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(
        entries_df.filter(warc.is_gap()), "offset", "length", "record_type"
    ) == [
        (0, 14, warc.QUARANTINED),
        (len(records[1]), 50, warc.QUARANTINED),
    ]
    assert [
        payload
        for _, payload in collect_sorted_rows(
            entries_df.filter(~warc.is_gap()), "offset", "payload"
        )
    ] == [BLOCKS[1], BLOCKS[4]]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        collect_sorted_rows(
            warc.read_archives(
                warc.write_archives(
                    create_df(spark, PAGES_SCHEMA, []), str(tmp_path), CAPTURED_AT
                )
            )
        )
        == []
    )


def test_archived_pages_match_equivalent_sql(spark, small_dir):
    assert_matches_sql(
        queries.archived_pages(spark, small_dir), queries.archived_pages, small_dir
    )
