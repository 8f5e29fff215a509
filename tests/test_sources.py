import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fleettune.sources import scratch
from fleettune.sources.exports import (
    VIEWS,
    good_lines,
    validate_lines,
    filter_latest_capture,
)
from fleettune.sources.formats import FORMATS, read_export, write_export
from fleettune.sources.ingest import QUARANTINE, ingest_exports, read_stored_lines
from fleettune.sources.loads import apply_in_loads
from fleettune.sources.store import Draft
from fleettune.sources.tables import read_table
from tests.support import (
    NOON,
    collect_sorted_rows,
    make_export_rows,
    create_df,
    append_table_file,
    collect_rows,
    physical_plan,
    table,
)

# Synthetic free_space payloads, most of them deliberately invalid, mapped to their expected validation outcome.
PAYLOAD_OUTCOMES = {
    '{"tablespace_name":"A","bytes":1}': "loaded",
    ' {\n"bytes" : null , "tablespace_name":"A"}\t': "loaded",
    '{"tablespace_nam\\u0065":"A\\n"}': "loaded",
    '{"tablespace_name":"","bytes":-9223372036854775808}': "loaded",
    '{"tablespace_name":"A","bytes":"x","bytes":2}': "loaded",
    '{"tablespace_name":"A","extra":{"k":1,"k":[2]},"_seal":"1"}': "loaded",
    '{"tablespace_name":"{"}': "loaded",
    "{}": "missing_field",
    '{"TABLESPACE_NAME":"A"}': "missing_field",
    '{"tablespace_name":"A","tablespace_name":null}': "missing_field",
    '{"bytes":"x"}': "missing_field",
    '{"inner":{"tablespace_name":"A"}}': "missing_field",
    '{"tablespace_name":5}': "wrong_type",
    '{"tablespace_name":true}': "wrong_type",
    '{"tablespace_name":["A"]}': "wrong_type",
    '{"tablespace_name":{"k":1,"k":2}}': "wrong_type",
    '{"tablespace_name":"A","bytes":"1"}': "wrong_type",
    '{"tablespace_name":"A","bytes":1.0}': "wrong_type",
    '{"tablespace_name":"A","bytes":1e2}': "wrong_type",
    '{"tablespace_name":"A","bytes":9223372036854775808}': "wrong_type",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    "7": "malformed",
    '"text"': "malformed",
    '[{"tablespace_name":"A"}]': "malformed",
    '{"tablespace_name":"A"': "malformed",
    '{"tablespace_name":"A",}': "malformed",
    '{"tablespace_name":"A"} x': "malformed",
    '{"tablespace_name":"A"}]': "malformed",
    '{"tablespace_name":"A"},{"tablespace_name":"B"}': "malformed",
    '{"tablespace_name":"A"}{"tablespace_name":"B"}': "malformed",
    "{'tablespace_name':'A'}": "malformed",
    '{"tablespace_name":"A","bytes":01}': "malformed",
    '{"tablespace_name":"A","extra":NaN}': "malformed",
    '{"tablespace_name":"A","extra":"\\q"}': "malformed",
    '{"tablespace_name":"raw\ttab"}': "malformed",
    '{"tablespace_name":"A","bytes":"x\t}': "malformed",
}
# Synthetic values that CSV and JSON writers often fail to round-trip.
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a""b',
        '",',
        "a,b",
        "\\",
        '\\"',
        "a\\",
        "\\N",
        "null",
        "#x",
        "\t",
    ],
    *["\n", "\r", "\r\n", "a\r\nb", "\x00", "\ufeffa", "\u2028", "é𝒳", "x" * 70_000],
]


def test_validate_lines_assigns_expected_outcomes(spark):
    lines = [
        {"export_id": n, "view_name": "free_space", "payload": text}
        for n, text in enumerate(PAYLOAD_OUTCOMES)
    ]
    assert (
        dict(
            collect_rows(
                validate_lines(table(spark, "view_exports", lines)),
                "payload",
                "outcome",
            )
        )
        == PAYLOAD_OUTCOMES
    )


def expected_parse_result(payload: str) -> tuple:
    """Parse a free_space payload with Python's JSON parser and return its outcome, plus its fields if loaded."""
    try:
        document = json.loads(payload, parse_constant=int)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return ("malformed",)
    name = document.get("tablespace_name")
    size = document.get("bytes")
    if name is None:
        return ("missing_field",)
    has_valid_types = isinstance(name, str) and (
        size is None or (type(size) is int and -(2**63) <= size < 2**63)
    )
    return ("loaded", name, size) if has_valid_types else ("wrong_type",)


@pytest.mark.parametrize("views", [["free_space"], list(VIEWS)])
def test_validation_of_fuzzed_payloads_matches_strict_json_parser(spark, views):
    # Fuzz well-formed payloads with random insertions, replacements and deletions.
    rng, payloads = random.Random(11), set()
    fragments = [
        *'{}[]",:\\ \t\n-.e05é',
        "",
        "null",
        "true",
        '\\"',
        "\\u00e4",
        '"bytes":',
        '"x":1,',
        '",',
        '"s_"',
    ]
    well_formed = [
        text for text, outcome in PAYLOAD_OUTCOMES.items() if outcome != "malformed"
    ]
    while len(payloads) < 40_000:
        text = rng.choice(well_formed)
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(fragments)
                + text[pos + rng.choice([0, 0, 1, 2]) :]
            )
        payloads.add(text)
    lines = [
        {"export_id": n, "view_name": "free_space", "payload": text}
        for n, text in enumerate(payloads)
    ]
    validated_df = validate_lines(table(spark, "view_exports", lines), views)
    results = {
        text: (outcome, *fields) if outcome == "loaded" else (outcome,)
        for text, outcome, *fields in collect_rows(
            validated_df, "payload", "outcome", "tablespace_name", "bytes"
        )
    }
    assert {
        text: result
        for text, result in results.items()
        if result != expected_parse_result(text)
    } == {}


def test_unknown_view_takes_precedence_over_malformed_payload(spark):
    lines = [
        {"export_id": n, "view_name": view, "payload": "{"}
        for n, view in enumerate([None, "SEGMENTS", "pools"])
    ]
    assert (
        collect_rows(validate_lines(table(spark, "view_exports", lines)), "outcome")
        == [("unknown_view",)] * 3
    )


def test_good_lines_are_typed_and_deduplicated(spark):
    costs = [3, 0.25, 1e300, 10**25, "3"]
    lines = make_export_rows(
        "missing_stats",
        [{"group_handle": 1, "avg_total_user_cost": cost} for cost in costs],
    )
    valid_df = good_lines(table(spark, "view_exports", lines + lines), "missing_stats")
    assert collect_sorted_rows(valid_df, "export_id", "avg_total_user_cost") == [
        (1, 3.0),
        (2, 0.25),
        (3, 1e300),
        (4, 1e25),
    ]


def test_filtered_plan_parses_payload_once_and_pushes_down_view_filter(spark, tiny_dir):
    usage_df = good_lines(
        spark.read.parquet(f"{tiny_dir}/view_exports.parquet"), "index_usage"
    )
    plan = physical_plan(usage_df.filter("database_id = 1 AND user_seeks > 0"))
    assert plan.count("from_json(") == 1
    assert "EqualTo(view_name,index_usage)" in plan


def test_invalid_lines_count_toward_latest_capture(spark):
    valid = make_export_rows("free_space", [{"tablespace_name": "A"}])
    lines = [
        *valid,
        {**valid[0], "export_id": 2, "instance_id": 2},
        {"export_id": 3, "captured_at": NOON + timedelta(1)},
    ]
    assert collect_rows(
        good_lines(
            filter_latest_capture(table(spark, "view_exports", lines)), "free_space"
        ),
        "export_id",
    ) == [(2,)]


def test_ingest_is_idempotent_across_failures_and_reruns(spark, store, monkeypatch):
    first_batch = make_export_rows(
        "free_space", [{"tablespace_name": "A", "bytes": 5}, {"bytes": 5}]
    )
    second_batch = make_export_rows(
        "segments", [{"schema_name": "s", "segment_name": "t"}], first_id=3
    )
    ingest_exports(store, table(spark, "view_exports", first_batch + first_batch))

    original_append_by = Draft.append_by

    def fail_after_writing(*args, **kwargs):
        original_append_by(*args, **kwargs)
        raise OSError("made-up failure")

    all_exports_df = table(spark, "view_exports", first_batch + second_batch)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Draft, "append_by", fail_after_writing)
        ingest_exports(store, all_exports_df)
    assert store.read("segments").isEmpty()

    ingest_exports(store, all_exports_df)
    ingest_exports(store, all_exports_df)
    assert store.current().number == 2
    outcomes = collect_sorted_rows(
        read_stored_lines(store.current()), "export_id", "outcome"
    )
    assert outcomes == [(1, "loaded"), (2, "missing_field"), (3, "loaded")]
    assert collect_rows(store.read("free_space"), "tablespace_name", "bytes") == [
        ("A", 5)
    ]
    assert collect_rows(store.read(QUARANTINE), "payload") == [('{"bytes": 5}',)]


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_preserves_values(spark, tmp_path, file_format):
    timestamps = [datetime(2025, 3, 9, 2, 30, 0, 1), datetime(1999, 12, 31), None]
    rng = random.Random(12)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_TEXTS[1:-1], k=rng.randrange(2, 6)))
        for _ in range(5000)
    ]
    rows = [
        (text, n, timestamps[n % 3], text)
        for n, text in enumerate(EDGE_CASE_TEXTS + random_texts)
    ]
    source_df = create_df(
        spark, "first string, n long, time timestamp_ntz, last string", rows
    )
    write_export(source_df, str(tmp_path / "export"), file_format)
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path / "export"), file_format, source_df.schema)
    ) == collect_sorted_rows(source_df)


@pytest.mark.parametrize("text", ["b,a\n1,2\n", "a,b\n1,many\n"])
def test_csv_schema_mismatch_raises(spark, tmp_path, text):
    (tmp_path / "export.csv").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_export(
            spark, str(tmp_path / "export.csv"), "csv", "a long, b long"
        ).collect()


def test_loads_cover_each_row_once_and_resume_after_failure(spark, tmp_path, store):
    def append_and_read(ids):
        append_table_file(
            tmp_path,
            "statement_log",
            [{"statement_id": n, "received_at": NOON + timedelta(n)} for n in ids],
        )
        return read_table(spark, str(tmp_path), "statement_log")

    attempted_loads = []

    def record_load(draft, load_df):
        attempted_loads.append(
            [
                statement_id
                for (statement_id,) in collect_sorted_rows(load_df, "statement_id")
            ]
        )
        if len(attempted_loads) == 2:
            raise OSError("made-up failure")

    with pytest.raises(OSError):
        apply_in_loads(store, "progress", append_and_read(range(10)), record_load)
    apply_in_loads(store, "progress", append_and_read([-50, -40]), record_load, loads=2)
    assert attempted_loads == [
        [0, 1, 2, 3],
        [4, 5, 6],
        [4, 5, 6],
        [7, 8, 9],
        [-50],
        [-40],
    ]


def test_rows_with_same_timestamp_are_split_across_loads(spark, tmp_path, store):
    append_table_file(
        tmp_path, "statement_log", [{"statement_id": n} for n in range(60)]
    )
    sizes = []
    apply_in_loads(
        store,
        "progress",
        read_table(spark, str(tmp_path), "statement_log"),
        lambda _, load_df: sizes.append(load_df.count()),
    )
    assert (len(sizes), sum(sizes)) == (3, 60) and min(sizes) > 0


@pytest.mark.parametrize(
    "files, expected",
    [
        ([[0, 0, 1], [8, 2], [4, None], [None], []], [[0, 0, 1, 2], [4], [8]]),
        ([[0], [8]], [[0], [], [8]]),
        ([[None], [None]], [[None, None], [], []]),
        ([[]], [[], [], []]),
    ],
)
def test_loads_are_split_by_time_regardless_of_file_layout(
    spark, tmp_path, store, files, expected
):
    def make_statement(day):
        return {
            "statement_id": day,
            "received_at": None if day is None else NOON + timedelta(day),
        }

    data_dir, loads = tmp_path / "in put+", []
    for days in files:
        append_table_file(data_dir, "statement_log", map(make_statement, days))
    log_df = read_table(spark, str(data_dir), "statement_log")
    apply_in_loads(
        store,
        "progress",
        log_df,
        lambda _, load_df: loads.append(
            [n for (n,) in collect_sorted_rows(load_df, "statement_id")]
        ),
    )
    assert loads == expected


def test_scratch_uses_configured_directory_and_staging_cleans_up(spark):
    scratch_root = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    assert Path(scratch.new_scratch_path(spark, "test")).parent == scratch_root
    paths_before = set(scratch_root.iterdir())
    with scratch.staged(spark, spark.range(3)) as staged_df:
        assert collect_sorted_rows(staged_df) == [(0,), (1,), (2,)]
        assert set(scratch_root.iterdir()) > paths_before
    assert set(scratch_root.iterdir()) == paths_before


def test_scratch_root_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
