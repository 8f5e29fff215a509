import random
import shutil

import pytest

from fleettune.sources import store as store_module
from fleettune.sources.store import REMOVED, Store
from tests.support import collect_sorted_rows, create_df

CHANGES_SCHEMA = f"k long, v string, {REMOVED} boolean"


def test_readers_see_previous_snapshot_until_draft_is_published(spark, store):
    with store.publish() as draft:
        draft.replace("t", spark.range(1))
    previous_df = store.read("t")
    with store.publish() as draft:
        draft.replace("t", spark.range(5, 7))
        assert collect_sorted_rows(draft.read("t")) == [(5,), (6,)]
        assert collect_sorted_rows(store.read("t")) == [(0,)]
    assert collect_sorted_rows(store.read("t")) == [(5,), (6,)]
    assert collect_sorted_rows(previous_df) == [(0,)]


def test_failed_draft_publishes_nothing(spark, store):
    with pytest.raises(OSError), store.publish() as draft:
        draft.replace("t", spark.range(1))
        draft.marks["done"] = True
        raise OSError("made-up failure")
    assert (
        store.current().number,
        store.current().table_names(),
        store.current().marks,
    ) == (0, [], {})


def test_append_keeps_existing_rows_and_rejects_schema_mismatch(spark, store):
    for _ in range(2):
        with store.publish() as draft:
            draft.append("t", spark.range(1))
    assert collect_sorted_rows(store.read("t")) == [(0,), (0,)]
    with pytest.raises(ValueError), store.publish() as draft:
        draft.append("t", spark.range(1).toDF("other"))


def test_upserts_match_dict_semantics_across_compactions(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FAN_IN", 2)
    rng, expected = random.Random(1), {}
    for step in range(9):
        changes = [
            (key, f"v{step}", rng.random() < 0.3)
            for key in rng.sample([None, *range(8)], 4)
        ]
        with store.publish() as draft:
            draft.upsert("t", create_df(spark, CHANGES_SCHEMA, changes), ["k"])
        expected.update(
            {key: None if removed else value for key, value, removed in changes}
        )
        assert dict(collect_sorted_rows(store.read("t"))) == {
            key: value for key, value in expected.items() if value
        }
        assert len(store.current().paths("t")) == 1 + step.bit_count()


def test_appends_are_compacted_without_rewriting_base_directory(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "FAN_IN", 2)
    base_paths = set()
    with store.publish() as draft:
        for number in range(7):
            draft.append(
                "t", spark.range(number, number + 1, numPartitions=1), order=["id"]
            )
            base_paths.add(draft.paths("t")[0])
    assert collect_sorted_rows(store.read("t")) == [(number,) for number in range(7)]
    assert (len(store.current().paths("t")), len(base_paths)) == (3, 1)


def test_current_finds_latest_version_and_drop_removes_marks(spark, store):
    for version in range(1, 40):
        with store.publish() as draft:
            draft.drop(f"mark{version - 1}")
            draft.marks[f"mark{version}"] = True
        assert Store(spark, store.root).current().marks == {f"mark{version}": True}


def test_key_lookup_is_null_safe_and_returns_only_current_rows(spark, store):
    with store.publish() as draft:
        draft.upsert(
            "t",
            create_df(
                spark, "k long, v string", [(None, "a"), (1, "a"), (2, "a"), (3, "a")]
            ),
            ["k"],
        )
        draft.upsert(
            "t",
            create_df(spark, CHANGES_SCHEMA, [(None, "b", False), (2, None, True)]),
            ["k"],
        )
    keys_df = create_df(spark, "k long", [(None,), (1,), (1,), (2,)])
    assert collect_sorted_rows(store.current().read("t", matching=keys_df)) == [
        (None, "b"),
        (1, "a"),
    ]


def test_declare_creates_empty_table_and_preserves_existing_rows(spark, store):
    df = create_df(spark, "k long, v string", [(1, "a")])
    store.declare("t", df.schema, ["k"])
    assert (store.read("t").columns, collect_sorted_rows(store.read("t"))) == (
        ["k", "v"],
        [],
    )
    with store.publish() as draft:
        draft.upsert("t", df, ["k"])
    store.declare("t", df.schema, ["k"])
    assert collect_sorted_rows(store.read("t")) == [(1, "a")]


def test_concurrent_drafts_merge_unless_they_conflict(store):
    with store.publish() as outer, store.publish() as inner:
        outer.marks["a"], inner.marks["b"] = 1, 2
    assert store.current().marks == {"a": 1, "b": 2}
    with pytest.raises(
        RuntimeError
    ), store.publish() as outer, store.publish() as inner:
        outer.marks["a"], inner.marks["a"] = 3, 4
    assert store.current().marks == {"a": 4, "b": 2}


def test_copied_store_reads_its_own_files(spark, tmp_path):
    with Store(spark, tmp_path / "original").publish() as draft:
        draft.replace("t", spark.range(2))
        draft.link("same", draft.paths("t"), draft.read("t").schema)
    copied_store = Store(
        spark, shutil.copytree(tmp_path / "original", tmp_path / "copy")
    )
    for name in ("t", "same"):
        assert collect_sorted_rows(copied_store.read(name)) == [(0,), (1,)]
        assert all("/copy/" in path for path in copied_store.read(name).inputFiles())
