"""Tests for transactional tables and scratch directories."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from grantbook.scratch import checkpoint_folder, materialize, scratch_scope
from grantbook.sources.store import TableStore
from tests.checks import rows

SCHEMAS = {"numbers": "id bigint, label string"}


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda **options: TableStore(
        spark, str(tmp_path / "a store"), SCHEMAS, **options
    )


@pytest.fixture
def numbers(spark):
    return lambda start, end, label: spark.range(start, end, 1, 1).selectExpr(
        "id", f"'{label}' AS label"
    )


def merge(store, updates):
    store.commit({"numbers": store.stage_merge("numbers", updates, ["id"])})


def test_staged_rows_are_invisible_until_committed(open_store, numbers):
    store = open_store()
    segment = store.stage("numbers", numbers(0, 2, "a"))
    assert rows(open_store().read("numbers")) == []
    assert open_store().unused_segments() == [segment]

    store.commit({"numbers": [segment]}, {"note": "é"})
    assert rows(open_store().read("numbers")) == [(0, "a"), (1, "a")]
    assert open_store().marks == {"note": "é"}
    assert open_store().unused_segments() == []


def test_merge_rewrites_only_affected_segments(open_store, numbers):
    store = open_store()
    merge(store, numbers(0, 2, "a"))
    merge(store, numbers(2, 4, "b"))
    first_segment, second_segment = store.segments("numbers")
    pre_merge_df = store.read("numbers")

    merge(store, numbers(3, 5, "c"))
    assert rows(store.read("numbers")) == [
        (0, "a"),
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "c"),
    ]
    assert first_segment in store.segments("numbers") and store.unused_segments() == [
        second_segment
    ]
    assert rows(pre_merge_df) == [(0, "a"), (1, "a"), (2, "b"), (3, "b")]


def test_compacts_only_small_segments(open_store, numbers):
    store = open_store(max_segments=3, segment_rows=100)
    merge(store, numbers(6, 100, "large"))
    (large_segment,) = store.segments("numbers")
    for start in range(6):
        merge(store, numbers(start, start + 1, "a"))
        assert (
            large_segment in store.segments("numbers")
            and len(store.segments("numbers")) <= 1 + 3
        )
    assert rows(store.read("numbers"), "id") == [(n,) for n in range(100)]


@pytest.mark.parametrize("key", [["id"], ["id", "label"]])
def test_upsert_reads_and_rewrites_small_fraction_of_large_table(
    open_store, numbers, key
):
    store = open_store(placed_by=key)
    store.commit(
        {"numbers": store.stage_merge("numbers", numbers(0, 200_000, "a"), key)}
    )
    for updated_id in (5, 77_777, 5, 199_999):
        store = open_store(placed_by=key)
        updates = numbers(updated_id, updated_id + 1, "a")
        assert store.read_near("numbers", updates).count() < 11_000
        before, after = store.segments("numbers"), store.stage_merge(
            "numbers", updates, key
        )
        assert (
            store.read(
                "numbers", [segment for segment in after if segment not in before]
            ).count()
            < 11_000
        )
        store.commit({"numbers": after})
    assert rows(store.read("numbers"), "count(*)", "count(DISTINCT id)") == [
        (200_000, 200_000)
    ]


def test_copied_store_uses_its_own_files(spark, open_store, numbers, tmp_path):
    merge(open_store(), numbers(0, 1, "a"))
    copied_store = TableStore(
        spark, str(shutil.copytree(tmp_path / "a store", tmp_path / "backup")), SCHEMAS
    )
    assert rows(copied_store.read("numbers")) == [(0, "a")]
    assert (
        "/backup/" in copied_store.segments("numbers")[0]
        and copied_store.unused_segments() == []
    )


def test_second_concurrent_writer_fails_to_commit(open_store, numbers):
    first_writer = open_store()
    second_writer = open_store()
    merge(first_writer, numbers(0, 1, "winner"))
    with pytest.raises(FileExistsError):
        merge(second_writer, numbers(0, 1, "loser"))
    assert rows(open_store().read("numbers")) == [(0, "winner")]


def test_materialize_does_not_overwrite_existing_output(numbers, tmp_path):
    existing_df = materialize(numbers(0, 1, "kept"), str(tmp_path / "out"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        materialize(numbers(0, 1, "other"), str(tmp_path / "out"))
    assert rows(existing_df) == [(0, "kept")]


def test_scratch_scope_cleans_up_only_its_own_tables(spark, numbers):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(numbers(0, 1, "a")))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(numbers(0, 1, "b")))
        assert scoped_file.is_relative_to(urlparse(checkpoint_folder(spark)).path)
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_uses_fallback_without_setting_checkpoint_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert Path(
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
    ).is_dir()
