"""Tests for warehouse commits and scratch space staging."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from hireloom import scratch
from hireloom.sinks.warehouse import Append, Replace, Upsert, Warehouse
from tests.comparison import collect_sorted_rows
from tests.failures import Stopped, stopping_before_commit


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key int, value string")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_committed_changes_are_visible_to_new_reader(spark, warehouse, frame):
    warehouse.commit(
        {
            "a": Replace(frame((1, "old"), (2, "old"), (None, "old"))),
            "b": Append(frame((1, "x"))),
        }
    )
    warehouse.commit(
        {"a": Upsert(frame((2, None), (3, "new"), (None, "new")), ["key"])},
        {"batch": 7},
    )
    warehouse.commit({"b": Append(frame((1, "x")))})

    reader = Warehouse(spark, warehouse.root)
    assert (reader.version, reader.progress) == (3, {"batch": 7})
    assert collect_sorted_rows(reader.read("a")) == [
        (None, "new"),
        (1, "old"),
        (2, None),
        (3, "new"),
    ]
    assert collect_sorted_rows(reader.read("b")) == [(1, "x"), (1, "x")]


def test_interrupted_commit_has_no_effect_and_reader_keeps_snapshot(
    spark, warehouse, frame
):
    warehouse.replace({"a": frame((1, "first"))})
    snapshot_df = warehouse.read("a")
    with stopping_before_commit(), pytest.raises(Stopped):
        warehouse.replace({"a": frame((1, "lost")), "b": frame()})
    assert Warehouse(spark, warehouse.root).names == {"a"}
    warehouse.replace({"a": frame((1, "second"))})
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(warehouse.read("a")),
    ) == ([(1, "first")], [(1, "second")])


def test_rejects_commit_from_stale_writer(spark, warehouse, frame):
    Warehouse(spark, warehouse.root).replace({"a": frame((1, "theirs"))})
    with pytest.raises(FileExistsError):
        warehouse.replace({"a": frame((1, "ours"))})
    assert collect_sorted_rows(Warehouse(spark, warehouse.root).read("a")) == [
        (1, "theirs")
    ]


def test_staging_uses_checkpoint_dir_and_cleans_up_only_its_own_scope(spark, frame):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = scratch.stage(frame((1, "a")), "kept")
    with scratch.scratch_scope(spark):
        scratch.stage(frame((2, "b")), "passing")
        assert list(checkpoint_dir.rglob("passing-*"))
    assert not list(checkpoint_dir.rglob("passing-*"))
    assert all(str(checkpoint_dir) in file for file in retained_df.inputFiles())
    assert collect_sorted_rows(retained_df) == [(1, "a")]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
