"""Tests for table publishing and temporary workspaces."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from callsweep.sinks.store import TableStore
from callsweep.sinks.workspace import Workspace, get_shared_folder
from tests.support import (
    snapshot_file_stats,
    collect_sorted_rows,
    collect_sorted_values,
)


def test_staged_table_is_not_visible_until_published(spark, output):
    store = TableStore(spark, output)
    part = store.stage("numbers", spark.range(3))
    with pytest.raises(KeyError):
        TableStore(spark, output).table("numbers")
    store.publish(replace=[part], notes={"step": 1})
    reopened_store = TableStore(spark, f"file://{output}/")
    assert collect_sorted_values(reopened_store.table("numbers"), "id") == [0, 1, 2]
    assert reopened_store.notes == {"step": 1}


def test_replace_preserves_existing_files_and_lists_unused_folders(spark, output):
    store = TableStore(spark, output)
    store.save(numbers=spark.range(2), other=spark.range(1))
    (old_part,) = store.parts("numbers")
    unpublished_part = store.stage("numbers", spark.range(9))
    stats_before = snapshot_file_stats(output)
    store.publish(
        replace=[store.stage("numbers", spark.range(5, 6))],
        append=[store.stage("other", spark.range(1))],
    )
    assert collect_sorted_values(store.table("numbers"), "id") == [5]
    assert collect_sorted_values(store.table("other"), "id") == [0, 0]
    assert stats_before.items() <= snapshot_file_stats(output).items()
    assert store.unused_folders() == sorted(
        store.folders_of(old_part) + store.folders_of(unpublished_part)
    )


def test_append_rejects_schema_mismatch(spark, output):
    store = TableStore(spark, output)
    store.save(numbers=spark.range(1))
    with pytest.raises(ValueError, match="cannot append"):
        store.publish(
            append=[store.stage("numbers", spark.range(1).withColumn("more", lit(1)))]
        )
    assert collect_sorted_rows(TableStore(spark, output).table("numbers")) == [(0,)]


def test_store_loads_latest_version(spark, output):
    for version in range(20):
        TableStore(spark, output).publish(notes={"number": version})
        assert TableStore(spark, output).notes == {"number": version}


def test_publish_rejects_concurrent_writer(spark, output):
    first_writer = TableStore(spark, output)
    second_writer = TableStore(spark, output)
    first_writer.publish(notes={"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.publish(notes={"writer": 2})
    assert TableStore(spark, output).notes == {"writer": 1}


@pytest.mark.parametrize("limit", [0, 2, 9])
def test_stage_split_routes_rows_to_two_tables(spark, output, limit):
    store = TableStore(spark, output)
    df = spark.range(4).withColumn("reason", lit("large"))
    store.publish(
        replace=store.stage_split(df, col("id") < limit, "good", "bad", ["reason"])
    )
    assert collect_sorted_rows(store.table("good")) == [
        (n,) for n in range(4) if n < limit
    ]
    assert collect_sorted_rows(store.table("bad")) == [
        (n, "large") for n in range(4) if n >= limit
    ]
    assert store.unused_folders() == []


def test_workspace_is_created_in_shared_folder_and_removed_on_exit(spark):
    with Workspace(spark, "trial") as workspace:
        assert workspace.keep(spark.range(3)).count() == 3
        assert Path(workspace.path).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert Path(workspace.path).exists()
    assert not Path(workspace.path).exists()


def test_discard_rejects_paths_outside_workspace(spark, tmp_path):
    workspace = Workspace(spark, "trial")
    for external_path in (
        str(tmp_path),
        f"{workspace.path}/../other",
        f"{workspace.path}-twin/a",
    ):
        with pytest.raises(ValueError):
            workspace.discard([external_path])
    assert tmp_path.exists()


def test_local_mode_reuses_one_temporary_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(*tmp_path.iterdir())
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
