"""Tests for text exports and storage scanning."""

import os
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.types import StructType

from callsweep.operators.frames import create_local_df
from callsweep.sinks.store import TableStore
from callsweep.sinks.workspace import Workspace
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import SCHEMAS, StorageLayout, get_schema
from callsweep.sources.storage_tree import Mounts, scan_storage, walk
from callsweep.sources.text_export import LOADED, load_export, read_export, write_export
from tests.support import collect_sorted_rows, collect_sorted_values

LAYOUT = StorageLayout("/media", "/media/vm", "/log", "app.log", "app.log.")


@pytest.mark.parametrize("table", SCHEMAS)
def test_export_round_trip_preserves_every_table(spark, awkward_dir, output, table):
    source_df = Dataset(spark, awkward_dir).table(table)
    write_export(source_df, output)
    loaded_df = read_export(spark, output, get_schema(table))
    assert collect_sorted_rows(loaded_df) == [
        (*row, LOADED, None) for row in collect_sorted_rows(source_df)
    ]


def test_export_round_trip_preserves_text_resembling_escape_sequences(spark, output):
    rng = Random(3)
    tokens = [
        "\\",
        "N",
        "|",
        "174",
        "134",
        "012",
        "\n",
        "\r",
        '"',
        " ",
        "\0",
        "📞",
        "NULL",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(2000)]
    rows = [("\N{BYTE ORDER MARK}first", None), ("", ""), *zip(texts[::2], texts[1::2])]
    df = create_local_df(spark, rows, "one string, other string")
    write_export(df, output)
    assert collect_sorted_rows(
        read_export(spark, output, df.schema), "one", "other"
    ) == collect_sorted_rows(df)


def test_malformed_records_are_quarantined_with_raw_line(spark, tmp_path, output):
    # Synthetic malformed lines: invalid timestamps, too few or too many fields, invalid escapes.
    malformed_lines = [
        "c|unknown",
        "d",
        r"e|\N|x",
        r"f\q|\N",
        r"g\N|\N",
        "h|2024-03-10 02:30:00+02",
    ]
    lines = ["a|2024-03-10 02:30:00.000001", r"b|\N", *malformed_lines]
    (tmp_path / "export.txt").write_text("\n".join(lines))
    store = TableStore(spark, output)
    schema = StructType.fromDDL("key string, at timestamp_ntz")
    load_export(str(tmp_path / "export.txt"), schema, store, "legs")
    assert collect_sorted_rows(store.table("legs")) == [
        ("a", datetime(2024, 3, 10, 2, 30, 0, 1)),
        ("b", None),
    ]
    assert (
        collect_sorted_values(store.table("legs_quarantine"), "raw_line")
        == malformed_lines
    )
    with pytest.raises(ValueError, match="already been loaded"):
        load_export(str(tmp_path / "export.txt"), schema, store, "legs")


def test_bulk_copy_escape_sequences_round_trip(spark, tmp_path, output):
    line = r"a\\\|\\N\b\t\n\v\f\r|t|2024-01-31 23:59:05.25|\N|"
    (tmp_path / "copy.txt").write_text(f"{line}\n")
    schema = StructType.fromDDL(
        "text string, ok boolean, at timestamp_ntz, n int, empty string"
    )
    df = read_export(spark, str(tmp_path / "copy.txt"), schema)
    timestamp = datetime(2024, 1, 31, 23, 59, 5, 250_000)
    assert collect_sorted_rows(df) == [
        ("a\\|\\N\b\t\n\v\f\r", True, timestamp, None, "", LOADED, None)
    ]
    write_export(df.select(schema.names), output)
    assert collect_sorted_values(spark.read.text(output), "value") == [line]


def make_file(path: Path, content: str = "") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)
    os.utime(path, ns=(0, 1_000_001_000))


def test_scan_finds_hidden_and_empty_files_without_following_symlinks(
    spark, tmp_path, output
):
    shared_dir = tmp_path / "shared"
    nodes_dir = tmp_path / "nodes"
    for name in ("a/.hidden", "a/_empty", "a/b/c/é *|%.wav", "vm/t/100/.msg"):
        make_file(shared_dir / "media" / name)
    make_file(shared_dir / "elsewhere" / "secret")
    (shared_dir / "media" / "link").symlink_to(shared_dir / "elsewhere")
    make_file(nodes_dir / "one" / "log" / "app.log.1", "abc")
    make_file(nodes_dir / "one" / "etc" / "app.log.1")
    (nodes_dir / "one" / "log" / "app.log.2").symlink_to("app.log.1")

    store = TableStore(spark, output)
    scan_storage(store, Mounts(str(shared_dir), str(nodes_dir)), LAYOUT)
    modified_at = datetime(1970, 1, 1, 0, 0, 1, 1)
    assert collect_sorted_rows(store.table("media_files")) == [
        (f"/media/{name}", 0, modified_at)
        for name in ("a/.hidden", "a/_empty", "a/b/c/é *|%.wav")
    ]
    assert collect_sorted_rows(store.table("voicemail_files")) == [
        ("/media/vm/t/100", ".msg", 0, modified_at)
    ]
    log_rows = collect_sorted_rows(store.table("log_files"))
    assert log_rows[0] == ("one", "/log", "app.log.1", True, 3, modified_at)
    assert [row[:4] for row in log_rows[1:]] == [("one", "/log", "app.log.2", False)]
    for name in ("media_files", "voicemail_files", "log_files"):
        assert store.table(name).schema == get_schema(name)
    assert store.table("scan_errors").isEmpty()


def test_node_scan_traverses_only_the_log_directory_path(
    spark, tmp_path, output, monkeypatch
):
    visited_paths = []

    def walk_spy(*args):
        entries_df = walk(*args)
        visited_paths.extend(collect_sorted_values(entries_df, "path"))
        return entries_df

    monkeypatch.setattr("callsweep.sources.storage_tree.walk", walk_spy)
    node_dir = tmp_path / "nodes" / "one"
    for name in (
        "usr/lib/x",
        "var/cache/y",
        "var/log/other",
        "var/log/switch/switch.log.1",
    ):
        make_file(node_dir / name)
    (tmp_path / "var/lib/switch").mkdir(parents=True)
    scan_storage(TableStore(spark, output), Mounts(str(tmp_path), str(node_dir.parent)))
    expected_paths = (
        "",
        "var",
        "var/log",
        "var/log/switch",
        "var/log/switch/switch.log.1",
    )
    assert visited_paths == [str(node_dir / path) for path in expected_paths]


def test_walk_handles_non_utf8_directory_name(spark, tmp_path):
    make_file(tmp_path / os.fsdecode(b"caf\xe9") / "a.wav", "abc")
    with Workspace(spark, "trial") as workspace:
        files_df = walk(spark, [str(tmp_path)], workspace).filter("kind = 'file'")
        actual_rows = collect_sorted_rows(files_df, "path", "size_bytes", "error")
    assert actual_rows == [(f"{tmp_path}/caf\N{REPLACEMENT CHARACTER}/a.wav", 3, None)]


def test_scan_reports_missing_mounts(spark, tmp_path, output):
    store = TableStore(spark, output)
    scan_storage(store, Mounts(f"{tmp_path}/shared", f"{tmp_path}/nodes"), LAYOUT)
    missing_paths = [f"{tmp_path}/nodes", f"{tmp_path}/shared/media"]
    assert collect_sorted_values(store.table("scan_errors"), "path") == missing_paths
    assert collect_sorted_rows(
        store.table("scan_errors"), "node_name", "file_path"
    ) == [
        (None, "/media"),
        ("", ""),
    ]


def test_walk_lists_all_entries_of_tree_too_large_for_one_task(spark, tmp_path):
    for i in range(2500):
        make_file(tmp_path / str(i % 50) / str(i) / "deeper" / "file")
    with Workspace(spark, "trial") as workspace:
        actual_paths = collect_sorted_values(
            walk(spark, [str(tmp_path)], workspace), "path"
        )
    assert actual_paths == sorted(map(str, tmp_path.rglob("*")))


def test_walk_lists_and_stats_small_directories_in_one_pass(spark, tmp_path):
    row_counts = []

    class CountingWorkspace(Workspace):
        def keep(self, df):
            materialized_df = super().keep(df)
            row_counts.append(materialized_df.count())
            return materialized_df

    for i in range(30):
        make_file(tmp_path / str(i % 3) / str(i), "x" * i)
    with CountingWorkspace(spark, "trial") as workspace:
        files_df = walk(spark, [str(tmp_path)], workspace).filter("kind = 'file'")
        assert collect_sorted_values(files_df, "size_bytes") == list(range(30))
    assert sum(row_counts) == row_counts[0] == 33


def test_walk_recursively_stats_all_entries_of_large_directory(spark, tmp_path):
    names = [*map(str, range(20_100)), *(f"sub{i}/deeper/file" for i in range(20))]
    for name in names:
        make_file(tmp_path / name)
        os.truncate(tmp_path / name, len(name))
    with Workspace(spark, "trial") as workspace:
        actual_rows = collect_sorted_rows(
            walk(spark, [str(tmp_path)], workspace), "path", "size_bytes", "error"
        )
    assert actual_rows == sorted(
        (str(path), path.stat().st_size, None) for path in tmp_path.rglob("*")
    )


def test_walk_uses_few_tasks_for_small_tree_despite_many_shuffle_partitions(
    spark, tmp_path, configure
):
    partition_counts = []

    class CountingWorkspace(Workspace):
        def keep(self, df):
            partition_counts.append(df.rdd.getNumPartitions())
            return super().keep(df)

    configure({"spark.sql.shuffle.partitions": 100})
    for i in range(1200):
        make_file(tmp_path / str(i), "x" * i)
    with CountingWorkspace(spark, "trial") as workspace:
        assert collect_sorted_values(
            walk(spark, [str(tmp_path)], workspace), "size_bytes"
        ) == list(range(1200))
    assert partition_counts == [1, spark.sparkContext.defaultParallelism]
