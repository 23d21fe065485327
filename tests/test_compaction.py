"""Tests for small-file compaction of tables partitioned by day."""

from datetime import date

import pytest

from callsweep.cli import main
from callsweep.jobs.compaction import compact_day_partitions
from callsweep.jobs.survivors import stage_by_day
from callsweep.operators.frames import create_local_df
from callsweep.sinks.store import TableStore
from callsweep.sources.schemas import FAX_FILES, SCHEMAS
from tests.support import days_ago, snapshot_file_stats, collect_sorted_rows

BUSY = days_ago(1)
QUIET = days_ago(2)
LONE = days_ago(3)
LOAD_BATCHES = [
    [BUSY, BUSY, BUSY, QUIET, LONE, None],
    [BUSY, QUIET, QUIET, None],
    [BUSY],
]


@pytest.fixture
def store(spark, output):
    """Load three fax batches with an undeclared column. Rows within a day are duplicates."""
    store = TableStore(spark, output)
    schema = f"{SCHEMAS[FAX_FILES.name]}, part string"
    for timestamps in LOAD_BATCHES:
        rows = [(str(ts), "a", ts, None, "rx", "", "further") for ts in timestamps]
        store.publish(
            append=[
                stage_by_day(store, FAX_FILES, create_local_df(spark, rows, schema))
            ]
        )
    return store


def get_fax_folders(store):
    return {
        folder
        for part in store.parts(FAX_FILES.name)
        for folder in store.folders_of(part)
    }


def test_compaction_merges_small_folders_and_skips_large_or_single_ones(
    spark, store, output
):
    rows = collect_sorted_rows(store.table(FAX_FILES.name))
    original_folders = get_fax_folders(store)
    assert collect_sorted_rows(compact_day_partitions(store, small_rows=3)) == [
        ("fax_files", None, 2, 1, 2),
        ("fax_files", date(2024, 12, 30), 2, 1, 3),
        ("fax_files", date(2024, 12, 31), 3, 2, 2),
    ]
    reopened = TableStore(spark, output)
    assert collect_sorted_rows(reopened.table(FAX_FILES.name)) == rows
    unchanged = sorted(
        folder.rpartition("=")[2]
        for folder in original_folders & get_fax_folders(reopened)
    )
    assert unchanged == ["2024-12-29", "2024-12-31"]
    assert len(get_fax_folders(reopened)) == 5

    file_stats = snapshot_file_stats(output)
    assert compact_day_partitions(reopened, small_rows=3).isEmpty()
    assert snapshot_file_stats(output) == file_stats


def test_failed_compaction_leaves_table_unchanged_and_retry_succeeds(
    spark, store, output, monkeypatch
):
    def fail_publish(*_, **__):
        raise OSError("failure made up for the test")

    rows = collect_sorted_rows(store.table(FAX_FILES.name))
    original_folders = get_fax_folders(store)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "publish", fail_publish)
        compact_day_partitions(store)
    assert get_fax_folders(TableStore(spark, output)) == original_folders
    for _ in range(2):
        assert main(["compact", "--output", output], spark) == 0
        assert len(get_fax_folders(TableStore(spark, output))) == 4
    assert collect_sorted_rows(TableStore(spark, output).table(FAX_FILES.name)) == rows


def test_compaction_rejects_output_without_day_partitioned_tables(spark, output):
    assert main(["compact", "--output", output], spark) == 2
