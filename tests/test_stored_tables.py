"""Tests for purges that use persisted state: partitions, ledgers, totals and archives."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from callsweep.jobs.archive import archive_expired, restore_archived
from callsweep.jobs.daily import LEDGER, purge_survivors
from callsweep.jobs.partitioned import purge_partitioned_cdr
from callsweep.jobs.survivors import stage_by_day, stage_survivors
from callsweep.jobs.usage import TOTALS, roll_up_and_purge
from callsweep.operators.purge import Purge
from callsweep.plans.retention import Policy
from callsweep.plans.scope import INCLUDE
from callsweep.presets import AS_OF
from callsweep.sinks.store import TableStore
from callsweep.sources.dataset import Dataset, LatestTables
from callsweep.sources.schemas import CDR, DAY_COLUMN
from tests.support import (
    ONE_MICROSECOND,
    days_ago,
    snapshot_file_stats,
    collect_sorted_rows,
    collect_sorted_values,
)

LEGS = [
    ("ancient", "a", days_ago(300), "/rec", "ancient.wav", "local", None, None, 10),
    ("orphan", "gone", days_ago(200)),
    ("old", "a", days_ago(100), "/rec", "old.wav", "local", None, None, 20),
    ("old", "a", days_ago(100), "/rec", "old.wav", "local", None, None, 20),
    ("edge", "b", days_ago(90), None, None, "local", None, None, -1),
    (
        "next",
        "b",
        days_ago(90) + ONE_MICROSECOND,
        "/rec",
        "next.wav",
        "local",
        None,
        None,
        40,
    ),
    ("young", "a", days_ago(1)),
    ("undated", "a", None),
]


@pytest.fixture
def dataset(spark, tables):
    return Dataset(
        spark, tables(domains=[("a", "a.test"), ("b", "b.test")], xml_cdr=LEGS)
    )


@pytest.fixture
def by_day(spark, dataset, output):
    store = TableStore(spark, output)
    store.publish(replace=[stage_by_day(store, CDR, dataset.table(CDR.name))])
    return store


@pytest.fixture(params=["whole", "by day"])
def store(request, spark, output):
    """Return an empty store or one preloaded with call records partitioned by day."""
    if request.param == "by day":
        return request.getfixturevalue("by_day")
    return TableStore(spark, output)


def get_day_partition_folders(store):
    folders = (
        folder for part in store.parts(CDR.name) for folder in store.folders_of(part)
    )
    return {folder.rpartition("=")[2]: folder for folder in folders}


def collect_live_keys(store):
    return collect_sorted_values(store.table(CDR.name), CDR.key)


def stage_purge(dataset, store, retention_days):
    purge = Purge.by_policy(LatestTables(store, dataset), Policy(retention_days), AS_OF)
    return stage_survivors(purge, CDR, store)


def test_purge_drops_or_rewrites_only_affected_partitions(dataset, by_day):
    folders_before = get_day_partition_folders(by_day)
    stats_before = snapshot_file_stats(by_day.root)
    by_day.publish(replace=stage_purge(dataset, by_day, 90))
    folders_after = get_day_partition_folders(by_day)
    dropped_days = {"2024-03-07", "2024-09-23"}
    rewritten_days = {"2024-10-03"}
    assert folders_before.keys() - folders_after.keys() == dropped_days
    assert {
        day for day in folders_after if folders_after[day] != folders_before[day]
    } == rewritten_days
    assert stats_before.items() <= snapshot_file_stats(by_day.root).items()
    assert by_day.unused_folders() == sorted(
        folders_before[day] for day in dropped_days | rewritten_days
    )
    expected_df = Purge.by_policy(dataset, Policy(90), AS_OF).survivors(CDR)
    assert collect_sorted_rows(
        by_day.table(CDR.name).drop(DAY_COLUMN)
    ) == collect_sorted_rows(expected_df)
    assert stage_purge(dataset, by_day, 90) == by_day.parts(CDR.name)


def test_partitions_after_cutoff_are_not_read(dataset, by_day):
    for path in snapshot_file_stats(get_day_partition_folders(by_day)["2024-12-31"]):
        with open(path, "w") as file:
            file.write("damage made up for the test")
    purge_survivors(dataset, by_day, Policy(90), AS_OF, [CDR])
    assert by_day.table("media_manifest").count() == 3
    assert "2024-09-23" not in get_day_partition_folders(by_day)


def test_purge_interrupted_before_publish_preserves_all_rows(spark, dataset, by_day):
    stage_purge(dataset, by_day, 0)
    assert collect_live_keys(TableStore(spark, by_day.root)) == sorted(
        leg[0] for leg in LEGS
    )


def test_purge_covers_all_parts_of_appended_partition(dataset, by_day):
    by_day.publish(append=[stage_by_day(by_day, CDR, dataset.table(CDR.name))])
    by_day.publish(replace=stage_purge(dataset, by_day, 90))
    assert collect_live_keys(by_day) == sorted(
        ["next", "orphan", "undated", "young"] * 2
    )


def test_table_from_previous_run_is_purged_without_deleting_files(
    spark, dataset, output
):
    purge_partitioned_cdr(spark, dataset.folder, policy=Policy(150), output=output)
    stats_before = snapshot_file_stats(output)
    assert collect_sorted_rows(
        purge_partitioned_cdr(spark, dataset.folder, output=output)
    ) == [
        (None, 1, 1, "untouched"),
        (date(2024, 6, 15), 1, 1, "untouched"),
        (date(2024, 9, 23), 2, 0, "dropped"),
        (date(2024, 10, 3), 2, 1, "rewritten"),
        (date(2024, 12, 31), 1, 1, "untouched"),
    ]
    assert stats_before.items() <= snapshot_file_stats(output).items()
    manifest_df = TableStore(spark, output).table("media_manifest")
    assert collect_sorted_values(manifest_df, "row_uuid") == ["ancient", "old", "old"]


def test_table_created_in_same_run_has_only_survivors_on_disk(spark, dataset):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())
    purge_partitioned_cdr(spark, dataset.folder)
    (run_dir,) = set(checkpoint_dir.iterdir()) - existing_dirs
    on_disk_df = spark.read.parquet(str(run_dir / CDR.name), recursiveFileLookup=True)
    assert collect_sorted_values(on_disk_df, CDR.key) == [
        "next",
        "orphan",
        "undated",
        "young",
    ]


def test_daily_runs_accumulate_manifests_and_are_idempotent(dataset, store):
    tomorrow = AS_OF + timedelta(days=1)
    for as_of in (AS_OF, tomorrow):
        purge_survivors(dataset, store, Policy(90), as_of)
    stats_before = snapshot_file_stats(store.root)
    purge_survivors(dataset, store, Policy(90), tomorrow)
    assert snapshot_file_stats(store.root) == stats_before
    assert collect_live_keys(store) == ["orphan", "undated", "young"]
    assert collect_sorted_values(store.table("media_manifest"), "row_uuid") == [
        "ancient",
        "next",
        "old",
        "old",
    ]
    assert collect_sorted_rows(store.table(LEDGER)) == [
        (date(2025, 1, 1), "xml_cdr", "a", 3, days_ago(100)),
        (date(2025, 1, 1), "xml_cdr", "b", 1, days_ago(90)),
        (date(2025, 1, 2), "xml_cdr", "b", 1, days_ago(90) + ONE_MICROSECOND),
    ]


def test_runs_on_same_date_merge_ledger_entries(spark, dataset, output):
    store = TableStore(spark, output)
    for hours in (0, 12):
        purge_survivors(
            dataset, store, Policy(90), AS_OF + timedelta(hours=hours), [CDR]
        )
    assert collect_sorted_rows(store.table(LEDGER), "domain_uuid", "rows_purged") == [
        ("a", 3),
        ("b", 2),
    ]


def test_totals_count_each_leg_once_across_purges(dataset, store):
    for retention_days in (90, 80, 80):
        roll_up_and_purge(dataset, store, Policy(retention_days), AS_OF)
    assert collect_sorted_rows(store.table(TOTALS)) == [
        ("a", date(2024, 3, 1), "local", 1, 10, 1),
        ("a", date(2024, 9, 1), "local", 1, 20, 1),
        ("b", date(2024, 10, 1), "local", 2, 40, 1),
    ]
    assert collect_sorted_values(store.table("media_manifest"), "row_uuid") == [
        "ancient",
        "next",
        "old",
        "old",
    ]
    assert collect_live_keys(store) == ["orphan", "undated", "young"]


def test_restore_preserves_duplicates_and_is_idempotent(dataset, store):
    domains_df = dataset.table("domains")
    archive_expired(dataset, store, CDR, Policy(90).plan(domains_df, AS_OF))
    corrected_plan = Policy(180, INCLUDE, ("a.test",)).plan(domains_df, AS_OF)
    restore_archived(store, CDR, corrected_plan)
    parts_before = store.parts(CDR.name)
    restore_archived(store, CDR, corrected_plan)
    assert store.parts(CDR.name) == parts_before
    expected_df = dataset.table(CDR.name).filter(
        f"{CDR.key} NOT IN ('ancient', 'edge')"
    )
    assert collect_sorted_rows(
        store.table(CDR.name).drop(DAY_COLUMN)
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_values(store.table("xml_cdr_archive"), CDR.key) == [
        "ancient",
        "edge",
        "old",
        "old",
    ]


def test_restored_row_that_expires_again_is_not_archived_twice(spark, dataset, output):
    store = TableStore(spark, output)
    domains_df = dataset.table("domains")
    archive_expired(dataset, store, CDR, Policy(90).plan(domains_df, AS_OF))
    restore_archived(store, CDR, Policy(180).plan(domains_df, AS_OF))
    archive_expired(dataset, store, CDR, Policy(80).plan(domains_df, AS_OF))
    archived_keys = collect_sorted_values(store.table("xml_cdr_archive"), CDR.key)
    assert archived_keys == ["ancient", "edge", "next", "old", "old"]
    assert collect_live_keys(store) == ["orphan", "undated", "young"]
