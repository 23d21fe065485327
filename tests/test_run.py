"""End-to-end tests for retention run outputs, failures and restarts."""

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callsweep.jobs.offboarding import offboard_disabled_tenants
from callsweep.jobs.policy import retention_run, start_policy_run
from callsweep.jobs.run import ExitStatus, PurgeRun
from callsweep.jobs.schedule import (
    daily_schedule_run,
    start_schedule_run,
    write_policy_report,
)
from callsweep.jobs.survivors import stage_by_day
from callsweep.plans.retention import Policy
from callsweep.presets import AS_OF
from callsweep.sinks.store import TableStore
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import CDR, DAY_COLUMN, RECORD_TABLES
from tests.small_system import LOG_DIR, MAILBOX_DIR, MEDIA_ROOT, SMALL_SYSTEM
from tests.support import (
    days_ago,
    snapshot_file_stats,
    get_physical_plan,
    collect_sorted_rows,
    collect_sorted_values,
    write_table,
)

FULL_REPORT = [
    ("call_recordings", 2, 1, 1, 1),
    ("fax_files", 2, 1, 1, 1),
    ("fax_logs", 2, 1, 1, 0),
    ("log_files", 2, 1, 1, 1),
    ("voicemail_messages", 2, 1, 1, 1),
    ("xml_cdr", 4, 3, 1, 2),
]
ALL_MEDIA = [
    f"{MEDIA_ROOT}/../old.tif",
    f"{MEDIA_ROOT}/old.wav",
    f"{MEDIA_ROOT}/room.wav",
    f"{MEDIA_ROOT}/room.wav",
]


@pytest.fixture
def dataset(spark, tables):
    return Dataset(spark, tables(**SMALL_SYSTEM))


@pytest.fixture
def store(spark, output):
    return TableStore(spark, output)


def test_run_publishes_manifests_survivors_and_report_without_modifying_input(
    dataset, store
):
    input_stats = snapshot_file_stats(dataset.folder)
    assert start_policy_run(dataset, Policy(90), AS_OF, store).finish() == ExitStatus.OK
    assert collect_sorted_rows(store.table("report")) == FULL_REPORT
    assert (
        collect_sorted_values(store.table("media_manifest"), "file_path") == ALL_MEDIA
    )
    assert collect_sorted_rows(store.table("voicemail_manifest")) == [
        ("old", MAILBOX_DIR)
    ]
    assert collect_sorted_values(
        store.table("voicemail_file_manifest"), "file_name"
    ) == ["msg_old.wav"]
    assert collect_sorted_values(store.table("log_manifest"), "file_path") == [
        f"{LOG_DIR}/switch.log.2"
    ]
    for table in RECORD_TABLES:
        expected_df = dataset.table(table.name).filter(f"{table.key} = 'young'")
        assert store.table(table.name).schema == expected_df.schema
        assert store.table(table.name).collect() == expected_df.collect()
    assert snapshot_file_stats(dataset.folder) == input_stats


def test_survivors_preserve_undeclared_columns(dataset, store):
    path = f"{dataset.folder}/voicemail_messages.parquet"
    arrow_table = pq.read_table(path)
    for column_name in ("domain_name", "purged", "odd.name"):
        arrow_table = arrow_table.append_column(column_name, [["its", "own"]])
    pq.write_table(arrow_table, path)
    start_policy_run(dataset, Policy(90), AS_OF, store).finish_or_raise()
    assert (
        store.table("voicemail_messages").toArrow().to_pylist()
        == arrow_table.to_pylist()[1:]
    )
    assert collect_sorted_rows(store.table("voicemail_manifest")) == [
        ("old", MAILBOX_DIR)
    ]


def test_input_partitioned_by_day_is_pruned_and_stays_partitioned(
    spark, dataset, store, tmp_path
):
    legs_df = dataset.table(CDR.name).withColumn(DAY_COLUMN, CDR.time().cast("date"))
    legs_df.write.partitionBy(DAY_COLUMN).parquet(f"{tmp_path}/legs")
    partitioned_dataset = Dataset(spark, dataset.folder, {CDR.name: f"{tmp_path}/legs"})
    run = start_policy_run(
        partitioned_dataset, Policy(90), AS_OF, store
    ).finish_or_raise()
    assert re.search(
        r"PartitionFilters: [^]]*<= 2024-10-03",
        get_physical_plan(run.purge.purged(CDR)),
    )
    assert [part.partitions for part in store.parts(CDR.name)] == [
        [f"{DAY_COLUMN}=2024-10-03"]
    ]
    assert collect_sorted_rows(store.table("report")) == FULL_REPORT


@pytest.mark.parametrize("published", [False, True], ids=["plain folders", "published"])
def test_partitions_without_expired_rows_are_referenced_not_copied(
    spark, dataset, store, published
):
    legs_df = dataset.table(CDR.name)
    locations = {CDR.name: f"{dataset.folder}/legs"}
    if published:
        source_store = TableStore(spark, dataset.folder)
        locations = {}
        source_store.publish(replace=[stage_by_day(source_store, CDR, legs_df)])
    else:
        legs_df.withColumn(DAY_COLUMN, CDR.day()).write.partitionBy(DAY_COLUMN).parquet(
            locations[CDR.name]
        )
    partitioned_dataset = Dataset(spark, dataset.folder, locations)
    start_policy_run(
        partitioned_dataset, Policy(90, "include", ("a.test",)), AS_OF, store
    ).finish_or_raise()
    reopened_store = TableStore(spark, store.root)
    assert collect_sorted_values(reopened_store.table(CDR.name), CDR.key) == [
        "other",
        "young",
    ]
    assert [path.name for path in Path(store.root).rglob(f"{DAY_COLUMN}=*")] == [
        f"{DAY_COLUMN}=2024-09-23"
    ]
    assert reopened_store.unused_folders() == []


def test_manifests_are_complete_before_survivors_are_written(
    dataset, store, monkeypatch
):
    events, original_stage = [], store.stage

    def stage_spy(table, df, **kwargs):
        events.append(f"begin {table}")
        part = original_stage(table, df, **kwargs)
        events.append(f"end {table}")
        return part

    monkeypatch.setattr(store, "stage", stage_spy)
    jobs = {"both": ["xml_cdr", "voicemail_messages", "voicemail_files"]}
    start_policy_run(dataset, Policy(90), AS_OF, store, jobs=jobs).finish_or_raise()
    manifests = ("media_manifest", "voicemail_manifest", "voicemail_file_manifest")
    last_manifest_index = max(events.index(f"end {name}") for name in manifests)
    assert last_manifest_index < min(
        events.index(f"begin {name}") for name in jobs["both"][:2]
    )


def test_rejected_policy_writes_and_purges_nothing(spark, dataset, output):
    report_df = retention_run(
        spark, dataset.folder, days=0, exclude="typo", output=output
    )
    assert collect_sorted_rows(report_df) == [
        (name, row_count, 0, row_count, 0) for name, row_count, *_ in FULL_REPORT
    ]
    assert not Path(output).exists()


def test_failed_job_publishes_nothing_and_is_the_only_job_retried(
    spark, dataset, store
):
    fax_logs_path = Path(dataset.folder, "fax_logs.parquet")
    # Simulate corruption: the manifest can be written, but not all survivor tables.
    fax_logs_path.write_text("not a Parquet file")
    run = start_policy_run(dataset, Policy(90), AS_OF, store)
    assert run.finish() == ExitStatus.JOB_FAILED
    outcomes = {row.job_name: row for row in store.table("job_outcomes").collect()}
    assert [name for name, row in outcomes.items() if row.status == "failed"] == ["fax"]
    assert "fax_logs.parquet" in outcomes["fax"].error
    assert not store.parts("fax_files") and not store.parts("fax_logs")
    assert (
        collect_sorted_values(store.table("media_manifest"), "file_path")
        == ALL_MEDIA[1:]
    )

    write_table(fax_logs_path, "fax_logs", SMALL_SYSTEM["fax_logs"])
    cdr_stats_before = snapshot_file_stats(f"{store.root}/xml_cdr")
    restarted_run = PurgeRun(TableStore(spark, store.root))
    assert restarted_run.finish() == ExitStatus.OK
    assert collect_sorted_rows(restarted_run.store.table("report")) == FULL_REPORT
    assert (
        collect_sorted_values(restarted_run.store.table("media_manifest"), "file_path")
        == ALL_MEDIA
    )
    assert snapshot_file_stats(f"{store.root}/xml_cdr") == cdr_stats_before


def test_named_job_raises_on_failure(spark, dataset):
    Path(dataset.folder, "log_files.parquet").write_text("damage made up for the test")
    with pytest.raises(RuntimeError, match="logs"):
        retention_run(spark, dataset.folder, exclude=None)


def test_restart_uses_original_tenants_and_is_idempotent(spark, dataset, store):
    interrupted_run = start_policy_run(dataset, Policy(90), AS_OF, store)
    interrupted_run.run_job("fax")
    interrupted_run.stage_job("recordings_and_cdr")
    assert not TableStore(spark, store.root).parts("xml_cdr")
    write_table(Path(dataset.folder, "domains.parquet"), "domains", [])

    result_store = PurgeRun(TableStore(spark, store.root)).finish_or_raise().store
    assert collect_sorted_rows(result_store.table("report")) == FULL_REPORT
    assert (
        collect_sorted_values(result_store.table("media_manifest"), "file_path")
        == ALL_MEDIA
    )
    stats_before = snapshot_file_stats(store.root)
    assert PurgeRun(TableStore(spark, store.root)).finish() == ExitStatus.OK
    assert snapshot_file_stats(store.root) == stats_before


def test_store_must_contain_exactly_one_run(dataset, store):
    with pytest.raises(ValueError, match="no retention run"):
        PurgeRun(store)
    start_policy_run(dataset, Policy(90), AS_OF, store)
    with pytest.raises(ValueError, match="already holds a run"):
        start_policy_run(dataset, Policy(1), AS_OF, store)


def test_policy_report_excludes_rows_purged_by_earlier_policies(spark, dataset, output):
    report_df = daily_schedule_run(spark, dataset.folder, output=output)
    assert collect_sorted_rows(
        report_df.filter("table_name IN ('xml_cdr', 'log_files')")
    ) == [
        (1, "log_files", True, 1),
        (1, "xml_cdr", True, 2),
        (2, "log_files", False, 0),
        (2, "xml_cdr", False, 0),
        (3, "log_files", True, 1),
        (3, "xml_cdr", True, 2),
    ]
    store = TableStore(spark, output)
    assert collect_sorted_values(store.table("policies"), "problem") == [
        None,
        None,
        "unknown_domain",
    ]
    assert store.table("xml_cdr").isEmpty()


def test_time_zone_affects_record_cutoff_but_not_log_cutoff(spark, tables, store):
    just_after_cutoff = days_ago(90) + timedelta(minutes=30)
    data_dir = tables(
        domains=[("a", "a.test")],
        retention_policies=[(1, "daily", 91, "all"), (2, "daily", 90, "all")],
        xml_cdr=[("leg", "a", just_after_cutoff)],
        log_files=[("node", LOG_DIR, "switch.log.1", True, 1, just_after_cutoff)],
    )
    dataset = Dataset(spark, data_dir)
    run = start_schedule_run(dataset, "daily", AS_OF, store, zone="Australia/Sydney")
    write_policy_report(run.finish_or_raise())
    assert collect_sorted_values(
        store.table("report").filter("rows_purged > 0"), "table_name"
    ) == ["xml_cdr"]
    purge_counts_df = store.table("policy_report").filter("rows_purged > 0")
    assert collect_sorted_rows(purge_counts_df) == [(2, "xml_cdr", True, 1)]


def test_offboarding_preserves_other_tenants_and_logs(spark, dataset, output):
    offboard_disabled_tenants(spark, dataset.folder, output=output)
    store = TableStore(spark, output)
    assert collect_sorted_values(store.table("xml_cdr"), CDR.key) == [
        "old",
        "old",
        "young",
    ]
    assert not store.parts("log_manifest")
