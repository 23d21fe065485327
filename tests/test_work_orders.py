"""Tests for building removal work orders from published manifests and confirming removals."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from callsweep.cli import main
from callsweep.jobs.daily import LEDGER, purge_survivors
from callsweep.jobs.work_orders import (
    BACKLOG,
    WORK_ORDERS,
    get_order_lists_dir,
    publish_work_orders,
    record_outcomes,
    removal_work_orders,
)
from callsweep.operators.frames import create_local_df
from callsweep.plans.retention import Policy
from callsweep.presets import AS_OF
from callsweep.sinks.store import TableStore
from callsweep.sources.dataset import Dataset, DataFrameSource, LatestTables
from callsweep.sources.schemas import FAX_FILES, RECORD_TABLE_NAMES, RECORD_TABLES
from tests.small_system import (
    LOG_DIR,
    MAILBOX_DIR,
    MEDIA_ROOT,
    OLD,
    SMALL_SYSTEM,
    YOUNG,
)
from tests.support import (
    read_work_order_paths,
    collect_sorted_rows,
    collect_sorted_values,
)

POLICY_ARGS = ["--days", "90", "--domains", "all", "--as-of", "2025-01-01"]
OLD_MESSAGE_PATH = f"{MAILBOX_DIR}/msg_old.wav"


@pytest.fixture
def command(spark, output):
    return lambda *args: main([*args, "--output", output], spark)


@pytest.fixture
def ordered(spark, output):
    return lambda location="shared": read_work_order_paths(
        TableStore(spark, output), location
    )


def test_work_orders_include_only_files_in_job_manifest(tables, command, ordered):
    data_dir = tables(
        **SMALL_SYSTEM | {"fax_files": [("old", "a", OLD, f"{MEDIA_ROOT}/old.tif")]}
    )
    assert command("job", "clean_fax", "--data", data_dir, *POLICY_ARGS) == 0
    assert command("orders") == 0
    assert (ordered(), ordered("nodes")) == ([f"{MEDIA_ROOT}/old.tif"], [])


def test_work_orders_are_unchanged_after_retained_rows_overwrite_input(
    spark, tables, command, ordered, output
):
    assert command("run", "--data", tables(**SMALL_SYSTEM), *POLICY_ARGS) == 0
    store = TableStore(spark, output)
    tables(
        **SMALL_SYSTEM
        | {name: collect_sorted_rows(store.table(name)) for name in RECORD_TABLE_NAMES}
    )
    assert command("orders") == 0
    assert ordered() == [f"{MEDIA_ROOT}/old.wav", OLD_MESSAGE_PATH]
    assert ordered("nodes") == [f"node{LOG_DIR}/switch.log.2"]


def test_referenced_files_are_held_across_path_variants_and_record_types(spark, tables):
    path_variants = {"a": "rec/", "b": "./rec", "c": "other/../rec"}
    cdr_rows = [("trespasser", "a", OLD, MAILBOX_DIR, "msg_young.wav")]
    for name, directory in path_variants.items():
        cdr_rows.append((f"old {name}", "a", OLD, f"{MEDIA_ROOT}/rec", name))
        cdr_rows.append(
            (f"young {name}", "a", YOUNG, f"{MEDIA_ROOT}/{directory}", name)
        )
    table_overrides = {
        "xml_cdr": cdr_rows,
        "voicemail_files": [(MAILBOX_DIR, "old_and_young.wav", 1)],
    }
    orders_df = removal_work_orders(
        spark, tables(**SMALL_SYSTEM | table_overrides), policy=Policy(90)
    )
    assert collect_sorted_rows(
        orders_df.filter("file_kind != 'log'"), "file_path", "decision"
    ) == [
        (f"{MEDIA_ROOT}/../old.tif", "parent_step"),
        (f"{MEDIA_ROOT}/old.wav", "remove"),
        *((f"{MEDIA_ROOT}/rec/{name}", "still_needed") for name in path_variants),
        (f"{MAILBOX_DIR}/msg_young.wav", "voicemail_area"),
        (f"{MAILBOX_DIR}/old_and_young.wav", "still_needed"),
    ]


def test_order_lists_are_replaced_atomically(
    spark, tables, ordered, output, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("failure made up for the test")

    data_dir = tables(**SMALL_SYSTEM)
    removal_work_orders(spark, data_dir, policy=Policy(9), output=output)
    initial_paths = ordered()
    initial_dir = Path(get_order_lists_dir(TableStore(spark, output)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("callsweep.jobs.work_orders._stage_backlog", simulate_crash)
        removal_work_orders(spark, data_dir, policy=Policy(90), output=output)
    assert ordered() == initial_paths and len(initial_paths) == 4
    removal_work_orders(spark, data_dir, policy=Policy(90), output=output)
    assert ordered() == [f"{MEDIA_ROOT}/old.wav", OLD_MESSAGE_PATH]
    assert str(initial_dir.parent) in TableStore(spark, output).unused_folders()


def test_backlog_retries_failures_releases_holds_and_skips_confirmed_files(
    spark, tables, output
):
    dataset = Dataset(spark, tables(**SMALL_SYSTEM))
    store = TableStore(spark, output)
    schema = "file_kind string, node_name string, file_path string, outcome string"

    def run_daily_cycle(day_offset, *outcomes):
        as_of = AS_OF + timedelta(days=day_offset)
        purge_survivors(dataset, store, Policy(90), as_of, RECORD_TABLES)
        publish_work_orders(store, LatestTables(store, dataset), as_of)
        record_outcomes(store, create_local_df(spark, outcomes, schema), as_of.date())
        return read_work_order_paths(store)

    first_day_outcomes = [
        ("media", None, f"{MEDIA_ROOT}/old.wav", "confirmed"),
        ("media", None, f"{MEDIA_ROOT}/room.wav", "confirmed"),
        ("voicemail", None, OLD_MESSAGE_PATH, "failed"),
    ]
    assert run_daily_cycle(0, *first_day_outcomes) == [
        f"{MEDIA_ROOT}/old.wav",
        OLD_MESSAGE_PATH,
    ]
    assert run_daily_cycle(0, *first_day_outcomes) == [OLD_MESSAGE_PATH]
    store.publish(append=[store.stage("media_manifest", store.table("media_manifest"))])
    second_day_paths = run_daily_cycle(1, ("voicemail", None, OLD_MESSAGE_PATH, None))
    assert second_day_paths == [
        f"{MEDIA_ROOT}/room.wav",
        OLD_MESSAGE_PATH,
        f"{MAILBOX_DIR}/msg_young.wav",
    ]
    backlog_df = store.table(BACKLOG)
    assert collect_sorted_rows(
        backlog_df, "file_path", "times_ordered", "confirmed_on", "status"
    ) == [
        (f"{MEDIA_ROOT}/../old.tif", 0, None, "held"),
        (f"{MEDIA_ROOT}/old.wav", 1, date(2025, 1, 1), "confirmed"),
        (f"{MEDIA_ROOT}/room.wav", 1, None, "ordered"),
        (OLD_MESSAGE_PATH, 2, None, "unverified"),
        (f"{MAILBOX_DIR}/msg_young.wav", 1, None, "ordered"),
    ]


def test_daily_run_to_confirmation_end_to_end(
    spark, tables, command, ordered, output, tmp_path
):
    data_dir = tables(
        **SMALL_SYSTEM | {"retention_policies": [(1, "daily", 90, "all")]}
    )
    data_args = ["--data", data_dir]
    assert command("orders", *data_args) == 2
    assert (
        command("daily", *data_args, "--new-rows", data_dir, "--as-of", "2025-01-01")
        == 0
    )
    assert command("orders") == 2
    assert command("orders", *data_args) == 0
    assert ordered() == [f"{MEDIA_ROOT}/old.wav", OLD_MESSAGE_PATH]

    dataset = Dataset(spark, data_dir)
    rescan_store = TableStore(spark, str(tmp_path / "later"))
    scan_error_rows = [(None, MAILBOX_DIR.rpartition("/")[0])]
    rescan_store.save(
        media_files=dataset.table("media_files").filter("size_bytes = 1"),
        voicemail_files=dataset.table("voicemail_files").limit(0),
        log_files=dataset.table("log_files").filter("file_name = 'switch.log.1'"),
        scan_errors=create_local_df(
            spark, scan_error_rows, "node_name string, file_path string"
        ),
    )
    for _ in range(2):
        assert command("confirm", *data_args, "--later-scan", rescan_store.root) == 4
        findings_df = TableStore(spark, output).table("removal_findings")
        assert collect_sorted_values(findings_df, "finding") == ["unverified"] * 2
        assert command("orders", *data_args) == 0
        assert (ordered(), ordered("nodes")) == ([OLD_MESSAGE_PATH], [])


@pytest.mark.parametrize("job", ["purge_partitioned_cdr", "usage_totals_before_purge"])
def test_files_referenced_by_unpurged_tables_are_retained(
    tables, command, ordered, job
):
    cdr_rows = [
        ("shared", "a", OLD, MEDIA_ROOT, "old.wav"),
        ("own", "a", OLD, MEDIA_ROOT, "own.wav"),
    ]
    data_args = ["--data", tables(**SMALL_SYSTEM | {"xml_cdr": cdr_rows})]
    assert command("job", job, *data_args, *POLICY_ARGS) == 0
    assert command("orders", *data_args) == 0
    assert ordered() == [f"{MEDIA_ROOT}/own.wav"]


def test_incremental_purge_scans_tables_twice_and_orders_once_per_list(
    spark, tables, output, passes_over
):
    dataset = Dataset(spark, tables(**SMALL_SYSTEM))
    store = TableStore(spark, output)
    purge_survivors(dataset, store, Policy(90), AS_OF, RECORD_TABLES)
    part_folders = [
        part.folder for name in RECORD_TABLE_NAMES for part in store.parts(name)
    ]
    purge_survivors(
        dataset, store, Policy(90), AS_OF + timedelta(days=1), RECORD_TABLES
    )
    assert [passes_over(folder) for folder in part_folders] == [2] * 5

    orders_df = publish_work_orders(
        store, LatestTables(store, dataset), AS_OF + timedelta(days=1)
    )
    assert passes_over(f"{output}/{WORK_ORDERS}/") == 2
    backlog_df = TableStore(spark, output).table(BACKLOG)
    assert orders_df.columns == ["file_kind", "node_name", "file_path", "decision"]
    assert "decision" not in backlog_df.columns
    assert (
        collect_sorted_values(backlog_df.filter("is_open"), "file_path")
        == collect_sorted_values(orders_df, "file_path")
        != []
    )


def test_incremental_purge_matches_initial_purge_on_duplicates_and_nulls(
    spark, tables, tmp_path, as_if_large
):
    faxes = [
        *[("copy", "a", YOUNG, "/copy")] * 2,
        (None, "a", YOUNG, ""),
        ("no file", "a", YOUNG, None),
        ("undated", "a", None, "/undated"),
        ("ownerless", None, YOUNG, "/ownerless"),
        ("spared", "b", YOUNG, "/spared"),
    ]
    domains = [("a", "a.test"), ("a", "a.test"), ("b", "b.test"), (None, "c.test")]
    dataset = Dataset(spark, tables(domains=domains, fax_files=faxes))
    policy = Policy(90, "exclude", ("b.test",))
    initial_store, incremental_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("first", "later")
    )
    deduplicated_source = DataFrameSource(
        {"domains": dataset.table("domains").distinct()}, dataset
    )
    purge_survivors(deduplicated_source, incremental_store, policy, AS_OF, [FAX_FILES])
    for store in (initial_store, incremental_store):
        purge_survivors(dataset, store, policy, AS_OF + timedelta(days=1), [FAX_FILES])
    for name in (FAX_FILES.name, LEDGER, "media_manifest"):
        assert (
            collect_sorted_rows(incremental_store.table(name))
            == collect_sorted_rows(initial_store.table(name))
            != []
        )
