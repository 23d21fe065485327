"""Tests for the side outputs of the manifest and intake jobs."""

import pytest

from callsweep.jobs.intake import validate_purge_requests
from callsweep.jobs.manifests import (
    apply_manifest,
    apply_removal_manifest,
    shared_file_conflicts,
    unsafe_manifest_paths,
)
from callsweep.jobs.schedule import resolve_tenant_cutoffs
from callsweep.jobs.work_orders import removal_work_orders
from callsweep.plans.retention import Policy
from callsweep.sinks.store import TableStore
from callsweep.sources.dataset import Dataset
from tests.small_system import LOG_DIR, MAILBOX_DIR, MEDIA_ROOT, SMALL_SYSTEM, YOUNG
from tests.support import (
    read_work_order_paths,
    collect_sorted_rows,
    collect_sorted_values,
)


@pytest.fixture
def data_dir(tables):
    return tables(
        **SMALL_SYSTEM, purge_requests=[(1, None, "7", "all"), (2, None, "7", "typo")]
    )


def test_safe_manifest_excludes_files_referenced_by_retained_rows(
    spark, data_dir, output
):
    conflicts_df = shared_file_conflicts(spark, data_dir, output=output)
    assert collect_sorted_rows(conflicts_df) == [
        (f"{MEDIA_ROOT}/room.wav", 2, 1, YOUNG)
    ]
    safe_df = TableStore(spark, output).table("safe_manifest")
    assert collect_sorted_values(safe_df, "file_path") == [
        f"{MEDIA_ROOT}/../old.tif",
        f"{MEDIA_ROOT}/old.wav",
    ]


def test_unsafe_path_is_quarantined(spark, data_dir, output):
    unsafe_df = unsafe_manifest_paths(spark, data_dir, output=output)
    assert collect_sorted_rows(unsafe_df) == [
        (f"{MEDIA_ROOT}/../old.tif", "parent_step", 1)
    ]
    screened_df = TableStore(spark, output).table("screened_manifest")
    assert collect_sorted_values(screened_df, "file_path") == [
        f"{MEDIA_ROOT}/old.wav",
        f"{MEDIA_ROOT}/room.wav",
    ]


def test_reapplying_manifest_reports_all_files_absent(spark, data_dir, output):
    assert collect_sorted_rows(
        apply_removal_manifest(spark, data_dir, output=output)
    ) == [
        (f"{MEDIA_ROOT}/../old.tif", "absent", 0),
        (f"{MEDIA_ROOT}/old.wav", "removed", 7),
        (f"{MEDIA_ROOT}/room.wav", "absent", 0),
    ]
    store = TableStore(spark, output)
    assert collect_sorted_rows(store.table("media_files")) == [
        (f"{MEDIA_ROOT}/stray.wav", 1, None)
    ]
    apply_manifest(Dataset(spark, data_dir), store, store.table("removal_manifest"))
    assert collect_sorted_rows(store.table("media_files")) == [
        (f"{MEDIA_ROOT}/stray.wav", 1, None)
    ]
    assert collect_sorted_values(store.table("receipts"), "outcome") == ["absent"] * 3


def test_work_orders_list_only_safe_unreferenced_files(spark, data_dir, output):
    orders_df = removal_work_orders(spark, data_dir, policy=Policy(90), output=output)
    assert collect_sorted_rows(
        orders_df.filter("decision != 'remove'"), "file_path", "decision"
    ) == [
        (f"{MEDIA_ROOT}/../old.tif", "parent_step"),
        (f"{MEDIA_ROOT}/room.wav", "still_needed"),
    ]

    store = TableStore(spark, output)
    assert read_work_order_paths(store, "shared") == [
        f"{MEDIA_ROOT}/old.wav",
        f"{MAILBOX_DIR}/msg_old.wav",
    ]
    assert read_work_order_paths(store, "nodes") == [f"node{LOG_DIR}/switch.log.2"]


def test_requests_are_split_into_accepted_and_rejected_tables(spark, data_dir, output):
    validate_purge_requests(spark, data_dir, output=output)
    store = TableStore(spark, output)
    assert collect_sorted_rows(store.table("accepted_requests")) == [
        (1, None, "7", "all", None, "ok")
    ]
    assert collect_sorted_rows(store.table("rejected_requests")) == [
        (2, None, "7", "typo", None, "unknown_domain", "typo")
    ]


def test_invalid_policies_are_written_to_separate_table(spark, data_dir, output):
    resolve_tenant_cutoffs(spark, data_dir, output=output)
    invalid_df = TableStore(spark, output).table("invalid_policies")
    assert collect_sorted_rows(invalid_df) == [
        (2, "daily", 1, "include", "typo.test", "unknown_domain")
    ]
