"""Streaming tests for cross-batch deduplication, late-arriving rows, restarts and replays."""

import os
import time
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from callsweep.operators.frames import create_local_df
from callsweep.plans.retention import Policy
from callsweep.presets import AS_OF
from callsweep.sinks.store import MergeRule, TableStore
from callsweep.streaming.records import (
    CDR_MANIFEST,
    EXPIRY_LEDGER,
    FILE_REFERENCES,
    follow_cdr_manifest,
    follow_expiry_ledger,
    follow_file_references,
    read_file_references,
)
from callsweep.streaming.requests import CUTOFFS_TABLE, follow_request_cutoffs
from callsweep.streaming.runner import (
    PARTITION_DAYS_SETTING,
    PERIOD_COLUMN,
    read_file_stream,
    stage_append,
)
from tests.support import (
    ONE_MICROSECOND,
    days_ago,
    snapshot_file_stats,
    collect_sorted_rows,
    collect_sorted_values,
    write_table,
)

OLD = days_ago(90)
FIRST_RECORD = ("first", "a", OLD, "/rec", "room.wav")
SECOND_RECORD = ("second", "a", OLD, "/rec", "own.wav")


class StreamInputFolder:
    """A streaming source directory where each file is read as one micro-batch."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.numbers = count()

    def deliver(self, table, *rows) -> Path:
        path = self.folder / table / f"{next(self.numbers)}.parquet"
        temp_path = path.with_name(f"_{path.name}")
        write_table(temp_path, table, rows)
        return temp_path.rename(path)

    def stream(self, table):
        return read_file_stream(
            self.spark, table, str(self.folder / table), files_per_batch=1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "inbox")


@pytest.fixture
def domains(spark):
    rows = [("a", "a.test"), ("b", "b.test"), ("unnamed", None)]
    return create_local_df(spark, rows, "domain_uuid string, domain_name string")


@pytest.fixture
def catch_up(spark, inbox, domains, output):
    """Return a helper that starts a stream from its checkpoint and processes all available input."""

    def run_stream(start_query, *table_names, days=90):
        takes_plan = start_query is not follow_request_cutoffs
        tenants = Policy(days).plan(domains, AS_OF) if takes_plan else domains
        start_query(
            *map(inbox.stream, table_names), tenants, TableStore(spark, output)
        ).awaitTermination()
        return TableStore(spark, output)

    return run_stream


def collect_ledger_rows(store):
    return collect_sorted_rows(store.table(EXPIRY_LEDGER).drop(PERIOD_COLUMN))


def get_partition_folders(store, table):
    folders = (
        folder for part in store.parts(table) for folder in store.folders_of(part)
    )
    return {folder.rpartition("=")[2]: folder for folder in folders}


def test_manifest_deduplicates_expired_records_across_batches_and_restarts(
    inbox, catch_up
):
    inbox.deliver(
        "xml_cdr",
        FIRST_RECORD,
        FIRST_RECORD,
        ("young", "a", OLD + ONE_MICROSECOND, "/rec", "young.wav"),
    )
    inbox.deliver("xml_cdr", FIRST_RECORD, ("no file", "a", OLD))
    catch_up(follow_cdr_manifest, "xml_cdr")
    restored_file = inbox.deliver(
        "xml_cdr", FIRST_RECORD, ("late", "b", days_ago(900), "/rec", "x.wav")
    )
    os.utime(restored_file, (1e9, 1e9))
    manifest_df = catch_up(follow_cdr_manifest, "xml_cdr").table(CDR_MANIFEST)
    assert collect_sorted_rows(manifest_df) == [
        ("first", "a", OLD, "/rec/room.wav"),
        ("late", "b", days_ago(900), "/rec/x.wav"),
    ]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_applied_exactly_once_after_crash(
    inbox, catch_up, monkeypatch, published
):
    original_publish = TableStore.publish

    def crash_in_second_batch(store, *parts, notes=None, **kwargs):
        should_crash = (notes or {}).get("last_batch:expiry_ledger") == 1
        if published or not should_crash:
            original_publish(store, *parts, notes=notes, **kwargs)
        if should_crash:
            raise OSError("failure made up for the test")

    overdue_record = {"xml_cdr_uuid": "overdue", "domain_uuid": "a", "start_stamp": OLD}
    inbox.deliver("xml_cdr", FIRST_RECORD)
    inbox.deliver(
        "xml_cdr",
        FIRST_RECORD,
        SECOND_RECORD,
        overdue_record | {"insert_date": AS_OF + ONE_MICROSECOND},
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "publish", crash_in_second_batch)
        catch_up(follow_expiry_ledger, "xml_cdr")
    inbox.deliver("xml_cdr", SECOND_RECORD, ("next day", "a", OLD + ONE_MICROSECOND))
    assert collect_ledger_rows(catch_up(follow_expiry_ledger, "xml_cdr")) == [
        ("a", date(2025, 1, 1), 3, 2, 1),
        ("a", date(2025, 1, 2), 1, 0, 0),
    ]


def test_streams_sharing_an_output_track_progress_independently(inbox, catch_up):
    inbox.deliver("xml_cdr", FIRST_RECORD)
    catch_up(follow_cdr_manifest, "xml_cdr")
    store = catch_up(follow_expiry_ledger, "xml_cdr")
    assert store.table(CDR_MANIFEST).count() == store.table(EXPIRY_LEDGER).count() == 1


def test_late_arriving_retained_row_makes_file_non_removable(
    inbox, catch_up, as_if_large
):
    def collect_file_references():
        store = catch_up(follow_file_references, "call_recordings", "xml_cdr")
        return collect_sorted_rows(read_file_references(store, AS_OF))

    inbox.deliver("call_recordings", FIRST_RECORD)
    inbox.deliver("xml_cdr", FIRST_RECORD, SECOND_RECORD)
    assert collect_file_references() == [
        ("/rec/own.wav", 0, 1, OLD, True),
        ("/rec/room.wav", 1, 1, OLD, True),
    ]
    inbox.deliver("xml_cdr", SECOND_RECORD, ("undated", "a", None, "/rec", "room.wav"))
    assert collect_file_references() == [
        ("/rec/own.wav", 0, 1, OLD, True),
        ("/rec/room.wav", 1, 2, OLD, False),
    ]


def test_retention_change_updates_file_expiry_without_double_counting(inbox, catch_up):
    inbox.deliver("call_recordings")
    inbox.deliver("xml_cdr", FIRST_RECORD)
    catch_up(follow_file_references, "call_recordings", "xml_cdr", days=80)
    inbox.deliver("xml_cdr", FIRST_RECORD)
    store = catch_up(follow_file_references, "call_recordings", "xml_cdr", days=70)
    for as_of, removable in {
        days_ago(10) - ONE_MICROSECOND: False,
        days_ago(10): True,
    }.items():
        references_df = read_file_references(store, as_of)
        assert collect_sorted_rows(references_df, "cdr_rows", "removable") == [
            (1, removable)
        ]


def test_stream_tracks_only_seen_keys_and_has_no_state_operators(
    spark, inbox, domains, output
):
    inbox.deliver("xml_cdr", FIRST_RECORD)
    original_conf = spark.conf.getAll
    store = TableStore(spark, output)
    query = follow_cdr_manifest(
        inbox.stream("xml_cdr"), Policy(90).plan(domains, AS_OF), store
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert collect_sorted_rows(store.table("cdr_manifest_seen")) == [
        ("first", OLD.date())
    ]
    assert spark.conf.getAll == original_conf


def test_batch_reads_and_rewrites_only_affected_partitions(inbox, catch_up):
    inbox.deliver("xml_cdr", FIRST_RECORD, ("earlier", "a", days_ago(91)))
    store = catch_up(follow_expiry_ledger, "xml_cdr")
    ledger_partitions = get_partition_folders(store, EXPIRY_LEDGER)
    seen_key_partitions = get_partition_folders(store, "expiry_ledger_seen")
    for path in snapshot_file_stats(seen_key_partitions["2024-10-02"]):
        Path(path).write_text("damage made up for the test")
    inbox.deliver("xml_cdr", FIRST_RECORD, SECOND_RECORD)
    store = catch_up(follow_expiry_ledger, "xml_cdr")
    assert collect_ledger_rows(store) == [
        ("a", date(2024, 12, 31), 1, 0, 0),
        ("a", AS_OF.date(), 2, 2, 0),
    ]
    unchanged_partitions = (
        ledger_partitions.items() & get_partition_folders(store, EXPIRY_LEDGER).items()
    )
    assert [day for day, _ in unchanged_partitions] == ["2024-12-31"]


def test_store_keeps_initial_partition_granularity(inbox, catch_up, configure):
    for days in (30, 1):
        configure({PARTITION_DAYS_SETTING: days})
        inbox.deliver(
            "xml_cdr",
            FIRST_RECORD,
            ("before 1970", "a", datetime(1969, 12, 31), "/rec", "x"),
        )
        assert catch_up(follow_cdr_manifest, "xml_cdr").table(CDR_MANIFEST).count() == 2


def test_file_references_table_returns_one_row_per_file(inbox, catch_up):
    inbox.deliver("call_recordings")
    for cdr_row in (FIRST_RECORD, ("undated", "a", None, "/rec", "room.wav")):
        inbox.deliver("xml_cdr", cdr_row)
        inbox.deliver("xml_cdr", cdr_row)
    references_df = catch_up(
        follow_file_references, "call_recordings", "xml_cdr"
    ).table(FILE_REFERENCES)
    assert collect_sorted_rows(
        references_df, "file_path", "cdr_rows", "all_expire"
    ) == [("/rec/room.wav", 2, False)]


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, inbox, domains, output
):
    inbox.deliver("xml_cdr", FIRST_RECORD)
    store = TableStore(spark, output)
    plan = Policy(90).plan(domains, AS_OF)
    query = follow_cdr_manifest(inbox.stream("xml_cdr"), plan, store, every="1 second")
    try:
        query.processAllAvailable()
        inbox.deliver("xml_cdr", FIRST_RECORD, SECOND_RECORD)
        deadline = time.monotonic() + 60
        while len(store.parts(CDR_MANIFEST)) < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_values(store.table(CDR_MANIFEST), "xml_cdr_uuid") == [
        "first",
        "second",
    ]


def test_request_cutoff_never_decreases(inbox, catch_up, monkeypatch):
    monkeypatch.setattr("callsweep.streaming.runner.PARTS_PER_TIER", 2)
    inbox.deliver(
        "purge_requests", (5, AS_OF, "30", "all", "b.test"), (6, AS_OF, "x", "all")
    )
    catch_up(follow_request_cutoffs, "purge_requests")
    inbox.deliver(
        "purge_requests",
        (1, AS_OF, "90", "all"),
        (2, days_ago(10), "20", "a.test"),
        (3, AS_OF, "30000", "all"),
        (4, None, "0", "all"),
    )
    store = catch_up(follow_request_cutoffs, "purge_requests")
    assert collect_sorted_rows(store.table(CUTOFFS_TABLE)) == [
        ("a", 3, days_ago(30), 2),
        ("b", 1, OLD, 1),
        ("unnamed", 1, OLD, 1),
    ]
    assert collect_sorted_values(store.table("rejected_requests"), "request_id") == [6]


def test_compaction_merges_only_parts_in_the_same_tier(spark, output, monkeypatch):
    monkeypatch.setattr("callsweep.streaming.runner.PARTS_PER_TIER", 2)
    store = TableStore(spark, output)
    merge_rule = MergeRule(["tenant"], {"legs": "sum"})
    write_counts = []
    for tenant in "aabaab":
        part = store.stage(
            "totals",
            create_local_df(spark, [(tenant, 2)], "tenant string, legs bigint"),
        )
        staged = stage_append(store, part, merge_rule.apply)
        store.publish(staged.replace, staged.append, merge_rule.note_for("totals"))
        write_counts.append([part.writes for part in store.parts("totals")])
    assert write_counts == [[1], [2], [2, 1], [4], [4, 1], [4, 2]]
    assert collect_sorted_rows(TableStore(spark, output).table("totals")) == [
        ("a", 8),
        ("b", 4),
    ]
