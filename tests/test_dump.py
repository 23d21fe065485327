"""Tests for purging an externally generated bulk-copy dump."""

from pathlib import Path

import pytest

from callsweep.cli import main
from callsweep.jobs.dump import (
    DUMP_QUARANTINE,
    DUMP_REPORT,
    Dump,
    get_retained_dump,
    purge_dump,
)
from callsweep.plans.retention import Policy
from callsweep.presets import AS_OF
from callsweep.sinks.store import TableStore
from callsweep.sinks.workspace import Workspace
from tests.small_system import MAILBOX_DIR, MEDIA_ROOT
from tests.support import (
    LARGE_DATA_SETTINGS,
    snapshot_file_stats,
    read_work_order_paths,
    collect_sorted_rows,
    collect_sorted_values,
)

# Synthetic dump lines. Some are intentionally malformed.
RETAINED_LINES = {
    "domains": ["a|a.test|t", "unreadable"],
    "voicemails": ["box|a|100"],
    "call_recordings": [
        rf"young|a|2024-10-03 00:00:00.000001|{MEDIA_ROOT}|a\174b\\.wav|007"
    ],
    "xml_cdr": [],
    "fax_files": [r"undated|a|\N|\N|rx|", r"orphan|gone|2020-01-01 00:00:00|/x|rx|\t"],
    "fax_logs": [],
    "voicemail_messages": [r"young|box|a|1727913601|\N|5|\N"],
}
PURGED_LINES = {
    "call_recordings": [rf"edge|a|2024-10-03 00:00:00|{MEDIA_ROOT}|a\|b\\.wav|5"] * 2,
    "fax_logs": [r"old|a|2020-01-01 00:00:00|/x|f|two\nlines", "bad|a|soon|/x|f|"],
    "voicemail_messages": [r"old|box|a|1727913600|\N|5|\N"],
}


@pytest.fixture
def dump_dir(tmp_path):
    folder = tmp_path / "dump"
    folder.mkdir()
    for name, lines in RETAINED_LINES.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines + PURGED_LINES.get(name, []))
        )
    return str(folder)


def test_dump_writes_manifests_and_copies_retained_lines_verbatim(
    spark, dump_dir, tables, output
):
    original_stats = snapshot_file_stats(dump_dir)
    policy_args = ["--days", "90", "--domains", "all", "--as-of", "2025-01-01"]
    dump_args = ["dump", "--dump", dump_dir, "--output", output, *policy_args]
    assert main(dump_args, spark) == 4
    store = TableStore(spark, output)
    for name, lines in RETAINED_LINES.items():
        files = Path(get_retained_dump(store).folder, name).glob("part-*")
        assert [
            line for file in files for line in file.read_text().splitlines()
        ] == lines
    assert (
        collect_sorted_values(store.table("media_manifest"), "file_path")
        == [f"{MEDIA_ROOT}/a|b\\.wav"] * 2
    )
    assert collect_sorted_rows(store.table("voicemail_manifest")) == [
        ("old", MAILBOX_DIR)
    ]
    assert collect_sorted_values(store.table(DUMP_QUARANTINE), "raw_line") == [
        "bad|a|soon|/x|f|",
        "unreadable",
    ]
    assert collect_sorted_rows(store.table(DUMP_REPORT).filter("rows_purged > 0")) == [
        ("call_recordings", 2, 0),
        ("fax_logs", 1, 1),
        ("voicemail_messages", 1, 0),
    ]
    assert snapshot_file_stats(dump_dir) == original_stats
    assert main(dump_args, spark) == 2

    listings_dir = tables(
        voicemail_files=[(MAILBOX_DIR, "msg_old.wav"), (MAILBOX_DIR, "msg_young.wav")]
    )
    assert main(["orders", "--data", listings_dir, "--output", output], spark) == 0
    assert read_work_order_paths(TableStore(spark, output)) == [
        f"{MAILBOX_DIR}/msg_old.wav"
    ]


def test_parsed_lines_are_scanned_only_for_outputs_that_contain_them(
    spark, dump_dir, output, passes_over
):
    workspace = Workspace(spark, "dump-lines")
    purge_dump(
        Dump(spark, dump_dir), Policy(90), AS_OF, TableStore(spark, output), workspace
    )
    scan_counts = {
        spark.read.parquet(str(folder)).columns[0]: passes_over(folder.name)
        for folder in Path(workspace.path).iterdir()
    }
    # One scan each for retained lines, plus one for the manifest (recordings) or quarantine (fax logs).
    assert (scan_counts["call_recording_uuid"], scan_counts["fax_log_uuid"]) == (2, 2)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize("listed", [0, 2])
def test_report_handles_nulls_duplicates_empty_tables_and_missing_or_duplicate_tenant(
    spark, dump_dir, output, configure, settings, listed
):
    configure(settings)
    Path(dump_dir, "domains").write_text("a|a.test|t\n" * listed)
    Path(dump_dir, "fax_files").write_text("damage made up for the test\n\n")
    store = TableStore(spark, output)
    workspace = Workspace(spark, "dump-lines")
    flagged_df = purge_dump(Dump(spark, dump_dir), Policy(90), AS_OF, store, workspace)
    assert collect_sorted_rows(store.table(DUMP_REPORT)) == [
        ("call_recordings", 2 * listed, 0),
        ("domains", 0, 0),
        ("fax_files", 0, 2),
        ("fax_logs", listed, 1),
        ("voicemail_messages", listed, 0),
        ("voicemails", 0, 0),
        ("xml_cdr", 0, 0),
    ]
    assert flagged_df.filter("is_purged").count() == 4 * listed
    assert store.table(DUMP_QUARANTINE).count() == 3
