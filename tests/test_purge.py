"""Tests for selecting the rows and files to purge."""

from collections import Counter
from dataclasses import replace

import pytest

from callsweep.operators.frames import create_local_df
from callsweep.operators.logs import expired_logs, log_manifest
from callsweep.operators.media import media_manifest
from callsweep.operators.purge import Purge
from callsweep.operators.voicemail import match_files, voicemail_manifest
from callsweep.plans.retention import Policy
from callsweep.presets import AS_OF, STANDARD_POLICY
from callsweep.sources.dataset import Dataset, DataFrameSource
from callsweep.sources.schemas import CDR, DEFAULT_LAYOUT, MESSAGES, RECORD_TABLES
from tests.support import (
    ONE_MICROSECOND,
    days_ago,
    to_epoch_seconds,
    collect_sorted_rows,
    collect_sorted_values,
)

DOMAINS = [("a", "a.test"), ("b", "b.test"), ("unnamed", None)]
CUTOFF = days_ago(90)


def make_purge(spark, data_dir):
    return Purge.by_policy(Dataset(spark, data_dir), Policy(90), AS_OF)


def test_cutoff_is_inclusive_and_rows_without_timestamp_or_tenant_are_retained(
    spark, tables
):
    legs = [
        ("before", "a", CUTOFF - ONE_MICROSECOND),
        ("on", "a", CUTOFF),
        ("on", "a", CUTOFF),
        ("unnamed", "unnamed", CUTOFF),
        ("after", "a", CUTOFF + ONE_MICROSECOND),
        ("no time", "a", None),
        ("no tenant", None, CUTOFF),
        ("orphan", "gone", CUTOFF),
    ]
    purge = make_purge(spark, tables(domains=DOMAINS, xml_cdr=legs))
    assert collect_sorted_values(purge.purged(CDR), CDR.key) == [
        "before",
        "on",
        "on",
        "unnamed",
    ]
    assert collect_sorted_values(purge.survivors(CDR), CDR.key) == [
        "after",
        "no tenant",
        "no time",
        "orphan",
    ]


@pytest.mark.parametrize("table", RECORD_TABLES, ids=lambda table: table.name)
def test_union_of_purged_and_retained_rows_equals_input(spark, awkward_dir, table):
    dataset = Dataset(spark, awkward_dir)
    purge = Purge.by_policy(dataset, STANDARD_POLICY, AS_OF)
    purged_rows = purge.purged(table).collect()
    retained_df = purge.survivors(table)
    assert purged_rows
    assert Counter(purged_rows + retained_df.collect()) == Counter(
        dataset.table(table.name).collect()
    )
    assert (
        Purge(DataFrameSource({table.name: retained_df}), purge.plan)
        .purged(table)
        .isEmpty()
    )


def test_row_without_file_is_purged_but_omitted_from_manifest(spark, tables):
    legs = [
        ("whole", "a", CUTOFF, "/rec", " a|b.wav"),
        ("empty", "a", CUTOFF, "", ""),
        ("no name", "a", CUTOFF, "/rec", None),
        ("young", "a", AS_OF, "/rec", "young.wav"),
    ]
    purge = make_purge(spark, tables(domains=DOMAINS, xml_cdr=legs))
    assert purge.purged(CDR).count() == 3
    assert collect_sorted_values(media_manifest(purge), "file_path") == [
        "/",
        "/rec/ a|b.wav",
    ]


def test_mailbox_dir_uses_message_tenant(spark, tables):
    cutoff_epoch = to_epoch_seconds(CUTOFF)
    messages = [
        ("foreign", "box", "b", cutoff_epoch),
        ("nameless tenant", "box", "unnamed", cutoff_epoch),
        ("no number", "numberless", "a", cutoff_epoch),
        ("no mailbox", "gone", "a", cutoff_epoch),
        ("young", "box", "a", cutoff_epoch + 1),
    ]
    mailboxes = [("box", "a", "007"), ("numberless", "a", None)]
    purge = make_purge(
        spark,
        tables(domains=DOMAINS, voicemails=mailboxes, voicemail_messages=messages),
    )
    manifest_df = voicemail_manifest(
        purge, replace(DEFAULT_LAYOUT, voicemail_root="/vm")
    )
    assert collect_sorted_rows(manifest_df) == [
        ("foreign", "/vm/b.test/007"),
        ("nameless tenant", None),
    ]
    assert purge.purged(MESSAGES).count() == 4


def test_voicemail_file_matching_agrees_with_brute_force(spark):
    base_uuid = "00000000-1111-2222-3333-4444aaaabbbb"
    overlapping_uuid = "aaaabbbb-5555-6666-7777-888888888888"
    ids = [
        base_uuid,
        overlapping_uuid,
        base_uuid.upper(),
        f"{base_uuid}\n",
        "",
        "aa",
        "%",
        ".*",
        "📞",
        "x" * 99,
    ]
    names = [
        f"msg_{base_uuid}.wav",
        f".{base_uuid}",
        base_uuid + overlapping_uuid[8:],
        f"f{base_uuid}0{base_uuid}",
    ]
    names += [
        base_uuid.upper(),
        f"{base_uuid}\n",
        "",
        "aaa",
        "100%",
        "a.*b",
        "é📞",
        "greeting.wav",
    ]
    names += [f"📞{base_uuid}", f"-📞-{overlapping_uuid}-", base_uuid[1:]]
    messages = [(key, "/vm/a") for key in ids] + [("greeting", None), ("wav", "/vm/b")]
    files = [
        (folder, name, 1)
        for folder in ("/vm/a", "/vm/a/old", "/vm/b")
        for name in names
    ]
    matches_df = match_files(
        create_local_df(spark, messages, f"{MESSAGES.key} string, mailbox_dir string"),
        create_local_df(
            spark, files * 2, "dir_path string, file_name string, size_bytes bigint"
        ),
    )
    assert collect_sorted_rows(
        matches_df, MESSAGES.key, "dir_path", "file_name"
    ) == sorted(
        (key, directory, name)
        for key, mailbox_dir in messages
        for directory, name, _ in files
        if directory == mailbox_dir and key in name and not name.startswith(".")
    )


def test_log_manifest_lists_only_expired_rotated_regular_files_in_log_dir(
    spark, tables
):
    entries = [
        ("n", "/logs", "app.log.1", True, 0, CUTOFF),
        ("n", "/logs", "app.log.1", True, 0, CUTOFF),
        ("n", "/logs", "app.log.", True, None, days_ago(91) + ONE_MICROSECOND),
        ("n", "/logs", "app.log.2", True, 5, CUTOFF + ONE_MICROSECOND),
        ("n", "/logs", "app.log.3", True, 5, None),
        ("n", "/logs", "app.log.4", None, 5, CUTOFF),
        ("n", "/logs", "app.log.5", False, 5, CUTOFF),
        ("n", "/logs", "app.log", True, 5, CUTOFF),
        ("n", "/logs", "app_log.1", True, 5, CUTOFF),
        ("n", "/logs/old", "app.log.1", True, 5, CUTOFF),
    ]
    listing_df = Dataset(spark, tables(log_files=entries)).table("log_files")
    layout = replace(DEFAULT_LAYOUT, log_dir="/logs", rotated_log_prefix="app.log.")
    manifest_df = log_manifest(expired_logs(listing_df, 90, AS_OF, layout))
    assert collect_sorted_rows(manifest_df, "file_path", "age_days") == [
        ("/logs/app.log.", 90),
        ("/logs/app.log.1", 90),
    ]
    assert expired_logs(listing_df, None, AS_OF, layout).isEmpty()
