"""Report and audit tests against hand-computed results, covering boundaries, nulls and ties."""

from datetime import timedelta

import pytest

from callsweep.audits.files import (
    missing_media_files,
    orphan_media_files,
    stranded_voicemail_files,
)
from callsweep.audits.splits import fax_history_split_by_purge, recording_cdr_mismatches
from callsweep.estimates.summaries import approx_age_quantiles, approx_purge_counts
from callsweep.jobs.archive import archive_and_restore_cdr
from callsweep.jobs.drills import resume_stopped_run, run_with_failed_job
from callsweep.jobs.manifests import file_removal_manifest
from callsweep.jobs.policy import clean_recordings_and_cdr, clean_voicemail_messages
from callsweep.plans.retention import Policy
from callsweep.reports.policies import (
    overridden_policies,
    policy_problems,
    policy_tenant_scope,
    schedule_change_impact,
    unaddressable_tenants,
)
from callsweep.reports.previews import (
    cdr_survivors,
    mailbox_purge_summary,
    never_purged_rows,
)
from callsweep.reports.replay import replay_purge_requests
from callsweep.reports.requests import (
    normalize_purge_requests,
    unknown_requested_domains,
)
from callsweep.reports.storage import (
    directory_space_after_purge,
    log_space_by_node,
    reclaimable_bytes_by_tenant,
)
from callsweep.reports.what_if import local_time_cutoffs, scope_mode_counts
from callsweep.sinks.store import TableStore
from tests.small_system import LOG_DIR, MAILBOX_DIR
from tests.support import (
    ONE_MICROSECOND,
    days_ago,
    to_epoch_seconds,
    collect_sorted_rows,
    collect_sorted_values,
)

DOMAINS = [("a", "a.test"), ("b", "b.test"), ("c", "c.test"), ("unnamed", None)]
DUE = days_ago(90)
NOT_DUE = days_ago(90) + ONE_MICROSECOND


def test_invalid_policies_are_ranked_by_rows_left_unpurged(spark, tables):
    policies = [
        (1, "daily", 365, "all"),
        (2, "daily", 90, "Include", "a.test"),
        (3, "daily", 90, " ALL"),
        (4, "daily", 90, "exclude", "a.test, typo.test"),
        (5, "daily", 90, None, "a.test"),
        (6, "other", None, "include", "a.test"),
    ]
    cdr_rows = [(tenant, tenant, DUE) for tenant, _ in DOMAINS]
    cdr_rows += [
        ("young", "a", NOT_DUE),
        ("goes anyway", "a", days_ago(365)),
        ("undated", "a", None),
    ]
    data_dir = tables(domains=DOMAINS, retention_policies=policies, xml_cdr=cdr_rows)
    assert collect_sorted_rows(policy_problems(spark, data_dir)) == [
        (2, "daily", "bad_mode", 1, 1, 3),
        (3, "daily", "bad_mode", 4, 4, 1),
        (4, "daily", "unknown_domain", 2, 2, 2),
        (5, "daily", "bad_mode", 1, 1, 4),
        (6, "other", "bad_days", 1, 3, 1),
    ]


def test_unnamed_tenant_is_covered_only_by_scope_mode_all(spark, tables):
    policies = [
        (1, "daily", 0, "all"),
        (2, "daily", 0, "exclude", "a.test,b.test"),
        (3, "daily", 0, "include", "a.test, a.test"),
        (4, "daily", -1, "all"),
    ]
    scope_df = policy_tenant_scope(
        spark, tables(domains=DOMAINS, retention_policies=policies)
    )
    assert collect_sorted_rows(scope_df, "policy_id", "domain_uuid") == [
        *((1, tenant) for tenant, _ in DOMAINS),
        (2, "c"),
        (3, "a"),
    ]


def test_policy_is_overridden_by_first_policy_with_strictly_shorter_retention(
    spark, tables
):
    policies = [
        (1, "daily", 180, "include", "a.test"),
        (2, "daily", 90, "all"),
        (3, "daily", 90, "include", "a.test"),
    ]
    timestamps = [
        NOT_DUE,
        DUE,
        DUE,
        days_ago(180) + ONE_MICROSECOND,
        days_ago(180),
        None,
    ]
    cdr_rows = [(str(timestamp), "a", timestamp) for timestamp in timestamps]
    data_dir = tables(domains=DOMAINS, retention_policies=policies, xml_cdr=cdr_rows)
    assert collect_sorted_rows(overridden_policies(spark, data_dir)) == [
        (1, "a", "daily", 180, 2, 90, 3)
    ]


def test_schedule_change_counts_rows_between_old_and_new_cutoffs(spark, tables):
    policies = [
        (1, "daily", 180, "include", "a.test, b.test, c.test"),
        (2, "proposed", 90, "include", "a.test"),
        (3, "proposed", 180, "include", "c.test"),
    ]
    timestamps = (NOT_DUE, DUE, days_ago(180), None)
    cdr_rows = [
        (f"{tenant} {timestamp}", tenant, timestamp)
        for tenant in "abc"
        for timestamp in timestamps
    ]
    data_dir = tables(domains=DOMAINS, retention_policies=policies, xml_cdr=cdr_rows)
    assert collect_sorted_rows(schedule_change_impact(spark, data_dir)) == [
        ("a", "a.test", 180, 90, 1, 0),
        ("b", "b.test", 180, None, 0, 1),
    ]


def test_reports_tenants_not_uniquely_addressable_by_name(spark, tables):
    unaddressable_domains = [
        ("twin", "a.test"),
        ("keyword", "all"),
        ("padded", "b.test "),
    ]
    data_dir = tables(
        domains=DOMAINS + unaddressable_domains, fax_logs=[("log", "twin", None)] * 2
    )
    report_df = unaddressable_tenants(spark, data_dir)
    assert collect_sorted_rows(report_df, "domain_uuid", "problem", "records_held") == [
        ("a", "shared_name", 0),
        ("keyword", "keyword", 0),
        ("padded", "bad_characters", 0),
        ("twin", "shared_name", 2),
        ("unnamed", "no_name", 0),
    ]


def test_stranded_voicemail_files_report_first_matching_cause(spark, tables):
    valid_uuid, no_mailbox_uuid, unknown_uuid = (
        f"{letter * 8}-1111-2222-3333-444444444444" for letter in "abc"
    )
    file_names = [
        valid_uuid,
        f"{unknown_uuid}_{valid_uuid}",
        "greeting",
        f".{valid_uuid}",
        f".{unknown_uuid}",
        valid_uuid.upper(),
        no_mailbox_uuid,
    ]
    data_dir = tables(
        domains=DOMAINS,
        voicemails=[("box", "a", "100")],
        voicemail_messages=[(valid_uuid, "box", "a"), (no_mailbox_uuid, None, "a")],
        voicemail_files=[(MAILBOX_DIR, name) for name in file_names] * 2,
    )
    report_df = stranded_voicemail_files(spark, data_dir)
    assert collect_sorted_rows(report_df, "file_name", "found_uuid", "cause") == [
        (f".{valid_uuid}", valid_uuid, "hidden"),
        (f".{unknown_uuid}", unknown_uuid, "no_message"),
        (valid_uuid.upper(), valid_uuid, "unreachable"),
        (no_mailbox_uuid, no_mailbox_uuid, "unreachable"),
    ]


def test_recording_cdr_mismatches_report_first_matching_finding(spark, tables):
    pairs = {
        "split": (("a", DUE, "/r", "x"), ("b", NOT_DUE, "/r", "y")),
        "tenant": (("a", None, "/r", "x"), (None, None, "/r", "y")),
        "file": (("a", DUE, "/r", "x"), ("a", DUE, "/r", None)),
        "agreed": ((None, DUE, None, "x"), (None, NOT_DUE, "/r", None)),
    }
    recordings, cdr_rows = (
        [(key, *pair[side]) for key, pair in pairs.items()] for side in (0, 1)
    )
    cdr_rows += [("unrecorded", "a", DUE), ("uncatalogued", "a", DUE, "", "")]
    data_dir = tables(
        domains=DOMAINS, call_recordings=[*recordings, ("lone",)], xml_cdr=cdr_rows * 2
    )
    assert collect_sorted_rows(recording_cdr_mismatches(spark, data_dir)) == [
        ("file", "file_differs", True, True),
        ("lone", "no_call", False, None),
        ("split", "split_by_purge", True, False),
        ("tenant", "tenant_differs", False, False),
        ("uncatalogued", "no_recording", None, True),
    ]


def test_fax_loses_delivery_proof_when_all_successful_attempts_are_purged(
    spark, tables
):
    faxes = [(path, "a", NOT_DUE, path) for path in ("/lost", "/proven", "/whole", "")]
    attempts = [
        ("1", "a", DUE, "/lost", True),
        ("2", "a", None, "/lost", None),
        ("3", "a", DUE, "/proven", True),
        ("4", "gone", DUE, "/proven", True),
        ("5", "a", DUE, "", True),
    ]
    data_dir = tables(domains=DOMAINS, fax_files=faxes, fax_logs=attempts * 2)
    assert collect_sorted_rows(fax_history_split_by_purge(spark, data_dir)) == [
        ("/lost", 0, 1, 1, 1, True),
        ("/proven", 0, 1, 1, 1, False),
    ]


def test_voicemail_purge_uses_message_tenant_not_mailbox_tenant(spark, tables):
    cutoff_epoch = to_epoch_seconds(DUE)
    data_dir = tables(
        domains=DOMAINS,
        voicemails=[
            ("box", "a", "100"),
            ("ownerless", None, None),
            ("calm", "a", "101"),
        ],
        voicemail_messages=[
            ("m1", "box", "a", cutoff_epoch, None, 1, "SaVeD"),
            ("m2", "box", "b", cutoff_epoch, None, 1, "saved "),
            ("m3", "box", "a", cutoff_epoch + 1, None, 1, "saved"),
            ("m4", "box", "a", None),
            ("m5", "ownerless", "a", cutoff_epoch),
            ("m6", "calm", "gone", cutoff_epoch),
            ("m7", None, "a", cutoff_epoch),
        ],
        voicemail_files=[(MAILBOX_DIR, name) for name in ("m1", "m1", "m1_m2", ".m1")],
    )
    assert collect_sorted_rows(mailbox_purge_summary(spark, data_dir)) == [
        ("box", "a", "100", 2, 2, 1, 1),
        ("ownerless", None, None, 1, 0, 0, 1),
    ]
    purged_df = clean_voicemail_messages(spark, data_dir)
    assert collect_sorted_rows(
        purged_df, "voicemail_message_uuid", "in_manifest", "files_matched"
    ) == [
        ("m1", True, 2),
        ("m2", True, 0),
        ("m5", False, 0),
        ("m7", False, 0),
    ]


def test_media_files_are_matched_on_exact_path_string(spark, tables):
    data_dir = tables(
        domains=DOMAINS,
        retention_policies=[(1, "daily", 90, "all")],
        call_recordings=[
            ("due", "a", DUE, "/r", "x"),
            ("empty", "a", None, "/r", "empty"),
        ],
        xml_cdr=[("due", "a", DUE, "/r", "x")] * 2
        + [("half", "a", DUE, "/r", None), ("absent", "a", NOT_DUE, "/r/", "x")],
        media_files=[("/r/x", 5), ("/r/X", None), ("/r/X", None), ("/r/empty", 0)],
    )
    assert collect_sorted_rows(file_removal_manifest(spark, data_dir)) == [
        ("/r/x", 1, 2, 0)
    ]
    assert collect_sorted_values(orphan_media_files(spark, data_dir), "file_path") == [
        "/r/X"
    ]
    missing_df = missing_media_files(spark, data_dir)
    assert collect_sorted_rows(missing_df, "file_path", "problem") == [
        ("/r//x", "absent"),
        ("/r/empty", "empty"),
    ]
    purged_df = clean_recordings_and_cdr(spark, data_dir, policy=Policy(90))
    assert collect_sorted_rows(purged_df, "row_uuid", "file_path") == [
        *[("due", "/r/x")] * 3,
        ("half", None),
    ]


@pytest.fixture
def one_leg_per_fate(tables):
    """Write CDRs named after their retention outcome. The schedule covers only the first tenant."""
    cdr_rows = [
        *[("purged", "a", DUE, "/r/a", "x")] * 2,
        ("too_young", "a", NOT_DUE, "/r/b", "y"),
        ("no_time", "a", None, "/r/a", "x"),
        ("not_covered", "unnamed", days_ago(180)),
        ("unknown_tenant", "gone", DUE),
        ("no_tenant", None, None),
    ]
    return tables(
        domains=[("a", "alder.example"), ("unnamed", None)],
        retention_policies=[(1, "daily", 90, "include", "alder.example")],
        xml_cdr=cdr_rows,
        media_files=[("/r/a/x", 5), ("/r/a/x", 5), ("/r/b/y", None)],
    )


def collect_cdr_rows(report_df):
    return collect_sorted_rows(
        report_df.filter("table_name = 'xml_cdr'").drop("table_name")
    )


def test_retained_cdrs_report_first_matching_reason(spark, one_leg_per_fate):
    reasons = collect_sorted_rows(
        cdr_survivors(spark, one_leg_per_fate), "xml_cdr_uuid", "kept_because"
    )
    assert len(reasons) == 5 and all(cdr_uuid == reason for cdr_uuid, reason in reasons)
    assert collect_cdr_rows(never_purged_rows(spark, one_leg_per_fate)) == [
        (None, "no_tenant", 1),
        ("a", "no_time", 1),
        ("gone", "unknown_tenant", 1),
        ("unnamed", "not_covered", 1),
    ]


def test_purge_counts_by_scope_retention_period_and_time_zone(spark, one_leg_per_fate):
    assert collect_cdr_rows(scope_mode_counts(spark, one_leg_per_fate)) == [
        ("all", 3, 4, 2),
        ("exclude", 0, 7, 0),
        ("include", 2, 5, 1),
        ("none", 0, 7, 0),
    ]
    counts_by_period = collect_cdr_rows(approx_purge_counts(spark, one_leg_per_fate))
    assert counts_by_period == [(90, 7, 3), (180, 7, 1), (365, 7, 0)]
    age_quantiles = collect_cdr_rows(approx_age_quantiles(spark, one_leg_per_fate))
    assert age_quantiles == [("a", 3, 90, 90, 90), ("unnamed", 1, 180, 180, 180)]
    cutoffs_df = local_time_cutoffs(spark, one_leg_per_fate).filter(
        "retention_days = 90"
    )
    assert collect_sorted_rows(
        cutoffs_df, "zone_name", "record_cutoff", "file_cutoff", "cdr_purged"
    ) == [
        ("America/New_York", DUE - timedelta(hours=1), DUE, 1),
        ("Australia/Sydney", DUE + timedelta(hours=1), DUE, 4),
        ("UTC", DUE, DUE, 3),
    ]


def test_file_is_counted_once_and_reclaimable_if_any_referencing_row_is_purged(
    spark, one_leg_per_fate
):
    tenant_storage = collect_sorted_rows(
        reclaimable_bytes_by_tenant(spark, one_leg_per_fate)
    )
    assert tenant_storage == [("a", "alder.example", 2, 5, 1, 5)]
    assert collect_sorted_rows(
        directory_space_after_purge(spark, one_leg_per_fate)
    ) == [
        ("/r", 2, 5, 1, 0, False),
        ("/r/a", 1, 5, 0, 0, True),
        ("/r/b", 1, 0, 1, 0, False),
    ]


def test_recovery_drills_include_duplicate_rows_in_counts(spark, one_leg_per_fate):
    assert collect_cdr_rows(resume_stopped_run(spark, one_leg_per_fate)) == [(3, 4, 1)]
    assert collect_sorted_rows(run_with_failed_job(spark, one_leg_per_fate)) == [
        ("fax", "failed", 0, 4),
        ("logs", "ok", 0, 4),
        ("recordings_and_cdr", "ok", 3, 4),
        ("voicemail", "ok", 0, 4),
    ]
    assert collect_sorted_rows(archive_and_restore_cdr(spark, one_leg_per_fate)) == [
        (None, 0, 1, 0),
        ("a", 2, 4, 2),
        ("gone", 0, 1, 0),
        ("unnamed", 1, 0, 0),
    ]


def test_log_entries_are_assigned_first_matching_category(spark, tables):
    entries = [
        (f"{LOG_DIR}-old", "switch.log.1", False, 1, None),
        (LOG_DIR, "switch.log.2", None, 2, DUE),
        (LOG_DIR, "switch.log", True, 3, DUE),
        (LOG_DIR, "Switch.log.3", True, 4, DUE),
        (LOG_DIR, "switch.log.4", True, 5, DUE),
        (LOG_DIR, "switch.log.5", True, 6, NOT_DUE),
        (LOG_DIR, "switch.log.6", True, None, None),
    ]
    log_usage_df = log_space_by_node(
        spark, tables(log_files=[("node", *entry) for entry in entries] * 2)
    )
    assert collect_sorted_rows(log_usage_df.drop("node_name")) == [
        ("expired", 1, 5, DUE),
        ("live", 1, 3, DUE),
        ("not_a_file", 1, 2, DUE),
        ("other_directory", 1, 1, None),
        ("other_name", 1, 4, DUE),
        ("retained", 2, 6, NOT_DUE),
    ]


def test_normalizes_valid_requests_and_reports_unknown_domain_positions(spark, tables):
    requests = [
        (1, None, " 010", "b.test ,\ta.test,b.test"),
        (2, None, "2147483648", " all", "a.test"),
        (3, None, "2147483647", "all"),
        (4, None, None, "a.test, all, A.test, all", "all"),
    ]
    data_dir = tables(domains=DOMAINS, purge_requests=requests)
    assert collect_sorted_rows(normalize_purge_requests(spark, data_dir)) == [
        (1, 10, "include", "b.test, a.test, b.test", 2),
        (2, None, "exclude", "a.test", 1),
        (3, 2147483647, "all", None, 0),
    ]
    assert collect_sorted_rows(unknown_requested_domains(spark, data_dir)) == [
        (4, "domains", 2, "all", True),
        (4, "domains", 3, "A.test", False),
        (4, "domains", 4, "all", False),
        (4, "exclude", 1, "all", True),
    ]


def test_replay_purges_cdr_when_request_cutoff_is_before_year_one(spark, tables):
    data_dir = tables(domains=DOMAINS, purge_requests=[(1, DUE, "800000", "all")])
    start_expr = (
        "TIMESTAMP_NTZ '2024-10-03 00:00:00' - make_dt_interval(800000 - int(id))"
    )
    TableStore(spark, data_dir).save(
        xml_cdr=spark.range(2).selectExpr(
            "string(id) AS xml_cdr_uuid",
            "'a' AS domain_uuid",
            f"{start_expr} AS start_stamp",
            f"{start_expr} AS insert_date",
        )
    )
    assert collect_sorted_rows(replay_purge_requests(spark, data_dir)) == [
        ("0", 1, DUE)
    ]
