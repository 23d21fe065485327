"""Hand-computed report tests for ties and boundary cases that random data rarely covers."""

from datetime import date, timedelta

from callsweep.audits.splits import call_chains_split_by_purge
from callsweep.audits.volume import purge_volume_spikes
from callsweep.plans.retention import Policy
from callsweep.plans.scope import INCLUDE
from callsweep.presets import AS_OF
from callsweep.reports.previews import caller_erasure_outlook, expiry_calendar
from callsweep.reports.storage import retention_days_for_budget
from callsweep.reports.what_if import retention_what_if
from tests.support import (
    ONE_MICROSECOND,
    days_ago,
    to_epoch_seconds,
    collect_sorted_rows,
)


def test_budget_selects_longest_period_retaining_at_most_half_of_bytes(spark, tables):
    files = [
        ("exactly half", "1", days_ago(10), 50),
        ("exactly half", "2", days_ago(40), 50),
        ("over half", "3", days_ago(10), 51),
        ("over half", "4", days_ago(40), 50),
        ("ancient", "5", days_ago(9000), 5),
        ("ancient", "5", AS_OF, 5),
        ("stuck", "6", None, 4),
        ("stuck", "7", AS_OF + ONE_MICROSECOND, 4),
        ("stuck", "8", days_ago(10), 4),
    ]
    data_dir = tables(
        domains={(tenant,) for tenant, *_ in files},
        call_recordings=[
            (str(i), tenant, timestamp, "/rec", name)
            for i, (tenant, name, timestamp, _) in enumerate(files)
        ],
        media_files=[(f"/rec/{name}", size) for _, name, _, size in files],
    )
    assert collect_sorted_rows(retention_days_for_budget(spark, data_dir)) == [
        ("ancient", 5, 3650, 0),
        ("exactly half", 100, 40, 50),
        ("over half", 101, 10, 0),
        ("stuck", 12, None, None),
    ]


def test_spike_detection_uses_median_of_previous_28_days(spark, tables):
    alternate_day_counts = dict.fromkeys(range(2, 31, 2), 3)
    call_counts = {
        "spike": alternate_day_counts | {0: 7},
        "just four times": alternate_day_counts | {0: 6},
        "out of the blue": {0: 5},
        "too few": {0: 4},
    }
    legs = [
        (f"{tenant} {day_offset} {call_index}", tenant, days_ago(90 + day_offset))
        for tenant, daily_counts in call_counts.items()
        for day_offset, count in daily_counts.items()
        for call_index in range(count)
    ]
    assert collect_sorted_rows(
        purge_volume_spikes(spark, tables(domains=zip(call_counts), xml_cdr=legs))
    ) == [
        ("out of the blue", date(2025, 1, 1), 5, 0.0),
        ("spike", date(2025, 1, 1), 7, 1.5),
    ]


def test_legs_that_share_only_a_missing_parent_are_separate_calls(spark, tables):
    def make_leg(leg_id, parent_id, age_days):
        id_fields = {"xml_cdr_uuid": leg_id, "originating_leg_uuid": parent_id}
        return id_fields | {"domain_uuid": "a", "start_stamp": days_ago(age_days)}

    legs = [
        make_leg("a", "lost", 100),
        make_leg("b", "lost", 1),
        make_leg("d", "lost", 100),
        make_leg("c", "d", 1),
    ]
    split_calls_df = call_chains_split_by_purge(
        spark, tables(domains=[("a",)], xml_cdr=legs)
    )
    assert collect_sorted_rows(split_calls_df) == [
        ("c", 1, 1, 1, days_ago(100), days_ago(1))
    ]


def test_expiry_calendar_computes_exact_run_number_for_nanosecond_epoch(spark, tables):
    epoch_nanos = to_epoch_seconds(AS_OF) * 10**9 + 1
    data_dir = tables(
        domains=[("a",)],
        retention_policies=[(1, "daily", 2**31 - 1, "all")],
        voicemail_messages=[("message", None, "a", epoch_nanos)],
    )
    run_number = 2**31 - 1 - (to_epoch_seconds(AS_OF) - epoch_nanos) // 86_400
    assert collect_sorted_rows(expiry_calendar(spark, data_dir)) == [
        ("voicemail_messages", run_number, 1, 1)
    ]


def test_reports_use_custom_as_of_and_policy(spark, tables):
    noon = AS_OF + timedelta(hours=12)
    # The caller numbers are synthetic.
    faxes = [
        ("1", "a", noon - timedelta(days=2), None, None, "+9990001"),
        ("2", "a", noon - timedelta(days=2) + ONE_MICROSECOND, None, None, "+9990002"),
        ("3", "b", noon, None, None, "+9990003"),
    ]
    data_dir = tables(domains=[("a", "a.test"), ("b", "b.test")], fax_files=faxes)
    what_if_df = retention_what_if(spark, data_dir, longest_days=3, as_of=noon)
    assert collect_sorted_rows(
        what_if_df.filter("table_name = 'fax_files'").drop("table_name")
    ) == [
        (0, 3, 0, 2),
        (1, 2, 1, 1),
        (2, 1, 2, 1),
        (3, 0, 3, 0),
    ]
    policy = Policy(2, INCLUDE, ("a.test",))
    assert collect_sorted_rows(
        caller_erasure_outlook(spark, data_dir, policy=policy, as_of=noon)
    ) == [
        ("+9990001", 1, 0, 0),
        ("+9990002", 1, 0, 1),
        ("+9990003", 1, 1, None),
    ]
