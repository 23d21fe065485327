"""Tests for purge request impact and replay, using dense histories to cover ordering and ties."""

from datetime import timedelta
from random import Random

import pytest

from callsweep.plain_sql import load_job_sql
from callsweep.presets import AS_OF
from callsweep.reports.replay import replay_purge_requests
from callsweep.reports.requests import purge_request_impact
from tests.support import (
    ONE_MICROSECOND,
    assert_matches_sql,
    days_ago,
    collect_sorted_rows,
)

DOMAINS = [("a", "a.test"), ("twin", "a.test"), ("b", "b.test"), ("unnamed", None)]


def test_leg_is_attributed_to_first_matching_request_after_insertion(spark, tables):
    def make_leg(leg_id, tenant, started_at, inserted_at):
        return dict(
            xml_cdr_uuid=leg_id,
            domain_uuid=tenant,
            start_stamp=started_at,
            insert_date=inserted_at,
        )

    requests = [
        (9, days_ago(50), "30", "all", "b.test"),
        (8, days_ago(40), "100", "all"),
        (7, days_ago(20), "0", "a.test"),
        (6, days_ago(20), "10", "all"),
    ]
    legs = [
        make_leg("on time", "a", days_ago(80), None),
        make_leg("too young", "twin", days_ago(80) + ONE_MICROSECOND, None),
        make_leg("just stored", "a", days_ago(200), days_ago(50)),
        make_leg("stored late", "a", days_ago(200), days_ago(50) + ONE_MICROSECOND),
        make_leg("excluded", "b", days_ago(200), None),
        make_leg("unnamed", "unnamed", days_ago(100), None),
        make_leg("fresh", "a", days_ago(20), days_ago(25)),
        make_leg("never", "a", days_ago(200), AS_OF),
    ]
    data_dir = tables(domains=DOMAINS, purge_requests=requests, xml_cdr=legs)
    assert dict(
        collect_sorted_rows(replay_purge_requests(spark, data_dir).drop("purged_at"))
    ) == {
        "on time": 9,
        "too young": 6,
        "just stored": 9,
        "stored late": 8,
        "excluded": 8,
        "unnamed": 6,
        "fresh": 7,
    }
    expected_impact = [(6, 4, 7), (7, 2, 6), (8, 4, 4), (9, 2, 4)]
    assert collect_sorted_rows(purge_request_impact(spark, data_dir)) == expected_impact


@pytest.mark.parametrize("period_count", [1, 2, 3, 4, 5, 8, 9, 33])
def test_replay_matches_sql_for_varying_retention_period_counts(
    spark, tables, period_count
):
    rng = Random(period_count)
    periods = rng.sample(range(1, 40), period_count) + [0] * (period_count % 2)
    scopes = [
        ("all", None),
        ("all", "a.test"),
        ("a.test", None),
        ("b.test, a.test", None),
    ]

    def generate_timestamp():
        return days_ago(rng.randrange(160) / 2) + ONE_MICROSECOND * rng.randrange(2)

    requests = [
        (
            request_id,
            generate_timestamp(),
            str(periods[request_id % len(periods)]),
            *rng.choice(scopes),
        )
        for request_id in range(70)
    ]
    legs = [
        {
            "xml_cdr_uuid": str(leg_id),
            "domain_uuid": rng.choice(DOMAINS)[0],
            "start_stamp": started_at,
            "insert_date": started_at + timedelta(days=rng.randrange(-2, 90) / 2),
        }
        for leg_id, started_at in enumerate(generate_timestamp() for _ in range(1500))
    ]
    data_dir = tables(domains=DOMAINS, purge_requests=requests, xml_cdr=legs)
    replayed_df = replay_purge_requests(spark, data_dir)
    assert (
        assert_matches_sql(replayed_df, load_job_sql(replay_purge_requests), data_dir)
        > 500
    )
