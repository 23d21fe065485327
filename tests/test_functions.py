"""Tests for the time, argument and path column expressions."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from callsweep.functions import arguments, paths, times
from callsweep.functions.times import instant
from callsweep.presets import AS_OF
from tests.support import ONE_MICROSECOND, days_ago, to_epoch_seconds


@pytest.fixture
def evaluate(spark):
    """Provide a function that maps each input to the value of the expression built from it."""

    def evaluate_exprs(build_expr, inputs):
        return dict(
            zip(
                inputs,
                spark.range(1).select([build_expr(value) for value in inputs]).first(),
            )
        )

    return evaluate_exprs


def text(value):
    return lit(value).cast("string")


def test_instant_ignores_session_timezone(evaluate):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 1)
    with_offset = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    expected = {in_dst_gap: in_dst_gap, with_offset: AS_OF}
    assert evaluate(instant, expected) == expected


def test_age_days_rounds_down_and_is_negative_for_future_timestamps(evaluate):
    expected = {
        AS_OF + ONE_MICROSECOND: -1,
        AS_OF: 0,
        days_ago(90) + ONE_MICROSECOND: 89,
        days_ago(90): 90,
    }
    assert (
        evaluate(lambda t: times.age_days(instant(t), instant(AS_OF)), expected)
        == expected
    )


def test_epoch_age_days_is_exact_over_bigint_range(evaluate):
    now = datetime(2025, 1, 1, 7, 8, 9, 500_000)
    seconds = [
        -(2**63),
        -86_401,
        -1,
        0,
        to_epoch_seconds(now),
        to_epoch_seconds(now) + 1,
        1_700_000_000_000,
        2**63 - 1,
    ]
    ages = evaluate(
        lambda s: times.epoch_age_days(lit(s).cast("bigint"), instant(now)), seconds
    )
    assert ages == {s: (to_epoch_seconds(now) - s) // 86_400 for s in seconds}


def test_from_epoch_preserves_cutoff_comparison_for_out_of_range_values(evaluate):
    expected = {
        -(2**63): True,
        -1: True,
        to_epoch_seconds(AS_OF): True,
        to_epoch_seconds(AS_OF) + 1: False,
    }
    expected |= {2**63 - 1: False, None: None}

    def is_expired(seconds):
        return times.from_epoch(lit(seconds).cast("bigint")) <= instant(AS_OF)

    assert evaluate(is_expired, expected) == expected


def test_cutoff_is_null_for_out_of_range_retention_period(evaluate):
    expected = {0: AS_OF, 365: datetime(2024, 1, 2), 2**31 - 1: None, None: None}
    assert (
        evaluate(lambda n: times.days_before(instant(AS_OF), lit(n)), expected)
        == expected
    )


def test_calendar_days_follow_daylight_saving_time(evaluate):
    expected = {
        "UTC": datetime(2024, 10, 3),
        "America/New_York": datetime(2024, 10, 2, 23),
        "Australia/Sydney": datetime(2024, 10, 3, 1),
    }
    now = instant(AS_OF)
    assert (
        evaluate(lambda tz: times.calendar_days_before(now, lit(90), tz), expected)
        == expected
    )
    for zone, cutoff in expected.items():
        ages = {cutoff: 90, cutoff + ONE_MICROSECOND: 89}
        assert (
            evaluate(
                lambda t, tz=zone: times.calendar_age_days(instant(t), now, tz), ages
            )
            == ages
        )


def test_due_date_is_first_midnight_at_or_after_expiry(evaluate):
    expected = {
        days_ago(90): date(2025, 1, 1),
        days_ago(90) + ONE_MICROSECOND: date(2025, 1, 2),
    }
    assert evaluate(lambda t: times.due_date(instant(t), lit(90)), expected) == expected


def test_is_day_count_requires_ascii_digits(evaluate):
    valid = ["0", "010", " 90\t", "\v7\r", "9" * 30]
    invalid = [
        None,
        "",
        " ",
        "+1",
        "-1",
        "1.0",
        "1 2",
        "٩٠",
        "\N{NO-BREAK SPACE}1",
        "1\x85",
    ]
    actual = evaluate(
        lambda value: arguments.is_day_count(text(value)), valid + invalid
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_parse_day_count_uses_decimal_despite_leading_zeros(evaluate):
    expected = {
        "010": 10,
        "08": 8,
        "0" * 40 + "5": 5,
        "2147483647": 2**31 - 1,
        "2147483648": None,
    }
    assert (
        evaluate(lambda value: arguments.parse_day_count(text(value)), expected)
        == expected
    )


def test_is_tenant_list_validates_syntax(evaluate):
    valid = ["a", " a.b ,\tC-9 ", "all, all", ", ".join(["tenant.example"] * 50_000)]
    invalid = [
        None,
        "",
        ",",
        "a,",
        ",a",
        "a,,b",
        "a b",
        "a_b",
        "é",
        "'a'",
        "a\N{LINE SEPARATOR}",
    ]
    actual = evaluate(
        lambda value: arguments.is_tenant_list(text(value)).alias("ok"), valid + invalid
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_join_path_returns_null_only_for_null_segments(evaluate):
    expected = {
        ("/a/", " b"): "/a// b",
        ("", ""): "/",
        ("/a", None): None,
        (None, "b"): None,
    }
    assert (
        evaluate(lambda segments: paths.join_path(*map(text, segments)), expected)
        == expected
    )


def test_lists_ancestor_directories_of_file(evaluate):
    expected = {
        "/a/b/c": ["/a", "/a/b"],
        "a//📞/": ["a", "a/", "a//📞"],
        "//a": ["/"],
        "/a": [],
        "a": [],
        "": [],
    }

    def get_ancestors(path):
        return paths.directory_and_ancestors(paths.parent_directory(text(path)))

    assert evaluate(get_ancestors, expected) == expected


def test_path_problem_returns_first_validation_error(evaluate):
    expected = {
        "": "relative",
        "a/../b": "relative",
        "/elsewhere/..": "parent_step",
        "/media-old/a": "outside_root",
        "/media//a": "not_normal",
        "/media/./a": "not_normal",
        "/media/a/": "not_normal",
        "/media/..\n": "odd_text",
        "/media/a ": "odd_text",
        "/media/.../ a|*.wav": None,
    }
    assert (
        evaluate(lambda path: paths.path_problem(text(path), "/media"), expected)
        == expected
    )
