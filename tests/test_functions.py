import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from fleettune.functions.numeric import (
    bytes_to_mb,
    one_if_zero,
    percent,
    rounded_ratio,
    integer_divide,
)
from fleettune.functions.text import (
    ascii_upper,
    full_name,
    format_size,
    unicode_lower,
    unicode_upper,
)
from fleettune.functions.times import (
    days_since,
    truncate_to_minute,
    seconds_between,
    truncate_to_week,
)
from tests.support import create_df, collect_rows

MAX_LONG = 2**63 - 1


def evaluate(spark, ddl, rows, expression):
    return [
        value
        for (value,) in collect_rows(create_df(spark, ddl, rows).select(expression))
    ]


def divide_half_up(dividend: int, divisor: int, places: int) -> Fraction:
    scaled = Fraction(dividend, divisor) * 10**places
    return Fraction(
        int(abs(scaled) + Fraction(1, 2)) * (1 if scaled > 0 else -1), 10**places
    )


@pytest.mark.parametrize("places", [0, 2, 3, 4])
def test_rounded_ratio_is_exact_at_and_near_ties(spark, places):
    rng = random.Random(places)
    pairs = [
        (MAX_LONG, 1),
        (-MAX_LONG - 1, 1),
        (1, MAX_LONG),
        (MAX_LONG, MAX_LONG),
        (0, -5),
    ]
    for _ in range(300):
        factor = rng.randrange(1, 10 ** rng.randrange(1, 14))
        tie = rng.choice([-1, 1]) * (2 * rng.randrange(10**4) + 1) * factor
        divisor = rng.choice([-1, 1]) * 2 * 10**places * factor
        pairs += [(tie - 1, divisor), (tie, divisor), (tie + 1, divisor)]
    actual = evaluate(spark, "a long, b long", pairs, rounded_ratio("a", "b", places))
    assert [Fraction(value) for value in actual] == [
        divide_half_up(a, b, places) for a, b in pairs
    ]


def test_division_by_zero_returns_null_unless_guarded(spark):
    rows = [(500, 0), (500, None), (None, 4), (1, 8)]
    assert evaluate(spark, "a long, b long", rows, percent("a", "b")) == [
        None,
        None,
        None,
        Decimal("12.50"),
    ]
    guarded_ratio = rounded_ratio("a", one_if_zero("b"))
    assert evaluate(spark, "a long, b long", rows, guarded_ratio) == [
        500,
        None,
        None,
        Decimal("0.13"),
    ]


def test_bytes_to_mb_rounds_half_up(spark):
    assert evaluate(spark, "b long", [(131072,), (131071,)], bytes_to_mb("b")) == [
        Decimal("0.13"),
        Decimal("0.12"),
    ]


def test_integer_divide_truncates_towards_zero_without_precision_loss(spark):
    rows = [(1000, 51), (-1000, 51), (MAX_LONG, 1)]
    assert evaluate(spark, "a long, b long", rows, integer_divide("a", "b")) == [
        19,
        -19,
        MAX_LONG,
    ]


def test_format_size_switches_unit_at_10240(spark):
    expected = {
        None: None,
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        10485247: "10239 kB",
        10485248: "10 MB",
        57 * 2**30: "57 GB",
        20 * 2**40: "20 TB",
        MAX_LONG: "8192 PB",
    }
    assert evaluate(
        spark, "b long", [(size,) for size in expected], format_size("b")
    ) == list(expected.values())


def test_full_name_keeps_separator_when_a_name_is_null(spark):
    ddl = "first_name string, last_name string"
    rows = [(None, "Lee"), (" Al", None), (None, None), ("Al", "Lee")]
    assert evaluate(spark, ddl, rows, full_name()) == [" Lee", " Al ", " ", "Al Lee"]
    assert evaluate(spark, ddl, rows, full_name(null_as_empty=False)) == [
        None,
        None,
        None,
        "Al Lee",
    ]


def test_ascii_upper_preserves_non_ascii_letters(spark):
    assert evaluate(spark, "t string", [("straße_é1",)], ascii_upper("t")) == [
        "STRAßE_é1"
    ]


def test_unicode_case_conversion_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        result_df = create_df(spark, "t string", [("iIäß",)]).select(
            unicode_upper("t"), unicode_lower("t")
        )
        assert collect_rows(result_df) == [("IIÄSS", "iiäß")]
    finally:
        locale.setDefault(original_locale)


def test_days_since_rounds_elapsed_time(spark):
    timestamps = [
        datetime(2025, 3, 30, 12),
        datetime(2025, 3, 30, 12, 0, 0, 1),
        datetime(2025, 4, 1, 12),
        None,
    ]
    elapsed_days = evaluate(
        spark,
        "t timestamp_ntz",
        [(ts,) for ts in timestamps],
        days_since("t", datetime(2025, 4, 1)),
    )
    assert elapsed_days == [2, 1, -1, None]


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 59, 999999)
    timestamps_df = create_df(
        spark, "a timestamp_ntz, b timestamp_ntz", [(datetime(2025, 3, 9), dst_gap_ts)]
    )
    assert collect_rows(
        timestamps_df.select(
            truncate_to_minute("b"), truncate_to_week("b"), seconds_between("a", "b")
        )
    ) == [(datetime(2025, 3, 9, 2, 30), date(2025, 3, 3), Decimal("9059.999999"))]
