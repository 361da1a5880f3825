from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import at, make_df, rows_of
from threadtally.functions import times
from threadtally.operators.activity import with_utc_month

LEAP_DAY_NOON = at("2024-02-29 12:00")


def evaluate(spark, column_fn, values, sql_type="string"):
    input_df = make_df(spark, [(value,) for value in values], f"value {sql_type}")
    return dict(rows_of(input_df.select("value", column_fn("value"))))


def test_parse_time_text_requires_valid_timestamp_in_exact_format(spark):
    expected = {
        "Thu, 29 Feb 2024 12:00:00 GMT": LEAP_DAY_NOON,
        "Mon, 29 Feb 2024 12:00:00 UTC": LEAP_DAY_NOON,
        "Fri, 1 Mar 2024 00:00:00 GMT": at("2024-03-01"),
        "Sun, 10 Oct 1582 00:00:00 GMT": at("1582-10-10"),
        "Fri, 31 Dec 9999 23:59:59 GMT": at("9999-12-31 23:59:59"),
        "Wed, 29 Feb 2023 12:00:00 GMT": None,
        "Thu, 00 Feb 2024 12:00:00 GMT": None,
        "Sat, 01 Jan 0000 00:00:00 GMT": None,
        "Thu, 29 Feb 2024 24:00:00 GMT": None,
        "Thu, 29 Feb 2024 23:59:60 GMT": None,
        "Thu, 29 Feb 2024 12:00:00 +0200": None,
        "Thu, 29 FEB 2024 12:00:00 GMT": None,
        "Day, 29 Feb 2024 12:00:00 GMT": None,
        "Thu, 29 Feb 2024 12:00:00 GMT\n": None,
        "2024-02-29T12:00:00": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, times.parse_time_text, expected) == expected


def test_parse_epoch_text_accepts_up_to_ten_digits_and_truncates_fraction(spark):
    expected = {
        "1709208000": LEAP_DAY_NOON,
        "1709208000.9999999999": LEAP_DAY_NOON,
        "999999999.0": at("2001-09-09 01:46:39"),
        "0": at("1970-01-01"),
        **dict.fromkeys(
            ["17092080000", "1709208000.", ".5", "-1", "1e9", " 1", "1\n", "nan", ""]
        ),
    }
    assert evaluate(spark, times.parse_epoch_text, expected) == expected


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.datetimes(), min_size=30))
def test_calendar_functions_match_python_datetime(spark, timestamps):
    # The first value falls in a daylight saving gap in the session time zone.
    edge_cases = [
        "2022-09-25 03:00",
        "1969-12-31 23:59:59.5",
        "2024-01-31 23:59:59.999999",
    ]
    timestamps = [ts.replace(tzinfo=UTC) for ts in timestamps] + list(
        map(at, edge_cases)
    )
    month = times.month_number("t")
    result_df = make_df(spark, [(ts,) for ts in timestamps], "t timestamp").select(
        times.cursor_text("t"),
        times.utc_date("t"),
        times.utc_hour("t"),
        times.utc_hour_start("t"),
        times.format_month_label(month),
        times.month_start(month),
        times.parse_month_label(times.format_month_label(month)),
    )
    assert rows_of(result_df) == [
        (
            ts.isoformat()[:19],
            ts.date(),
            ts.hour,
            ts.replace(minute=0, second=0, microsecond=0),
            ts.isoformat()[:7],
            ts.date().replace(day=1),
            times.report_month_number(ts.date()),
        )
        for ts in timestamps
    ]


@pytest.mark.parametrize(
    "posted",
    ["'1709251199.9'", "1709251199.9D", "1709251199", "timestamp_seconds(1709251199)"],
)
def test_with_utc_month_accepts_string_numeric_and_timestamp_inputs(spark, posted):
    result_df = with_utc_month(spark.sql(f"SELECT {posted} AS posted"))
    assert rows_of(result_df) == [(at("2024-02-29 23:59:59"), "2024-02")]


def test_seconds_between_rounds_down_after_subtracting(spark):
    rows = [(at("2024-01-01 00:00:00.9"), at("2024-01-01 00:00:02.1"))]
    delay_df = make_df(spark, rows, "a timestamp, b timestamp").select(
        times.seconds_between("a", "b")
    )
    assert rows_of(delay_df) == [(1,)]


@pytest.mark.parametrize(
    "moment", [datetime(2024, 2, 29, 12), datetime(1500, 1, 1, microsecond=1)]
)
def test_naive_datetime_is_treated_as_utc(spark, moment):
    literal_df = spark.range(1).select(times.timestamp_literal(moment))
    assert rows_of(literal_df) == [(moment.replace(tzinfo=UTC),)]


def test_report_date_defaults_to_today():
    assert times.report_month_number(None) == times.report_month_number(
        datetime.now(UTC).date()
    )
    assert (
        times.report_month_number(date(2024, 1, 31))
        == times.report_month_number(date(2023, 12, 1)) + 1
    )
