"""Boundary tests for column expressions. The malformed inputs are synthetic."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from railcast.analytics.feeds import resolve_lookback_period
from railcast.functions import clock, delays, geo, parsing, slots, text
from tests.railway import make_timestamp

# This time does not exist in the session time zone: daylight saving moves the clocks from 02:00 to 03:00.
DST_GAP_TIMESTAMP = datetime(2024, 10, 6, 2, 30)


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper asserting that an expression over column ``x`` maps each key of ``cases`` to its value."""

    def assert_expression_results(expression, cases: dict) -> None:
        input_df = spark.createDataFrame(
            pa.table({"x": list(cases)}), _infer_schema(next(iter(cases)))
        )
        assert dict(input_df.select("x", expression).collect()) == cases

    return assert_expression_results


def _infer_schema(sample_value) -> str:
    return f"x {({datetime: 'timestamp_ntz', float: 'double', str: 'string'})[type(sample_value)]}"


def test_only_zero_delay_is_categorized_as_no_delay(check):
    expected = {
        -60.0: "max_5min_delay",
        0.0: "no_delay",
        300.0: "max_5min_delay",
        301.0: "more_than_5min_delay",
    }
    check(delays.delay_category("x"), expected)


def test_commute_periods_include_end_hour_and_exclude_weekends(check):
    friday = {
        "06:59": "other",
        "07:00": "morning_commute",
        "10:59": "morning_commute",
        "11:00": "other",
    }
    friday |= {
        "15:59": "other",
        "16:00": "evening_commute",
        "19:59": "evening_commute",
        "20:00": "other",
    }
    weekend = {make_timestamp("08:00", 5): "other", make_timestamp("08:00", 6): "other"}
    check(
        clock.daypart("x"),
        {make_timestamp(time, 4): daypart for time, daypart in friday.items()}
        | weekend,
    )


def test_day_of_week_is_zero_on_sunday_and_week_starts_on_monday(check):
    check(
        clock.day_of_week("x"),
        {
            make_timestamp("08:00", 6): 0,
            make_timestamp("08:00"): 1,
            make_timestamp("08:00", 5): 6,
        },
    )
    check(
        clock.week_start("x"),
        {
            make_timestamp("00:00"): date(2024, 10, 7),
            make_timestamp("23:59", -1): date(2024, 9, 30),
        },
    )


def test_quarter_hour_rounds_down(check):
    check(
        clock.quarter_hour("x"),
        {
            make_timestamp("08:14"): 0,
            make_timestamp("08:15"): 15,
            make_timestamp("08:40"): 30,
            make_timestamp("08:59"): 45,
        },
    )


def test_timestamps_in_dst_gap_preserve_wall_clock_time(check):
    check(slots.page_name("x"), {DST_GAP_TIMESTAMP: "2024-10-06T02-30.json"})
    check(slots.request_key("x"), {DST_GAP_TIMESTAMP: "2024-10-06T02%3A30"})
    check(slots.page_slot("x"), {"a/2024-10-06T02-30.json": DST_GAP_TIMESTAMP})
    check(clock.timestamp_ntz_literal(DST_GAP_TIMESTAMP), {"": DST_GAP_TIMESTAMP})


def test_page_slot_is_null_for_invalid_file_names(check):
    invalid_names = [
        "2024-10-07T08-00.json.tmp",
        "2024-02-30T08-00.json",
        "2024-10-07T24-00.json",
        "x2024-10-07T08-00.json",
    ]
    check(
        slots.page_slot("x"),
        {"2024-10-07T08-03.json": make_timestamp("08:03")}
        | dict.fromkeys([*invalid_names, "2024-10-07", ""]),
    )


def test_parse_time_ignores_utc_offset_and_rejects_malformed_input(check):
    valid = {
        f"2024-10-07T08:00:00{suffix}": make_timestamp("08:00")
        for suffix in ("", "Z", ".000Z", "+05:30", "-01:00")
    }
    malformed = [
        "",
        "2024-10-07",
        "2024-10-07 08:00:00",
        "2024-10-07T08:00",
        "2024-10-07T08:00:60",
    ]
    malformed += ["2024-10-07T08:00:00\n", "0000-01-01T00:00:00"]
    check(parsing.parse_time("x"), valid | dict.fromkeys(malformed))


def test_parse_number_accepts_only_json_number_syntax(check):
    malformed = dict.fromkeys(
        ["", "1,5", "+1", "01", ".5", "1.", " 1", "1d", "NaN", "Infinity", "true", "１"]
    )
    check(
        parsing.parse_number("x"), {"0": 0.0, "-60": -60.0, "1.5e2": 150.0} | malformed
    )


def test_parse_json_object_requires_exactly_one_complete_object(check):
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '[{"a": 1}]',
        "{'a': 1}",
    ]
    check(
        parsing.parse_json_object("x", "a: string")["a"],
        {' {"a": 1}\n': "1"} | dict.fromkeys([*malformed, "", "null"]),
    )


def test_identifiers_are_normalized(check):
    check(
        text.strip_prefix("x", "p://"),
        {"p://1/2/p://3": "1/2/3", "P://1": "P://1", "p://": ""},
    )
    check(text.trim_leading_zeros(col("x")), {"00470/100": "470/100", "000": ""})
    check(text.country_code("x", "p://"), {"p://91/": "91"})
    check(text.station_name("x"), {"L'Isle d’Or": "L Isle d’Or"})
    check(text.train_type("x"), {"XP154": "XP", "XPa12B": "XPB", "123": "", "É1": ""})


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(0.001, 1000), min_size=20))
def test_coordinate_text_uses_shortest_representation(check, magnitudes):
    values = [5.0, 0.0, *magnitudes, *(-magnitude for magnitude in magnitudes)]
    check(
        geo.coordinate_text("x"),
        {value: repr(value).removesuffix(".0") for value in values},
    )


def test_great_circle_distance_handles_antipodal_points(check):
    check(
        F.round(geo.great_circle_km("0D", "0D", "x", "0D")),
        {0.0: 0.0, 90.0: 10008.0, 180.0: 20015.0},
    )


@pytest.mark.parametrize(
    ("now", "period"),
    [
        (
            datetime(2024, 11, 5, 13, 29, 59),
            (datetime(2024, 10, 5, 13, 20), datetime(2024, 11, 5, 13, 20)),
        ),
        (
            datetime(2024, 3, 31, 0, 10),
            (datetime(2024, 2, 29, 0, 10), datetime(2024, 3, 31, 0, 10)),
        ),
        (datetime(2025, 1, 1), (datetime(2024, 12, 1), datetime(2025, 1, 1))),
    ],
)
def test_default_lookback_period_is_one_calendar_month(now, period):
    assert resolve_lookback_period(now) == period
