"""Tests for the time, text and JSON column expressions. The malformed JSON is synthetic."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from parcelpace.functions import clock, json_fields, text
from parcelpace.operators.frames import create_summary_df
from tests.depot import TICK, parse_time


def evaluate(spark, expression, data_type, values):
    """Evaluate the expression over a column ``x`` and return a dict of input to result."""
    df = create_summary_df(spark, [(value,) for value in values], f"x {data_type}")
    return dict(df.select("x", expression).collect())


def test_local_date_rolls_over_at_3pm_utc(spark):
    rollover = datetime(2024, 3, 9, 15)
    expected = {
        rollover - TICK: date(2024, 3, 9),
        rollover: date(2024, 3, 10),
        None: None,
    }
    assert evaluate(spark, clock.local_date("x"), "timestamp_ntz", expected) == expected


def test_seconds_between_truncates_toward_zero_and_ignores_dst(spark):
    start = datetime(2024, 3, 10, 1)
    expected = {
        start + timedelta(seconds=s): int(s) for s in (1.999999, -1.999999, -0.5, 7200)
    }
    seconds = clock.seconds_between(clock.timestamp_ntz_lit(start), "x")
    assert evaluate(spark, seconds, "timestamp_ntz", expected) == expected


def test_in_local_hours_is_inclusive_at_microsecond_precision(spark):
    start = parse_time("2024-06-01 08:00")
    end = parse_time("2024-06-01 11:00")
    expected = {start - TICK: False, start: True, end: True, end + TICK: False}
    expected[parse_time("1969-01-01 09:00")] = True
    in_range = clock.in_local_hours("x", timedelta(hours=17), timedelta(hours=20))
    assert evaluate(spark, in_range, "timestamp_ntz", expected) == expected


def test_ceil_tick_index_returns_first_tick_at_or_after_timestamp(spark):
    origin = datetime(2024, 1, 1, 3, 10)
    later = origin + 400 * clock.DAY
    expected = {
        origin - clock.DAY: -1,
        origin - TICK: 0,
        origin: 0,
        later: 400,
        later + TICK: 401,
    }
    tick_index = clock.ceil_tick_index("x", clock.timestamp_ntz_lit(origin), clock.DAY)
    assert evaluate(spark, tick_index, "timestamp_ntz", expected) == expected


def test_extract_area_removes_only_ascii_digits(spark):
    expected = {
        "AB03": "AB",
        "a1b2 ": "ab ",
        "B_7": "B_",
        "서울１2": "서울１",
        "42": "",
        None: None,
    }
    assert evaluate(spark, text.extract_area("x"), "string", expected) == expected


def test_format_decimal_rounds_half_away_from_zero_without_scientific_notation(spark):
    decimals = {
        100.0: "100",
        0.5: "0.5",
        1 / 3: "0.33333333",
        1.5e-8: "0.00000002",
        -1e-12: "0",
    }
    decimals |= {1.000000005: "1.00000001", 1e21: "1" + "0" * 21, None: None}
    integers = {20.5: "21", -20.5: "-21", 18000.0: "18000", 0.0: "0", -0.4: "0"}
    assert evaluate(spark, text.format_decimal("x", 8), "double", decimals) == decimals
    assert evaluate(spark, text.format_decimal("x"), "double", integers) == integers


def test_delivery_date_states(spark):
    expected = {
        None: "no_metadata",
        "": "invalid_json",
        '{"delivery_date": "20240615"': "invalid_json",
        '{"delivery_date": "20240615"} x': "invalid_json",
        "{'delivery_date': '20240615'}": "invalid_json",
        '{"delivery_date":"20240615"},{}] junk': "invalid_json",
        '{"delivery_date":"20240615"},null]': "invalid_json",
        "1,2]": "invalid_json",
        "null": "absent",
        "7": "absent",
        '[{"delivery_date": "20240615"}]': "absent",
        '{"delivery_date": null}': "absent",
        '{"DELIVERY_DATE": "20240615"}': "absent",
        '{"gift": {"delivery_date": "20240615"}}': "absent",
        '{"delivery_date": "20240615"}': "dated",
        '{"delivery_date": 20240229}': "dated",
        '{"delivery_date": "00010101"}': "dated",
        '{"delivery_date": "00000101"}': "unreadable",
        '{"delivery_date": "20230229"}': "unreadable",
        '{"delivery_date": "20240615\\n"}': "unreadable",
        '{"delivery_date": "2024-06-15"}': "unreadable",
        '{"delivery_date": 20240615.0}': "unreadable",
        '{"delivery_date": {}}': "unreadable",
        '{"delivery_date": ""}': "unreadable",
    }
    orders = create_summary_df(
        spark, zip(expected, expected), "text string, metadata string"
    )
    actual = json_fields.with_delivery_date(orders).collect()
    assert {row.text: row.state for row in actual} == expected
    assert all(
        (row.state == "dated") == (row.delivery_date is not None) for row in actual
    )


def test_match_delivery_date_requires_valid_json_and_exact_match(spark):
    day = date(2024, 6, 15)
    expected = {
        '{"delivery_date": "20240615"}': day,
        '{"delivery_date": 20240615}': day,
        '{"delivery_date": "2024061\\u0035"}': day,
        '{"delivery_date": "20240614", "note": "20240615"}': None,
        '{"delivery_date": " 20240615"}': None,
        '{"delivery_date": "20240615", "chan': None,
        '{"delivery_date":"20240615"},{}] junk': None,
        None: None,
    }
    matched_date = json_fields.match_delivery_date(F.col("x"), [day])
    assert evaluate(spark, matched_date, "string", expected) == expected


def test_parse_sector_ids_replaces_invalid_elements_with_null(spark):
    expected = {
        '[12, "3", "007"]': [12, 3, 7],
        '[null, 1.0, 1e2, " 4", "-4", true, [5], 6]': [None] * 7 + [6],
        "[99999999999999999999]": [None],
        "[]": [],
        "[1, 2": None,
        "[1] 2": None,
        "[101],[2]]": None,
        '[101,{"a":1,"a":2},-4,"1\\u0032"]': [101, None, -4, 12],
        '{"0": 1}': None,
        "12": None,
        None: None,
    }
    assert (
        evaluate(spark, json_fields.parse_sector_ids(F.col("x")), "string", expected)
        == expected
    )
