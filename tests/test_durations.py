"""Tests that stage duration quantiles are exact while shuffling only a subset of rows."""

import random
from datetime import timedelta

from parcelpace.analytics.durations import parcel_stage_durations
from parcelpace.sources.schemas import TIMETABLE
from tests.compare import assert_same_rows, run_reference_query
from tests.counters import count_rows_shuffled
from tests.depot import TICK, parse_time

START = parse_time("2024-06-03 09:00")


def test_shuffles_only_durations_near_quantiles(spark, depot):
    for seconds in random.Random(2).sample(range(100_000), 2000):
        timestamps = (START + stage * timedelta(seconds=seconds) for stage in range(4))
        depot.scan(depot.parcel(), *timestamps)
    source_dir = depot.write()
    durations_df = parcel_stage_durations(spark, source_dir)
    assert_same_rows(
        durations_df, run_reference_query(source_dir, "parcel_stage_durations")
    )
    assert 0 < count_rows_shuffled(durations_df) < 2000


def test_handles_negative_durations_nulls_and_duplicate_scans(spark, depot):
    minute = timedelta(minutes=1)
    durations_by_code = {
        "A1": [-minute, -TICK, minute],
        "B1": [-minute, -2 * minute],
        "7": [minute],
    }
    for code, to_box_durations in (durations_by_code | {None: [minute]}).items():
        for duration in to_box_durations:
            parcel_id = depot.parcel(code)
            depot.scan(parcel_id, created=START)
            depot.scan(parcel_id, boxed=START + duration)
    for parcel_id in (None, -1, depot.parcel(designated_sector_id=None)):
        depot.scan(parcel_id, created=START, boxed=START)
    depot.scan(depot.parcel("C1"), created=START, departed=START)
    depot.rows[TIMETABLE] *= 2
    expected = [
        ("", "to_box", 1, 0, 60.0, 60.0, 60),
        ("A", "to_box", 2, 1, 30.0, 54.0, 60),
        ("B", "to_box", 0, 2, None, None, None),
    ]
    assert_same_rows(parcel_stage_durations(spark, depot.write()), expected)


def test_empty_input_returns_no_durations(spark, empty):
    assert parcel_stage_durations(spark, empty).collect() == []
