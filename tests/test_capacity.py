"""Tests for the capacity formula and parcel allocation to drivers scheduled on the run date."""

import pytest

from parcelpace import Settings
from parcelpace.operators.frames import create_summary_df
from parcelpace.plans.capacity import CAPACITY_COLUMNS, capacity
from parcelpace.plans.staffing import allocate_parcels, fixed_flex_allocation
from parcelpace.sources.schemas import SCHEDULE_TYPES, SCHEDULES
from tests.compare import assert_same_rows, select


@pytest.fixture
def available(spark):
    rows = [("A", "Friday", "100"), ("B_", "friday", "100"), ("C", "friday", "unknown")]
    return create_summary_df(
        spark, rows, "area string, day string, available_delivery_time string"
    )


def test_capacity_handles_invalid_numbers_and_missing_column(spark, available):
    cases = {"30": (30.0, 3), "-30": (-30.0, -4), "1e-320": (1e-320, 0)}
    cases |= dict.fromkeys(["0", "-0.0", "", "n/a", "NaN", "Infinity", None], (None, 0))
    rows = [
        *(("A", "FRIDAY", text) for text in cases),
        ("a", "friday", "5"),
        ("C", "friday", "5"),
    ]
    schema = "Area string, day string, predicted_time_per_delivery string"
    expected = [
        ("A", "friday", None, pace, 100.0, max_shipping)
        for pace, max_shipping in cases.values()
    ]
    expected += [(area, "friday", None, 5.0, 0.0, 0) for area in "aC"]
    assert_same_rows(
        capacity(create_summary_df(spark, rows, schema), available), expected
    )


def test_missing_predictions_return_empty_result_with_expected_columns(available):
    result_df = capacity(None, available)
    assert (tuple(result_df.columns), result_df.collect()) == (CAPACITY_COLUMNS, [])


def test_blue_shifts_exclude_areas_by_exact_match_by_default(spark, available):
    shifts = [("BLUE", "A"), ("BLUE", "B"), ("BLUE", None), ("blue", "C")]
    schedule_df = create_summary_df(spark, shifts, "type string, area string")

    def collect_areas(*args):
        return {row.area for row in capacity(available, available, *args).collect()}

    assert collect_areas(schedule_df) == {"B_", "C"}
    assert collect_areas(schedule_df, Settings(blue_ignores_underscores=True)) == {"C"}
    assert (
        collect_areas(None)
        == collect_areas(schedule_df.filter("false"))
        == {"A", "B_", "C"}
    )


def test_allocates_to_fixed_drivers_before_flex_drivers(spark):
    areas = [("A", 101, 30), ("B_", 45, 30), ("C", 70, 30), ("D", 9, 0), ("E", 5, 30)]
    report_df = create_summary_df(
        spark, areas, "area string, deliveries bigint, max_shipping bigint"
    )
    drivers = [(1, True, "A"), (2, True, "A"), (3, False, "A"), (4, False, "A")]
    drivers += [(5, True, "B"), (6, True, "B"), (7, False, "B"), (8, False, "C")]
    drivers += [(9, True, "D"), (1, True, "A"), (1, True, "E")]
    drivers = create_summary_df(
        spark, drivers, "user_id bigint, fixed boolean, area string"
    )
    expected_loads = {
        "A": [("fixed", 30), ("fixed", 30), ("flex", 21), ("flex", 20)],
        "B_": [("fixed", 23), ("fixed", 22), ("flex", 0)],
        "C": [("flex", 30), ("unassigned", 40)],
        "D": [("fixed", 0), ("unassigned", 9)],
        "E": [("unassigned", 5)],
    }
    assert_same_rows(
        allocate_parcels(report_df, drivers, seed=1).select("area", "kind", "parcels"),
        [
            (area, *load)
            for area, area_loads in expected_loads.items()
            for load in area_loads
        ],
    )


def test_unambiguous_driver_type_overrides_shift(spark, depot):
    depot.round(parcels=60, seconds=18000)
    depot.open_parcels("A1", 5)
    cases = [("WHITE", ["FLEX", "FLEX", None], "flex"), ("YELLOW", ["fixed"], "fixed")]
    cases += [("WHITE", ["FIXED", "FLEX"], "fixed"), ("YELLOW", [], "flex")]
    type_rows = depot.rows[SCHEDULE_TYPES] = []
    for driver, (shift, declared_types, _) in enumerate(cases):
        depot.dispatch(driver, "A1", shift)
        type_rows += [
            (depot.rows[SCHEDULES][-1][0], driver_type)
            for driver_type in declared_types
        ]
    driver_types_df = fixed_flex_allocation(spark, depot.write()).select(
        "user_id", "kind"
    )
    assert_same_rows(
        driver_types_df, [(driver, case[-1]) for driver, case in enumerate(cases)]
    )
