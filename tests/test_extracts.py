"""Boundary-value tests for the business rules of the four extracts."""

from datetime import UTC, date, datetime, timedelta, timezone

from parcelpace import Settings
from parcelpace.operators.frames import create_summary_df
from parcelpace.plans.demand import open_volume
from parcelpace.plans.histories import (
    available_time_history,
    drop_split_days,
    service_history,
)
from parcelpace.plans.schedule import driver_schedule
from parcelpace.plans.training import area_day_rollup, category_codes, training_set
from parcelpace.sources import schemas
from tests.compare import assert_same_rows
from tests.depot import RUN_DATE, RUN_TIME, TICK


def collect_driver_ids(history_df) -> set[int]:
    return {row.user_id for row in history_df.collect()}


def test_histories_apply_different_time_of_day_filters(spark, depot):
    depot.round("2024-06-07 16:59:59.999999", driver=1)
    depot.round("2024-06-07 17:00", driver=2)
    depot.round("2024-06-07 20:00", driver=3)
    depot.round("2024-06-07 20:00:00.5", driver=4)
    depot.round("2024-06-07 21:00:00.5", driver=5)
    for driver, completed in {6: "02:59:59.999999", 7: "03:00"}.items():
        container = depot.container(driver)
        for _ in range(30):
            parcel_id = depot.parcel(container=container)
            depot.scan(
                parcel_id,
                departed="2024-06-07 19:00",
                completed=f"2024-06-08 {completed}",
            )
    source_dir = depot.write()
    assert collect_driver_ids(service_history(spark, source_dir)) == {2, 3, 6}
    assert collect_driver_ids(available_time_history(spark, source_dir)) == {2, 3, 4}


def test_histories_filter_on_parcel_count_pace_area_and_house_accounts(spark, depot):
    for parcel_count in (14, 15, 69, 70):
        depot.round(driver=parcel_count, parcels=parcel_count)
    depot.round(driver=1, parcels=15, seconds=15 * 1200)
    depot.round(driver=2, parcels=15, seconds=15 * 1200 + 1)
    depot.round("2024-06-07 19:00", driver=3, seconds=-600)
    depot.round(driver=4)
    depot.round(driver=4, code="B1", parcels=1)
    depot.round(driver=5, code="취소")
    depot.round(driver=464)
    depot.round(driver=None)
    source_dir = depot.write()
    assert collect_driver_ids(service_history(spark, source_dir)) == {15, 69, 1, 3}
    assert collect_driver_ids(available_time_history(spark, source_dir)) == {
        15,
        69,
        1,
        2,
        3,
        464,
    }


def test_lookback_window_follows_run_time_and_rows_are_sorted(spark, depot):
    days = [date(2024, 3, 15), date(2024, 3, 16), date(2024, 6, 14), date(2024, 6, 15)]
    for day, code in zip(days, ["B1", "B1", "A1", "A1"]):
        depot.round(f"{day} 18:00", code)
    source_dir = depot.write()
    next_day_settings = Settings(datetime(2024, 6, 15, 3, 10))
    assert [row.date for row in service_history(spark, source_dir).collect()] == [
        days[2],
        days[1],
    ]
    assert [
        row.date
        for row in service_history(spark, source_dir, next_day_settings).collect()
    ] == days[2:]


def test_run_date_is_local_for_aware_and_naive_run_times():
    seoul_time = datetime(2024, 6, 15, 0, 30, tzinfo=timezone(timedelta(hours=9)))
    settings = Settings(seoul_time)
    assert settings == Settings(seoul_time.astimezone(UTC).replace(tzinfo=None))
    assert (settings.run_date, settings.run_day) == (seoul_time.date(), "saturday")


def test_available_time_starts_at_first_delivery_and_uses_boxed_weekday(spark, depot):
    depot.round("2024-06-07 18:00", parcels=20, seconds=6000, boxed="2024-06-06 23:00")
    expected = [(date(2024, 6, 7), 6 * 3600 - 300, "A", "thursday", 7, 20)]
    assert_same_rows(available_time_history(spark, depot.write()), expected)


def test_split_day_is_dropped_unless_second_round_is_below_min_size(spark, depot):
    for driver, second_round_size in {1: 15, 2: 14}.items():
        depot.round(driver=driver, parcels=20 + driver, color="WHITE")
        depot.round(driver=driver, parcels=second_round_size, color=None)
    expected = [(date(2024, 6, 7), "A", "friday", 22, 6000, 1)]
    assert_same_rows(area_day_rollup(spark, depot.write()), expected)


def test_drop_split_days_keeps_rows_with_null_driver(spark):
    keys = [(RUN_DATE, user_id) for user_id in (1, 1, 2, None, None)]
    filtered_df = drop_split_days(
        create_summary_df(spark, keys, "date date, user_id bigint")
    )
    assert_same_rows(filtered_df, keys[2:])


def test_category_codes_include_areas_excluded_from_training(spark, depot):
    for driver, (code, parcel_count) in enumerate(
        {"7": 50, "😀1": 51, "Ａ1": 51, "Z1": 51}.items()
    ):
        depot.round(code=code, driver=driver, parcels=parcel_count)
    source_dir = depot.write()
    areas = [("", 0, 1, 0), ("Z", 1, 1, 1), ("Ａ", 2, 1, 1), ("😀", 3, 1, 1)]
    expected = [("day", "friday", 0, 4, 3), *(("area", *row) for row in areas)]
    assert_same_rows(category_codes(spark, source_dir), expected)
    assert (
        training_set(spark, source_dir, Settings(volume_threshold=51)).collect() == []
    )


def test_open_volume_rules(spark, depot):
    def add_parcel(uuid, created=RUN_TIME, code="A1", failed=None, **order_fields):
        parcel_id = depot.parcel(code, uuid=uuid, order_id=depot.order(**order_fields))
        depot.scan(parcel_id, created, failed=failed)
        return parcel_id

    add_parcel("oldest", RUN_TIME - timedelta(days=3))
    add_parcel("too old", RUN_TIME - timedelta(days=3) - TICK)
    add_parcel("failed once", failed=RUN_TIME)
    add_parcel("no code", code=None)
    add_parcel("unplanned shop", shop=3)
    add_parcel("for tomorrow", metadata='{"delivery_date": 20240615}')
    add_parcel("for later", metadata='{"delivery_date": "20240616"}')
    depot.scan(add_parcel("twice"), RUN_TIME)
    depot.scan(add_parcel("stale row"), RUN_TIME, completed=RUN_TIME)
    depot.scan(depot.parcel(uuid="no order"), RUN_TIME)
    area_a_uuids = ["oldest", "failed once", "for later", "twice", "twice", "stale row"]
    expected = [
        ("no code", None, "friday"),
        *((uuid, "A", "friday") for uuid in area_a_uuids),
    ]
    assert_same_rows(open_volume(spark, depot.write()), expected)


def test_schedule_rules_and_order(spark, depot):
    depot.dispatch(1, "B_1", "BLUE", "SUBMITTED")
    depot.dispatch(2, "A1", status="REFUSED")
    depot.dispatch(3, "A1", "OFFROAD")
    depot.dispatch(4, "A1", status="CANCELLED")
    depot.dispatch(5, "A1", status="confirmed")
    depot.rows[schemas.PROFILES].append((2, "Rider 2"))
    assert driver_schedule(spark, depot.write()).collect() == [
        *[(RUN_DATE, "WHITE", "A1", "REFUSED", "Rider 2", "A")] * 2,
        (RUN_DATE, "BLUE", "B_1", "SUBMITTED", "Rider 1", "B"),
    ]
