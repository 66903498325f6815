"""Tests for driver effects, driver profiles, late-delivery risk and the volume forecast."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.models.effects import area_duration_lines, driver_area_effects
from parcelpace.models.forecast import area_volume_forecast, forecast_week
from parcelpace.models.lateness import late_parcel_risk
from parcelpace.models.profiles import driver_profile_clusters
from parcelpace.operators.frames import create_summary_df
from parcelpace.sources.schemas import TIMETABLE
from parcelpace.sources.tables import as_timetable, open_sources
from tests.compare import as_pandas, assert_same_rows, select


def test_linear_fit_requires_three_rounds_and_two_distinct_sizes(spark, depot):
    round_sizes = {"A1": (20, 30, 40), "B1": (20, 30), "C1": (20, 20, 20)}
    for day, (code, parcel_counts) in enumerate(round_sizes.items(), start=1):
        for driver, parcels in enumerate(parcel_counts):
            depot.round(
                f"2024-06-0{day} 18:00", code, driver, parcels, 900 + 200 * parcels
            )
    expected = [
        ("A", 3, 900.0, 200.0, 0.0),
        ("B", 2, None, None, None),
        ("C", 3, None, None, None),
    ]
    assert_same_rows(area_duration_lines(spark, depot.write()), expected)


@pytest.mark.parametrize("seconds", [[6000], [6000, 6000, 6000], [9000, 6000, 9000]])
def test_drivers_with_identical_features_share_a_cluster(spark, depot, seconds):
    for driver, secs in enumerate(seconds):
        depot.round(driver=driver, seconds=secs)
    actual = driver_profile_clusters(spark, depot.write()).select("user_id", "cluster")
    assert_same_rows(
        actual, [(driver, int(secs > 6000)) for driver, secs in enumerate(seconds)]
    )


def test_risk_ranks_late_parcels_higher_and_is_calibrated(spark, large):
    pdf = as_pandas(late_parcel_risk(spark, large))
    n_late = pdf.late.sum()
    n_on_time = (~pdf.late).sum()
    roc_auc = (pdf.risk.rank()[pdf.late].sum() - n_late * (n_late + 1) / 2) / (
        n_late * n_on_time
    )
    assert roc_auc >= 0.7
    assert pdf.risk.mean() == pytest.approx(pdf.late.mean(), abs=0.02)


def test_all_recent_parcels_are_scored_without_target_leakage(spark, messy):
    sources = open_sources(spark, messy)
    baseline_scores = late_parcel_risk(spark, sources)
    sql = """
        SELECT parcel_id, departed::DATE AS date, coalesce(completed::DATE > date, true)
        FROM earliest_times
        WHERE code IS NOT NULL AND user_id IS NOT NULL
          AND date BETWEEN '2024-05-31' AND '2024-06-13'
    """
    assert_same_rows(baseline_scores.drop("risk"), select(messy, sql, "earliest_times"))
    assert all(0 < row.risk < 1 for row in baseline_scores.collect())

    scans = sources.scans.join(
        baseline_scores.select("parcel_id", "late"), "parcel_id", "left"
    )
    scans = scans.withColumn(
        "completed_at", F.when(F.isnull("late"), F.col("completed_at"))
    )
    masked_sources = sources.replacing({TIMETABLE: as_timetable(scans.drop("late"))})
    masked_scores = late_parcel_risk(spark, masked_sources)
    assert_same_rows(masked_scores.drop("late"), baseline_scores.drop("late"))


def test_risk_defaults_to_half_without_training_data(spark, depot):
    depot.round("2024-06-07 18:00", parcels=2)
    assert [row.risk for row in late_parcel_risk(spark, depot.write()).collect()] == [
        0.5,
        0.5,
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, large):
    pdf = as_pandas(area_volume_forecast(spark, large))
    naive_error = (pdf.last_week_parcels - pdf.actual_parcels).abs().sum()
    assert (pdf.forecast_parcels - pdf.actual_parcels).abs().sum() < 0.9 * naive_error


def test_forecast_includes_actual_volumes_for_all_known_areas(spark, messy):
    sql = """
        SELECT area, created::DATE, count(*) FROM earliest_times
        WHERE area IS NOT NULL AND created IS NOT NULL GROUP BY ALL
    """
    volume = {(area, day): n for area, day, n in select(messy, sql, "earliest_times")}
    week = clock.date_range(date(2024, 6, 7), date(2024, 6, 13))
    expected = [
        (
            area,
            day,
            volume.get((area, day), 0),
            volume.get((area, day - timedelta(7)), 0),
        )
        for area in {area for area, day in volume if day < week[0]}
        for day in week
    ]
    assert_same_rows(
        area_volume_forecast(spark, messy).drop("forecast_parcels"), expected
    )


def test_forecast_repeats_stable_weekly_pattern_and_ignores_future_data(spark):
    start = date(2024, 6, 7)
    pattern = [50, 20, 0, 70, 60, 60, 55]
    past = [
        ("A", start + timedelta(d), pattern[d % 7])
        for d in range(-21, 0)
        if pattern[d % 7]
    ]
    future = [("A", start, 9999), ("NEW", start, 5)]
    volumes = create_summary_df(
        spark, past + future, "area string, date date, parcels bigint"
    )
    expected = [("A", start + timedelta(d), float(pattern[d])) for d in range(7)]
    assert_same_rows(forecast_week(volumes, start), expected)
