"""Backtesting and week-over-week comparison of capacity reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.jobs.backfill import BACKFILL_DAYS, compute_historical_capacity
from parcelpace.operators.concurrency import run_concurrently
from parcelpace.operators.frames import sums
from parcelpace.operators.lookup import key_ranges
from parcelpace.plans.parcels import (
    get_departed_parcels,
    is_individual_driver,
    get_served_areas,
)
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, Sources, open_sources
from parcelpace.storage.scratch import materialize


def get_actual_rounds(
    sources: Sources, first: date, last: date, settings: Settings
) -> DataFrame:
    """Count ``parcels`` and ``same_day`` deliveries per driver, area and run date in a date range.

    Earliest scan times are computed only for parcel id ranges with a departure on those dates.
    """
    scans_in_range = sources.scans.filter(
        clock.on_local_dates("departed_at", first, last)
    )
    return (
        get_departed_parcels(sources)
        .filter(
            key_ranges(scans_in_range, "parcel_id") & F.col("date").between(first, last)
        )
        .join(get_served_areas(sources), "sector_id")
        .groupBy(F.col("date").alias("run_date"), "area", "container_id")
        .agg(F.count("*").alias("parcels"), F.count_if("same_day").alias("same_day"))
        .join(sources.containers.filter(is_individual_driver(settings)), "container_id")
        .groupBy("run_date", "area", "user_id")
        .agg(*sums("parcels", "same_day"))
    )


def _get_capacity_reports(
    sources: Sources, dates: list[date], settings: Settings, published: DataFrame | None
) -> DataFrame:
    if published is None:
        return compute_historical_capacity(sources, dates, settings)
    return published.filter(F.col("run_date").isin(dates))


def capacity_outcomes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = BACKFILL_DAYS,
    published: DataFrame | None = None,
) -> DataFrame:
    """Compare same-day rates for rounds within and above the capacity reported at noon that day.

    This validates the method end to end: rounds above capacity should perform clearly worse. Returns
    one row per recent date and ``over_capacity`` value, excluding areas without positive capacity.

    Args:
        published: The published reports, including ``run_date``. If omitted, reports are recomputed
            from the observed pace, so capacity may differ from the model's by a few parcels.
    """
    sources = open_sources(spark, source)
    dates = clock.date_range(
        settings.run_date - days * clock.DAY, settings.run_date - clock.DAY
    )
    actual_rounds, reports = run_concurrently(
        spark,
        lambda: materialize(get_actual_rounds(sources, dates[0], dates[-1], settings)),
        lambda: materialize(_get_capacity_reports(sources, dates, settings, published)),
    )
    return (
        actual_rounds.join(reports.filter("max_shipping > 0"), ["run_date", "area"])
        .groupBy("run_date", F.expr("parcels > max_shipping AS over_capacity"))
        .agg(F.count("*").alias("rounds"), *sums("parcels", "same_day"))
        .withColumn("same_day_rate", F.expr("same_day / parcels"))
    )


def capacity_changes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    published: DataFrame | None = None,
) -> DataFrame:
    """Compare capacity week over week to catch unexpected changes before routes are planned.

    The unrounded change, in parcels, is decomposed into an available-time effect and a pace
    effect. Both are null unless the area has a pace in both reports.

    Args:
        published: See ``capacity_outcomes``. By default, both reports use the observed pace.
    """
    dates = [settings.run_date - 7 * clock.DAY, settings.run_date]
    reports = _get_capacity_reports(
        open_sources(spark, source), dates, settings, published
    )

    def pivot_by_run_date(col_name: str) -> list[Column]:
        return [
            F.max(F.when(F.col("run_date") == day, F.col(col_name))) for day in dates
        ]

    old_capacity, new_capacity = pivot_by_run_date("max_shipping")
    old_time, new_time = pivot_by_run_date("available_delivery_time")
    old_pace, new_pace = pivot_by_run_date("predicted_time_per_delivery")
    return reports.groupBy("area").agg(
        old_capacity.alias("previous_max_shipping"),
        new_capacity.alias("max_shipping"),
        ((new_time - old_time) * (1 / new_pace + 1 / old_pace) / 2).alias(
            "time_effect"
        ),
        ((new_time + old_time) * (1 / new_pace - 1 / old_pace) / 2).alias(
            "pace_effect"
        ),
    )
