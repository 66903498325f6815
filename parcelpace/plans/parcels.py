"""Scans aggregated to one row per parcel, with area and driver lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.settings import Settings
from parcelpace.sources.tables import SCAN_TIMESTAMP_COLUMNS, Sources


def get_named_areas(sources: Sources) -> DataFrame:
    """Return the ``area`` of every sector with a non-null code, whether or not it is in service."""
    return sources.sectors.filter("code IS NOT NULL").select("sector_id", "area")


def get_served_areas(sources: Sources) -> DataFrame:
    """Return the ``area`` of every sector that is in service."""
    return sources.sectors.filter("in_service").select("sector_id", "area")


def get_container_drivers(sources: Sources) -> DataFrame:
    """Return the ``user_id`` of every container with an assigned driver."""
    return sources.containers.filter("user_id IS NOT NULL").select(
        "container_id", "user_id"
    )


def is_individual_driver(settings: Settings) -> Column:
    """Check whether ``user_id`` identifies an individual: neither null nor a house account."""
    user_id = F.col("user_id")
    return user_id.isNotNull() & ~user_id.isin(*settings.house_drivers)


def parcel_status() -> Column:
    """Derive a parcel's status from the furthest stage with a non-null timestamp."""
    return (
        F.when(F.isnotnull("completed_at"), "delivered")
        .when(F.isnotnull("failed_at"), "failed")
        .when(F.isnotnull("departed_at"), "out")
        .when(F.isnotnull("boxed_at"), "boxed")
        .otherwise("created")
    )


def aggregate_parcel_times(sources: Sources) -> DataFrame:
    """Aggregate scans per parcel id into the earliest timestamp of each stage and a row count."""
    min_timestamps = [
        F.expr(f"min({name}) AS {name}") for name in SCAN_TIMESTAMP_COLUMNS
    ]
    return (
        sources.scans.filter("parcel_id IS NOT NULL")
        .groupBy("parcel_id")
        .agg(*min_timestamps, F.count("*").alias("timetable_rows"))
    )


def get_scanned_parcels(sources: Sources) -> DataFrame:
    """Return one row per scanned parcel, with the earliest timestamp of each stage."""
    return sources.parcels.join(aggregate_parcel_times(sources), "parcel_id")


def get_departed_parcels(sources: Sources) -> DataFrame:
    """Return one row per departed parcel, with its local departure ``date`` and ``same_day`` delivery flag."""
    departure_date = clock.local_date("departed_at")
    is_same_day = (clock.local_date("completed_at") <= departure_date).eqNullSafe(True)
    departed_parcels = get_scanned_parcels(sources).filter("departed_at IS NOT NULL")
    return departed_parcels.withColumns(
        {"date": departure_date, "same_day": is_same_day}
    )


def get_local_completions(scans: DataFrame) -> DataFrame:
    """Return the ``parcel_id``, ``completed_local`` time and local ``date`` of each completed scan row."""
    return scans.filter("parcel_id IS NOT NULL AND completed_at IS NOT NULL").select(
        "parcel_id",
        clock.to_local("completed_at").alias("completed_local"),
        clock.local_date("completed_at").alias("date"),
    )
