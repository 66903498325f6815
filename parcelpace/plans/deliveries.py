"""Successful evening deliveries and their counts per container, used to build the histories."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.operators.lookup import lookup_join
from parcelpace.plans.parcels import get_served_areas
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, Sources, open_sources

# Inclusive local time-of-day bounds for an evening round.
EVENING_START = timedelta(hours=17)
LAST_SERVICE_DEPARTURE = timedelta(hours=20)
LAST_AVAILABLE_DEPARTURE = timedelta(hours=21)
EVENING_END = timedelta(hours=23, minutes=59, seconds=59)
# Completions before this early-morning cutoff still count as evening deliveries.
NIGHT_END = timedelta(hours=3)

CONTAINER_COUNT_KEYS = (
    "date",
    "area",
    "boxed_day",
    "in_service_hours",
    "in_available_hours",
)


def is_delivered() -> Column:
    """Check whether a scan has departure and completion times and no failed attempt."""
    return F.expr(
        "departed_at IS NOT NULL AND completed_at IS NOT NULL AND failed_at IS NULL"
    )


def is_in_history_window(settings: Settings) -> Column:
    """Check whether a scan's local departure date falls within the history window."""
    return clock.on_local_dates(
        "departed_at", settings.history_start, settings.run_date
    )


def add_evening_flags(scans: DataFrame) -> DataFrame:
    """Add the local departure ``date``, the ``boxed_day`` and a flag for each history's hours.

    The service history requires an on-time departure but allows completion after midnight. The
    available-time history allows a later departure but requires completion before midnight.
    """
    departed_on_time = clock.in_local_hours(
        "departed_at", EVENING_START, LAST_SERVICE_DEPARTURE
    )
    departed_in_evening = clock.in_local_hours(
        "departed_at", EVENING_START, LAST_AVAILABLE_DEPARTURE
    )
    completed_by_midnight = clock.in_local_hours(
        "completed_at", EVENING_START, EVENING_END
    )
    completed_overnight = clock.in_local_hours(
        "completed_at", timedelta(), NIGHT_END - clock.MICROSECOND
    )
    return scans.withColumns(
        {
            "date": clock.local_date("departed_at"),
            "boxed_day": clock.weekday_name(clock.local_date("boxed_at")),
            "in_service_hours": departed_on_time
            & (completed_by_midnight | completed_overnight),
            "in_available_hours": departed_in_evening & completed_by_midnight,
        }
    )


def filter_evening_scans(scans: DataFrame) -> DataFrame:
    """Filter to scans within the hours of the service or available-time history."""
    return add_evening_flags(scans).filter("in_service_hours OR in_available_hours")


def filter_history_scans(scans: DataFrame, settings: Settings) -> DataFrame:
    """Filter to scans in the history window for parcels delivered without a failed attempt."""
    return scans.filter(is_delivered() & is_in_history_window(settings))


def select_parcel_flags(sources: Sources) -> DataFrame:
    """Select parcel keys and non-null flags for the two string IDs, to avoid shuffling strings."""
    return sources.parcels.selectExpr(
        "parcel_id",
        "sector_id",
        "container_id",
        "tracking_number IS NOT NULL AS has_tracking_number",
        "uuid IS NOT NULL AS has_uuid",
    )


def build_scan_aggregates() -> list[Column]:
    """Build scan aggregates that can be rolled up to any coarser grain."""
    return [
        F.expr("count(*) AS parcel_rows"),
        F.expr("count_if(has_tracking_number) AS tracking_numbers"),
        F.expr("count_if(has_uuid) AS uuids"),
        F.expr("min(departed_at) AS first_departure"),
        F.expr("max(departed_at) AS last_departure"),
        F.expr("min(completed_at) AS first_completion"),
        F.expr("max(completed_at) AS last_completion"),
    ]


def count_scans_by_container(
    scans: DataFrame, sources: Sources, by: Sequence[str] = ()
) -> DataFrame:
    """Count evening scans per container and add the container's driver and class.

    Aggregating before the container join reduces a skewed container to a few rows, and lets
    downstream steps process rounds instead of individual parcels.

    Args:
        by: Additional columns of ``scans`` to group by.
    """
    return (
        filter_evening_scans(
            lookup_join(scans, select_parcel_flags(sources), "parcel_id")
        )
        .join(get_served_areas(sources), "sector_id")
        .groupBy("container_id", *CONTAINER_COUNT_KEYS, *by)
        .agg(*build_scan_aggregates())
        .join(sources.containers, "container_id")
        .drop("container_id")
    )


def compute_container_counts(
    sources: Sources, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count evening deliveries per container within the run's history window."""
    return count_scans_by_container(
        filter_history_scans(sources.scans, settings), sources
    )


def get_evening_parcels(sources: Sources, settings: Settings) -> DataFrame:
    """Return the scans used to build the histories, enriched with ``area`` and ``user_id``."""
    parcels = sources.parcels.join(sources.containers, "container_id")
    scans = lookup_join(
        filter_history_scans(sources.scans, settings), parcels, "parcel_id"
    )
    return filter_evening_scans(scans).join(get_served_areas(sources), "sector_id")


def get_service_parcels_with_driver(sources: Sources, settings: Settings) -> DataFrame:
    """Return evening parcels that fall within the service history's hours and have a driver."""
    return get_evening_parcels(sources, settings).filter(
        "in_service_hours AND user_id IS NOT NULL"
    )


def evening_deliveries(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return successful evening deliveries with local times and a flag for each history's hours.

    A parcel appears once for each of its timetable rows.
    """
    return get_evening_parcels(open_sources(spark, source), settings).select(
        "parcel_id",
        "date",
        clock.weekday_name("date").alias("day"),
        "boxed_day",
        "area",
        "user_id",
        clock.to_local("departed_at").alias("departed_local"),
        clock.to_local("completed_at").alias("completed_local"),
        clock.seconds_between("departed_at", "completed_at").alias("seconds"),
        "in_service_hours",
        "in_available_hours",
    )
