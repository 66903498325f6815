"""Driver schedules and area assignments derived from dispatches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions.json_fields import parse_main_sector_id
from parcelpace.functions.text import to_dispatch_format
from parcelpace.operators.frames import repeat_rows, sums
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, Sources, open_sources

# Statuses of dispatches that are neither cancelled nor expired.
ACTIVE_DISPATCH_STATUSES = (
    "SUBMITTED",
    "CONFIRMED",
    "UNDISPATCHED",
    "REFUSED",
    "PENDING",
)
# OFFROAD shifts make no deliveries; a BLUE shift excludes its entire area from planning.
OFFROAD_SHIFT = "OFFROAD"
BLUE_SHIFT = "BLUE"

SCHEDULE_COLUMNS = ("date", "type", "code", "dispatch_status", "fullname", "area")
COPIES_COLUMN = "copies"


def filter_active_dispatches(dispatches: DataFrame, sources: Sources) -> DataFrame:
    """Keep active dispatches for delivery shifts, adding the rider's ``user_id`` and shift ``type``."""
    shifts = sources.schedules.filter(
        (F.col("type") != OFFROAD_SHIFT) & F.isnotnull("user_id")
    )
    is_active = F.col("dispatch_status").isin(*ACTIVE_DISPATCH_STATUSES) & F.isnotnull(
        "requested_date"
    )
    return dispatches.filter(is_active).join(shifts, "schedule_id")


def _get_dispatches_with_main_sector(
    dispatches: DataFrame, sources: Sources, dates: Sequence[date]
) -> DataFrame:
    """Return active dispatches for existing accounts on ``dates``, joined to their main sector."""
    sectors = sources.sectors.select(
        "sector_id", "code", to_dispatch_format("area").alias("area")
    )
    return (
        filter_active_dispatches(
            dispatches.filter(F.col("requested_date").isin(*dates)), sources
        )
        .withColumnRenamed("requested_date", "date")
        .withColumn("sector_id", parse_main_sector_id(F.col("sector_list")))
        .join(sectors, "sector_id")
        .join(sources.accounts.select("user_id"), "user_id")
    )


def get_scheduled_riders(
    sources: Sources, dates: Sequence[date], by: Sequence[str] = ()
) -> DataFrame:
    """Return the riders scheduled on ``dates``, identified by ``user_id`` instead of name.

    Dispatches and profiles are deduplicated first to avoid join fan-out.

    Args:
        by: Additional dispatch columns to include in the deduplication key.
    """
    riders = _get_dispatches_with_main_sector(
        sources.dispatches.distinct(), sources, dates
    )
    riders = riders.select(
        "date", "type", "dispatch_status", "area", "user_id", *by
    ).distinct()
    return riders.join(sources.profiles.select("user_id").distinct(), "user_id")


def get_blue_shift_areas(schedule: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct areas covered by a BLUE shift, as ``blue_name``."""
    blue_shifts = schedule.filter(F.col("type") == BLUE_SHIFT)
    return blue_shifts.select(*by, F.col("area").alias("blue_name")).distinct()


def blue_name(area_column: str, settings: Settings) -> Column:
    """Return the join key for matching an area against the BLUE shift areas."""
    return (
        to_dispatch_format(area_column)
        if settings.blue_ignores_underscores
        else F.col(area_column)
    )


def build_schedule_with_counts(
    sources: Sources, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the driver schedule, deduplicated per rider, with each row's count in ``copies``.

    Duplicates are counted before the joins and the counts multiplied, which avoids join fan-out.
    """

    def deduplicate_with_count(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias(count_column))

    return (
        _get_dispatches_with_main_sector(
            deduplicate_with_count(sources.dispatches, "dispatches"),
            sources,
            [settings.run_date],
        )
        .groupBy("user_id", "date", "type", "code", "dispatch_status", "area")
        .agg(*sums("dispatches"))
        .join(deduplicate_with_count(sources.profiles, "profiles"), "user_id")
        .select(*SCHEDULE_COLUMNS, F.expr("dispatches * profiles").alias(COPIES_COLUMN))
    )


def driver_schedule(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the run date's dispatches with shift, status, rider name and main area, ordered by status.

    There is one row per dispatch row and profile row, so duplicates in either table are preserved.
    """
    schedule = repeat_rows(
        build_schedule_with_counts(open_sources(spark, source), settings),
        COPIES_COLUMN,
        "copy",
    )
    return schedule.orderBy("dispatch_status", "code", "fullname", "copy").select(
        *SCHEDULE_COLUMNS
    )
