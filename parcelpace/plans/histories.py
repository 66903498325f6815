"""Service (duration) and available-time histories of evening delivery rounds.

Functions that take ``by`` treat each combination of those columns as a separate history, which
lets a backfill compute many runs in one plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.operators.frames import sums
from parcelpace.plans.deliveries import compute_container_counts
from parcelpace.plans.parcels import is_individual_driver
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, open_sources
from parcelpace.storage.scratch import materialize

ROUND_KEY = ("date", "area", "user_id", "color")
ROUND_VALUE_COLUMNS = ("day", "deliveries", "deliveries_seconds", "time_per_delivery")
SERVICE_HISTORY_SCHEMA = (
    "date date, area string, user_id bigint, color string, day string, deliveries bigint,"
    " deliveries_seconds bigint, time_per_delivery double"
)
ROUND_TOTALS_SCHEMA = (
    "date date, area string, user_id bigint, color string, parcel_rows bigint,"
    " tracking_numbers bigint, first_departure timestamp_ntz, last_completion timestamp_ntz"
)

SERVICE_SORT_COLUMNS = ("area", "date", "user_id")
AVAILABLE_TIME_SORT_COLUMNS = ("date", "available_delivery_time", "area", "user_id")


def driver_day(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by date and driver.

    Each partition has one row per area and container class, regardless of parcel count.
    """
    return Window.partitionBy(*by, "date", "user_id")


def _spans_multiple_areas(by: Sequence[str]) -> Column:
    window = driver_day(by)
    return F.min("area").over(window) != F.max("area").over(window)


def _is_volume_in_range(settings: Settings) -> Column:
    deliveries = F.col("deliveries")
    return (deliveries >= settings.min_round_deliveries) & (
        deliveries < settings.overload_deliveries
    )


def aggregate_round_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate counts per round. The result can be re-aggregated with later counts."""
    return counts.groupBy(*by, *ROUND_KEY).agg(
        *sums("parcel_rows", "tracking_numbers"),
        F.min("first_departure").alias("first_departure"),
        F.max("last_completion").alias("last_completion"),
    )


def validate_rounds(
    totals: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Add round metrics and a ``flaw`` column with the first failed validation rule, or null."""
    duration_seconds = clock.seconds_between("first_departure", "last_completion")
    round_metrics = totals.withColumns(
        {
            "day": clock.weekday_name("date"),
            "deliveries": F.col("tracking_numbers"),
            "deliveries_seconds": duration_seconds,
            "time_per_delivery": duration_seconds / F.col("parcel_rows"),
        }
    )
    violation = (
        F.when(_spans_multiple_areas(by), "several_areas")
        .when(~_is_volume_in_range(settings), "volume_limits")
        .when(
            F.col("time_per_delivery") > settings.max_seconds_per_delivery, "too_slow"
        )
    )
    return round_metrics.withColumn("flaw", violation)


def get_valid_rounds(
    totals: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rounds that pass validation, with the service history columns."""
    validated_df = validate_rounds(totals, settings, by)
    return validated_df.filter(F.col("flaw").isNull()).select(
        *by, *ROUND_KEY, *ROUND_VALUE_COLUMNS
    )


def filter_service_counts(container_counts: DataFrame, settings: Settings) -> DataFrame:
    """Keep container counts for individual drivers within service hours."""
    return container_counts.filter(
        F.col("in_service_hours") & is_individual_driver(settings)
    )


def build_service_rounds(
    container_counts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the unsorted service history from container counts."""
    return get_valid_rounds(
        aggregate_round_totals(filter_service_counts(container_counts, settings), by),
        settings,
        by,
    )


def build_available_time_rounds(
    container_counts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the unsorted available-time history from container counts."""
    departure = F.max("last_departure")
    departure_second = F.floor(
        clock.micros_since(departure) / (clock.SECOND // clock.MICROSECOND)
    )
    travel_seconds = clock.seconds_between(departure, F.min("first_completion"))
    seconds_left = F.greatest(
        clock.DAY // clock.SECOND - departure_second - travel_seconds, F.lit(0)
    )
    return (
        container_counts.filter(
            F.col("in_available_hours") & F.col("user_id").isNotNull()
        )
        .groupBy(*by, "date", "area", F.col("boxed_day").alias("day"), "user_id")
        .agg(
            seconds_left.alias("available_delivery_time"),
            F.sum("uuids").alias("deliveries"),
        )
        .withColumn("several_areas", _spans_multiple_areas(by))
        .filter(
            ~F.col("several_areas")
            & F.col("day").isNotNull()
            & _is_volume_in_range(settings)
        )
        .select(
            *by,
            "date",
            "available_delivery_time",
            "area",
            "day",
            "user_id",
            "deliveries",
        )
    )


def drop_split_days(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop driver-days with multiple rows, since no single row covers the whole evening.

    Rows with a null date or driver belong to no driver-day and are kept.
    """
    is_single_row = F.count("*").over(driver_day(by)) == 1
    should_keep = is_single_row | F.col("date").isNull() | F.col("user_id").isNull()
    return history.withColumn("keep", should_keep).filter("keep").drop("keep")


def load_positive_duration_rounds(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load service history rounds with a positive duration, so their delivery rate is meaningful."""
    rounds = build_service_rounds(
        compute_container_counts(open_sources(spark, source), settings), settings
    )
    return rounds.filter(F.col("deliveries_seconds") > 0)


def service_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return parcel counts and elapsed seconds per date, area, driver and container class.

    A round lasts from its first departure to its last completion. Excludes house accounts,
    multi-area driver-days, and rounds that are outside the volume limits or implausibly slow.
    Rows are ordered by area and date.
    """
    container_counts = compute_container_counts(open_sources(spark, source), settings)
    return build_service_rounds(container_counts, settings).orderBy(
        *SERVICE_SORT_COLUMNS
    )


def available_time_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the seconds available to each driver between the first delivery and midnight.

    There is one row per date, area, driver and boxing weekday, ordered by date, seconds and area.
    """
    container_counts = compute_container_counts(open_sources(spark, source), settings)
    return build_available_time_rounds(container_counts, settings).orderBy(
        *AVAILABLE_TIME_SORT_COLUMNS
    )


def unrepeated_driver_days(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union the service and available-time histories after dropping multi-row driver-days from each."""
    container_counts = materialize(
        compute_container_counts(open_sources(spark, source), settings)
    )

    def select_unsplit_days(
        history_name: str, history: DataFrame, seconds_column: str
    ) -> DataFrame:
        return drop_split_days(history).select(
            F.lit(history_name).alias("history"),
            "date",
            "user_id",
            "area",
            "day",
            "deliveries",
            F.col(seconds_column).alias("seconds"),
        )

    service_df = build_service_rounds(container_counts, settings)
    available_df = build_available_time_rounds(container_counts, settings)
    return select_unsplit_days("service", service_df, "deliveries_seconds").unionByName(
        select_unsplit_days("available", available_df, "available_delivery_time")
    )
