"""Delivery capacity: a driver's available time divided by the time per parcel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions.clock import WEEKDAYS
from parcelpace.functions.text import ascii_lower
from parcelpace.operators.concurrency import run_concurrently
from parcelpace.operators.quantiles import compute_exact_quantiles
from parcelpace.plans.available_time import (
    AVAILABLE_TIME_COLUMN,
    compute_median_available_time,
)
from parcelpace.plans.deliveries import compute_container_counts
from parcelpace.plans.demand import open_volume, count_volume_by_area
from parcelpace.plans.histories import build_available_time_rounds, build_service_rounds
from parcelpace.plans.schedule import (
    get_blue_shift_areas,
    blue_name,
    get_scheduled_riders,
)
from parcelpace.plans.training import roll_up, validate_training_rows
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, Sources, open_sources
from parcelpace.storage.scratch import materialize

CAPACITY_COLUMNS = (
    "area",
    "day",
    "deliveries",
    "predicted_time_per_delivery",
    "available_delivery_time",
    "max_shipping",
)


def _finite_or_null(value: Column) -> Column:
    # Spark orders NaN above infinity, so this one comparison rejects both.
    return F.when(F.abs(value) < float("inf"), value)


def _try_cast_column(df: DataFrame, col_name: str, data_type: str) -> Column:
    """Cast a column to ``data_type``, returning null for invalid values or a missing column."""
    return (
        F.col(col_name) if col_name in map(str.lower, df.columns) else F.lit(None)
    ).try_cast(data_type)


def _normalize_area_and_day(df: DataFrame) -> list[Column]:
    area = _try_cast_column(df, "area", "string")
    day = _try_cast_column(df, "day", "string")
    return [area.alias("area"), ascii_lower(day).alias("day")]


def capacity(
    predictions: DataFrame | None,
    available_times: DataFrame,
    schedule: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute ``max_shipping``, the number of parcels one driver can deliver, for each prediction.

    External inputs may have string columns: numbers are parsed with ``try_cast``, and weekdays and
    column names are case-insensitive. If either time is unknown, the capacity is 0 and no error is
    raised.

    Args:
        predictions: ``area``, ``day``, ``deliveries`` and ``predicted_time_per_delivery``.
        available_times: ``available_delivery_time`` per ``area`` and ``day``.
        schedule: Driver schedule whose BLUE areas are excluded from the result.
        by: Columns present in all inputs that identify separate runs.
        keep: Additional columns of ``predictions`` to pass through.
    """
    if predictions is None:
        predictions = available_times.filter(F.lit(False))
    pace = F.nullif(
        _try_cast_column(predictions, "predicted_time_per_delivery", "double"),
        F.lit(0.0),
    )
    df = predictions.select(
        *by,
        *keep,
        *_normalize_area_and_day(predictions),
        _try_cast_column(predictions, "deliveries", "bigint").alias("deliveries"),
        _finite_or_null(pace).alias("predicted_time_per_delivery"),
    )
    if schedule is not None and schedule.columns:
        df = df.withColumn("blue_name", blue_name("area", settings))
        df = df.join(
            get_blue_shift_areas(schedule, by), [*by, "blue_name"], "left_anti"
        )
    seconds = _finite_or_null(
        _try_cast_column(available_times, AVAILABLE_TIME_COLUMN, "double")
    )
    normalized_times = available_times.select(
        *by,
        *_normalize_area_and_day(available_times),
        seconds.alias(AVAILABLE_TIME_COLUMN),
    )
    max_parcels = _finite_or_null(
        F.col(AVAILABLE_TIME_COLUMN) / F.col("predicted_time_per_delivery")
    )
    return (
        df.join(normalized_times, [*by, "area", "day"], "left")
        .withColumn("max_shipping", F.floor(max_parcels))
        .fillna(0, [AVAILABLE_TIME_COLUMN, "max_shipping"])
        .select(*by, *keep, *CAPACITY_COLUMNS)
    )


def compute_observed_paces(
    history: DataFrame, settings: Settings = DEFAULT_SETTINGS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each area's seconds per parcel over its valid training rows as a baseline prediction.

    Like the model, this covers every combination of the areas and weekdays in the area-day totals,
    so joining it to volume data drops unseen areas and weekdays.
    """
    area_day_totals = materialize(roll_up(history, by))
    pace = F.expr(
        "try_divide(sum(deliveries_seconds) FILTER (WHERE flaw IS NULL),"
        " sum(deliveries) FILTER (WHERE flaw IS NULL))"
    )
    return (
        validate_training_rows(area_day_totals, settings, by)
        .groupBy(*by, "area")
        .agg(pace.alias("predicted_time_per_delivery"))
        .withColumn("day", F.explode(F.lit(list(WEEKDAYS))))
        .join(area_day_totals.select(*by, "day").distinct(), [*by, "day"])
    )


def compute_capacity_at_observed_pace(
    container_counts: DataFrame,
    volume: DataFrame,
    schedule: DataFrame | None,
    settings: Settings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the capacity report from volume per area and day and materialized container counts."""
    paces, available_times = run_concurrently(
        container_counts.sparkSession,
        lambda: compute_observed_paces(
            build_service_rounds(container_counts, settings, by), settings, by
        ),
        lambda: materialize(
            compute_median_available_time(
                build_available_time_rounds(container_counts, settings, by), by
            )
        ),
    )
    return capacity(
        volume.join(paces, [*by, "area", "day"]),
        available_times,
        schedule,
        settings,
        by,
    )


def _materialize_counts_and_volume(
    sources: Sources, settings: Settings
) -> list[DataFrame]:
    return run_concurrently(
        sources.spark,
        lambda: materialize(compute_container_counts(sources, settings)),
        lambda: materialize(
            count_volume_by_area(open_volume(sources.spark, sources, settings))
        ),
    )


def area_capacity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each area's capacity for the run date, using observed pace instead of the model."""
    sources = open_sources(spark, source)
    (container_counts, volume), schedule = run_concurrently(
        spark,
        lambda: _materialize_counts_and_volume(sources, settings),
        lambda: materialize(get_scheduled_riders(sources, [settings.run_date])),
    )
    return compute_capacity_at_observed_pace(
        container_counts, volume, schedule, settings
    )


def capacity_without_schedule(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute ``area_capacity`` when dispatch data is unavailable, without excluding BLUE areas."""
    container_counts, volume = _materialize_counts_and_volume(
        open_sources(spark, source), settings
    )
    return compute_capacity_at_observed_pace(container_counts, volume, None, settings)


def _compute_median_paces(history: DataFrame) -> DataFrame:
    """Compute the median seconds per parcel for every area on all seven days of the week."""
    pace = F.expr("IF(deliveries_seconds > 0, time_per_delivery, NULL) AS pace")
    rounds = materialize(history.select("area", "day", pace))
    medians = compute_exact_quantiles(
        rounds,
        "pace",
        {"predicted_time_per_delivery": 0.5},
        ["area", "day"],
        also=[F.count("pace").alias("rounds")],
    )
    area_day_grid = (
        rounds.select("area")
        .distinct()
        .withColumn("day", F.explode(F.lit(list(WEEKDAYS))))
    )
    return area_day_grid.join(medians, ["area", "day"], "left").fillna(0, ["rounds"])


def weekday_capacity_grid(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute capacity for every area and weekday at the median pace, for weekly planning."""
    container_counts = materialize(
        compute_container_counts(open_sources(spark, source), settings)
    )
    paces, available_times = run_concurrently(
        spark,
        lambda: _compute_median_paces(build_service_rounds(container_counts, settings)),
        lambda: materialize(
            compute_median_available_time(
                build_available_time_rounds(container_counts, settings)
            )
        ),
    )
    return capacity(paces, available_times, keep=["rounds"]).select(
        "area",
        "day",
        "rounds",
        F.col("predicted_time_per_delivery").alias("time_per_delivery"),
        "available_delivery_time",
        "max_shipping",
    )
