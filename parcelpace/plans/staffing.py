"""Staffing gaps and parcel allocation, based on the run date's capacity and scheduled drivers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions.text import ascii_upper, to_dispatch_format
from parcelpace.operators.frames import join_group_summary
from parcelpace.operators.ordering import assign_random_positions
from parcelpace.plans.capacity import area_capacity
from parcelpace.plans.schedule import get_scheduled_riders
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.schemas import SCHEDULE_TYPES
from parcelpace.sources.tables import (
    Source,
    Sources,
    open_validated_sources,
    open_sources,
)
from parcelpace.storage.scratch import materialize

# If a schedule's driver type is missing or ambiguous, the regular shift implies a fixed driver.
FIXED_SHIFTS = ("WHITE",)


def _get_expected_riders(sources: Sources, settings: Settings) -> DataFrame:
    riders = get_scheduled_riders(sources, [settings.run_date], by=["schedule_id"])
    return riders.filter(F.col("dispatch_status") != "REFUSED")


def _add_fixed_flag(riders: DataFrame, schedule_types: DataFrame) -> DataFrame:
    """Add a ``fixed`` flag from the schedule's driver type if unambiguous, otherwise from the shift."""
    driver_type = ascii_upper("driver_type")
    is_fixed = F.when(driver_type.isin("FIXED", "FLEX"), driver_type == "FIXED")
    unambiguous_flag = F.when(F.min(is_fixed) == F.max(is_fixed), F.min(is_fixed))
    schedule_flags = schedule_types.groupBy("schedule_id").agg(
        unambiguous_flag.alias("fixed")
    )
    flagged_riders = join_group_summary(riders, schedule_flags, ["schedule_id"])
    return flagged_riders.withColumn(
        "fixed", F.coalesce("fixed", F.col("type").isin(*FIXED_SHIFTS))
    )


def staffing_gap(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return drivers needed, drivers scheduled and uncovered parcels per area for the run date.

    A rider dispatched to two areas counts in both. ``drivers_needed`` is null unless the area's
    capacity is positive.
    """
    scheduled_counts = (
        _get_expected_riders(open_sources(spark, source), settings)
        .groupBy(F.col("area").alias("spelled"))
        .agg(F.count_distinct("user_id").alias("drivers"))
    )
    capacity_per_driver = F.when(F.col("max_shipping") > 0, F.col("max_shipping"))
    drivers_scheduled = F.coalesce("drivers", F.lit(0))
    drivers_needed = F.ceil(F.col("deliveries") / capacity_per_driver)
    shortfall = F.col("deliveries") - drivers_scheduled * capacity_per_driver
    return (
        area_capacity(spark, source, settings)
        .withColumn("spelled", to_dispatch_format("area"))
        .join(scheduled_counts, "spelled", "left")
        .select(
            "area",
            "deliveries",
            "max_shipping",
            drivers_needed.alias("drivers_needed"),
            drivers_scheduled.alias("drivers_scheduled"),
            (drivers_needed - drivers_scheduled).alias("driver_gap"),
            F.when(shortfall < 0, 0).otherwise(shortfall).alias("uncovered_parcels"),
        )
    )


def _assign_riders_to_areas(areas: DataFrame, riders: DataFrame) -> DataFrame:
    """Assign each rider a driver type (``kind``) and one of the areas they are dispatched to.

    Areas are ranked by whether their capacity is positive, then by delivery volume.
    """
    keyed_areas = areas.withColumn("spelled", to_dispatch_format("area"))
    ranking_key = F.struct(
        (F.col("max_shipping") > 0).alias("usable"),
        "deliveries",
        "area",
        "fixed",
    )
    driver_type = F.when(F.col("choice.fixed"), "fixed").otherwise("flex")
    return (
        riders.withColumnRenamed("area", "spelled")
        .join(keyed_areas, "spelled")
        .groupBy("user_id")
        .agg(F.max(ranking_key).alias("choice"))
        .select("user_id", "choice.area", driver_type.alias("kind"))
    )


def _compute_loads_by_driver_type(
    areas: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute the total fixed, flexible and unassigned parcel ``load`` per area."""
    driver_counts = assignments.groupBy("area").agg(
        *(
            F.count_if(F.col("kind") == driver_type).alias(f"{driver_type}_drivers")
            for driver_type in ("fixed", "flex")
        )
    )

    def get_total_capacity(driver_type: str) -> Column:
        return F.coalesce(f"{driver_type}_drivers", F.lit(0)) * F.greatest(
            "max_shipping", F.lit(0)
        )

    return (
        areas.join(driver_counts, "area", "left")
        .withColumn("fixed", F.least("deliveries", get_total_capacity("fixed")))
        .withColumn(
            "flex",
            F.least(F.col("deliveries") - F.col("fixed"), get_total_capacity("flex")),
        )
        .withColumn("unassigned", F.col("deliveries") - F.col("fixed") - F.col("flex"))
        .unpivot(areas.columns, ["fixed", "flex", "unassigned"], "kind", "load")
    )


def allocate_parcels(
    capacity_report: DataFrame, riders: DataFrame, seed: int
) -> DataFrame:
    """Allocate the open parcels of each area in a capacity report to its riders.

    Fixed drivers are filled first, and flexible drivers share the remainder. Within a driver type,
    loads differ by at most one parcel and never exceed ``max_shipping``. Parcels over the total
    capacity form a row with ``kind`` 'unassigned', so an area's rows sum to its ``deliveries``.

    Args:
        riders: ``user_id``, the ``fixed`` flag and ``area`` in dispatch format; duplicates are allowed.
        seed: Random seed that determines which riders get the remainder of an uneven split.
    """
    areas = materialize(capacity_report.select("area", "deliveries", "max_shipping"))
    assignments = materialize(_assign_riders_to_areas(areas, riders))
    loads = _compute_loads_by_driver_type(areas, assignments)
    ranked_riders = assign_random_positions(
        assignments, ["user_id"], seed, by=["area", "kind"]
    )
    assigned_df = join_group_summary(ranked_riders, loads, ["area", "kind"]).withColumn(
        "parcels", F.expr("(load + group_size - position) div group_size")
    )
    unassigned_df = loads.filter((F.col("kind") == "unassigned") & (F.col("load") > 0))
    return assigned_df.unionByName(
        unassigned_df.withColumn("parcels", F.col("load")), allowMissingColumns=True
    ).select("area", "deliveries", "max_shipping", "kind", "user_id", "parcels")


def fixed_flex_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the run date's allocation of open parcels to fixed and flexible drivers in each area."""
    sources = open_validated_sources(
        spark, source, required=(), optional=[SCHEDULE_TYPES]
    )
    riders = _add_fixed_flag(
        _get_expected_riders(sources, settings), sources.table(SCHEDULE_TYPES)
    )
    capacity_report = area_capacity(spark, source, settings)
    return allocate_parcels(capacity_report, riders, seed=settings.run_date.toordinal())
