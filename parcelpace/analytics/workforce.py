"""Reports on dispatch coverage, attendance, capacity utilisation and driver pools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.functions.json_fields import parse_sector_ids
from parcelpace.functions.text import to_dispatch_format
from parcelpace.operators.components import connected_components
from parcelpace.operators.concurrency import run_concurrently
from parcelpace.operators.frames import join_group_summary
from parcelpace.operators.lookup import lookup_join
from parcelpace.plans.capacity import weekday_capacity_grid
from parcelpace.plans.deliveries import (
    compute_container_counts,
    get_service_parcels_with_driver,
)
from parcelpace.plans.histories import build_service_rounds
from parcelpace.plans.parcels import get_container_drivers, is_individual_driver
from parcelpace.plans.schedule import filter_active_dispatches
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, Sources, open_sources
from parcelpace.storage.scratch import materialize


def dispatch_sector_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the riders dispatched to each sector per day, and how many have it as their main sector."""
    sources = open_sources(spark, source)
    exploded_sectors = F.posexplode(parse_sector_ids(F.col("sector_list"))).alias(
        "position", "sector_id"
    )
    area = to_dispatch_format("area").alias("area")
    return (
        filter_active_dispatches(sources.dispatches.distinct(), sources)
        .select("requested_date", "user_id", exploded_sectors)
        .groupBy("requested_date", "sector_id", "user_id")
        .agg(F.expr("min(position) = 0 AS is_main"))
        .groupBy("requested_date", "sector_id")
        .agg(F.count("*").alias("riders"), F.count_if("is_main").alias("main_riders"))
        .join(sources.sectors, "sector_id")
        .select("requested_date", "sector_id", area, "riders", "main_riders")
    )


def dispatch_attendance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count confirmed riders who attended, no-shows and unplanned riders for each past day."""
    sources = open_sources(spark, source)
    confirmed_riders = (
        filter_active_dispatches(sources.dispatches.distinct(), sources)
        .filter("dispatch_status = 'CONFIRMED'")
        .filter(F.col("requested_date") < settings.run_date)
        .selectExpr(
            "requested_date AS date", "user_id", "true AS confirmed", "false AS drove"
        )
    )
    is_before_run_date = F.col("departed_at") < clock.timestamp_ntz_lit(
        clock.local_to_utc(settings.run_date)
    )
    actual_riders = (
        lookup_join(
            sources.scans.filter(is_before_run_date), sources.parcels, "parcel_id"
        )
        .select("container_id", clock.local_date("departed_at").alias("date"))
        .distinct()
        .join(get_container_drivers(sources), "container_id")
        .selectExpr("date", "user_id", "false AS confirmed", "true AS drove")
    )
    return (
        confirmed_riders.unionByName(actual_riders)
        .groupBy("date", "user_id")
        .agg(
            F.bool_or("confirmed").alias("confirmed"), F.bool_or("drove").alias("drove")
        )
        .groupBy("date")
        .agg(
            F.expr("count_if(confirmed AND drove) AS attended"),
            F.expr("count_if(NOT drove) AS no_shows"),
            F.expr("count_if(NOT confirmed) AS unplanned"),
        )
        .withColumn(
            "attendance_rate", F.expr("try_divide(attended, attended + no_shows)")
        )
    )


def _count_parcels_per_round(sources: Sources, settings: Settings) -> DataFrame:
    """Count distinct parcels per evening round, without filtering by round size."""
    return (
        get_service_parcels_with_driver(sources, settings)
        .filter(is_individual_driver(settings))
        .groupBy("date", "area", "user_id")
        .agg(F.count_distinct("parcel_id").alias("load"))
    )


def driver_load_vs_capacity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure past over- and under-assignment against weekday capacity, per area and week."""
    loads, capacity_grid = run_concurrently(
        spark,
        lambda: materialize(
            _count_parcels_per_round(open_sources(spark, source), settings)
        ),
        lambda: materialize(weekday_capacity_grid(spark, source, settings)),
    )
    return (
        loads.withColumn("day", clock.weekday_name("date"))
        .join(capacity_grid.filter("max_shipping != 0").drop("rounds"), ["area", "day"])
        .groupBy("area", clock.week_start("date").alias("week_start"))
        .agg(
            F.expr("count(*) AS rounds"),
            F.expr("count_if(load > max_shipping) AS over_rounds"),
            F.expr("count_if(load < max_shipping) AS under_rounds"),
            F.expr("sum(greatest(load - max_shipping, 0)) AS excess_parcels"),
            F.expr("sum(greatest(max_shipping - load, 0)) AS spare_parcels"),
            F.expr("sum(load) / sum(max_shipping) AS utilisation"),
        )
    )


def assign_driver_pools(edges: DataFrame) -> DataFrame:
    """Assign each driver to a pool, given distinct, materialized (``user_id``, ``area``) pairs.

    Each area's anchor is its minimum ``user_id``, and each driver links their areas' anchors to the
    smallest one. The connected components graph thus scales with areas rather than drivers.
    """
    anchors = materialize(edges.groupBy("area").agg(F.min("user_id").alias("anchor")))
    edges_with_anchor = edges.join(anchors, "area")
    drivers = materialize(
        edges_with_anchor.groupBy("user_id").agg(
            F.min("anchor").alias("node"), F.count("*").alias("driver_areas")
        )
    )
    components = connected_components(
        edges_with_anchor.join(drivers, "user_id"), "anchor", "node"
    )

    def add_pool_id(nodes: DataFrame) -> DataFrame:
        pool_id = F.coalesce("component", "node")
        return nodes.join(components, "node", "left").withColumn("pool_id", pool_id)

    driver_pools = add_pool_id(drivers)
    area_pools = add_pool_id(anchors.withColumnRenamed("anchor", "node"))
    pool_sizes = (
        driver_pools.unionByName(area_pools, allowMissingColumns=True)
        .groupBy("pool_id")
        .agg(
            F.count("user_id").alias("pool_drivers"),
            F.count("area").alias("pool_areas"),
        )
    )
    return join_group_summary(driver_pools, pool_sizes, ["pool_id"]).select(
        "user_id", "pool_id", "pool_drivers", "pool_areas", "driver_areas"
    )


def driver_area_pools(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group drivers and areas linked by past rounds into pools within which drivers can be reassigned.

    Each pool is identified by its minimum ``user_id``.
    """
    history = build_service_rounds(
        compute_container_counts(open_sources(spark, source), settings), settings
    )
    return assign_driver_pools(
        materialize(history.select("user_id", "area").distinct())
    )
