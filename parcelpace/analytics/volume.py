"""Parcel volume and backlog by location and time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.operators.frames import join_group_summary, explode_range, sums
from parcelpace.operators.lookup import lookup_join
from parcelpace.plans.parcels import (
    get_departed_parcels,
    get_named_areas,
    get_scanned_parcels,
)
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, open_sources
from parcelpace.storage.scratch import materialize

# Rollup level names, indexed by the number of grouping columns.
LEVELS = ("total", "area", "sector", "sector_day")
# A theta sketch with 2 ** 13 entries is exact up to that many addresses, with ~1.1% error beyond.
_SKETCH_BITS = 13


def volume_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up departed parcels by area, sector and weekday, with each row's share of its parent."""
    keys = ["area", "sector_id", "day"]
    sources = open_sources(spark, source)
    sector_day_counts = (
        get_departed_parcels(sources)
        .groupBy("sector_id", clock.weekday_name("date").alias("day"))
        .agg(F.count("*").alias("parcels"), F.count("completed_at").alias("delivered"))
        .join(get_named_areas(sources), "sector_id")
    )
    depth = sum(1 - F.grouping(key) for key in keys)
    subtotals = sector_day_counts.rollup(*keys).agg(
        depth.alias("depth"), *sums("parcels", "delivered")
    )
    # Sibling rows sum to their parent's total, and the sector count bounds the window partition size.
    parent_keys = [
        F.when(F.col("depth") > level, F.col(key)) for level, key in enumerate(keys, 1)
    ]
    share = F.col("parcels") / F.sum("parcels").over(
        Window.partitionBy("depth", *parent_keys)
    )
    level = F.get(F.lit(list(LEVELS)), "depth")
    return subtotals.select(
        level.alias("level"), *keys, "parcels", "delivered", share.alias("share")
    )


def open_volume_by_run_day(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the backlog as of each daily run in the history window, by area and parcel age.

    Parcels are pre-aggregated by the runs at which they open, become stale and close. Only those
    counts are exploded across runs, so a long-lived backlog doesn't cause parcel-level fan-out.
    """
    sources = open_sources(spark, source)
    first_run = settings.run_time - settings.history_days * clock.DAY
    stale_age = settings.open_days * clock.DAY + clock.MICROSECOND

    def first_run_after(time_col: str, age: timedelta = timedelta()) -> Column:
        return clock.ceil_tick_index(
            time_col, clock.timestamp_ntz_lit(first_run - age), clock.DAY
        )

    def sum_parcels_if(condition: str) -> Column:
        return F.expr(f"sum(IF({condition}, parcels, 0))")

    interval_counts = (
        get_scanned_parcels(sources)
        .filter("created_at IS NOT NULL")
        .join(get_named_areas(sources), "sector_id", "left")
        .groupBy(
            "area",
            first_run_after("created_at").alias("opens"),
            first_run_after("created_at", stale_age).alias("stales"),
            first_run_after("completed_at").alias("closes"),
        )
        .agg(F.count("*").alias("parcels"))
    )
    run_index = explode_range(
        F.greatest("opens", F.lit(0)),
        F.least("closes", F.lit(settings.history_days + 1)),
    )
    return (
        interval_counts.withColumn("run", run_index)
        .groupBy(
            F.date_add(F.lit(settings.history_start), "run").alias("run_date"), "area"
        )
        .agg(
            F.sum("parcels").alias("open_parcels"),
            sum_parcels_if("run = opens").alias("under_1_day"),
            sum_parcels_if("run > opens AND run < stales").alias("days_1_to_3"),
            sum_parcels_if("run > opens AND run >= stales").alias("over_3_days"),
        )
    )


def approx_distinct_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct addresses served per area and week; a null week marks the area total.

    The total is computed by merging the weekly sketches, so parcels are read only once.
    """
    sources = open_sources(spark, source)
    week = clock.week_start(clock.local_date("completed_at")).alias("week_start")
    completed_scans = sources.scans.filter("completed_at IS NOT NULL").select(
        "parcel_id", week
    )
    weekly_sketches = (
        lookup_join(
            completed_scans,
            sources.parcels.filter("address_id IS NOT NULL"),
            "parcel_id",
        )
        .join(get_named_areas(sources), "sector_id")
        .groupBy("area", "week_start")
        .agg(
            F.count("*").alias("parcel_rows"),
            F.theta_sketch_agg("address_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    address_count = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS))
    return weekly_sketches.groupingSets(
        [["area", "week_start"], ["area"]], "area", "week_start"
    ).agg(*sums("parcel_rows"), address_count.alias("addresses"))


def approx_heavy_shop_sectors(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Return the (shop, sector) pairs that account for at least ``min_share`` of all parcels.

    A grouped count uses map-side aggregation and spills when necessary, so it needs no more
    memory than a frequent-items sketch and gives exact counts.
    """
    sources = open_sources(spark, source)
    pair_counts = materialize(
        sources.parcels.filter("sector_id IS NOT NULL")
        .join(sources.orders.filter("shop_id IS NOT NULL"), "order_id")
        .groupBy("shop_id", "sector_id")
        .agg(F.count("*").alias("estimated_parcels"))
    )
    total = pair_counts.agg(F.sum("estimated_parcels").alias("total_parcels"))
    share = F.col("estimated_parcels") / F.col("total_parcels")
    return join_group_summary(pair_counts, total).filter(share >= min_share)
