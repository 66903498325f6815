"""Same-day and on-time delivery rates, the metrics that capacity planning aims to improve."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.operators.frames import sums
from parcelpace.plans.demand import get_orders_with_delivery_date
from parcelpace.plans.parcels import (
    get_departed_parcels,
    is_individual_driver,
    aggregate_parcel_times,
    get_served_areas,
)
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, open_sources

LOAD_BAND_WIDTH = 10


def same_day_rate_by_week(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each area's weekly rate of delivery on the departure day, and the prior week's rate."""
    sources = open_sources(spark, source)
    week_window = Window.partitionBy("area").orderBy(F.unix_date("week_start"))
    return (
        get_departed_parcels(sources)
        .join(get_served_areas(sources), "sector_id")
        .groupBy("area", clock.week_start("date").alias("week_start"))
        .agg(
            F.expr("count(*) AS parcels"),
            F.expr("count_if(same_day) AS same_day"),
            F.expr("count(completed_at) - count_if(same_day) AS later"),
            F.expr("count(*) - count(completed_at) AS undelivered"),
            F.expr("count(failed_at) AS failed"),
        )
        .withColumn("same_day_rate", F.expr("same_day / parcels"))
        .withColumn(
            "previous_rate",
            F.max("same_day_rate").over(week_window.rangeBetween(-7, -7)),
        )
    )


def same_day_rate_by_load(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the same-day rate by the driver's daily load band and first departure hour."""
    sources = open_sources(spark, source)
    first_departure = F.min("departed_at").alias("departed_at")
    driver_days = (
        get_departed_parcels(sources)
        .groupBy("container_id", "date")
        .agg(
            F.count("*").alias("parcels"),
            F.count_if("same_day").alias("same_day"),
            first_departure,
        )
        .join(sources.containers.filter(is_individual_driver(settings)), "container_id")
        .groupBy("user_id", "date")
        .agg(*sums("parcels", "same_day"), first_departure)
    )
    load_band = (F.floor(F.col("parcels") / LOAD_BAND_WIDTH) * LOAD_BAND_WIDTH).cast(
        "int"
    )
    start_hour = F.hour(clock.to_local("departed_at"))
    return (
        driver_days.groupBy(
            load_band.alias("load_band"), start_hour.alias("start_hour")
        )
        .agg(F.count("*").alias("driver_days"), *sums("parcels", "same_day"))
        .withColumn("same_day_rate", F.expr("same_day / parcels"))
    )


def shop_service_levels(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute on-time metrics per shop and month, based on each order's requested delivery date.

    Only delivery dates before the run date are included, since the others can still be met.
    """
    sources = open_sources(spark, source)
    orders = get_orders_with_delivery_date(sources).filter(
        F.col("delivery_date") < settings.run_date
    )
    return (
        sources.parcels.join(orders.join(sources.shops, "shop_id"), "order_id")
        .join(aggregate_parcel_times(sources), "parcel_id", "left")
        .withColumn(
            "days_late", F.datediff(clock.local_date("completed_at"), "delivery_date")
        )
        .groupBy("shop_id", F.trunc("delivery_date", "month").alias("month"))
        .agg(
            F.expr("count(*) AS parcels"),
            F.expr("count_if(days_late <= 0) AS on_time"),
            F.expr("count_if(days_late > 0) AS late"),
            F.expr("count_if(days_late IS NULL) AS undelivered"),
            F.expr("count_if(days_late <= 0) / count(*) AS on_time_rate"),
            F.expr("avg(days_late) FILTER (WHERE days_late > 0) AS mean_days_late"),
        )
    )
