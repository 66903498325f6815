"""Seven-day parcel volume forecasts per area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.operators.frames import join_group_summary
from parcelpace.plans.parcels import get_named_areas, get_scanned_parcels
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, open_sources
from parcelpace.storage.scratch import materialize

DAYS_PER_WEEK = 7


def forecast_week(
    volume_df: DataFrame, start: date, decay: float = 0.9, area_weight: float = 0.3
) -> DataFrame:
    """Forecast seven days from ``start`` using historical ``parcels`` per area and date.

    An area's weekly volume is an exponentially weighted average, with missing dates as 0. It is
    split across weekdays mostly by network-wide seasonality, since per-area seasonality is noisy.

    Args:
        decay: Weight of each week relative to the following week; must be below 1.
        area_weight: Weight of the area's own weekday seasonality versus the network's.
    """
    days_back = F.datediff(F.lit(start), "date") - 1
    history = volume_df.filter(F.col("date") < start).withColumn(
        "age", F.floor(days_back / DAYS_PER_WEEK)
    )
    history = join_group_summary(
        history, history.agg(((F.max(days_back) + 1) / DAYS_PER_WEEK).alias("weeks"))
    )
    weight = (
        F.pow(decay, "age")
        * (1 - decay)
        / (1 - F.pow(decay, F.greatest("weeks", F.lit(1))))
    )
    forecast_date = F.date_add("date", ((F.col("age") + 1) * DAYS_PER_WEEK).cast("int"))
    weekday_averages = history.groupBy("area", forecast_date.alias("date")).agg(
        F.sum(weight * F.col("parcels")).alias("usual")
    )
    dates = F.lit(clock.date_range(start, start + (DAYS_PER_WEEK - 1) * clock.DAY))
    grid = (
        weekday_averages.select("area").distinct().withColumn("date", F.explode(dates))
    )
    grid = grid.join(weekday_averages, ["area", "date"], "left").fillna(0, ["usual"])

    # These window partitions are small: one row per weekday and one row per area, respectively.
    area_week_total = F.sum("usual").over(Window.partitionBy("area"))
    network_day_total = F.sum("usual").over(Window.partitionBy("date"))
    pooled_forecast = F.zeroifnull(
        F.try_divide(area_week_total * network_day_total, "network_week")
    )
    forecast = area_weight * F.col("usual") + (1 - area_weight) * pooled_forecast
    return join_group_summary(
        grid, weekday_averages.agg(F.sum("usual").alias("network_week"))
    ).select("area", "date", forecast.alias("forecast_parcels"))


def area_volume_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    start: date | None = None,
) -> DataFrame:
    """Return a seven-day forecast of parcels created per area, with actual and prior-week volumes.

    Args:
        start: The first date to forecast. Defaults to a week before the run date, so that the
            forecast can be backtested.
    """
    start = start or settings.run_date - DAYS_PER_WEEK * clock.DAY
    sources = open_sources(spark, source)
    volume_df = materialize(
        get_scanned_parcels(sources)
        .join(get_named_areas(sources), "sector_id")
        .groupBy("area", clock.local_date("created_at").alias("date"))
        .agg(F.count("*").alias("parcels"))
    )
    actual_df = volume_df.withColumnRenamed("parcels", "actual_parcels")
    prior_week_df = volume_df.select(
        "area",
        F.date_add("date", DAYS_PER_WEEK).alias("date"),
        F.col("parcels").alias("last_week_parcels"),
    )
    return (
        forecast_week(volume_df, start)
        .join(actual_df, ["area", "date"], "left")
        .join(prior_week_df, ["area", "date"], "left")
        .fillna(0)
        .select(
            "area", "date", "actual_parcels", "last_week_parcels", "forecast_parcels"
        )
    )
