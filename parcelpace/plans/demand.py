"""Open parcel volume for the run date: recently created parcels that are still undelivered."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.functions.json_fields import match_delivery_date, with_delivery_date
from parcelpace.operators.lookup import lookup_join
from parcelpace.plans.parcels import get_named_areas
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, Sources, open_sources
from parcelpace.storage.scratch import materialize


def is_recent(settings: Settings) -> Column:
    """Check whether a row was created no more than ``open_days`` days before the run time."""
    return F.col("created_at") >= clock.timestamp_ntz_lit(
        settings.run_time - settings.open_days * clock.DAY
    )


def is_open_scan(settings: Settings) -> Column:
    """Check whether a scan row is recent and has no completion timestamp."""
    return F.isnull("completed_at") & is_recent(settings)


def get_orders_with_delivery_date(sources: Sources) -> DataFrame:
    """Return orders with a parseable ``delivery_date``, including their ``shop_id``."""
    return (
        with_delivery_date(sources.orders)
        .filter("delivery_date IS NOT NULL")
        .drop("state")
    )


def filter_planned_shops(
    df: DataFrame, sources: Sources, settings: Settings, run_dates: Sequence[date]
) -> DataFrame:
    """Keep rows whose parcel comes from an existing shop that is included in planning.

    Adds the parcel's ``uuid``, ``sector_id`` and ``area``. A parcel requested for the day after one
    of the ``run_dates`` is not due in that run, so ``waits_on`` is set to that run date.
    """
    parcels = lookup_join(df, sources.parcels, "parcel_id")
    parcels = materialize(parcels.select(*df.columns, "uuid", "order_id", "sector_id"))
    requested_date = match_delivery_date(
        F.col("metadata"), [run_date + clock.DAY for run_date in run_dates]
    )
    orders = (
        sources.orders.filter(~F.col("shop_id").isin(*settings.unplanned_shops))
        .join(sources.shops, "shop_id", "left_semi")
        .select("order_id", F.date_sub(requested_date, 1).alias("waits_on"))
    )
    parcels_with_area = lookup_join(parcels, orders, "order_id").join(
        get_named_areas(sources), "sector_id", "left"
    )
    return parcels_with_area.drop("order_id")


def filter_due_tonight(
    df: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Keep rows whose parcel is due on the run date, adding ``uuid``, ``area`` and ``day``."""
    due_df = filter_planned_shops(df, sources, settings, [settings.run_date]).filter(
        "waits_on IS NULL"
    )
    return due_df.select(
        *df.columns, "uuid", "area", F.lit(settings.run_day).alias("day")
    )


def open_volume(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return undelivered parcels from the last three days with their area, excluding those due tomorrow.

    A parcel appears once for each of its open timetable rows, and its area may be null.
    """
    sources = open_sources(spark, source)
    open_scans = sources.scans.filter(is_open_scan(settings)).select("parcel_id")
    return filter_due_tonight(open_scans, sources, settings).drop("parcel_id")


def count_volume_by_area(open_parcels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count open rows with a non-null uuid as ``deliveries``, per non-null area and day."""
    return (
        open_parcels.filter("area IS NOT NULL")
        .groupBy(*by, "area", "day")
        .agg(F.count("uuid").alias("deliveries"))
    )
