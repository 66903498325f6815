"""Reports on parcels excluded from planning: failed delivery attempts and stale backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.plans.parcels import (
    parcel_status,
    get_served_areas,
    get_scanned_parcels,
)
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, open_sources


def stranded_parcels(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List undelivered parcels that are too old to count toward the current run's open volume.

    Each row includes the parcel's current status and the driver assigned to its container.
    Cancelled parcels and parcels for out-of-service sectors are excluded.
    """
    sources = open_sources(spark, source)
    run_time = clock.timestamp_ntz_lit(settings.run_time)
    is_stale = F.col("created_at") < run_time - clock.interval(
        settings.open_days * clock.DAY
    )
    return (
        get_scanned_parcels(sources)
        .filter(F.isnull("completed_at") & is_stale)
        .join(get_served_areas(sources), "sector_id")
        .join(sources.containers, "container_id", "left")
        .select(
            "parcel_id",
            "area",
            parcel_status().alias("status"),
            clock.steps_between("created_at", run_time, clock.DAY).alias(
                "days_waiting"
            ),
            "user_id",
        )
    )


def redelivery_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize parcel outcomes after a failed delivery attempt, per area.

    The histories exclude these parcels, so reported capacity overstates the room for new parcels
    in areas with many redeliveries on later days. Parcels whose first completion precedes their
    first failure are counted separately, not as recovered.
    """
    sources = open_sources(spark, source)
    days_to_redelivery = F.datediff(
        clock.local_date("completed_at"), clock.local_date("failed_at")
    )
    return (
        get_scanned_parcels(sources)
        .filter("departed_at IS NOT NULL")
        .join(get_served_areas(sources), "sector_id")
        .withColumn(
            "days",
            F.when(F.col("completed_at") >= F.col("failed_at"), days_to_redelivery),
        )
        .groupBy("area")
        .agg(
            F.expr("count(*) AS parcels"),
            F.expr("count(failed_at) AS failed"),
            F.expr("count_if(days = 0) AS recovered_same_day"),
            F.expr("count_if(days > 0) AS recovered_later"),
            F.expr(
                "count(failed_at) FILTER (WHERE completed_at IS NULL) AS unrecovered"
            ),
            F.expr("count_if(completed_at < failed_at) AS completed_before_failure"),
            F.expr("avg(days) FILTER (WHERE days > 0) AS mean_days_later"),
        )
    )
