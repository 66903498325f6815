"""Stop gaps and delivery progress during evening rounds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.plans.deliveries import (
    EVENING_START,
    NIGHT_END,
    get_service_parcels_with_driver,
)
from parcelpace.plans.histories import driver_day
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, open_sources

BREAK_SECONDS = 1200
TICK_INTERVAL = timedelta(minutes=15)
NUM_TICKS = (clock.DAY + NIGHT_END - EVENING_START) // TICK_INTERVAL + 1


def stop_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize gaps and breaks between consecutive stops, in seconds, per driver and evening.

    Parcels with the same completion timestamp count as one stop. Stops are pre-aggregated into
    one-second buckets, with gaps of 0 within a bucket, to bound the sort size for shared accounts.
    """
    stops_by_second = (
        get_service_parcels_with_driver(open_sources(spark, source), settings)
        .groupBy(
            "date",
            "user_id",
            clock.time_slot_index("completed_at", clock.SECOND).alias("second"),
        )
        .agg(
            F.count_distinct("completed_at").alias("stops"),
            F.min("completed_at").alias("first_stop"),
            F.max("completed_at").alias("last_stop"),
        )
    )
    previous_stop = F.lag("last_stop").over(driver_day().orderBy("second"))
    gaps = stops_by_second.withColumn(
        "gap", clock.seconds_between(previous_stop, "first_stop")
    ).selectExpr("date", "user_id", "stack(2, gap, 1L, 0L, stops - 1) AS (gap, stops)")
    is_break = F.col("gap") > BREAK_SECONDS
    return (
        gaps.filter("stops > 0")
        .groupBy("date", "user_id")
        .agg(
            F.sum("stops").alias("stops"),
            F.percentile("gap", 0.5, F.col("stops")).alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.count_if(is_break).alias("breaks"),
            F.sum(F.when(is_break, F.col("gap")).otherwise(0)).alias("break_seconds"),
        )
    )


def _first_tick() -> Column:
    return F.col("date").cast("timestamp_ntz") + clock.interval(EVENING_START)


def _tick_mask_before(utc_col: str) -> Column:
    """Return a bitmask of the ticks for the row's date that precede the given timestamp."""
    tick_count = clock.ceil_tick_index(
        clock.to_local(utc_col), _first_tick(), TICK_INTERVAL
    )
    clamped = F.least(F.greatest(tick_count, F.lit(0)), F.lit(NUM_TICKS))
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), clamped) - 1


def evening_progress_curve(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count parcels on board and active drivers per area every 15 minutes from 17:00 to 03:00.

    A parcel's time on board is encoded as a bitmask with one bit per tick. This merges conflicting
    scan rows and allows parcels to be pre-aggregated by mask before exploding to one row per tick.
    """
    on_board_mask = _tick_mask_before("completed_at").bitwiseAND(
        F.bitwise_not(_tick_mask_before("departed_at"))
    )
    round_key = ["date", "area", "user_id"]
    tick_time = _first_tick() + F.col("step") * clock.interval(TICK_INTERVAL)
    mask_counts = (
        get_service_parcels_with_driver(open_sources(spark, source), settings)
        .groupBy(*round_key, "parcel_id")
        .agg(F.bit_or(on_board_mask).alias("bits"))
        .groupBy(*round_key, "bits")
        .agg(F.count("*").alias("parcels"))
    )
    # Colocate each round's few masks so its ticks are partially aggregated before the next shuffle.
    return (
        mask_counts.repartition(*round_key)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(NUM_TICKS - 1))))
        .filter("getbit(bits, step) = 1")
        .groupBy("date", "area", "step")
        .agg(
            F.sum("parcels").alias("parcels_on_board"),
            F.count_distinct("user_id").alias("drivers_on_road"),
        )
        .select(
            "date",
            "area",
            tick_time.alias("mark"),
            "parcels_on_board",
            "drivers_on_road",
        )
    )
