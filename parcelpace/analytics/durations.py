"""Duration statistics for each parcel handling stage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpace.functions.clock import seconds_between
from parcelpace.operators.lookup import lookup_join
from parcelpace.operators.quantiles import coarsen_for_quantiles, histogram_quantile
from parcelpace.plans.parcels import get_named_areas, get_scanned_parcels
from parcelpace.sources.tables import Source, open_sources
from parcelpace.storage.scratch import materialize

STAGES = {
    "to_box": ("created_at", "boxed_at"),
    "to_departure": ("boxed_at", "departed_at"),
    "to_door": ("departed_at", "completed_at"),
}
STAGE_QUANTILES = {"median_seconds": 0.5, "p90_seconds": 0.9}
DELIVERY_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def parcel_stage_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median, p90 and maximum duration in seconds per area and handling stage.

    Negative durations are scan errors and are only counted. Parcels are pre-aggregated into
    one-second buckets, so the per-area sort scales with the time span rather than the volume.
    Only buckets near a quantile keep full resolution, which reduces the shuffle size.
    """
    sources = open_sources(spark, source)
    durations = [
        seconds_between(*time_cols).alias(stage) for stage, time_cols in STAGES.items()
    ]
    parcels_with_area = get_scanned_parcels(sources).join(
        get_named_areas(sources), "sector_id"
    )
    # Replace negative durations with nulls to exclude them from the quantiles.
    stage_durations = (
        materialize(parcels_with_area.select("area", *durations))
        .unpivot("area", list(STAGES), "stage", "seconds")
        .filter("seconds IS NOT NULL")
        .withColumn("seconds", F.when(F.col("seconds") >= 0, F.col("seconds")))
    )
    histogram = (
        coarsen_for_quantiles(
            stage_durations, "seconds", STAGE_QUANTILES.values(), ["area", "stage"]
        )
        .groupBy("area", "stage", "seconds")
        .agg(
            F.expr("count(seconds) AS parcels"),
            F.expr("count_if(seconds IS NULL) AS negative"),
        )
    )
    duration_window = Window.partitionBy("area", "stage").orderBy("seconds")
    frame_ends = {
        "parcels_so_far": Window.currentRow,
        "parcels_total": Window.unboundedFollowing,
    }
    cumulative_histogram = histogram.withColumns(
        {
            name: F.sum("parcels").over(
                duration_window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, end in frame_ends.items()
        }
    )
    return cumulative_histogram.groupBy("area", "stage").agg(
        F.sum("parcels").alias("parcels"),
        F.sum("negative").alias("negative"),
        *(
            histogram_quantile("seconds", "parcels", probability).alias(name)
            for name, probability in STAGE_QUANTILES.items()
        ),
        F.max("seconds").alias("max_seconds"),
    )


def approx_delivery_quantiles(
    spark: SparkSession, source: Source, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the quartiles and p99 of departure-to-delivery seconds in a single pass.

    Returns one row per area plus a grand total row with a null area. Scans are not deduplicated.
    """
    sources = open_sources(spark, source)
    seconds = seconds_between(*STAGES["to_door"]).cast("double").alias("seconds")
    sketch = F.percentile_approx(
        "seconds", list(DELIVERY_QUANTILES.values()), round(1 / rank_error)
    )
    quantiles = [
        F.get("found", index).alias(name)
        for index, name in enumerate(DELIVERY_QUANTILES)
    ]
    delivery_durations = sources.scans.filter("completed_at >= departed_at").select(
        "parcel_id", seconds
    )
    return (
        lookup_join(delivery_durations, sources.parcels, "parcel_id")
        .join(get_named_areas(sources), "sector_id")
        .rollup("area")
        .agg(F.count("*").alias("n"), sketch.alias("found"))
        .select("area", "n", *quantiles)
    )
