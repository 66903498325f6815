"""Coverage check for open parcels that are missing from the capacity report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions.text import to_dispatch_format
from parcelpace.operators.concurrency import run_concurrently
from parcelpace.plans.available_time import compute_median_available_time
from parcelpace.plans.deliveries import compute_container_counts
from parcelpace.plans.demand import open_volume
from parcelpace.plans.histories import (
    build_available_time_rounds,
    drop_split_days,
    build_service_rounds,
)
from parcelpace.plans.schedule import (
    get_blue_shift_areas,
    blue_name,
    get_scheduled_riders,
)
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, open_sources
from parcelpace.storage.scratch import materialize


def _add_flag(df: DataFrame, flag_column: str) -> DataFrame:
    return df.withColumn(flag_column, F.lit(True))


def open_volume_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the run date's open parcels per area, with the reason any area has no capacity estimate.

    ``blue_missed`` flags an area that is covered by a BLUE shift but stays in the report, because
    its name in dispatch format has no underscores and fails to match.
    """
    sources = open_sources(spark, source)
    container_counts, blue_areas = run_concurrently(
        spark,
        lambda: materialize(compute_container_counts(sources, settings)),
        lambda: materialize(
            get_blue_shift_areas(get_scheduled_riders(sources, [settings.run_date]))
        ),
    )
    unsplit_days = drop_split_days(build_service_rounds(container_counts, settings))
    known_area_days = materialize(unsplit_days.select("area", "day").distinct())
    is_unknown_day = known_area_days.filter(F.col("day") == settings.run_day).isEmpty()
    available_time = compute_median_available_time(
        build_available_time_rounds(container_counts, settings)
    )
    coverage_status = (
        F.when(F.isnull("area"), "no_area")
        .when(F.isnull("known_area"), "unknown_area")
        .when(F.lit(is_unknown_day), "unknown_day")
        .when(F.col("blue"), "blue")
        .when(F.isnull("timed"), "no_available_time")
        .otherwise("planned")
    )
    is_unmatched_blue_area = F.isnull("blue") & F.isnotnull("blue_as_spelled")
    return (
        open_volume(spark, source, settings)
        .groupBy("area", "day")
        .agg(F.count("*").alias("open_rows"), F.count("uuid").alias("deliveries"))
        .withColumn("blue_name", blue_name("area", settings))
        .withColumn("spelled", to_dispatch_format("area"))
        .join(
            _add_flag(known_area_days.select("area").distinct(), "known_area"),
            "area",
            "left",
        )
        .join(_add_flag(blue_areas, "blue"), "blue_name", "left")
        .join(
            _add_flag(blue_areas.toDF("spelled"), "blue_as_spelled"), "spelled", "left"
        )
        .join(
            _add_flag(available_time.select("area", "day"), "timed"),
            ["area", "day"],
            "left",
        )
        .withColumns(
            {"verdict": coverage_status, "blue_missed": is_unmatched_blue_area}
        )
        .select("area", "open_rows", "deliveries", "verdict", "blue_missed")
    )
