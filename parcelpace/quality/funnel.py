"""Counts of the rows each cleaning rule drops between raw scans and area-day totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.operators.lookup import lookup_join
from parcelpace.plans import deliveries, histories
from parcelpace.plans.parcels import is_individual_driver, aggregate_parcel_times
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, Sources, open_sources

# Cleaning rules in evaluation order.
RULES = (
    "no_timetable",
    "no_sector_or_container",
    "unusable_sector",
    "not_delivered",
    "outside_dates",
    "outside_hours",
    "excluded_driver",
    "several_areas",
    "volume_limits",
    "too_slow",
    "split_driver_day",
    "kept",
)


def _get_unscanned_parcels(sources: Sources) -> DataFrame:
    unscanned_parcels = sources.parcels.join(
        aggregate_parcel_times(sources), "parcel_id", "left_anti"
    )
    return unscanned_parcels.selectExpr("'no_timetable' AS rule", "1L AS parcel_rows")


def _count_by_rule(sources: Sources, settings: Settings) -> DataFrame:
    """Count parcel-scan pairs by container and first failed row-level ``rule``."""
    row_rule = (
        F.when(F.isnull("in_service"), "no_sector_or_container")
        .when(~F.col("in_service"), "unusable_sector")
        .when(~deliveries.is_delivered(), "not_delivered")
        .when(~deliveries.is_in_history_window(settings), "outside_dates")
        .when(~F.col("in_service_hours"), "outside_hours")
    )
    container_rule = (
        F.when(F.isnull("boxed"), "no_sector_or_container")
        .when(F.isnotnull("rule"), F.col("rule"))
        .when(~is_individual_driver(settings), "excluded_driver")
    )
    parcel_scans = lookup_join(
        sources.scans, deliveries.select_parcel_flags(sources), "parcel_id"
    )
    return (
        deliveries.add_evening_flags(parcel_scans)
        .join(sources.sectors, "sector_id", "left")
        .groupBy("container_id", "date", "area", row_rule.alias("rule"))
        .agg(*deliveries.build_scan_aggregates())
        .join(
            sources.containers.withColumn("boxed", F.lit(True)), "container_id", "left"
        )
        .withColumn("rule", container_rule)
    )


def history_filter_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the parcel rows removed by each cleaning rule and the rows remaining after it.

    A parcel has one row per scan, or a single row if it has no scans. Each row is attributed to
    the first rule it fails.
    """
    sources = open_sources(spark, source)
    rule_counts = _count_by_rule(sources, settings)
    rounds = histories.validate_rounds(
        histories.aggregate_round_totals(rule_counts, ["rule"]), settings, ["rule"]
    )
    valid_round_count = F.count_if(F.isnull("flaw")).over(
        histories.driver_day(["rule"])
    )
    last_rule = F.when(valid_round_count > 1, "split_driver_day").otherwise("kept")
    totals = (
        rounds.select(
            F.coalesce("rule", "flaw", last_rule).alias("rule"), "parcel_rows"
        )
        .unionByName(_get_unscanned_parcels(sources))
        .groupBy()
        .pivot("rule", list(RULES))
        .sum("parcel_rows")
        .fillna(0)
    )
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(rule).alias("rule"),
            F.col(rule).alias("parcel_rows"),
            F.expr(" + ".join(["0L", *RULES[step:]])).alias("remaining_rows"),
        )
        for step, rule in enumerate(RULES, start=1)
    ]
    return totals.select(F.inline(F.array(*steps)))


def multi_area_driver_days(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return driver-days that span multiple areas, which the service history excludes."""
    container_counts = deliveries.compute_container_counts(
        open_sources(spark, source), settings
    )
    return (
        container_counts.filter("in_service_hours AND user_id IS NOT NULL")
        .groupBy("date", "user_id", "area")
        .agg(F.sum("parcel_rows").alias("area_rows"))
        .groupBy("date", "user_id")
        .agg(
            F.count("*").alias("area_count"),
            F.sort_array(F.collect_list("area")).alias("areas"),
            F.sum("area_rows").alias("parcel_rows"),
            F.min_by("area", F.struct(-F.col("area_rows"), "area")).alias("main_area"),
            F.max("area_rows").alias("main_area_rows"),
        )
        .filter("area_count > 1")
    )
