"""Build tonight's loading list by assigning open parcels to delivery rounds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpace.operators.concurrency import run_concurrently
from parcelpace.operators.frames import join_group_summary
from parcelpace.operators.ordering import assign_random_positions
from parcelpace.plans.capacity import area_capacity
from parcelpace.plans.demand import is_open_scan, filter_planned_shops
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, Sources, open_sources
from parcelpace.storage.scratch import materialize, new_scratch_path
from parcelpace.storage.table import VersionedTable


def _get_open_parcels(sources: Sources, settings: Settings) -> DataFrame:
    open_ids = materialize(
        sources.scans.filter(is_open_scan(settings)).select("parcel_id").distinct()
    )
    due_parcels = filter_planned_shops(
        open_ids, sources, settings, [settings.run_date]
    ).filter("waits_on IS NULL")
    return materialize(due_parcels.select("parcel_id", "area", "sector_id"))


def plan_rounds(parcels: DataFrame, report: DataFrame) -> DataFrame:
    """Add each parcel's 1-based ``round_no`` and its area's round count, ``area_rounds``.

    An area's parcels are ordered by sector and split evenly into the fewest rounds that don't
    exceed ``max_shipping``, so a sector is split only where it crosses a round boundary. Both
    columns are null for areas without a positive capacity.

    Args:
        parcels: A materialized table of distinct ``parcel_id`` with ``area`` and ``sector_id``.
        report: A capacity report, with one row per area.
    """
    cumulative_window = Window.partitionBy("area").orderBy("sector_id")
    sector_offsets = (
        parcels.groupBy("area", "sector_id")
        .agg(F.count("*").alias("size"))
        .join(report.filter("max_shipping > 0").select("area", "max_shipping"), "area")
        .select(
            "sector_id",
            "max_shipping",
            (F.sum("size").over(cumulative_window) - F.col("size")).alias("ahead"),
            F.sum("size").over(Window.partitionBy("area")).alias("total"),
        )
        .withColumn("area_rounds", F.expr("(total - 1) div max_shipping + 1"))
    )
    has_sector = F.isnotnull("sector_id")
    ranked = assign_random_positions(
        parcels.filter(has_sector), ["parcel_id"], 0, by=["sector_id"]
    )
    round_no = F.expr("(ahead + position - 1) * area_rounds div total + 1 AS round_no")
    assigned = join_group_summary(ranked, sector_offsets, ["sector_id"])
    assigned = assigned.select(*parcels.columns, "area_rounds", round_no)
    return assigned.unionByName(parcels.filter(~has_sector), allowMissingColumns=True)


def tonight_round_plan(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
    report: DataFrame | None = None,
) -> DataFrame:
    """Split each area's open parcels evenly into the fewest rounds that fit its capacity.

    Args:
        target: The loading list table path. The run date's partition is overwritten.
        report: The published capacity report, such as ``Report.read()``. Defaults to the capacity
            at the observed pace.
    """
    sources = open_sources(spark, source)
    parcels, capacity = run_concurrently(
        spark,
        lambda: _get_open_parcels(sources, settings),
        lambda: area_capacity(spark, sources, settings) if report is None else report,
    )
    plan = plan_rounds(parcels, capacity).withColumn(
        "run_date", F.lit(settings.run_date)
    )
    table = VersionedTable(
        spark,
        target or new_scratch_path(spark, "loading_lists"),
        partition_by="run_date",
    )
    table.replace_partitions(plan, {settings.run_date})
    return table.read({settings.run_date}).drop("run_date")
