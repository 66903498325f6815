"""Incremental updates to the service history table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.plans.deliveries import (
    compute_container_counts,
    filter_history_scans,
    count_scans_by_container,
)
from parcelpace.plans.histories import (
    ROUND_KEY,
    ROUND_VALUE_COLUMNS,
    SERVICE_HISTORY_SCHEMA,
    build_service_rounds,
)
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.schemas import TIMETABLE
from parcelpace.sources.tables import Source, Sources, as_timetable, open_sources
from parcelpace.storage.checksums import changed_dates
from parcelpace.storage.scratch import materialize, new_scratch_path
from parcelpace.storage.table import VersionedTable


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the service history table. No rule spans dates, so date partitions are independent."""
    return VersionedTable(
        spark, path, partition_by="date", schema=SERVICE_HISTORY_SCHEMA
    )


def merge_history(table: VersionedTable, sources: Sources, settings: Settings) -> None:
    """Update the history table, regardless of how stale it is or how late scans arrived.

    Dates whose scans or rules changed since the last merge are recomputed, and dates outside the
    history window are dropped. The merge is a single idempotent write.
    """
    rules_hash = F.xxhash64(
        F.lit(repr(replace(settings, run_time=DEFAULT_SETTINGS.run_time, model=None)))
    )
    scans = filter_history_scans(sources.scans, settings)
    day = clock.local_date("departed_at")
    checksum_input = scans.select(
        "parcel_id", "departed_at", "completed_at", rules_hash.alias("rules")
    )
    with changed_dates(table, checksum_input, day) as changed:
        window_dates = clock.date_range(settings.history_start, settings.run_date)
        if stale_dates := changed | table.partitions().difference(window_dates):
            first_date = min(
                stale_dates.intersection(window_dates), default=settings.run_date
            )
            in_range = clock.on_local_dates(
                "departed_at", first_date, settings.run_date
            )
            counts = count_scans_by_container(
                scans.filter(in_range & day.isin(*stale_dates)), sources
            )
            table.replace_partitions(
                build_service_rounds(counts, settings), stale_dates
            )


def diff_history(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two history snapshots, returning each round's latest values and ``change`` type."""
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    values = F.struct(*ROUND_VALUE_COLUMNS)
    return (
        before.select(*ROUND_KEY, values.alias("old"))
        .unionByName(
            after.select(*ROUND_KEY, values.alias("new")), allowMissingColumns=True
        )
        .groupBy(*ROUND_KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .withColumns({"latest": F.coalesce(new, old), "change": change_type})
        .select(*ROUND_KEY, "latest.*", "change")
    )


def reconcile_history(
    table: VersionedTable, sources: Sources, settings: Settings
) -> None:
    """Run ``merge_history``, then pick up corrections to parcels, containers and sectors.

    These corrections don't change the scans, so all rounds in the window are recomputed and
    compared with the stored ones. Only the date partitions that differ are rewritten.
    """
    merge_history(table, sources, settings)
    recomputed = materialize(
        build_service_rounds(compute_container_counts(sources, settings), settings)
    )
    changes = diff_history(table.read(), recomputed).filter("change != 'unchanged'")
    if stale_dates := table.partitions_of(changes):
        table.replace_partitions(
            recomputed.filter(F.col("date").isin(*stale_dates)), stale_dates
        )


def service_history_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
    since: datetime | None = None,
    reconcile: bool = False,
) -> DataFrame:
    """Merge new scans into the service history table, and return each round with its change type.

    Args:
        target: The history table path. A missing table is first loaded as of ``since``.
        since: The UTC time of the initial load, by default 21:00 local a week before the run.
        reconcile: Also pick up corrections to the other tables, at the cost of a full recompute.
    """
    sources = open_sources(spark, source)
    since = since or settings.previous_load_time
    table = history_table(spark, target or new_scratch_path(spark, "history"))
    if not table.exists():
        initial_timetable = as_timetable(
            sources.scans.filter(F.col("completed_at") < clock.timestamp_ntz_lit(since))
        )
        initial_sources = sources.replacing({TIMETABLE: initial_timetable})
        merge_history(table, initial_sources, replace(settings, run_time=since))
    before = table.read()
    update_history = reconcile_history if reconcile else merge_history
    update_history(table, sources, settings)
    return diff_history(before, table.read())
