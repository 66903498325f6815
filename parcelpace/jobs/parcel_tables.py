"""Tables with one row per parcel: a current status table and a fact table for analysts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.operators.lookup import lookup_join
from parcelpace.plans.parcels import (
    get_named_areas,
    parcel_status,
    aggregate_parcel_times,
)
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources import schemas
from parcelpace.sources.tables import (
    SCAN_TIMESTAMP_COLUMNS,
    Source,
    Sources,
    open_sources,
)
from parcelpace.storage.checksums import changed_dates
from parcelpace.storage.published import publish_parquet
from parcelpace.storage.scratch import materialize, new_scratch_path
from parcelpace.storage.table import VersionedTable

# Sort key for a parcel's rows; the row with the greatest key is the current one.
_RECENCY_COLUMNS = (
    "last_event",
    "completed_at",
    "failed_at",
    "departed_at",
    "boxed_at",
    "created_at",
)
_STATUS_SCHEMA = ", ".join(
    [
        "parcel_id bigint",
        *(f"{name} timestamp_ntz" for name in _RECENCY_COLUMNS),
        "status string",
        "week date",
    ]
)


def status_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the status table, partitioned by week of last scan to avoid rewriting inactive weeks."""
    return VersionedTable(spark, path, partition_by="week", schema=_STATUS_SCHEMA)


def _last_event_time() -> Column:
    return F.greatest(*SCAN_TIMESTAMP_COLUMNS)


def get_latest_status(scans: DataFrame) -> DataFrame:
    """Return the latest scan row for each parcel id, with its derived ``status``."""
    return (
        scans.filter("parcel_id IS NOT NULL")
        .withColumn("last_event", _last_event_time())
        .groupBy("parcel_id")
        .agg(F.max(F.struct(*_RECENCY_COLUMNS)).alias("latest"))
        .select("parcel_id", "latest.*")
        .withColumn("status", parcel_status())
        .withColumn("week", clock.week_start(clock.local_date("last_event")))
    )


def merge_status(table: VersionedTable, scans: DataFrame) -> None:
    """Upsert scan rows into a status table by parcel id; an older row never replaces a newer one.

    Only the old and new week partitions of inserted or updated parcels are rewritten.
    """
    if not table.exists():
        table.replace(get_latest_status(scans))
        return
    incoming = materialize(get_latest_status(scans))
    stored = table.read().select(
        "parcel_id", F.struct(*_RECENCY_COLUMNS, "week").alias("stored")
    )
    is_newer = F.isnull("stored") | (
        F.struct(*_RECENCY_COLUMNS, "week") > F.col("stored")
    )
    updates = materialize(
        lookup_join(incoming, stored, "parcel_id", "left").filter(is_newer)
    )
    old_week = F.when(F.isnotnull("stored"), F.col("stored.week")).otherwise(
        F.col("week")
    )
    if weeks := table.partitions_of(
        updates.select(F.explode(F.array("week", old_week)).alias("week"))
    ):
        unchanged = table.read(weeks).join(updates, "parcel_id", "left_anti")
        table.replace_partitions(unchanged.unionByName(updates.drop("stored")), weeks)


def upsert_missed_scans(
    table: VersionedTable, scans: DataFrame, first: Column | None = None
) -> None:
    """Upsert a full timetable's rows for every date whose checksum changed, regardless of age.

    Args:
        first: A predicate for rows to merge before the rest. Both batches share one checksum pass.
    """
    day = clock.local_date(_last_event_time())
    batch_filters = [F.lit(True)] if first is None else [first, ~first.eqNullSafe(True)]
    with changed_dates(table, scans, day) as changed:
        if changed:
            is_changed = F.when(day.isNull(), None in changed).otherwise(
                day.isin(*changed)
            )
            for batch_filter in batch_filters:
                merge_status(table, scans.filter(batch_filter & is_changed))


def parcel_status_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert the latest timetable row and status for each parcel, and return the table.

    Args:
        target: The status table path. If the table doesn't exist, rows that are still open or
            were last scanned before ``since`` are loaded first.
        since: The UTC time of the initial load, by default 21:00 local a week before the run.
    """
    scans = open_sources(spark, source).scans
    table = status_table(spark, target or new_scratch_path(spark, "status"))
    if table.exists():
        upsert_missed_scans(table, scans)
    else:
        is_before_cutoff = _last_event_time() < clock.timestamp_ntz_lit(
            since or settings.previous_load_time
        )
        upsert_missed_scans(
            table, scans, first=F.isnull("completed_at") | is_before_cutoff
        )
    return table.read().selectExpr(
        "parcel_id AS shipping_item_id",
        "status",
        "last_event",
        "departed_at",
        "completed_at",
    )


def build_parcel_facts(sources: Sources) -> DataFrame:
    """Build one denormalized row per parcel, including parcels with missing related records.

    The scans are the widest input, so they are joined late to keep them out of other shuffles.
    """

    def build_existence_lookup(table: str, key: str, flag: str) -> DataFrame:
        return sources.table(table).select(
            F.col("id").alias(key), F.lit(True).alias(flag)
        )

    addresses = build_existence_lookup(schemas.ADDRESSES, "address_id", "has_address")
    batches = build_existence_lookup(
        schemas.PICKUP_BATCHES, "pickup_batch_id", "has_pickup_batch"
    )
    return (
        sources.parcels.join(addresses, "address_id", "left")
        .join(batches, "pickup_batch_id", "left")
        .join(sources.orders.join(sources.shops, "shop_id"), "order_id", "left")
        .join(sources.containers, "container_id", "left")
        .join(aggregate_parcel_times(sources), "parcel_id", "left")
        .join(get_named_areas(sources), "sector_id", "left")
        .select(
            "parcel_id",
            clock.local_date("created_at").alias("created_date"),
            "shop_id",
            "area",
            "user_id",
            "color",
            clock.to_local("departed_at").alias("departed_local"),
            clock.to_local("completed_at").alias("completed_local"),
            clock.seconds_between("departed_at", "completed_at").alias(
                "delivery_seconds"
            ),
            "timetable_rows",
            "has_address",
            "has_pickup_batch",
        )
        .fillna({"timetable_rows": 0, "has_address": False, "has_pickup_batch": False})
    )


def parcel_fact_table(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the parcel fact table, partitioned by creation date, and return it.

    Any Parquet reader can load just the current version from ``<target>/version=current``.
    """
    facts = build_parcel_facts(open_sources(spark, source))
    return publish_parquet(
        facts, target or new_scratch_path(spark, "facts"), "created_date"
    )
