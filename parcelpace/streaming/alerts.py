"""Streaming alerts for overloaded drivers and missed delivery dates."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.operators.frames import anti_join_distinct
from parcelpace.operators.lookup import lookup_join
from parcelpace.plans.demand import get_orders_with_delivery_date
from parcelpace.plans.histories import driver_day
from parcelpace.plans.parcels import is_individual_driver, get_local_completions
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources import schemas
from parcelpace.sources.tables import Source, Sources, as_scans, open_sources
from parcelpace.storage.scratch import materialize, new_scratch_path
from parcelpace.storage.table import VersionedTable
from parcelpace.streaming.live import LiveTable, with_id_range
from parcelpace.streaming.replay import replay

_COMPLETION_SCHEMA = "parcel_id bigint, completed_local timestamp_ntz, date date"
_REQUEST_SCHEMA = "shop_id bigint, delivery_date date"


def find_overloads(departures: DataFrame, threshold: int) -> DataFrame:
    """Return driver-days with at least ``threshold`` parcels and the time that count was reached.

    Spark keeps only the first ``threshold`` rows per driver-day in each task before ranking them.
    """
    parcels = departures.groupBy("user_id", "date", "parcel_id").agg(
        F.min("departed_at").alias("departed_at")
    )
    parcel_counts = parcels.groupBy("user_id", "date").agg(
        F.count("departed_at").alias("parcels")
    )
    ranked = parcels.withColumn(
        "nth", F.row_number().over(driver_day().orderBy("departed_at"))
    )
    return (
        ranked.filter(F.col("nth") == threshold)
        .join(parcel_counts, ["user_id", "date"])
        .select(
            "user_id",
            "date",
            "parcels",
            clock.to_local("departed_at").alias("reached_at"),
        )
    )


class LiveOverloadAlerts(LiveTable):
    """Maintains one alert per overloaded driver and date, updated as later scans arrive.

    Departures are partitioned by date, and each batch recomputes alerts only for its own dates.
    """

    @cached_property
    def departures(self) -> VersionedTable:
        schema = (
            "user_id bigint, date date, parcel_id bigint, departed_at timestamp_ntz"
        )
        return self._table("departures", schema, partition_by="date")

    @cached_property
    def alerts(self) -> VersionedTable:
        schema = "user_id bigint, date date, parcels bigint, reached_at timestamp_ntz"
        return self._table("overload_alerts", schema, partition_by="date")

    def changes(self, timetable: DataFrame) -> DataFrame:
        departures = as_scans(timetable).select("parcel_id", "departed_at").dropna()
        return departures.withColumn("date", clock.local_date("departed_at"))

    def apply(self, changes: DataFrame, batch: int) -> None:
        new_departures = (
            lookup_join(changes, self.sources.parcels, "parcel_id")
            .groupBy("parcel_id", "container_id", "date")
            .agg(F.min("departed_at").alias("departed_at"))
            .join(
                self.sources.containers.filter(is_individual_driver(self.settings)),
                "container_id",
            )
        )
        self.departures.append(
            new_departures.select("user_id", "date", "parcel_id", "departed_at"), batch
        )
        dates = self.departures.partitions_of(changes)
        alerts = find_overloads(
            self.departures.read(dates), self.settings.overload_deliveries
        )
        self.alerts.replace_partitions(alerts, dates, batch)

    def read(self) -> DataFrame:
        return self.alerts.read()


class LiveLateParcels(LiveTable):
    """Appends each delivery completed after its order's requested date exactly once.

    Parcels and scans are separate streams that can arrive in either order with unbounded delay.
    Parcels are stored with their requested delivery date. Scans are buffered only until their parcel
    arrives. Both tables are partitioned by ID range, and each batch accesses only its own ranges.
    Orders are read once, when the job is created.
    """

    inputs = (schemas.PARCELS, schemas.TIMETABLE)

    def __init__(
        self, sources: Sources, target: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(sources, target, settings)
        self.orders = materialize(get_orders_with_delivery_date(sources))

    @cached_property
    def parcels(self) -> VersionedTable:
        return self._table(
            "parcels", f"parcel_id bigint, {_REQUEST_SCHEMA}, id_range int", "id_range"
        )

    @cached_property
    def waiting(self) -> VersionedTable:
        return self._table(
            "waiting_scans", f"{_COMPLETION_SCHEMA}, id_range int", "id_range"
        )

    @cached_property
    def late(self) -> VersionedTable:
        schema = f"{_COMPLETION_SCHEMA}, {_REQUEST_SCHEMA}, days_late int"
        return self._table("late_parcels", schema, partition_by="date")

    def changes(self, parcels: DataFrame, timetable: DataFrame) -> DataFrame:
        new_parcels = parcels.selectExpr("id AS parcel_id", "order_id")
        completions = get_local_completions(as_scans(timetable))
        return with_id_range(
            new_parcels.unionByName(completions, allowMissingColumns=True)
        )

    def apply(self, changes: DataFrame, batch: int) -> None:
        # A batch stores parcels and scans in separate files, and only scans have a date. Filtering
        # on date skips the other record type's files; Spark can't push down timestamp_ntz filters.
        parcel_orders = lookup_join(
            changes.filter("date IS NULL"), self.orders, "order_id", "left"
        )
        requests = parcel_orders.select(
            "parcel_id", "shop_id", "delivery_date", "id_range"
        )
        self.parcels.append(requests, batch)

        scans = changes.filter("date IS NOT NULL").drop("order_id")
        id_ranges = self.parcels.last_written() | self.parcels.partitions_of(scans)
        scans = scans.unionByName(self.waiting.read(id_ranges))
        known_parcels = (
            self.parcels.read(id_ranges)
            .drop("id_range")
            .withColumn("matched", F.lit(True))
        )
        late_or_unmatched = materialize(
            lookup_join(scans, known_parcels, "parcel_id", "left")
            .withColumn("days_late", F.datediff("date", "delivery_date"))
            .filter("days_late > 0 OR matched IS NULL")
        )
        late = late_or_unmatched.filter("matched").drop("matched", "id_range")
        self.late.append(
            anti_join_distinct(late, self.late.read(self.late.partitions_of(late))),
            batch,
        )
        # Write this last so that a retried batch can still read the buffered scans it has to match.
        unmatched = (
            late_or_unmatched.filter("matched IS NULL")
            .select(*scans.columns)
            .distinct()
        )
        self.waiting.replace_partitions(unmatched, id_ranges, batch)

    def read(self) -> DataFrame:
        return self.late.read().drop("date")


def stream_overload_alerts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a timestamped alert per driver-day reaching the overload threshold (default 70)."""
    sources = open_sources(spark, source)
    return replay(
        LiveOverloadAlerts(sources, new_scratch_path(spark, "live"), settings)
    )


def stream_late_parcels(spark: SparkSession, source: Source) -> DataFrame:
    """Find late deliveries by joining the parcel stream with the scan stream."""
    return replay(
        LiveLateParcels(open_sources(spark, source), new_scratch_path(spark, "live"))
    )
