"""Streaming delivery throughput per area and per driver."""

from abc import abstractmethod
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.operators.frames import anti_join_distinct, sums
from parcelpace.operators.lookup import lookup_join
from parcelpace.plans.parcels import (
    get_container_drivers,
    get_local_completions,
    get_named_areas,
)
from parcelpace.sources.tables import Source, as_scans, open_sources
from parcelpace.storage.scratch import new_scratch_path
from parcelpace.storage.table import Partitions, VersionedTable
from parcelpace.streaming.live import LiveTable
from parcelpace.streaming.replay import replay

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "30 minutes"
SESSION_GAP = timedelta(minutes=30)


class _LiveCompletionsBase(LiveTable):
    """Base class for live tables that deduplicate completions by parcel and completion time."""

    @cached_property
    def seen(self) -> VersionedTable:
        schema = (
            "parcel_id bigint, completed_local timestamp_ntz, date date, batch bigint"
        )
        return self._table("completions", schema, partition_by="date")

    @abstractmethod
    def add(self, completions: DataFrame, dates: Partitions, batch: int) -> None:
        """Process new completions for the local ``dates``, already joined to their parcels."""

    def changes(self, timetable: DataFrame) -> DataFrame:
        return get_local_completions(as_scans(timetable))

    def apply(self, changes: DataFrame, batch: int) -> None:
        dates = self.seen.partitions_of(changes)
        deduplicated = anti_join_distinct(changes, self.seen.read(dates).drop("batch"))
        self.seen.append(
            deduplicated.withColumn("batch", F.lit(batch).cast("bigint")), batch
        )
        new_completions = self.seen.read(dates).filter(F.col("batch") == batch)
        self.add(
            lookup_join(new_completions, self.sources.parcels, "parcel_id"),
            dates,
            batch,
        )


class LiveAreaCompletions(_LiveCompletionsBase):
    """Counts completions per area over sliding windows in local time."""

    @cached_property
    def counts(self) -> VersionedTable:
        schema = (
            "area string, window_start timestamp_ntz, completions bigint, date date"
        )
        return self._table("area_completions", schema, partition_by="date")

    def add(self, completions: DataFrame, dates: Partitions, batch: int) -> None:
        window = F.window("completed_local", WINDOW_LENGTH, WINDOW_SLIDE)
        increments = completions.join(
            get_named_areas(self.sources), "sector_id", "left"
        ).select(
            "area", window["start"].alias("window_start"), F.lit(1).alias("completions")
        )
        affected_dates = {*dates, *(date - clock.DAY for date in dates)}
        merged = (
            self.counts.read(affected_dates)
            .drop("date")
            .unionByName(increments)
            .groupBy("area", "window_start")
            .agg(*sums("completions"))
            .withColumn("date", F.col("window_start").cast("date"))
        )
        self.counts.replace_partitions(merged, affected_dates, batch)

    def read(self) -> DataFrame:
        return self.counts.read().drop("date")


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each driver's sessions that are at most ``SESSION_GAP`` apart, summing ``completions``.

    Sessions that start in the same half-hour slot always merge, so they are pre-aggregated. This
    leaves at most 48 rows per driver-day to sort, even for a heavily shared account.
    """
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *sums("completions"),
    ]
    driver_window = Window.partitionBy("user_id").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_prev_end + clock.interval(SESSION_GAP)
    return (
        sessions.groupBy(
            "user_id", clock.time_slot_index("session_start", SESSION_GAP).alias("slot")
        )
        .agg(*session_aggs)
        .withColumn("starts_anew", is_new_session)
        .withColumn("session", F.count_if("starts_anew").over(driver_window))
        .groupBy("user_id", "session")
        .agg(*session_aggs)
        .drop("session")
    )


class LiveDeliverySessions(_LiveCompletionsBase):
    """Maintains each driver's delivery sessions, including the one still open.

    Sessions are partitioned by end date. Those that ended well before a batch's earliest
    completion can't change, so they aren't read.
    """

    @cached_property
    def sessions(self) -> VersionedTable:
        timestamp_ddl = "session_start timestamp_ntz, session_end timestamp_ntz"
        schema = f"user_id bigint, {timestamp_ddl}, completions bigint, date date"
        return self._table("delivery_sessions", schema, partition_by="date")

    def add(self, completions: DataFrame, dates: Partitions, batch: int) -> None:
        if not dates:
            return
        new_sessions = completions.join(
            get_container_drivers(self.sources), "container_id"
        ).selectExpr(
            "user_id",
            "completed_local AS session_start",
            "completed_local AS session_end",
            "1 AS completions",
        )
        affected_dates = {
            date
            for date in self.sessions.partitions()
            if date >= min(dates) - clock.DAY
        }
        merged = merge_sessions(
            self.sessions.read(affected_dates).drop("date").unionByName(new_sessions)
        )
        merged_with_date = merged.withColumn("date", F.col("session_end").cast("date"))
        self.sessions.replace_partitions(merged_with_date, affected_dates, batch)

    def read(self) -> DataFrame:
        return self.sessions.read().drop("date")


def stream_area_completions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute streaming throughput per area over one-hour windows sliding every 30 minutes."""
    return replay(
        LiveAreaCompletions(
            open_sources(spark, source), new_scratch_path(spark, "live")
        )
    )


def stream_delivery_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each driver's completions, splitting on gaps longer than 30 minutes."""
    return replay(
        LiveDeliverySessions(
            open_sources(spark, source), new_scratch_path(spark, "live")
        )
    )
