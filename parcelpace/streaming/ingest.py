"""Exactly-once ingestion of incoming timetable files."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from parcelpace.functions.clock import local_date
from parcelpace.operators.concurrency import run_concurrently
from parcelpace.operators.frames import anti_join_distinct
from parcelpace.sources.schemas import TIMETABLE, get_schema_ddl
from parcelpace.sources.tables import Source, open_sources
from parcelpace.storage.scratch import new_scratch_path
from parcelpace.storage.table import VersionedTable
from parcelpace.streaming.live import LiveTable
from parcelpace.streaming.replay import replay


class DeduplicatedTimetable(LiveTable):
    """Stores distinct timetable rows by creation date and quarantines rows with a null parcel ID.

    Duplicates share a creation date, so each batch is deduplicated only against its own date
    partitions. No additional deduplication state is needed.
    """

    @cached_property
    def landed(self) -> VersionedTable:
        schema = f"{get_schema_ddl(TIMETABLE)}, created_date date"
        return self._table("timetable", schema, partition_by="created_date")

    @cached_property
    def quarantine(self) -> VersionedTable:
        return self._table("quarantine", get_schema_ddl(TIMETABLE))

    def changes(self, timetable: DataFrame) -> DataFrame:
        return timetable

    def apply(self, changes: DataFrame, batch: int) -> None:
        valid_rows = changes.filter("shipping_item_id IS NOT NULL")
        valid_rows = valid_rows.withColumn(
            "created_date", local_date("timestamp_created")
        )
        existing_rows = self.landed.read(self.landed.partitions_of(valid_rows))
        run_concurrently(
            self.sources.spark,
            lambda: self.landed.append(
                anti_join_distinct(valid_rows, existing_rows), batch
            ),
            lambda: self.quarantine.append(
                changes.filter("shipping_item_id IS NULL"), batch
            ),
        )

    def read(self) -> DataFrame:
        return self.landed.read()


def stream_timetable_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest the timetable stream, excluding exact duplicates and rows with a null parcel ID."""
    return replay(
        DeduplicatedTimetable(
            open_sources(spark, source), new_scratch_path(spark, "live")
        )
    )
