"""Archive completed parcels to limit the size of the live timetable."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.operators.lookup import lookup_join
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.schemas import TIMETABLE, get_schema_ddl
from parcelpace.sources.tables import (
    SCAN_TIMESTAMP_COLUMNS,
    Source,
    as_scans,
    as_timetable,
    open_sources,
)
from parcelpace.storage.scratch import materialize, new_scratch_path
from parcelpace.storage.table import VersionedTable


class ArchivedTimetable:
    """A ``live`` table, partitioned by creation week, and an ``archive`` table in one directory.

    Each batch is first written to the archive under its id (the ``move`` column), and becomes
    visible once the live table commits the same id. Readers therefore never see duplicate or
    missing rows, and if a run is interrupted, the next one overwrites its uncommitted batch.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        columns = get_schema_ddl(TIMETABLE)
        self.live = VersionedTable(
            spark, f"{target}/live", "week", f"{columns}, week date"
        )
        archive_schema = f"{columns}, archived_on date, move int"
        self._archive = VersionedTable(
            spark, f"{target}/archive", "move", archive_schema
        )

    def add(self, timetable: DataFrame) -> None:
        """Append rows to the live table."""
        week = clock.week_start(clock.local_date("timestamp_created"))
        self.live.append(timetable.withColumn("week", week))

    def archive(self, run_date: date, keep_days: int) -> None:
        """Archive all rows of completed parcels last scanned before the retention window.

        Only the affected week partitions are rewritten. The operation is idempotent.
        """
        cutoff = clock.timestamp_ntz_lit(
            clock.local_to_utc(run_date - keep_days * clock.DAY)
        )
        is_expired = (F.count("completed_at") > 0) & (
            F.max(F.greatest(*SCAN_TIMESTAMP_COLUMNS)) < cutoff
        )
        by_parcel = (
            as_scans(self.live.read())
            .filter("parcel_id IS NOT NULL")
            .groupBy("parcel_id")
        )
        parcel_weeks = F.collect_set(F.struct("week")).alias("weeks")
        parcel_expiry = by_parcel.agg(is_expired.alias("expired"), parcel_weeks)
        expired = materialize(parcel_expiry.filter("expired"))
        weeks = self.live.partitions_of(expired.select(F.inline("weeks")))
        if not weeks:
            return
        scans = as_scans(self.live.read(weeks))
        flagged = as_timetable(
            lookup_join(scans, expired.drop("weeks"), "parcel_id", "left")
        )
        batch_id = self.live.last_batch() + 1
        to_archive = flagged.filter("expired").drop("expired", "week")
        batch = to_archive.withColumns(
            {"archived_on": F.lit(run_date), "move": F.lit(batch_id)}
        )
        self._archive.replace_partitions(batch, {batch_id})
        self.live.replace_partitions(
            flagged.filter("expired IS NULL").drop("expired"), weeks, batch_id
        )

    def live_rows(self) -> DataFrame:
        return self.live.read().drop("week")

    def archived_rows(self) -> DataFrame:
        """Return the committed archive rows, with the archiving run's date in ``archived_on``."""
        return self._archive.read(range(self.live.last_batch() + 1)).drop("move")


def timetable_archive(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Archive parcels older than the history window, and return live and archived rows.

    Args:
        target: The directory for both tables. New tables are initialized from the source
            timetable and first archived as of one week before the run date.
    """
    tables = ArchivedTimetable(spark, target or new_scratch_path(spark, "timetable"))
    if not tables.live.exists():
        tables.add(open_sources(spark, source).table(TIMETABLE))
    if tables.live.last_batch() < 0:
        tables.archive(settings.run_date - 7 * clock.DAY, settings.history_days)
    tables.archive(settings.run_date, settings.history_days)
    return tables.live_rows().unionByName(
        tables.archived_rows(), allowMissingColumns=True
    )
