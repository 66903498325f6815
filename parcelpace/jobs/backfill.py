"""Point-in-time backfill of capacity reports, each rebuilt as of its own run time.

All runs share one pass over the tables. Runs are indexed from 0, and a scan is visible to every
run at or after its timestamp.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.operators.concurrency import run_concurrently
from parcelpace.operators.frames import explode_range
from parcelpace.plans.capacity import compute_capacity_at_observed_pace
from parcelpace.plans.deliveries import count_scans_by_container
from parcelpace.plans.demand import filter_planned_shops, count_volume_by_area
from parcelpace.plans.schedule import get_scheduled_riders
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, Sources, open_sources
from parcelpace.storage.scratch import materialize, new_scratch_path
from parcelpace.storage.table import VersionedTable

BACKFILL_DAYS = 14
_RUN_KEY = ["run_date"]


class _RunSchedule:
    """A schedule of runs on evenly spaced dates, at the time of day of ``settings.run_time``."""

    def __init__(self, dates: Sequence[date], settings: Settings) -> None:
        self.dates = dates
        self.step = dates[1] - dates[0] if len(dates) > 1 else clock.DAY
        self.first_time = settings.run_time + (dates[0] - settings.run_date)
        self.last_time = settings.run_time + (dates[-1] - settings.run_date)

    def first_after(self, time_column: str, age: timedelta = timedelta()) -> Column:
        """Return the index of the first run by which a scan has reached ``age``.

        If there is no such run, return the last index plus one.
        """
        run_index = clock.ceil_tick_index(
            time_column, clock.timestamp_ntz_lit(self.first_time - age), self.step
        )
        return F.greatest(F.least(run_index, F.lit(len(self.dates))), F.lit(0))

    def spread(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Explode each row into one per ``run`` in ``[start, end)``, and add its ``run_date``."""
        exploded = df.withColumn("run", explode_range(start, end))
        run_date = F.date_add(F.lit(self.dates[0]), F.col("run") * self.step.days)
        return exploded.withColumn("run_date", run_date)


def _container_counts_by_run(
    sources: Sources, settings: Settings, runs: _RunSchedule
) -> DataFrame:
    """Count scans per container for each run, aggregating before exploding by run."""
    first_date = runs.dates[0] - settings.history_days * clock.DAY
    scans = sources.scans.filter(
        clock.on_local_dates("departed_at", first_date, runs.dates[-1])
    )
    run_indexes = {
        "delivered": F.greatest(
            runs.first_after("departed_at"), runs.first_after("completed_at")
        ),
        "failed": runs.first_after("failed_at"),
        "boxed": runs.first_after("boxed_at"),
    }
    counts = materialize(
        count_scans_by_container(
            scans.withColumns(run_indexes), sources, list(run_indexes)
        )
    )
    expiry_run = (F.datediff("date", F.lit(first_date)) / runs.step.days).cast(
        "int"
    ) + 1
    by_run = runs.spread(counts, F.col("delivered"), F.least("failed", expiry_run))
    return by_run.withColumn("boxed_day", F.expr("IF(run >= boxed, boxed_day, NULL)"))


def _open_volume_by_run(
    sources: Sources, settings: Settings, runs: _RunSchedule
) -> DataFrame:
    """Count open parcels per area for each run."""
    max_age = settings.open_days * clock.DAY
    earliest = clock.timestamp_ntz_lit(runs.first_time - max_age)
    latest = clock.timestamp_ntz_lit(runs.last_time)
    expiry_run = runs.first_after("created_at", max_age + clock.MICROSECOND)
    run_ranges = (
        sources.scans.filter(F.col("created_at").between(earliest, latest))
        .select(
            "parcel_id",
            runs.first_after("created_at").alias("opens"),
            F.least(expiry_run, runs.first_after("completed_at")).alias("closes"),
        )
        .filter("opens < closes")
    )
    planned = filter_planned_shops(run_ranges, sources, settings, runs.dates)
    open_rows = (
        runs.spread(planned, F.col("opens"), F.col("closes"))
        .filter("waits_on IS DISTINCT FROM run_date")
        .withColumn("day", clock.weekday_name("run_date"))
    )
    return materialize(count_volume_by_area(open_rows, _RUN_KEY))


def compute_historical_capacity(
    sources: Sources, dates: Sequence[date], settings: Settings
) -> DataFrame:
    """Compute the capacity report at the observed pace for each of the evenly spaced run dates."""
    runs = _RunSchedule(dates, settings)
    counts, volume = run_concurrently(
        sources.spark,
        lambda: _container_counts_by_run(sources, settings, runs),
        lambda: _open_volume_by_run(sources, settings, runs),
    )
    schedule = get_scheduled_riders(sources, dates).withColumnRenamed(
        "date", "run_date"
    )
    return compute_capacity_at_observed_pace(
        counts, volume, schedule, settings, _RUN_KEY
    )


def capacity_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Rebuild the capacity reports for a range of run dates, by default the last 14.

    The target table is partitioned by run date, and only partitions in the range are overwritten.
    """
    last_date = last_date or settings.run_date
    first_date = first_date or last_date - (BACKFILL_DAYS - 1) * clock.DAY
    if first_date > last_date:
        raise ValueError(
            f"The range of run dates is empty: {first_date} to {last_date}"
        )
    dates = clock.date_range(first_date, last_date)
    table = VersionedTable(
        spark, target or new_scratch_path(spark, "backfill"), partition_by="run_date"
    )
    table.replace_partitions(
        compute_historical_capacity(open_sources(spark, source), dates, settings), dates
    )
    return table.read(dates)
