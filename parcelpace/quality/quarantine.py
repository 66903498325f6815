"""Validation and quarantine of timetable rows before downstream use."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.operators.concurrency import run_concurrently
from parcelpace.operators.lookup import lookup_join
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import (
    SCAN_TIMESTAMP_COLUMNS,
    Source,
    Sources,
    as_timetable,
    open_sources,
)
from parcelpace.storage.scratch import materialize, new_scratch_path
from parcelpace.storage.table import VersionedTable

log = logging.getLogger(__name__)

_STAGE_TIMESTAMP_COLUMNS = ("created_at", "boxed_at", "departed_at", "completed_at")


class ValidationResult(NamedTuple):
    """The stored clean and quarantined timetable rows, with quarantine counts per reason."""

    clean: DataFrame
    quarantined: DataFrame
    counts: dict[str, int]


def _find_unknown_or_duplicate_ids(sources: Sources) -> DataFrame:
    """Find timetable parcel ids that are duplicated or missing from the parcels table."""
    known_ids = sources.parcels.select("parcel_id", F.lit(True).alias("known"))
    return (
        sources.scans.groupBy("parcel_id")
        .count()
        .join(known_ids, "parcel_id", "left")
        .selectExpr(
            "parcel_id", "known IS NULL AS is_unknown", "count > 1 AS is_repeated"
        )
        .filter("is_unknown OR is_repeated")
    )


def _is_out_of_order() -> Column:
    timestamps = F.array_compact(F.array(*_STAGE_TIMESTAMP_COLUMNS))
    return timestamps != F.sort_array(timestamps)


def add_quarantine_reason(
    sources: Sources, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every timetable row with its first failed validation rule as ``reason``, or null."""
    reason = (
        F.when(F.expr("parcel_id IS NULL OR is_unknown"), "no_parcel")
        .when(F.isnull("created_at"), "no_creation")
        .when(
            F.greatest(*SCAN_TIMESTAMP_COLUMNS)
            > clock.timestamp_ntz_lit(settings.run_time),
            "future",
        )
        .when(
            F.isnull("departed_at")
            & F.coalesce("completed_at", "failed_at").isNotNull(),
            "no_departure",
        )
        .when(_is_out_of_order(), "out_of_order")
        .when(F.col("is_repeated"), "repeated_parcel")
    )
    scans = lookup_join(
        sources.scans,
        materialize(_find_unknown_or_duplicate_ids(sources)),
        "parcel_id",
        "left",
    )
    return as_timetable(
        scans.select("parcel_id", *SCAN_TIMESTAMP_COLUMNS, reason.alias("reason"))
    )


def validate_timetable(
    sources: Sources, target: str, settings: Settings = DEFAULT_SETTINGS
) -> ValidationResult:
    """Split the timetable and write it to the ``clean`` and ``quarantine`` tables under ``target``."""
    spark = sources.spark
    validated_df = add_quarantine_reason(sources, settings)
    clean_table = VersionedTable(spark, f"{target}/clean")
    quarantine_table = VersionedTable(spark, f"{target}/quarantine")
    run_concurrently(
        spark,
        lambda: clean_table.replace(
            validated_df.filter("reason IS NULL").drop("reason")
        ),
        lambda: quarantine_table.replace(validated_df.filter("reason IS NOT NULL")),
    )
    quarantined_df = quarantine_table.read()
    counts = dict(sorted(quarantined_df.groupBy("reason").count().collect()))
    log.info("Quarantined timetable rows per reason: %s", counts)
    return ValidationResult(clean_table.read(), quarantined_df, counts)


def timetable_quarantine(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Validate the timetable, write the clean and quarantine tables, and return the quarantined rows."""
    target = target or new_scratch_path(spark, "validation")
    return validate_timetable(open_sources(spark, source), target, settings).quarantined
