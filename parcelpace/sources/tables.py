"""Access to the operational tables with standardized join key names."""

import logging
from collections.abc import Callable, Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.errors import SourceError
from parcelpace.functions.text import CANCELLED_CODE, extract_area
from parcelpace.operators.concurrency import map_concurrently
from parcelpace.operators.frames import create_summary_df
from parcelpace.sources import schemas

log = logging.getLogger(__name__)

SCAN_COLUMN_MAPPING = {
    "shipping_item_id": "parcel_id",
    "timestamp_created": "created_at",
    "timestamp_boxassigned": "boxed_at",
    "timestamp_outfordelivery": "departed_at",
    "timestamp_delivery_complete": "completed_at",
    "timestamp_delivery_incomplete": "failed_at",
}
SCAN_TIMESTAMP_COLUMNS = (
    "created_at",
    "boxed_at",
    "departed_at",
    "completed_at",
    "failed_at",
)


def as_scans(timetable: DataFrame) -> DataFrame:
    """Rename source timetable columns to the short scan column names."""
    return timetable.withColumnsRenamed(SCAN_COLUMN_MAPPING)


def as_timetable(scans: DataFrame) -> DataFrame:
    """Rename scan columns back to the source timetable column names."""
    return scans.withColumnsRenamed(
        {alias: original for original, alias in SCAN_COLUMN_MAPPING.items()}
    )


class Sources:
    """Provides the operational tables independently of their storage backend.

    ``table`` returns a table as stored. The properties rename join keys so that related tables
    share a column name. No broadcast hints are applied: Spark broadcasts a join side whose measured
    size is below its threshold, and otherwise shuffles it and splits skewed partitions.
    """

    def __init__(
        self, spark: SparkSession, read_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self.table = read_table

    def replacing(self, overrides: Mapping[str, DataFrame]) -> "Sources":
        """Return a copy of these sources with the given tables overridden."""

        def read_table(name: str) -> DataFrame:
            return overrides[name] if name in overrides else self.table(name)

        return Sources(self.spark, read_table)

    @property
    def parcels(self) -> DataFrame:
        renames = {
            "id": "parcel_id",
            "shipping_container_id": "container_id",
            "designated_sector_id": "sector_id",
        }
        return self.table(schemas.PARCELS).withColumnsRenamed(renames)

    @property
    def scans(self) -> DataFrame:
        """The timetable, with any number of rows per parcel, including duplicates."""
        return as_scans(self.table(schemas.TIMETABLE))

    @property
    def sectors(self) -> DataFrame:
        """Sectors with their ``area`` and a non-null ``in_service`` flag."""
        in_service = (F.col("allowed") == 1) & (F.col("code") != CANCELLED_CODE)
        return self.table(schemas.SECTORS).select(
            F.col("id").alias("sector_id"),
            "code",
            extract_area("code").alias("area"),
            in_service.eqNullSafe(True).alias("in_service"),
        )

    @property
    def containers(self) -> DataFrame:
        renames = {"id": "container_id", "container_class": "color"}
        return self.table(schemas.CONTAINERS).withColumnsRenamed(renames)

    @property
    def orders(self) -> DataFrame:
        return self.table(schemas.ORDERS).withColumnRenamed("id", "order_id")

    @property
    def shops(self) -> DataFrame:
        return self.table(schemas.SHOPS).withColumnRenamed("id", "shop_id")

    @property
    def dispatches(self) -> DataFrame:
        return self.table(schemas.DISPATCHES)

    @property
    def schedules(self) -> DataFrame:
        renames = {"id": "schedule_id", "rider_id": "user_id", "bunny_color": "type"}
        return self.table(schemas.SCHEDULES).withColumnsRenamed(renames)

    @property
    def accounts(self) -> DataFrame:
        return self.table(schemas.ACCOUNTS).withColumnRenamed("id", "user_id")

    @property
    def profiles(self) -> DataFrame:
        return self.table(schemas.PROFILES)


Source = str | Sources


def open_sources(spark: SparkSession, source: Source) -> Sources:
    """Open a directory of ``<table>.parquet`` with the declared schemas; return ``Sources`` as is."""
    if isinstance(source, Sources):
        return source

    def read_table(name: str) -> DataFrame:
        return spark.read.schema(schemas.get_schema_ddl(name)).parquet(
            f"{source}/{name}.parquet"
        )

    return Sources(spark, read_table)


def _find_schema_mismatches(
    spark: SparkSession, source: Source, table: str
) -> list[str]:
    try:
        if isinstance(source, Sources):
            actual_types = dict(source.table(table).dtypes)
        else:
            actual_types = dict(spark.read.parquet(f"{source}/{table}.parquet").dtypes)
    except AnalysisException:
        return [f"table {table} is missing"]
    except SourceError as error:
        return [str(error)]
    return [
        f"column {table}.{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
        for column, dtype in schemas.get_column_types(table).items()
        if actual_types.get(column) != dtype
    ]


def open_validated_sources(
    spark: SparkSession,
    source: Source,
    required: Collection[str] = tuple(schemas.COLUMNS),
    optional: Collection[str] = (),
) -> Sources:
    """Validate the stored schemas against the declared ones, then call ``open_sources``.

    Without validation, a missing column would be read as nulls and planning would run on no data.

    Args:
        optional: Tables that are read as empty, with a warning, if they fail validation.

    Raises:
        SourceError: Lists every missing table, missing column and type mismatch in ``required``.
    """
    tables = [*required, *optional]
    mismatches = map_concurrently(
        spark, lambda table: _find_schema_mismatches(spark, source, table), tables
    )
    errors = {
        table: "; ".join(messages)
        for table, messages in zip(tables, mismatches)
        if messages
    }
    if fatal_errors := [
        message for table, message in errors.items() if table not in optional
    ]:
        raise SourceError("; ".join(fatal_errors))
    for table, message in errors.items():
        log.warning("Reading %s as empty: %s", table, message)
    empty_tables = {
        table: create_summary_df(spark, [], schemas.get_schema_ddl(table))
        for table in errors
    }
    return open_sources(spark, source).replacing(empty_tables)
