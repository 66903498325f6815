"""Referential integrity and duplicate tracking number checks for the source tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions.json_fields import parse_main_sector_id
from parcelpace.functions.text import ascii_upper
from parcelpace.operators.frames import union_all
from parcelpace.sources import schemas
from parcelpace.sources.tables import Source, Sources, open_sources
from parcelpace.storage.scratch import materialize


def _join_key(column: str) -> Column:
    return (
        parse_main_sector_id(F.col(column))
        if column == "sector_list"
        else F.col(column)
    )


def _audit_foreign_keys_to(sources: Sources, target_table: str) -> DataFrame:
    """Return one audit row per foreign key column that references ``target_table``."""
    foreign_keys = [
        (table, column)
        for table, columns in schemas.FOREIGN_KEYS.items()
        for column, referenced_table in columns.items()
        if referenced_table == target_table
    ]
    # Union in the target's primary key at index 0, so one aggregation replaces a join per foreign key.
    indexed_keys = list(enumerate([(target_table, "id"), *foreign_keys]))
    key_values = union_all(
        sources.table(table).select(
            _join_key(column).alias("id"), F.lit(index).alias("mention")
        )
        for index, (table, column) in indexed_keys
    )
    count_exprs = [
        F.expr(f"count_if(mention = {index}) AS uses_{index}")
        for index, _ in indexed_keys
    ]

    def build_audit_row(index: int, table: str, column: str) -> Column:
        count_column = f"uses_{index}"
        is_dangling = f"id IS NOT NULL AND uses_0 = 0 AND uses_{index} > 0"
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.expr(f"sum({count_column}) AS row_count"),
            F.expr(f"sum({count_column}) FILTER (WHERE id IS NULL) AS null_rows"),
            F.expr(
                f"sum({count_column}) FILTER (WHERE {is_dangling}) AS dangling_rows"
            ),
            F.expr(f"count_if({is_dangling}) AS dangling_ids"),
        )

    audit_rows = F.array(
        *(
            build_audit_row(index, *foreign_key)
            for index, foreign_key in indexed_keys[1:]
        )
    )
    return (
        key_values.groupBy("id")
        .agg(*count_exprs)
        .agg(audit_rows.alias("lines"))
        .select(F.inline("lines"))
    )


def source_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and dangling foreign keys per column; the extracts' joins silently drop these rows."""
    sources = open_sources(spark, source)
    target_tables = sorted(
        {
            table
            for columns in schemas.FOREIGN_KEYS.values()
            for table in columns.values()
        }
    )
    return union_all(
        _audit_foreign_keys_to(sources, table) for table in target_tables
    ).fillna(0)


def reused_tracking_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Find tracking numbers shared by multiple parcels, ignoring ASCII case and surrounding spaces.

    The few duplicate numbers are found first, so distinct counts only run on their parcels.
    """
    parcels = open_sources(spark, source).parcels.select(
        "parcel_id",
        "order_id",
        F.col("tracking_number").alias("spelling"),
        ascii_upper(F.trim("tracking_number")).alias("tracking_number"),
    )
    duplicate_numbers = (
        parcels.groupBy("tracking_number").count().filter("count > 1").drop("count")
    )
    return (
        parcels.join(
            materialize(duplicate_numbers).filter("tracking_number != ''"),
            "tracking_number",
        )
        .groupBy("tracking_number")
        .agg(
            F.count("*").alias("parcels"),
            F.count_distinct("spelling").alias("spellings"),
            F.count_distinct("order_id").alias("orders"),
            F.min("parcel_id").alias("first_parcel_id"),
            F.max("parcel_id").alias("last_parcel_id"),
        )
    )
