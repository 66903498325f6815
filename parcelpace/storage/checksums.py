"""Checksum-based detection of the source dates that changed since a table's last load.

Source rows have no ingestion timestamp and can arrive arbitrarily late, so a table stores the row
count and checksum it last processed for each date. Comparing them requires one scan.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.operators.frames import create_summary_df
from parcelpace.storage.table import VersionedTable

_SCHEMA = "date date, row_count bigint, checksum decimal(38, 0)"


@contextmanager
def changed_dates(
    table: VersionedTable, rows: DataFrame, day: Column
) -> Iterator[set[date | None]]:
    """Yield the dates where ``rows`` differ from the stored checksums; update these on success."""
    spark = rows.sparkSession
    checksum_table = VersionedTable(spark, f"{table.path}/_checksums", schema=_SCHEMA)
    # xxhash64 skips nulls, so add null flags to distinguish the same values in different columns.
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(28, 0)"
    )
    current_checksums = rows.groupBy(day).agg(F.count("*"), F.sum(row_hash)).collect()
    changed = {
        row[0] for row in set(current_checksums) ^ set(checksum_table.read().collect())
    }
    yield changed
    if changed:
        checksum_table.replace(
            create_summary_df(spark, current_checksums, _SCHEMA).coalesce(1)
        )
