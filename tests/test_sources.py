"""Tests for schema validation, snapshots and the JDBC reader."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelpace.errors import SourceError
from parcelpace.sources import schemas
from parcelpace.sources.tables import open_validated_sources
from tests.compare import select


def test_schema_validation_reports_all_errors(spark, depot):
    del depot.rows[schemas.SHOPS]
    folder = depot.write()
    pq.write_table(
        pa.table({"id": ["1"], "code": ["A1"]}), f"{folder}/{schemas.SECTORS}.parquet"
    )
    with pytest.raises(SourceError) as exc_info:
        open_validated_sources(spark, folder)
    assert str(exc_info.value).split("; ") == [
        "column location_sector.id is string, expected bigint",
        "column location_sector.allowed is missing, expected int",
        "table shop_shop is missing",
    ]


@pytest.fixture(scope="module")
def database_url(spark, tmp_path_factory) -> str:
    """Create two tables in embedded Derby (bundled with Spark) and return the JDBC URL."""
    java = spark._jvm.java
    url = "jdbc:derby:memory:depot"
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    ts_ddl = ", ".join(
        f"{name} TIMESTAMP" for name in list(schemas.COLUMNS[schemas.TIMETABLE])[1:]
    )
    keys = [*range(1, 41), 7, 7, "NULL", -5, 9_000_000_000]
    scans = ", ".join(f"({key}, '2024-06-01 02:30:00.000001')" for key in keys)
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in (
        f"CREATE TABLE {schemas.PARCELS} (id INT)",
        f"INSERT INTO {schemas.PARCELS} VALUES {', '.join(map(str, range(1, 41)))}",
        f"CREATE TABLE {schemas.TIMETABLE} (shipping_item_id DECIMAL(20), {ts_ddl}, other INT)",
        f"INSERT INTO {schemas.TIMETABLE} (shipping_item_id, timestamp_created) VALUES {scans}",
    ):
        connection.createStatement().execute(statement)
    connection.close()
    return url
