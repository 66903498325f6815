"""Build small source tables for tests. Timestamps are given in local time and stored as UTC."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from parcelpace.sources import schemas

RUN_DATE = date(2024, 6, 14)
RUN_TIME = datetime(2024, 6, 14, 12, 10)
TICK = timedelta(microseconds=1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

TimeLike = datetime | str | None


def parse_time(time: TimeLike) -> datetime | None:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def write_rows(table: str, rows: list[tuple], path: Path) -> None:
    """Write rows to a single Parquet file. Values must be in schema column order."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[dtype]
            for name, dtype in schemas.get_column_types(table).items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


class SourceDataBuilder:
    """Accumulate rows for the twelve source tables, creating referenced rows as needed."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.rows = {table: [] for table in schemas.COLUMNS}
        self._ids = count(1000)
        self._sectors = {}

    def add(self, table: str, *values: object) -> int:
        """Add a row with a generated ID and return that ID."""
        new_id = next(self._ids)
        self.rows[table].append((new_id, *values))
        return new_id

    def ensure(self, table: str, *values: object) -> None:
        if values not in self.rows[table]:
            self.rows[table].append(values)

    def sector(self, code: str | None, allowed: int | None = 1) -> int:
        if code not in self._sectors:
            self._sectors[code] = self.add(schemas.SECTORS, code, allowed)
        return self._sectors[code]

    def container(self, driver: int | None = 7, color: str | None = "WHITE") -> int:
        return self.add(schemas.CONTAINERS, driver, color)

    def order(self, shop: int = 2, metadata: str | None = "{}") -> int:
        self.ensure(schemas.SHOPS, shop)
        return self.add(schemas.ORDERS, shop, metadata)

    def parcel(
        self, code: str | None = "A1", container: int | None = None, **columns
    ) -> int:
        serial = next(self._ids)
        defaults = {
            "uuid": f"u{serial}",
            "tracking_number": f"T{serial}",
            "order_id": None,
            "shipping_container_id": container,
            "designated_sector_id": self.sector(code),
            "address_id": None,
            "pickup_batch_id": None,
        }
        return self.add(schemas.PARCELS, *(defaults | columns).values())

    def scan(
        self,
        parcel_id: int | None,
        created: TimeLike = None,
        boxed: TimeLike = None,
        departed: TimeLike = None,
        completed: TimeLike = None,
        failed: TimeLike = None,
    ) -> None:
        local_times = (created, boxed, departed, completed, failed)
        utc_times = [
            time and parse_time(time) - timedelta(hours=9) for time in local_times
        ]
        self.rows[schemas.TIMETABLE].append((parcel_id, *utc_times))

    def round(
        self,
        departed: TimeLike = "2024-06-07 18:00",
        code: str = "A1",
        driver: int | None = 7,
        parcels: int = 20,
        seconds: float = 6000,
        color: str | None = "WHITE",
        boxed: TimeLike = None,
    ) -> None:
        """Add a container whose parcels are delivered at equal intervals over ``seconds``."""
        departed = parse_time(departed)
        container = self.container(driver, color)
        created = departed - timedelta(days=2)
        boxed = boxed or departed
        for stop in range(1, parcels + 1):
            completed = departed + timedelta(seconds=seconds * stop / parcels)
            self.scan(self.parcel(code, container), created, boxed, departed, completed)

    def open_parcels(self, code: str | None, parcels: int) -> None:
        for _ in range(parcels):
            self.scan(
                self.parcel(code, order_id=self.order()), created="2024-06-14 09:00"
            )

    def dispatch(
        self, rider_id: int, code: str, shift: str = "WHITE", status: str = "CONFIRMED"
    ) -> None:
        self.ensure(schemas.ACCOUNTS, rider_id, f"account{rider_id}")
        self.ensure(schemas.PROFILES, rider_id, f"Rider {rider_id}")
        schedule_id = self.add(schemas.SCHEDULES, rider_id, shift)
        self.rows[schemas.DISPATCHES].append(
            (schedule_id, RUN_DATE, status, f"[{self.sector(code)}]")
        )

    def write(self) -> str:
        """Write all tables as Parquet and return the output directory."""
        for table, rows in self.rows.items():
            write_rows(table, rows, self.folder / f"{table}.parquet")
        return str(self.folder)
