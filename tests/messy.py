"""Generate seeded random source tables with frequent data quality issues and boundary values."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from parcelpace.sources import schemas
from tests.depot import RUN_DATE, RUN_TIME, TICK, SourceDataBuilder

UNKNOWN_ID = 9_000_000_000
CODES = [
    "A1",
    "A2",
    "A3",
    "a1",
    "A 1",
    "B_1",
    "B1",
    "C1D2",
    "서울3",
    "7",
    'Q"x,１1',
    "😀1",
]
DRIVERS = [*range(1, 25), 464]
DEPARTURES = ["17:00", "17:30", "18:15", "19:00", "20:00", "21:00"]
COMPLETIONS = ["17:00", "21:30", "22:00", "23:59:59", "00:00", "03:00", "12:10"]
# Synthetic values, many of them intentionally malformed.
METADATA = [
    *['{"delivery_date": "DAY", "channel": "app"}'] * 8,
    '{"delivery_date": DAY}',
    '{"delivery_date": DAY.0}',
    '{"delivery_date": " DAY"}',
    '{"delivery_date": ["DAY"]}',
    '{"Delivery_date": "DAY"}',
    '{"gift": {"delivery_date": "DAY"}}',
    '{"note": "\\"delivery_date\\": \\"DAY\\" 문앞"}',
    '{"delivery_date": "DAY", "chan',
    '[{"delivery_date": "DAY"}]',
    '{"delivery_date": "20240231"}',
    '{"delivery_date": null}',
    "[]",
    "",
    None,
]
SECTOR_LISTS = [
    *["[X, Y]"] * 6,
    '["X", Y, Y]',
    "[null, X]",
    "[X.5, Y]",
    '[" X"]',
    "[[X], Y]",
    f"[{UNKNOWN_ID}, X]",
    "X; Y]",
    "[X, Y",
    "X",
    "[]",
    None,
]
STATUSES = ["CONFIRMED"] * 4 + [
    "SUBMITTED",
    "REFUSED",
    "PENDING",
    "CANCELLED",
    "confirmed",
    None,
]
SHIFTS = ["WHITE"] * 9 + ["YELLOW"] * 6 + ["BLUE", "blue", "OFFROAD", None]


class _MessyDataGenerator:
    def __init__(self, builder: SourceDataBuilder, seed: int) -> None:
        self.depot = builder
        self.random = random.Random(seed)
        self.addresses = [builder.add(schemas.ADDRESSES) for _ in range(300)]
        self.batches = [builder.add(schemas.PICKUP_BATCHES) for _ in range(10)]

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def key(self, value: int) -> int | None:
        """Return the key, occasionally replacing it with null or a dangling foreign key."""
        return (
            self.random.choice([None, UNKNOWN_ID + value])
            if self.chance(0.03)
            else value
        )

    def near(self, timestamp: datetime) -> datetime:
        return timestamp + self.random.choice([-1, 0, 0, 1]) * TICK

    def on(self, day: date, clock_times: list[str]) -> datetime:
        return self.near(
            datetime.combine(day, time.fromisoformat(self.random.choice(clock_times)))
        )

    def parcel(self, day: date, code: str | None, container: int | None) -> int:
        choice = self.random.choice
        requested_date = day + timedelta(days=choice([-1, 0, 0, 0, 1]))
        metadata = choice(METADATA)
        metadata = metadata and metadata.replace("DAY", f"{requested_date:%Y%m%d}")
        order_id = self.depot.add(
            schemas.ORDERS, self.key(choice([1, 2, 2, 2, 3, 4, 5])), metadata
        )
        columns = {
            "order_id": self.key(order_id),
            "designated_sector_id": self.key(self.depot.sector(code)),
            "address_id": self.key(choice(self.addresses)),
            "pickup_batch_id": self.key(choice(self.batches)),
        }
        if self.chance(0.04):
            columns["tracking_number"] = choice(
                [None, "", " ", "X1", "x1 ", "é2", "É2", "\tX1"]
            )
        if self.chance(0.03):
            columns["uuid"] = None
        return self.depot.parcel(code, container and self.key(container), **columns)

    def scans(self, parcel_id: int, *timestamps: datetime | None) -> None:
        timestamps = [None if self.chance(0.02) else ts for ts in timestamps]
        for _ in range(self.random.choice([1] * 30 + [0, 2, 3])):
            self.depot.scan(self.key(parcel_id), *timestamps)
        if self.chance(0.03):
            self.depot.scan(parcel_id, *timestamps[: self.random.randrange(4)])
        if self.chance(0.02):
            self.depot.scan(
                parcel_id, *(ts and ts + timedelta(hours=1) for ts in timestamps)
            )

    def round(self, day: date) -> None:
        choice = self.random.choice
        container = self.depot.container(
            self.key(choice(DRIVERS)), choice(["WHITE", "GOLD", None])
        )
        code = choice(CODES)
        departed = self.on(day, DEPARTURES)
        pace = choice([120, 300, 300, 450])
        pace = (
            choice([-60, 0, 1800]) if self.chance(0.08) else pace + self.random.random()
        )
        travel_seconds = choice([0, 300, 600, 600, 900, 900, 1800, 7000])
        for stop in range(choice([3, 15, 17, 25, 30, 40, 58, 60, 62, 66, 72, 85])):
            completed = departed + timedelta(
                seconds=travel_seconds + pace * (stop - stop % 2)
            )
            if self.chance(0.01):
                completed = self.on(
                    day + timedelta(days=choice([-1, 0, 0, 1, 8])), COMPLETIONS
                )
            failed = (
                departed + timedelta(hours=choice([1, 50]))
                if self.chance(0.02)
                else None
            )
            created = self.on(
                day - timedelta(days=choice([0, 1, 1, 3, 4])), ["12:10", "09:00"]
            )
            boxed = departed - timedelta(hours=20 if self.chance(0.03) else 1)
            sector_code = (
                choice([*CODES, "취소", "SHUT1", None]) if self.chance(0.003) else code
            )
            parcel_id = self.parcel(day, sector_code, container)
            self.scans(parcel_id, created, boxed, departed, completed, failed)

    def open_parcel(self) -> None:
        created = self.near(
            RUN_TIME - timedelta(hours=self.random.choice([-2, 0, 5, 24, 72, 99]))
        )
        code = self.random.choice([*CODES, "NEW1", "취소", "SHUT1", None])
        self.scans(self.parcel(RUN_DATE, code, None), created)

    def dispatch(self, day: date | None) -> None:
        choice = self.random.choice
        schedule_id = self.depot.add(
            schemas.SCHEDULES, self.key(choice(DRIVERS)), choice(SHIFTS)
        )
        sectors_json = choice(SECTOR_LISTS)
        for placeholder in "XY":
            sectors_json = sectors_json and sectors_json.replace(
                placeholder, str(self.depot.sector(choice([*CODES, None])))
            )
        row = (self.key(schedule_id), day, choice(STATUSES), sectors_json)
        self.depot.rows[schemas.DISPATCHES] += [row] * choice([1, 1, 1, 2])


def generate_messy_sources(output_dir: Path, seed: int = 11) -> SourceDataBuilder:
    builder = SourceDataBuilder(output_dir)
    generator = _MessyDataGenerator(builder, seed)
    builder.sector("SHUT1", allowed=0)
    builder.rows[schemas.SHOPS] = [(shop,) for shop in range(1, 6)]
    builder.rows[schemas.ACCOUNTS] = [(driver, None) for driver in DRIVERS[1:]]
    names = ["김 하나", 'Ann "A", Jr.', "", None]
    builder.rows[schemas.PROFILES] = [
        (d, names[d % 4]) for d in [*DRIVERS[:-3], 5, 6, 999]
    ]
    for days_back in [*range(18), *range(18, 88, 5), 89, 90, 91, 96, 97, 98]:
        day = RUN_DATE - timedelta(days=days_back)
        for _ in range(9):
            generator.round(day)
            generator.dispatch(day)
    for day in [RUN_DATE] * 50 + [RUN_DATE + timedelta(days=1), None]:
        generator.dispatch(day)
    for _ in range(1500):
        generator.open_parcel()
    builder.dispatch(100, "B_1", "BLUE")
    return builder
