"""Local time arithmetic.

Scan times are stored as ``timestamp_ntz`` in UTC, and the carrier operates at a fixed UTC+9.
Nothing here converts to a zoned timestamp, so results don't depend on the session time zone.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET = timedelta(hours=9)
DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)
EPOCH = date(1970, 1, 1)
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_ntz_lit(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would shift a datetime by the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval(duration: timedelta) -> Column:
    """Build a day-time interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def local_to_utc(day: date, time_of_day: timedelta = timedelta()) -> datetime:
    """Convert a local date and time of day to a naive UTC datetime.

    Comparing a stored column with this value allows predicate pushdown, whereas comparing its
    local date with ``day`` would require a full scan.
    """
    return datetime.combine(day, time.min) + time_of_day - LOCAL_OFFSET


def to_local(utc: Column | str) -> Column:
    """Convert a UTC timestamp to local wall-clock time."""
    return _to_column(utc) + interval(LOCAL_OFFSET)


def local_date(utc: Column | str) -> Column:
    """Return the local date of a UTC timestamp."""
    return to_local(utc).cast("date")


def on_local_dates(utc: Column | str, first: date, last: date) -> Column:
    """Check whether a UTC timestamp is in an inclusive local date range; allows file pruning."""
    utc = _to_column(utc)
    return (utc >= timestamp_ntz_lit(local_to_utc(first))) & (
        utc < timestamp_ntz_lit(local_to_utc(last + DAY))
    )


def steps_between(start: Column | str, end: Column | str, step: timedelta) -> Column:
    """Return ``end`` minus ``start`` in whole steps, truncated toward zero."""
    return F.call_function("div", _to_column(end) - _to_column(start), interval(step))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, truncated toward zero."""
    return steps_between(start, end, SECOND)


def micros_since(utc: Column | str, time_of_day: timedelta = timedelta()) -> Column:
    """Return the microseconds since the most recent local ``time_of_day``, midnight by default."""
    elapsed = steps_between(timestamp_ntz_lit(local_to_utc(EPOCH)), utc, MICROSECOND)
    return F.pmod(elapsed - time_of_day // MICROSECOND, DAY // MICROSECOND)


def in_local_hours(utc: Column | str, start: timedelta, end: timedelta) -> Column:
    """Check whether the local time of day is in an inclusive range, at microsecond precision."""
    return micros_since(utc, start) <= (end - start) // MICROSECOND


def time_slot_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the tumbling window of length ``duration`` that contains a timestamp."""
    return steps_between(timestamp_ntz_lit(datetime.min), timestamp, duration)


def ceil_tick_index(
    timestamp: Column | str, origin: Column | str, step: timedelta
) -> Column:
    """Return the smallest ``n`` such that ``origin + n * step >= timestamp``."""
    return F.ceil(
        steps_between(origin, timestamp, MICROSECOND) / (step // MICROSECOND)
    ).cast("int")


def weekday_name(day: Column | str) -> Column:
    """Return the lowercase English weekday name of a date."""
    return F.get(F.expr(f"array{WEEKDAYS}"), F.weekday(day))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def date_range(first: date, last: date) -> list[date]:
    """Return every date from ``first`` to ``last``, inclusive."""
    return [first + offset * DAY for offset in range((last - first).days + 1)]
