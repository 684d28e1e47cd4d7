"""Date and timestamp helpers. All values are in UTC."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_format, explode, sequence, when

# A full ISO-8601 timestamp. A plain cast would also accept "2026" or a timestamp without a time zone.
ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, returning null if the format or value is invalid."""
    return when(text.rlike(ISO_TIME), text.try_cast("timestamp"))


def year_month(date_col: Column | str) -> Column:
    """Format a date or timestamp as year and month, e.g. ``2026-03``."""
    return date_format(date_col, "yyyy-MM")


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date in the inclusive range, or no rows if it is reversed or either bound is null."""
    return explode(when(start <= end, sequence(start, end)))


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime. Collecting a timestamp would give local time."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)
