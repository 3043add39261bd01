"""Date and timestamp helpers. Timestamps are UTC `timestamp_ntz` in any session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date; null if a part is null, the date is invalid or the year is outside 1-9999."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(year.between(1, 9999), midnight.cast("date"))


def month_index(day: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Return the exact seconds between two timestamps, with microsecond precision."""
    return (later - earlier).cast("decimal(18, 6)")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the timestamp's bucket index, for buckets `seconds` wide starting at the epoch."""
    return F.floor(
        seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp) / seconds
    )


def timestamp_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal in UTC. Naive datetimes are treated as UTC."""
    return F.lit(_as_utc(value).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def epoch_seconds(value: date | datetime) -> int:
    """Convert a datetime, or a date at midnight UTC, to whole seconds since the Unix epoch."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return int(_as_utc(value).timestamp())


def _as_utc(value: datetime) -> datetime:
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
