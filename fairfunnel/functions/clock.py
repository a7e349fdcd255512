"""UTC calendar arithmetic that does not depend on the session's time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

from fairfunnel.functions import ColumnOrName

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit((to_utc(moment) - _EPOCH) // timedelta(microseconds=1)))


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def is_on_utc_days(timestamp: ColumnOrName, days: Iterable[date]) -> Column:
    """Check whether a timestamp falls on any of the given UTC dates."""
    return period_number(timestamp, SECONDS_PER_DAY).isin(
        sorted((day - _EPOCH.date()).days for day in days)
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def quarter_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC calendar quarter."""
    return trunc(utc_day(timestamp), "quarter")


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, ignoring daylight saving in the session's time zone."""
    return timestamp_micros(
        unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
