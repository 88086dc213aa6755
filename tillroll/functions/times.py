"""Event time parsing and UTC time bucketing, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numbers import trunc_div, floor_div

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO 8601 without an offset. Spark's cast alone would accept many other formats.
ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def duration_to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def event_time() -> Column:
    return parse_iso_timestamp(F.col("event_timestamp"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string without an offset as a UTC timestamp, or return null if invalid."""
    since_epoch = text.try_cast("timestamp_ntz") - F.lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        F.timestamp_micros(trunc_div(since_epoch, F.expr("INTERVAL 1 MICROSECOND"))),
    )


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of complete periods from the Unix epoch to the timestamp."""
    return floor_div(F.unix_micros(timestamp), duration_to_micros(duration))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its period, such as the UTC hour."""
    return F.timestamp_micros(
        period_number(timestamp, duration) * duration_to_micros(duration)
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    return F.trunc(utc_date(timestamp), "month")


def utc_hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(period_number(timestamp, HOUR), F.lit(24))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + duration_to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def run_timestamp(now: datetime | None = None) -> Column:
    """Return the run timestamp as an ISO 8601 string literal in UTC, without an offset.

    A naive ``now`` is treated as UTC. The clock is read once, so every row, action and retried
    task sees the same value.
    """
    timestamp = now or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(timespec="microseconds"))
