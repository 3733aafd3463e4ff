"""UTC time arithmetic, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A timestamp is a 64-bit number of microseconds, which spans 292,000 years on each side of 1970.
_MAX_TIMESTAMP_MS = 2**63 // 1000


def utc(year: int, month: int, day: int, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=UTC)


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    dt = datetime.fromisoformat(text)
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_ms(dt: datetime) -> int:
    return (dt - utc(1970, 1, 1)) // MILLISECOND


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks and time windows."""
    return f"{duration // MILLISECOND} milliseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def millis_to_timestamp(milliseconds: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null if the value is out of range."""
    value = F.col(milliseconds) if isinstance(milliseconds, str) else milliseconds
    return F.timestamp_millis(
        F.when(value.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), value)
    )


def period_number(ts: Column | str, period: timedelta) -> Column:
    """Return the number of periods from the epoch to ``ts``, rounded down."""
    return floor_div(F.unix_micros(ts), to_micros(period))


def period_start(period_index: Column, period: timedelta) -> Column:
    return F.timestamp_micros(period_index * to_micros(period))


def utc_hour(ts: Column | str) -> Column:
    return period_start(period_number(ts, HOUR), HOUR)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def elapsed(
    start: Column | str, end: Column | str, unit: timedelta = MILLISECOND
) -> Column:
    """Return ``end - start`` in whole units, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), to_micros(unit))
