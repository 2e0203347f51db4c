"""Timestamp parsing and formatting, UTC bucketing and arrival hours, all independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_SECONDS = 60
HOUR_SECONDS = 3600
DAY_SECONDS = 86400

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def utc_datetime(year: int, month: int, day: int, hour: int = 0) -> datetime:
    """Return a UTC datetime at the start of the given hour."""
    return datetime(year, month, day, hour, tzinfo=UTC)


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 string, returning null if it is malformed or not a valid timestamp.

    A plain Spark cast would also accept dates, padding and zone names, and would interpret strings
    without an offset in the session time zone instead of UTC.
    """
    text = F.col(text) if isinstance(text, str) else text
    return (
        F.when(text.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), text)
        .when(text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
        .try_cast("timestamp")
    )


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of `period_seconds` between the epoch and `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def hours_since_epoch(timestamp: Column | str) -> Column:
    """Return whole hours since the epoch, for ordering and subtracting hourly buckets."""
    return periods_since_epoch(timestamp, HOUR_SECONDS)


def truncate_to_minute(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the minute."""
    return F.timestamp_seconds(
        periods_since_epoch(timestamp, MINUTE_SECONDS) * MINUTE_SECONDS
    )


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the UTC hour."""
    return F.timestamp_seconds(hours_since_epoch(timestamp) * HOUR_SECONDS)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, DAY_SECONDS).cast("int")
    )


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on `day`."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def hours(count: int) -> Column:
    """Return an interval of `count` hours for timestamp arithmetic. 24 hours is not always a calendar day."""
    return F.make_interval(hours=F.lit(count))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def arrival_hour(struct_col: str | None = None) -> Column:
    """Build a UTC timestamp from `year`, `month`, `day` and `hour`, or return null if they are invalid.

    Reads the fields of `struct_col` if given, otherwise top-level columns.
    """
    prefix = f"{struct_col}." if struct_col else ""
    year, month, day, hour = (
        F.col(prefix + name) for name in ("year", "month", "day", "hour")
    )
    timestamp = F.try_make_timestamp(
        year, month, day, hour, F.lit(0), F.lit(0), F.lit("UTC")
    )
    return F.when(year.between(1, 9999), timestamp)


def arrival_partition_columns(timestamp: Column | str) -> dict[str, Column]:
    """Derive the Bronze partition columns from an arrival timestamp."""
    date = to_utc_date(timestamp)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": F.pmod(hours_since_epoch(timestamp), F.lit(24)).cast("int"),
    }


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` as the clients do: ISO-8601 in UTC, with six fractional digits unless all are zero."""
    micros = F.unix_micros(timestamp)
    timestamp_ntz = F.timestamp_add(
        "MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    datetime_str = F.replace(
        F.substring(timestamp_ntz.cast("string"), 1, 19), F.lit(" "), F.lit("T")
    )
    fraction = F.pmod(micros, F.lit(1_000_000))
    fraction_str = F.when(fraction != 0, F.lpad(fraction.cast("string"), 6, "0"))
    return F.when(
        micros.isNotNull(),
        F.concat(F.concat_ws(".", datetime_str, fraction_str), F.lit("Z")),
    )
