"""Arithmetic on timezone-naive UTC timestamps (`timestamp_ntz`).

`date_trunc`, `date_format` and `timestamp_diff` convert these values through the session time zone, which shifts any
that fall in a daylight-saving gap. The functions in this module are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

DATE_TIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC, the representation used in the tables."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return naive_utc(datetime.now(UTC))


def time_literal(dt: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit` would interpret the datetime in the system time zone."""
    return F.lit(dt and naive_utc(dt).isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.call_function(
        "div", as_column(end) - as_column(start), interval(MICROSECOND)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / 1e6


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return micros_between(time_literal(EPOCH), timestamp)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return F.timestamp_add("MICROSECOND", micros, time_literal(EPOCH))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return epoch_micros(timestamp) / 1e6


def floor_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of `step`."""
    return F.timestamp_add(
        "MICROSECOND",
        -F.pmod(epoch_micros(timestamp), F.lit(step // MICROSECOND)),
        timestamp,
    )


def ceil_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp up to a multiple of `step`."""
    return F.timestamp_add(
        "MICROSECOND",
        F.pmod(-epoch_micros(timestamp), F.lit(step // MICROSECOND)),
        timestamp,
    )


def evaluation_times(
    timestamp: ColumnOrName, window: timedelta, step: timedelta
) -> Column:
    """Return each multiple `t` of `step` whose trailing window `(t - window, t]` contains the timestamp."""
    if window % step:
        raise ValueError(f"a window of {window} is no multiple of the step {step}")
    first_window_end = ceil_time(timestamp, step)
    return F.array(
        *[first_window_end + interval(step * i) for i in range(window // step)]
    )


def try_parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp string whose format is already validated. Return null for an invalid date or time."""
    return F.when(
        ~as_column(text).startswith("0000"), as_column(text).try_cast("timestamp_ntz")
    )


def strict_time(text: ColumnOrName) -> Column:
    """Parse exactly 'YYYY-MM-DD HH:MM:SS'. Return null for zero dates, invalid dates and any other format."""
    return F.when(
        as_column(text).rlike(rf"^{DATE_TIME_PATTERN}\z"), try_parse_timestamp(text)
    )


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as 'YYYY-MM-DD HH:MM:SS', appending six fractional digits only if the microseconds are nonzero."""
    text = as_column(timestamp).cast("string")
    return F.when(
        text.contains("."), F.rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    ).otherwise(text)
