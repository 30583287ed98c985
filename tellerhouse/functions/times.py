"""Date and timestamp parsing, time zone conversion and time bucketing.

Results are independent of the session time zone and ANSI mode. Malformed input returns null instead of raising.
"""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerhouse.functions.columns import ColumnOrName, as_column

# Time zone that defines day boundaries in reports. The load assigns posting dates in UTC.
REPORTING_ZONE = "Asia/Kolkata"

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d"
_FRACTION_AND_OFFSET_PATTERN = r"(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?"
# Matches the date partition in a delivered file's path. Year 0000 is invalid, so it is not captured.
_DELIVERY_DATE_PATTERN = rf"dt=(?:({_DATE_PATTERN})|0000-\d\d-\d\d)"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime as a timestamp, assuming UTC unless it has an offset."""
    text = as_column(text)
    # Fast path: nearly all values have no fractional seconds or offset and need no time zone lookup.
    fast_path_ts = F.timestamp_seconds(
        F.to_unix_timestamp(text.try_cast("timestamp_ntz"))
    )
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"), fast_path_ts
    ).otherwise(_parse_any_iso_format(F.trim(text)))


def _parse_any_iso_format(text: Column) -> Column:
    is_iso_format = text.rlike(
        rf"^{_DATE_PATTERN}(?:{_TIME_PATTERN}{_FRACTION_AND_OFFSET_PATTERN})?\z"
    )
    has_offset = text.endswith("Z") | F.substring(text, -len("+HH:MM"), 1).isin(
        "+", "-"
    )
    suffix = (
        F.when(F.length(text) == len("YYYY-MM-DD"), "T00:00:00Z")
        .when(has_offset, "")
        .otherwise("Z")
    )
    return F.when(is_iso_format, F.concat(text, suffix).try_cast("timestamp_ltz"))


def delivery_date(path: ColumnOrName) -> Column:
    """Extract the date from the first ``dt=YYYY-MM-DD`` in a file path; null if missing or invalid."""
    return F.regexp_extract(path, _DELIVERY_DATE_PATTERN, 1).try_cast("date")


def time_bucket(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of width ``interval`` that contains the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    interval_micros = F.lit(to_micros(interval))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, interval_micros), interval_micros
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def local_date(timestamp: ColumnOrName, zone: str = REPORTING_ZONE) -> Column:
    """Return the timestamp's calendar date in ``zone``."""
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def local_hour(timestamp: ColumnOrName, zone: str = REPORTING_ZONE) -> Column:
    """Return the timestamp's hour of day (0-23) in ``zone``."""
    return F.pmod(
        time_bucket(F.from_utc_timestamp(timestamp, zone), timedelta(hours=1)),
        F.lit(24),
    ).cast("int")


def start_of_day(day: date, zone: str = REPORTING_ZONE) -> Column:
    """Return the start of ``day`` in ``zone`` as a timestamp literal, which allows predicate pushdown."""
    return F.lit(datetime.combine(day, time.min, ZoneInfo(zone)))
