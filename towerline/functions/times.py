"""Helpers for wall-clock times (``timestamp_ntz``), independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from towerline.functions.columns import ColumnOrName, as_column

NETWORK_ZONE = "America/Santiago"

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"
COMPACT_SECOND_FORMAT = "yyyyMMddHHmmss"
COMPACT_MINUTE_FORMAT = "yyyyMMddHHmm"
COMPACT_HOUR_FORMAT = "yyyyMMddHH"
COMPACT_DAY_FORMAT = "yyyyMMdd"

# Maps each format field to the separator that precedes it in an ISO string.
_ISO_FIELD_SEPARATORS = {
    "yyyy": "",
    "MM": "-",
    "dd": "-",
    "HH": " ",
    "mm": ":",
    "ss": ":",
}


def timestamp_ntz_literal(time: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{time.replace(tzinfo=None).isoformat(sep=' ')}'")


def _epoch() -> Column:
    return timestamp_ntz_literal(datetime(1970, 1, 1))


def minutes(count: int | Column) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.expr("INTERVAL 1 MINUTE") * count


def hours(count: int | Column) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def parse_timestamp(text: ColumnOrName, fmt: str, strict: bool = False) -> Column:
    """Parse a string that matches ``fmt`` exactly and is a valid calendar time.

    Invalid input returns null, or fails the job if ``strict`` is set.
    """
    text = as_column(text)
    pattern = "".join(r"\d" if char.isalpha() else char for char in fmt)
    iso = text if SECOND_FORMAT.startswith(fmt) else _to_iso_string(text, fmt)
    parsed = F.when(text.rlike(rf"^(?!0000){pattern}\z"), iso.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = F.raise_error(
        F.concat(F.lit(f"not a time of the form {fmt}: "), text)
    )
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def _to_iso_string(text: Column, fmt: str) -> Column:
    parts = []
    for field, separator in _ISO_FIELD_SEPARATORS.items():
        if field in fmt:
            parts += [
                F.lit(separator),
                F.substring(text, fmt.index(field) + 1, len(field)),
            ]
    return F.concat(*parts)


def format_timestamp(time: ColumnOrName, fmt: str) -> Column:
    """Format a timestamp as a string. ``fmt`` must be one of this module's formats."""
    text = as_column(time).cast("string")
    if not SECOND_FORMAT.startswith(fmt):
        for separator in "- :":
            text = F.replace(text, F.lit(separator))
    return F.substring(text, 1, len(fmt))


def as_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def start_of_day(time: ColumnOrName) -> Column:
    return as_date(time).cast("timestamp_ntz")


def minute_of_day(time: ColumnOrName) -> Column:
    return F.hour(time) * 60 + F.minute(time)


def floor_time(time: ColumnOrName, step_minutes: int) -> Column:
    """Round ``time`` down to the start of its bucket. Buckets are aligned to midnight."""
    minute = minute_of_day(time)
    return start_of_day(time) + minutes(minute - minute % step_minutes)


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = as_date(time)
    return F.date_sub(day, F.weekday(day))


def is_weekend(time: ColumnOrName) -> Column:
    return F.weekday(as_date(time)) >= 5


def period_keys(time: ColumnOrName, lag_hours: int = 0) -> Column:
    """Return a ``day_key``, ``hour_key``, ``week_start`` struct for ``time`` minus the lag."""
    lagged = as_column(time) - hours(lag_hours)
    return F.struct(
        format_timestamp(lagged, COMPACT_DAY_FORMAT).alias("day_key"),
        format_timestamp(lagged, COMPACT_HOUR_FORMAT).alias("hour_key"),
        week_start(lagged).alias("week_start"),
    )


def combine_date_time(date_text: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Combine ``yyyy-MM-dd`` and ``HH:mm`` strings into a timestamp, ignoring `` DST`` markers."""
    date_part, time_part = (
        F.replace(text, F.lit(" DST")) for text in (date_text, time_text)
    )
    return parse_timestamp(F.concat(date_part, F.lit(" "), time_part), MINUTE_FORMAT)


def local_epoch_seconds(time: ColumnOrName) -> Column:
    """Return whole wall-clock seconds since 1970-01-01, for cheap arithmetic."""
    return (as_column(time) - _epoch()).cast("long")


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in UTC."""
    return _epoch() + F.expr("INTERVAL '0.001' SECOND") * as_column(millis)


def format_epoch_millis(millis: ColumnOrName) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss+0000``."""
    return F.concat(
        format_timestamp(from_epoch_millis(millis), SECOND_FORMAT), F.lit("+0000")
    )


def localize(time: ColumnOrName, zone: str = NETWORK_ZONE) -> Column:
    """Convert a local time in ``zone`` to an instant, with second precision.

    Ambiguous times resolve to daylight saving time; nonexistent times shift forward by the DST gap.
    """
    return F.to_utc_timestamp(F.timestamp_seconds(local_epoch_seconds(time)), zone)


def to_local_time(instant: ColumnOrName, zone: str = NETWORK_ZONE) -> Column:
    """Convert an instant to local time in ``zone``, with millisecond precision."""
    return from_epoch_millis(F.unix_millis(F.from_utc_timestamp(instant, zone)))
