"""Date and time expressions that use explicit time zones and ignore the session time zone."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_FRACTION_PATTERN = r"(?:\.\d{1,9})?"
_ISO_INSTANT_PATTERN = rf"^{_DATE_PATTERN}[Tt]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d{_FRACTION_PATTERN})?(?:[Zz]|[+-]\d\d:[0-5]\d)\z"


def local_timestamp_to_instant(local_timestamp: Column, tz: str) -> Column:
    """Convert a TIMESTAMP_NTZ value, interpreted as local time in `tz`, to an instant.

    Times in a DST overlap resolve to the earlier instant; times in a DST gap shift forward.
    """
    # Compute epoch microseconds explicitly, because a cast would use the session time zone.
    elapsed = local_timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    seconds = elapsed.cast("bigint")
    micros = ((elapsed - seconds.cast("interval second")) * 1_000_000).cast("bigint")
    return F.to_utc_timestamp(F.timestamp_micros(seconds * 1_000_000 + micros), tz)


def parse_local_timestamp(text: Column, allow_fractions: bool = False) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as TIMESTAMP_NTZ; return null for invalid formats or dates."""
    pattern = rf"^{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-5]\d{_FRACTION_PATTERN if allow_fractions else ''}\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset, returning null if it is invalid.

    Spaces are treated as `+`, because URL decoding turns a positive offset's sign into a space.
    """
    normalized = F.translate(text, " ", "+")
    with_seconds = F.regexp_replace(F.upper(normalized), r"^(.{16})(?!:)", "$1:00")
    return F.when(
        normalized.rlike(_ISO_INSTANT_PATTERN), with_seconds.try_cast("timestamp")
    )


def periods_since_epoch(instant: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the instant."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def floor_to_hour(instant: Column | str) -> Column:
    """Truncate an instant to the start of its UTC hour."""
    return F.timestamp_seconds(
        periods_since_epoch(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def add_hours(instant: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to an instant, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + hours * MICROS_PER_HOUR)


def _shift_to_timezone(instant: Column | str, tz: str) -> Column | str:
    """Shift an instant so that its UTC date and time match the original local time in `tz`."""
    return instant if tz == "UTC" else F.from_utc_timestamp(instant, tz)


def local_date(instant: Column | str, tz: str) -> Column:
    """Return the calendar date in `tz`."""
    return F.date_from_unix_date(
        periods_since_epoch(_shift_to_timezone(instant, tz), SECONDS_PER_DAY)
    )


def local_hour(instant: Column | str, tz: str) -> Column:
    """Return the hour of the day in `tz`, from 0 to 23."""
    return F.pmod(
        periods_since_epoch(_shift_to_timezone(instant, tz), SECONDS_PER_HOUR), 24
    ).cast("int")


def local_weekday(instant: Column | str, tz: str) -> Column:
    """Return the day of the week in `tz`, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(local_date(instant, tz))


def format_year_month(date: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.substring_index(date.cast("string"), "-", 2)


def month_key(date: Column | str) -> Column:
    """Return the month of a date or local timestamp as a yyyymm integer."""
    return F.year(date) * 100 + F.month(date)


def utc_month_key(instant: Column | str) -> Column:
    """Return the UTC month of an instant as a yyyymm integer."""
    return month_key(local_date(instant, "UTC"))


def iso_text(instant: Column | str, tz: str) -> Column:
    """Format an instant as ISO 8601 in `tz`, e.g. `2023-08-01T05:00:00.000-04:00`."""
    local_millis = F.unix_millis(_shift_to_timezone(instant, tz))
    offset_minutes = ((local_millis - F.unix_millis(instant)) / 60_000).cast("int")
    formatted = F.format_string(
        "%sT%02d:%02d:%02d.%03d%s%02d:%02d",
        local_date(instant, tz).cast("string"),
        local_hour(instant, tz),
        F.pmod(F.floor(local_millis / 60_000), 60),
        F.pmod(F.floor(local_millis / 1_000), 60),
        F.pmod(local_millis, 1_000),
        F.when(offset_minutes < 0, "-").otherwise("+"),
        F.floor(F.abs(offset_minutes) / 60),
        F.abs(offset_minutes) % 60,
    )
    return F.when(local_millis.isNotNull(), formatted)


def month_bounds(year: int, month: int, tz: str = "UTC") -> tuple[datetime, datetime]:
    """Return the inclusive start and exclusive end of a calendar month in `tz`."""
    tzinfo = ZoneInfo(tz)
    return (
        datetime(year, month, 1, tzinfo=tzinfo),
        datetime(year + month // 12, month % 12 + 1, 1, tzinfo=tzinfo),
    )
