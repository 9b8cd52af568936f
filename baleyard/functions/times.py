"""Arithmetic, formatting and parsing for UTC timestamps stored as ``timestamp_ntz``.

No time zone conversion is involved, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_HOUR_PATTERN = r"(?:[01][0-9]|2[0-3])"
_MIN_SEC_PATTERN = r"[0-5][0-9]"
_COMPACT_TIME_PATTERN = (
    rf"T{_HOUR_PATTERN}{_MIN_SEC_PATTERN}{_MIN_SEC_PATTERN}\.[0-9]{{6}}Z"
)

DATE_PATTERN = rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
RFC3339_PATTERN = rf"{DATE_PATTERN}[Tt]{_HOUR_PATTERN}:{_MIN_SEC_PATTERN}:{_MIN_SEC_PATTERN}(?:\.[0-9]+)?(?:[Zz]|[+-]{_HOUR_PATTERN}:{_MIN_SEC_PATTERN})"


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def microseconds(count: Column | int) -> Column:
    return F.expr("INTERVAL '0.000001' SECOND") * count


def seconds(count: Column | int) -> Column:
    return F.expr("INTERVAL '1' SECOND") * count


def count_whole_intervals(duration: Column, unit: Column) -> Column:
    """Divide ``duration`` by the interval ``unit``, truncating towards zero."""
    return F.call_function("div", duration, unit)


def micros_between(start: Column, end: Column) -> Column:
    return count_whole_intervals(end - start, microseconds(1))


def utc_now() -> Column:
    """Return the current UTC time. In streaming, this is the batch timestamp, stable across retries."""
    return epoch() + microseconds(F.unix_micros(F.current_timestamp()))


def ceil_to_interval(ts: Column, interval_s: Column) -> Column:
    """Round ``ts`` up to a multiple of ``interval_s`` seconds since the Unix epoch."""
    return ts + microseconds(
        F.pmod(micros_between(ts, epoch()), interval_s * 1_000_000)
    )


def start_of_hour(ts: Column) -> Column:
    return ts - microseconds(
        F.pmod(micros_between(epoch(), ts), F.lit(3600 * 1_000_000))
    )


def _format_with_micros(ts: Column) -> Column:
    text = ts.cast("string")
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.concat(F.substring(text, 1, 19), F.lit("."), fraction, F.lit("Z"))


def format_compact_timestamp(ts: Column) -> Column:
    """Format a timestamp for object names, e.g. ``20240131T235959.000001Z``."""
    return F.translate(_format_with_micros(ts), " -:", "T")


def format_time_added(ts: Column) -> Column:
    """Format a timestamp for index entries, e.g. ``2024/01/31T235959.000001Z``."""
    return F.translate(_format_with_micros(ts), " -:", "T/")


def format_date_path(date: Column) -> Column:
    """Format a date as ``yyyy/mm/dd``."""
    return F.replace(date.cast("string"), F.lit("-"), F.lit("/"))


def parse_compact_timestamp(text: Column) -> Column:
    """Parse the output of ``format_compact_timestamp``. Return null for any other input."""
    iso_text = F.regexp_replace(
        text, r"\A(....)(..)(..)T(..)(..)(.*)Z", "$1-$2-$3 $4:$5:$6"
    )
    matches_format = text.rlike(
        rf"\A{_YEAR_PATTERN}[0-9]{{4}}{_COMPACT_TIME_PATTERN}\z"
    )
    return F.when(matches_format, iso_text.try_cast("timestamp_ntz"))


def parse_time_added(text: Column) -> Column:
    """Parse the output of ``format_time_added``. Return null for any other input."""
    iso_text = F.regexp_replace(
        text, r"\A(....)/(..)/(..)T(..)(..)(.*)Z", "$1-$2-$3 $4:$5:$6"
    )
    matches_format = text.rlike(
        rf"\A{_YEAR_PATTERN}/[0-9]{{2}}/[0-9]{{2}}{_COMPACT_TIME_PATTERN}\z"
    )
    return F.when(matches_format, iso_text.try_cast("timestamp_ntz"))


def parse_date(text: Column, separator: str = "-") -> Column:
    """Strictly parse a ``yyyy-mm-dd`` date with the given separator. Return null if it is invalid."""
    matches_format = text.rlike(
        rf"\A{_YEAR_PATTERN}{separator}[0-9]{{2}}{separator}[0-9]{{2}}\z"
    )
    return F.when(
        matches_format, F.replace(text, F.lit(separator), F.lit("-")).try_cast("date")
    )


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp to UTC, truncated to microseconds. Return null if it is invalid."""
    local_text = F.regexp_extract(F.upper(text), r"\A.{19}(\.[0-9]{1,6})?", 0)
    suffix = F.substring(text, -6, 6)
    utc_offset = F.when(suffix.rlike(r"\A[+-]"), suffix).otherwise("0:00")
    utc_ts = local_text.try_cast("timestamp_ntz") - utc_offset.try_cast(
        "interval hour to minute"
    )
    return F.when(text.rlike(rf"\A{RFC3339_PATTERN}\z"), utc_ts)
