"""UTC timestamp arithmetic and parsing. A day is always 86,400 seconds."""

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    left,
    lit,
    rint,
    rtrim,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trim,
    trunc,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lapsewise.errors import InputError
from lapsewise.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Durations in microseconds.
SECOND = 1_000_000
DAY = 86_400 * SECOND

# Epoch values above this threshold are interpreted as milliseconds, all others as seconds.
EPOCH_MILLIS_THRESHOLD = 10**12

# Valid range for parsed timestamps (years 1678 to 2261), in epoch seconds.
VALID_FROM = int(datetime(1678, 1, 1, tzinfo=UTC).timestamp())
VALID_UNTIL = int(datetime(2262, 1, 1, tzinfo=UTC).timestamp())

_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:[T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)
_DIGITS_PATTERN = r"\A[0-9]+\z"


def add_days(ts: Column | str, days: Column | int) -> Column:
    return timestamp_micros(unix_micros(ts) + days * DAY)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / DAY


def timestamp_literal(ts: datetime | int | None) -> Column:
    """Build a timestamp literal from epoch microseconds or a datetime (UTC if naive)."""
    if isinstance(ts, datetime):
        ts = (ts.replace(tzinfo=ts.tzinfo or UTC) - EPOCH) // timedelta(microseconds=1)
    return timestamp_micros(lit(ts).cast("long"))


def epoch_day(ts: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor_div(unix_micros(ts), DAY)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(epoch_day(ts).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of the UTC month as a date."""
    return trunc(utc_date(ts), "month")


def utc_midnight(date: Column) -> Column:
    return timestamp_micros(unix_date(date) * DAY)


def ntz_to_utc(ntz_ts: Column) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` value as UTC without shifting it.

    A cast or ``timestampdiff`` would be affected by the session time zone and its DST gaps.
    """
    since_epoch = ntz_ts - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(since_epoch.cast("decimal(18, 6)"))


def from_epoch(epoch: Column) -> Column:
    """Convert epoch seconds or milliseconds, inferring the unit per value; null if out of range."""
    return _to_timestamp_if_valid(_epoch_micros(epoch))


def parse_timestamp(text: Column) -> Column:
    """Parse an epoch string or an ISO date with optional time and offset; otherwise return null.

    Leading and trailing spaces are trimmed. The time zone defaults to UTC and the time to midnight.
    """
    text = trim(text)
    micros = when(text.rlike(_ISO_TIMESTAMP_PATTERN), _iso_micros(text))
    return _to_timestamp_if_valid(
        micros.when(text.rlike(_DIGITS_PATTERN), _epoch_micros(text.try_cast("long")))
    )


def parse_formatted_timestamp(text: Column, pattern: str) -> Column:
    """Parse a string with a Spark datetime pattern, assuming UTC if it has no time zone field."""
    text = trim(text)
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        text = concat(text, lit(" Z"))
        pattern = f"{pattern} X"
    return _to_timestamp_if_valid(unix_micros(try_to_timestamp(text, lit(pattern))))


def to_utc(column: Column, data_type: DataType, pattern: str | None = None) -> Column:
    """Convert a column of any supported data type to a UTC timestamp."""
    match data_type:
        case TimestampType():
            return column
        case TimestampNTZType():
            return ntz_to_utc(column)
        case DateType():
            return utc_midnight(column)
        case StringType():
            return (
                parse_formatted_timestamp(column, pattern)
                if pattern
                else parse_timestamp(column)
            )
        case IntegralType() | NullType():
            return from_epoch(column.cast("long"))
        case FractionalType():
            return _to_timestamp_if_valid(
                rint(_epoch_micros(column.cast("double"))).cast("long")
            )
    raise InputError(f"a column of type {data_type.simpleString()} cannot hold times")


def _epoch_micros(epoch: Column) -> Column:
    is_seconds = epoch.between(-EPOCH_MILLIS_THRESHOLD, EPOCH_MILLIS_THRESHOLD)
    is_millis = epoch.between(EPOCH_MILLIS_THRESHOLD, VALID_UNTIL * 1000)
    return when(is_seconds, epoch * SECOND).when(is_millis, epoch * 1000)


def _iso_micros(text: Column) -> Column:
    length = F.length(text)
    sign = substring(text, -6, 1)
    is_date = length == len("YYYY-MM-DD")
    has_offset = ~is_date & sign.isin("+", "-")
    local_time = (
        when(is_date, concat(text, lit(" 00:00:00")))
        .when(has_offset, left(text, length - len("+HH:MM")))
        .otherwise(rtrim(text, lit("Z")))
    )
    hours, minutes = (substring(text, start, 2).cast("long") for start in (-5, -2))
    offset = when(sign == "-", -60 * SECOND).otherwise(60 * SECOND) * (
        hours * 60 + minutes
    )
    local_as_utc = concat(local_time, lit("Z")).try_cast("timestamp")
    return unix_micros(local_as_utc) - when(has_offset, offset).otherwise(0)


def _to_timestamp_if_valid(micros: Column) -> Column:
    is_valid = micros.between(VALID_FROM * SECOND, VALID_UNTIL * SECOND - 1)
    return timestamp_micros(when(is_valid, micros))
