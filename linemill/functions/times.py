"""Parsing, formatting and bucketing of UTC timestamps.

Spark's datetime functions depend on the session time zone. These return the same results in any
time zone, so the library never has to change that setting.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.text import is_full_match

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Matches the format yyyy-MM-dd'T'HH:mm:ss.SSS. The cast validates the calendar date.
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}"


def cast_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd'T'HH:mm:ss.SSS`` as UTC. Malformed or invalid values become null."""
    return F.when(
        is_full_match(text, _TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def format_timestamp(time: Column) -> Column:
    """Format a timestamp as a string that :func:`cast_timestamp` can parse."""

    def format_field(unit_ms: int, modulus: int, width: int) -> Column:
        return F.lpad(
            F.pmod(periods_since_epoch(time, unit_ms), modulus).cast("string"),
            width,
            "0",
        )

    time_str = F.concat_ws(
        ":",
        format_field(HOUR_MS, 24, 2),
        format_field(MINUTE_MS, 60, 2),
        format_field(SECOND_MS, 60, 2),
    )
    date_str = utc_date(time).cast("string")
    return F.concat(
        date_str, F.lit("T"), time_str, F.lit("."), format_field(1, SECOND_MS, 3)
    )


def time_sort_key(time: Column, tiebreaker: Column) -> Column:
    """Pack epoch milliseconds and a bigint tiebreaker into one sort key; null if ``time`` is null.

    Spark can take the minimum of a numeric key with a hash aggregate, whereas a struct key would
    force a sort aggregate.
    """
    return (
        F.unix_millis(time).cast("decimal(16,0)") * F.expr(f"{1 << 64}BD") + tiebreaker
    )


def periods_since_epoch(time: Column, period_ms: int) -> Column:
    """Return the number of whole periods since the Unix epoch; negative before 1970-01-01."""
    return F.floor(F.unix_millis(time) / period_ms)


def utc_hour(time: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_millis(periods_since_epoch(time, HOUR_MS) * HOUR_MS)


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(periods_since_epoch(time, DAY_MS).cast("int"))


def utc_month(time: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(time), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def format_sql_dates(dates: Iterable[date]) -> str:
    """Format dates as SQL literals. Unlike ``F.lit``, this handles any year and needs one call."""
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
