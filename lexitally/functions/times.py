"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(timestamp: Column | str, micros: int) -> Column:
    """Return the index of the timestamp's epoch-aligned period of ``micros`` microseconds."""
    epoch_micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, F.lit(micros)), F.lit(micros)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        period_number(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def day_number_sql(timestamp: str) -> str:
    """Build a SQL expression for the days from the epoch to a timestamp column's UTC date."""
    return f"floor(unix_seconds({timestamp}) / 86400)"
