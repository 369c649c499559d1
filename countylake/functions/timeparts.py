"""Calendar expressions that do not depend on the session time zone.

Timestamps are instants; their UTC date, hour and text are computed from the
epoch microseconds so a job gives the same answer in any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp cut down to the whole UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def hour_number(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 UTC: a partition value that no time zone changes."""
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)).cast("int")


def hour_instant(number: Column) -> Column:
    """The timestamp at which a numbered hour begins."""
    return F.timestamp_seconds(number.cast("bigint") * 3600)


def utc_text(ts: Column) -> Column:
    """``2020-10-02 12:10:00.500000 UTC``: UTC, always six fraction digits."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    seconds = F.floor(of_day / 1_000_000)
    return F.format_string(
        "%s %02d:%02d:%02d.%06d UTC",
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        (seconds / 3600).cast("int"),
        F.pmod(F.floor(seconds / 60), F.lit(60)).cast("int"),
        F.pmod(seconds, F.lit(60)).cast("int"),
        F.pmod(of_day, F.lit(1_000_000)).cast("int"),
    )


def week_start(d: Column) -> Column:
    """The Monday that starts the week of a date."""
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)).cast("int"))


def day_number(d: Column) -> Column:
    """Days since 1970-01-01, for range windows over dates."""
    return F.unix_date(d)
