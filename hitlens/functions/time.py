"""Calendar bucketing of epoch-second hit times, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(t: Column | str) -> Column:
    """Epoch seconds rounded down to the hour (floor, also before 1970)."""
    t = _col(t)
    return t - F.pmod(t, F.lit(SECONDS_PER_HOUR))


def utc_day(t: Column | str) -> Column:
    """UTC calendar date of epoch seconds as 'yyyy-MM-dd'.

    Day arithmetic on integers keeps the result independent of
    spark.sql.session.timeZone.
    """
    t = _col(t)
    days = F.floor(t / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM-dd")


def week_monday(t: Column | str) -> Column:
    """Monday (UTC) of the ISO week holding epoch seconds t, as 'yyyy-MM-dd'."""
    t = _col(t)
    days = F.floor(t / F.lit(SECONDS_PER_DAY)).cast("int")
    # 1970-01-01 was a Thursday: day 0 is 3 days after Monday 1969-12-29.
    monday = days - F.pmod(days + F.lit(3), F.lit(7))
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), monday.cast("int")), "yyyy-MM-dd")


def zoned_day(t: Column | str, zone: Column | str) -> Column:
    """Calendar date of epoch seconds in an IANA zone (with its DST rules), 'yyyy-MM-dd'.

    The UTC wall time is built by adding the seconds to a TIMESTAMP_NTZ, never
    by a cast from TIMESTAMP, so the session zone plays no part.
    """
    zone = _col(zone)
    utc_wall = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=_col(t))
    local = F.convert_timezone(F.lit("UTC"), zone, utc_wall)
    return local.cast("date").cast("string")


def epoch_seconds(ts: Column | str) -> Column:
    """Fractional epoch seconds of a TIMESTAMP (an absolute instant)."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)
