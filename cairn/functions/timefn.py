"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hhmm_minutes(text: Column) -> Column:
    """Minutes after midnight of local ``hhmm`` text; ``2400`` is 1440; blank gives null."""
    value = F.nullif(F.trim(text), F.lit("")).try_cast("int")
    return (F.floor(value / 100) * 60 + value % 100).cast("int")


def local_midnight_utc(day: Column, zone: Column) -> Column:
    """The UTC instant of local midnight of ``day`` in ``zone``."""
    return F.to_utc_timestamp(day.cast("timestamp"), zone)


def utc_offset_seconds(day: Column, zone: Column) -> Column:
    """Offset from UTC in force at local midnight of ``day`` in ``zone``, in seconds."""
    wall = F.unix_seconds(day.cast("timestamp"))
    return (wall - F.unix_seconds(local_midnight_utc(day, zone))).cast("double")


def local_to_utc(day: Column, hhmm: Column, zone: Column) -> Column:
    """Local midnight of ``day`` plus ``hhmm``, as UTC with the midnight offset (so 2400 works)."""
    minutes = hhmm_minutes(hhmm)
    return F.timestamp_seconds(F.unix_seconds(local_midnight_utc(day, zone)) + minutes * 60)


def add_day_if_before(ts: Column, ref: Column) -> Column:
    """``ts`` plus 24 hours when it is earlier than ``ref`` (an overnight arrival)."""
    return F.when(ts < ref, ts + F.expr("INTERVAL 24 HOURS")).otherwise(ts)


def us_holidays(year: Column) -> Column:
    """The public holidays of a year in the United States, on their own dates, as an array."""
    def weekday(month: int, name: str, week: int) -> Column:
        return F.date_add(F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(1)), 1), name), 7 * (week - 1))

    def day(month: int, number: int) -> Column:
        return F.make_date(year, F.lit(month), F.lit(number))

    return F.array_compact(F.array(
        day(1, 1), weekday(1, "Mon", 3), weekday(2, "Mon", 3), F.next_day(day(5, 24), "Mon"),
        F.when(year >= 2021, day(6, 19)), day(7, 4), weekday(9, "Mon", 1), weekday(10, "Mon", 2), day(11, 11),
        weekday(11, "Thu", 4), day(12, 25)))
