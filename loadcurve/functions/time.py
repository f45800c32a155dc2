"""Dates, months, day tokens and slot clocks, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcurve.layouts import READINGS_PER_CURVE, SLOT_MINUTES

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def year_month(ts: Column) -> Column:
    """``yyyyMM`` of an instant in UTC: the month table a version is routed to."""
    return F.date_format(utc_date(ts), "yyyyMM")


def day_token(day: Column) -> Column:
    """Two-digit day, two-digit month, last three digits of the year: 2015-08-14 -> 1408015."""
    return F.when(day.isNotNull(),
                  F.format_string("%02d%02d%03d", F.dayofmonth(day), F.month(day), F.year(day) % 1000))


def slot_minutes(slot: Column) -> Column:
    return (slot + 1) * SLOT_MINUTES


def _clock_text(slot: int) -> str:
    minutes = (slot + 1) * SLOT_MINUTES
    return f"{minutes // 60:02d}{minutes % 60:02d}00"


# Clock text of every slot, by the rule above: 001500, 003000, ..., 240000.
SLOT_CLOCKS = tuple(_clock_text(i) for i in range(READINGS_PER_CURVE))


def slot_clock(slot: Column) -> Column:
    """End of the slot's quarter hour as ``HHmm00``: 001500 for slot 0, 240000 for slot 95.

    Read from a constant array, so the per-cell cost is an index, not a format call;
    null for a slot outside 0..95.
    """
    return F.get(F.array(*[F.lit(c) for c in SLOT_CLOCKS]), slot)


def slot_end(day: Column, slot: Column) -> Column:
    """Midnight of the day plus the slot's minutes, without time zone."""
    start = day.cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", slot_minutes(slot), start)


def token_date(token: Column) -> Column:
    """Date of a ``ddMMyyy`` token (year 2000 + yyy); null when it is no valid date."""
    text = F.concat(F.lit("2"), F.substring(token, 5, 3), F.substring(token, 3, 2), F.substring(token, 1, 2))
    return F.when(token.rlike(r"^[0-9]{7}\z"), F.try_to_date(text, "yyyyMMdd"))
