"""Row keys of the cell table: ``city.area.ddMMyyyHHmmss.measure``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcurve.layouts import READINGS_PER_CURVE, SLOT_MINUTES


def _part(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def build_row_key(city_code: Column, tg_id: Column, day_token: Column, clock: Column,
                  measure: Column) -> Column:
    """City, transformer area, day token plus clock, and measure joined by dots; a null part reads 'null'."""
    return F.concat(_part(city_code), F.lit("."), _part(tg_id), F.lit("."),
                    _part(day_token), clock, F.lit("."), _part(measure))


def parse_row_key(row_key: Column) -> dict[str, Column]:
    """Columns recovered from a row key; all null (and ``well_formed`` false) for free-form keys."""
    parts = F.split(row_key, r"\.", -1)
    third = F.get(parts, 2)
    well_formed = (F.size(parts) == 4) & F.coalesce(third.rlike(r"^[0-9]{13}\z"), F.lit(False))
    clock = F.substring(third, 8, 6)
    minutes = F.substring(clock, 1, 2).try_cast("int") * 60 + F.substring(clock, 3, 2).try_cast("int")
    slot = (minutes / SLOT_MINUTES).cast("int") - 1
    slot_ok = ((minutes % SLOT_MINUTES) == 0) & (F.substring(clock, 5, 2) == "00") \
        & (slot >= 0) & (slot < READINGS_PER_CURVE)

    def only(c: Column) -> Column:
        return F.when(well_formed, c)

    return {
        "well_formed": well_formed,
        "city_code": only(F.get(parts, 0)),
        "tg_id": only(F.get(parts, 1)),
        "day_token": only(F.substring(third, 1, 7)),
        "slot_clock": only(clock),
        "slot": F.when(well_formed & slot_ok, slot),
        "measure": only(F.get(parts, 3)),
    }
