"""Jobs over daily curves, each on its own collection day: gaps, violations, outages, fits, changes, shapes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators import daily, series, shapes
from loadcurve.plans.curves import classified_messages, point_lookup
from loadcurve.sources.tables import MeterTables

FIRST_DAY, LAST_DAY = dt.date(2026, 3, 1), dt.date(2026, 5, 31)
FORECAST_DAY, FORECAST_DAYS = dt.date(2026, 5, 18), 14


def area_voltage_violations(spark: SparkSession, base_dir: str, lower: float = daily.LOWER_VOLTS,
                            upper: float = daily.UPPER_VOLTS) -> DataFrame:
    """Quarter hours in which an area's voltage leaves the tolerance band, by phase, with how many meters and how far."""
    return daily.area_voltage_violations(daily.voltage_curves(classified_messages(spark, base_dir)), lower, upper)


def meter_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Power outages per meter and phase, followed across midnight."""
    return daily.meter_outages(daily.voltage_curves(classified_messages(spark, base_dir)))


def meter_area_voltage_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely each meter's voltage follows its area's other meters, to find wrongly registered ones."""
    return daily.meter_area_voltage_fit(daily.voltage_curves(classified_messages(spark, base_dir)))


def curve_day_gaps(spark: SparkSession, base_dir: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Days without an accepted curve per meter and measure, and whether the database lists one."""
    return daily.curve_day_gaps(classified_messages(spark, base_dir), MeterTables(spark, base_dir).curve_headers(),
                                point_lookup(spark, base_dir), first, last)


def meter_load_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day on which each meter's daily energy most clearly changed for good."""
    return daily.meter_load_changes(daily.power_curves(classified_messages(spark, base_dir)))


def daily_load_shapes(spark: SparkSession, base_dir: str, groups: int = shapes.GROUPS) -> DataFrame:
    """The typical load shape of every meter's daily active-power curve."""
    return shapes.typical_shapes(daily.power_curves(classified_messages(spark, base_dir)), groups)


def estimate_missing_readings(spark: SparkSession, base_dir: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """An estimate for every quarter hour for which a meter's active power has no usable reading."""
    return series.estimate_missing_readings(daily.power_curves(classified_messages(spark, base_dir)), first, last)


def meter_load_forecast(spark: SparkSession, base_dir: str, first: dt.date = FORECAST_DAY, days: int = FORECAST_DAYS) -> DataFrame:
    """The active power expected of every meter in the coming days, beside what was read then."""
    return series.forecast_load(daily.power_curves(classified_messages(spark, base_dir)), first, days)
