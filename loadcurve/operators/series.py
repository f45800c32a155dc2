"""Complete and continue meters' series of quarter-hour readings.

Both jobs take daily curves (meter_id, day and 96 ``values``), one per meter and day. A
meter's curves are brought together once; everything after works within that partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.layouts import READINGS_PER_CURVE

# Quarter hours of the longest gap that is bridged by a straight line.
LINE_QUARTERS = 8
# Days before and after a missing reading whose readings of the same quarter hour stand in for it.
NEAR_DAYS = 14
# Days before a forecast whose readings it is made from.
RECENT_DAYS = 28


def estimate_missing_readings(curves: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """An estimate for each quarter hour from ``first`` to ``last`` without a reading, and how it was made.

    Short gaps between two readings are bridged by a line, also across midnight. Elsewhere
    the mean of the same quarter hour on near days is taken; without any, the estimate is
    null and its method ``none``. Meters without a curve in the range have no rows.
    """
    days = curves.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("meter_id").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "values"))).alias("days"))
    days = days.select("meter_id", "days", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    blank = F.array_repeat(F.lit(None).cast("double"), READINGS_PER_CURVE)
    slots = days.select("meter_id", "day", F.posexplode(F.coalesce(F.try_element_at("days", F.col("day")), blank)).alias("slot", "v"))
    slots = slots.withColumn("date", F.unix_date("day")).withColumn("t", F.col("date") * READINGS_PER_CURVE + F.col("slot"))
    known = F.when(F.col("v").isNotNull(), F.struct("t", "v"))
    meter = Window.partitionBy("meter_id")
    near = Window.partitionBy("meter_id", "slot").orderBy("date").rangeBetween(-NEAR_DAYS, NEAR_DAYS)
    slots = slots.select("*", F.avg("v").over(near).alias("usual"), F.last(known, True).over(meter.orderBy("t")).alias("a"),
                         F.last(known, True).over(meter.orderBy(F.desc("t"))).alias("b")).where("v is null")
    line = F.col("b.t") - F.col("a.t") <= LINE_QUARTERS + 1
    between = F.col("a.v") + (F.col("b.v") - F.col("a.v")) * (F.col("t") - F.col("a.t")) / (F.col("b.t") - F.col("a.t"))
    return slots.select("meter_id", "day", "slot", F.when(line, "line").when(F.col("usual").isNotNull(), "days").otherwise("none").alias("method"),
                        F.when(line, between).otherwise(F.col("usual")).alias("estimate_kw"))


def forecast_load(curves: DataFrame, first: dt.date, days: int) -> DataFrame:
    """The power expected of each meter in every quarter hour of ``days`` days from ``first`` on, and what was read.

    Expected is the mean of the same quarter hour over the last weeks before ``first``; where
    there is none, that over all earlier days, then that of the meter's other quarter hours.
    Curves from ``first`` on change no forecast. Meters without an earlier reading have no rows.
    """
    calendar = F.sequence(F.lit(first), F.lit(first + dt.timedelta(days - 1)))
    slots = curves.repartition("meter_id").select("meter_id", "day", F.posexplode("values").alias("slot", "v"))
    bounded = F.greatest(F.lit(-1e100), F.least(F.lit(1e100), F.col("v")))  # sums of these stay finite
    before = F.when((F.col("day") < F.lit(first)) & F.col("v").isNotNull(), bounded)
    read = F.when((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(first + dt.timedelta(days))), F.struct("day", "v"))
    slots = slots.groupBy("meter_id", "slot").agg(
        F.avg(F.when(F.col("day") >= F.lit(first - dt.timedelta(RECENT_DAYS)), before)).alias("recent"), F.avg(before).alias("ever"),
        F.map_from_entries(F.collect_list(read)).alias("read"))
    expected = F.coalesce("recent", "ever", F.avg("ever").over(Window.partitionBy("meter_id")))
    slots = slots.select("meter_id", "slot", "read", expected.alias("forecast_kw")).where("forecast_kw is not null")
    return slots.select("meter_id", F.explode(calendar).alias("day"), "slot", "forecast_kw", "read").select(
        "meter_id", "day", "slot", "forecast_kw", F.try_element_at("read", F.col("day")).alias("actual_kw"))
