"""Reports over daily curves, each placed on its own collection day.

A curve's own day is the date in its record's header, so late and corrected curves
count for the day they were measured on. Of several curves of one series and day
only the last sent one counts. Curves move between tasks as one row with an array of
96 numbers; quarter hours are unfolded only where they are then summed up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.readings import numeric_value
from loadcurve.functions.records import decode_measure
from loadcurve.functions.time import utc_date
from loadcurve.layouts import ACCEPTED, READINGS_PER_CURVE, SLOT_MINUTES
from loadcurve.operators.reports import ACTIVE_POWER_MEASURE, VOLTAGE_MEASURES

# 220 V less 10 % and plus 7 %.
LOWER_VOLTS, UPPER_VOLTS = 198.0, 235.4
AREA = ["city_code", "tg_id", "measure", "day"]
SERIES = ["city_code", "tg_id", "meter_id", "measure"]
# A correlation is given from one day's worth of readings on.
MIN_POINTS = READINGS_PER_CURVE
# A change needs so many days on either side.
MIN_DAYS = 7


def latest_curves(classified: DataFrame, kind: str, measures: list[str], series: list[str]) -> DataFrame:
    """The last sent accepted curve of each series and own day: ``series``, day and ``values``.

    ``values`` holds the 96 readings as numbers, null where a reading is not numeric.
    Re-sent curves are compared within each task before anything is shuffled.
    """
    curves = classified.where((F.col("outcome") == ACCEPTED) & (F.col("kind") == kind) & F.col("measure").isin(*measures)
                              & F.col("record_day").isNotNull())
    sent = F.struct("arrival_ts", "src_partition", "src_offset", "topic")
    return curves.withColumn("values", F.transform("readings", numeric_value)) \
        .groupBy(*series, F.col("record_day").alias("day")).agg(F.max_by("values", sent).alias("values"))


def voltage_curves(classified: DataFrame) -> DataFrame:
    return latest_curves(classified, "voltage", VOLTAGE_MEASURES, SERIES)


def power_curves(classified: DataFrame) -> DataFrame:
    return latest_curves(classified, "power", [ACTIVE_POWER_MEASURE], ["meter_id"])


def _by_area(curves: DataFrame) -> DataFrame:
    """Numeric readings of curves by slot. An area's day lies in one partition, so sums over it move nothing more."""
    slots = curves.repartition(*AREA).select(*AREA, "meter_id", F.posexplode("values").alias("slot", "v"))
    return slots.where(F.col("v").isNotNull())


def area_voltage_violations(curves: DataFrame, lower: float = LOWER_VOLTS, upper: float = UPPER_VOLTS) -> DataFrame:
    """Quarter hours in which a reading of an area's phase lies outside the limits, with how many do and how far.

    A reading equal to a limit is inside. A null city or area is a value of its own.
    """
    below, above = F.count_if(F.col("v") < lower), F.count_if(F.col("v") > upper)
    return _by_area(curves).groupBy(*AREA, "slot").agg(
        F.count("v").alias("readings"), below.alias("below"), above.alias("above"),
        F.min("v").alias("min_v"), F.max("v").alias("max_v")).where("below + above > 0")


def meter_outages(curves: DataFrame) -> DataFrame:
    """Unbroken runs of zero voltage per meter and phase, also across midnight.

    Runs are found inside each day's array; only these are shuffled. Quarter hours
    are numbered from 1970 on, so that the last of a day and the first of the next are
    neighbours. Missing readings and missing curves end a run.
    """
    first = F.unix_date("day").cast("bigint") * READINGS_PER_CURVE
    dead = F.transform("values", lambda v: F.coalesce(v == 0, F.lit(False)))

    def edges(neighbour: int) -> Column:
        """Dead slots whose neighbour is not dead."""
        return F.expr(f"filter(sequence(0, {READINGS_PER_CURVE - 1}), i -> dead[i] and not coalesce(get(dead, i + {neighbour}), false))")

    found = curves.select(*SERIES, first.alias("first"), dead.alias("dead")).where(F.array_contains("dead", True))
    runs = found.select(*SERIES, "first", F.explode(F.arrays_zip(edges(-1).alias("start"), edges(1).alias("last"))).alias("run")).select(
        *SERIES, (F.col("first") + F.col("run.start")).alias("start"), (F.col("first") + F.col("run.last") + 1).alias("end"))
    order = Window.partitionBy(*SERIES).orderBy("start")
    runs = runs.withColumn("new", F.coalesce(F.lag("end").over(order) != F.col("start"), F.lit(True)))
    outages = runs.withColumn("outage", F.count_if("new").over(order)).groupBy(*SERIES, "outage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))

    def clock(quarter: str) -> Column:
        return F.timestamp_add("MINUTE", F.col(quarter) * SLOT_MINUTES, F.lit("1970-01-01").cast("timestamp_ntz"))

    return outages.select(*SERIES, clock("start").alias("outage_start"), clock("end").alias("outage_end"),
                          (F.col("end") - F.col("start")).alias("quarter_hours"))


def _spread(value: str) -> Column:
    """Whether values differ by more than the rounding of their last digits."""
    return F.max(value) - F.min(value) > 1e-12 * F.greatest(F.abs(F.max(value)), F.abs(F.min(value)))


def meter_area_voltage_fit(curves: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """How closely each meter's voltage moves with the mean of its area's other meters: points and correlation.

    A low correlation hints at a meter registered to the wrong area or phase. It is null
    for fewer than ``min_points`` readings with a peer, or if either side never changes.
    Sums are kept in whole millionths of a volt, so that taking a meter's own reading
    out of its area's sum leaves exactly the others'; readings over a thousand million
    volts count as that much there.
    """
    placed = curves.where(F.col("city_code").isNotNull() & F.col("tg_id").isNotNull())

    def micro(v: Column) -> Column:
        return F.round(F.greatest(F.lit(-1e9), F.least(F.lit(1e9), v)) * 1e6).cast("bigint")

    # Summed up over whole curves, slot by slot, so that no quarter hours are sorted or kept.
    area = Window.partitionBy(*AREA)
    slots = [F.get("micros", F.lit(slot)) for slot in range(READINGS_PER_CURVE)]
    summed = placed.withColumn("micros", F.transform("values", lambda v: F.when(v.isNotNull(), micro(v)))).select(
        "*", F.array(*[F.try_sum(v).over(area) for v in slots]).alias("totals"), F.array(*[F.count(v).over(area) for v in slots]).alias("counts"))
    readings = summed.select(*SERIES, F.explode(F.arrays_zip(
        F.col("values").alias("v"), F.col("micros").alias("micro"), F.col("totals").alias("total"), F.col("counts").alias("meters"))).alias("r")) \
        .select(*SERIES, "r.*").where(F.col("v").isNotNull())
    peers = F.when(F.col("meters") > 1, (F.col("total") - F.col("micro")) / (F.col("meters") - 1) / 1e6)
    readings = readings.withColumn("peer", peers).withColumn("own", F.when(F.col("peer").isNotNull(), F.col("v")))
    fit = readings.groupBy("city_code", "tg_id", "measure", "meter_id").agg(
        F.count("peer").alias("points"), (_spread("own") & _spread("peer")).alias("moves"),
        F.try_divide(F.covar_pop("own", "peer"), F.stddev_pop("own") * F.stddev_pop("peer")).alias("fit"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("fit")))
    return fit.select("city_code", "tg_id", "measure", "meter_id", "points",
                      F.when((F.col("points") >= min_points) & F.col("moves"), bounded).alias("correlation"))


def curve_day_gaps(classified: DataFrame, headers: DataFrame, lookup: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Days from ``first`` to ``last`` without an accepted curve, per meter and measure, and whether the database lists one.

    Every series that sent a curve or is listed is checked, even if none of its curves
    names a day. Its days are gathered as sets no longer than the range, and the gaps are
    what the calendar has beyond them.
    """
    sent = classified.where(F.col("outcome") == ACCEPTED).select("kind", "meter_id", "measure", F.col("record_day").alias("sent"))
    listed = headers.where(F.col("code").isNotNull()).join(lookup.select("kind", "point_id", "meter_id"), ["kind", "point_id"]).select(
        "kind", "meter_id", decode_measure(F.col("kind"), F.col("code")).alias("measure"), utc_date(F.col("get_date")).alias("listed"))

    def days(name: str) -> Column:
        return F.collect_set(F.when(F.col(name).between(F.lit(first), F.lit(last)), F.col(name))).alias(name)

    series = sent.unionByName(listed, allowMissingColumns=True).groupBy("kind", "meter_id", "measure").agg(days("sent"), days("listed"))
    calendar = F.sequence(F.lit(first), F.lit(last))
    return series.select("kind", "meter_id", "measure", "listed", F.explode(F.array_except(calendar, "sent")).alias("day")).select(
        "kind", "meter_id", "measure", "day", F.array_contains("listed", F.col("day")).alias("listed"))


def meter_load_changes(curves: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """The day on which each meter's daily energy most clearly changed for good, and how clearly.

    A meter's days are split into two parts of at least ``min_days`` so that energies
    differ least from their part's mean; of equal splits the earliest counts. With
    energies taken from the mean of all days, both parts' sums are opposite, so one
    running sum gives every split. ``strength`` is the share of the squared differences
    from the overall mean that the split explains.
    """
    numbers = F.filter("values", lambda v: v.isNotNull())
    mean = F.aggregate(numbers, F.lit(0.0), lambda total, v: total + v) / F.size(numbers)
    days = curves.where(F.exists("values", lambda v: v.isNotNull())).select("meter_id", "day", (mean * 24).alias("kwh"))
    meter = Window.partitionBy("meter_id")
    so_far = meter.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("*", F.count("*").over(meter).alias("days"), F.avg("kwh").over(meter).alias("mean"),
                       (F.max("kwh").over(meter) - F.min("kwh").over(meter) > 1e-12 * F.max(F.abs("kwh")).over(meter)).alias("moves"))
    days = days.where((F.col("days") >= 2 * min_days) & F.col("moves")).withColumn("off", F.col("kwh") - F.col("mean"))
    splits = days.select("meter_id", "day", "days", "mean", F.count("*").over(so_far).alias("before"), F.sum("off").over(so_far).alias("sum"),
                         F.sum(F.col("off") * F.col("off")).over(meter).alias("squares")).withColumn("after", F.col("days") - F.col("before"))
    strength = F.col("sum") * F.col("sum") * F.col("days") / (F.col("before") * F.col("after")) / F.col("squares")
    splits = splits.where((F.col("before") >= min_days) & (F.col("after") >= min_days)).withColumn("strength", strength)
    # Splits that differ in the last digits only are equal.
    best = F.max_by(F.struct("day", "before", "after", "mean", "sum", "strength"), F.struct(F.round("strength", 12), -F.unix_date("day")))
    return splits.groupBy("meter_id").agg(best.alias("s")).select(
        "meter_id", F.col("s.day").alias("change_day"), F.col("s.before").alias("days_before"), F.col("s.after").alias("days_after"),
        (F.col("s.mean") + F.col("s.sum") / F.col("s.before")).alias("kwh_before"),
        (F.col("s.mean") - F.col("s.sum") / F.col("s.after")).alias("kwh_after"), "s.strength")
