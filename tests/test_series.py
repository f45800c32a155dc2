"""Completed and forecast series. All curves are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loadcurve.operators import daily, series
from loadcurve.plans import daily as jobs
from loadcurve.plans.curves import classified_messages

DAY = dt.date(2026, 3, 1)
SCHEMA = "meter_id string, day date, values array<double>"


def curve(meter, day, values):
    return meter, DAY + dt.timedelta(day), [None if x is None else float(x) for x in values]


def test_gaps_are_bridged_or_taken_from_near_days(spark):
    rows = [curve("m", 0, [1] * 92 + [None] * 4), curve("m", 1, [None] * 4 + [10] * 92), curve("m", 2, [5] * 40 + [None] * 9 + [5] * 47),
            curve("m", 17, [7] * 96), curve("empty", 0, [None] * 96), curve("late", 40, [1] * 96)]
    got = series.estimate_missing_readings(spark.createDataFrame(rows, SCHEMA), DAY, DAY + dt.timedelta(17)).collect()
    found = {(x.meter_id, (x.day - DAY).days, x.slot): (x.method, x.estimate_kw) for x in got}
    assert len(found) == len(got) == 18 * 96 + 14 * 96 + 17
    assert [found["m", (92 + k) // 96, (92 + k) % 96] for k in range(8)] == [("line", pytest.approx(2 + k)) for k in range(8)]
    assert found["m", 2, 40] == ("days", 5.5) and found["m", 3, 0] == ("days", pytest.approx(13 / 3)) and found["m", 16, 50] == ("days", 6)
    assert found["empty", 3, 5] == ("none", None)
    assert series.estimate_missing_readings(spark.createDataFrame([], SCHEMA), DAY, DAY).collect() == []


def test_forecasts_use_earlier_days_only(spark):
    rows = [curve("m", 0, [9] + [None] * 95), curve("m", 30, [None, 2] + [4] * 93 + [None]), curve("m", 31, [None, 4] + [4] * 93 + [None]), curve("new", 40, [1] * 96)]
    later = [curve("m", 40, [None] + [50] * 95)]
    first = DAY + dt.timedelta(40)
    plain, more = ({(x.meter_id, (x.day - first).days, x.slot): (x.forecast_kw, x.actual_kw) for x in series.forecast_load(
        spark.createDataFrame(made, SCHEMA), first, 2).collect()} for made in (rows, rows + later))
    assert len(plain) == 192 and {k: x for k, (x, _) in plain.items()} == {k: x for k, (x, _) in more.items()}
    assert [plain["m", 0, k][0] for k in (0, 1, 2)] == [9, 3, 4] and plain["m", 1, 95][0] == pytest.approx((9 + 3 + 93 * 4) / 95)
    assert more["m", 0, 0][1] is None and more["m", 0, 1][1] == 50 and more["m", 1, 1][1] is None


def test_forecasts_are_better_than_the_last_reading(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    past = daily.power_curves(classified_messages(spark, base)).where(F.col("day") < F.lit(jobs.FORECAST_DAY))
    past = past.select("meter_id", "day", F.posexplode("values").alias("slot", "v")).where("v is not null")
    both = jobs.meter_load_forecast(spark, base).join(past.groupBy("meter_id", "slot").agg(F.max_by("v", "day").alias("simple")), ["meter_id", "slot"])
    rows, error, simple = both.where("actual_kw is not null").agg(
        F.count("*"), F.sum(F.abs(F.col("forecast_kw") - F.col("actual_kw"))), F.sum(F.abs(F.col("simple") - F.col("actual_kw")))).first()
    assert rows >= 2000 and error <= 0.9 * simple
