"""Cells that curves of several kinds write, and curves sent at one position. All curves are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from loadcurve.operators import reports
from loadcurve.operators.cells import build_cells
from loadcurve.plans import curves
from loadcurve.plans.store import _ingest_into
from loadcurve.sinks.cells import fresh_table

SENT = dt.datetime(2026, 4, 1)


def classified(spark, *rows):
    """Accepted curves (topic, kind, measure, hour sent, first reading) of one meter and day."""
    made = [("accepted", topic, kind, measure, 0, 5, SENT + dt.timedelta(hours=hour), "m1", None, "a1", "0103026", [first] + ["7"] * 95)
            for topic, kind, measure, hour, first in rows]
    return spark.createDataFrame(made, "outcome string, topic string, kind string, measure string, src_partition int, src_offset long, "
                                       "arrival_ts timestamp, meter_id string, city_code string, tg_id string, day_token string, readings array<string>")


def test_kinds_that_share_cells(spark):
    sent = classified(spark, ("t", "power", "UA", 1, "1"), ("t", "voltage", "UA", 2, "2"), ("t", "voltage", "UA", 3, "3"), ("t", "voltage", "UB", 1, "4"), ("t", "voltage", "UB", 2, "4"))
    got = reports.cross_kind_cell_collisions(sent).collect()
    cells = {r.row_key for r in build_cells(sent).collect() if r.row_key.endswith(".UA")}
    assert {r.row_key for r in got} == cells and len(got) == 96
    assert {(r.ym, r.family, r.qualifier, r.kinds, r.versions) for r in got} == {("202604", "data", "m1", "power,voltage", 3)}


def test_curves_of_one_position_are_merged_by_slot(spark):
    got = reports.rebuild_daily_curves(classified(spark, ("t1", "voltage", "UA", 2, "5"), ("t2", "voltage", "UA", 2, "40"), ("t1", "voltage", "UA", 1, "9"))).collect()
    assert [(r.city_code, r.measure, r.readings[:2], r.slots_present) for r in got] == [("null", "UA", ["5", "7"], 96)]


def test_backfill_by_record_day_keeps_each_day_apart(spark, data_dir):
    base, plain = f"{data_dir}/sf0.001", fresh_table(spark)
    _ingest_into(spark, base, plain, f"{plain.path}-rejects")
    dated = curves.backfill_with_record_day(spark, base)
    rest = [c for c in dated.columns if c != "row_key"]
    assert dated.select(*rest).exceptAll(plain.versions().select(*rest)).isEmpty()
    assert dated.count() == plain.versions().count()
    # Curves of one point now have a key for each of their days, where the lookup gave all of them its latest.
    days = [x.select(F.substring_index(F.substring_index("row_key", ".", 3), ".", -1)).distinct().count() for x in (dated, plain.versions())]
    assert days[0] > days[1]
