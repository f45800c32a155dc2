"""Approximate jobs stay inside their error bounds against exact answers."""

import os

from pyspark.sql import functions as F

from loadcurve.operators import reports
from loadcurve.plans import curves


def test_meters_per_area_estimate_within_bounds(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    versions = curves.cell_versions(spark, base)
    est = curves.approx_meters_per_area(spark, base)
    exact = reports.well_formed_cells(versions).groupBy("ym", "city_code", "tg_id") \
        .agg(F.count_distinct("qualifier").alias("exact"))
    rows = est.join(exact, ["ym", "city_code", "tg_id"], "full").collect()
    assert rows and all(r["meters_est"] is not None and r["exact"] is not None for r in rows)
    tight = sum(abs(r["meters_est"] - r["exact"]) <= max(2, 0.05 * r["exact"]) for r in rows)
    assert tight >= 0.95 * len(rows)
    assert all(abs(r["meters_est"] - r["exact"]) <= max(3, 0.15 * r["exact"]) for r in rows)


def test_voltage_percentiles_pick_values_near_the_rank(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    current = curves.current_cells(spark, base)
    approx = reports.approx_voltage_percentiles(current)
    key = ["city_code", "tg_id", "day_token", "measure"]
    values = reports._numeric_voltage(current).groupBy(*key).agg(F.sort_array(F.collect_list("v")).alias("vs"))
    rows = approx.join(values, key).collect()
    assert rows and len(rows) == approx.count()
    for r in rows:
        vs, n = r["vs"], r["n"]
        assert n == len(vs)
        for q, p in ((0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [k for k, v in enumerate(vs, start=1) if v == p]
            assert ranks and min(abs(k / n - q) for k in ranks) <= 0.01 + 1 / n
