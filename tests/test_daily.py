"""Reports over daily curves against plain models. All curves are made up for the tests."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from loadcurve.operators import daily, shapes

SCHEMA = ("outcome string, kind string, measure string, record_day date, topic string, src_partition int, src_offset long, "
          "arrival_ts timestamp, meter_id string, city_code string, tg_id string, readings array<string>")
DAY = dt.date(2026, 3, 1)


def curve(day, meter, readings, *, kind="voltage", measure="UA", city="c1", area="a1", sent=0, outcome="accepted"):
    """A parsed message; ``day`` counts from 1 March, None for a header without a date."""
    readings = [str(x) for x in (readings if isinstance(readings, list) else [readings] * 96)]
    return (outcome, kind, measure, None if day is None else DAY + dt.timedelta(day), "t", 0, sent,
            dt.datetime(2026, 4, 1) + dt.timedelta(hours=sent), meter, city, area, readings + [""] * (96 - len(readings)))


def classified(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_only_the_last_sent_curve_of_a_day_counts(spark):
    rows = [curve(0, "m1", 100, sent=2), curve(0, "m1", [230, "x", " 1", "", "-5"], sent=3), curve(0, "m1", 300, sent=1), curve(None, "m1", 300),
            curve(0, "m1", 400, sent=9, outcome="unmatched"), curve(0, "m1", 400, sent=9, measure="7"), curve(0, "m2", [198.0, 235.4, 197.9, 235.5])]
    got = daily.area_voltage_violations(daily.voltage_curves(classified(spark, rows))).collect()
    assert sorted((r.slot, r.readings, r.below, r.above, r.min_v, r.max_v) for r in got) == [
        (2, 1, 1, 0, 197.9, 197.9), (3, 1, 0, 1, 235.5, 235.5), (4, 1, 1, 0, -5.0, -5.0)]


def test_areas_without_a_name_are_areas(spark):
    rows = [curve(0, meter, [100, 240], area=area, city=None) for meter in ("m1", "m2") for area in (None, "a1")]
    got = daily.area_voltage_violations(daily.voltage_curves(classified(spark, rows))).collect()
    assert sorted((r.tg_id or "", r.slot, r.readings, r.below, r.above) for r in got) == [
        (area, slot, 2, 2 - 2 * slot, 2 * slot) for area in ("", "a1") for slot in (0, 1)]


def test_outages_cross_midnight(spark):
    live, night, morning = [230] * 96, [230] * 90 + [0] * 6, ["0.00"] * 3 + [230] * 93
    rows = [curve(0, "m1", night), curve(1, "m1", 0), curve(2, "m1", morning), curve(4, "m1", morning), curve(30, "m1", night), curve(31, "m1", morning),
            curve(0, "m2", [0, 230, 0, "", "-0", "x", 0, 0]), curve(1, "m3", live), curve(0, "m3", night), curve(0, None, 0, area=None), curve(1, None, 0, area=None)]
    got = daily.meter_outages(daily.voltage_curves(classified(spark, rows))).collect()
    begin = dt.datetime(2026, 3, 1)
    assert all(r.outage_end - r.outage_start == dt.timedelta(minutes=15 * r.quarter_hours) for r in got)
    assert sorted((r.meter_id or "", (r.outage_start - begin).total_seconds() / 900, r.quarter_hours) for r in got) == [
        ("", 0, 192), ("m1", 90, 105), ("m1", 384, 3), ("m1", 2970, 9), ("m2", 0, 1), ("m2", 2, 1), ("m2", 4, 1), ("m2", 6, 2), ("m3", 90, 6)]


def test_fit_with_the_other_meters(spark):
    r = random.Random(2)
    values = {m: [[round(230 + 3 * r.random() + (s % 7 if m != "odd" else 0), 2) for s in range(96)] for _ in range(3)] for m in ("m1", "m2", "m3", "odd")}

    def fit(shift=0):
        rows = [curve(d, m, [x + (shift if m == "m1" else 0) for x in curves[d]]) for m, curves in values.items() for d in range(3)]
        rows += [curve(9, "m1", 231), curve(0, "alone", 230.1, area="a2"), curve(0, "flat", 230.1, area="a3"), curve(0, "wavy", values["m1"][0], area="a3"),
                 curve(0, "few", values["m1"][0][:95], area="a4"), curve(0, "more", values["m2"][0], area="a4"), curve(0, "lost", 230, area=None)]
        return {(x.tg_id, x.meter_id): (x.points, x.correlation) for x in daily.meter_area_voltage_fit(daily.voltage_curves(classified(spark, rows))).collect()}

    got, shifted = fit(), fit(1_000_000)
    for meter, own in values.items():
        peers = [statistics.mean(other[d][s] for m, other in values.items() if m != meter) for d in range(3) for s in range(96)]
        assert got["a1", meter] == (288, pytest.approx(np.corrcoef(sum(own, []), peers)[0, 1]))
    assert shifted["a1", "m1"] == (288, pytest.approx(got["a1", "m1"][1], abs=1e-9))
    rest = {key: value for key, value in got.items() if key[0] != "a1"}
    assert rest == {("a2", "alone"): (0, None), ("a3", "flat"): (96, None), ("a3", "wavy"): (96, None), ("a4", "few"): (95, None), ("a4", "more"): (95, None)}


def test_fit_sums_up_whole_curves(spark, capsys):
    """Quarter hours are unfolded only after the area's sums are known, so none are sorted or held."""
    daily.meter_area_voltage_fit(daily.voltage_curves(classified(spark, [curve(0, "m1", 1)]))).explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Generate explode") < plan.index("Window [")


def test_gaps_of_series_with_and_without_days(spark):
    rows = [curve(0, "m1", 1), curve(2, "m1", ""), curve(None, "m1", 1), curve(None, "m2", 1), curve(9, "m3", 1), curve(1, "m4", 1, outcome="unmatched")]
    headers = spark.createDataFrame([("voltage", 1, dt.datetime(2026, 3, 2, 23), "1"), ("voltage", 1, None, "1"), ("voltage", 1, dt.datetime(2026, 3, 1), "9"),
                                     ("voltage", 2, dt.datetime(2026, 3, 1), "1"), ("voltage", 1, dt.datetime(2026, 3, 1), None)],
                                    "kind string, point_id long, get_date timestamp, code string")
    lookup = spark.createDataFrame([("voltage", 1, "m1")], "kind string, point_id long, meter_id string")
    got = daily.curve_day_gaps(classified(spark, rows), headers, lookup, DAY, DAY + dt.timedelta(2)).collect()
    assert sorted((r.meter_id, r.measure, (r.day - DAY).days, r.listed) for r in got) == [
        ("m1", "9", 0, True), ("m1", "9", 1, False), ("m1", "9", 2, False), ("m1", "UA", 1, True),
        *((meter, "UA", day, False) for meter in ("m2", "m3") for day in range(3))]


def best_split(days):
    """(share explained, first day of the later part) of the best split, of equal ones the earliest."""
    days, total = sorted(days.items()), statistics.pvariance(days.values()) * len(days)

    def left(at):
        return sum(statistics.pvariance([kwh for _, kwh in part]) * len(part) for part in (days[:at], days[at:]))

    at = min(range(7, len(days) - 6), key=lambda at: (round(left(at) / total, 9), at))
    return 1 - left(at) / total, days[at][0]


def test_load_changes(spark):
    r = random.Random(4)
    energies = {f"m{m}": {d: round(1 + r.random() + (d > 12 + m) * m, 3) for d in range(0, 40, 1 + m % 2)} for m in range(6)}
    energies["even"] = {d: float(d % 2) for d in range(14)}
    energies["twice"] = {d: 2 * kw for d, kw in energies["m3"].items()}
    rows = [curve(d, m, [kw, "x", kw], kind="power", measure="PAP") for m, days in energies.items() for d, kw in days.items()]
    rows += [curve(d, "flat", [0.1] * (d + 1), kind="power", measure="PAP") for d in range(20)] + [curve(d, "short", d, kind="power", measure="PAP") for d in range(13)]
    rows += [curve(50, "even", "", kind="power", measure="PAP")]
    got = {x.meter_id: x for x in daily.meter_load_changes(daily.power_curves(classified(spark, rows))).collect()}
    assert got.keys() == energies.keys()
    for meter, days in energies.items():
        strength, day = best_split({d: 24 * kw for d, kw in days.items()})
        found = got[meter]
        before = [24 * kw for d, kw in days.items() if d < day]
        assert ((found.change_day - DAY).days, found.days_before, found.days_after) == (day, len(before), len(days) - len(before))
        assert (found.strength, found.kwh_before) == (pytest.approx(strength), pytest.approx(statistics.mean(before)))
    assert (got["twice"].change_day, got["twice"].strength) == (got["m3"].change_day, pytest.approx(got["m3"].strength))


def model_shape(readings):
    known = [float(x) if str(x).replace(".", "").isdigit() else None for x in readings] + [None] * (96 - len(readings))
    first = next(x for x in known if x is not None)
    filled = []
    for x in known:
        filled.append(x if x is not None else filled[-1] if filled else first)
    return np.array(filled) / max(filled)


@pytest.mark.parametrize("groups", [3, 6, 40])
def test_no_shape_is_nearer_to_another_centre(spark, groups):
    r = random.Random(groups)
    kinds = [[1 + (s // 24 == k) * 5 for s in range(96)] for k in range(4)]
    readings = {(f"m{m}", d): [round(x * (m + 1) + r.random() * 3, 2) for x in r.choice(kinds)] for m in range(10) for d in range(12)}
    readings |= {("gaps", 0): ["", "x", 2, "", 4], ("same", 0): [1] * 96, ("same", 1): [7] * 96}
    rows = [curve(d, m, x, kind="power", measure="PAP") for (m, d), x in readings.items()] + [curve(0, "none", 0, kind="power", measure="PAP")]
    got = {(x.meter_id, (x.day - DAY).days): x for x in shapes.typical_shapes(daily.power_curves(classified(spark, rows)), groups).collect()}
    assert got.keys() == readings.keys()
    made = {key: model_shape(x) for key, x in readings.items()}
    assert {x.cluster for x in got.values()} == set(range(groups))
    centres = [np.mean([made[key] for key in made if got[key].cluster == c], axis=0) for c in range(groups)]
    for key, shape in made.items():
        distances = [np.linalg.norm(shape - centre) for centre in centres]
        assert got[key].distance == pytest.approx(distances[got[key].cluster], abs=1e-6)
        assert distances[got[key].cluster] <= min(distances) + 0.01


def test_fewer_shapes_than_groups(spark):
    rows = [curve(d, "m1", [1, 2 + d % 3], kind="power", measure="PAP") for d in range(9)]
    curves = daily.power_curves(classified(spark, rows))
    assert {(x.cluster, round(x.distance, 9)) for x in shapes.typical_shapes(curves).collect()} == {(0, 0), (1, 0), (2, 0)}
    assert shapes.typical_shapes(curves.where("false")).collect() == []


def test_no_curves(spark):
    none = classified(spark, [])
    for report in (daily.area_voltage_violations, daily.meter_outages, daily.meter_area_voltage_fit):
        assert report(daily.voltage_curves(none)).count() == 0
    assert daily.meter_load_changes(daily.power_curves(none)).count() == 0
