"""The golden cell: a voltage curve worked backwards from a known stored cell."""

import datetime as dt

from pyspark.sql import functions as F

from loadcurve.operators.cells import build_cells
from loadcurve.operators.lookup import build_point_lookup
from loadcurve.operators.outcome import classify_outcomes
from loadcurve.operators.parse import parse_records, project_message_value
from loadcurve.schemas import MESSAGE_SCHEMA


def _record(point="1", marker="e_mp_vol_curve1", code="1", readings=None, extra=""):
    """A voltage curve record made up for the test (variants are deliberately broken)."""
    readings = readings if readings is not None else ["245.00"] * 96
    return "|".join([point, marker, code, "0", "0", "0", "0"] + readings) + extra


def _messages(spark, texts, arrival=dt.datetime(2015, 8, 15, 1, 0, tzinfo=dt.timezone.utc)):
    rows = [("t", 0, i, arrival, None, None if t is None else t.encode("utf-8")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _lookup(spark, headers=None, points=None, sites=None):
    headers = headers or [("voltage", 1, dt.datetime(2015, 8, 14, tzinfo=dt.timezone.utc), "1")]
    points = points or [(1, 10, "10666256688989", "6440101")]
    sites = sites or [(10, "2013000211093560")]
    h = spark.createDataFrame(headers, "kind string, point_id bigint, get_date timestamp, code string")
    p = spark.createDataFrame(points, "mped_id bigint, mp_id bigint, meter_id string, org_no string")
    s = spark.createDataFrame(sites, "mp_id bigint, tg_id string")
    return build_point_lookup(h, p, s)


def _classify(spark, texts, **lookup):
    parsed = parse_records(project_message_value(_messages(spark, texts)))
    return classify_outcomes(parsed, _lookup(spark, **lookup))


def test_golden_cell(spark):
    cells = build_cells(_classify(spark, [_record()]))
    rows = {r["row_key"]: r for r in cells.collect()}
    assert len(rows) == 96
    last = rows["64401.2013000211093560.1408015240000.UA"]
    assert (last["family"], last["qualifier"], last["value"], last["ym"]) == \
        ("data", "10666256688989", "245.00", "201508")
    assert "64401.2013000211093560.1408015001500.UA" in rows


def test_reject_reasons_in_order(spark):
    texts = [
        None, "",                                        # empty
        "|".join(["1"] * 95),                            # too_short
        "|" * 120,                                       # delimiters only -> too_short
        _record(marker="E_MP_VOL_CURVE1"),               # unknown_kind
        _record(point="x1"), _record(point=" 1"), _record(point="1.0"),   # bad_id
        _record(readings=["1"] * 95),                    # truncated (102 fields)
        _record(readings=["1"] * 95 + [""]),             # last reading blank -> truncated
        _record(point="2"),                              # unmatched
        _record(point="+1"),                             # accepted as point 1
        _record(readings=["1"] * 95 + [""], extra="|x"), # blank last reading followed by a field
    ]
    got = [r["outcome"] for r in _classify(spark, texts).orderBy("src_offset").collect()]
    assert got == ["empty", "empty", "too_short", "too_short", "unknown_kind", "bad_id", "bad_id",
                   "bad_id", "truncated", "truncated", "unmatched", "accepted", "accepted"]


def test_blank_and_odd_readings_are_kept(spark):
    readings = ["1.0"] * 96
    readings[40] = ""
    readings[41] = "n/a"
    cells = build_cells(_classify(spark, [_record(readings=readings)]))
    values = {r["row_key"].split(".")[2][7:]: r["value"] for r in cells.collect()}
    assert values["101500"] == "" and values["103000"] == "n/a"


def test_latest_day_wins_by_date_not_text(spark):
    utc = dt.timezone.utc
    headers = [("voltage", 1, dt.datetime(2015, 8, 14, tzinfo=utc), "1"),
               ("voltage", 1, dt.datetime(2015, 9, 1, tzinfo=utc), "1"),
               ("voltage", 1, dt.datetime(2015, 8, 14, 6, tzinfo=utc), "1")]
    row = _classify(spark, [_record()], headers=headers).first()
    assert row["day_token"] == "0109015"


def test_null_org_and_power_record_with_voltage_marker(spark):
    power = "|".join(["1", "E_MP_CURPHASE_CURVE", "0", "0", "0", "5", "0", "0", "0", "0"] + ["3.0"] * 96
                     + ["e_mp_vol_curve1"])
    utc = dt.timezone.utc
    headers = [("power", 1, dt.datetime(2015, 8, 14, tzinfo=utc), "5")]
    cells = build_cells(_classify(spark, [power], headers=headers, points=[(1, 10, "M1", None)]))
    keys = [r["row_key"] for r in cells.collect()]
    assert len(keys) == 96 and all(k.startswith("null.2013000211093560.1408015") and k.endswith(".PAP")
                                   for k in keys)


def test_current_curve_reads_from_field_seven(spark):
    utc = dt.timezone.utc
    readings = [str(i) for i in range(96)]
    text = _record(marker="e_mp_cur_curve1", readings=readings)
    headers = [("current", 1, dt.datetime(2015, 8, 14, tzinfo=utc), "1")]
    cells = build_cells(_classify(spark, [text], headers=headers))
    first = cells.where(F.col("row_key").endswith("001500.1")).first()
    assert first["value"] == "0"


def test_null_meter_candidate_is_unmatched(spark):
    row = _classify(spark, [_record()], points=[(1, 10, None, "6440101")]).first()
    assert row["outcome"] == "unmatched"


def test_arrival_at_year_end_routes_to_calendar_month(spark):
    arrival = dt.datetime(2024, 12, 30, 12, 0, tzinfo=dt.timezone.utc)
    parsed = parse_records(project_message_value(_messages(spark, [_record()], arrival=arrival)))
    cells = build_cells(classify_outcomes(parsed, _lookup(spark)))
    assert {r["ym"] for r in cells.select("ym").distinct().collect()} == {"202412"}


def test_later_corrected_curve_wins_every_slot(spark):
    from loadcurve.operators.cells import current_cells_from_curves, latest_versions
    utc = dt.timezone.utc
    first = [("t", 0, 1, dt.datetime(2015, 8, 15, 1, tzinfo=utc), None, _record().encode())]
    later = [("t", 3, 0, dt.datetime(2015, 8, 16, 1, tzinfo=utc), None,
              _record(readings=["246.00"] * 96).encode())]
    messages = spark.createDataFrame(first + later, MESSAGE_SCHEMA)
    classified = classify_outcomes(parse_records(project_message_value(messages)), _lookup(spark))
    for current in (latest_versions(build_cells(classified)), current_cells_from_curves(classified)):
        values = [r["value"] for r in current.collect()]
        assert len(values) == 96 and set(values) == {"246.00"}


def test_second_meter_in_the_area_shares_wide_rows(spark):
    from loadcurve.operators.cells import group_wide_rows, latest_versions
    utc = dt.timezone.utc
    headers = [("voltage", 1, dt.datetime(2015, 8, 14, tzinfo=utc), "1"),
               ("voltage", 2, dt.datetime(2015, 8, 14, tzinfo=utc), "1")]
    points = [(1, 10, "10666256688989", "6440101"), (2, 20, "10666256688990", "6440101")]
    sites = [(10, "2013000211093560"), (20, "2013000211093560")]
    cells = build_cells(_classify(spark, [_record(point="1"), _record(point="2")],
                                  headers=headers, points=points, sites=sites))
    wide = group_wide_rows(latest_versions(cells)).collect()
    assert len(wide) == 96 and all(r["entries"] == 2 for r in wide)
