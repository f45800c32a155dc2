"""Column expressions on small hand-built rows, including odd ones.

Every record, id and key below is made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from loadcurve.functions import keys, records, time
from loadcurve.functions.readings import is_numeric_reading


def _one(spark, expr, schema, *values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_fields_drop_trailing_empties_only(spark):
    got = _one(spark, records.record_fields(F.col("r")), "r string",
               "a||b||", "|||", "a||\r\n", "x|", "|a")
    assert got == [["a", "", "b"], [], ["a", "", "\r\n"], ["x"], ["", "a"]]


def test_strict_long(spark):
    got = _one(spark, records.strict_long(F.col("r")), "r string",
               "+12", "-7", " 12", "12.0", "x12", "", "12\n", "99999999999999999999", "0012")
    assert got == [12, -7, None, None, None, None, None, None, 12]


def test_curve_kind_first_marker_wins_and_case_matters(spark):
    got = _one(spark, records.curve_kind(F.col("r")), "r string",
               "1|E_MP_CURPHASE_CURVE|x|e_mp_vol_curve1", "1|e_mp_vol_curve1", "1|E_MP_VOL_CURVE1",
               "1|e_mp_cur_curve1", "1|eXmpXvolXcurve1", "nothing")
    assert got == ["power", "voltage", None, "current", None, None]


def test_decode_measure_codes_as_text(spark):
    df = spark.createDataFrame(
        [("power", c) for c in ["1", "2", "3", "4", "5", "6", "7", "8", "9", "01"]]
        + [("voltage", c) for c in ["0", "1", "2", "3", "4", " 1"]]
        + [("current", "1"), ("power", None)], "kind string, code string")
    got = [r[0] for r in df.select(records.decode_measure(F.col("kind"), F.col("code"))).collect()]
    assert got == ["A", "AA", "AB", "AC", "PAP", "PRP", "RAP", "RRP", "9", "01",
                   "U0", "UA", "UB", "UC", "4", " 1", "1", None]


def test_slot_clock_and_end(spark):
    df = spark.createDataFrame([(0,), (3,), (95,)], "slot int")
    got = df.select(time.slot_clock(F.col("slot")),
                    time.slot_end(F.lit(dt.date(2015, 8, 14)), F.col("slot"))).collect()
    assert [r[0] for r in got] == ["001500", "010000", "240000"]
    assert got[2][1] == dt.datetime(2015, 8, 15, 0, 0)
    assert got[0][1] == dt.datetime(2015, 8, 14, 0, 15)


def test_day_token_and_its_inverse(spark):
    df = spark.createDataFrame([(dt.date(2015, 8, 14),), (dt.date(2026, 3, 1),), (None,)], "d date")
    got = [r[0] for r in df.select(time.day_token(F.col("d"))).collect()]
    assert got == ["1408015", "0103026", None]
    back = _one(spark, time.token_date(F.col("t")), "t string", "0103026", "3002026", "14080x5")
    assert back == [dt.date(2026, 3, 1), None, None]


def test_utc_month_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT timestamp'2024-12-31 20:00:00' AS ts")
        # 20:00 in Los Angeles is already 2025-01-01 in UTC.
        assert df.select(time.year_month(F.col("ts"))).first()[0] == "202501"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_row_key_with_null_parts(spark):
    df = spark.createDataFrame([("64401", None, "1408015", "240000", "UA")],
                               "c string, a string, d string, k string, m string")
    key = keys.build_row_key(F.col("c"), F.col("a"), F.col("d"), F.col("k"), F.col("m"))
    assert df.select(key).first()[0] == "64401.null.1408015240000.UA"


def test_parse_row_key(spark):
    df = spark.createDataFrame([("64401.2013000211093560.1408015240000.UA",),
                                ("rowkey_233333",), ("a.b.1408015001530.UA",), ("a.b.140801500150.X",),
                                ("null.null.0103026123000.1",)], "row_key string")
    parts = keys.parse_row_key(F.col("row_key"))
    rows = df.select(*[c.alias(n) for n, c in parts.items()]).collect()
    assert rows[0].asDict() == {"well_formed": True, "city_code": "64401", "tg_id": "2013000211093560",
                                "day_token": "1408015", "slot_clock": "240000", "slot": 95, "measure": "UA"}
    assert rows[1]["well_formed"] is False and rows[1]["city_code"] is None
    assert rows[2]["well_formed"] is True and rows[2]["slot"] is None
    assert rows[3]["well_formed"] is False
    assert rows[4]["city_code"] == "null" and rows[4]["slot"] == 49


def test_numeric_readings(spark):
    got = _one(spark, is_numeric_reading(F.col("v")), "v string",
               "229.47", "-1", "0.00", "", "null", "-", "NaN", "229.10\r\n", " 1", "1.", ".5")
    assert got == [True, True, True, False, False, False, False, False, False, False, False]


def test_point_is_read_without_splitting_the_record(spark, capsys):
    from loadcurve.operators.parse import parse_records
    rows = [(r,) for r in ("12||", "|||", "", None, "7", "+3|x", "|5", "x|5")]
    points = parse_records(spark.createDataFrame(rows, "record string")).select("point_id")
    assert [r[0] for r in points.collect()] == [12, None, None, None, 7, 3, None, None]
    points.explain()
    assert "split(" not in capsys.readouterr().out
