"""The record parser and classifier agree with a plain-Python model on random odd records."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadcurve.operators.lookup import build_point_lookup
from loadcurve.operators.outcome import classify_outcomes
from loadcurve.operators.parse import parse_records, project_message_value
from loadcurve.schemas import MESSAGE_SCHEMA

MARKERS = ["E_MP_CURPHASE_CURVE", "e_mp_vol_curve1", "e_mp_cur_curve1", "E_MP_VOL_CURVE1", "other"]
KINDS = {"E_MP_CURPHASE_CURVE": "power", "e_mp_vol_curve1": "voltage", "e_mp_cur_curve1": "current"}
NEEDED = {"power": 106, "voltage": 103, "current": 103}
IDS = ["1", "+1", "2", "x1", " 1", "1.0", "", "-3", "99999999999999999999"]
FIELDS = st.sampled_from(["", "0", "229.47", "null", "-", "NaN", "1\r\n", "中文", " ", "01", "9"])


def model(record):
    """Outcome, kind and point id the way the ingest defines them, in plain Python."""
    if record is None or record == "":
        return "empty", None, None
    trimmed = re.sub(r"\|+\Z", "", record)
    fields = [] if trimmed == "" else trimmed.split("|")
    kind = next((KINDS[m] for m in ("E_MP_CURPHASE_CURVE", "e_mp_vol_curve1", "e_mp_cur_curve1") if m in record),
                None)
    pid = None
    if fields and re.fullmatch(r"[+-]?[0-9]+", fields[0]):
        value = int(fields[0])
        pid = value if -2**63 <= value < 2**63 else None
    if len(fields) < 96:
        return "too_short", kind, pid
    if kind is None:
        return "unknown_kind", kind, pid
    if pid is None:
        return "bad_id", kind, pid
    if len(fields) < NEEDED[kind]:
        return "truncated", kind, pid
    return ("accepted" if pid == 1 else "unmatched"), kind, pid


@st.composite
def records(draw):
    """Random curve records, made up for the test, many of them deliberately malformed."""
    if draw(st.integers(0, 15)) == 0:
        return draw(st.sampled_from([None, "", "|||", "|"]))
    marker = draw(st.sampled_from(MARKERS))
    body = draw(st.lists(FIELDS, min_size=90, max_size=110))
    head = [draw(st.sampled_from(IDS)), marker]
    tail = "|" * draw(st.integers(0, 3))
    return "|".join(head + body) + tail


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(records(), min_size=20, max_size=60))
def test_parser_matches_model(spark, texts):
    utc = dt.timezone.utc
    rows = [("t", 0, i, dt.datetime(2026, 3, 2, tzinfo=utc), None, None if t is None else t.encode("utf-8"))
            for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    day = dt.datetime(2026, 3, 1, tzinfo=utc)
    headers = spark.createDataFrame([(k, 1, day, "1") for k in ("power", "voltage", "current")],
                                    "kind string, point_id bigint, get_date timestamp, code string")
    points = spark.createDataFrame([(1, 10, "M1", "4310301")],
                                   "mped_id bigint, mp_id bigint, meter_id string, org_no string")
    sites = spark.createDataFrame([(10, "A1")], "mp_id bigint, tg_id string")
    parsed = parse_records(project_message_value(messages))
    got = classify_outcomes(parsed, build_point_lookup(headers, points, sites)) \
        .select("src_offset", "outcome", "kind", "point_id").collect()
    by_offset = {r["src_offset"]: (r["outcome"], r["kind"], r["point_id"]) for r in got}
    assert len(by_offset) == len(texts)
    for i, text in enumerate(texts):
        assert by_offset[i] == model(text), text


def key_model(key):
    """Row-key parts the way the cell table defines them, in plain Python."""
    parts = key.split(".")
    if len(parts) != 4 or not re.fullmatch(r"[0-9]{13}", parts[2]):
        return (False, None, None, None, None, None, None)
    clock = parts[2][7:]
    minutes = int(clock[:2]) * 60 + int(clock[2:4])
    slot = minutes // 15 - 1
    ok = clock[4:] == "00" and minutes % 15 == 0 and 0 <= slot <= 95
    return (True, parts[0], parts[1], parts[2][:7], clock, slot if ok else None, parts[3])


@st.composite
def row_keys(draw):
    """Random row keys, made up for the test: some well formed, many not."""
    piece = st.text(alphabet="0123456789abcNUL.l ", max_size=6)
    if draw(st.booleans()):
        token = draw(st.text(alphabet="0123456789", min_size=7, max_size=7))
        hh = draw(st.integers(0, 25))
        mm = draw(st.sampled_from([0, 7, 15, 30, 45, 59]))
        ss = draw(st.sampled_from(["00", "00", "30"]))
        third = f"{token}{hh:02d}{mm:02d}{ss}"
        return ".".join([draw(piece), draw(piece), third, draw(piece)])
    return draw(st.text(alphabet="0123456789.ab", max_size=30))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row_keys(), min_size=20, max_size=80))
def test_row_key_parser_matches_model(spark, keys):
    from loadcurve.operators.cells import parse_row_keys
    df = spark.createDataFrame([(k,) for k in keys], "row_key string")
    cols = ["well_formed", "city_code", "tg_id", "day_token", "slot_clock", "slot", "measure"]
    got = {r["row_key"]: tuple(r[c] for c in cols) for r in parse_row_keys(df).collect()}
    for key in keys:
        assert got[key] == key_model(key), key
