"""Salted lookup join, compaction law and bulk-load semantics."""

import datetime as dt
import os

from pyspark.sql import functions as F

from loadcurve.operators.cells import latest_versions
from loadcurve.operators.joins import join_by_point
from loadcurve.plans import store
from loadcurve.sinks.cells import fresh_table


def test_salted_join_equals_broadcast_join_with_a_hot_point(spark):
    # Made-up records: point 7 sends most of them, point 9 has no lookup row.
    rows = [("t", 0, i, "voltage", 7 if i % 10 else 9) for i in range(400)]
    records = spark.createDataFrame(rows, "topic string, src_partition int, src_offset bigint, "
                                          "kind string, point_id bigint")
    lookup = spark.createDataFrame([("voltage", 7, "M7"), ("power", 7, "P7")],
                                   "kind string, point_id bigint, meter_id string")
    broadcast = join_by_point(records, lookup, "left", max_broadcast_rows=10)
    salted = join_by_point(records, lookup, "left", max_broadcast_rows=1, salt_buckets=8)
    assert "_salt" not in salted.columns
    a = sorted(tuple(r) for r in broadcast.select(*records.columns, "meter_id").collect())
    b = sorted(tuple(r) for r in salted.select(*records.columns, "meter_id").collect())
    assert a == b and len(b) == 400
    assert sum(1 for r in b if r[-1] is None) == 40


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_compaction_keeps_current_cells_and_open_months(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    table = store.imported_table(spark, base)
    before = _rows(latest_versions(table.versions()))
    open_before = _rows(table.versions().where(F.col("ym") >= "202603"))
    compacted = table.compact_closed_months("202603")
    assert compacted and all(m < "202603" for m in compacted)
    assert _rows(latest_versions(table.versions())) == before
    assert _rows(table.versions().where(F.col("ym") >= "202603")) == open_before
    closed = table.versions().where(F.col("ym") < "202603")
    assert closed.count() == closed.select("ym", "row_key", "family", "qualifier").distinct().count()


def test_bulk_load_keeps_bytes_and_rejects_null_values(spark):
    utc = dt.timezone.utc
    # Made-up bulk cells with case, width and space variants of one qualifier.
    bulk = spark.createDataFrame([
        ("rowkey_1", None, "q1", "1.0", None),
        ("rowkey_1", "data", "Q1", "2.0", dt.datetime(2026, 4, 1, tzinfo=utc)),
        ("rowkey_1", "data", " q1", "", dt.datetime(2026, 4, 1, tzinfo=utc)),
        ("rowkey_1", "data", "q１", "4.0", dt.datetime(2026, 4, 1, tzinfo=utc)),
        ("rowkey_1", "data", "q1", None, dt.datetime(2026, 4, 1, tzinfo=utc)),
        ("rowkey_1", "data", "Q1", "2.0", dt.datetime(2026, 4, 1, tzinfo=utc)),
    ], "row_key string, family string, qualifier string, value string, version_ts timestamp")
    table = fresh_table(spark, "bulk-test")
    rejected = table.bulk_load(bulk, dt.datetime(2026, 6, 1, tzinfo=utc))
    assert rejected == 1
    rows = {(r["ym"], r["qualifier"]): r["value"] for r in latest_versions(table.versions()).collect()}
    assert rows == {("202606", "q1"): "1.0", ("202604", "Q1"): "2.0", ("202604", " q1"): "",
                    ("202604", "q１"): "4.0"}
    assert table.stored().count() == 4


def test_key_positions_across_many_partitions(spark):
    from loadcurve.operators.cells import key_positions
    # Made-up cells in two months with keys that sort differently as bytes and as numbers.
    keys = [f"{d}.area.{i}" for d in ("2", "10", "B", "a", "é") for i in range(60)]
    rows = [(ym, k, "data", q, "v") for ym in ("202603", "202604") for k in keys for q in ("Q", "q")]
    cells = spark.createDataFrame(rows, "ym string, row_key string, family string, qualifier string, value string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {(r["ym"], r["row_key"], r["qualifier"]): r["pos"] for r in key_positions(cells).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for ym in ("202603", "202604"):
        ordered = sorted(((r[1], r[3]) for r in rows if r[0] == ym),
                         key=lambda kq: (kq[0].encode("utf-8"), kq[1].encode("utf-8")))
        assert [got[(ym, k, q)] for k, q in ordered] == list(range(1, len(ordered) + 1))


def test_compaction_keeps_current_cells_and_is_done_once(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    table = store.imported_table(spark, base)
    before = _rows(latest_versions(table.versions()))
    assert table.compact_closed_months("202604") == [m for m in table.months() if m < "202604"]
    assert _rows(latest_versions(table.versions())) == before
    assert table.compact_closed_months("202604") == []
