"""Writes that must not lose or hide earlier ones. All rows are made up for the tests."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from loadcurve.functions.records import record_fields
from loadcurve.plans.ingest import LookupSource, ingest_batch, read_rejects
from loadcurve.plans.store import _ingest_into
from loadcurve.schemas import BULK_SCHEMA, CELL_SCHEMA
from loadcurve.session import new_run_dir, path_exists
from loadcurve.sinks.cells import CellTable, fresh_table, segment_name
from loadcurve.sources.tables import MeterTables
from loadcurve.streaming.totals import RunningTotals

DAY = dt.datetime(2026, 3, 1, 12)


def cells(spark, *rows):
    made = [(day.strftime("%Y%m"), key, "data", "m1", value, day, 0, at) for at, (key, value, day) in enumerate(rows)]
    order = ["ym", "row_key", "family", "qualifier", "value", "arrival_ts", "src_partition", "src_offset"]
    return spark.createDataFrame(made, ", ".join(f"{n} {CELL_SCHEMA[n].dataType.simpleString()}" for n in order))


def test_paths_are_looked_up_where_spark_reads_them(spark):
    folder = new_run_dir(spark, "mounted")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.shop.link./data", f"file:{folder.removeprefix('file:')}")
    before = conf.get("fs.defaultFS")
    spark.range(1).write.parquet(f"{folder}/made")
    conf.set("fs.defaultFS", "viewfs://shop/")
    try:
        assert path_exists(spark, "/data/made")
        table = CellTable(spark, "/data/cells")
        table.import_cells(cells(spark, ("k", "1", DAY)))
        assert table.months() == ["202603"] and table.versions().count() == 1
    finally:
        conf.set("fs.defaultFS", before)


def test_every_load_and_import_stays(spark):
    table = fresh_table(spark)
    for key in ("k1", "k2"):
        table.bulk_load(spark.createDataFrame([(key, None, "q", "v", None)], BULK_SCHEMA), DAY)
        table.import_cells(cells(spark, (key + "i", "1", DAY)))
    assert {r.row_key for r in table.current().collect()} == {"k1", "k2", "k1i", "k2i"}


def test_compaction_keeps_current_cells_when_its_write_fails(spark, monkeypatch):
    table = fresh_table(spark)
    for value in "12":
        table.import_cells(cells(spark, ("k", value, DAY + dt.timedelta(hours=int(value))), ("old" + value, "7", DAY)))
    expected = sorted(map(tuple, table.current().collect()))

    def fail(*args):
        raise OSError("no space left")

    with monkeypatch.context() as patch:
        patch.setattr(CellTable, "write", fail)
        with pytest.raises(OSError):
            table.compact_closed_months("202604")
    again = CellTable(spark, table.path)
    assert sorted(map(tuple, again.current().collect())) == expected
    assert again.compact_closed_months("202604") == ["202603"]
    assert sorted(map(tuple, again.stored().select(*again.current().columns).collect())) == expected
    assert again.compact_closed_months("202604") == []


def test_a_segment_is_replaced_after_compaction(spark, monkeypatch):
    table, late = fresh_table(spark), DAY + dt.timedelta(hours=1)
    table.write(cells(spark, ("a", "1", DAY), ("b", "1", DAY)), "w-5")
    table.write(cells(spark, ("a", "2", late), ("gone", "2", late)), "w-7")
    for other in "89":
        assert table.compact_closed_months("202604") == ["202603"]
        table.write(cells(spark, (other, "3", DAY)), f"w-{other}")
    table.write(cells(spark, ("c", "4", DAY)), "w-7")
    expected = {("a", "1"), ("b", "1"), ("8", "3"), ("9", "3"), ("c", "4")}
    assert {(r.row_key, r.value) for r in table.versions().collect()} == expected
    assert table.compact_closed_months("202604") == ["202603"]
    assert {(r.row_key, r.value) for r in table.versions().collect()} == expected
    # A compaction that stops before it is listed counts for nothing, whatever is written again.
    table.write(cells(spark, ("d", "5", DAY)), "w-9")
    with monkeypatch.context() as patch:
        patch.setattr(CellTable, "_replace", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.compact_closed_months("202604")
    table.write(cells(spark, ("e", "6", DAY)), "w-9")
    assert {(r.row_key, r.value) for r in table.versions().collect()} == expected - {("9", "3")} | {("e", "6")}


def test_a_replayed_batch_replaces_all_its_output(spark, data_dir):
    tables = MeterTables(spark, f"{data_dir}/sf0.001")
    run = new_run_dir(spark, "replay")
    table, rejects = CellTable(spark, f"{run}/cells"), f"{run}/rejects"
    segment = segment_name("w", 1)
    first = ingest_batch(spark, tables.curve_messages(), LookupSource.from_tables(tables), table, rejects, segment)
    assert first.accepted
    unregistered = LookupSource(tables.curve_headers, lambda: tables.measure_points().where("false"), tables.point_sites)
    second = ingest_batch(spark, tables.curve_messages(), unregistered, table, rejects, segment)
    assert second.accepted == 0 and table.versions().count() == 0
    assert read_rejects(spark, rejects).count() == second.messages == first.messages


def test_totals_read_the_previous_version_only_and_add_up_over_writers(spark, monkeypatch):
    path = new_run_dir(spark, "totals")
    one = spark.createDataFrame([("a", 1)], "k string, n long")
    for writer in ("x", "y"):
        totals = RunningTotals(spark, path, ["k"], sums=["n"], writer=writer)
        with monkeypatch.context() as patch:
            patch.setattr(RunningTotals, "_latest", None)
            for batch in (0, 1, 2, 2):
                totals.update(one, batch)
    assert totals.current().collect()[0]["n"] == 6


def test_long_runs_of_delimiters_split_in_linear_time(spark):
    record = "a" + "|" * 1_000_000 + "b||"
    began = time.time()
    assert spark.createDataFrame([(record,)], "r string").select(F.size(record_fields("r"))).first()[0] == 1_000_001
    assert time.time() - began < 10


def test_published_records_keep_their_latest_values(spark, data_dir):
    from loadcurve.plans.streams import publish_and_reingest
    base, table = f"{data_dir}/sf0.001", fresh_table(spark)
    _ingest_into(spark, base, table, f"{table.path}-rejects")
    latest = F.max(F.struct("arrival_ts", "src_partition", "src_offset", "value")).getField("value")
    direct = {(r[0], r[1]): r[2] for r in table.current().groupBy("row_key", "qualifier").agg(latest).collect()}
    again = {(r.row_key, r.qualifier): r.value for r in publish_and_reingest(spark, base).collect()}
    assert len(again) > 1000 and again == direct
