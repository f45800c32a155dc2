"""Versions overridden by the same write are kept, but left out when current cells are read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadcurve.operators.cells import build_cells, group_wide_rows, latest_versions, mark_superseded
from loadcurve.schemas import CELL_SCHEMA
from loadcurve.session import new_run_dir
from loadcurve.sinks.cells import CellTable, _open_files

SCHEMA = ("city_code string, tg_id string, day_token string, measure string, meter_id string, arrival_ts timestamp, "
          "src_partition int, src_offset bigint, outcome string, readings array<string>")


def curves(spark, *sent):
    """Made-up accepted curves of one meter and key: (month, day, offset, reading)."""
    rows = [("43103", None, "0103026", "A", "m1", dt.datetime(2026, month, day, tzinfo=dt.timezone.utc), 0, offset, "accepted", [value] * 96)
            for month, day, offset, value in sent]
    return spark.createDataFrame(rows, SCHEMA)


def write(table, classified, segment):
    table.write(build_cells(mark_superseded(classified, 3), extra=["superseded"]), segment)


@pytest.fixture
def table(spark):
    return CellTable(spark, new_run_dir(spark, "superseded"))


def current(table):
    return {(r["ym"], r["value"]): r["count"] for r in table.current().groupBy("ym", "value").count().collect()}


def test_only_last_curves_are_read_for_current_cells(spark, table):
    write(table, curves(spark, (3, 1, 1, "1"), (3, 2, 2, "2"), (3, 2, 3, "3"), (4, 1, 4, "4")), "w-0")
    assert table.versions().count() == 4 * 96
    assert table.stored(superseded=False).count() == 2 * 96
    assert current(table) == {("202603", "3"): 96, ("202604", "4"): 96}


def test_versions_of_other_writers_stay_current(spark, table):
    """An older segment may hold the latest version, and one without marks is read whole."""
    table.import_cells(build_cells(curves(spark, (3, 1, 7, "old"), (3, 9, 8, "kept"))))
    write(table, curves(spark, (3, 2, 1, "2"), (3, 3, 2, "3")), "w-0")
    assert table.stored(superseded=False).count() == 3 * 96
    assert current(table) == {("202603", "kept"): 96}


def test_merging_again_changes_nothing(spark, table):
    sent = curves(spark, (3, 1, 1, "1"), (3, 2, 2, "2"))
    write(table, sent, "w-0")
    write(table, sent, "w-0")
    write(table, sent, "v-0")
    assert (table.versions().count(), table.stored(superseded=False).count()) == (2 * 96, 2 * 96)
    assert current(table) == {("202603", "2"): 96}
    table.compact_closed_months("202604")
    assert current(table) == {("202603", "2"): 96}


def test_wide_rows_hold_the_last_readings(spark, table):
    write(table, curves(spark, (3, 1, 1, "1"), (3, 2, 2, "2")), "w-0")
    marked = group_wide_rows(latest_versions(table.stored(superseded=False)))
    assert [tuple(r) for r in marked.select("cells", "entries").collect()] == [({"m1": "2"}, 1)] * 96
    assert 96 == table.stored(superseded=False).count()


def test_months_are_written_side_by_side(spark, table):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with pytest.raises(ZeroDivisionError), _open_files(spark, 5):
        assert spark.conf.get(setting) == "5"
        raise ZeroDivisionError
    assert spark.conf.get(setting) == before
    # More months than files may be open at once.
    months = spark.range(300).select(F.concat(F.lit("m"), F.col("id") % 30).alias("ym"), F.col("id").cast("string").alias("row_key"),
                                     *[F.lit(None).alias(c) for c in ("family", "qualifier", "value", "arrival_ts", "src_partition", "src_offset")])
    table.write(months.coalesce(1), "w-0")
    assert table.stored().groupBy("ym").count().where("count = 10").count() == 30


def test_readings_are_dealt_as_text(spark, capsys):
    """An array of short texts takes more room in a shuffle than the text they came from."""
    marked = mark_superseded(curves(spark, (3, 1, 1, "7.5"), (3, 2, 2, "")), 2)
    assert sorted((r["src_offset"], r["superseded"], r["readings"]) for r in marked.collect()) == [(1, True, ["7.5"] * 96), (2, None, [""] * 96)]
    marked.explain()
    assert "array_join(readings" in capsys.readouterr().out.split("Exchange hashpartitioning")[1]


def test_readings_may_come_as_text(spark):
    sent = curves(spark, (3, 1, 1, "7.5"), (3, 2, 2, ""))
    text = sent.withColumn("readings", F.array_join("readings", "|"))
    assert sorted(mark_superseded(text, 2).collect(), key=str) == sorted(mark_superseded(sent, 2).collect(), key=str)


def test_current_cells_are_not_sorted_before_the_shuffle(spark, table, capsys):
    """A task reads whole file splits, whose sort would spill; after the shuffle its share is small."""
    write(table, curves(spark, (3, 1, 1, "1"), (3, 2, 2, "2")), "w-0")
    write(table, curves(spark, (3, 3, 3, "3")), "w-1")
    free = [("202603", key, "data", "m1", value, dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc), None, None)
            for key, value, day in (("free", "5", 1), ("free", "6", 2), ("free.000001", "7", 1), ("free.000002", "8", 1))]
    table.import_cells(spark.createDataFrame(free, CELL_SCHEMA))
    assert current(table) == {("202603", "3"): 96, ("202603", "6"): 1, ("202603", "7"): 1, ("202603", "8"): 1}
    table.current().explain()
    above, below = capsys.readouterr().out.split("Exchange")
    assert "SortAggregate" in above and "Aggregate" not in below and "Sort " not in below


def test_cells_are_stored_compactly(spark, table):
    write(table, curves(spark, (3, 1, 1, "1")), "w-0")
    assert all(name.endswith(".zstd.parquet") for name in spark.read.parquet(table.path).inputFiles())


def test_wide_rows_are_grouped_with_one_shuffle(spark, table, capsys):
    write(table, curves(spark, (3, 1, 1, "1"), (3, 2, 2, "2")), "w-0")
    write(table, curves(spark, (3, 3, 3, "3"), (4, 1, 4, "4")), "w-1")
    wide = group_wide_rows(table.current(together=["ym", "row_key", "family"]))
    wide.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    found = [tuple(r) for r in wide.select("ym", "cells", "entries").collect()]
    assert sorted(found, key=str) == [("202603", {"m1": "3"}, 1)] * 96 + [("202604", {"m1": "4"}, 1)] * 96


def test_times_are_written_as_microseconds(spark):
    setting = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "INT96")
    try:
        with _open_files(spark, 5):
            assert spark.conf.get(setting) == "TIMESTAMP_MICROS"
        assert spark.conf.get(setting) == "INT96"
    finally:
        spark.conf.set(setting, before)
