"""Physical plans: no Python evaluation, join before unpivot, pruning and pushdown."""

import os

from pyspark.sql import functions as F

from loadcurve.operators.cells import build_cells
from loadcurve.plans import curves, store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_has_no_python_and_joins_before_unpivot(spark, data_dir):
    cells = build_cells(curves.classified_messages(spark, os.path.join(data_dir, "sf0.001")))
    plan = _plan(cells)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    generate = plan.index("Generate")
    join = plan.find("BroadcastHashJoin")
    assert join > generate  # the join sits below the unpivot in the tree


def test_message_scan_reads_only_needed_columns(spark, data_dir):
    df = curves.classify_record_outcome(spark, os.path.join(data_dir, "sf0.001"))
    scans = [line for line in _plan(df).splitlines() if "curve_messages" in line]
    assert scans and all("msg_key" not in line.split("ReadSchema")[-1] for line in scans)


def test_month_read_lists_only_that_month(spark, data_dir):
    table = store.imported_table(spark, os.path.join(data_dir, "sf0.001"))
    months = table.months()
    df = table.versions([months[0]])
    plan = _plan(df)
    assert f"ym={months[0]}" in plan
    assert all(f"ym={m}" not in plan for m in months[1:])


def test_meter_filter_reaches_the_scan(spark, data_dir):
    df = store.meter_cells(spark, os.path.join(data_dir, "sf0.001"), qualifier="3100000000001")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(qualifier), EqualTo(qualifier,3100000000001)]" in plan
    assert df.where(F.lit(True)).count() == 0


def test_each_record_is_split_once(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for df in (curves.cell_versions(spark, base), curves.unpivot_curve_readings_job(spark, base),
               curves.classify_record_outcome(spark, base)):
        assert _plan(df).count("split(") == 1


def test_current_cells_read_staged_curves_not_messages(spark, data_dir):
    plan = _plan(curves.current_cells(spark, os.path.join(data_dir, "sf0.001")))
    assert "curve_messages" not in plan and plan.count("split(") == 0


def test_file_row_dedup_does_not_shuffle_message_bodies(spark, data_dir):
    from loadcurve.operators.parse import dedupe_messages
    messages = spark.read.parquet(os.path.join(data_dir, "odd", "curve_messages.parquet"))
    plan = _plan(dedupe_messages(messages, "file_rows"))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not any("msg_value" in line for line in exchanges)
    assert "BroadcastExchange" in plan
