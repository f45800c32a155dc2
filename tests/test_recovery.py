"""Repairs end where one faultless ingest ends, also if they are stopped or run again."""

import pytest
from pyspark.sql import functions as F
from loadcurve.plans.ingest import LookupSource, ingest_batch, read_rejects
from loadcurve.session import new_run_dir
from loadcurve.sinks.cells import CellTable
from loadcurve.sources.tables import MeterTables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return MeterTables(spark, f"{data_dir}/sf0.001")


def ingested(spark, tables, keep="true"):
    """A cell table and reject path after an ingest that saw only some of the registry."""
    run, source = new_run_dir(spark, "ingest"), LookupSource.from_tables(tables)
    cells = CellTable(spark, f"{run}/cells")
    partial = LookupSource(source.headers, lambda: source.points().where(keep), source.sites)
    ingest_batch(spark, tables.curve_messages(), partial, cells, f"{run}/rejects", "first-0")
    return cells, f"{run}/rejects"


def state(spark, cells, rejects):
    """Stored cells and rejected messages, repeats included, as counts and checksums."""
    rows = [cells.stored().drop("segment"), read_rejects(spark, rejects)]
    return [tuple(x.agg(F.count("*"), F.sum(F.xxhash64(*x.columns).cast("decimal(20,0)"))).first()) for x in rows]


def test_rejects_of_a_month_lie_in_few_files(spark, tables):
    _, rejects = ingested(spark, tables, "mped_id % 3 != 0")
    files = spark.read.parquet(rejects).groupBy("ym").agg(F.count_distinct("_metadata.file_path").alias("files"))
    assert files.agg(F.max("files")).first()[0] == 1
