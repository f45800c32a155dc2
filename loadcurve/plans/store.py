"""Jobs over the cell table: scans, point and range reads, reports and maintenance.

Read jobs take the stored versions of ``cell_store``; jobs whose purpose is
about partitions (point reads, month scans, merges, compaction, bulk loads)
first copy ``cell_store`` into a month-partitioned cell table in the shared
folder and then work on that table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.keys import parse_row_key
from loadcurve.operators import reports
from loadcurve.operators.cells import group_wide_rows, key_positions, latest_versions, parse_row_keys
from loadcurve.plans.ingest import LookupSource, ingest_batch, read_rejects
from loadcurve.schemas import CELL_COLUMNS
from loadcurve.session import new_run_dir
from loadcurve.sinks.cells import CellTable, conform_cells, fresh_table, segment_name, unique_writer_id
from loadcurve.sources.tables import MeterTables

# The first month that is still open for writes when compacting.
DEFAULT_OPEN_MONTH = "202604"
# Fixed load time of the bulk-load job, so reruns are reproducible.
BULK_LOAD_TIME = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Window of the time-range read job, as wall-clock times without zone.
RANGE_START = dt.datetime(2026, 3, 10, 0, 0, 0)
RANGE_END = dt.datetime(2026, 3, 11, 12, 0, 0)


def stored_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored cell versions of ``cell_store`` with the cell columns and types."""
    return conform_cells(MeterTables(spark, base_dir).cell_store())


def imported_table(spark: SparkSession, base_dir: str) -> CellTable:
    """A new month-partitioned cell table holding a copy of ``cell_store``."""
    table = fresh_table(spark, "cell-store")
    table.import_cells(stored_cells(spark, base_dir))
    return table


# -- parameter picks: a single row chosen from the data, so every job runs at every scale

def pick_cell(spark: SparkSession, base_dir: str):
    """(ym, row_key, qualifier): the latest month, its least row key, and that key's least qualifier."""
    cells = stored_cells(spark, base_dir)
    ym = cells.agg(F.max("ym")).first()[0]
    in_month = cells.where(F.col("ym") == ym)
    row_key = in_month.agg(F.min("row_key")).first()[0]
    qualifier = in_month.where(F.col("row_key") == row_key).agg(F.min("qualifier")).first()[0]
    return ym, row_key, qualifier


def pick_area_day(spark: SparkSession, base_dir: str):
    """(city, area, day token) of the least well-formed row key."""
    cells = stored_cells(spark, base_dir)
    parts = parse_row_key(F.col("row_key"))
    key = cells.where(parts["well_formed"]).agg(F.min("row_key")).first()[0]
    city, area, third = key.split(".")[0], key.split(".")[1], key.split(".")[2]
    return city, area, third[:7]


def pick_meter(spark: SparkSession, base_dir: str) -> str:
    """The least 13-digit meter number among stored qualifiers."""
    cells = stored_cells(spark, base_dir)
    return cells.where(F.col("qualifier").rlike(r"^[0-9]{13}\z")).agg(F.min("qualifier")).first()[0]


def pick_month(spark: SparkSession, base_dir: str) -> str:
    """The earliest stored month."""
    return stored_cells(spark, base_dir).agg(F.min("ym")).first()[0]


# -- reads -----------------------------------------------------------------------

def scan_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct stored version, all of them, not only the current one."""
    return reports.scan_cells(stored_cells(spark, base_dir))


def latest_cell_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current state of the cell table: per cell, the last version written."""
    return latest_versions(stored_cells(spark, base_dir))


def group_wide_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cells gathered into one sparse row per row key, with an entry per meter."""
    return group_wide_rows(latest_cell_version(spark, base_dir))


def sort_cells_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cells of each month with their position in the table's byte-wise key order."""
    return key_positions(latest_cell_version(spark, base_dir)) \
        .select("ym", "pos", "row_key", "family", "qualifier", "value")


def get_cell(spark: SparkSession, base_dir: str, ym: str | None = None, row_key: str | None = None,
             qualifier: str | None = None, family: str = "data") -> DataFrame:
    """Current value of one cell; its month, key, family and meter are filtered in the scan."""
    if ym is None:
        ym, row_key, qualifier = pick_cell(spark, base_dir)
    return _current_cell(stored_cells(spark, base_dir).where(F.col("ym") == ym), row_key, qualifier, family)


def read_cell(table: CellTable, ym: str, row_key: str, qualifier: str, family: str = "data") -> DataFrame:
    """The current value of one cell, reading only its month's folder."""
    return _current_cell(table.stored([ym]), row_key, qualifier, family)


def _current_cell(cells: DataFrame, row_key: str, qualifier: str, family: str) -> DataFrame:
    found = cells.where(
        (F.col("row_key") == row_key) & (F.col("qualifier") == qualifier) & (F.col("family") == family))
    return latest_versions(found.select(*CELL_COLUMNS)).select("ym", "row_key", "family", "qualifier",
                                                               "value", "arrival_ts")


def area_day_wide_rows(spark: SparkSession, base_dir: str, city: str | None = None,
                       area: str | None = None, token: str | None = None) -> DataFrame:
    """Wide rows of one area's day, filtering keys by prefix before any grouping."""
    if city is None:
        city, area, token = pick_area_day(spark, base_dir)
    prefix = f"{city}.{area}.{token}"
    cells = stored_cells(spark, base_dir).where(F.col("row_key").startswith(prefix))
    return group_wide_rows(latest_versions(cells))


def month_partition_scan(spark: SparkSession, base_dir: str, ym: str | None = None) -> DataFrame:
    """Every distinct version of one month; the month is filtered in the scan."""
    ym = ym or pick_month(spark, base_dir)
    return stored_cells(spark, base_dir).where(F.col("ym") == ym).distinct().select("ym", "row_key", "arrival_ts", "family", "qualifier", "value",
                                       "src_partition", "src_offset")


def meter_cells(spark: SparkSession, base_dir: str, qualifier: str | None = None) -> DataFrame:
    """Current cells of one meter; the filter reaches the scan before the aggregate."""
    qualifier = qualifier or pick_meter(spark, base_dir)
    cells = stored_cells(spark, base_dir).where(F.col("qualifier") == qualifier)
    return latest_versions(cells).select("ym", "row_key", "family", "qualifier", "value", "arrival_ts")


def parse_row_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct row key split back into its parts, free-form keys flagged."""
    keys = stored_cells(spark, base_dir).select("row_key").distinct()
    return parse_row_keys(keys)


def overwritten_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells written more than once, how often, and whether the last write changed the reading."""
    return reports.overwritten_cells(stored_cells(spark, base_dir))


def cell_versions_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of each month table: versions, current cells, wide rows, meters and write span."""
    return reports.cell_versions_per_month(stored_cells(spark, base_dir))


def cells_in_time_range(spark: SparkSession, base_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Current cells whose slot ends inside a wall-clock window, decoding day tokens in the keys."""
    return reports.cells_in_time_range(latest_cell_version(spark, base_dir), start, end)


# -- writes ------------------------------------------------------------------------

def _ingest_into(spark: SparkSession, base_dir: str, table: CellTable, rejects_path: str,
                 writer_id: str | None = None, batch_id: int = 0):
    tables = MeterTables(spark, base_dir)
    return ingest_batch(spark, tables.curve_messages(), LookupSource.from_tables(tables), table,
                        rejects_path, segment_name(writer_id or unique_writer_id("backfill"), batch_id))


def batch_ingest_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill the whole landing table into a new cell table and read the versions back."""
    run = new_run_dir(spark, "backfill")
    table = CellTable(spark, f"{run}/cells")
    report = _ingest_into(spark, base_dir, table, f"{run}/rejects")
    return table.segment_versions(report.segment)


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill the landing table and read back the reject table written next to the cells."""
    run = new_run_dir(spark, "backfill")
    table = CellTable(spark, f"{run}/cells")
    _ingest_into(spark, base_dir, table, f"{run}/rejects")
    return read_rejects(spark, f"{run}/rejects")


def sink_upsert_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge a backfill of the landing table into a copy of ``cell_store``; read the current cells."""
    table = imported_table(spark, base_dir)
    _ingest_into(spark, base_dir, table, f"{table.path}-rejects")
    return table.current()


def compact_closed_months(spark: SparkSession, base_dir: str,
                          open_month: str = DEFAULT_OPEN_MONTH) -> DataFrame:
    """Compact a copy of ``cell_store`` below ``open_month`` and return the table afterwards."""
    table = imported_table(spark, base_dir)
    table.compact_closed_months(open_month)
    return table.versions().select(*CELL_COLUMNS)


def sink_bulk_load_cells(spark: SparkSession, base_dir: str, load_time=BULK_LOAD_TIME) -> DataFrame:
    """Bulk-load ``bulk_cells`` into a copy of ``cell_store`` and read back the loaded cells."""
    table, segment = imported_table(spark, base_dir), segment_name(unique_writer_id("bulk"), 0)
    table.bulk_load(MeterTables(spark, base_dir).bulk_cells(), load_time, segment=segment,
                    rejects_path=f"{table.path}-rejects")
    return latest_versions(table.segment_versions(segment))
