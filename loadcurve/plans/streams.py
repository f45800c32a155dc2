"""Streaming jobs over the landed curve topic.

Each job streams the landing table with ``availableNow`` (every message, then
stop) into fresh output folders under the shared folder, and returns what it
wrote, read back. In production the same functions run with a processing-time
trigger (every 8 seconds by default) on a Kafka topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loadcurve.operators.cells import group_wide_rows
from loadcurve.operators.parse import project_message_value
from loadcurve.plans.ingest import LookupSource
from loadcurve.schemas import MESSAGE_SCHEMA, POSITION
from loadcurve.session import new_run_dir
from loadcurve.sinks.cells import CellTable, conform_cells
from loadcurve.sinks.topics import publish_records
from loadcurve.sources.messages import read_message_stream
from loadcurve.sources.tables import MeterTables
from loadcurve.streaming.ingest import (MONTH_COUNTS_SCHEMA, REJECT_COUNTS_SCHEMA, UNMATCHED_SCHEMA,
                                        month_totals, reject_totals, start_ingest_stream,
                                        unmatched_totals)
from loadcurve.streaming.overdue import OverdueWatch, start_overdue_watch

TOPIC = "meter_curve_feed"

BATCH_REPORT_SCHEMA = StructType([
    StructField("batch_id", LongType()), StructField("messages", LongType()),
    StructField("accepted", LongType()), StructField("unmatched", LongType()),
    StructField("rejected", LongType()), StructField("lookup_points", LongType()),
    StructField("lookup_rows_bound", LongType())])


def run_ingest_stream(spark: SparkSession, base_dir: str, *, table: CellTable | None = None,
                      source: str | None = None, totals: bool = False, reports: bool = False,
                      max_files_per_trigger: int | None = None, lookup_source: LookupSource | None = None,
                      after_batch: Callable[[int], None] = lambda batch_id: None) -> tuple[str, CellTable]:
    """Stream the landing table (or ``source``) through the ingest until it is consumed."""
    run = new_run_dir(spark, "stream")
    tables = MeterTables(spark, base_dir)
    messages = read_message_stream(spark, path=source or tables.stream_path("curve_messages"),
                                   schema=MESSAGE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    table = table or CellTable(spark, f"{run}/cells")

    def report(batch_id, rep):
        after_batch(batch_id)
        if not reports:
            return
        rows = [(batch_id, rep.messages, rep.accepted, rep.outcomes.get("unmatched", 0),
                 rep.messages - rep.accepted, rep.lookup.get("lookup_points"),
                 rep.lookup.get("lookup_rows_bound"))]
        spark.createDataFrame(rows, BATCH_REPORT_SCHEMA).coalesce(1).write.mode("overwrite") \
            .parquet(f"{run}/batches/batch={batch_id:012d}")

    query = start_ingest_stream(messages, lookup_source or LookupSource.from_tables(tables), table, f"{run}/rejects",
                                f"{run}/checkpoint", available_now=True,
                                totals_dir=f"{run}/totals" if totals else None, on_batch=report)
    query.awaitTermination()
    return run, table


def stream_ingest_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landing table through the ingest and return the table's current cells."""
    _, table = run_ingest_stream(spark, base_dir)
    return table.current()


def stream_wide_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landing table through the ingest and read the table as wide rows."""
    _, table = run_ingest_stream(spark, base_dir)
    return group_wide_rows(table.current(together=["ym", "row_key", "family"]))


def stream_upsert_existing_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream into a table that already holds ``cell_store``; earlier writers' versions stay."""
    table = CellTable(spark, new_run_dir(spark, "existing-store"))
    table.import_cells(conform_cells(MeterTables(spark, base_dir).cell_store()))
    run_ingest_stream(spark, base_dir, table=table)
    return table.current()


def stream_reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running rejected-message counts per kind and reason, as left after the stream."""
    run, _ = run_ingest_stream(spark, base_dir, totals=True)
    return reject_totals(spark, f"{run}/totals/rejects").current(REJECT_COUNTS_SCHEMA)


def stream_cells_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running accepted-message and cell-version counts per month table."""
    run, _ = run_ingest_stream(spark, base_dir, totals=True)
    return month_totals(spark, f"{run}/totals/months").current(MONTH_COUNTS_SCHEMA)


def stream_unmatched_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running watch list of points whose curves find no meter in the lookup."""
    run, _ = run_ingest_stream(spark, base_dir, totals=True)
    return unmatched_totals(spark, f"{run}/totals/unmatched").current(UNMATCHED_SCHEMA)


def stream_overdue_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every span in which a meter's next daily curve was overdue, as left after the stream."""
    run, tables = new_run_dir(spark, "overdue"), MeterTables(spark, base_dir)
    watch = OverdueWatch(spark, f"{run}/arrivals")
    messages = read_message_stream(spark, path=tables.stream_path("curve_messages"), schema=MESSAGE_SCHEMA)
    start_overdue_watch(messages, LookupSource.from_tables(tables), watch, f"{run}/checkpoint", available_now=True).awaitTermination()
    return watch.reports()


def stream_lookup_refresh(spark: SparkSession, base_dir: str, **stream) -> DataFrame:
    """Per-batch report of a stream whose lookup is rebuilt from the tables for every batch:
    messages and outcomes, the points the lookup was rebuilt for, and its proven row bound.
    ``stream`` are settings of ``run_ingest_stream``, such as another source or lookup."""
    run, _ = run_ingest_stream(spark, base_dir, reports=True, **stream)
    return spark.read.schema(BATCH_REPORT_SCHEMA).parquet(f"{run}/batches").select(*BATCH_REPORT_SCHEMA.names)


def source_message_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing table read as a stream and landed again, one row per position."""
    run = new_run_dir(spark, "messages")
    tables = MeterTables(spark, base_dir)
    stream = read_message_stream(spark, path=tables.stream_path("curve_messages"), schema=MESSAGE_SCHEMA)
    query = (stream.dropDuplicates(POSITION).writeStream.format("parquet")
             .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True)
             .start(f"{run}/landed"))
    query.awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{run}/landed")


def landed_in_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed message once, in the order of arrival.

    Copies of a message are equal, so they lie side by side once sorted and need no shuffle of their own.
    """
    order = ["arrival_ts", "kafka_partition", "kafka_offset", "topic"]
    return MeterTables(spark, base_dir).curve_messages().orderBy(*order).dropDuplicates(order).sortWithinPartitions(*order)


def _publish_landed(spark: SparkSession, base_dir: str, folder: str) -> None:
    # In the order of their arrival, so that a corrected curve stays later than the one it replaces.
    records = project_message_value(landed_in_order(spark, base_dir), dedupe=False)
    publish_records(records.where(F.col("record").isNotNull()).select(F.col("record").alias("value")),
                    TOPIC, folder=folder)


def sink_publish_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every landed record text to a fresh topic folder; return what a reader receives."""
    folder = f"{new_run_dir(spark, 'topic')}/{TOPIC}"
    _publish_landed(spark, base_dir, folder)
    published = spark.read.schema(MESSAGE_SCHEMA).parquet(folder)
    return published.select(F.col("msg_key").alias("key"), F.col("msg_value").cast("string").alias("value"))


def publish_and_reingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish landed records to a topic folder, stream-ingest it into a fresh table, return current cells."""
    folder = f"{new_run_dir(spark, 'topic')}/{TOPIC}"
    _publish_landed(spark, base_dir, folder)
    _, table = run_ingest_stream(spark, base_dir, source=folder)
    return table.current()
