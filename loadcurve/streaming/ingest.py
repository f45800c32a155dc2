"""The streaming curve ingest.

Messages are read as a stream, deduplicated by position with Spark's state
store (a message landed twice counts once, even across micro-batches), and
each micro-batch is ingested with the same transformations as a backfill:
the point lookup is rebuilt from the database tables as they stand at that
batch (restricted to the batch's points), rejects are quarantined, and cell
versions are written to the batch's own segment of the month-partitioned cell
table. The segment is named by the writer id and the batch id, so a replayed
batch overwrites its own output and a stream started on a new checkpoint gets
a new writer id and never touches earlier output.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from loadcurve.functions.time import year_month
from loadcurve.layouts import ACCEPTED, DEFAULT_FAMILY, READINGS_PER_CURVE
from loadcurve.plans.ingest import IngestReport, LookupSource, ingest_batch
from loadcurve.schemas import POSITION
from loadcurve.sinks.cells import CellTable, segment_name
from loadcurve.streaming.totals import RunningTotals

DEFAULT_TRIGGER_SECONDS = 8

REJECT_COUNTS_SCHEMA = StructType([StructField("kind", StringType()), StructField("reason", StringType()),
                                   StructField("messages", LongType())])
MONTH_COUNTS_SCHEMA = StructType([StructField("ym", StringType()), StructField("messages", LongType()),
                                  StructField("versions", LongType())])
UNMATCHED_SCHEMA = StructType([StructField("kind", StringType()), StructField("point_id", LongType()),
                               StructField("messages", LongType()),
                               StructField("first_arrival", TimestampType()),
                               StructField("last_arrival", TimestampType())])


def writer_id_for(spark, checkpoint: str) -> str:
    """A writer id from the query id that Spark keeps in the checkpoint: the same after
    restarts, and new when a fresh checkpoint takes the place of an old one."""
    return "s" + json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"].replace("-", "")


def reject_totals(spark, path: str, writer: str = "default") -> RunningTotals:
    return RunningTotals(spark, path, ["kind", "reason"], sums=["messages"], writer=writer)


def month_totals(spark, path: str, writer: str = "default") -> RunningTotals:
    return RunningTotals(spark, path, ["ym"], sums=["messages", "versions"], writer=writer)


def unmatched_totals(spark, path: str, writer: str = "default") -> RunningTotals:
    return RunningTotals(spark, path, ["kind", "point_id"], sums=["messages"],
                         mins=["first_arrival"], maxs=["last_arrival"], writer=writer)


def _update_totals(classified: DataFrame, totals_dir: str, batch_id: int, writer: str) -> None:
    spark = classified.sparkSession
    rejected = classified.where(F.col("outcome") != ACCEPTED)
    reject_totals(spark, f"{totals_dir}/rejects", writer).update(
        rejected.groupBy("kind", F.col("outcome").alias("reason")).agg(F.count(F.lit(1)).alias("messages")),
        batch_id)
    month_totals(spark, f"{totals_dir}/months", writer).update(
        classified.where(F.col("outcome") == ACCEPTED)
        .groupBy(year_month(F.col("arrival_ts")).alias("ym"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .withColumn("versions", F.col("messages") * READINGS_PER_CURVE), batch_id)
    unmatched_totals(spark, f"{totals_dir}/unmatched", writer).update(
        classified.where(F.col("outcome") == "unmatched").groupBy("kind", "point_id").agg(
            F.count(F.lit(1)).alias("messages"), F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival")), batch_id)


def start_ingest_stream(messages: DataFrame, lookup_source: LookupSource, cells: CellTable,
                        rejects_path: str, checkpoint: str, *, writer_id: str | None = None,
                        trigger_seconds: int = DEFAULT_TRIGGER_SECONDS, available_now: bool = False,
                        family: str = DEFAULT_FAMILY, restrict_lookup: bool = True,
                        dedupe_across_batches: bool = True, totals_dir: str | None = None,
                        on_batch: Callable[[int, IngestReport], None] | None = None,
                        query_name: str | None = None) -> StreamingQuery:
    """Start the ingest on a streaming message DataFrame and return the running query.

    ``dedupe_across_batches`` keeps every seen position in the state store so a
    copy landed in a later batch is dropped; a Kafka source, whose positions are
    unique, can turn it off to keep no state. With ``totals_dir``, running
    reject, month and unmatched-point totals are updated after every batch.
    ``on_batch`` runs after each batch's writes, between batches, so table
    maintenance such as compacting closed months belongs there.
    """
    stream = messages.dropDuplicates(POSITION) if dedupe_across_batches else messages

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        writer = writer_id or writer_id_for(spark, checkpoint)
        batch = batch.persist()
        try:
            hook = (lambda c: _update_totals(c, totals_dir, batch_id, writer)) if totals_dir else None
            # Positions are already unique when the state store removed repeats.
            report = ingest_batch(spark, batch, lookup_source, cells, rejects_path,
                                  segment_name(writer, batch_id), family=family,
                                  dedupe=not dedupe_across_batches,
                                  restrict_lookup=restrict_lookup, on_classified=hook)
        finally:
            batch.unpersist()
        if on_batch is not None:
            on_batch(batch_id, report)

    writer_stream = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        writer_stream = writer_stream.queryName(query_name)
    if available_now:
        writer_stream = writer_stream.trigger(availableNow=True)
    else:
        writer_stream = writer_stream.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer_stream.start()
