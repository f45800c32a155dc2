"""Watching for meters whose next daily curve is overdue.

The stream keeps when each meter's curve of each day arrived first. That is all the
reports depend on, and it is the same whatever order, batches or repeats the messages
come in. Each micro-batch adds a small table of its own; a replayed one replaces it.
Every ``MERGE_EVERY`` batches all tables are merged into one, so that a report reads few
files and a batch's cost hardly grows with the history.

Reports are drawn up when they are read: a meter that sends nothing more becomes
overdue as the messages of others move the time on, and a newer curve ends its report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadcurve.operators.cells import accepted
from loadcurve.plans.ingest import LookupSource, classify_messages
from loadcurve.session import folder_names, path_exists
from loadcurve.streaming.ingest import DEFAULT_TRIGGER_SECONDS, writer_id_for

LIMIT_DAYS = 3
MERGE_EVERY = 64
# ``seen`` is the latest arrival of any message, on a row without a meter.
ARRIVALS = "meter_id string, day date, arrived timestamp, seen timestamp"


def first_arrivals(classified: DataFrame) -> DataFrame:
    """When the first accepted curve of each meter and own day arrived, and the latest message of all."""
    curves = accepted(classified).where(F.col("record_day").isNotNull())
    days = curves.groupBy("meter_id", F.col("record_day").alias("day")).agg(F.min("arrival_ts").alias("arrived"))
    latest = classified.agg(F.max("arrival_ts").alias("seen")).where(F.col("seen").isNotNull())
    return days.unionByName(latest, allowMissingColumns=True)


def overdue_spans(arrivals: DataFrame, limit_days: int = LIMIT_DAYS) -> DataFrame:
    """Each meter's unbroken spans without a curve newer than ``limit_days``: meter_id, overdue_from, overdue_to, last_day.

    ``arrivals`` are rows as in ``ARRIVALS``; repeats count for nothing. A meter is overdue from
    ``limit_days`` after the midnight (UTC) that begins the newest day it has sent until a
    curve arrives that is new enough. ``overdue_to`` is null for spans that last at the latest
    arrival. Meters that never sent a dated curve are not watched.
    """
    meter = Window.partitionBy("meter_id").orderBy("arrived")
    newest = arrivals.where(F.col("meter_id").isNotNull()).groupBy("meter_id", "arrived").agg(F.max("day").alias("day"))
    earlier = F.max("day").over(meter.rowsBetween(Window.unboundedPreceding, -1))
    steps = newest.withColumn("earlier", earlier).where(F.col("earlier").isNull() | (F.col("day") > F.col("earlier")))
    due = F.timestamp_seconds((F.unix_date("day") + limit_days).cast("bigint") * 86_400)
    late = steps.select("meter_id", "day", "arrived", F.greatest("arrived", due).alias("since"), F.lead("arrived").over(meter).alias("until"))
    # One row: the end of the time that the stream has seen.
    end = arrivals.agg(F.max("seen").alias("end"))
    late = late.crossJoin(F.broadcast(end)).where(F.col("since") < F.coalesce("until", F.col("end") + F.expr("interval 1 microsecond")))
    # A newer curve that is itself too old does not end the span.
    late = late.withColumn("new", F.coalesce(F.lag("until").over(meter) != F.col("since"), F.lit(True)))
    spans = late.withColumn("span", F.count_if("new").over(meter)).groupBy("meter_id", "span").agg(
        F.min("since").alias("overdue_from"), F.max_by("until", "arrived").alias("overdue_to"), F.min("day").alias("last_day"))
    return spans.drop("span")


@dataclass
class OverdueWatch:
    """The arrivals that streams have stored under ``path``; every stream (writer) has a folder of its own."""

    spark: SparkSession
    path: str

    def _tables(self, writer: str, prefix: str) -> dict[int, str]:
        folder = f"{self.path}/writer={writer}"
        return {int(name): f"{folder}/{prefix}{name}" for name in folder_names(self.spark, folder, prefix)}

    def _current(self, writer: str, before: int | None = None) -> list[str]:
        """The last finished merge and all batches since, below batch ``before`` if it is given."""
        def within(batch: int) -> bool:
            return before is None or batch < before
        merges = (batch for batch in sorted(self._tables(writer, "merged="), reverse=True) if within(batch))
        last = next((b for b in merges if path_exists(self.spark, f"{self._tables(writer, 'merged=')[b]}/_SUCCESS")), None)
        found = [path for batch, path in self._tables(writer, "batch=").items() if within(batch) and (last is None or batch > last)]
        return found + ([] if last is None else [self._tables(writer, "merged=")[last]])

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], ARRIVALS)
        rows = self.spark.read.schema(ARRIVALS).parquet(*paths)
        return rows.groupBy("meter_id", "day").agg(F.min("arrived").alias("arrived"), F.max("seen").alias("seen"))

    def update(self, classified: DataFrame, writer: str, batch: int) -> None:
        """Store the arrivals of one micro-batch, in place of an earlier attempt at it."""
        folder = f"{self.path}/writer={writer}"
        first_arrivals(classified).write.mode("overwrite").parquet(f"{folder}/batch={batch:012d}")
        if batch and batch % MERGE_EVERY == 0:
            self._read(self._current(writer, before=batch)).write.mode("overwrite").parquet(f"{folder}/merged={batch - 1:012d}")

    def reports(self, limit_days: int = LIMIT_DAYS) -> DataFrame:
        """All overdue spans as of the latest message; those with a null ``overdue_to`` last."""
        writers = folder_names(self.spark, self.path, "writer=")
        return overdue_spans(self._read([path for writer in writers for path in self._current(writer)]), limit_days)


def start_overdue_watch(messages: DataFrame, lookup_source: LookupSource, watch: OverdueWatch, checkpoint: str, *,
                        trigger_seconds: int = DEFAULT_TRIGGER_SECONDS, available_now: bool = False) -> StreamingQuery:
    """Start watching a streaming message DataFrame; ``watch.reports()`` can be read at any time."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # A message landed twice arrived at the same time, so copies need not be dropped.
            found = classify_messages(batch, lookup_source, dedupe=False, restrict_lookup=True)
            watch.update(found, writer_id_for(batch.sparkSession, checkpoint), batch_id)
        finally:
            batch.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    return messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(**trigger).start()
