"""Ingest of curve messages into the cell table, shared by backfill and streaming.

One pass: deduplicate positions, parse every record once, build the point
lookup, classify outcomes with a single join (before the 96-fold unpivot),
then write rejected messages and cell versions. Both writes go to the
segment that belongs to this batch, so a rerun or replay replaces its own
output and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from loadcurve.functions.records import DELIMITER
from loadcurve.functions.time import year_month
from loadcurve.layouts import ACCEPTED, DEFAULT_FAMILY, KINDS
from loadcurve.operators.cells import build_cells, mark_superseded
from loadcurve.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from loadcurve.operators.lookup import build_point_lookup
from loadcurve.operators.outcome import classify_outcomes, rejects
from loadcurve.operators.parse import parse_records, project_message_value
from loadcurve.session import folder_names, path_exists
from loadcurve.sinks.cells import CellTable

REJECT_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("arrival_ts", TimestampType()),
    StructField("record", StringType()),
    StructField("reason", StringType()),
    StructField("ym", StringType()),
    StructField("segment", StringType()),
])
REJECT_POSITION = ["topic", "kafka_partition", "kafka_offset"]
# Positions of messages taken out of a reject table lie beside its months, one folder per run.
RECOVERED = "_recovered/run="


@dataclass
class LookupSource:
    """Where the lookup's inputs come from. Each call reads them afresh."""

    headers: Callable[[], DataFrame]
    points: Callable[[], DataFrame]
    sites: Callable[[], DataFrame]

    @classmethod
    def from_tables(cls, tables) -> "LookupSource":
        """The lookup inputs read from files (``MeterTables``)."""
        return cls(tables.curve_headers, tables.measure_points, tables.point_sites)

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, properties: dict | None = None,
                  num_partitions: int = 8, points_table: str = "measure_points",
                  sites_table: str = "point_sites") -> "LookupSource":
        """The lookup inputs read from the metering database, each table in parallel id ranges.

        Filters on the point id (such as a micro-batch's pushed id list) become part
        of the database query.
        """
        from loadcurve.sources.jdbc import read_curve_headers_jdbc, read_ranged
        return cls(
            lambda: read_curve_headers_jdbc(spark, url, num_partitions, properties),
            lambda: read_ranged(spark, url, points_table, "mped_id", num_partitions, properties)
            .select("mped_id", "mp_id", "meter_id", "org_no"),
            lambda: read_ranged(spark, url, sites_table, "mp_id", num_partitions, properties)
            .select("mp_id", "tg_id"))


# A micro-batch touching at most this many points pushes their ids into the
# lookup's reads (``id IN (...)``: a WHERE clause over JDBC, row-group pruning
# on Parquet); larger batches restrict the lookup with a distributed semi-join.
MAX_PUSHED_POINTS = 10_000
# Curves whose cells one task writes, 96 for each.
CURVES_PER_TASK = 20_000


def classify_messages(messages: DataFrame, lookup_source: LookupSource, dedupe: bool = True,
                      restrict_lookup: bool = False,
                      max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      max_pushed_points: int = MAX_PUSHED_POINTS,
                      dedupe_method: str = "shuffle", stats: dict | None = None) -> DataFrame:
    """Every distinct message parsed and settled: accepted or its first reject reason.

    With ``restrict_lookup`` (micro-batches), the lookup is built only for the
    points the batch mentions, so each rebuild costs in proportion to the batch.
    ``stats``, when given, receives the lookup's proven row bound and, for a
    restricted lookup, the number of points it was rebuilt for.
    """
    parsed = parse_records(project_message_value(messages, dedupe=dedupe, dedupe_method=dedupe_method))
    return settle_records(parsed, lookup_source, restrict_lookup, max_broadcast_rows, max_pushed_points, stats)


def settle_records(parsed: DataFrame, lookup_source: LookupSource, restrict_lookup: bool = False,
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, max_pushed_points: int = MAX_PUSHED_POINTS,
                   stats: dict | None = None) -> DataFrame:
    """Parsed records joined to the lookup as it stands now, with their outcome."""
    headers, points, sites = lookup_source.headers(), lookup_source.points(), lookup_source.sites()
    # The lookup has one row per kind and point at most, so the points bound its size.
    only = None
    if restrict_lookup:
        ids = parsed.where(F.col("kind").isNotNull() & F.col("point_id").isNotNull()) \
            .select("point_id").distinct()
        # At most one more id than can be pushed is fetched: enough to decide.
        wanted = [r[0] for r in ids.limit(max_pushed_points + 1).collect()]
        if len(wanted) <= max_pushed_points:
            bound = len(KINDS) * len(wanted)
            headers = headers.where(F.col("point_id").isin(wanted))
            points = points.where(F.col("mped_id").isin(wanted))
        else:
            bound = len(KINDS) * ids.count()
            only = parsed
    else:
        bound = len(KINDS) * points.count()  # Parquet answers this from file footers
    if stats is not None:
        stats["lookup_rows_bound"] = bound
        if restrict_lookup:
            stats["lookup_points"] = bound // len(KINDS)
    lookup = build_point_lookup(headers, points, sites, only_points=only)
    return classify_outcomes(parsed, lookup, max_broadcast_rows=max_broadcast_rows,
                             lookup_rows_bound=bound)


def write_rejects(spark: SparkSession, classified: DataFrame, path: str, segment: str) -> None:
    """Rejected messages, partitioned like the cells by arrival month and segment."""
    out = rejects(classified).withColumn("ym", year_month(F.col("arrival_ts"))) \
        .withColumn("segment", F.lit(segment))
    # Rejects are few, so they are gathered by month instead of leaving small files from every task.
    (out.hint("rebalance", "ym").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("ym", "segment").parquet(path))


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Distinct rejected messages of a reject table, without those recovered since."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], REJECT_SCHEMA).drop("ym", "segment")
    rows = spark.read.schema(REJECT_SCHEMA).parquet(path).drop("ym", "segment") \
        .dropDuplicates(REJECT_POSITION)
    recovered = [f"{path}/{RECOVERED}{name}" for name in finished_recoveries(spark, path)]
    if recovered:
        rows = rows.join(spark.read.parquet(*recovered), REJECT_POSITION, "left_anti").select(*rows.columns)
    return rows


def finished_recoveries(spark: SparkSession, path: str) -> list[str]:
    """The runs whose recovered messages are no longer in the reject table."""
    folder, prefix = RECOVERED.split("/")
    return [name for name in folder_names(spark, f"{path}/{folder}", prefix) if path_exists(spark, f"{path}/{RECOVERED}{name}/_SUCCESS")]


@dataclass
class IngestReport:
    segment: str
    outcomes: dict[str, int] = field(default_factory=dict)
    lookup: dict[str, int] = field(default_factory=dict)

    @property
    def messages(self) -> int:
        return sum(self.outcomes.values())

    @property
    def accepted(self) -> int:
        return self.outcomes.get("accepted", 0)


def ingest_batch(spark: SparkSession, messages: DataFrame, lookup_source: LookupSource,
                 cells: CellTable, rejects_path: str, segment: str,
                 family: str = DEFAULT_FAMILY, dedupe: bool = True, restrict_lookup: bool = False,
                 max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                 on_classified: Callable[[DataFrame], None] | None = None) -> IngestReport:
    """Classify ``messages``, write rejects and cell versions, and report the outcome counts.

    The classified batch is persisted once so that the two writes, the count and
    ``on_classified`` (for running totals) share one parse and one join. Nothing
    is written for a batch without rejects or without cells.
    """
    lookup_stats: dict[str, int] = {}
    classified = classify_messages(messages, lookup_source, dedupe=dedupe,
                                   restrict_lookup=restrict_lookup,
                                   max_broadcast_rows=max_broadcast_rows, stats=lookup_stats)
    # Rejects need the record text and cells need the readings, never both: keep
    # one per row so the cached batch holds each message's text about once. An array
    # of 96 short texts would take several times the room of their text.
    is_accepted = F.col("outcome") == ACCEPTED
    classified = classified.withColumn("record", F.when(~is_accepted, F.col("record"))) \
        .withColumn("readings", F.when(is_accepted, F.array_join("readings", DELIMITER)))
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts: dict[str, int] = {}
        months: dict[bool, set[str]] = {True: set(), False: set()}
        for r in classified.groupBy("outcome", year_month(F.col("arrival_ts")).alias("ym")).count().collect():
            counts[r["outcome"]] = counts.get(r["outcome"], 0) + r["count"]
            months[r["outcome"] == ACCEPTED].add(r["ym"])
        # An earlier attempt at this batch may have reached other months, with another lookup.
        rejected = CellTable(spark, rejects_path)
        rejected.clear_months(segment, months[False], REJECT_SCHEMA)
        cells.clear_months(segment, months[True])
        if months[False]:
            write_rejects(spark, classified, rejects_path, segment)
        if months[True]:
            curves = mark_superseded(classified, 1 + counts[ACCEPTED] // CURVES_PER_TASK)
            cells.write(build_cells(curves, family=family, extra=["superseded"]), segment)
        if on_classified is not None:
            on_classified(classified)
    finally:
        classified.unpersist()
    return IngestReport(segment, counts, lookup_stats)
