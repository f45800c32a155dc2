"""The cell table: cell versions in one Parquet table partitioned by month.

Layout: ``<path>/ym=<yyyyMM>/segment=<writer>-<batch>/part-*.parquet``.

Every write (a micro-batch, a backfill, a bulk load, an import) owns one
``segment`` and replaces only the (ym, segment) partitions it produces, with
dynamic partition overwrite. Writing the same batch again therefore replaces
its own files and adds nothing, and two writers never touch each other's
files. Readers resolve the current value of a cell with last-write-wins over
all versions, so the table behaves like a wide-column store whose column family
keeps one version, while history stays available until a month is compacted.

Routing is by arrival month. With broker-assigned arrival times the stream only
ever writes to the current month, so closed months can be compacted while it
runs. With producer-set times a late message can still target a closed month;
compaction only replaces the segments it has read, so a segment written at the
same time stays current beside the compacted one. Replaced segments are listed in
``<path>/_compactions`` and no longer read; a compacted segment is read once it is named there. If one of them is written again (a replayed
batch, a repeated import), the compaction is taken back first, so that nothing stays of
what the segment held before. Folders of replaced segments can be deleted once their
writers won't write them again.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from loadcurve.functions.time import year_month
from loadcurve.layouts import DEFAULT_FAMILY
from loadcurve.schemas import BULK_SCHEMA, CELL_COLUMNS, CELL_KEY, CELL_SCHEMA
from loadcurve.session import folder_names, new_run_dir, path_exists

STORED_SCHEMA = StructType(CELL_SCHEMA.fields + [StructField("segment", StringType())])
# True for versions that a later one of the same segment and cell overrides, else null.
SUPERSEDED = StructField("superseded", BooleanType())
REPLACED_SCHEMA = "ym string, segment string, replaced_by string"
COMPACTED = "compact"
_SEGMENT_RE = re.compile(r"^[A-Za-z0-9_.-]+$")
# Files per partition write; large batches are split into files of this many rows.
MAX_RECORDS_PER_FILE = 5_000_000
# A task writes up to this many months side by side; only rows beyond them are sorted first.
OPEN_MONTHS = 24
# Versions among which one task finds the current cells.
VERSIONS_PER_TASK = 500_000


def segment_name(writer_id: str, batch_id: int) -> str:
    """The partition value one write owns: writer id plus zero-padded batch id."""
    if not _SEGMENT_RE.match(writer_id):
        raise ValueError(f"writer id must match {_SEGMENT_RE.pattern}: {writer_id!r}")
    return f"{writer_id}-{int(batch_id):012d}"


def conform_cells(df: DataFrame) -> DataFrame:
    """Cast a cell-shaped DataFrame to the cell columns and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CELL_SCHEMA.fields])


@contextmanager
def _open_files(spark: SparkSession, count: int):
    """Let each task write up to ``count`` partitions side by side instead of sorting its rows by partition.

    Times are written as whole microseconds, which takes less time than the 12-byte form.
    """
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(count), "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@dataclass
class CellTable:
    spark: SparkSession
    path: str

    # -- writing -----------------------------------------------------------
    def write(self, cells: DataFrame, segment: str) -> None:
        """Replace this segment's partitions with ``cells``; other segments stay as they are.

        An empty input writes no partition. The table folder is created on first use.
        ``cells`` may say in a column ``superseded`` which of its versions are overridden
        by others of it; these are kept, but not read for the current cells.
        """
        self.reopen(segment)
        marks = F.col(SUPERSEDED.name) if SUPERSEDED.name in cells.columns else F.lit(None)
        out = cells.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CELL_SCHEMA.fields],
                           marks.cast("boolean").alias(SUPERSEDED.name), F.lit(segment).alias("segment"))
        with _open_files(cells.sparkSession, OPEN_MONTHS):
            (out.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
                .option("compression", "zstd")
                .partitionBy("ym", "segment")
                .parquet(self.path))

    def clear_months(self, segment: str, keep: set[str], schema: StructType = CELL_SCHEMA) -> None:
        """Empty this segment's partitions of all months but ``keep``.

        A batch that is ingested again may reach fewer months than its first attempt.
        """
        self.reopen(segment)
        for month in self.months():
            folder = f"{self.path}/ym={month}/segment={segment}"
            if month not in keep and path_exists(self.spark, folder):
                stored = StructType([f for f in schema.fields if f.name not in ("ym", "segment")])
                self.spark.createDataFrame([], stored).write.mode("overwrite").parquet(folder)

    def import_cells(self, cells: DataFrame, segment: str | None = None) -> None:
        """Copy existing cell versions (such as another store's export) into the table.

        Every import is a new segment unless one is named; a named one is replaced.
        """
        self.write(cells, segment or segment_name(unique_writer_id("import"), 0))

    def bulk_load(self, bulk: DataFrame, load_time, segment: str | None = None,
                  rejects_path: str | None = None) -> int:
        """Load caller-supplied cells with free-form keys, skipping parsing and lookup.

        Rows with a null value are rejected (written to ``rejects_path`` when
        given) and their number returned; empty values load. A null family
        becomes the default family, a null version time becomes ``load_time``.
        Keys, families, qualifiers and values are kept byte for byte. Every load is a
        new segment unless one is named; a named one is replaced.
        """
        segment = segment or segment_name(unique_writer_id("bulk"), 0)
        src = bulk.select(*[F.col(f.name).cast(f.dataType) for f in BULK_SCHEMA.fields])
        version_ts = F.coalesce(F.col("version_ts"), F.lit(load_time).cast("timestamp"))
        good = src.where(F.col("value").isNotNull()).select(
            year_month(version_ts).alias("ym"), "row_key",
            F.coalesce(F.col("family"), F.lit(DEFAULT_FAMILY)).alias("family"),
            "qualifier", "value", version_ts.alias("arrival_ts"),
            F.lit(None).cast("int").alias("src_partition"),
            F.lit(None).cast("bigint").alias("src_offset")).distinct()
        self.write(good, segment)
        bad = src.where(F.col("value").isNull())
        if rejects_path:
            bad.withColumn("reason", F.lit("null_value")).write.mode("overwrite").parquet(
                f"{rejects_path.rstrip('/')}/segment={segment}")
        return bad.count()

    # -- reading -----------------------------------------------------------
    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def stored(self, months: list[str] | None = None, superseded: bool = True) -> DataFrame:
        """Stored rows with their segment, without replaced ones. With ``months``, only those folders are listed.

        Without ``superseded``, versions are left out that another one of their segment overrides.
        """
        reader = self.spark.read.schema(StructType(STORED_SCHEMA.fields + [SUPERSEDED])).option("basePath", self.path)
        paths = [self.path] if months is None else [f"{self.path}/ym={m}" for m in months]
        paths = [p for p in paths if path_exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        rows = reader.parquet(*paths)
        if not superseded:
            rows = rows.where(F.col(SUPERSEDED.name).isNull())
        rows = rows.select(*STORED_SCHEMA.names)
        replacements = self._replacements()
        finished = sorted({into for _, _, into in replacements if into})
        rows = rows.where(~F.col("segment").startswith(COMPACTED) | F.col("segment").isin(finished))
        for month, segments in self._replaced(replacements).items():
            if months is None or month in months:
                rows = rows.where((F.col("ym") != month) | ~F.col("segment").isin(sorted(segments)))
        return rows

    def _replacements(self) -> list[tuple[str, str, str]]:
        """(month, segment, the compacted segment it went into); a compaction that was taken back went into ``""``."""
        if not path_exists(self.spark, f"{self.path}/_compactions"):
            return []
        return [tuple(row) for row in self.spark.read.schema(REPLACED_SCHEMA).parquet(f"{self.path}/_compactions").collect()]

    def _replace(self, rows: list[tuple[str, str, str]]) -> None:
        self.spark.createDataFrame(rows, REPLACED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/_compactions")

    @staticmethod
    def _replaced(rows: list[tuple[str, str, str]]) -> dict[str, set[str]]:
        """The segments that are no longer read, by month: those compacted, and compactions taken back."""
        undone = {(month, segment) for month, segment, into in rows if into == ""}
        found: dict[str, set[str]] = {}
        for month, segment, into in rows:
            if into == "" or (month, into) not in undone:
                found.setdefault(month, set()).add(segment)
        return found

    def reopen(self, segment: str) -> None:
        """Take back the compactions that a segment went into, so that it can be written again.

        The segments they replaced are read again instead, which gives the same current cells.
        """
        rows = self._replacements()
        undone = {(month, name) for month, name, into in rows if into == ""}
        taken, found = {(month, name) for month, name, _ in rows if name == segment}, []
        while taken:
            taken = {(month, into) for month, name, into in rows if (month, name) in taken and into} - undone
            undone |= taken
            found += sorted(taken)
        if found:
            self._replace([(month, name, "") for month, name in found])

    def versions(self, months: list[str] | None = None) -> DataFrame:
        """Every distinct stored version: a version written twice appears once.

        Each write stores a version at most once, so repeats can only come from
        two segments holding the same version (a replay by another writer, or an
        import overlapping an ingest); the distinct covers that case.
        """
        return self.stored(months).select(*CELL_COLUMNS).distinct()

    def current(self, months: list[str] | None = None, together: list[str] | None = None) -> DataFrame:
        """Current cells: last write wins per cell. Exact repeats of a version need no
        separate distinct, since they cannot change a maximum; one shuffle in all.
        Versions are dealt before they are sorted by cell, to as many tasks as keep each
        sort in memory. Cells whose keys differ in the clock only stay together, as they
        were written, which takes much less room in the shuffle.

        With ``together``, some of the key columns, cells equal in these come out in one
        partition, so that grouping by them afterwards needs no shuffle of its own.
        """
        from loadcurve.operators.cells import latest_versions
        versions = self.stored(months, superseded=False).select(*CELL_COLUMNS)
        tasks = 1 + versions.count() // VERSIONS_PER_TASK
        if together:
            return latest_versions(versions.repartition(tasks, *together))
        curve = F.xxhash64("ym", "family", "qualifier", F.regexp_replace("row_key", r"[0-9]{6}(\.[^.]*)$", "$1"))
        return latest_versions(versions.withColumn("_curve", curve).repartition(tasks, "_curve"), [*CELL_KEY, "_curve"])

    def segment_versions(self, segment: str) -> DataFrame:
        """The versions one write stored; unique by construction, so no distinct is needed."""
        return self.stored().where(F.col("segment") == segment).select(*CELL_COLUMNS)

    def months(self) -> list[str]:
        """Month partitions present, from the folder listing (no data is read)."""
        return folder_names(self.spark, self.path, "ym=")

    # -- maintenance -------------------------------------------------------
    def compact_closed_months(self, open_month: str) -> list[str]:
        """Keep only the current version of each cell in every month before ``open_month``.

        Each month's current cells are written as a new segment first; only then are the
        segments they came from listed as replaced. Stopped at any point, the table still
        gives the same current cells. Months that hold one compacted segment only are
        skipped. Returns the months compacted.
        """
        from loadcurve.operators.cells import latest_versions
        replacements, done = self._replacements(), []
        replaced, finished = self._replaced(replacements), {into for _, _, into in replacements}
        for month in (m for m in self.months() if m < open_month):
            live = {name for name in folder_names(self.spark, f"{self.path}/ym={month}", "segment=")
                    if not name.startswith(COMPACTED) or name in finished} - replaced.get(month, set())
            if not live or len(live) == 1 and next(iter(live)).startswith(COMPACTED):
                continue
            rows = self.stored([month], superseded=False).where(F.col("segment").isin(sorted(live)))
            compacted = segment_name(unique_writer_id(COMPACTED), 0)
            self.write(latest_versions(rows.select(*CELL_COLUMNS)), compacted)
            self._replace([(month, x, compacted) for x in sorted(live)])
            done.append(month)
        return done


def fresh_table(spark: SparkSession, label: str = "cells") -> CellTable:
    """A new, empty cell table in the shared folder."""
    return CellTable(spark, new_run_dir(spark, label))


def unique_writer_id(prefix: str = "w") -> str:
    return f"{prefix}{uuid.uuid4().hex[:10]}"
