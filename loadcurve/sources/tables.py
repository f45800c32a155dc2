"""The metering database's tables, read from files (or any DataFrame source).

Only the columns the jobs use are selected, so Parquet scans read just those
columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.layouts import LAYOUTS


@dataclass
class MeterTables:
    """Access to the named tables of one dataset folder (``<base>/<name>.parquet``).

    Every accessor returns a fresh DataFrame, so a long-running stream that asks
    again sees the tables as they stand at that moment.
    """

    spark: SparkSession
    base_dir: str

    def path(self, name: str) -> str:
        return f"{self.base_dir.rstrip('/')}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """A glob matching exactly the table's file or folder, usable as a file-stream source."""
        path = self.path(name)
        return f"{path[:-1]}[{path[-1]}]"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def curve_messages(self) -> DataFrame:
        return self.table("curve_messages")

    def curve_table(self, kind: str) -> DataFrame:
        for layout in LAYOUTS:
            if layout.kind == kind:
                return self.table(layout.table)
        raise KeyError(kind)

    def measure_points(self) -> DataFrame:
        return self.table("measure_points").select("mped_id", "mp_id", "meter_id", "org_no")

    def point_sites(self) -> DataFrame:
        return self.table("point_sites").select("mp_id", "tg_id")

    def cell_store(self) -> DataFrame:
        return self.table("cell_store")

    def bulk_cells(self) -> DataFrame:
        return self.table("bulk_cells")

    def curve_headers(self) -> DataFrame:
        """The three curve tables as one header source tagged with the kind."""
        return curve_headers({layout.kind: self.curve_table(layout.kind) for layout in LAYOUTS})


def curve_headers(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the per-kind curve tables into (kind, point_id, get_date, code); repeats kept."""
    parts = []
    for layout in LAYOUTS:
        df = tables[layout.kind]
        parts.append(df.select(F.lit(layout.kind).alias("kind"),
                               F.col("id").cast("bigint").alias("point_id"),
                               F.col("get_date").cast("timestamp").alias("get_date"),
                               F.col(layout.code_column).cast("string").alias("code")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
