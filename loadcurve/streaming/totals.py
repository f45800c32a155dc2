"""Running totals kept as versioned Parquet tables, one version per micro-batch.

Version ``N`` is version ``N-1`` merged with batch ``N``'s partial totals. A
replayed batch recomputes its version from the previous one and overwrites it,
so restarts neither lose nor double-count. Each merge reads only the previous
totals (one row per key) and the batch, never the history of messages. Every
writer has versions of its own; the current totals are those of all writers.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.session import folder_names, path_exists

_PREFIX = "v="


@dataclass
class RunningTotals:
    spark: SparkSession
    path: str
    keys: list[str]
    sums: list[str] = field(default_factory=list)
    mins: list[str] = field(default_factory=list)
    maxs: list[str] = field(default_factory=list)
    writer: str = "default"

    def _version_path(self, version: int, writer: str | None = None) -> str:
        return f"{self.path}/writer={writer or self.writer}/{_PREFIX}{version:012d}"

    def _latest(self, writer: str, before: int | None = None) -> str | None:
        """The folder of a writer's latest complete version, or None."""
        for name in reversed(folder_names(self.spark, f"{self.path}/writer={writer}", _PREFIX)):
            folder = self._version_path(int(name), writer)
            if (before is None or int(name) < before) and path_exists(self.spark, f"{folder}/_SUCCESS"):
                return folder
        return None

    def _merge(self, df: DataFrame) -> DataFrame:
        aggs = [F.sum(c).alias(c) for c in self.sums] + [F.min(c).alias(c) for c in self.mins] + \
               [F.max(c).alias(c) for c in self.maxs]
        return df.groupBy(*self.keys).agg(*aggs)

    def update(self, batch_totals: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id``: the one before it merged with ``batch_totals``."""
        cols = self.keys + self.sums + self.mins + self.maxs
        merged = batch_totals.select(*cols)
        previous = self._version_path(batch_id - 1) if batch_id else None
        if previous and not path_exists(self.spark, f"{previous}/_SUCCESS"):
            previous = self._latest(self.writer, before=batch_id)  # totals were off for a while
        if previous:
            merged = self.spark.read.parquet(previous).select(*cols).unionByName(merged)
        self._merge(merged).write.mode("overwrite").parquet(self._version_path(batch_id))

    def current(self, schema=None) -> DataFrame:
        """The latest complete totals over all writers; empty when no batch has been counted."""
        latest = [self._latest(w) for w in folder_names(self.spark, self.path, "writer=")]
        found = [self.spark.read.parquet(path) for path in latest if path]
        if not found:
            if schema is None:
                raise ValueError("no totals written yet")
            return self.spark.createDataFrame([], schema)
        return self._merge(reduce(DataFrame.unionByName, found))
