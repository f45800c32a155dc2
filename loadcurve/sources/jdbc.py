"""The curve tables and registries over a database connection.

Each table is read in parallel ranges of its numeric id, so no single task
pulls a whole table; the bounds come from one pushed-down ``min``/``max`` query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.layouts import LAYOUTS
from loadcurve.sources.tables import curve_headers


def read_ranged(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                properties: dict | None = None) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of ``column``."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    lo, hi = (bounds[0], bounds[1]) if bounds else (None, None)
    if lo is None or hi is None or lo == hi:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=props)


def read_curve_headers_jdbc(spark: SparkSession, url: str, num_partitions: int = 8,
                            properties: dict | None = None,
                            table_names: dict[str, str] | None = None) -> DataFrame:
    """The three curve tables as one kind-tagged header source, read by id range."""
    names = table_names or {layout.kind: layout.table for layout in LAYOUTS}
    tables = {kind: read_ranged(spark, url, name, "id", num_partitions, properties)
              for kind, name in names.items()}
    return curve_headers(tables)
