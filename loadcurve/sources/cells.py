"""Reading the cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.sinks.cells import CellTable, conform_cells

__all__ = ["read_cell_versions", "conform_cells"]


def read_cell_versions(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """Every distinct stored version of a cell table folder, read with its explicit schema."""
    return CellTable(spark, path).versions(months)
