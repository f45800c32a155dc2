"""Outcome of every message: accepted, or the first reject reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.layouts import ACCEPTED
from loadcurve.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, join_by_point
from loadcurve.operators.lookup import LOOKUP_COLUMNS


def classify_outcomes(parsed: DataFrame, lookup: DataFrame,
                      max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      lookup_rows_bound: int | None = None) -> DataFrame:
    """Left-join parsed records to the lookup and settle each outcome.

    The join happens before any reading is unpivoted, so it moves one row per
    message, not 96.
    """
    look = lookup.select(*LOOKUP_COLUMNS).withColumn("_matched", F.lit(True))
    joined = join_by_point(parsed, look, "left", max_broadcast_rows=max_broadcast_rows,
                           lookup_rows_bound=lookup_rows_bound)
    outcome = F.coalesce(F.col("precheck"),
                         F.when(F.col("_matched").isNull(), F.lit("unmatched")),
                         F.lit(ACCEPTED))
    return joined.withColumn("outcome", outcome).drop("_matched")


def record_outcomes(classified: DataFrame) -> DataFrame:
    """The per-message outcome report."""
    return classified.select(
        "topic", F.col("src_partition").alias("kafka_partition"),
        F.col("src_offset").alias("kafka_offset"), "arrival_ts", "kind", "point_id", "outcome")


def rejects(classified: DataFrame) -> DataFrame:
    """Messages the ingest refuses, with their record text and reason."""
    return classified.where(F.col("outcome") != ACCEPTED).select(
        "topic", F.col("src_partition").alias("kafka_partition"),
        F.col("src_offset").alias("kafka_offset"), "arrival_ts", "record",
        F.col("outcome").alias("reason"))


def enriched_curves(classified: DataFrame) -> DataFrame:
    """Accepted and unmatched messages with their lookup columns (null when unmatched)."""
    return classified.where(F.col("outcome").isin(ACCEPTED, "unmatched")).select(
        "topic", "src_partition", "src_offset", "arrival_ts", "kind", "point_id", "measure",
        "meter_id", "city_code", "tg_id", "day", "day_token")


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Messages per (kind, outcome); ``outcomes`` holds one row per distinct message."""
    return outcomes.groupBy("kind", "outcome").agg(F.count(F.lit(1)).alias("messages"))
