"""Jobs over the landed curve messages: validation, lookup, cells and curve reports.

Every function takes the Spark session and the folder holding the tables
(``<base_dir>/<table>.parquet``) and returns a DataFrame over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.time import day_token, slot_clock, slot_end
from loadcurve.layouts import ACCEPTED
from loadcurve.operators import parse as P
from loadcurve.operators import reports
from loadcurve.operators.cells import (build_cells, current_cells_from_curves, unpivot_curve_readings,
                                       winning_curves)
from loadcurve.operators.lookup import (build_point_lookup, derive_city_and_day,
                                        distinct_lookup_rows, join_point_lookup)
from loadcurve.operators.outcome import enriched_curves, record_outcomes
from loadcurve.plans.ingest import LookupSource, classify_messages
from loadcurve.sinks.cells import fresh_table, segment_name, unique_writer_id
from loadcurve.sources.tables import MeterTables


def _tables(spark: SparkSession, base_dir: str) -> MeterTables:
    return MeterTables(spark, base_dir)


def classified_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct landed message parsed, joined to the lookup and given its outcome."""
    tables = _tables(spark, base_dir)
    return classify_messages(tables.curve_messages(), LookupSource.from_tables(tables))


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.project_message_value(_tables(spark, base_dir).curve_messages())


# -- parsing steps ------------------------------------------------------------

def project_message_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct message as text with its position and arrival time; the key is dropped."""
    return _records(spark, base_dir).select("topic", "record", "src_partition", "src_offset",
                                            "arrival_ts")


def filter_empty_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with at least one character; white space and delimiters are kept for later checks."""
    return P.filter_empty_records(project_message_value(spark, base_dir))


def split_record_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each non-empty record's pipe-delimited fields, trailing empty fields removed, and their count."""
    return P.split_record_fields(filter_empty_records(spark, base_dir)) \
        .select("topic", "src_partition", "src_offset", "fields", "n_fields")


def _short_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.filter_short_records(P.split_record_fields(filter_empty_records(spark, base_dir)))


def filter_short_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with at least 96 fields, before any layout is applied."""
    return _short_filtered(spark, base_dir).select("topic", "src_partition", "src_offset", "record",
                                                   "n_fields")


def _kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.classify_curve_kind(_short_filtered(spark, base_dir))


def classify_curve_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curve kind of each long-enough record, from the first marker found."""
    return _kinds(spark, base_dir).select("topic", "src_partition", "src_offset", "kind")


def project_curve_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point id, measure code and the 96 readings of each classified record, by its layout."""
    return P.project_curve_header(_kinds(spark, base_dir))


def decode_measure_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measure label of each curve's code; unknown and current codes pass through."""
    return P.decode_measure_codes(project_curve_header(spark, base_dir)) \
        .select("topic", "src_partition", "src_offset", "kind", "code", "measure")


# -- lookup ---------------------------------------------------------------------

def source_jdbc_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three curve tables as one kind-tagged header source (read from files here)."""
    return _tables(spark, base_dir).curve_headers()


def _candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return join_point_lookup(t.curve_headers(), t.measure_points(), t.point_sites())


def join_point_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate (header, point, site) triple of the lookup join, repeats kept."""
    return _candidates(spark, base_dir)


def derive_city_and_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lookup candidate cut down to city code, UTC collection day and day token."""
    return derive_city_and_day(_candidates(spark, base_dir))


def distinct_lookup_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct candidates with a meter, per kind and point."""
    return distinct_lookup_rows(derive_city_and_day(_candidates(spark, base_dir)))


def point_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lookup: one meter, city, area and day per kind and point (greatest candidate wins)."""
    t = _tables(spark, base_dir)
    return build_point_lookup(t.curve_headers(), t.measure_points(), t.point_sites())


def area_meter_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meters per city and transformer area according to the lookup, with the points feeding each."""
    return reports.area_meter_roster(point_lookup(spark, base_dir))


def ambiguous_point_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points whose lookup chose among several distinct candidates."""
    return reports.ambiguous_point_lookups(distinct_lookup_rows_job(spark, base_dir))


def registry_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry defects per point: null or shared meter, missing or repeated site, null area, no curves."""
    t = _tables(spark, base_dir)
    return reports.registry_integrity_report(t.measure_points(), t.point_sites(), t.curve_headers())


# -- outcomes ---------------------------------------------------------------------

def classify_record_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct message with its kind, point id and outcome (accepted or first reject reason)."""
    return record_outcomes(classified_messages(spark, base_dir))


def ingest_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per curve kind and outcome: the data-quality summary of an ingest."""
    return classify_record_outcome(spark, base_dir).groupBy("kind", "outcome") \
        .agg(F.count(F.lit(1)).alias("messages"))


def ingest_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per UTC arrival day and outcome, to watch rejects and backlog."""
    return reports.ingest_daily_volume(classify_record_outcome(spark, base_dir))


def join_enrich_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and unmatched curves with their lookup columns (null when unmatched)."""
    return enriched_curves(classified_messages(spark, base_dir))


def unmatched_point_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points with unmatched curves, their message counts and the first broken link of the lookup."""
    t = _tables(spark, base_dir)
    return reports.unmatched_point_ids(classify_record_outcome(spark, base_dir), t.curve_headers(),
                                       t.measure_points(), t.point_sites())


def duplicate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record texts landed at two or more positions, with their arrival span."""
    return reports.duplicate_messages(_records(spark, base_dir))


def blank_reading_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blank, non-numeric and zero readings of each accepted curve."""
    return reports.blank_reading_counts(classified_messages(spark, base_dir))


def curve_resend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted curves per kind, point and measure, and how many distinct reading sequences they carried."""
    return reports.curve_resend_counts(classified_messages(spark, base_dir))


def arrival_month_vs_curve_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted messages by arrival month and lookup-day month."""
    return reports.arrival_month_vs_curve_month(classified_messages(spark, base_dir))


# -- readings and cells ---------------------------------------------------------

def unpivot_curve_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly 96 reading rows per accepted curve, text untouched."""
    acc = classified_messages(spark, base_dir).where(F.col("outcome") == ACCEPTED)
    return unpivot_curve_readings(acc, keep=["topic", "src_partition", "src_offset"])


def derive_slot_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clock text and typed end time of every reading slot."""
    acc = classified_messages(spark, base_dir).where(F.col("outcome") == ACCEPTED)
    slots = unpivot_curve_readings(acc, keep=["topic", "src_partition", "src_offset", "day"])
    return slots.select("topic", "src_partition", "src_offset", "slot",
                        slot_clock(F.col("slot")).alias("slot_clock"),
                        slot_end(F.col("day"), F.col("slot")).alias("slot_end"))


def cell_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cell versions a backfill of the whole landing table writes (not written here)."""
    return build_cells(classified_messages(spark, base_dir))


def current_cells(spark: SparkSession, base_dir: str, measures: list[str] | None = None) -> DataFrame:
    """Current cells a backfill of the landing table leaves, choosing latest curves before unpivoting."""
    return current_cells_from_curves(classified_messages(spark, base_dir), measures=measures)


def voltage_area_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest voltage reading per area, day, phase, meter and slot, across arrival months."""
    acc = classified_messages(spark, base_dir).where(
        (F.col("outcome") == ACCEPTED) & (F.col("kind") == "voltage"))
    group = ["city_code", "tg_id", "day_token", "measure", "meter_id"]
    chosen = winning_curves(acc.select(*group, "arrival_ts", "src_partition", "src_offset", "readings"),
                            group)
    slots = unpivot_curve_readings(chosen, keep=group + ["arrival_ts", "src_partition", "src_offset"])
    key = group + ["slot"]
    best = F.max(F.struct("arrival_ts", "src_partition", "src_offset", "value")).alias("_v")
    return slots.groupBy(*key).agg(best).select(
        "city_code", "tg_id", "day_token", "measure", "meter_id", "slot",
        slot_clock(F.col("slot")).alias("slot_clock"), F.col("_v.value").alias("value"))


def rebuild_daily_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cells read back as one 96-reading array per area, day, measure and meter."""
    return reports.rebuild_daily_curves(classified_messages(spark, base_dir))


def area_slot_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of current active-power readings over an area's meters for each quarter hour."""
    current = current_cells(spark, base_dir, measures=[reports.ACTIVE_POWER_MEASURE])
    return reports.area_slot_load(current)


def meter_daily_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active energy (kWh) and peak quarter-hour power per meter, from current cells."""
    current = current_cells(spark, base_dir, measures=[reports.ACTIVE_POWER_MEASURE])
    return reports.meter_daily_energy(current)


def voltage_daily_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest, highest and mean current voltage per meter, day and phase."""
    return reports.voltage_daily_extremes(current_cells(spark, base_dir, measures=reports.VOLTAGE_MEASURES))


def approx_voltage_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of current voltage per area, day and phase."""
    current = current_cells(spark, base_dir, measures=reports.VOLTAGE_MEASURES)
    return reports.approx_voltage_percentiles(current)


def approx_meters_per_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct meters writing to each city and area per month."""
    # All cells of a curve name the same month, area and meter, so its first one is enough.
    first = classified_messages(spark, base_dir).withColumn("readings", F.slice("readings", 1, 1))
    return reports.approx_meters_per_area(build_cells(first))


def cross_kind_cell_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells written by more than one curve kind (the kind is not part of the key)."""
    return reports.cross_kind_cell_collisions(classified_messages(spark, base_dir))


def backfill_with_record_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill a new cell table under each curve's own collection day and read the versions back.

    The lookup still supplies meter, city and area; the day token comes from the
    record's header date, falling back to the lookup day when that field is not a
    date. Written this way, curves of earlier days no longer overwrite later ones.
    """
    own_day = F.coalesce(day_token(F.col("record_day")), F.col("day_token"))
    table, segment = fresh_table(spark, "record-days"), segment_name(unique_writer_id("backfill"), 0)
    table.write(build_cells(classified_messages(spark, base_dir).withColumn("day_token", own_day)), segment)
    return table.segment_versions(segment)
