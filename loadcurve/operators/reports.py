"""Reports over outcomes, the lookup, the registries and the cell table.

Each function takes DataFrames and returns a DataFrame; none collects data.
Aggregates combine map-side before shuffling, so a point that sends a large
share of all messages is reduced per task before its group is merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.readings import is_numeric_reading, numeric_value
from loadcurve.functions.time import slot_end, token_date, utc_date, year_month
from loadcurve.layouts import ACCEPTED, DEFAULT_FAMILY, READINGS_PER_CURVE, VOLTAGE_CODES
from loadcurve.operators.cells import CURVE_KEY, CURVE_ORDER, keyed_curves, parse_row_keys, slot_key, winning_curves
from loadcurve.schemas import CELL_KEY, VERSION_ORDER

VOLTAGE_MEASURES = sorted(VOLTAGE_CODES.values())
ACTIVE_POWER_MEASURE = "PAP"


def _sorted_join(c: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(c)), ",")


# -- message and outcome reports ----------------------------------------------

def ingest_daily_volume(outcomes: DataFrame) -> DataFrame:
    """Messages per UTC arrival day and outcome."""
    return outcomes.groupBy(utc_date(F.col("arrival_ts")).alias("arrival_day"), "outcome") \
        .agg(F.count(F.lit(1)).alias("messages"))


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Record texts found at two or more distinct positions, with their arrival span.

    ``records`` holds one row per distinct position. Texts compare byte for byte.
    """
    return records.where(F.col("record").isNotNull() & (F.length("record") > 0)) \
        .groupBy("record").agg(F.count(F.lit(1)).alias("copies"),
                               F.min("arrival_ts").alias("first_arrival"),
                               F.max("arrival_ts").alias("last_arrival")) \
        .where(F.col("copies") >= 2)


def blank_reading_counts(classified: DataFrame) -> DataFrame:
    """Blank, non-numeric and zero readings of each accepted curve, counted on its array."""
    r = F.col("readings")
    blanks = F.size(F.filter(r, lambda x: x == ""))
    non_numeric = F.size(F.filter(r, lambda x: (x != "") & ~is_numeric_reading(x)))
    zeros = F.size(F.filter(r, lambda x: is_numeric_reading(x) & (x.cast("double") == 0)))
    return classified.where(F.col("outcome") == ACCEPTED).select(
        "topic", "src_partition", "src_offset", "meter_id", "measure",
        blanks.alias("blanks"), non_numeric.alias("non_numeric"), zeros.alias("zeros"))


def curve_resend_counts(classified: DataFrame) -> DataFrame:
    """Accepted curves per (kind, point, measure) and how many distinct reading sequences they carried.

    Readings never contain the delimiter, so joining a 96-reading array with it is
    an exact text identity for the sequence.
    """
    sequence = F.array_join(F.col("readings"), "|")
    return classified.where(F.col("outcome") == ACCEPTED) \
        .groupBy("kind", "point_id", "measure").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(sequence).alias("distinct_readings"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"))


def arrival_month_vs_curve_month(classified: DataFrame) -> DataFrame:
    """Accepted messages by arrival month and by month of the lookup day."""
    return classified.where(F.col("outcome") == ACCEPTED).groupBy(
        year_month(F.col("arrival_ts")).alias("ym"),
        F.date_format("day", "yyyyMM").alias("day_month")) \
        .agg(F.count(F.lit(1)).alias("messages"))


# -- lookup and registry reports -----------------------------------------------

def area_meter_roster(lookup: DataFrame) -> DataFrame:
    """Meters per city and transformer area per the lookup, with the points feeding each."""
    return lookup.groupBy("city_code", "tg_id", "meter_id").agg(
        F.count_distinct("kind", "point_id").alias("points"),
        _sorted_join(F.col("kind")).alias("kinds"))


def ambiguous_point_lookups(distinct_rows: DataFrame) -> DataFrame:
    """Points whose lookup had several distinct candidates."""
    return distinct_rows.groupBy("kind", "point_id").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("day").alias("days"),
        F.count_distinct("meter_id").alias("meters"),
        F.count_distinct("tg_id").alias("areas"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day")).where(F.col("candidates") >= 2)


def unmatched_point_ids(outcomes: DataFrame, headers: DataFrame, points: DataFrame,
                        sites: DataFrame) -> DataFrame:
    """Points with unmatched curves, and the first link of the lookup chain that is missing."""
    unmatched = outcomes.where(F.col("outcome") == "unmatched").groupBy("kind", "point_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"))
    has_header = headers.select("kind", "point_id").distinct().withColumn("_header", F.lit(True))
    site_ids = sites.select("mp_id").distinct().withColumn("_site", F.lit(True))
    point_info = points.join(site_ids, "mp_id", "left").groupBy("mped_id").agg(
        F.lit(True).alias("_point"),
        F.max(F.coalesce(F.col("_site"), F.lit(False))).alias("_site"),
        F.max(F.col("meter_id").isNotNull()).alias("_meter"))
    joined = unmatched.join(has_header, ["kind", "point_id"], "left") \
        .join(point_info, unmatched["point_id"] == point_info["mped_id"], "left")
    gap = (F.when(F.col("_header").isNull(), F.lit("no_header"))
           .when(F.col("_point").isNull(), F.lit("no_point"))
           .when(~F.col("_site"), F.lit("no_site"))
           .when(~F.col("_meter"), F.lit("null_meter")))
    return joined.select("kind", "point_id", "messages", "first_arrival", "last_arrival",
                         gap.alias("gap"))


def registry_integrity_report(points: DataFrame, sites: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per registry point and each defect that holds for it."""
    site_stats = sites.groupBy("mp_id").agg(
        F.count(F.lit(1)).alias("_sites"),
        F.max(F.col("tg_id").isNull()).alias("_null_area"))
    meter_use = points.where(F.col("meter_id").isNotNull()).groupBy("meter_id") \
        .agg(F.count_distinct("mped_id").alias("_uses"))
    curve_ids = headers.select(F.col("point_id").alias("mped_id")).distinct() \
        .withColumn("_curves", F.lit(True))
    ids = points.select("mped_id", "mp_id", "meter_id")
    # Points without a meter stay out of the meter join, which would gather them in one task.
    p = ids.join(meter_use, "meter_id") \
        .unionByName(ids.where(F.col("meter_id").isNull()), allowMissingColumns=True) \
        .join(site_stats, "mp_id", "left") \
        .join(curve_ids, "mped_id", "left")
    problems = F.array(
        F.when(F.col("meter_id").isNull(), F.lit("null_meter")),
        F.when(F.coalesce(F.col("_uses"), F.lit(0)) >= 2, F.lit("shared_meter")),
        F.when(F.col("_sites").isNull(), F.lit("no_site")),
        F.when(F.coalesce(F.col("_sites"), F.lit(0)) >= 2, F.lit("many_sites")),
        F.when(F.coalesce(F.col("_null_area"), F.lit(False)), F.lit("null_area")),
        F.when(F.col("_curves").isNull(), F.lit("no_curves")))
    return p.select("mped_id", F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("problem")) \
        .distinct()


# -- cell table reports ---------------------------------------------------------

def scan_cells(versions: DataFrame) -> DataFrame:
    """Every distinct stored version, in scan column order."""
    return versions.select("ym", "row_key", "arrival_ts", "family", "qualifier", "value",
                           "src_partition", "src_offset").distinct()


def overwritten_cells(versions: DataFrame) -> DataFrame:
    """Cells with two or more distinct versions, and whether the last write changed the reading."""
    distinct = versions.select(*CELL_KEY, *VERSION_ORDER).distinct()
    order = F.struct(*VERSION_ORDER)
    return distinct.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("value").alias("values"),
        F.min(order).alias("_first"), F.max(order).alias("_last")) \
        .where(F.col("versions") >= 2) \
        .select(*CELL_KEY, "versions", "values",
                F.col("_first.value").alias("first_value"), F.col("_last.value").alias("last_value"),
                (F.col("_first.value") != F.col("_last.value")).alias("changed"))


def cell_versions_per_month(versions: DataFrame) -> DataFrame:
    """Size of each month table: versions, current cells, wide rows, meters and write span."""
    distinct = versions.select(*CELL_KEY, *VERSION_ORDER).distinct()
    return distinct.groupBy("ym", "family").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("row_key", "qualifier").alias("cells"),
        F.count_distinct("row_key").alias("row_keys"),
        F.count_distinct("qualifier").alias("meters"),
        F.min("arrival_ts").alias("first_write"),
        F.max("arrival_ts").alias("last_write"))


def well_formed_cells(cells: DataFrame) -> DataFrame:
    """Cells whose keys parse, with city, area, day token, clock, slot and measure."""
    return parse_row_keys(cells).where(F.col("well_formed"))


def rebuild_daily_curves(classified: DataFrame) -> DataFrame:
    """One 96-reading array per (ym, city, area, day, measure, meter), as the current cells hold them.

    A curve writes all cells of its array, so the latest curve is the array; its cells are
    never unfolded. Curves sent at exactly the same position and time are merged slot by slot.
    """
    latest = winning_curves(keyed_curves(classified, [*CURVE_ORDER, "readings"]), CURVE_KEY)
    merged = F.expr("aggregate(slice(sent, 2, size(sent)), sent[0], (all, one) -> zip_with(all, one, (x, y) -> greatest(x, y)))")
    curves = latest.groupBy(*CURVE_KEY).agg(F.collect_list("readings").alias("sent")).select(
        "ym", "qualifier", slot_key(F.lit(0)).alias("row_key"), merged.alias("readings"))
    return well_formed_cells(curves).select("ym", "city_code", "tg_id", "day_token", "measure", F.col("qualifier").alias("meter_id"),
                                            "readings", F.size("readings").alias("slots_present"))


def area_slot_load(current: DataFrame) -> DataFrame:
    """Sum of current active-power readings over an area's meters for each quarter hour."""
    parsed = well_formed_cells(current).where(F.col("measure") == ACTIVE_POWER_MEASURE)
    v = numeric_value(F.col("value"))
    return parsed.groupBy("ym", "city_code", "tg_id", "day_token", "slot_clock").agg(
        F.count(v).alias("meters"),
        F.count(F.lit(1)).alias("cells"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("total_kw"))


def meter_daily_energy(current: DataFrame) -> DataFrame:
    """Daily active energy per meter from current active-power cells.

    Each numeric reading is the quarter hour's average power in kW, so it
    contributes a quarter of its value in kWh. Rows exist for meters with at
    least one numeric reading that day.
    """
    parsed = well_formed_cells(current).where(F.col("measure") == ACTIVE_POWER_MEASURE)
    v = numeric_value(F.col("value"))
    return parsed.withColumn("v", v).where(F.col("v").isNotNull()).groupBy(
        "ym", "city_code", "tg_id", "day_token", F.col("qualifier").alias("meter_id")).agg(
        F.count(F.lit(1)).alias("slots"),
        (F.sum("v") / 4).alias("kwh"),
        F.max("v").alias("peak_kw"))


def _numeric_voltage(current: DataFrame) -> DataFrame:
    parsed = well_formed_cells(current).where(F.col("measure").isin(*VOLTAGE_MEASURES))
    return parsed.withColumn("v", numeric_value(F.col("value"))).where(F.col("v").isNotNull())


def voltage_daily_extremes(current: DataFrame) -> DataFrame:
    """Lowest, highest and mean numeric voltage per meter, day and phase."""
    return _numeric_voltage(current).groupBy(
        "ym", "city_code", "tg_id", "day_token", "measure", F.col("qualifier").alias("meter_id")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("v").alias("min_v"), F.max("v").alias("max_v"), F.avg("v").alias("mean_v"))


def approx_voltage_percentiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per area, day and phase, from mergeable sketches."""
    pct = F.percentile_approx("v", [0.5, 0.95], accuracy)
    return _numeric_voltage(current).groupBy("city_code", "tg_id", "day_token", "measure").agg(
        F.count(F.lit(1)).alias("n"), pct.alias("_p")) \
        .select("city_code", "tg_id", "day_token", "measure", "n",
                F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def approx_meters_per_area(versions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct meters per month, city and area, from HyperLogLog++ sketches."""
    return well_formed_cells(versions).groupBy("ym", "city_code", "tg_id").agg(
        F.approx_count_distinct("qualifier", rsd).cast("bigint").alias("meters_est"))


def cross_kind_cell_collisions(classified: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Cells written by two or more curve kinds. Curves are grouped first; only shared keys are unfolded into cells."""
    shared = keyed_curves(classified, ["kind"]).groupBy(*CURVE_KEY).agg(
        _sorted_join(F.col("kind")).alias("kinds"), F.count(F.lit(1)).alias("versions")).where(F.col("kinds").contains(","))
    slots = shared.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(READINGS_PER_CURVE - 1))))
    return slots.select("ym", slot_key(F.col("slot")).alias("row_key"), F.lit(family).alias("family"), "qualifier", "kinds", "versions")


def _wall_clock(value) -> Column:
    """A timestamp without zone from text or a naive datetime, independent of any time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def cells_in_time_range(current: DataFrame, start, end) -> DataFrame:
    """Current cells whose slot ends in [start, end), decoding the day token inside each key."""
    parsed = well_formed_cells(current).where(F.col("slot").isNotNull())
    day = token_date(F.col("day_token"))
    ends = slot_end(day, F.col("slot"))
    lo = _wall_clock(start)
    hi = _wall_clock(end)
    return parsed.withColumn("slot_end", ends).where(
        F.col("slot_end").isNotNull() & (F.col("slot_end") >= lo) & (F.col("slot_end") < hi)) \
        .select("ym", "row_key", "family", "qualifier", "value", "slot_end")
