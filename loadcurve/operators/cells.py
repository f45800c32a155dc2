"""Quarter-hour readings, cell versions and the current state of the cell table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loadcurve.functions.keys import parse_row_key
from loadcurve.functions.records import DELIMITER
from loadcurve.functions.time import slot_clock, slot_end, year_month
from loadcurve.layouts import ACCEPTED, DEFAULT_FAMILY
from loadcurve.schemas import CELL_COLUMNS, CELL_KEY, VERSION_ORDER
from loadcurve.session import stage_table

CURVE_ORDER = ["arrival_ts", "src_partition", "src_offset"]


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == ACCEPTED)


def unpivot_curve_readings(curves: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Exactly 96 rows per curve, one per slot, reading text untouched."""
    cols = keep if keep is not None else [c for c in curves.columns if c != "readings"]
    # Accepted curves always hold 96 readings, so the outer form yields the same rows;
    # unlike the inner form it adds no inferred filter that Catalyst would push below
    # the parse projection (which would split each record again).
    return curves.select(*cols, F.posexplode_outer("readings").alias("slot", "value"))


def derive_slot_time(readings: DataFrame, day_col: str = "day") -> DataFrame:
    """Clock text (001500 .. 240000) and typed end of each slot's quarter hour."""
    return readings.withColumn("slot_clock", slot_clock(F.col("slot"))) \
        .withColumn("slot_end", slot_end(F.col(day_col), F.col("slot")))


def route_by_month(df: DataFrame, ts_col: str = "arrival_ts") -> DataFrame:
    """Add ``ym``: the calendar month (UTC) of the arrival time, which names the month table.

    Routing by arrival rather than by the reading's day sends new writes to the
    current month (always, when the broker assigns arrival times), which is what
    lets closed months be compacted.
    """
    return df.withColumn("ym", year_month(F.col(ts_col)))


def key_parts(city_code: Column, tg_id: Column, day_token: Column, measure: Column):
    """The parts of a row key around the slot clock: ``city.area.<day token>`` and ``.measure``."""
    null = F.lit("null")
    prefix = F.concat(F.coalesce(city_code, null), F.lit("."), F.coalesce(tg_id, null), F.lit("."),
                      F.coalesce(day_token, null))
    suffix = F.concat(F.lit("."), F.coalesce(measure, null))
    return prefix, suffix


def build_cells(classified: DataFrame, family: str = DEFAULT_FAMILY,
                extra: list[str] | None = None) -> DataFrame:
    """Cell versions of the accepted curves: 96 per curve.

    The row key is city, area, day token plus slot clock, and measure; the
    qualifier is the meter and the version is routed to the month of its arrival.
    Everything shared by a curve's 96 cells (month, key prefix and suffix) is
    computed once per curve before the unpivot.
    """
    extra = list(extra or [])
    prefix, suffix = key_parts(F.col("city_code"), F.col("tg_id"), F.col("day_token"), F.col("measure"))
    curves = route_by_month(accepted(classified).select(
        prefix.alias("_prefix"), suffix.alias("_suffix"), F.col("meter_id").alias("qualifier"),
        "arrival_ts", "src_partition", "src_offset", "readings", *extra))
    exploded = unpivot_curve_readings(curves, keep=[c for c in curves.columns if c != "readings"])
    key = F.concat("_prefix", slot_clock(F.col("slot")), "_suffix")
    return exploded.select("ym", key.alias("row_key"), F.lit(family).alias("family"), "qualifier",
                           "value", "arrival_ts", "src_partition", "src_offset", *extra)


def mark_superseded(classified: DataFrame, tasks: int) -> DataFrame:
    """Accepted curves, dealt to ``tasks`` tasks, with ``superseded``: true if a later one writes the same cells.

    Every curve writes all 96 cells of its month, key and meter, so only the last sent
    one of these can hold current cells. Otherwise ``superseded`` is null.
    Readings are fields of a record, so they are dealt as its text, which is shorter than an array;
    they may also come as that text.
    """
    readings = F.col("readings") if classified.schema["readings"].dataType == StringType() else F.array_join("readings", DELIMITER)
    same = ["ym", "city_code", "tg_id", "day_token", "measure", "meter_id"]
    curves = route_by_month(accepted(classified).select(*same[1:], *CURVE_ORDER, "outcome",
                                                        readings.alias("readings")))
    later = Window.partitionBy(*same).orderBy(*[F.desc(c) for c in CURVE_ORDER])
    return curves.repartition(tasks, *same).withColumn("superseded", F.when(F.rank().over(later) > 1, True)) \
        .withColumn("readings", F.split("readings", r"\|", -1))


def latest_versions(versions: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Last write wins: per cell, the greatest (arrival_ts, src_partition, src_offset, value).

    Nulls are lowest and text compares by code point. Exact repeats of a version
    collapse naturally. The aggregate combines map-side before the shuffle.
    """
    key = key or CELL_KEY
    order = [c for c in VERSION_ORDER]
    best = F.max(F.struct(*order)).alias("_v")
    return versions.groupBy(*key).agg(best).select(*key, *[F.col(f"_v.{c}").alias(c) for c in order]) \
        .select(*[c for c in CELL_COLUMNS if c in key or c in order])


def group_wide_rows(current: DataFrame) -> DataFrame:
    """One sparse row per (ym, row_key, family): qualifier -> value for every current cell."""
    entries = F.array_sort(F.collect_list(F.struct("qualifier", "value")))
    return current.groupBy("ym", "row_key", "family") \
        .agg(F.map_from_entries(entries).alias("cells")) \
        .withColumn("entries", F.size("cells"))


def parse_row_keys(keys: DataFrame, key_col: str = "row_key") -> DataFrame:
    """City, area, day token, clock, slot and measure recovered from each row key."""
    parts = parse_row_key(F.col(key_col))
    return keys.select("*", *[c.alias(name) for name, c in parts.items()])


def key_positions(current: DataFrame) -> DataFrame:
    """1-based position of each cell within its month in key order, as a full scan returns them.

    Rows are range-partitioned and sorted by (ym, row_key, family, qualifier);
    Spark compares strings as unsigned bytes, which is the table's key order.
    A position is then the rows before it in earlier partitions of the same
    month plus its place in its own partition; the per-partition counts form a
    table no larger than partitions x months. No month is gathered into one task.
    """
    ordered = current.orderBy("ym", "row_key", "family", "qualifier") \
        .withColumn("_id", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_id", 33)) \
        .withColumn("_idx", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    # Staged once, so the ids are fixed and the sort is not repeated for the counts.
    ordered = stage_table(ordered, "key-order")
    stats = ordered.groupBy("ym", "_part").agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("ym").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    pos = F.col("_offset") + (F.col("_idx") - F.col("_first")) + 1
    # The statistics hold one row per (month, range partition): bounded by the number
    # of sort partitions times months, whatever the data size, so they are broadcast.
    return ordered.join(F.broadcast(stats.select("ym", "_part", "_first", "_offset")), ["ym", "_part"]) \
        .withColumn("pos", pos.cast("bigint")) \
        .drop("_id", "_part", "_idx", "_first", "_offset")


def winning_curves(curves: DataFrame, group: list[str], order: list[str] | None = None,
                   stage: bool = True) -> DataFrame:
    """The curves holding the greatest ``order`` within each ``group`` (ties all kept).

    Every accepted curve writes all 96 slots of its group at once, so the latest
    version of any of those cells comes from a latest curve. Choosing curves
    first moves one row per message through the shuffle instead of 96 per
    version. The group maximum is combined map-side, and the curves are matched
    back on their group *and* their own position, so a group holding a large
    share of all messages is still spread over many tasks. Group columns may be
    null; they are matched null-safely. With ``stage`` the curves are written
    once to the shared folder so both sides of the match read them instead of
    recomputing them.
    """
    order = order or CURVE_ORDER
    if stage:
        curves = stage_table(curves, "curves")
    best = F.max(F.struct(*order)).alias("_w")
    winners = curves.groupBy(*group).agg(best) \
        .select(*group, *[F.col(f"_w.{c}").alias(c) for c in order])
    a, b = curves.alias("_a"), winners.alias("_b")
    cond = [F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")) for c in group] + \
        [F.col(f"_a.{c}") == F.col(f"_b.{c}") for c in order]
    return a.join(b, cond, "left_semi")


CURVE_KEY = ["ym", "_prefix", "_suffix", "qualifier"]


def keyed_curves(classified: DataFrame, keep: list[str], measures: list[str] | None = None) -> DataFrame:
    """Accepted curves with what their 96 cells have in common: month, parts of the row key around the clock, and meter.

    With ``measures``, only curves of those; a well-formed key's last part is exactly its
    curve's measure, so this drops whole keys only.
    """
    acc = accepted(classified)
    if measures is not None:
        acc = acc.where(F.col("measure").isin(*measures))
    prefix, suffix = key_parts(F.col("city_code"), F.col("tg_id"), F.col("day_token"), F.col("measure"))
    return acc.select(year_month(F.col("arrival_ts")).alias("ym"), prefix.alias("_prefix"),
                      suffix.alias("_suffix"), F.col("meter_id").alias("qualifier"), *keep)


def slot_key(slot: Column) -> Column:
    """The row key of a slot's cell of a keyed curve."""
    return F.concat("_prefix", slot_clock(slot), "_suffix")


def current_cells_from_curves(classified: DataFrame, family: str = DEFAULT_FAMILY,
                              measures: list[str] | None = None) -> DataFrame:
    """Current cells of the accepted curves, as last-write-wins over their cell versions gives them."""
    chosen = winning_curves(keyed_curves(classified, [*CURVE_ORDER, "readings"], measures), CURVE_KEY)
    slots = chosen.select(*CURVE_KEY, *CURVE_ORDER, F.posexplode_outer("readings").alias("slot", "value"))
    cells = slots.select("ym", slot_key(F.col("slot")).alias("row_key"),
                         F.lit(family).alias("family"), "qualifier", "value", *CURVE_ORDER)
    return latest_versions(cells)
