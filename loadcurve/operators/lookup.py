"""The point lookup: kind and measuring point -> meter, city, transformer area, day.

Built from the kind-tagged curve tables joined to the point and site
registries. The registries and the lookup are small compared with the
messages; the joins here run on them only, before any message is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.time import day_token, utc_date

LOOKUP_COLUMNS = ["kind", "point_id", "meter_id", "city_code", "tg_id", "day", "day_token"]


def join_point_lookup(headers: DataFrame, points: DataFrame, sites: DataFrame) -> DataFrame:
    """Inner equi-join of headers, points (point_id = mped_id) and sites (mp_id); repeats kept."""
    p = points.select("mped_id", "mp_id", "meter_id", "org_no")
    s = sites.select("mp_id", "tg_id")
    joined = headers.join(p, headers["point_id"] == p["mped_id"], "inner").join(s, "mp_id", "inner")
    return joined.select("kind", "point_id", "get_date", "mp_id", "meter_id", "org_no", "tg_id")


def derive_city_and_day(candidates: DataFrame) -> DataFrame:
    """City code (first five characters of org_no), UTC collection day and its ddMMyyy token."""
    day = utc_date(F.col("get_date"))
    return candidates.select(
        "kind", "point_id", "meter_id",
        F.substring("org_no", 1, 5).alias("city_code"),
        "tg_id",
        day.alias("day"),
        day_token(day).alias("day_token"),
    )


def distinct_lookup_rows(derived: DataFrame) -> DataFrame:
    """Distinct candidates with a meter, as the lookup query's DISTINCT gives them."""
    return derived.where(F.col("meter_id").isNotNull()).select(*LOOKUP_COLUMNS).distinct()


def latest_lookup_per_point(candidates: DataFrame) -> DataFrame:
    """One row per (kind, point_id): the greatest (day, meter_id, city_code, tg_id), nulls lowest."""
    best = F.max(F.struct("day", "meter_id", "city_code", "tg_id", "day_token")).alias("best")
    return candidates.where(F.col("meter_id").isNotNull()) \
        .groupBy("kind", "point_id").agg(best) \
        .select("kind", "point_id", "best.meter_id", "best.city_code", "best.tg_id", "best.day",
                "best.day_token")


def build_point_lookup(headers: DataFrame, points: DataFrame, sites: DataFrame,
                       only_points: DataFrame | None = None) -> DataFrame:
    """The lookup, optionally restricted to the (kind, point_id) pairs of ``only_points``.

    Restricting to a micro-batch's points keeps each rebuild proportional to
    the batch rather than to the growing curve tables.
    """
    if only_points is not None:
        keys = only_points.select("kind", "point_id").where(
            F.col("kind").isNotNull() & F.col("point_id").isNotNull()).distinct()
        headers = headers.join(keys, ["kind", "point_id"], "left_semi")
    return latest_lookup_per_point(derive_city_and_day(join_point_lookup(headers, points, sites)))
