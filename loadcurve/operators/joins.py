"""Joining records to the lookup without letting one hot point stall a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The lookup is broadcast only up to this many rows (about 100 bytes each).
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
# Buckets a hot (kind, point_id) is spread over when the lookup is too large to broadcast.
DEFAULT_SALT_BUCKETS = 32


def join_by_point(records: DataFrame, lookup: DataFrame, how: str = "left",
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                  salt_buckets: int = DEFAULT_SALT_BUCKETS,
                  lookup_rows_bound: int | None = None) -> DataFrame:
    """Join records to a lookup that holds at most one row per (kind, point_id).

    The lookup is broadcast only under a proven size: ``lookup_rows_bound`` when
    the caller has one (for example three kinds times the point registry's row
    count), otherwise the lookup's counted rows. Broadcasting never shuffles the
    records. Above ``max_broadcast_rows`` both sides are salted: each record
    picks one of ``salt_buckets`` buckets from its message position and the
    lookup is copied into every bucket, so a point that sends a large share of
    all messages is spread over many tasks.
    """
    rows = lookup_rows_bound if lookup_rows_bound is not None else lookup.count()
    if rows <= max_broadcast_rows:
        return records.join(F.broadcast(lookup), ["kind", "point_id"], how)
    salt = F.pmod(F.xxhash64("topic", "src_partition", "src_offset"), F.lit(salt_buckets))
    salted = records.withColumn("_salt", salt.cast("int"))
    spread = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted.join(spread, ["kind", "point_id", "_salt"], how).drop("_salt")
