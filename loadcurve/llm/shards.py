"""Writing a table as equal shards along a Hilbert curve, so that filters skip files.

Each metadata column is cut into bins of about equally many rows. A row's bins are
its place in a grid, and the Hilbert curve through the grid is the order of the rows:
neighbours on the curve are close in every column, so each file of a run covers a
small range of all of them, and Parquet's minimum and maximum per column rule out
most files whichever of the columns a query filters on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_run_dir

SHARDS = 8
# Bins per column are 2 to this power.
BITS = 5


def hilbert_index(places: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of grid coordinates below ``2 ** bits``.

    Works down from the coarsest bit: the halves of the grid in which a point lies are
    read as a Gray code, and the finer coordinates are mirrored or exchanged so that
    the curve enters and leaves each half at neighbouring cells.
    """
    x = places.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & lower)
            x[0] ^= np.where(upper, lower, swap)
            if axis:
                x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            index = index << 1 | x[axis] >> bit & 1
    return index


def _number(docs: DataFrame, name: str) -> Column:
    """A column as a number in the same order; of strings, the first six bytes count."""
    if isinstance(docs.schema[name].dataType, T.NumericType):
        return F.col(name).cast("double")
    head = F.substring(F.encode(F.col(name).cast("string"), "UTF-8"), 1, 6)
    return F.conv(F.rpad(F.hex(head), 12, "0"), 16, 10).cast("double")


def curve_position(docs: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """A column with each row's position on the curve; null values share the lowest bin."""
    numbers = [_number(docs, name) for name in columns]
    cuts = [k / (1 << bits) for k in range(1, 1 << bits)]
    bounds = docs.select(*(F.percentile_approx(number, cuts, 1000).alias(str(k)) for k, number in enumerate(numbers))).first()
    bins = []
    for number, bound in zip(numbers, bounds):
        limits = F.array(*map(F.lit, sorted(set(bound or [])))).cast("array<double>")
        bins.append(F.when(number.isNull(), 0).otherwise(F.size(F.filter(limits, lambda limit, number=number: limit < number))))

    @F.pandas_udf("long")
    def place(grid: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(grid.to_numpy(), bits))

    return place(F.struct(*(x.alias(f"c{k}") for k, x in enumerate(bins))))


def write_shards(docs: DataFrame, path: str, columns: list[str], order: list[str], shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Write ``docs`` to ``path`` in folders ``shard=0`` and so on, and return it read back.

    Rows are sorted by curve position, then by the short columns in ``order``. Shards are
    runs of this order whose row counts differ by at most one; ``slot`` is a row's
    place in its shard, from 0. Fewer rows than shards leave the last shards empty.
    Nulls are in order like other values; repeated rows take places of their own.
    Columns of ``docs`` called ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    # The driver samples these keys, so they end with a hash instead of long values.
    keys = ["_curve", *order, "_hash"]
    placed = docs.withColumns({"_hash": F.xxhash64(*docs.columns), "_curve": curve_position(docs, columns, bits)})
    ordered = placed.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    # Written before ranks are read off it, so a repeated task cannot deal rows anew.
    staged = new_run_dir(spark, "curve-order")
    ordered.write.option("compression", "zstd").parquet(staged)
    ordered = spark.read.schema(ordered.schema).parquet(staged)
    # One row per partition says how many rows come before it, so it is small enough to go to every task.
    ordered = ordered.withColumn("_part", F.shiftright("_at", 33))
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = sizes.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_first"))
    total = sizes.agg(F.sum("_rows")).first()[0] or 0
    ordered = ordered.join(F.broadcast(before), "_part")
    rank = F.col("_first") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    # Shard s holds the ranks from ceil(s * total / shards) on.
    shard = F.expr(f"cast(_rank * {shards} div {max(1, total)} as int)")
    start = F.expr(f"(cast(shard as long) * {total} + {shards - 1}) div {shards}")
    final = ordered.withColumn("_rank", rank).withColumn("shard", shard).withColumn("slot", F.col("_rank") - start)
    final = final.drop("_rank", "_at", "_curve", "_hash", "_part", "_first")
    final.write.option("compression", "zstd").partitionBy("shard").parquet(path)
    schema = T.StructType([*(x for x in final.schema if x.name != "shard"), T.StructField("shard", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)
