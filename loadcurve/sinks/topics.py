"""Publishing record texts as keyless messages.

To Kafka, values go out through Spark's Kafka writer and the broker assigns
positions and times. To a landing folder (readable by the message stream
reader), each writing task acts as one topic partition: offsets continue after
the highest offset already in the folder, so repeated publishes never reuse a
position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.schemas import MESSAGE_SCHEMA
from loadcurve.session import path_exists

_ROW_INDEX_BITS = 33


def next_offset(spark: SparkSession, folder: str, topic: str) -> int:
    """One past the highest offset of ``topic`` in a landing folder (0 when empty)."""
    if not path_exists(spark, folder):
        return 0
    top = spark.read.schema(MESSAGE_SCHEMA).parquet(folder).where(F.col("topic") == topic) \
        .agg(F.max("kafka_offset")).first()[0]
    return 0 if top is None else int(top) + 1


def publish_records(values: DataFrame, topic: str, *, folder: str | None = None,
                    kafka_options: dict | None = None, publish_time=None) -> None:
    """Publish ``values.value`` (text) as keyless messages to ``topic``.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) the messages go
    to Kafka; otherwise they are appended to ``folder`` with the message schema.
    """
    spark = values.sparkSession
    if kafka_options is not None:
        out = values.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        writer = out.write.format("kafka").option("topic", topic)
        for key, val in kafka_options.items():
            writer = writer.option(key, val)
        writer.save()
        return
    if folder is None:
        raise ValueError("either kafka_options or a folder is required")
    base = next_offset(spark, folder, topic)
    ts = F.current_timestamp() if publish_time is None else F.lit(publish_time).cast("timestamp")
    row_index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_INDEX_BITS) - 1))
    out = values.select(
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("kafka_partition"),
        (F.lit(base) + row_index).alias("kafka_offset"),
        ts.alias("arrival_ts"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("value").cast("binary").alias("msg_value"))
    out.write.mode("append").parquet(folder)
