"""Curve messages: the topic, or a landing folder holding a copy of it.

Both batch and streaming readers return the message columns
``topic, kafka_partition, kafka_offset, arrival_ts, msg_key, msg_value`` under a
declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadcurve.schemas import MESSAGE_SCHEMA


def _from_kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("arrival_ts"),
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))


def read_messages(spark: SparkSession, path: str, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Landed messages as a batch DataFrame."""
    return spark.read.schema(schema).parquet(path)


def read_message_stream(spark: SparkSession, *, topic: str | None = None, path: str | None = None,
                        schema: StructType | None = None, source_format: str = "parquet",
                        options: dict | None = None, max_files_per_trigger: int | None = None,
                        max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Messages as a streaming DataFrame.

    With ``source_format="kafka"`` the topic is required and ``options`` carry the
    broker settings; Kafka's columns are renamed to the message columns. Otherwise
    ``path`` names a landing folder of files with the message schema, and the
    schema is required.
    """
    opts = dict(options or {})
    if source_format == "kafka":
        if not topic:
            raise ValueError("a topic is required")
        reader = spark.readStream.format("kafka").option("subscribe", topic)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        for key, value in opts.items():
            reader = reader.option(key, value)
        return _from_kafka_columns(reader.load())
    if not path:
        raise ValueError("a landing folder is required")
    if schema is None:
        raise ValueError("a schema is required for a file-backed stream")
    reader = spark.readStream.format(source_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in opts.items():
        reader = reader.option(key, value)
    df = reader.load(path)
    if topic:
        df = df.where(F.col("topic") == topic)
    return df
