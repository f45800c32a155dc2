"""Declared schemas of the inputs and of the cell table."""

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("arrival_ts", TimestampType()),
    StructField("msg_key", BinaryType()),
    StructField("msg_value", BinaryType()),
])

POSITION = ["topic", "kafka_partition", "kafka_offset"]

# One stored version of one cell. ``ym`` names the month table it lives in.
CELL_COLUMNS = ["ym", "row_key", "family", "qualifier", "value", "arrival_ts",
                "src_partition", "src_offset"]
CELL_SCHEMA = StructType([
    StructField("ym", StringType()),
    StructField("row_key", StringType()),
    StructField("family", StringType()),
    StructField("qualifier", StringType()),
    StructField("value", StringType()),
    StructField("arrival_ts", TimestampType()),
    StructField("src_partition", IntegerType()),
    StructField("src_offset", LongType()),
])
CELL_KEY = ["ym", "row_key", "family", "qualifier"]
# Last write wins by this order, nulls lowest.
VERSION_ORDER = ["arrival_ts", "src_partition", "src_offset", "value"]

BULK_SCHEMA = StructType([
    StructField("row_key", StringType()),
    StructField("family", StringType()),
    StructField("qualifier", StringType()),
    StructField("value", StringType()),
    StructField("version_ts", TimestampType()),
])

HEADER_COLUMNS = ["kind", "point_id", "get_date", "code"]
