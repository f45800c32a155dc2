"""From landed messages to parsed curves.

All per-record work happens in one projection (``parse_records``) so the
record is split once; later steps only read the derived columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions import records as R
from loadcurve.schemas import POSITION
from loadcurve.layouts import MIN_FIELDS


# With the file-row method, up to this many positions landed more than once are
# broadcast to drop the extra copies; beyond it the messages are shuffled instead.
MAX_BROADCAST_DUPLICATES = 1_000_000


def _file_row_identity(messages: DataFrame) -> DataFrame | None:
    """The messages with a file id and row index, when they come straight from files."""
    try:
        return messages.select("*", F.xxhash64("_metadata.file_path").alias("_file"),
                               F.col("_metadata.row_index").alias("_row"))
    except Exception:
        return None


def dedupe_messages(messages: DataFrame, method: str = "shuffle") -> DataFrame:
    """One row per (topic, kafka_partition, kafka_offset): a message landed twice counts once.

    ``shuffle`` (the default) shuffles the messages on their position and combines copies
    there; combining them before it as well would sort, and spill, whole file splits of
    messages for the few copies among them. ``file_rows`` suits very large landing tables with few
    repeated positions: copies at one position are identical, so it keeps the
    copy with the least (file, row); only positions and row identities are
    shuffled to find the repeated positions, those are staged, counted and
    broadcast, and other copies are dropped in the scan's own tasks, so message
    bodies never cross the network. It needs messages read straight from files
    and falls back to ``shuffle`` otherwise or when too many positions repeat.
    On small tables its extra staging job costs more than the shuffle it saves.
    """
    tagged = _file_row_identity(messages) if method == "file_rows" else None
    if tagged is None:
        return messages.repartition(*POSITION).dropDuplicates(POSITION)
    from loadcurve.session import stage_table
    repeated = tagged.select(*POSITION, "_file", "_row").groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("_copies"), F.min(F.struct("_file", "_row")).alias("_keep")) \
        .where(F.col("_copies") > 1) \
        .select(*POSITION, F.col("_keep._file").alias("_keep_file"), F.col("_keep._row").alias("_keep_row"))
    firsts = stage_table(repeated, "repeated-positions")
    if firsts.count() > MAX_BROADCAST_DUPLICATES:
        return messages.repartition(*POSITION).dropDuplicates(POSITION)
    joined = tagged.join(F.broadcast(firsts), POSITION, "left")
    keep = F.col("_keep_file").isNull() | \
        ((F.col("_file") == F.col("_keep_file")) & (F.col("_row") == F.col("_keep_row")))
    return spread_small_input(joined.where(keep).select(*messages.columns))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input read in fewer splits than the cluster has cores over all of them.

    Parsing and the 96-fold unpivot are CPU-heavy per message, so a small landing
    file read as one or two splits would otherwise run on one or two cores. A
    large input already has many splits and is left as it is (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def project_message_value(messages: DataFrame, dedupe: bool = True,
                          dedupe_method: str = "shuffle") -> DataFrame:
    """Text record with its source position and arrival time; the key is dropped."""
    df = dedupe_messages(messages, dedupe_method) if dedupe else messages
    return df.select(
        F.col("topic"),
        R.record_text(F.col("msg_value")).alias("record"),
        F.col("kafka_partition").alias("src_partition"),
        F.col("kafka_offset").alias("src_offset"),
        F.col("arrival_ts"),
    )


def is_empty_record(record) -> F.Column:
    return record.isNull() | (F.length(record) == 0)


def filter_empty_records(records: DataFrame) -> DataFrame:
    """Keep records with at least one character; white space and delimiters stay for later checks."""
    return records.where(~is_empty_record(F.col("record")))


def split_record_fields(records: DataFrame) -> DataFrame:
    """Pipe-delimited fields with trailing empty fields removed, and their count."""
    fields = R.record_fields(F.col("record"))
    return records.select("topic", "src_partition", "src_offset", fields.alias("fields"),
                          "record", "arrival_ts") \
        .withColumn("n_fields", F.size("fields"))


def filter_short_records(split: DataFrame) -> DataFrame:
    """Records with at least 96 fields, before any layout is applied."""
    return split.where(F.col("n_fields") >= MIN_FIELDS)


def classify_curve_kind(records: DataFrame) -> DataFrame:
    """The curve kind from the first marker found: power, voltage, current or null."""
    return records.withColumn("kind", R.curve_kind(F.col("record")))


def project_curve_header(classified: DataFrame) -> DataFrame:
    """Point id, measure code and readings by the kind's layout (readings null when truncated)."""
    kind, fields = F.col("kind"), F.col("fields")
    return classified.where(kind.isNotNull()).select(
        "topic", "src_partition", "src_offset", "kind",
        R.strict_long(F.get(fields, 0)).alias("point_id"),
        R.measure_code(kind, fields).alias("code"),
        R.readings(kind, fields).alias("readings"),
    )


def decode_measure_codes(curves: DataFrame) -> DataFrame:
    """Measure label per kind; unknown codes and current codes pass through unchanged."""
    return curves.withColumn("measure", R.decode_measure(F.col("kind"), F.col("code")))


def parse_records(records: DataFrame) -> DataFrame:
    """Every parse-time column of a record in one pass.

    Adds ``n_fields``, ``kind``, ``point_id``, ``code``, ``measure``, ``readings``
    and ``precheck``: the first reject reason that needs no lookup (``empty``,
    ``too_short``, ``unknown_kind``, ``bad_id``, ``truncated``) or null.
    """
    rec = F.col("record")
    fields = F.when(~is_empty_record(rec), R.record_fields(rec))
    staged = records.withColumn("_fields", fields)
    f = F.col("_fields")
    n = F.coalesce(F.size(f), F.lit(0))
    kind = R.curve_kind(rec)
    staged = staged.select(
        "*",
        n.alias("n_fields"),
        kind.alias("kind"),
        # Read without splitting the record, for callers that want no more than its point.
        R.strict_long(F.substring_index(rec, R.DELIMITER, 1)).alias("point_id"),
    )
    k = F.col("kind")
    precheck = (F.when(is_empty_record(rec), F.lit("empty"))
                .when(F.col("n_fields") < MIN_FIELDS, F.lit("too_short"))
                .when(k.isNull(), F.lit("unknown_kind"))
                .when(F.col("point_id").isNull(), F.lit("bad_id"))
                .when(F.col("n_fields") < R.fields_needed(k), F.lit("truncated")))
    code = R.measure_code(k, f)
    return staged.select(
        *[c for c in staged.columns if c != "_fields"],
        code.alias("code"),
        R.decode_measure(k, code).alias("measure"),
        R.readings(k, f).alias("readings"),
        R.record_day(k, f).alias("record_day"),
        precheck.alias("precheck"),
    )
