"""Backfill ingest: conservation laws and idempotent reruns."""

import os
import tempfile

from pyspark.sql import functions as F

from loadcurve.plans.ingest import LookupSource, ingest_batch, read_rejects
from loadcurve.sinks.cells import CellTable, segment_name
from loadcurve.sources.tables import MeterTables


def _snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_laws_and_rerun(spark, data_dir):
    tables = MeterTables(spark, os.path.join(data_dir, "odd"))
    run = tempfile.mkdtemp(prefix="ingest-")
    table = CellTable(spark, f"{run}/cells")
    seg = segment_name("backfill", 0)
    report = ingest_batch(spark, tables.curve_messages(), LookupSource.from_tables(tables), table,
                          f"{run}/rejects", seg)
    distinct = tables.curve_messages().select("topic", "kafka_partition", "kafka_offset").distinct().count()
    rejected = read_rejects(spark, f"{run}/rejects")
    assert report.messages == distinct
    assert report.accepted + rejected.count() == distinct
    versions = table.versions()
    assert versions.count() == 96 * report.accepted
    first_cells, first_rejects = _snapshot(table.stored()), _snapshot(rejected)

    ingest_batch(spark, tables.curve_messages(), LookupSource.from_tables(tables), table,
                 f"{run}/rejects", seg)
    assert _snapshot(table.stored()) == first_cells
    assert _snapshot(read_rejects(spark, f"{run}/rejects")) == first_rejects


def test_second_writer_keeps_first_writers_output(spark, data_dir):
    tables = MeterTables(spark, os.path.join(data_dir, "sf0.001"))
    run = tempfile.mkdtemp(prefix="ingest-")
    table = CellTable(spark, f"{run}/cells")
    for writer in ("first", "second"):
        ingest_batch(spark, tables.curve_messages(), LookupSource.from_tables(tables), table,
                     f"{run}/rejects", segment_name(writer, 0))
    segments = {r[0] for r in table.stored().select(F.split("segment", "-")[0]).distinct().collect()}
    assert segments == {"first", "second"}
    assert table.versions().count() == table.stored().where(F.col("segment").startswith("first")).count()


def test_batch_restricted_lookups_match_the_full_lookup(spark, data_dir):
    from loadcurve.plans.ingest import classify_messages
    tables = MeterTables(spark, os.path.join(data_dir, "odd"))
    source = LookupSource.from_tables(tables)
    cols = ["topic", "src_partition", "src_offset", "outcome", "meter_id", "city_code", "tg_id", "day_token"]

    def rows(df):
        return sorted(map(repr, df.select(*cols).collect()))

    full = rows(classify_messages(tables.curve_messages(), source))
    pushed = classify_messages(tables.curve_messages(), source, restrict_lookup=True)
    joined = classify_messages(tables.curve_messages(), source, restrict_lookup=True, max_pushed_points=0)
    assert rows(pushed) == full == rows(joined)
    plan = pushed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedFilters: [In(id, [") == 3 and "PushedFilters: [In(mped_id, [" in plan


def test_copies_in_different_files_count_once(spark, data_dir):
    import tempfile as tf
    from loadcurve.operators.parse import dedupe_messages
    from loadcurve.schemas import MESSAGE_SCHEMA, POSITION
    source = MeterTables(spark, os.path.join(data_dir, "odd")).curve_messages()
    folder = tf.mkdtemp(prefix="landing-")
    # Every message written to three files; two of them repeat the whole table.
    for _ in range(3):
        source.repartition(2).write.mode("append").parquet(folder)
    landed = spark.read.schema(MESSAGE_SCHEMA).parquet(folder)
    expected = source.select(*POSITION).distinct().count()
    for method in ("shuffle", "file_rows"):
        deduped = dedupe_messages(landed, method)
        assert deduped.count() == expected
        assert deduped.select(*POSITION).distinct().count() == expected


def test_messages_are_not_sorted_before_the_shuffle(spark, data_dir):
    """Copies are few, so looking for them in each file split would sort all messages for nothing."""
    from loadcurve.operators.parse import dedupe_messages
    messages = MeterTables(spark, os.path.join(data_dir, "odd")).curve_messages()
    plan = dedupe_messages(messages)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange")
    assert "SortAggregate" in above and "Aggregate" not in below and "Sort " not in below
