"""Streaming ingest: batch boundaries, restarts, replays, new checkpoints and lookup refresh."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from loadcurve.operators.cells import latest_versions
from loadcurve.plans import curves_sql
from loadcurve.plans.ingest import LookupSource
from loadcurve.schemas import MESSAGE_SCHEMA
from loadcurve.sinks.cells import CellTable
from loadcurve.sources.messages import read_message_stream
from loadcurve.sources.tables import MeterTables
from loadcurve.streaming.ingest import (REJECT_COUNTS_SCHEMA, reject_totals, start_ingest_stream)
from tests.compare import diff, duck


def _land_in_parts(spark, source, folder, parts, first, count):
    """Write parts [first, first + count) of ``source`` as separate files of a landing folder."""
    df = source.withColumn("_part", F.pmod(F.xxhash64("kafka_offset", "kafka_partition", "arrival_ts"),
                                           F.lit(parts)))
    for i in range(first, first + count):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _run(spark, folder, tables, table, run, checkpoint, **kw):
    stream = read_message_stream(spark, path=folder, schema=MESSAGE_SCHEMA, max_files_per_trigger=1)
    q = start_ingest_stream(stream, LookupSource.from_tables(tables), table, f"{run}/rejects", checkpoint,
                            available_now=True, totals_dir=f"{run}/totals", **kw)
    q.awaitTermination()
    return q


def test_stream_equals_batch_across_restart_and_replay(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    tables = MeterTables(spark, base)
    run = tempfile.mkdtemp(prefix="stream-")
    folder, checkpoint = f"{run}/landing", f"{run}/checkpoint"
    table = CellTable(spark, f"{run}/cells")
    source = tables.curve_messages()
    _land_in_parts(spark, source, folder, 4, 0, 2)
    _run(spark, folder, tables, table, run, checkpoint)
    _land_in_parts(spark, source, folder, 4, 2, 2)
    _run(spark, folder, tables, table, run, checkpoint)
    commits = sorted(os.listdir(f"{checkpoint}/commits"), key=lambda n: (len(n), n))
    assert len([c for c in commits if c.isdigit()]) >= 4
    before = sorted(tuple(r) for r in table.stored().collect())

    # Forget that the last batch was committed, so the restart replays it.
    last = [c for c in commits if c.isdigit()][-1]
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    _run(spark, folder, tables, table, run, checkpoint)
    assert sorted(tuple(r) for r in table.stored().collect()) == before

    con = duck(base)
    only_a, only_b, _, _ = diff(latest_versions(table.versions()), con, curves_sql.STREAM_INGEST_CURVES)
    assert not only_a and not only_b
    counts = reject_totals(spark, f"{run}/totals/rejects").current(REJECT_COUNTS_SCHEMA)
    only_a, only_b, _, _ = diff(counts, con, curves_sql.STREAM_REJECT_COUNTS)
    assert not only_a and not only_b

    # A second stream on a new checkpoint writes its own segments and removes nothing.
    _run(spark, folder, tables, table, f"{run}/second", f"{run}/checkpoint2")
    stored = table.stored()
    writers = stored.select(F.split("segment", "-")[0].alias("w")).distinct().count()
    assert writers == 2
    assert set(before) <= {tuple(r) for r in stored.collect()}
    only_a, only_b, _, _ = diff(latest_versions(table.versions()), con, curves_sql.STREAM_INGEST_CURVES)
    assert not only_a and not only_b


def _tables_folder(spark, folder, with_point):
    """A tiny curve table and registry, made up for the test."""
    utc = dt.timezone.utc
    spark.createDataFrame([(1, dt.datetime(2026, 3, 1, tzinfo=utc), "1")],
                          "id bigint, get_date timestamp, phase_flag string") \
        .write.mode("overwrite").parquet(f"{folder}/voltage_curve_days.parquet")
    for name, col in (("power_curve_days", "data_type"), ("current_curve_days", "phase_flag")):
        spark.createDataFrame([], f"id bigint, get_date timestamp, {col} string") \
            .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    points = [(1, 10, "3100000000001", "4310301", "addr", "01")] if with_point else \
        [(2, 20, "3100000000002", "4310301", "addr", "01")]
    spark.createDataFrame(points, "mped_id bigint, mp_id bigint, meter_id string, org_no string, "
                                  "install_addr string, status_code string") \
        .write.mode("overwrite").parquet(f"{folder}/measure_points.parquet")
    spark.createDataFrame([(10, "7100000000000001", "site")], "mp_id bigint, tg_id string, mp_name string") \
        .write.mode("overwrite").parquet(f"{folder}/point_sites.parquet")


def test_registry_change_shows_in_next_batch(spark):
    run = tempfile.mkdtemp(prefix="refresh-")
    folder = f"{run}/tables"
    _tables_folder(spark, folder, with_point=False)
    tables = MeterTables(spark, folder)
    # A made-up voltage curve for point 1.
    text = "|".join(["1", "e_mp_vol_curve1", "1", "0", "0", "0", "0"] + ["230.00"] * 96)
    utc = dt.timezone.utc

    def land(offset):
        spark.createDataFrame([("feed", 0, offset, dt.datetime(2026, 3, 2, tzinfo=utc), None, text.encode())],
                              MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/landing")

    reports = {}
    table = CellTable(spark, f"{run}/cells")

    def go():
        stream = read_message_stream(spark, path=f"{run}/landing", schema=MESSAGE_SCHEMA,
                                     max_files_per_trigger=1)
        start_ingest_stream(stream, LookupSource.from_tables(tables), table, f"{run}/rejects",
                            f"{run}/checkpoint", available_now=True,
                            on_batch=lambda b, r: reports.__setitem__(b, r)).awaitTermination()

    land(0)
    go()
    _tables_folder(spark, folder, with_point=True)
    land(1)
    go()
    assert reports[0].outcomes == {"unmatched": 1}
    assert reports[1].outcomes == {"accepted": 1}
    assert table.versions().count() == 96


def test_message_stream_resumes_and_publishing_never_reuses_positions(spark, data_dir):
    from loadcurve.schemas import POSITION
    from loadcurve.sinks.topics import publish_records
    base = os.path.join(data_dir, "sf0.001")
    tables = MeterTables(spark, base)
    run = tempfile.mkdtemp(prefix="messages-")
    folder = f"{run}/landing"
    source = tables.curve_messages()

    def land_again():
        stream = read_message_stream(spark, path=folder, schema=MESSAGE_SCHEMA, max_files_per_trigger=1)
        stream.dropDuplicates(POSITION).writeStream.format("parquet") \
            .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True) \
            .start(f"{run}/landed").awaitTermination()

    _land_in_parts(spark, source, folder, 3, 0, 1)
    land_again()
    _land_in_parts(spark, source, folder, 3, 1, 2)
    land_again()
    landed = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{run}/landed")
    distinct = source.select(*POSITION).distinct().count()
    assert landed.count() == distinct == landed.select(*POSITION).distinct().count()

    topic = f"{run}/topic"
    values = spark.createDataFrame([(f"record {i}",) for i in range(50)], "value string").repartition(3)
    publish_records(values, "feed", folder=topic)
    publish_records(values, "feed", folder=topic)
    published = spark.read.schema(MESSAGE_SCHEMA).parquet(topic)
    assert published.count() == 100 == published.select(*POSITION).distinct().count()
    assert published.where(F.col("msg_key").isNotNull()).count() == 0


def test_stream_reader_requires_topic_or_folder_and_schema(spark):
    import pytest
    with pytest.raises(ValueError):
        read_message_stream(spark, source_format="kafka", options={"kafka.bootstrap.servers": "unused:9092"})
    with pytest.raises(ValueError):
        read_message_stream(spark, path="/nonexistent/landing")
    with pytest.raises(ValueError):
        read_message_stream(spark, schema=MESSAGE_SCHEMA)


def test_ingest_stream_defaults_to_an_eight_second_trigger(spark):
    import inspect
    from loadcurve.streaming.ingest import DEFAULT_TRIGGER_SECONDS
    assert DEFAULT_TRIGGER_SECONDS == 8
    assert inspect.signature(start_ingest_stream).parameters["trigger_seconds"].default == 8


def test_processing_time_trigger_ingests_everything(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    tables = MeterTables(spark, base)
    run = tempfile.mkdtemp(prefix="trigger-")
    table = CellTable(spark, f"{run}/cells")
    messages = read_message_stream(spark, path=tables.stream_path("curve_messages"), schema=MESSAGE_SCHEMA)
    query = start_ingest_stream(messages, LookupSource.from_tables(tables), table, f"{run}/rejects",
                                checkpoint=f"{run}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    only_a, only_b, _, _ = diff(table.current(), duck(base), curves_sql.STREAM_INGEST_CURVES)
    assert not only_a and not only_b


def test_landed_messages_are_published_once_and_in_order(spark, capsys):
    """Made-up records, one landed twice; sorting them is the only shuffle."""
    from loadcurve.plans.streams import TOPIC, _publish_landed, landed_in_order
    base = tempfile.mkdtemp(prefix="publish-")
    hours = [5, 1, 4, 2, 3, 1]
    rows = [("t", 0, 9 - h, dt.datetime(2026, 3, 2, h, tzinfo=dt.timezone.utc), None, f"record {h}".encode()) for h in hours]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{base}/curve_messages.parquet")
    _publish_landed(spark, base, f"{base}/{TOPIC}")
    published = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{base}/{TOPIC}").orderBy("kafka_partition", "kafka_offset")
    assert [r.msg_value.decode() for r in published.collect()] == [f"record {h}" for h in range(1, 6)]
    landed_in_order(spark, base).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
