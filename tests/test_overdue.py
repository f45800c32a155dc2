"""Overdue reports against a walk through time. All arrivals are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from loadcurve.plans import streams
from loadcurve.plans.ingest import LookupSource
from loadcurve.schemas import MESSAGE_SCHEMA
from loadcurve.session import new_run_dir
from loadcurve.sources.messages import read_message_stream
from loadcurve.sources.tables import MeterTables
from loadcurve.streaming import overdue

DAY = dt.date(2026, 3, 1)
MIDNIGHT = dt.datetime(2026, 3, 1)


def walk(curves, end, limit):
    """(from, to, last day) of the spans in which one meter is overdue; time is checked at every hour."""
    spans, since = [], None
    for hour in range(end + 1):
        days = [day for day, arrived in curves if arrived <= hour]
        late = bool(days) and hour >= 24 * (max(days) + limit)
        if late and since is None:
            since = hour, max(days)
        elif not late and since is not None:
            spans.append((since[0], hour, since[1]))
            since = None
    return spans + ([(since[0], None, since[1])] if since else [])


def test_spans_are_those_of_a_walk_through_time(spark):
    r = random.Random(7)
    meters = {f"m{m}": [(day, 24 * day + r.choice([26, 30, 24 * r.randint(1, 12), 72, 96])) for day in range(r.randint(1, 30)) if r.random() < 0.6]
              for m in range(40)}
    end = 24 * 45
    rows = [(m, DAY + dt.timedelta(day), MIDNIGHT + dt.timedelta(hours=at), None) for m, curves in meters.items() for day, at in curves]
    arrivals = spark.createDataFrame(rows + rows[:9] + [(None, None, None, MIDNIGHT + dt.timedelta(hours=end))], overdue.ARRIVALS)
    for limit in (1, 3):
        def hour(t):
            return None if t is None else (t - MIDNIGHT).total_seconds() / 3600
        got = {(x.meter_id, hour(x.overdue_from), hour(x.overdue_to), (x.last_day - DAY).days) for x in overdue.overdue_spans(arrivals, limit).collect()}
        assert got == {(m, *span) for m, curves in meters.items() for span in walk(curves, end, limit)}
    assert overdue.overdue_spans(arrivals.where("false")).count() == 0


def test_batches_and_restarts_do_not_matter(spark, data_dir, monkeypatch):
    monkeypatch.setattr(overdue, "MERGE_EVERY", 2)
    tables, run = MeterTables(spark, f"{data_dir}/sf0.001"), new_run_dir(spark, "watch")
    expected = sorted(map(tuple, streams.stream_overdue_curves(spark, tables.base_dir).select("meter_id", "overdue_from", "overdue_to", "last_day").collect()))
    tables.curve_messages().repartition(7, F.rand(1)).write.parquet(f"{run}/landing")
    watch = overdue.OverdueWatch(spark, f"{run}/arrivals")

    def consume(checkpoint):
        messages = read_message_stream(spark, path=f"{run}/landing", schema=MESSAGE_SCHEMA, max_files_per_trigger=1)
        overdue.start_overdue_watch(messages, LookupSource.from_tables(tables), watch, f"{run}/{checkpoint}", available_now=True).awaitTermination()
        return sorted(map(tuple, watch.reports().select("meter_id", "overdue_from", "overdue_to", "last_day").collect()))

    update, left = overdue.OverdueWatch.update, [4]

    def stopped(*args):
        update(*args)
        left[0] -= 1
        if not left[0]:
            raise OSError("stopped after a batch was stored and before it was done")

    monkeypatch.setattr(overdue.OverdueWatch, "update", stopped)
    try:
        consume("checkpoint")
    except Exception:
        pass
    assert left[0] == 0
    monkeypatch.setattr(overdue.OverdueWatch, "update", update)
    assert consume("checkpoint") == expected and len(expected) > 10
    assert consume("another checkpoint") == expected
