"""Every job with a reference statement returns the same rows as DuckDB over the same tables."""

import os

import pytest

from loadcurve.plans import curves, curves_sql, daily, daily_sql, store, store_sql, streams
from tests.compare import diff, duck

JOBS = {
    "area_voltage_violations": (daily.area_voltage_violations, daily_sql.AREA_VOLTAGE_VIOLATIONS),
    "meter_outages": (daily.meter_outages, daily_sql.METER_OUTAGES),
    "meter_area_voltage_fit": (daily.meter_area_voltage_fit, daily_sql.METER_AREA_VOLTAGE_FIT),
    "curve_day_gaps": (daily.curve_day_gaps, daily_sql.CURVE_DAY_GAPS),
    "estimate_missing_readings": (daily.estimate_missing_readings, daily_sql.ESTIMATE_MISSING_READINGS),
    "meter_load_changes": (daily.meter_load_changes, daily_sql.METER_LOAD_CHANGES),
    "latest_cell_version": (store.latest_cell_version, store_sql.LATEST_CELL_VERSION),
    "group_wide_rows": (store.group_wide_rows_job, store_sql.GROUP_WIDE_ROWS),
    "sort_cells_by_key": (store.sort_cells_by_key, store_sql.SORT_CELLS_BY_KEY),
    "get_cell": (store.get_cell, store_sql.GET_CELL),
    "area_day_wide_rows": (store.area_day_wide_rows, store_sql.AREA_DAY_WIDE_ROWS),
    "month_partition_scan": (store.month_partition_scan, store_sql.MONTH_PARTITION_SCAN),
    "meter_cells": (store.meter_cells, store_sql.METER_CELLS),
    "parse_row_keys": (store.parse_row_keys_job, store_sql.PARSE_ROW_KEYS),
    "overwritten_cells": (store.overwritten_cells, store_sql.OVERWRITTEN_CELLS),
    "cell_versions_per_month": (store.cell_versions_per_month, store_sql.CELL_VERSIONS_PER_MONTH),
    "cells_in_time_range": (store.cells_in_time_range, store_sql.CELLS_IN_TIME_RANGE),
    "scan_cells": (store.scan_cells, store_sql.SCAN_CELLS),
    "compact_closed_months": (store.compact_closed_months, store_sql.COMPACT_CLOSED_MONTHS),
    "sink_bulk_load_cells": (store.sink_bulk_load_cells, store_sql.SINK_BULK_LOAD_CELLS),
    "sink_upsert_cells": (store.sink_upsert_cells, store_sql.SINK_UPSERT_CELLS),
    "batch_ingest_curves": (store.batch_ingest_curves, curves_sql.BATCH_INGEST_CURVES),
    "ingest_rejects": (store.ingest_rejects, curves_sql.INGEST_REJECTS),
    "area_meter_roster": (curves.area_meter_roster, curves_sql.AREA_METER_ROSTER),
    "rebuild_daily_curves": (curves.rebuild_daily_curves, curves_sql.REBUILD_DAILY_CURVES),
    "blank_reading_counts": (curves.blank_reading_counts, curves_sql.BLANK_READING_COUNTS),
    "duplicate_messages": (curves.duplicate_messages, curves_sql.DUPLICATE_MESSAGES),
    "curve_resend_counts": (curves.curve_resend_counts, curves_sql.CURVE_RESEND_COUNTS),
    "ingest_daily_volume": (curves.ingest_daily_volume, curves_sql.INGEST_DAILY_VOLUME),
    "area_slot_load": (curves.area_slot_load, curves_sql.AREA_SLOT_LOAD),
    "voltage_daily_extremes": (curves.voltage_daily_extremes, curves_sql.VOLTAGE_DAILY_EXTREMES),
    "meter_daily_energy": (curves.meter_daily_energy, curves_sql.METER_DAILY_ENERGY),
    "classify_record_outcome": (curves.classify_record_outcome, curves_sql.CLASSIFY_RECORD_OUTCOME),
    "ingest_outcome_counts": (curves.ingest_outcome_counts, curves_sql.INGEST_OUTCOME_COUNTS),
    "build_point_lookup": (curves.point_lookup, curves_sql.BUILD_POINT_LOOKUP),
    "voltage_area_readings": (curves.voltage_area_readings, curves_sql.VOLTAGE_AREA_READINGS),
    "decode_measure_codes": (curves.decode_measure_codes, curves_sql.DECODE_MEASURE_CODES),
    "join_point_lookup": (curves.join_point_lookup_job, curves_sql.JOIN_POINT_LOOKUP),
    "derive_city_and_day": (curves.derive_city_and_day_job, curves_sql.DERIVE_CITY_AND_DAY),
    "distinct_lookup_rows": (curves.distinct_lookup_rows_job, curves_sql.DISTINCT_LOOKUP_ROWS),
    "join_enrich_curves": (curves.join_enrich_curves, curves_sql.JOIN_ENRICH_CURVES),
    "unpivot_curve_readings": (curves.unpivot_curve_readings_job, curves_sql.UNPIVOT_CURVE_READINGS),
    "derive_slot_time": (curves.derive_slot_time, curves_sql.DERIVE_SLOT_TIME),
    "ambiguous_point_lookups": (curves.ambiguous_point_lookups, curves_sql.AMBIGUOUS_POINT_LOOKUPS),
    "unmatched_point_ids": (curves.unmatched_point_ids, curves_sql.UNMATCHED_POINT_IDS),
    "registry_integrity_report": (curves.registry_integrity_report, curves_sql.REGISTRY_INTEGRITY_REPORT),
    "source_jdbc_tables": (curves.source_jdbc_tables, curves_sql.SOURCE_JDBC_TABLES),
    "project_message_value": (curves.project_message_value, curves_sql.PROJECT_MESSAGE_VALUE),
    "filter_empty_records": (curves.filter_empty_records, curves_sql.FILTER_EMPTY_RECORDS),
    "split_record_fields": (curves.split_record_fields, curves_sql.SPLIT_RECORD_FIELDS),
    "filter_short_records": (curves.filter_short_records, curves_sql.FILTER_SHORT_RECORDS),
    "classify_curve_kind": (curves.classify_curve_kind, curves_sql.CLASSIFY_CURVE_KIND),
    "project_curve_header": (curves.project_curve_header, curves_sql.PROJECT_CURVE_HEADER),
    "cross_kind_cell_collisions": (curves.cross_kind_cell_collisions, curves_sql.CROSS_KIND_CELL_COLLISIONS),
    "arrival_month_vs_curve_month": (curves.arrival_month_vs_curve_month,
                                     curves_sql.ARRIVAL_MONTH_VS_CURVE_MONTH),
    "stream_ingest_curves": (streams.stream_ingest_curves, curves_sql.STREAM_INGEST_CURVES),
    "stream_wide_rows": (streams.stream_wide_rows, curves_sql.STREAM_WIDE_ROWS),
    "stream_upsert_existing_store": (streams.stream_upsert_existing_store,
                                     curves_sql.STREAM_UPSERT_EXISTING_STORE),
    "stream_reject_counts": (streams.stream_reject_counts, curves_sql.STREAM_REJECT_COUNTS),
    "stream_cells_per_month": (streams.stream_cells_per_month, curves_sql.STREAM_CELLS_PER_MONTH),
    "stream_unmatched_points": (streams.stream_unmatched_points, curves_sql.STREAM_UNMATCHED_POINTS),
    "source_message_stream": (streams.source_message_stream, curves_sql.SOURCE_MESSAGE_STREAM),
    "sink_publish_records": (streams.sink_publish_records, curves_sql.SINK_PUBLISH_RECORDS),
}

# The odd tables carry nulls, repeated rows and repeated keys; sf0.001 is the smallest scale.
FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duck(os.path.join(data_dir, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, connections, folder, name):
    fn, sql = JOBS[name]
    df = fn(spark, os.path.join(data_dir, folder))
    only_spark, only_sql, n_spark, n_sql = diff(df, connections[folder], sql)
    assert not only_spark and not only_sql, (name, n_spark, n_sql, only_spark, only_sql)


@pytest.mark.parametrize("name", ["build_point_lookup", "ingest_daily_volume", "batch_ingest_curves",
                                  "derive_slot_time", "sink_bulk_load_cells", "cells_in_time_range"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir, connections, name):
    fn, sql = JOBS[name]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Rows are collected while the other zone is set; Python renders instants in its own zone.
        df = fn(spark, os.path.join(data_dir, "odd"))
        only_spark, only_sql, _, _ = diff(df, connections["odd"], sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert not only_spark and not only_sql, (name, only_spark, only_sql)
