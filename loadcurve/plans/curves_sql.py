"""Reference SQL (DuckDB dialect) for the curve jobs in ``curves.py``.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns. The tests compare the Spark
jobs with these statements on small tables.
"""

# Distinct messages, parsed records, the point lookup and classified messages,
# shared by the statements below.
PARSED_MESSAGES_CTE = r"""
msgs AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
  FROM curve_messages
),
recs AS (
  SELECT topic, kafka_partition AS src_partition, kafka_offset AS src_offset, arrival_ts,
         decode(msg_value) AS record
  FROM msgs
),
split1 AS (
  SELECT *,
    CASE WHEN record IS NULL OR length(record) = 0 THEN NULL
         WHEN regexp_replace(record, '\|+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(record, '\|+$', ''), '|') END AS fields,
    CASE WHEN contains(record, 'E_MP_CURPHASE_CURVE') THEN 'power'
         WHEN contains(record, 'e_mp_vol_curve1') THEN 'voltage'
         WHEN contains(record, 'e_mp_cur_curve1') THEN 'current' END AS kind
  FROM recs
),
parsed AS (
  SELECT *,
    coalesce(len(fields), 0) AS n_fields,
    CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS point_id,
    CASE kind WHEN 'power' THEN fields[6] WHEN 'voltage' THEN fields[3] WHEN 'current' THEN fields[3] END AS code,
    CASE WHEN kind = 'power' AND len(fields) >= 106 THEN fields[11:106]
         WHEN kind IN ('voltage', 'current') AND len(fields) >= 103 THEN fields[8:103] END AS readings
  FROM split1
),
decoded AS (
  SELECT *,
    CASE kind
      WHEN 'power' THEN coalesce(CASE code WHEN '1' THEN 'A' WHEN '2' THEN 'AA' WHEN '3' THEN 'AB'
                                           WHEN '4' THEN 'AC' WHEN '5' THEN 'PAP' WHEN '6' THEN 'PRP'
                                           WHEN '7' THEN 'RAP' WHEN '8' THEN 'RRP' END, code)
      WHEN 'voltage' THEN coalesce(CASE code WHEN '0' THEN 'U0' WHEN '1' THEN 'UA' WHEN '2' THEN 'UB'
                                             WHEN '3' THEN 'UC' END, code)
      ELSE code END AS measure
  FROM parsed
)
"""

LOOKUP_CTE = r"""
headers AS (
  SELECT 'power' AS kind, id AS point_id, get_date, data_type AS code FROM power_curve_days
  UNION ALL SELECT 'voltage', id, get_date, phase_flag FROM voltage_curve_days
  UNION ALL SELECT 'current', id, get_date, phase_flag FROM current_curve_days
),
cands AS (
  SELECT h.kind, h.point_id, h.get_date, p.mp_id, p.meter_id, p.org_no, s.tg_id
  FROM headers h JOIN measure_points p ON h.point_id = p.mped_id
                 JOIN point_sites s ON p.mp_id = s.mp_id
),
derived AS (
  SELECT kind, point_id, meter_id, substring(org_no, 1, 5) AS city_code, tg_id,
         CAST(timezone('UTC', get_date) AS DATE) AS day
  FROM cands
),
derived_tok AS (
  SELECT *, CASE WHEN day IS NOT NULL THEN strftime(day, '%d%m') || lpad(CAST(year(day) % 1000 AS VARCHAR), 3, '0') END AS day_token
  FROM derived
),
lookup AS (
  SELECT kind, point_id, meter_id, city_code, tg_id, day, day_token FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, point_id
      ORDER BY day DESC NULLS LAST, meter_id DESC NULLS LAST, city_code DESC NULLS LAST,
               tg_id DESC NULLS LAST) AS rn
    FROM derived_tok WHERE meter_id IS NOT NULL) WHERE rn = 1
)
"""

CLASSIFIED_CTE = PARSED_MESSAGES_CTE + "," + LOOKUP_CTE + r""",
classified AS (
  SELECT d.*, l.meter_id, l.city_code, l.tg_id, l.day, l.day_token,
    CASE WHEN d.record IS NULL OR length(d.record) = 0 THEN 'empty'
         WHEN d.n_fields < 96 THEN 'too_short'
         WHEN d.kind IS NULL THEN 'unknown_kind'
         WHEN d.point_id IS NULL THEN 'bad_id'
         WHEN d.n_fields < CASE WHEN d.kind = 'power' THEN 106 ELSE 103 END THEN 'truncated'
         WHEN l.point_id IS NULL THEN 'unmatched'
         ELSE 'accepted' END AS outcome
  FROM decoded d LEFT JOIN lookup l ON d.kind = l.kind AND d.point_id = l.point_id
)
"""

CELLS_CTE = CLASSIFIED_CTE + r""",
slots AS (
  SELECT c.*, r.i AS slot,
    lpad(CAST(((r.i + 1) * 15) // 60 AS VARCHAR), 2, '0') || lpad(CAST(((r.i + 1) * 15) % 60 AS VARCHAR), 2, '0') || '00' AS slot_clock,
    c.readings[r.i + 1] AS value
  FROM classified c CROSS JOIN range(0, 96) AS r(i)
  WHERE c.outcome = 'accepted'
),
versions AS (
  SELECT strftime(timezone('UTC', arrival_ts), '%Y%m') AS ym,
    coalesce(city_code, 'null') || '.' || coalesce(tg_id, 'null') || '.' || coalesce(day_token, 'null')
      || slot_clock || '.' || coalesce(measure, 'null') AS row_key,
    'data' AS family, meter_id AS qualifier, value, arrival_ts, src_partition, src_offset, kind
  FROM slots
),
current AS (
  SELECT ym, row_key, family, qualifier, value, arrival_ts, src_partition, src_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY ym, row_key, family, qualifier
      ORDER BY arrival_ts DESC NULLS LAST, src_partition DESC NULLS LAST,
               src_offset DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM versions) WHERE rn = 1
),
current_parsed AS (
  SELECT *, string_split(row_key, '.') AS parts FROM current
),
current_wf AS (
  SELECT ym, row_key, family, qualifier, value,
    parts[1] AS city_code, parts[2] AS tg_id, substring(parts[3], 1, 7) AS day_token,
    substring(parts[3], 8, 6) AS slot_clock, parts[4] AS measure,
    CASE WHEN substring(parts[3], 12, 2) = '00'
              AND (CAST(substring(parts[3], 8, 2) AS INT) * 60 + CAST(substring(parts[3], 10, 2) AS INT)) % 15 = 0
              AND (CAST(substring(parts[3], 8, 2) AS INT) * 60 + CAST(substring(parts[3], 10, 2) AS INT)) // 15 - 1 BETWEEN 0 AND 95
         THEN (CAST(substring(parts[3], 8, 2) AS INT) * 60 + CAST(substring(parts[3], 10, 2) AS INT)) // 15 - 1 END AS slot,
    CASE WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN CAST(value AS DOUBLE) END AS v
  FROM current_parsed
  WHERE len(parts) = 4 AND regexp_full_match(parts[3], '[0-9]{13}')
)
"""

CLASSIFY_RECORD_OUTCOME = "WITH " + CLASSIFIED_CTE + r"""
SELECT topic, src_partition AS kafka_partition, src_offset AS kafka_offset, arrival_ts, kind, point_id, outcome
FROM classified
"""

INGEST_OUTCOME_COUNTS = "WITH " + CLASSIFIED_CTE + r"""
SELECT kind, outcome, count(*) AS messages FROM classified GROUP BY kind, outcome
"""

INGEST_DAILY_VOLUME = "WITH " + CLASSIFIED_CTE + r"""
SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_day, outcome, count(*) AS messages
FROM classified GROUP BY 1, 2
"""

INGEST_REJECTS = "WITH " + CLASSIFIED_CTE + r"""
SELECT topic, src_partition AS kafka_partition, src_offset AS kafka_offset, arrival_ts, record, outcome AS reason
FROM classified WHERE outcome <> 'accepted'
"""

BUILD_POINT_LOOKUP = "WITH " + LOOKUP_CTE + "SELECT * FROM lookup"

SOURCE_JDBC_TABLES = "WITH " + LOOKUP_CTE + "SELECT kind, point_id, get_date, code FROM headers"

JOIN_POINT_LOOKUP = "WITH " + LOOKUP_CTE + "SELECT kind, point_id, get_date, mp_id, meter_id, org_no, tg_id FROM cands"

DERIVE_CITY_AND_DAY = "WITH " + LOOKUP_CTE + "SELECT kind, point_id, meter_id, city_code, tg_id, day, day_token FROM derived_tok"

DISTINCT_LOOKUP_ROWS = "WITH " + LOOKUP_CTE + r"""
SELECT DISTINCT kind, point_id, meter_id, city_code, tg_id, day, day_token FROM derived_tok WHERE meter_id IS NOT NULL
"""

AREA_METER_ROSTER = "WITH " + LOOKUP_CTE + r"""
SELECT city_code, tg_id, meter_id, count(DISTINCT (kind, point_id)) AS points,
       array_to_string(list_sort(list_distinct(list(kind))), ',') AS kinds
FROM lookup GROUP BY city_code, tg_id, meter_id
"""

AMBIGUOUS_POINT_LOOKUPS = "WITH " + LOOKUP_CTE + r""",
dl AS (SELECT DISTINCT kind, point_id, meter_id, city_code, tg_id, day, day_token FROM derived_tok WHERE meter_id IS NOT NULL)
SELECT kind, point_id, count(*) AS candidates, count(DISTINCT day) AS days, count(DISTINCT meter_id) AS meters,
       count(DISTINCT tg_id) AS areas, min(day) AS first_day, max(day) AS last_day
FROM dl GROUP BY kind, point_id HAVING count(*) >= 2
"""

REGISTRY_INTEGRITY_REPORT = "WITH " + LOOKUP_CTE + r""",
problems AS (
  SELECT mped_id, 'null_meter' AS problem FROM measure_points WHERE meter_id IS NULL
  UNION ALL
  SELECT p.mped_id, 'shared_meter' FROM measure_points p
  WHERE p.meter_id IS NOT NULL AND EXISTS (SELECT 1 FROM measure_points q WHERE q.meter_id = p.meter_id AND q.mped_id <> p.mped_id)
  UNION ALL
  SELECT p.mped_id, 'no_site' FROM measure_points p WHERE NOT EXISTS (SELECT 1 FROM point_sites s WHERE s.mp_id = p.mp_id)
  UNION ALL
  SELECT p.mped_id, 'many_sites' FROM measure_points p WHERE (SELECT count(*) FROM point_sites s WHERE s.mp_id = p.mp_id) >= 2
  UNION ALL
  SELECT p.mped_id, 'null_area' FROM measure_points p WHERE EXISTS (SELECT 1 FROM point_sites s WHERE s.mp_id = p.mp_id AND s.tg_id IS NULL)
  UNION ALL
  SELECT p.mped_id, 'no_curves' FROM measure_points p WHERE NOT EXISTS (SELECT 1 FROM headers h WHERE h.point_id = p.mped_id)
)
SELECT DISTINCT mped_id, problem FROM problems
"""

UNMATCHED_POINT_IDS = "WITH " + CLASSIFIED_CTE + r""",
um AS (
  SELECT kind, point_id, count(*) AS messages, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
  FROM classified WHERE outcome = 'unmatched' GROUP BY kind, point_id
)
SELECT um.*,
  CASE WHEN NOT EXISTS (SELECT 1 FROM headers h WHERE h.kind = um.kind AND h.point_id = um.point_id) THEN 'no_header'
       WHEN NOT EXISTS (SELECT 1 FROM measure_points p WHERE p.mped_id = um.point_id) THEN 'no_point'
       WHEN NOT EXISTS (SELECT 1 FROM measure_points p JOIN point_sites s ON p.mp_id = s.mp_id WHERE p.mped_id = um.point_id) THEN 'no_site'
       WHEN NOT EXISTS (SELECT 1 FROM measure_points p WHERE p.mped_id = um.point_id AND p.meter_id IS NOT NULL) THEN 'null_meter'
  END AS gap
FROM um
"""

PROJECT_MESSAGE_VALUE = "WITH " + PARSED_MESSAGES_CTE + r"""
SELECT topic, record, src_partition, src_offset, arrival_ts FROM recs
"""

FILTER_EMPTY_RECORDS = "WITH " + PARSED_MESSAGES_CTE + r"""
SELECT topic, record, src_partition, src_offset, arrival_ts FROM recs WHERE record IS NOT NULL AND length(record) > 0
"""

SPLIT_RECORD_FIELDS = "WITH " + PARSED_MESSAGES_CTE + r"""
SELECT topic, src_partition, src_offset, fields, n_fields FROM parsed WHERE fields IS NOT NULL
"""

FILTER_SHORT_RECORDS = "WITH " + PARSED_MESSAGES_CTE + r"""
SELECT topic, src_partition, src_offset, record, n_fields FROM parsed WHERE fields IS NOT NULL AND n_fields >= 96
"""

CLASSIFY_CURVE_KIND = "WITH " + PARSED_MESSAGES_CTE + r"""
SELECT topic, src_partition, src_offset, kind FROM parsed WHERE fields IS NOT NULL AND n_fields >= 96
"""

PROJECT_CURVE_HEADER = "WITH " + PARSED_MESSAGES_CTE + r"""
SELECT topic, src_partition, src_offset, kind, point_id, code, readings
FROM parsed WHERE fields IS NOT NULL AND n_fields >= 96 AND kind IS NOT NULL
"""

DECODE_MEASURE_CODES = "WITH " + PARSED_MESSAGES_CTE + r"""
SELECT topic, src_partition, src_offset, kind, code, measure
FROM decoded WHERE fields IS NOT NULL AND n_fields >= 96 AND kind IS NOT NULL
"""

JOIN_ENRICH_CURVES = "WITH " + CLASSIFIED_CTE + r"""
SELECT topic, src_partition, src_offset, arrival_ts, kind, point_id, measure, meter_id, city_code, tg_id, day, day_token
FROM classified WHERE outcome IN ('accepted', 'unmatched')
"""

UNPIVOT_CURVE_READINGS = "WITH " + CELLS_CTE + r"""
SELECT topic, src_partition, src_offset, slot, value FROM slots
"""

DERIVE_SLOT_TIME = "WITH " + CELLS_CTE + r"""
SELECT topic, src_partition, src_offset, slot, slot_clock,
       CAST(day AS TIMESTAMP) + to_minutes(CAST((slot + 1) * 15 AS BIGINT)) AS slot_end
FROM slots
"""

BATCH_INGEST_CURVES = "WITH " + CELLS_CTE + r"""
SELECT ym, row_key, family, qualifier, value, arrival_ts, src_partition, src_offset FROM versions
"""

STREAM_INGEST_CURVES = "WITH " + CELLS_CTE + "SELECT * FROM current"

VOLTAGE_AREA_READINGS = "WITH " + CELLS_CTE + r"""
SELECT city_code, tg_id, day_token, measure, meter_id, slot, slot_clock, value FROM (
  SELECT *, row_number() OVER (PARTITION BY city_code, tg_id, day_token, measure, meter_id, slot
    ORDER BY arrival_ts DESC, src_partition DESC, src_offset DESC, value DESC) AS rn
  FROM slots WHERE kind = 'voltage') WHERE rn = 1
"""

BLANK_READING_COUNTS = "WITH " + CLASSIFIED_CTE + r"""
SELECT topic, src_partition, src_offset, meter_id, measure,
  CAST(len(list_filter(readings, lambda x: x = '')) AS INT) AS blanks,
  CAST(len(list_filter(readings, lambda x: x <> '' AND NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?'))) AS INT) AS non_numeric,
  CAST(len(list_filter(readings, lambda x: regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(x AS DOUBLE) = 0)) AS INT) AS zeros
FROM classified WHERE outcome = 'accepted'
"""

DUPLICATE_MESSAGES = "WITH " + PARSED_MESSAGES_CTE + r"""
SELECT record, count(*) AS copies, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM recs WHERE record IS NOT NULL AND length(record) > 0 GROUP BY record HAVING count(*) >= 2
"""

CURVE_RESEND_COUNTS = "WITH " + CLASSIFIED_CTE + r"""
SELECT kind, point_id, measure, count(*) AS messages, count(DISTINCT readings) AS distinct_readings,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM classified WHERE outcome = 'accepted' GROUP BY kind, point_id, measure
"""

ARRIVAL_MONTH_VS_CURVE_MONTH = "WITH " + CLASSIFIED_CTE + r"""
SELECT strftime(timezone('UTC', arrival_ts), '%Y%m') AS ym, strftime(day, '%Y%m') AS day_month, count(*) AS messages
FROM classified WHERE outcome = 'accepted' GROUP BY 1, 2
"""

REBUILD_DAILY_CURVES = "WITH " + CELLS_CTE + r"""
SELECT ym, city_code, tg_id, day_token, measure, qualifier AS meter_id,
  list_transform(range(0, 96), lambda i: list_filter(list(struct_pack(slot := slot, value := value)) FILTER (WHERE slot IS NOT NULL), lambda c: c.slot = i)[1].value) AS readings,
  CAST(count(slot) AS INT) AS slots_present
FROM current_wf GROUP BY ym, city_code, tg_id, day_token, measure, qualifier
"""

AREA_SLOT_LOAD = "WITH " + CELLS_CTE + r"""
SELECT ym, city_code, tg_id, day_token, slot_clock, count(v) AS meters, count(*) AS cells,
       coalesce(sum(v), 0.0) AS total_kw
FROM current_wf WHERE measure = 'PAP' GROUP BY ym, city_code, tg_id, day_token, slot_clock
"""

VOLTAGE_DAILY_EXTREMES = "WITH " + CELLS_CTE + r"""
SELECT ym, city_code, tg_id, day_token, measure, qualifier AS meter_id, count(*) AS readings,
       min(v) AS min_v, max(v) AS max_v, avg(v) AS mean_v
FROM current_wf WHERE measure IN ('U0', 'UA', 'UB', 'UC') AND v IS NOT NULL
GROUP BY ym, city_code, tg_id, day_token, measure, qualifier
"""

CROSS_KIND_CELL_COLLISIONS = "WITH " + CELLS_CTE + r"""
SELECT ym, row_key, family, qualifier, array_to_string(list_sort(list_distinct(list(kind))), ',') AS kinds,
       count(*) AS versions
FROM versions GROUP BY ym, row_key, family, qualifier HAVING count(DISTINCT kind) >= 2
"""

STREAM_CELLS_PER_MONTH = "WITH " + CLASSIFIED_CTE + r"""
SELECT strftime(timezone('UTC', arrival_ts), '%Y%m') AS ym, count(*) AS messages, 96 * count(*) AS versions
FROM classified WHERE outcome = 'accepted' GROUP BY 1
"""

STREAM_REJECT_COUNTS = "WITH " + CLASSIFIED_CTE + r"""
SELECT kind, outcome AS reason, count(*) AS messages FROM classified WHERE outcome <> 'accepted' GROUP BY kind, outcome
"""

STREAM_UNMATCHED_POINTS = "WITH " + CLASSIFIED_CTE + r"""
SELECT kind, point_id, count(*) AS messages, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM classified WHERE outcome = 'unmatched' GROUP BY kind, point_id
"""

STREAM_WIDE_ROWS = "WITH " + CELLS_CTE + r"""
SELECT ym, row_key, family, map_from_entries(list(struct_pack(k := qualifier, v := value) ORDER BY qualifier)) AS cells,
       CAST(count(*) AS INT) AS entries
FROM current GROUP BY ym, row_key, family
"""

STREAM_UPSERT_EXISTING_STORE = "WITH " + CELLS_CTE + r""",
both_sides AS (
  SELECT DISTINCT ym, row_key, family, qualifier, value, arrival_ts, src_partition, src_offset FROM cell_store
  UNION
  SELECT ym, row_key, family, qualifier, value, arrival_ts, src_partition, src_offset FROM versions
)
SELECT ym, row_key, family, qualifier, value, arrival_ts, src_partition, src_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY ym, row_key, family, qualifier
    ORDER BY arrival_ts DESC NULLS LAST, src_partition DESC NULLS LAST, src_offset DESC NULLS LAST,
             value DESC NULLS LAST) AS rn FROM both_sides) WHERE rn = 1
"""

SOURCE_MESSAGE_STREAM = r"""
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, arrival_ts, msg_key, msg_value
FROM curve_messages
"""

SINK_PUBLISH_RECORDS = r"""
SELECT CAST(NULL AS BLOB) AS key, decode(msg_value) AS value FROM (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM curve_messages) WHERE msg_value IS NOT NULL
"""

METER_DAILY_ENERGY = "WITH " + CELLS_CTE + r"""
SELECT ym, city_code, tg_id, day_token, qualifier AS meter_id, count(*) AS slots, sum(v) / 4 AS kwh,
       max(v) AS peak_kw
FROM current_wf WHERE measure = 'PAP' AND v IS NOT NULL
GROUP BY ym, city_code, tg_id, day_token, qualifier
"""
