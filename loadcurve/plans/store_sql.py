"""Reference SQL (DuckDB dialect) for the cell-table jobs in ``store.py``."""

from loadcurve.plans.curves_sql import CELLS_CTE

CURRENT_STORE_CTE = r"""
store AS (SELECT DISTINCT ym, row_key, family, qualifier, value, arrival_ts, src_partition, src_offset FROM cell_store),
current_store AS (
  SELECT ym, row_key, family, qualifier, value, arrival_ts, src_partition, src_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY ym, row_key, family, qualifier
      ORDER BY arrival_ts DESC NULLS LAST, src_partition DESC NULLS LAST,
               src_offset DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM store) WHERE rn = 1
)
"""

SCAN_CELLS = "WITH " + CURRENT_STORE_CTE + r"""
SELECT ym, row_key, arrival_ts, family, qualifier, value, src_partition, src_offset FROM store
"""

LATEST_CELL_VERSION = "WITH " + CURRENT_STORE_CTE + "SELECT * FROM current_store"

GROUP_WIDE_ROWS = "WITH " + CURRENT_STORE_CTE + r"""
SELECT ym, row_key, family, map_from_entries(list(struct_pack(k := qualifier, v := value) ORDER BY qualifier)) AS cells,
       CAST(count(*) AS INT) AS entries
FROM current_store GROUP BY ym, row_key, family
"""

SORT_CELLS_BY_KEY = "WITH " + CURRENT_STORE_CTE + r"""
SELECT ym, row_number() OVER (PARTITION BY ym ORDER BY row_key, family, qualifier) AS pos,
       row_key, family, qualifier, value
FROM current_store
"""

GET_CELL = "WITH " + CURRENT_STORE_CTE + r""",
m AS (SELECT max(ym) AS ym FROM cell_store),
k AS (SELECT min(row_key) AS row_key FROM cell_store WHERE ym = (SELECT ym FROM m)),
q AS (SELECT min(qualifier) AS qualifier FROM cell_store
      WHERE ym = (SELECT ym FROM m) AND row_key = (SELECT row_key FROM k))
SELECT ym, row_key, family, qualifier, value, arrival_ts FROM current_store
WHERE ym = (SELECT ym FROM m) AND row_key = (SELECT row_key FROM k)
  AND qualifier = (SELECT qualifier FROM q) AND family = 'data'
"""

AREA_DAY_WIDE_ROWS = "WITH " + CURRENT_STORE_CTE + r""",
wf AS (SELECT min(row_key) AS k FROM cell_store
       WHERE len(string_split(row_key, '.')) = 4 AND regexp_full_match(string_split(row_key, '.')[3], '[0-9]{13}')),
pfx AS (SELECT string_split(k, '.')[1] || '.' || string_split(k, '.')[2] || '.' || substring(string_split(k, '.')[3], 1, 7) AS p FROM wf)
SELECT ym, row_key, family, map_from_entries(list(struct_pack(k := qualifier, v := value) ORDER BY qualifier)) AS cells,
       CAST(count(*) AS INT) AS entries
FROM current_store WHERE starts_with(row_key, (SELECT p FROM pfx))
GROUP BY ym, row_key, family
"""

MONTH_PARTITION_SCAN = "WITH " + CURRENT_STORE_CTE + r"""
SELECT ym, row_key, arrival_ts, family, qualifier, value, src_partition, src_offset FROM store
WHERE ym = (SELECT min(ym) FROM cell_store)
"""

METER_CELLS = "WITH " + CURRENT_STORE_CTE + r"""
SELECT ym, row_key, family, qualifier, value, arrival_ts FROM current_store
WHERE qualifier = (SELECT min(qualifier) FROM cell_store WHERE regexp_full_match(qualifier, '[0-9]{13}'))
"""

PARSE_ROW_KEYS = r"""
WITH keys AS (SELECT DISTINCT row_key FROM cell_store),
p AS (SELECT row_key, string_split(row_key, '.') AS parts FROM keys),
w AS (SELECT *, len(parts) = 4 AND coalesce(regexp_full_match(parts[3], '[0-9]{13}'), false) AS well_formed FROM p),
c AS (SELECT *, CASE WHEN well_formed THEN substring(parts[3], 8, 6) END AS clock FROM w),
m AS (SELECT *, CAST(substring(clock, 1, 2) AS INT) * 60 + CAST(substring(clock, 3, 2) AS INT) AS minutes FROM c)
SELECT row_key, well_formed,
  CASE WHEN well_formed THEN parts[1] END AS city_code,
  CASE WHEN well_formed THEN parts[2] END AS tg_id,
  CASE WHEN well_formed THEN substring(parts[3], 1, 7) END AS day_token,
  clock AS slot_clock,
  CASE WHEN well_formed AND substring(clock, 5, 2) = '00' AND minutes % 15 = 0 AND minutes // 15 - 1 BETWEEN 0 AND 95
       THEN CAST(minutes // 15 - 1 AS INT) END AS slot,
  CASE WHEN well_formed THEN parts[4] END AS measure
FROM m
"""

OVERWRITTEN_CELLS = "WITH " + CURRENT_STORE_CTE + r""",
ranked AS (
  SELECT *, row_number() OVER w_asc AS r_asc, row_number() OVER w_desc AS r_desc,
         count(*) OVER (PARTITION BY ym, row_key, family, qualifier) AS versions
  FROM store
  WINDOW w_asc AS (PARTITION BY ym, row_key, family, qualifier
                   ORDER BY arrival_ts NULLS FIRST, src_partition NULLS FIRST, src_offset NULLS FIRST, value NULLS FIRST),
         w_desc AS (PARTITION BY ym, row_key, family, qualifier
                   ORDER BY arrival_ts DESC NULLS LAST, src_partition DESC NULLS LAST, src_offset DESC NULLS LAST, value DESC NULLS LAST)
)
SELECT ym, row_key, family, qualifier, max(versions) AS versions, count(DISTINCT value) AS "values",
  max(CASE WHEN r_asc = 1 THEN value END) AS first_value,
  max(CASE WHEN r_desc = 1 THEN value END) AS last_value,
  max(CASE WHEN r_asc = 1 THEN value END) <> max(CASE WHEN r_desc = 1 THEN value END) AS changed
FROM ranked GROUP BY ym, row_key, family, qualifier HAVING max(versions) >= 2
"""

CELL_VERSIONS_PER_MONTH = "WITH " + CURRENT_STORE_CTE + r"""
SELECT ym, family, count(*) AS versions, count(DISTINCT (row_key, qualifier)) AS cells,
       count(DISTINCT row_key) AS row_keys, count(DISTINCT qualifier) AS meters,
       min(arrival_ts) AS first_write, max(arrival_ts) AS last_write
FROM store GROUP BY ym, family
"""

CELLS_IN_TIME_RANGE = "WITH " + CURRENT_STORE_CTE + r""",
p AS (SELECT *, string_split(row_key, '.') AS parts FROM current_store),
w AS (SELECT * FROM p WHERE len(parts) = 4 AND regexp_full_match(parts[3], '[0-9]{13}')),
s AS (SELECT *, CAST(substring(parts[3], 8, 2) AS INT) * 60 + CAST(substring(parts[3], 10, 2) AS INT) AS minutes,
             TRY_STRPTIME('2' || substring(parts[3], 5, 3) || substring(parts[3], 3, 2) || substring(parts[3], 1, 2), '%Y%m%d') AS d
      FROM w),
e AS (SELECT *, d + to_minutes(CAST(minutes AS BIGINT)) AS slot_end FROM s
      WHERE substring(parts[3], 12, 2) = '00' AND minutes % 15 = 0 AND minutes // 15 - 1 BETWEEN 0 AND 95 AND d IS NOT NULL)
SELECT ym, row_key, family, qualifier, value, slot_end FROM e
WHERE slot_end >= TIMESTAMP '2026-03-10 00:00:00' AND slot_end < TIMESTAMP '2026-03-11 12:00:00'
"""

COMPACT_CLOSED_MONTHS = "WITH " + CURRENT_STORE_CTE + r"""
SELECT * FROM current_store WHERE ym < '202604'
UNION ALL
SELECT * FROM store WHERE ym >= '202604'
"""

SINK_BULK_LOAD_CELLS = r"""
WITH src AS (
  SELECT DISTINCT row_key, coalesce(family, 'data') AS family, qualifier, value,
         coalesce(version_ts, TIMESTAMPTZ '2026-06-01 00:00:00+00') AS arrival_ts
  FROM bulk_cells WHERE value IS NOT NULL
),
v AS (SELECT strftime(timezone('UTC', arrival_ts), '%Y%m') AS ym, * FROM src)
SELECT ym, row_key, family, qualifier, value, arrival_ts, CAST(NULL AS INT) AS src_partition,
       CAST(NULL AS BIGINT) AS src_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY ym, row_key, family, qualifier
                               ORDER BY arrival_ts DESC, value DESC) AS rn FROM v) WHERE rn = 1
"""

SINK_UPSERT_CELLS = "WITH " + CELLS_CTE + r""",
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
