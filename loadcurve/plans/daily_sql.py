"""Reference SQL (DuckDB dialect) for the jobs in ``daily.py``, over the raw tables."""

from loadcurve.plans.curves_sql import CLASSIFIED_CTE

_NUMERIC = r"'-?[0-9]+(\.[0-9]+)?'"

# Accepted curves with the date in their header, and the numeric readings of the last
# sent voltage and active-power curve of each series and day.
_DAILY_CTE = CLASSIFIED_CTE + rf""",
dated AS (
  SELECT *, CASE WHEN regexp_full_match(text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(text AS DATE) END AS own_day
  FROM (SELECT *, CASE WHEN kind = 'power' THEN fields[3] ELSE fields[4] END AS text FROM classified WHERE outcome = 'accepted')
),
volts AS (
  SELECT city_code, tg_id, meter_id, measure, own_day AS day, CAST(r.i AS INT) AS slot, TRY_CAST(readings[r.i + 1] AS DOUBLE) AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY city_code, tg_id, meter_id, measure, own_day
                                     ORDER BY arrival_ts DESC, src_partition DESC, src_offset DESC, topic DESC) AS rn
        FROM dated WHERE kind = 'voltage' AND measure IN ('U0', 'UA', 'UB', 'UC') AND own_day IS NOT NULL)
  CROSS JOIN range(0, 96) AS r(i)
  WHERE rn = 1 AND regexp_full_match(readings[r.i + 1], {_NUMERIC})
),
kw AS (
  SELECT meter_id, own_day AS day, CAST(r.i AS INT) AS slot, TRY_CAST(readings[r.i + 1] AS DOUBLE) AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, own_day
                                     ORDER BY arrival_ts DESC, src_partition DESC, src_offset DESC, topic DESC) AS rn
        FROM dated WHERE kind = 'power' AND measure = 'PAP' AND own_day IS NOT NULL)
  CROSS JOIN range(0, 96) AS r(i)
  WHERE rn = 1 AND regexp_full_match(readings[r.i + 1], {_NUMERIC})
)
"""

AREA_VOLTAGE_VIOLATIONS = "WITH " + _DAILY_CTE + """
SELECT city_code, tg_id, measure, day, slot, count(*) AS readings, count(*) FILTER (v < 198.0) AS below,
       count(*) FILTER (v > 235.4) AS above, min(v) AS min_v, max(v) AS max_v
FROM volts GROUP BY ALL HAVING min(v) < 198.0 OR max(v) > 235.4
"""

METER_OUTAGES = "WITH " + _DAILY_CTE + """
SELECT city_code, tg_id, meter_id, measure, min(t) AS outage_start, max(t) + INTERVAL 15 MINUTE AS outage_end, count(*) AS quarter_hours
FROM (SELECT *, t - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY city_code, tg_id, meter_id, measure ORDER BY t) AS run
      FROM (SELECT *, CAST(day AS TIMESTAMP) + INTERVAL 15 MINUTE * slot AS t FROM volts WHERE v = 0))
GROUP BY city_code, tg_id, meter_id, measure, run
"""

METER_AREA_VOLTAGE_FIT = "WITH " + _DAILY_CTE + """
SELECT city_code, tg_id, measure, meter_id, count(peer) AS points,
       CASE WHEN count(peer) >= 96 AND max(own) > min(own) AND max(peer) - min(peer) > 1e-9 THEN corr(own, peer) END AS correlation
FROM (SELECT a.city_code, a.tg_id, a.measure, a.meter_id, a.day, a.slot, CASE WHEN count(b.v) > 0 THEN a.v END AS own, avg(b.v) AS peer
      FROM volts a LEFT JOIN volts b ON a.city_code = b.city_code AND a.tg_id = b.tg_id AND a.measure = b.measure
                                    AND a.day = b.day AND a.slot = b.slot AND a.meter_id != b.meter_id
      WHERE a.city_code IS NOT NULL AND a.tg_id IS NOT NULL
      GROUP BY a.city_code, a.tg_id, a.measure, a.meter_id, a.day, a.slot, a.v)
GROUP BY city_code, tg_id, measure, meter_id
"""

CURVE_DAY_GAPS = "WITH " + _DAILY_CTE + """,
listed AS (
  SELECT h.kind, l.meter_id, CAST(timezone('UTC', h.get_date) AS DATE) AS day,
    coalesce(CASE h.kind
      WHEN 'power' THEN CASE h.code WHEN '1' THEN 'A' WHEN '2' THEN 'AA' WHEN '3' THEN 'AB' WHEN '4' THEN 'AC'
                                    WHEN '5' THEN 'PAP' WHEN '6' THEN 'PRP' WHEN '7' THEN 'RAP' WHEN '8' THEN 'RRP' END
      WHEN 'voltage' THEN CASE h.code WHEN '0' THEN 'U0' WHEN '1' THEN 'UA' WHEN '2' THEN 'UB' WHEN '3' THEN 'UC' END END, h.code) AS measure
  FROM headers h JOIN lookup l ON h.kind = l.kind AND h.point_id = l.point_id WHERE h.code IS NOT NULL
),
series AS (SELECT kind, meter_id, measure FROM dated UNION SELECT kind, meter_id, measure FROM listed)
SELECT s.kind, s.meter_id, s.measure, c.day, EXISTS (
    SELECT 1 FROM listed l WHERE l.kind = s.kind AND l.meter_id = s.meter_id AND l.measure = s.measure AND l.day = c.day) AS listed
FROM series s CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-05-31', INTERVAL 1 DAY)) AS DATE) AS day) c
WHERE NOT EXISTS (SELECT 1 FROM dated d WHERE d.kind = s.kind AND d.meter_id = s.meter_id AND d.measure = s.measure AND d.own_day = c.day)
"""

METER_LOAD_CHANGES = "WITH " + _DAILY_CTE + """,
days AS (SELECT meter_id, day, 24 * avg(v) AS kwh FROM kw GROUP BY meter_id, day),
splits AS (
  SELECT b.meter_id, b.day AS change_day, count(*) FILTER (a.day < b.day) AS days_before, count(*) FILTER (a.day >= b.day) AS days_after,
         avg(a.kwh) FILTER (a.day < b.day) AS kwh_before, avg(a.kwh) FILTER (a.day >= b.day) AS kwh_after,
         1 - (var_pop(a.kwh) FILTER (a.day < b.day) * days_before + var_pop(a.kwh) FILTER (a.day >= b.day) * days_after)
             / (var_pop(a.kwh) * count(*)) AS strength
  FROM days a JOIN days b USING (meter_id) GROUP BY b.meter_id, b.day
  HAVING days_before >= 7 AND days_after >= 7 AND max(a.kwh) > min(a.kwh)
)
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY round(strength, 12) DESC, change_day) AS rn FROM splits) WHERE rn = 1
"""

ESTIMATE_MISSING_READINGS = "WITH " + _DAILY_CTE + """,
grid AS (
  SELECT m.meter_id, c.day, CAST(r.i AS INT) AS slot, CAST(c.day - DATE '2026-03-01' AS BIGINT) * 96 + r.i AS t
  FROM (SELECT DISTINCT meter_id FROM dated WHERE kind = 'power' AND measure = 'PAP' AND own_day BETWEEN '2026-03-01' AND '2026-05-31') m
  CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-05-31', INTERVAL 1 DAY)) AS DATE) AS day) c CROSS JOIN range(0, 96) AS r(i)
),
found AS (
  SELECT g.*, k.v, max(CASE WHEN k.v IS NOT NULL THEN t END) OVER (PARTITION BY g.meter_id ORDER BY t) AS a,
         min(CASE WHEN k.v IS NOT NULL THEN t END) OVER (PARTITION BY g.meter_id ORDER BY t DESC) AS b,
         avg(k.v) OVER (PARTITION BY g.meter_id, g.slot ORDER BY g.t RANGE BETWEEN 1344 PRECEDING AND 1344 FOLLOWING) AS usual
  FROM grid g LEFT JOIN kw k ON g.meter_id = k.meter_id AND g.day = k.day AND g.slot = k.slot
)
SELECT f.meter_id, f.day, f.slot, CASE WHEN f.b - f.a <= 9 THEN 'line' WHEN f.usual IS NOT NULL THEN 'days' ELSE 'none' END AS method,
       CASE WHEN f.b - f.a <= 9 THEN x.v + (y.v - x.v) * (f.t - f.a) / (f.b - f.a) ELSE f.usual END AS estimate_kw
FROM found f LEFT JOIN found x ON x.meter_id = f.meter_id AND x.t = f.a LEFT JOIN found y ON y.meter_id = f.meter_id AND y.t = f.b
WHERE f.v IS NULL
"""
