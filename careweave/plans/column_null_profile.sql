-- Rows and nulls of every column per table and financial year.
WITH t0 AS (SELECT fyear AS _fy, COLUMNS(*)::VARCHAR FROM inpatient_episodes),
t1 AS (SELECT fyear AS _fy, COLUMNS(*)::VARCHAR FROM outpatient_appointments),
t2 AS (SELECT fyear AS _fy, COLUMNS(*)::VARCHAR FROM emergency_attendances)
SELECT 'inpatient_episodes' AS table_name, column_name, _fy AS fyear, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS nulls
FROM t0 UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (_fy))))
GROUP BY ALL
UNION ALL
SELECT 'outpatient_appointments' AS table_name, column_name, _fy AS fyear, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS nulls
FROM t1 UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (_fy))))
GROUP BY ALL
UNION ALL
SELECT 'emergency_attendances' AS table_name, column_name, _fy AS fyear, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS nulls
FROM t2 UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (_fy))))
GROUP BY ALL
