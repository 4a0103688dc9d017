-- Exactly repeated rows per table and financial year.
  SELECT 'inpatient_episodes' AS table_name, r.fyear, r.rows, d.distinct_rows, r.rows - d.distinct_rows AS repeated_rows
  FROM (SELECT fyear, count(*) AS rows FROM inpatient_episodes GROUP BY fyear) r
  JOIN (SELECT fyear, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM inpatient_episodes) GROUP BY fyear) d USING (fyear)
UNION ALL
  SELECT 'outpatient_appointments' AS table_name, r.fyear, r.rows, d.distinct_rows, r.rows - d.distinct_rows AS repeated_rows
  FROM (SELECT fyear, count(*) AS rows FROM outpatient_appointments GROUP BY fyear) r
  JOIN (SELECT fyear, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM outpatient_appointments) GROUP BY fyear) d USING (fyear)
UNION ALL
  SELECT 'emergency_attendances' AS table_name, r.fyear, r.rows, d.distinct_rows, r.rows - d.distinct_rows AS repeated_rows
  FROM (SELECT fyear, count(*) AS rows FROM emergency_attendances GROUP BY fyear) r
  JOIN (SELECT fyear, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM emergency_attendances) GROUP BY fyear) d USING (fyear)
