-- Rows per dataset, provider and calendar month of care.
WITH d AS (
  SELECT 'apc' AS dataset, procode3, epistart AS d FROM inpatient_episodes
  UNION ALL SELECT 'opa', procode3, apptdate FROM outpatient_appointments
  UNION ALL SELECT 'aae', procode3, arrivaldate FROM emergency_attendances)
SELECT dataset, procode3, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS rows
FROM d WHERE d IS NOT NULL GROUP BY ALL
